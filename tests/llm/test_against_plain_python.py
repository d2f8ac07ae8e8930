"""Each operator against a plain reading of its rule, on small made-up rows.

Texts, credentials and insults here are invented for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firmlink.llm import (
    credentials, domain_losses, exact_copies, piece_counts, piece_encoding, quality_grades, quality_votes,
    page_wrappers, periodic_runs, repeated_lines, row_manifest, shingle_links, source_mixing,
)
from firmlink.llm.vocabulary import SPACE, default_path, read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["a", "e", "th", "in", "er", " ", "  ", "▁", "\n", "\t", "é", "ﬁ", "①", "日本", "\x00", "<s>", "</s>", "💩", "THE", "1", "."]


def documents(spark, texts, columns="doc_id bigint, text string"):
    return spark.createDataFrame(list(enumerate(texts)), columns)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def odd_texts(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(ODD) for _ in range(draw.randint(0, 14))) for _ in range(n)]


@pytest.mark.parametrize("memo_limit", [5, 500_000])
def test_encoding_equals_the_library(memo_limit):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=default_path())
    codec = piece_encoding.PieceCodec(read_vocabulary(default_path()), memo_limit)
    for text in [*odd_texts(3000, 1), "x" * 5000, " " * 3000, "The quick brown fox, " * 300]:
        ids = library.encode(text)
        assert codec.encode(text) == ids, text
        assert codec.decode(ids) == library.decode(ids), text


def test_counts_equal_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    vocabulary = read_vocabulary(default_path())
    in_order = sorted((i, piece, score) for piece, (i, score) in vocabulary.pieces.items())
    tokenizer = Tokenizer(models.Unigram(
        [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), *((p, s) for _, p, s in in_order)], 0, True))
    counter = piece_counts.PieceCounter(vocabulary)
    for text in filter(None, odd_texts(3000, 2)):
        assert counter.count(text) == len(tokenizer.encode(SPACE + text.replace(" ", SPACE)).ids), text


def test_repeated_lines_equal_a_search_of_all_runs(spark):
    draw = random.Random(3)
    pool = ["a", "b c", "", "d e f", "g h", *(f"x{i}" for i in range(8))]
    texts = ["\n".join(draw.choice(pool) for _ in range(draw.randint(0, 14))) for _ in range(40)] + [None]
    lines = [(i, place, line) for i, text in enumerate(texts) for place, line in enumerate(
        line for line in (text or "").split("\n") if line)]
    seen, gone = set(), set()
    for start in range(len(lines)):
        for end in range(start + 1, len(lines) + 1):
            if lines[end - 1][0] != lines[start][0]:
                break
            run = tuple(line for _, _, line in lines[start:end])
            if sum(len(line.split()) for line in run) >= 6:
                if run in seen:
                    gone.update(line[:2] for line in lines[start:end])
                seen.add(run)
    assert gone
    found = by_id(repeated_lines.delete_repeated_lines(documents(spark, texts), 6))
    for i, text in enumerate(texts):
        left = [line for j, place, line in lines if j == i and (j, place) not in gone]
        assert [line for line in (found[i]["text"] or "").split("\n") if line] == left
    assert found[40]["text"] is None


@pytest.mark.parametrize("slice_texts", [5, 1000])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, slice_texts):
    monkeypatch.setattr(shingle_links, "SLICE", slice_texts)
    draw = random.Random(5)
    bases = [[draw.choice("abcdefghijklmnop") * draw.randint(1, 3) for _ in range(n)] for n in (2, 30, 60, 60)]
    texts = [None, " ", "One two", "one  TWO"]
    for _ in range(90):
        words = list(draw.choice(bases))
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = draw.choice("xyz")
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = by_id(shingle_links.link_texts(documents(spark, texts), 3, 80))
    assert {i: (row["n_shingles"], row["component_id"]) for i, row in found.items()} == {
        i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_texts_that_share_an_id_keep_their_links(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    docs = spark.createDataFrame([(4, one), (4, other), (7, one + " end"), (8, other + " end"), (9, "c")], "doc_id bigint, text string")
    found = by_id(shingle_links.link_texts(docs, 3, 80))
    assert {i: row["component_id"] for i, row in found.items()} == {4: 4, 7: 4, 8: 4, 9: 9}


def test_quality_counts_and_verdicts(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8)))
    prose = lambda n: "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(n))
    texts = [prose(8) for _ in range(60)] + [" ".join(word() + "***" for _ in range(90)) for _ in range(6)]
    texts += [" ".join(word().upper() + "!!" for _ in range(90)) for _ in range(6)] + ["same line here\n" * 40, None, "", "a b"]
    found = by_id(quality_votes.judge(documents(spark, texts)))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert row["kept"] == (i < 60)


def test_copies(spark):
    texts = ["b", "a", None, "b", "", "b", "ab" * 3000]
    smallest, largest = (by_id(exact_copies.mark_copies(documents(spark, texts), keep_largest=k)) for k in (False, True))
    assert [smallest[i]["keep_id"] for i in range(7)] == [0, 1, 2, 0, 2, 0, 6]
    assert [largest[i]["keep_id"] for i in range(7)] == [5, 1, 4, 5, 4, 5, 6]
    assert [largest[i]["group_size"] for i in range(7)] == [3, 1, 2, 3, 2, 3, 1]
    assert largest[6]["text_sha256"] == hashlib.sha256(texts[6].encode()).hexdigest()


def test_mix_meets_its_targets(spark):
    draw = random.Random(9)
    sources = ["a"] * 40 + ["b"] * 2 + [None] * 15
    rows = [(i, "w " * draw.randint(0, 30), source) for i, source in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = by_id(source_mixing.mix(docs))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    weights, targets, full = {"a": 1, "b": 2, None: 3}, {}, set()
    while len(full) < 3:  # share by weight, fix what is above its cap, and share again
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in weights if s not in full)
        targets = {s: 3 * sizes[s] if s in full else rest * weights[s] / open_weight for s in weights}
        above = {s for s in weights if s not in full and targets[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    for source in weights:
        own = [found[i] for i, _, s in rows if s == source]
        assert own[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(row["taken"] for row in own) - targets[source]) <= 1
        assert all(row["taken"] <= 3 * row["size"] for row in own)
    assert by_id(source_mixing.mix(docs.repartition(5))) == found


def test_credentials_are_linked_within_a_scope(spark):
    key = "AKIA" + "Q1W2E3R4T5Y6U7I8"  # made up, like all credentials here; \\u212a is the Kelvin sign, no K
    random_part = "aB3dE5gH7jK9mN1pQ3sT5"
    texts = [f"user: jane.doe then {random_part} at https://db.test/x", f"user: jane.doe {'. ' * 400}{random_part}",
             random_part, f"id {key}", 'Token = "abc"; secret: token:abcdef', "to\u212aen=abcdefgh", None]
    found = by_id(credentials.find_credentials(documents(spark, texts)))
    kinds = [[credentials.KINDS[s["kind"]] for s in found[i]["secrets"]] for i in range(7)]
    assert kinds == [["identifier", "random", "endpoint"], [], [], ["access"], [], [], []]
    assert found[3]["base_sha256"] == hashlib.sha256(b"access:3:23").hexdigest()


def test_an_unquoted_secret_is_found_beside_its_access_key(spark):
    key, secret = "AKIA" + "Q1W2E3R4T5Y6U7I8", "aB3dE5gH7j/K9mN1pQ3sT5uV7wX9yZ1aB3dE5+gH"  # both made up
    text = f"AWS_ACCESS_KEY_ID={key}\nAWS_SECRET_ACCESS_KEY={secret}\n"
    secrets = by_id(credentials.find_credentials(documents(spark, [text])))[0]["secrets"]
    assert [text[s["start"]:s["end"]] for s in secrets] == [key, secret]


def test_grades_on_held_out_texts(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(4))
    texts, grades = [], []
    for i in range(900):
        grade = i % 3
        words = [word() + ("***" if grade == 1 else "") for _ in range(60)]
        if grade == 0:
            words[draw.randrange(60)] = words[draw.randrange(60)] = "zounds"  # stands for an insult
        texts.append(" ".join(words))
        grades.append(grade)
    docs = documents(spark, texts)
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades) if i < 600], "doc_id bigint, grade int")
    model = quality_grades.learn_grades(docs, ratings, ratings["grade"], 3)
    found = by_id(quality_grades.grade_texts(docs, model, 2))
    right = sum(found[i]["kept"] == (grades[i] == 2) for i in range(600, 900))
    assert right >= 285
    assert model.thresholds[0] < model.thresholds[1]


def test_losses_prefer_the_target_and_add_up(spark):
    import numpy as np

    draw = random.Random(13)
    texts = [" ".join(draw.choice(words) for _ in range(50)) for words in (["a", "b", "c"], ["c", "d", "e"]) for _ in range(40)]
    docs = documents(spark, [*texts, None])
    words = ["a", "b", "c", "d", "e", "unseen"]
    others = documents(spark, [*words, *(f"{a} {b}" for a in words for b in words)]).selectExpr("doc_id + 100 AS doc_id", "text")
    found = by_id(domain_losses.score_texts(docs.unionByName(others), spark.range(40), F.col("doc_id") < 100))
    assert all(found[i]["score"] < 0 for i in range(40)) and all(found[i]["score"] > 0 for i in range(40, 80))
    assert found[80]["n_words"] == 0 and found[80]["score"] is None
    alone, pairs = ({i: found[first + i] for i in range(n)} for first, n in ((100, 6), (106, 36)))
    losses = lambda row: np.array([row["target_loss"], row["general_loss"]])
    for i in range(6):  # chances of all words after one word, unknown ones included
        chances = sum(np.exp(losses(alone[i]) - 2 * losses(pairs[6 * i + j])) for j in range(6))
        assert chances == pytest.approx([1, 1])


def test_losses_count_rare_words_and_pairs(spark):
    from math import log

    # Made up: "quay" and "berth" are rare in all texts and stand in the target only.
    texts = ["quay berth quay berth"] + ["a b " * 500_000] * 2
    docs = documents(spark, texts)
    found = by_id(domain_losses.score_texts(docs, spark.range(1)))
    counts = {"target": (4, 2, 2), "general": (2_000_004, 2, 2)}
    for model, (total, quay, berth) in counts.items():
        chance = lambda n: (n + 1) / (total + 4 + 1)
        after = lambda pair, before, word: (pair + 50 * chance(word)) / (before + 50)
        loss = -log(chance(quay)) - 2 * log(after(2, 2, berth)) - log(after(1, 1, quay))
        assert found[0][f"{model}_loss"] == pytest.approx(loss / 4)


def runs_by_definition(words, min_words, min_turns):
    found = []
    for period in range(1, len(words) // min_turns + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(min_words, min_turns * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("min_words, min_turns", [(2, 2), (6, 3), (24, 3)])
def test_periodic_runs_equal_their_definition(spark, min_words, min_turns):
    draw = random.Random(7)
    texts = []
    for _ in range(300):
        words = [draw.choice("abcdefgh"[:draw.choice([1, 2, 3, 8])]) for _ in range(draw.randint(0, 80))]
        if len(words) > 5 and draw.random() < 0.7:
            start, period = draw.randrange(len(words)), draw.randint(1, 9)
            words[start:] = [words[start + i % period] if start + i % period < len(words) else "z" for i in range(len(words) - start)]
        texts.append("\n".join(words))
    found = by_id(periodic_runs.collapse_runs(documents(spark, [*texts, None, " "]), min_words, min_turns))
    for i, text in enumerate(texts):
        words = text.split()
        runs = runs_by_definition(words, min_words, min_turns)
        gone = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert [tuple(run) for run in found[i]["runs"]] == runs
        assert found[i]["collapsed"].split() == [word for place, word in enumerate(words) if place not in gone]
    assert [(found[i]["runs"], found[i]["collapsed"]) for i in (300, 301)] == [([], ""), ([], "")]


def test_manifest_equals_a_plain_tree(spark):
    """Enough rows for three steps of folding; parts of one row, of whole steps and of one more."""
    sizes = {None: 1, "a": 513, "b": 64, "é": 4097}
    rows = [(i, part, f"v{i}" if i % 5 else None) for part, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, v string")
    table = table.selectExpr("*", "if(doc_id % 3 = 0, upper(v), v) AS got")
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    leaf = lambda values: digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)

    def levels(nodes):
        found = [nodes]
        while len(found[-1]) > 1:
            found.append([digest(found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
        return found

    trees = [levels([leaf(row) for row in rows if row[1] == part]) for part in sizes]
    top = levels([tree[-1][0] for tree in trees])
    checked = row_manifest.check_rows(table, ["doc_id", "lang", "v"], {"v": "got"}).collect()
    by_leaf = {row["leaf"]: row for row in checked}
    assert len(checked) == len(by_leaf) == len(rows)
    for k, part in enumerate(sizes):
        for row in (row for row in rows if row[1] == part):
            place, node, beside = row[0], leaf((*row[:2], row[2] and (row[2].upper() if row[0] % 3 == 0 else row[2]))), []
            for tree, place in ((trees[k], row[0]), (top, k)):
                for level in tree[:-1]:
                    run = level[place // 8 * 8:place // 8 * 8 + 8]
                    beside += run[:place % 8] + run[place % 8 + 1:]
                    node = digest([*run[:place % 8], node, *run[place % 8 + 1:]])
                    place //= 8
            found = by_leaf[leaf(row)]
            assert (found["subroot"], found["root"]) == (trees[k][-1][0], top[-1][0])
            assert (found["proof_sha256"], found["folded_root"]) == (digest(beside), node)
            assert found["verified"] == (row[2] is None or row[0] % 3 > 0)


def test_wrappers_tell_slots_from_template(spark):
    """Made-up pages: two templates without a marked article, and pages whose markup says what is what."""
    fixed = "<div>We sell <b>shoes</b></div>"
    page = "<html><head><title>x</title></head><body>{notice}" + fixed + "<div class=text><h2>T{i}</h2><p>One&nbsp;{i} &lt;\n two<br>three<p>Four {i}</div>" + fixed
    pages = [(i, f"http://a.example/{i}", page.format(i=i, notice="<div><p>Hello</div>" if i % 2 else "")) for i in range(20)]
    marked = ("<nav>Menu</nav><div class='cookieNotice'>Accept</div><article><header><h1>Title</h1></header><script>'<p>no'</script>"
              "<p>Text &amp; more<form>Name <input></form><ul><li>a<li>b</ul><div class=ad>Buy</div></article>"
              "<section id=comments><article>First!</article></section><div>Elsewhere</div><footer>End</footer>")
    pages += [(20, "http://b.example", marked), (21, None, marked), (22, "http://b.example", None), (23, "x", ""), (24, "x", "<p>a < b</p")]
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    found = {row["page_id"]: row["text"] for row in page_wrappers.extract_texts(table, page_wrappers.learn_wrappers(table)).collect()}
    assert [found[i] for i in range(20)] == [f"T{i}\n\nOne {i} < two three\n\nFour {i}" for i in range(20)]
    assert found[20] == found[21] == "Title\n\nText & more\n\na\n\nb"
    assert (found[22], found[23]) == ("", "")
    assert found[24].startswith("a < b")
