"""Every operator and pipeline stage on NULLs, repeated rows, a huge text, clashing names and no rows.

The rows are made up for these tests.
"""

import pytest

import corpus_pipeline
from firmlink.llm import (
    credentials, domain_losses, exact_copies, piece_counts, piece_encoding, quality_grades, quality_votes,
    page_wrappers, periodic_runs, repeated_lines, row_manifest, shingle_links, source_mixing,
)
from firmlink.llm.vocabulary import default_path, read_vocabulary

COLUMNS = ("doc_id bigint, text string, lang string, source string, n_chars int, "
           "key string, kept boolean, root bigint, size int, docs string, results string")
SOUND = " ".join(f"Word{i} stands here." for i in range(40))
ROWS = [(1, SOUND), (1, SOUND), (2, None), (None, SOUND), (None, None), (3, ""), (4, "x" * 300_000), (5, "a b c " * 40_000),
        (6, SOUND + " And one more."), (7, " \n\t ")]
MAPPED = {
    "copies": exact_copies.mark_copies,
    "encoding": lambda d: piece_encoding.encode_documents(d, read_vocabulary(default_path())),
    "counts": lambda d: piece_counts.count_pieces(d, read_vocabulary(default_path())),
    "votes": quality_votes.judge,
    "mix": source_mixing.mix,
    "credentials": credentials.find_credentials,
    "lines": repeated_lines.delete_repeated_lines,
    "runs": periodic_runs.describe_runs,
    "manifest": lambda d: row_manifest.check_rows(d, d.columns, {"text": "key"}),
    "pages": lambda d: page_wrappers.extract_texts(d, page_wrappers.learn_wrappers(d, "source", "text"), "doc_id", "source", "text"),
    "links": shingle_links.link_texts,
    "losses": lambda d: domain_losses.score_texts(d, d.select("doc_id").limit(2)),
    "grades": lambda d: quality_grades.grade_texts(
        d, quality_grades.learn_grades(d, d.select("doc_id", "size"), d["size"], 3), 2),
}


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, None, None, "k", True, 9, None, "d", "r") for i, text in rows], COLUMNS)


@pytest.mark.parametrize("name", MAPPED)
def test_operators_return_a_row_for_each_row(spark, name):
    assert len(MAPPED[name](table(spark, ROWS)).collect()) == len(ROWS)
    assert MAPPED[name](table(spark, [])).collect() == []


def test_stages(spark):
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, table(spark, ROWS), "")
        assert result.count() > 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == table(spark, []).columns
        assert stage(spark, table(spark, []), "").count() == 0, name
