"""Company-name standardisation as native Column expressions.

Every function maps a string Column to a string Column, keeps NULL as NULL and runs inside
whole-stage code generation. ``trim`` here always means removing U+0020 spaces only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 punctuation characters that become a space; dots, commas, '&' and '/' stay.
PUNCTUATION = "()[]{}*^%$#@!\\|\"'-_"

# Country names deleted from cleaned names, wherever they occur.
COUNTRIES = (
    "malaysia", "usa", "belgië", "suisse", "switzerland", "polska", "españa",
    "deutschland", "italia", "sverige", "nederland", "österreich", "россия",
)

# Legal forms deleted by strip_legal_suffix, in match order; "[x]" marks an optional part and
# only "e[.]v" must stand alone as a word.
LEGAL_FORMS = (
    "pvt. ltd[.]", "co.[ ]ltd.", "limited partnership", "sdn[.][ ]bhd[.]", "inc[.]", "lp",
    "ltd[.]", "llc[.]", "llp[.]", "gmbh", "pvt.", "s.a.", "l.p.", "e[.]v", "p.c.", "l.l.c",
    "s/a", "s.p.a.",
)
WORD_BOUND_FORMS = frozenset({"e[.]v"})

# The agency brand whose office names clean_agent_name can collapse.
AGENT_BRAND = "state farm agent"

_WS = "[\\t\\n\\f\\r ]"
_NOT_WORD_BEFORE = "(?<![A-Za-z0-9_])"
_NOT_WORD_AFTER = "(?![A-Za-z0-9_])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    return F.btrim(_col(c), F.lit(" "))


def clean_characters(c: Column | str) -> Column:
    """Trim spaces, then turn each of the 19 punctuation characters into one space."""
    return F.translate(trim_spaces(c), PUNCTUATION, " " * len(PUNCTUATION))


def clean_double_spaces(c: Column | str) -> Column:
    """Collapse runs of two or more tab/LF/FF/CR/space characters into one space, then trim."""
    return trim_spaces(F.regexp_replace(_col(c), _WS + "{2,}", " "))


def normalize_case(c: Column | str, unicode: bool = False) -> Column:
    """Lower-case A-Z only (``unicode=True`` folds every letter)."""
    if unicode:
        return F.lower(_col(c))
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def clean_string(c: Column | str) -> Column:
    """Punctuation to spaces, collapse whitespace runs, ASCII lower case, trim, drop pipes."""
    staged = trim_spaces(normalize_case(clean_double_spaces(clean_characters(c))))
    return F.replace(staged, F.lit("|"), F.lit(""))


def _literal(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in ".^$*+?()[]{}|\\/" else ch)
    return "".join(out)


def _optional_parts(form: str) -> str:
    """Turn a form such as ``sdn[.][ ]bhd[.]`` into a regex with optional parts."""
    out, i = [], 0
    while i < len(form):
        if form[i] == "[":
            j = form.index("]", i)
            out.append("(?:" + _literal(form[i + 1:j]) + ")?")
            i = j + 1
        else:
            out.append(_literal(form[i]))
            i += 1
    return "".join(out)


def country_pattern(countries=COUNTRIES, whole_word: bool = False) -> str:
    alternation = "|".join(_literal(c) for c in countries)
    if whole_word:
        return f"(?iu){_NOT_WORD_BEFORE}(?:{alternation}){_NOT_WORD_AFTER}"
    return f"(?iu)(?:{alternation})"


def legal_form_pattern(forms=LEGAL_FORMS, whole_word: bool = False) -> str:
    prefix = f"(?:,{_WS}*)?"
    parts = []
    for form in forms:
        body = _optional_parts(form)
        if whole_word or form in WORD_BOUND_FORMS:
            parts.append(f"{prefix}{_NOT_WORD_BEFORE}{body}{_NOT_WORD_AFTER}")
        else:
            parts.append(prefix + body)
    return "(?i)(?:" + "|".join(parts) + ")"


def strip_country(c: Column | str, countries=COUNTRIES, whole_word: bool = False) -> Column:
    """``clean_string``, then delete country names anywhere (Unicode case folding), then trim.

    This is the ``name_cleaned`` column. ``whole_word=True`` deletes only whole words.
    """
    return trim_spaces(F.regexp_replace(clean_string(c), country_pattern(countries, whole_word), ""))


def strip_legal_suffix(c: Column | str, forms=LEGAL_FORMS, whole_word: bool = False) -> Column:
    """``clean_string``, then delete legal forms (with an optional leading comma and spaces)."""
    return trim_spaces(F.regexp_replace(clean_string(c), legal_form_pattern(forms, whole_word), ""))


def clean_agent_name(c: Column | str, brand: str = AGENT_BRAND, collapse_to_brand: bool = False) -> Column:
    """Country-stripped name, cut before the first hyphen when it names the brand agent.

    The test runs on the cleaned name, where hyphens are already spaces, so by default the
    branch never fires and the result equals ``strip_country``. ``collapse_to_brand=True`` tests
    the raw name instead and returns the brand itself.
    """
    cleaned = strip_country(c)
    if collapse_to_brand:
        hit = F.lower(_col(c)).contains("- " + brand)
        return F.when(hit, F.lit(brand)).otherwise(cleaned)
    hit = F.lower(cleaned).contains("- " + brand)
    return F.when(hit, trim_spaces(F.substring_index(cleaned, "-", 1))).otherwise(cleaned)


def name_words(c: Column | str, min_len: int = 3) -> Column:
    """Split on single spaces, keep pieces of at least ``min_len`` code points, sort."""
    pieces = F.split(_col(c), " ", -1)
    return F.array_sort(F.filter(pieces, lambda w: F.char_length(w) >= min_len))


def longest_word(words: Column | str) -> Column:
    """Word with the most code points; ties go to the smallest; '' when there is none."""
    ranked = F.transform(_col(words), lambda w: F.struct((-F.char_length(w)).alias("k"), w.alias("w")))
    return F.coalesce(F.array_min(ranked).getField("w"), F.lit(""))


def shortest_word(words: Column | str) -> Column:
    """Word with the fewest code points; ties go to the smallest; '' when there is none."""
    ranked = F.transform(_col(words), lambda w: F.struct(F.char_length(w).alias("k"), w.alias("w")))
    return F.coalesce(F.array_min(ranked).getField("w"), F.lit(""))
