"""Linkage settings for company records: blocking rules and comparisons.

A new identifier or provider is a change here, not in the operators: rules name the columns
that must agree, comparisons name a column and its similarity bands.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class BlockingRule:
    """Two records are a candidate pair when all ``columns`` are non-NULL and equal."""
    name: str
    columns: tuple[str, ...]
    non_empty: bool = False  # also require the shared value to differ from ''


@dataclass(frozen=True)
class Comparison:
    """Agreement levels of one column: -1 either NULL, ``top`` equal, then Jaro-Winkler bands
    from the strictest down to 1, and 0 for anything else."""
    column: str
    thresholds: tuple[float, ...]
    labels: tuple[str, ...] = field(default=())

    @property
    def top(self) -> int:
        return len(self.thresholds) + 1

    @property
    def levels(self) -> list[int]:
        return list(range(self.top + 1))

    def level_label(self, level: int) -> str:
        if level == self.top:
            return "exact"
        if level == 0:
            return "other"
        if level < 0:
            return "null"
        return f"jaro_winkler >= {self.thresholds[self.top - 1 - level]:.2f}"


PROVIDER_KEY = ("data_provider_origin_id", "data_provider_company_id")

# Candidate blocking rules, in order; a pair's match_key is the first rule that holds.
CANDIDATE_RULES = (
    BlockingRule("domain", ("domain",)),
    BlockingRule("url", ("url",)),
    BlockingRule("host", ("host",)),
    BlockingRule("linkedin_slug", ("linkedin_slug",)),
    BlockingRule("provider_key", PROVIDER_KEY),
    BlockingRule("domain_without_tld", ("domain_without_tld",)),
)

# Deterministic rules: a shared non-empty identifier or the same provider key.
EXACT_RULES = (
    BlockingRule("domain", ("domain",), non_empty=True),
    BlockingRule("url", ("url",), non_empty=True),
    BlockingRule("host", ("host",), non_empty=True),
    BlockingRule("linkedin_slug", ("linkedin_slug",), non_empty=True),
    BlockingRule("provider_key", PROVIDER_KEY),
)

# Similarity bands, strictest first: level top-1 for the first threshold, down to level 1.
IDENTIFIER_BANDS = (0.92, 0.88, 0.70)
NAME_BANDS = (0.98, 0.95, 0.90, 0.85)

COMPARISONS = (
    Comparison("url", IDENTIFIER_BANDS),
    Comparison("host", IDENTIFIER_BANDS),
    Comparison("linkedin_slug", IDENTIFIER_BANDS),
    Comparison("name_cleaned", NAME_BANDS),
    Comparison("domain", IDENTIFIER_BANDS),
)
COMPARED_COLUMNS = tuple(c.column for c in COMPARISONS)

# Training and scoring parameters.
DETERMINISTIC_RECALL = 0.75
MAX_SAMPLED_PAIRS = 100_000
EM_MAX_ROUNDS = 25
EM_TOLERANCE = 1e-4
M_FLOOR = 1e-6
MIN_MATCH_WEIGHT = -4.0
CLUSTER_THRESHOLD = 0.8
PRIOR_CLAMP = 1e-12

# Blocking joins cut the records of a hot key into slices of about this many rows and pair every
# two slices by themselves, so one hot key spreads over many tasks.
SLICE_ROWS = 2_000

# Parquet codec of company records, which are mostly short text: a third smaller than with snappy.
RECORD_COMPRESSION = "zstd"


def comparison(column: str) -> Comparison:
    for c in COMPARISONS:
        if c.column == column:
            return c
    raise KeyError(column)
