"""Keyed hashes for reproducible, layout-independent splits and samples.

``randomSplit`` and ``sample`` depend on how rows are partitioned and ordered,
so a rerun on a different layout gives different sides. Here a row's side is a
pure function of its id: the first eight hex digits of
``md5('<purpose>:<seed>:<id>')`` read as an integer. It is an ordinary filter,
so it pushes down like any other predicate and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PURPOSE = "split"
TEST_FROM = 8_000  # of 10,000 slots; slots 8,000..9,999 are the test side
SLOTS = 10_000


def _hash32(id_col: Column, purpose: str, seed: int) -> Column:
    key = F.concat(F.lit(f"{purpose}:{seed}:"), id_col.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def slot(id_col, purpose: str = SPLIT_PURPOSE, seed: int = 0) -> Column:
    """The row's slot in 0..9,999."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(_hash32(c, purpose, seed), F.lit(SLOTS))


def is_test(id_col, purpose: str = SPLIT_PURPOSE, seed: int = 0, test_from: int = TEST_FROM) -> Column:
    """True on the test side (about 20% of ids by default)."""
    return slot(id_col, purpose, seed) >= F.lit(test_from)


def side(id_col, purpose: str = SPLIT_PURPOSE, seed: int = 0) -> Column:
    return F.when(is_test(id_col, purpose, seed), F.lit("test")).otherwise(F.lit("train"))


def uniform(id_col, purpose: str, seed: int = 0) -> Column:
    """A reproducible number in [0, 1) per id, for Bernoulli sampling."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return _hash32(c, purpose, seed).cast("double") / F.lit(float(2**32))
