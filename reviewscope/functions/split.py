"""Seeded, layout-independent train/test assignment.

``randomSplit`` depends on partitioning, so two variants of the same reviews
could get different test sets. Instead each id is hashed on its own: the
first 8 hex digits of ``md5('<seed>:<id>')`` as an unsigned integer, modulo
100; values at or above ``100 - test_percent`` are test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TEST_PERCENT = 20


def split_bucket(id_col: Column, seed: int = DEFAULT_SEED) -> Column:
    """0..99 from the seeded MD5 of the id's decimal text."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def split_of(
    id_col: Column, seed: int = DEFAULT_SEED, test_percent: int = DEFAULT_TEST_PERCENT
) -> Column:
    """'test' or 'train' for each id."""
    return F.when(split_bucket(id_col, seed) >= 100 - test_percent, F.lit("test")).otherwise(
        F.lit("train")
    )
