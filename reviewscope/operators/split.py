"""Train/test assignment and its per-bucket profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.split import DEFAULT_SEED, DEFAULT_TEST_PERCENT, split_of


def train_test_split(
    ids: DataFrame, seed: int = DEFAULT_SEED, test_percent: int = DEFAULT_TEST_PERCENT
) -> DataFrame:
    """(id, split) for every id; the split depends only on the id and the seed."""
    return ids.select("id", split_of(F.col("id"), seed, test_percent).alias("split"))


def split_profile(
    truth: DataFrame, seed: int = DEFAULT_SEED, test_percent: int = DEFAULT_TEST_PERCENT
) -> DataFrame:
    """Reviews and positives per split and length bucket."""
    return (
        truth.withColumn("split", split_of(F.col("id"), seed, test_percent))
        .groupBy("split", "length_bucket")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum("rating_label").cast("bigint").alias("n_positive"),
        )
    )
