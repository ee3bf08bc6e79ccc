"""Cleaning, length buckets, labels and the profiles built on them.

``clean_reviews`` and ``label_reviews`` are pure projections: they run in the
same stage as the scan that feeds them and never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.text import (
    DEFAULT_BOUNDS,
    DEFAULT_THRESHOLD,
    clean_text,
    length_bucket,
    lowercase,
    rating_label,
    sentiment_text,
    strip_html_tags,
    strip_symbols,
    text_length,
)
from reviewscope.operators.ingest import parse_records
from reviewscope.sources.feed import FEED_ORDER
from reviewscope.sources.tables import latest_per_key

CLEANED_COLUMNS = ("id", "score", "clean_text", "clean_text_length", "length_bucket")
LABEL_COLUMNS = ("id", "rating_label", "sentiment_text")
BUCKETS = ("short", "medium", "long")


def clean_reviews(
    reviews_raw: DataFrame, bounds: tuple[int, int] = DEFAULT_BOUNDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Cleaned text, its length and length bucket for every review; none is dropped. ``keep`` names more columns."""
    cleaned = clean_text(F.col("text"))
    return reviews_raw.select("id", "score", cleaned.alias("clean_text"), *keep).select(
        "id",
        "score",
        "clean_text",
        text_length(F.col("clean_text")).alias("clean_text_length"),
        length_bucket(text_length(F.col("clean_text")), bounds).alias("length_bucket"),
        *keep,
    )


def label_reviews(
    reviews_cleaned: DataFrame, threshold: int = DEFAULT_THRESHOLD, keep: Sequence[str] = ()
) -> DataFrame:
    """Binary sentiment label and word from the star score, for every review. ``keep`` names more columns."""
    return reviews_cleaned.select(
        "id",
        rating_label(F.col("score"), threshold).alias("rating_label"),
        sentiment_text(F.col("score"), threshold).alias("sentiment_text"),
        *keep,
    )


def review_measures(
    feed: DataFrame, threshold: int = DEFAULT_THRESHOLD, bounds: tuple[int, int] = DEFAULT_BOUNDS
) -> DataFrame:
    """Label, raw and cleaned text length and length bucket of every review, straight from its delivered records.

    They are worked out record by record, before repeated ids collapse, so the
    text is never shuffled.
    """
    length = F.col("clean_text_length")
    records = parse_records(feed).withColumn("clean_text_length", text_length(clean_text(F.col("text"))))
    small = records.select(
        "id",
        *FEED_ORDER,
        rating_label(F.col("score"), threshold).alias("rating_label"),
        "text_length",
        "clean_text_length",
        length_bucket(length, bounds).alias("length_bucket"),
    )
    columns = ["id", "rating_label", "text_length", "clean_text_length", "length_bucket"]
    return latest_per_key(small, ["id"], FEED_ORDER, columns)


def review_truth(
    feed: DataFrame, threshold: int = DEFAULT_THRESHOLD, bounds: tuple[int, int] = DEFAULT_BOUNDS
) -> DataFrame:
    """(id, rating_label, length_bucket) of every review."""
    return review_measures(feed, threshold, bounds).select("id", "rating_label", "length_bucket")


def text_digests(feed: DataFrame) -> DataFrame:
    """(id, digest) of every review: a SHA-256 that is equal for equal cleaned texts, without a shuffle of text."""
    digest = F.sha2(clean_text(F.col("text")), 256)
    return latest_per_key(parse_records(feed).withColumn("digest", digest), ["id"], FEED_ORDER, ["id", "digest"])


def stripped_tags(reviews_raw: DataFrame) -> DataFrame:
    """Raw text with every markup tag replaced by one space, nothing else changed."""
    return reviews_raw.select("id", strip_html_tags(F.coalesce("text", F.lit(""))).alias("stripped"))


def stripped_symbols(reviews_raw: DataFrame) -> DataFrame:
    """Lowercased raw text with every non a-z/0-9/white-space character replaced by a space."""
    return reviews_raw.select(
        "id", strip_symbols(lowercase(F.coalesce("text", F.lit("")))).alias("symbols_stripped")
    )


def length_bucket_counts(measures: DataFrame) -> DataFrame:
    """Reviews and cleaned-length range per length bucket."""
    return measures.groupBy("length_bucket").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.min("clean_text_length").alias("min_length"),
        F.max("clean_text_length").alias("max_length"),
    )


def bucket_label_profile(measures: DataFrame) -> DataFrame:
    """Class balance and cleaned-length range per length bucket."""
    return measures.groupBy("length_bucket").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("rating_label").cast("bigint").alias("n_positive"),
        (F.sum("rating_label") / F.count(F.lit(1))).cast("double").alias("positive_share"),
        F.min("clean_text_length").alias("min_clean_length"),
        F.max("clean_text_length").alias("max_clean_length"),
    )


def approx_length_quantiles(measures: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of raw and cleaned length per bucket.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so a bucket holding most reviews costs no more memory than
    a small one.
    """
    qs = F.array(F.lit(0.5), F.lit(0.9))
    agg = measures.groupBy("length_bucket").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.percentile_approx("clean_text_length", qs, accuracy).alias("clean_q"),
        F.percentile_approx("text_length", qs, accuracy).alias("raw_q"),
    )
    return agg.select(
        "length_bucket",
        "n_reviews",
        F.col("clean_q")[0].alias("clean_p50"),
        F.col("clean_q")[1].alias("clean_p90"),
        F.col("raw_q")[0].alias("raw_p50"),
        F.col("raw_q")[1].alias("raw_p90"),
    )
