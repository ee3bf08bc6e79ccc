"""Readers for delivered review records.

A delivered record carries every field as text, exactly as written in the CSV
file, plus where it came from (file, line) and when the file landed. The
Parquet feed table keeps that shape; CSV files are read into the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a delivered record as stored in the feed table.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("profile_name", T.StringType()),
        T.StructField("helpfulness_numerator", T.StringType()),
        T.StructField("helpfulness_denominator", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("review_time", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# CSV header names of the review export and the feed columns they fill.
CSV_HEADER_TO_FEED = {
    "Id": "id",
    "ProductId": "product_id",
    "UserId": "user_id",
    "ProfileName": "profile_name",
    "HelpfulnessNumerator": "helpfulness_numerator",
    "HelpfulnessDenominator": "helpfulness_denominator",
    "Score": "score",
    "Time": "review_time",
    "Summary": "summary",
    "Text": "text",
}

# Feed order: files by landing time, then by name; records by line.
FEED_ORDER = ("landed_at", "file_name", "line_no")


def read_review_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet feed table with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_review_csv(spark: SparkSession, path: str, multi_line: bool = True, most_columns: int = 100) -> DataFrame:
    """Read delivered CSV files into the feed shape.

    Fields are picked by header name, file by file, and kept as text; other
    columns are ignored and missing ones are null. Headers are found by the job
    that reads the records, so neither the plan nor the driver's work grows with
    the number of files. A file may have up to ``most_columns`` columns. Quoted
    fields may hold commas, doubled quotes and newlines (``multi_line``; each file
    is then read by one task, so callers with single-line files can turn it off).
    ``line_no`` is the record's ordinal within its file, the header being 1;
    ``landed_at`` is the file's modification time.
    """
    options = {"multiLine": multi_line, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    cells = [f"_c{at}" for at in range(most_columns)]
    records = (
        spark.read.options(**options)
        .schema(", ".join(f"{cell} string" for cell in cells))
        .csv(path)
        .select(
            F.array(*cells).alias("cells"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("ordinal"),
        )
    )
    # A block is the part of a file that one task reads in order; a file has few of them.
    in_order = Window.partitionBy("file_path").orderBy("block")
    blocks = (
        records.groupBy("file_path", "block")
        .agg(F.min("ordinal").alias("first"), F.count(F.lit(1)).alias("n"), F.min_by("cells", "ordinal").alias("header"))
        .select(
            "file_path",
            "block",
            F.first("header").over(in_order).alias("header"),
            (F.sum("n").over(in_order) - F.col("n") - F.col("first") + 1).alias("shift"),
        )
    )
    picked = [
        F.get("cells", F.array_position("header", name).cast("int") - 1).alias(feed) for name, feed in CSV_HEADER_TO_FEED.items()
    ]
    return (
        records.join(blocks, ["file_path", "block"])
        .withColumn("line_no", F.col("ordinal") + F.col("shift"))
        .where("line_no > 1")
        .select(*picked, "file_name", "line_no", "landed_at")
    )
