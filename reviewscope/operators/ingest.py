"""Turning delivered records into the keyed raw review table.

Parsing is a projection (no shuffle). Collapsing repeated ids is one hash
aggregation on the parsed id that keeps the record last in feed order; it
reduces map-side, so resends and edits of a popular id, or the single id 0
that every unparsable id becomes, never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.parsing import is_plain_integer, lenient_int, trim_blanks
from reviewscope.functions.text import rating_label, sentiment_text, text_length
from reviewscope.sources.feed import FEED_ORDER
from reviewscope.sources.tables import latest_per_key

RAW_COLUMNS = (
    "id",
    "score",
    "helpfulnessnumerator",
    "helpfulnessdenominator",
    "text",
    "text_length",
)

# Feed field, parsed column and integer type of each numeric field.
NUMERIC_FIELDS = (
    ("id", "id", "bigint"),
    ("score", "score", "int"),
    ("helpfulness_numerator", "helpfulnessnumerator", "int"),
    ("helpfulness_denominator", "helpfulnessdenominator", "int"),
)

DEFAULT_INGEST_LIMIT = 50_000


def parse_records(feed: DataFrame) -> DataFrame:
    """Type every delivered record; repeated ids and copies are all kept.

    Numbers follow the lenient rule (bad values give 0), null text becomes
    the empty string and ``text_length`` counts code points.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return feed.select(
        "file_name",
        "line_no",
        "landed_at",
        *[lenient_int(F.col(src), typ).alias(dst) for src, dst, typ in NUMERIC_FIELDS],
        text.alias("text"),
        text_length(text).alias("text_length"),
    )


def ingest_reviews(feed: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """The raw review table: one row per parsed id, the record last in feed order winning.

    ``columns`` restricts the result; the text is neither read nor shuffled unless it is among them.
    """
    return latest_per_key(parse_records(feed), ["id"], FEED_ORDER, columns)


def first_records(feed: DataFrame, n: int = DEFAULT_INGEST_LIMIT, lines_per_block: int = 1 << 16) -> DataFrame:
    """The first ``n`` delivered records in feed order, copies counted.

    Ordering every record globally would funnel the feed through one task,
    so the cut is found on counts instead: first on those of landing days, then
    on those of the files that landed on the day that crosses ``n``. Days and
    files before the crossing ones are taken whole, and the crossing file is cut
    at the line of its remaining-th record.

    Inside the crossing file, copies of a line (rows equal in file and line)
    collapse into one row with a count, and the running count of records
    before each line is a two-level prefix sum: per block of
    ``lines_per_block`` line numbers, then per line inside its block. No
    task sees more than one block's distinct lines, however large the file
    or however many copies a line has. The kept copies are re-created from
    the count, at most ``n`` rows.
    """
    file_key = ["landed_at", "file_name"]
    files = feed.groupBy(*file_key).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_day", F.to_date("landed_at"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = (
        files.groupBy("_day")
        .agg(F.sum("n_rows").alias("_day_rows"))
        .withColumn("_day_before", F.coalesce(F.sum("_day_rows").over(earlier_days), F.lit(0)))
        .where(F.col("_day_before") < n)
        .drop("_day_rows")
    )
    earlier_files = Window.partitionBy("_day").orderBy(*file_key).rowsBetween(Window.unboundedPreceding, -1)
    files = (
        files.join(days, "_day")
        .withColumn("before", F.col("_day_before") + F.coalesce(F.sum("n_rows").over(earlier_files), F.lit(0)))
        .withColumn("upto", F.col("before") + F.col("n_rows"))
    )
    # Files wholly inside the limit, and the one file (if any) that crosses it.
    whole = files.where(F.col("upto") <= n).select(*file_key)
    crossing = files.where((F.col("before") < n) & (F.col("upto") > n)).select(
        *file_key, (F.lit(n) - F.col("before")).alias("remaining")
    )
    head = feed.join(whole, file_key, "left_semi")

    others = [c for c in feed.columns if c not in (*file_key, "line_no")]
    lines = (
        feed.join(F.broadcast(crossing), file_key)  # one row at most
        .groupBy(*file_key, "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("remaining").alias("remaining"),
            F.first(F.struct(*[F.col(c) for c in others])).alias("_row"),
        )
        .withColumn("_block", F.floor(F.col("line_no") / F.lit(lines_per_block)))
    )
    blocks = lines.groupBy(*file_key, "_block").agg(
        F.sum("copies").alias("_block_rows"), F.first("remaining").alias("remaining")
    )
    earlier_blocks = Window.partitionBy(*file_key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocks.withColumn("_block_before", F.coalesce(F.sum("_block_rows").over(earlier_blocks), F.lit(0)))
        .where(F.col("_block_before") < F.col("remaining"))
        .select(*file_key, "_block", "_block_before")
    )
    earlier_lines = Window.partitionBy(*file_key, "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    kept = (
        lines.join(blocks, [*file_key, "_block"])
        .withColumn(
            "_before", F.col("_block_before") + F.coalesce(F.sum("copies").over(earlier_lines), F.lit(0))
        )
        .withColumn("_keep", F.least(F.col("copies"), F.col("remaining") - F.col("_before")))
        .where(F.col("_keep") > 0)
    )
    cut = kept.select(*file_key, "line_no", F.explode(F.array_repeat("_row", F.col("_keep").cast("int"))).alias("_r"))
    cut = cut.select(*file_key, "line_no", *[F.col(f"_r.{c}").alias(c) for c in others])
    return head.unionByName(cut).select(*feed.columns)


def ingest_limit(feed: DataFrame, n: int = DEFAULT_INGEST_LIMIT) -> DataFrame:
    """Ingest only the first ``n`` records in feed order, then collapse ids."""
    return ingest_reviews(first_records(feed, n))


def repeated_review_ids(feed: DataFrame) -> DataFrame:
    """Parsed review ids delivered more than once, and what the keyed ingest did with them.

    Per id: records (copies included), distinct deliveries (file and line),
    distinct texts, the first and the latest record in feed order (the
    latest is the one ingest keeps), and whether the text changed between
    deliveries. Ids that fail to parse all become 0 and show up here as one
    large group. Every count is a grouped aggregate with map-side partials,
    so a hot id costs no more than any other.
    """
    parsed = parse_records(feed).withColumn("text", F.sha2("text", 256))
    order = F.struct(*[F.col(c) for c in FEED_ORDER])
    where = F.struct("file_name", "line_no")
    per_id = parsed.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("file_name", "line_no").alias("n_deliveries"),
        F.count_distinct("text").alias("n_texts"),
        F.min_by(where, order).alias("_first"),
        F.max_by(where, order).alias("_latest"),
    )
    return per_id.where(F.col("n_records") > 1).select(
        "id",
        "n_records",
        "n_deliveries",
        "n_texts",
        F.col("_first.file_name").alias("first_file_name"),
        F.col("_first.line_no").alias("first_line_no"),
        F.col("_latest.file_name").alias("latest_file_name"),
        F.col("_latest.line_no").alias("latest_line_no"),
        (F.col("n_texts") > 1).alias("text_changed"),
    )


def _numeric_values(feed: DataFrame) -> DataFrame:
    """One row per (feed row, numeric field) holding the raw text value."""
    pairs = F.array(
        *[
            F.struct(F.lit(src).alias("field"), F.col(src).alias("raw_value"), F.lit(typ).alias("typ"))
            for src, _dst, typ in NUMERIC_FIELDS
        ]
    )
    return feed.select(F.inline(pairs))


def lenient_int_profile(feed: DataFrame) -> DataFrame:
    """Every distinct raw numeric value of the feed, its parsed integer and how often it occurs."""
    values = _numeric_values(feed)
    counted = values.groupBy("raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        "raw_value", lenient_int(F.col("raw_value"), "bigint").alias("parsed"), "n_rows"
    )


def feed_validation_report(feed: DataFrame) -> DataFrame:
    """Per numeric field: records, nulls, unparsable values and values that ingest as 0.

    One pass over the feed computes all counts; the per-field rows come from
    unpivoting that single aggregate row.
    """
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for src, _dst, typ in NUMERIC_FIELDS:
        c = F.col(src)
        aggs += [
            F.count_if(c.isNull()).alias(f"{src}__null"),
            F.count_if(c.isNotNull() & ~is_plain_integer(c, typ)).alias(f"{src}__bad"),
            F.count_if(lenient_int(c, typ) == 0).alias(f"{src}__zero"),
        ]
    totals = feed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(src).alias("field"),
                F.col("n_records").alias("n_records"),
                F.col(f"{src}__null").alias("n_null"),
                F.col(f"{src}__bad").alias("n_unparsable"),
                F.col(f"{src}__zero").alias("n_zero"),
            )
            for src, _dst, _typ in NUMERIC_FIELDS
        ]
    )
    return totals.select(F.inline(rows))


def rating_label_profile(feed: DataFrame, threshold: int = 3) -> DataFrame:
    """Every distinct raw score value, its parsed score, label, sentiment word and frequency."""
    counted = feed.groupBy(F.col("score").alias("raw_score")).agg(F.count(F.lit(1)).alias("n_rows"))
    score = lenient_int(F.col("raw_score"), "int")
    return counted.select(
        "raw_score",
        score.alias("score"),
        rating_label(score, threshold).alias("rating_label"),
        sentiment_text(score, threshold).alias("sentiment_text"),
        "n_rows",
    )


__all__ = [
    "RAW_COLUMNS",
    "NUMERIC_FIELDS",
    "parse_records",
    "ingest_reviews",
    "first_records",
    "ingest_limit",
    "lenient_int_profile",
    "feed_validation_report",
    "rating_label_profile",
    "trim_blanks",
]
