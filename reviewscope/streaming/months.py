"""Monthly review counts kept up to date while files land.

A review counts once, in the month in which its first record says that it was
written. It is late if that record landed a week or more after the month's end.
A watermark would drop such reviews; here every batch appends the first records
of its ids to a log (see ``EpochTables``), and readers take the first one per id.
So late reviews count however old they are, and neither the cut into batches nor
a restart changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewscope.functions.parsing import lenient_int, utc_date, written_seconds
from reviewscope.functions.text import rating_label
from reviewscope.sources.feed import FEED_ORDER
from reviewscope.sources.tables import latest_per_key
from reviewscope.streaming.epochs import EpochTables
from reviewscope.streaming.ingest import _start, landing_stream

DAYS_OPEN = 7


def first_records(records: DataFrame) -> DataFrame:
    """The first record of each review in feed order, with its ``month`` and whether it was ``late`` and ``positive``.

    Reviews without a usable time have a null month, which never closes.
    """
    month = F.trunc(utc_date(written_seconds(F.col("review_time"), F.col("landed_at"))), "month")
    closed = F.date_add(F.add_months("month", 1), DAYS_OPEN)
    small = records.select(
        lenient_int(F.col("id"), "bigint").alias("id"),
        *FEED_ORDER,
        month.alias("month"),
        rating_label(lenient_int(F.col("score"), "int")).alias("positive"),
    ).withColumn("late", F.coalesce(utc_date(F.unix_seconds("landed_at")) >= closed, F.lit(False)))
    return latest_per_key(small, ["id"], FEED_ORDER, earliest=True)


def stream_monthly_reviews(
    spark: SparkSession,
    landing_dir: str,
    state_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; the first records of each batch go under ``state_root``."""
    tables = EpochTables(spark, state_root)

    def append(batch: DataFrame, epoch: int) -> None:
        tables.write("first_records", first_records(batch), epoch)

    return _start(landing_stream(spark, landing_dir, files_per_batch), append, checkpoint, available_now)


def compact_months(spark: SparkSession, state_root: str) -> None:
    """Merge the stream's log into one row per review; run it between streams or beside them."""
    EpochTables(spark, state_root).compact("first_records", ["id"], FEED_ORDER, earliest=True)


def streamed_months(spark: SparkSession, state_root: str) -> DataFrame:
    """Reviews per month so far: those on time, those that came after the month was closed, and the positive ones."""
    rows = EpochTables(spark, state_root).read_all("first_records")
    if rows is None:
        raise RuntimeError(f"no reviews under {state_root}; has the stream processed a file?")
    return (
        latest_per_key(rows, ["id"], FEED_ORDER, ["id", "month", "late", "positive"], earliest=True)
        .groupBy("month")
        .agg(
            F.count_if(~F.col("late")).alias("n_on_time"),
            F.count_if("late").alias("n_late"),
            F.sum("positive").alias("n_positive"),
        )
    )
