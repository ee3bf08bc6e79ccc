"""When reviews were written: dense runs of them, and days on which ratings shifted.

A product or reviewer may have a large share of all reviews. Reviews are
therefore counted per second or day first, and windows run within a day or over
one row per day, so no task sees all reviews of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.parsing import lenient_int, utc_date, written_seconds
from reviewscope.functions.text import rating_label
from reviewscope.session import materialize
from reviewscope.sources.feed import FEED_ORDER
from reviewscope.sources.tables import latest_per_key

BURST_REVIEWS = 5


def review_facts(feed: DataFrame) -> DataFrame:
    """The kept record of each review without its text.

    ``written`` is in Unix seconds, and null if unusable; ``score`` is the parsed
    star rating.
    """
    records = feed.select(
        lenient_int(F.col("id"), "bigint").alias("id"),
        *FEED_ORDER,
        "product_id",
        "user_id",
        lenient_int(F.col("score"), "int").alias("score"),
        written_seconds(F.col("review_time"), F.col("landed_at")).alias("written"),
    )
    return latest_per_key(records, ["id"], FEED_ORDER, ["id", "product_id", "user_id", "score", "written"])


def review_bursts(facts: DataFrame, least_reviews: int = BURST_REVIEWS) -> DataFrame:
    """Unusually dense runs of reviews of a product or by a reviewer.

    In a burst, each review follows the one before after at most half the median
    gap between the group's reviews. Reviews without a usable time are left out.
    """
    group, of_day = ["kind", "code"], ["kind", "code", "day"]
    kinds = F.array(
        F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("code")),
        F.struct(F.lit("reviewer").alias("kind"), F.col("user_id").alias("code")),
    )
    seconds = (
        facts.where("written is not null")
        .select("written", rating_label(F.col("score")).alias("positive"), F.inline(kinds))
        .where("code is not null")
        .groupBy(*group, "written")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("positive").alias("n_positive"))
        .withColumn("day", F.floor(F.col("written") / 86_400))
    )
    in_day = Window.partitionBy(*of_day).orderBy("written")
    days_before = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = lambda rows, value: rows.groupBy(*of_day).agg(F.max(value).alias("_own")).select(
        *of_day, F.last("_own", ignorenulls=True).over(days_before).alias("carried")
    )
    previous = F.coalesce(F.lag("written").over(in_day), F.col("carried"))
    gaps = materialize(
        seconds.join(carried(seconds, "written"), of_day).withColumn("gap", F.col("written") - previous).drop("carried")
    )
    # Reviews of the same second have gaps of 0. Different gaps add up to the group's whole time span,
    # so there are at most some 60,000 of them, which the exact median counts.
    zero, once = F.lit(0).cast("bigint").alias("gap"), F.lit(1).cast("bigint").alias("times")
    counted = F.array(F.struct("gap", once), F.struct(zero, (F.col("n") - 1).alias("times")))
    medians = (
        gaps.select(*group, F.inline(counted)).groupBy(*group).agg((F.percentile("gap", 0.5, F.col("times")) / 2).alias("most"))
    )
    limits = gaps.select(*of_day).distinct().join(medians, group)
    opened = F.when(F.col("gap").isNull() | (F.col("gap") > F.col("most")), F.col("written"))
    runs = gaps.join(limits, of_day).withColumn("opened", opened)
    started = F.coalesce(F.last("opened", ignorenulls=True).over(in_day), F.col("carried"))
    return (
        runs.join(carried(runs, "opened"), of_day)
        .withColumn("started", started)
        .groupBy(*group, "started")
        .agg(F.max("written").alias("ended"), F.sum("n").alias("n_reviews"), F.sum("n_positive").alias("n_positive"))
        .where(F.col("n_reviews") >= least_reviews)
        .select(
            *group,
            F.timestamp_seconds("started").alias("started_at"),
            F.timestamp_seconds("ended").alias("ended_at"),
            "n_reviews",
            "n_positive",
        )
    )


def sentiment_change_points(facts: DataFrame) -> DataFrame:
    """The day on which each product's star ratings shifted most.

    ``shift`` compares the mean rating from that day on with the mean before it,
    in standard errors, had nothing changed. The earliest of equal shifts counts.
    Products with one day or one rating have no row.
    """
    score = F.col("score").cast("bigint")
    daily = (
        facts.where("product_id is not null and written is not null and score between 1 and 5")
        .groupBy("product_id", utc_date(F.col("written")).alias("change_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("stars"), F.sum(score * score).alias("squares"))
    )
    whole = Window.partitionBy("product_id")  # a row per day
    earlier = whole.orderBy("change_day").rowsBetween(Window.unboundedPreceding, -1)
    exact = lambda column: F.col(column).cast("decimal(19,0)")  # equal means must differ by exactly 0
    sums = daily.select(
        "product_id",
        "change_day",
        F.sum("n").over(earlier).alias("n_before"),
        F.sum("stars").over(earlier).alias("stars_before"),
        *[F.sum(c).over(whole).alias(c) for c in ("n", "stars", "squares")],
    )
    candidates = sums.withColumns({"n_after": F.col("n") - F.col("n_before"), "stars_after": F.col("stars") - F.col("stars_before")})
    apart = (exact("stars_after") * exact("n_before") - exact("stars_before") * exact("n_after")).cast("double")
    spread = (exact("n") * exact("squares") - exact("stars") * exact("stars")).cast("double")
    weight = F.col("n_before").cast("double") * F.col("n_after")
    return (
        candidates.where("n_before > 0")
        .withColumn("spread", spread)
        .where("spread > 0")
        .withColumn("shift", apart * F.sqrt(F.col("n") / weight / F.col("spread")))
        .withColumn("greatest", F.max(F.abs("shift")).over(whole))
        .where(F.abs("shift") >= F.col("greatest") * (1 - 1e-9))
        .groupBy("product_id")
        .agg(F.min_by(F.struct("change_day", "n_before", "n_after", "stars_before", "stars_after", "shift"), "change_day").alias("_"))
        .select("product_id", "_.*")
        .select(
            "product_id",
            "change_day",
            "n_before",
            "n_after",
            (F.col("stars_before") / F.col("n_before")).alias("mean_before"),
            (F.col("stars_after") / F.col("n_after")).alias("mean_after"),
            "shift",
        )
    )
