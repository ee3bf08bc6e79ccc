"""How far ratings, predictions and metrics can be relied on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.metrics import F1_EPSILON
from reviewscope.functions.parsing import lenient_int
from reviewscope.functions.text import rating_label
from reviewscope.operators.evaluation import SLICE_KEYS, with_metrics
from reviewscope.session import materialize
from reviewscope.sources.feed import FEED_ORDER
from reviewscope.sources.tables import latest_per_key

#: Resamples per slice, and the share of them left out at either end.
DRAWS = 20_000
TAIL = 0.025


def reviewer_trust(facts: DataFrame, rounds: int = 20) -> DataFrame:
    """Trust in each reviewer, from 0 to 1, by how well their stars agree with those of trusted reviewers.

    In each round, a product's verdict is the mean of its stars weighted by trust,
    and a reviewer's trust is 1 / (1 + their mean squared distance from the
    verdicts). Everyone starts with a trust of 1.
    """
    used = facts.where("user_id is not null and product_id is not null and score between 1 and 5")
    stars = materialize(used.groupBy("user_id", "product_id", "score").agg(F.count(F.lit(1)).alias("n")))
    trusted = stars.withColumn("trust", F.lit(1.0))
    weight, apart = F.col("n") * F.col("trust"), F.col("score") - F.col("verdict")
    for done in range(1, rounds + 1):
        verdicts = trusted.groupBy("product_id").agg((F.sum(weight * F.col("score")) / F.sum(weight)).alias("verdict"))
        error = F.sum(F.col("n") * apart * apart) / F.sum("n")
        trust = stars.join(verdicts, "product_id").groupBy("user_id").agg(F.sum("n").alias("n_reviews"), (1 / (1 + error)).alias("trust"))
        if done % 5 == 0:
            trust = materialize(trust)  # so that plans stay short and a lost executor repeats few rounds
        trusted = stars.join(trust.drop("n_reviews"), "user_id")
    return trust


def versions_when_scored(predictions: DataFrame, feed: DataFrame) -> DataFrame:
    """Each prediction judged by the review version that was current when it was made, and by today's.

    A review's versions are its delivered records; the last one in feed order that
    landed no later than ``scored_at`` was current. Both tables are sorted by time
    within a review, and texts take part as checksums. Columns of the version are
    null if the review landed later. Predictions of unknown reviews and those
    other than 0 and 1 are left out; repeated rows count once.
    """
    records = feed.select(
        lenient_int(F.col("id"), "bigint").alias("id"),
        *FEED_ORDER,
        rating_label(lenient_int(F.col("score"), "int")).alias("label"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text"),
    )
    versions = latest_per_key(records, ["id", "landed_at"], FEED_ORDER, ["id", "landed_at", "label", "text"])
    made = F.struct("model_name", "data_type", "scored_at", "prediction")
    scores = predictions.where(F.col("prediction").isin(0, 1)).select("id", F.col("scored_at").alias("at"), made.alias("made")).distinct()
    events = versions.select("id", F.col("landed_at").alias("at"), F.struct("landed_at", "label", "text").alias("version"))
    whole = Window.partitionBy("id")  # a row per landing and per prediction of one review
    so_far = whole.orderBy("at", F.col("made").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    judged = (
        events.unionByName(scores, allowMissingColumns=True)
        .select("id", "made", F.last("version", ignorenulls=True).over(so_far).alias("then"), F.max("version").over(whole).alias("now"))
        .where("made is not null and now is not null")
    )
    return judged.select(
        "made.model_name",
        "made.data_type",
        "id",
        "made.scored_at",
        "made.prediction",
        F.col("then.landed_at").alias("version_landed_at"),
        F.col("then.label").alias("label_then"),
        F.col("now.label").alias("label_now"),
        (F.col("then.text") != F.col("now.text")).alias("text_changed"),
        (F.col("made.prediction") == F.col("then.label")).alias("right_then"),
        (F.col("made.prediction") == F.col("now.label")).alias("right_now"),
    )


def f1_range(tp: int, tn: int, fp: int, fn: int, draws: int = DRAWS) -> tuple[float | None, float | None]:
    """The bounds of 95 % of the F1 scores of resamples, drawn with a fixed seed.

    A resample's counts follow a multinomial distribution, so its cost does not
    depend on the number of reviews.
    """
    n = tp + tn + fp + fn
    if not n:
        return None, None
    drawn = np.random.RandomState(42).multinomial(n, np.array([tp, fp, fn, tn]) / n, draws).astype(float)
    precision, recall = (drawn[:, 0] / np.maximum(drawn[:, 0] + drawn[:, missed], 1) for missed in (1, 2))
    f1 = np.sort(2 * precision * recall / np.maximum(precision + recall, F1_EPSILON))
    left_out = int(TAIL * draws)
    return f1[left_out], f1[-1 - left_out]


def metric_confidence(counts: DataFrame) -> DataFrame:
    """Each slice's F1 with the range that 95 % of equally large random samples of its reviews would give.

    ``counts`` has the confusion counts per slice. Slices without counted
    predictions have no range.
    """

    @F.pandas_udf("f1_low double, f1_high double")
    def ranges(tp: pd.Series, tn: pd.Series, fp: pd.Series, fn: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([f1_range(*cells) for cells in zip(tp, tn, fp, fn)], columns=["f1_low", "f1_high"], dtype=float)

    cells = ("tp", "tn", "fp", "fn")
    scored = with_metrics(counts).withColumn("n_scored", sum(F.col(c) for c in cells)).withColumn("_range", ranges(*cells))
    return scored.select(*SLICE_KEYS, "n_scored", "f1_score", "_range.*")
