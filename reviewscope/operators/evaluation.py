"""Evaluation of stored predictions by model, text variant and length bucket.

All slice metrics come from one grouped aggregation with partial (map-side)
counts, whatever the number of slices. The label and bucket tables have one
row per review; joins on them are plain equi-joins that Spark plans as
broadcast or sort-merge joins by their measured size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.metrics import accuracy, f1_score, precision, recall
from reviewscope.operators.cleaning import BUCKETS
from reviewscope.operators.features import VARIANTS
from reviewscope.sources.tables import latest_per_key

SLICE_KEYS = ("model_name", "data_type", "length_bucket")
METRICS = ("accuracy", "precision", "recall", "f1_score")
PREDICTION_KEY = ("model_name", "data_type", "id")


def current_predictions(stored: DataFrame) -> DataFrame:
    """Keyed-table view of appended predictions: per key, the latest ``scored_at`` wins."""
    return latest_per_key(stored, PREDICTION_KEY, ("scored_at",))


def labels_per_variant(reviews_labels: DataFrame, variants: Sequence[str] = VARIANTS) -> DataFrame:
    """Each review's label once per text variant (one scan, no union)."""
    return reviews_labels.select(
        "id",
        F.explode(F.array(*[F.lit(v) for v in variants])).alias("data_type"),
        "rating_label",
    )


def join_predictions_labels(predictions: DataFrame, labels_by_variant: DataFrame) -> DataFrame:
    """Attach the true label on (id, data_type); predictions of unknown reviews drop out."""
    return predictions.join(labels_by_variant, ["id", "data_type"]).select(
        "model_name", "data_type", "id", "prediction", "probability", "rating_label"
    )


def scored_rows(
    predictions: DataFrame,
    reviews_labels: DataFrame,
    reviews_cleaned: DataFrame,
    variants: Sequence[str] = VARIANTS,
) -> DataFrame:
    """Predictions with their label and bucket, ready for counting.

    A label is the same for every variant, so no label is repeated per variant:
    the two review tables are joined on id, and the predictions of the known
    variants then join them on the same partitioning.
    """
    truth = reviews_labels.select("id", "rating_label").join(
        reviews_cleaned.select("id", "length_bucket"), "id", "left"
    )
    return with_truth(predictions, truth, variants)


def with_truth(
    predictions: DataFrame,
    truth: DataFrame,
    variants: Sequence[str] = VARIANTS,
    keep: Sequence[str] = ("probability",),
) -> DataFrame:
    """Predictions of the given variants with ``truth``: label and length bucket per review id."""
    return (
        predictions.where(F.col("data_type").isin(list(variants)))
        .join(truth, "id")
        .select("model_name", "data_type", "id", "prediction", *keep, "rating_label", "length_bucket")
    )


def slice_filter(df: DataFrame, equal: Mapping[str, object]) -> DataFrame:
    """Rows equal to every given column value (a null value matches nothing)."""
    cond = F.lit(True)
    for column, value in equal.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def distinct_slices(scored: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Slices that occur, with their number of rows."""
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def _cells() -> list:
    p, y = F.col("prediction"), F.col("rating_label")
    return [
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    ]


def slice_support(scored: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """How many labelled predictions each slice's metrics rest on.

    ``n_counted`` rows land in a confusion cell; the rest hold a prediction
    other than 0 or 1. Thin or one-class slices show up as small
    ``n_positive`` or ``n_negative``.
    """
    p, y = F.col("prediction"), F.col("rating_label")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(p.isin(0, 1) & y.isin(0, 1)).alias("n_counted"),
        F.count_if(y == 1).alias("n_positive"),
        F.count_if(y == 0).alias("n_negative"),
        F.count_if(p == 1).alias("n_predicted_positive"),
        (F.count_if(y == 1) / F.count(F.lit(1))).cast("double").alias("positive_share"),
    )


def confusion_counts(scored: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """tp, tn, fp, fn per slice; predictions other than 0 and 1 count in no cell."""
    return scored.groupBy(*keys).agg(*_cells())


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 of class 1 to confusion counts."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    p, r = precision(tp, fp), recall(tp, fn)
    return counts.withColumns(
        {
            "accuracy": accuracy(tp, tn, fp, fn).cast("double"),
            "precision": p.cast("double"),
            "recall": r.cast("double"),
            "f1_score": f1_score(p, r).cast("double"),
        }
    )


def sliced_metrics(scored: DataFrame) -> DataFrame:
    """The model_metrics rows: one per occurring slice, null bucket included."""
    return with_metrics(confusion_counts(scored)).select(*SLICE_KEYS, *METRICS)


def overall_model_metrics(scored: DataFrame) -> DataFrame:
    """Counts and metrics per model and variant over all lengths."""
    return with_metrics(confusion_counts(scored, ("model_name", "data_type"))).select(
        "model_name", "data_type", "tp", "tn", "fp", "fn", *METRICS
    )


def best_model_per_slice(metrics: DataFrame) -> DataFrame:
    """Best model by F1 per variant and bucket; ties to higher accuracy, then the first name."""
    group = ("data_type", "length_bucket")
    w = Window.partitionBy(*group).orderBy(F.col("f1_score").desc(), F.col("accuracy").desc(), F.col("model_name").asc())
    n = Window.partitionBy(*group)
    ranked = metrics.withColumn("_rank", F.row_number().over(w)).withColumn("n_models", F.count(F.lit(1)).over(n))
    return ranked.where(F.col("_rank") == 1).select(
        "data_type", "length_bucket", "model_name", "f1_score", "accuracy", "n_models"
    )


def _long_metrics(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    return metrics.select(
        *keys,
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])),
    )


def metric_matrix(metrics: DataFrame, buckets: Sequence[str] = BUCKETS) -> DataFrame:
    """Per metric and variant: models as rows, length buckets as columns."""
    known = metrics.where(F.col("length_bucket").isNotNull())
    long = _long_metrics(known, ("model_name", "data_type", "length_bucket"))
    return (
        long.groupBy("metric", "data_type", "model_name")
        .pivot("length_bucket", list(buckets))
        .agg(F.first("value"))
        .select("metric", "data_type", "model_name", *buckets)
    )


def variant_comparison(metrics: DataFrame, variants: Sequence[str] = ("raw", "clean")) -> DataFrame:
    """Raw and clean results side by side per metric, model and bucket."""
    long = _long_metrics(metrics, ("model_name", "data_type", "length_bucket"))
    wide = (
        long.groupBy("metric", "model_name", "length_bucket")
        .pivot("data_type", list(variants))
        .agg(F.first("value"))
    )
    return wide.select(
        "metric", "model_name", "length_bucket", "raw", "clean", (F.col("clean") - F.col("raw")).alias("clean_minus_raw")
    )


def metrics_report(archive: DataFrame, buckets: Sequence[str] = BUCKETS) -> DataFrame:
    """Chart data from archived metrics: the latest row per slice, as a metric matrix.

    The archive is a keyed table written once per run, so the row a reader
    sees for a slice is the one with the latest ``computed_at``. Refuses an
    empty archive.
    """
    if archive.isEmpty():
        raise ValueError("metric archive has no rows; nothing to report")
    known = archive.where(F.col("length_bucket").isNotNull()).select(
        *SLICE_KEYS, "computed_at", *[F.col(m).cast("double").alias(m) for m in METRICS]
    )
    latest = latest_per_key(known, SLICE_KEYS, ("computed_at",))
    return metric_matrix(latest, buckets)


def probability_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Observed positive rate per band of stored class-1 probability, per model and variant.

    Bands are ``n_bins`` equal widths over [0, 1]; a probability of exactly 1
    falls in the top band. A well calibrated model's ``positive_rate`` is
    close to its band's ``mean_probability``. Null, NaN or out-of-range
    probabilities form one band with a null ``bin`` (and a null mean), so
    every labelled prediction is counted somewhere.
    """
    prob = F.col("probability")
    usable = (prob >= 0) & (prob <= 1)
    band = F.when(usable, F.least(F.floor(prob * n_bins), F.lit(n_bins - 1)).cast("int"))
    y = F.col("rating_label")
    return (
        scored.withColumn("bin", band)
        .groupBy("model_name", "data_type", "bin")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(y == 1).alias("n_positive"),
            F.avg(F.when(usable, prob)).alias("mean_probability"),
        )
        .select(
            "model_name",
            "data_type",
            "bin",
            (F.col("bin") / F.lit(float(n_bins))).alias("bin_low"),
            "n_rows",
            "n_positive",
            "mean_probability",
            (F.col("n_positive") / F.col("n_rows")).cast("double").alias("positive_rate"),
        )
    )


def archive_metric_drift(archive: DataFrame) -> DataFrame:
    """Per slice, how each archived run's metrics moved from the slice's previous run.

    The archive may hold a run's slice more than once; the row with the
    latest ``computed_at`` stands for it (ties go to the greater metrics, so
    the choice is repeatable). Runs of a slice are ordered by
    ``computed_at`` then ``run_id``. The first run of a slice has no previous
    run and null changes. ``f1_regressed`` marks a drop in F1.

    Each window partition is one slice, whose rows are its runs: the work
    per task grows with the number of runs, not with the reviews scored.
    """
    key = ("run_id", *SLICE_KEYS)
    rows = archive.select(*key, "computed_at", *[F.col(m).cast("double").alias(m) for m in METRICS])
    per_run = latest_per_key(rows, key, ("computed_at", *METRICS))
    w = Window.partitionBy(*SLICE_KEYS).orderBy("computed_at", "run_id")
    changes = []
    for m in METRICS:
        changes += [F.col(m), (F.col(m) - F.lag(m).over(w)).alias(f"{m}_change")]
    return per_run.select(
        *SLICE_KEYS,
        "run_id",
        "computed_at",
        F.lag("run_id").over(w).alias("previous_run_id"),
        *changes,
        ((F.col("f1_score") - F.lag("f1_score").over(w)) < 0).alias("f1_regressed"),
    )


def prediction_validation(current: DataFrame, review_ids: DataFrame) -> DataFrame:
    """Current predictions that evaluation cannot use or that contradict their probability."""
    ids = review_ids.select("id").distinct().withColumn("_known", F.lit(True))
    joined = current.join(ids, "id", "left")
    p, prob = F.col("prediction"), F.col("probability")
    problem = (
        F.when(p.isNull(), F.lit("null_prediction"))
        .when(~p.isin(0, 1), F.lit("bad_class"))
        .when(F.col("_known").isNull(), F.lit("unknown_review"))
        .when(prob.isNull(), F.lit("null_probability"))
        .when((prob < 0) | (prob > 1), F.lit("bad_probability"))
        .when(((p == 1) & (prob <= 0.5)) | ((p == 0) & (prob > 0.5)), F.lit("inconsistent"))
    )
    return joined.select("model_name", "data_type", "id", problem.alias("problem")).where(F.col("problem").isNotNull())
