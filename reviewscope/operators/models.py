"""The five sentiment classifiers and the model grid.

Every model is fitted on one text variant's training rows and applied to its
test rows only: naive Bayes and logistic regression by MLlib, trees by
``operators.trees``, whose passes cost no more than the nonzero features. The modelling set is persisted once and
both splits are filters over it, so the features are not rebuilt for every
fit. Fits are eager and distributed; independent fits of the grid are
submitted from a small thread pool so that the cluster is kept busy while one
fit is in a driver-side phase. Scoring stays lazy until the predictions are
written.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.split import DEFAULT_SEED, DEFAULT_TEST_PERCENT, split_of
from reviewscope.functions.vectors import positive_probability
from reviewscope.operators.features import VARIANTS
from reviewscope.operators.trees import TreeClassifier

MODEL_NAMES = ("LR", "NB", "DT", "RF", "GBT")
# Relative number of passes over the data a fit makes; the grid starts the longest fits first.
FIT_PASSES = {"GBT": 120, "RF": 6, "LR": 10, "DT": 6, "NB": 1}
DEFAULT_SEED_MODELS = 42
PREDICTION_COLUMNS = ("model_name", "data_type", "id", "prediction", "probability")


class OneClassTrainingData(ValueError):
    """Training rows of a variant hold a single class, so no classifier can be fitted."""


def make_classifier(name: str, seed: int = DEFAULT_SEED_MODELS, **settings):
    """The estimator behind a model name, with the experiment's settings but for those given."""
    if name == "LR":
        # No regularisation, standardised features, intercept, threshold 0.5.
        return LogisticRegression(**{"maxIter": 10} | settings)
    if name == "NB":
        # Multinomial, smoothing 1.0.
        return NaiveBayes(**{"modelType": "multinomial", "smoothing": 1.0} | settings)
    if name == "DT":
        return TreeClassifier(**{"maxDepth": 5, "seed": seed} | settings)
    if name == "RF":
        return TreeClassifier(**{"maxDepth": 5, "numTrees": 30, "seed": seed} | settings)
    if name == "GBT":
        return TreeClassifier(**{"maxDepth": 5, "maxIter": 20, "stepSize": 0.1, "seed": seed} | settings)
    raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")


def modelling_set(
    features: DataFrame,
    labels: DataFrame,
    seed: int = DEFAULT_SEED,
    test_percent: int = DEFAULT_TEST_PERCENT,
) -> DataFrame:
    """Features joined with labels (inner on id), with the split of each row, and the text if ``features`` has it.

    Further columns of ``features`` are kept. The join moves all of them, so give it only what is read afterwards.
    """
    others = [name for name in features.columns if name not in ("id", "data_type", "text_field")]
    text = [F.col("text_field").alias("text")] if "text_field" in features.columns else []
    return features.join(labels.select("id", F.col("rating_label").alias("label")), "id").select(
        "id",
        "data_type",
        *others,
        *text,
        "label",
        split_of(F.col("id"), seed, test_percent).alias("split"),
    )


def check_training_classes(modelling: DataFrame, variants: Sequence[str]) -> None:
    """Refuse to fit when a variant's training rows are missing or hold one class only."""
    stats = (
        modelling.where((F.col("split") == "train") & F.col("data_type").isin(list(variants)))
        .groupBy("data_type")
        .agg(F.min("label").alias("lo"), F.max("label").alias("hi"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    found = {r["data_type"]: r for r in stats}
    for variant in variants:
        r = found.get(variant)
        if r is None:
            raise OneClassTrainingData(f"variant {variant!r} has no training rows")
        if r["lo"] == r["hi"]:
            raise OneClassTrainingData(
                f"training rows of variant {variant!r} hold only class {r['lo']} ({r['n']} rows); "
                "a classifier needs both classes"
            )


def score(model, rows: DataFrame, model_name: str, data_type: str, keep: Sequence[str] = ()) -> DataFrame:
    """Predictions of a fitted model: class-1 probability, and class 1 exactly when it exceeds 0.5.

    ``keep`` names input columns to carry through.
    """
    scored = model.transform(rows)
    prob = positive_probability(F.col("probability"))
    return scored.select(
        F.lit(model_name).alias("model_name"),
        F.lit(data_type).alias("data_type"),
        "id",
        F.when(prob > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        prob.alias("probability"),
        *keep,
    )


def fit_variant(modelling: DataFrame, model_name: str, data_type: str, seed: int = DEFAULT_SEED_MODELS, **settings):
    """Fit one model on one variant's training rows, with some of its estimator's parameters changed."""
    train = modelling.where((F.col("data_type") == data_type) & (F.col("split") == "train"))
    return make_classifier(model_name, seed, **settings).fit(train)


def fit_pairs(
    modelling: DataFrame, pairs: Sequence[tuple[str, str]], seed: int = DEFAULT_SEED_MODELS, parallelism: int = 4
) -> dict[tuple[str, str], object]:
    """The fitted model of each (model_name, data_type) pair.

    Fits run concurrently as independent Spark jobs sharing the cluster; the
    longest (GBT: twenty sequential trees) start first so they bound the wall time.
    """
    check_training_classes(modelling, sorted({variant for _name, variant in pairs}))
    longest_first = sorted(pairs, key=lambda pair: -FIT_PASSES.get(pair[0], 1))
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(pairs)))) as pool:
        futures = {pair: pool.submit(fit_variant, modelling, *pair, seed) for pair in longest_first}
        return {pair: futures[pair].result() for pair in pairs}


def model_grid(
    modelling: DataFrame,
    models: Sequence[str] = MODEL_NAMES,
    variants: Sequence[str] = VARIANTS,
    seed: int = DEFAULT_SEED_MODELS,
    pairs: Sequence[tuple[str, str]] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Fit every (model, variant) pair and return the test predictions of all of them.

    ``modelling`` comes from ``modelling_set``; pass it persisted (see
    ``ModellingSet``) so every fit reads it from memory. ``pairs`` restricts
    the grid to some (model_name, data_type) pairs.
    """
    todo = list(pairs) if pairs is not None else [(m, v) for m in models for v in variants]
    if not todo:
        return modelling.sparkSession.createDataFrame(
            [], "model_name string, data_type string, id bigint, prediction int, probability double"
        )
    test = modelling.where(F.col("split") == "test")
    parts = [
        score(model, test.where(F.col("data_type") == variant), name, variant)
        for (name, variant), model in fit_pairs(modelling, todo, seed, parallelism).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ModellingSet:
    """A persisted modelling set, released with ``release`` (or as a context manager).

    Only what fits and scoring read is kept: the review text, the widest
    column of the modelling set, is left out of the cached copy.
    """

    def __init__(self, features: DataFrame, labels: DataFrame, seed: int = DEFAULT_SEED, test_percent: int = DEFAULT_TEST_PERCENT):
        rows = modelling_set(features.select("id", "data_type", "features"), labels, seed, test_percent)
        self.df = rows.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        self.df.unpersist()

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc) -> None:
        self.release()


def pair_completeness(predictions: DataFrame, modelling: DataFrame) -> DataFrame:
    """Per stored (model_name, data_type): rows, distinct test ids covered and test ids expected."""
    tests = modelling.where(F.col("split") == "test").select("id", "data_type")
    expected = tests.groupBy("data_type").agg(F.count(F.lit(1)).alias("n_expected"))
    matched = predictions.join(tests.withColumn("_test", F.lit(True)), ["id", "data_type"], "left")
    per_pair = matched.groupBy("model_name", "data_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("_test"), F.col("id"))).alias("n_test_ids"),
    )
    return per_pair.join(expected, "data_type", "left")


def incomplete_pairs(
    predictions: DataFrame | None,
    modelling: DataFrame,
    models: Sequence[str] = MODEL_NAMES,
    variants: Sequence[str] = VARIANTS,
) -> list[tuple[str, str]]:
    """(model_name, data_type) pairs that are missing or do not hold every test id exactly once."""
    wanted = [(m, v) for m in models for v in variants]
    if predictions is None:
        return wanted
    stats = {
        (r["model_name"], r["data_type"]): r
        for r in pair_completeness(predictions, modelling).collect()
    }
    todo = []
    for pair in wanted:
        r = stats.get(pair)
        n_expected = (r["n_expected"] or 0) if r else None
        complete = r is not None and r["n_rows"] == n_expected and r["n_test_ids"] == n_expected
        if not complete:
            todo.append(pair)
    return todo
