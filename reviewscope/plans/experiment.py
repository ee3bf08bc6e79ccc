"""The review experiment end to end, with restartable steps.

Steps: 0 reset the stage tables, 1 ingest, 2 clean, 3 label, 4 featurize,
5 fit and score, 6 evaluate. Each step reads its input from the stage table
written by the step before, so starting at step k reuses the stored tables of
steps before k as they are and rebuilds the rest. Writing each stage also
cuts the lineage: a lost executor recomputes at most one stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.split import DEFAULT_SEED, DEFAULT_TEST_PERCENT
from reviewscope.functions.text import DEFAULT_BOUNDS, DEFAULT_THRESHOLD, clean_text
from reviewscope.operators.cleaning import clean_reviews, label_reviews, review_truth
from reviewscope.operators.evaluation import (
    METRICS,
    SLICE_KEYS,
    confusion_counts,
    scored_rows,
    sliced_metrics,
    with_metrics,
    with_truth,
)
from reviewscope.operators.features import (
    DEFAULT_NUM_FEATURES,
    VARIANTS,
    FeatureBuild,
    batched_term_counts,
    documents_from_columns,
    feature_rows,
    review_documents,
)
from reviewscope.operators.ingest import ingest_reviews
from reviewscope.operators.models import MODEL_NAMES, ModellingSet, incomplete_pairs, model_grid
from reviewscope.session import materialize
from reviewscope.sources.tables import STAGE_TABLES, TableMissing, TableStore

STEPS = ("reset", "ingest", "clean", "label", "featurize", "fit and score", "evaluate")


@dataclass
class ExperimentSettings:
    num_features: int = DEFAULT_NUM_FEATURES
    bounds: tuple[int, int] = DEFAULT_BOUNDS
    threshold: int = DEFAULT_THRESHOLD
    seed: int = DEFAULT_SEED
    test_percent: int = DEFAULT_TEST_PERCENT
    models: Sequence[str] = field(default_factory=lambda: MODEL_NAMES)
    variants: Sequence[str] = field(default_factory=lambda: VARIANTS)
    parallelism: int = 4


def store_features(
    store: TableStore,
    documents: DataFrame,
    num_features: int = DEFAULT_NUM_FEATURES,
    idf_fit_filter: Column | None = None,
) -> DataFrame:
    """Write the documents' hashed counts once, then reviews_features from them."""
    # apart by variant, since each is fitted and weighted on its own
    counts = store.overwrite("term_counts", batched_term_counts(documents, num_features), partition_by=["data_type"])
    return store.overwrite("reviews_features", feature_rows(counts, idf_fit_filter))


class SentimentExperiment:
    """Runs the steps of the experiment against a ``TableStore``."""

    def __init__(self, store: TableStore, feed: DataFrame | None = None, settings: ExperimentSettings | None = None):
        self.store = store
        self.feed = feed
        self.settings = settings or ExperimentSettings()

    # Each step replaces its table and returns a scan of what was written.
    def reset(self) -> None:
        for name in STAGE_TABLES:
            self.store.reset(name)

    def ingest(self) -> DataFrame:
        if self.feed is None:
            raise TableMissing("the ingest step needs the review feed")
        return self.store.overwrite("reviews_raw", ingest_reviews(self.feed))

    def clean(self) -> DataFrame:
        raw = self.store.read_nonempty("reviews_raw")
        return self.store.overwrite("reviews_cleaned", clean_reviews(raw, self.settings.bounds))

    def label(self) -> DataFrame:
        cleaned = self.store.read_nonempty("reviews_cleaned")
        return self.store.overwrite("reviews_labels", label_reviews(cleaned, self.settings.threshold))

    def featurize(self) -> DataFrame:
        raw = self.store.read_nonempty("reviews_raw")
        cleaned = self.store.read_nonempty("reviews_cleaned")
        return store_features(self.store, review_documents(raw, cleaned), self.settings.num_features)

    def fit_and_score(self, only_missing: bool = False) -> DataFrame:
        s = self.settings
        features = self.store.read_nonempty("reviews_features")
        labels = self.store.read_nonempty("reviews_labels")
        with ModellingSet(features, labels, s.seed, s.test_percent) as modelling:
            pairs = None
            if only_missing:
                stored = self.store.read("model_predictions") if self.store.exists("model_predictions") else None
                pairs = incomplete_pairs(stored, modelling, s.models, s.variants)
            preds = model_grid(modelling, s.models, s.variants, s.seed, pairs=pairs, parallelism=s.parallelism)
            if only_missing:
                return self.store.replace_groups("model_predictions", preds, ["model_name", "data_type"])
            return self.store.overwrite("model_predictions", preds)

    def evaluate(self) -> DataFrame:
        preds = self.store.read_nonempty("model_predictions")
        labels = self.store.read_nonempty("reviews_labels")
        cleaned = self.store.read_nonempty("reviews_cleaned")
        metrics = sliced_metrics(scored_rows(preds, labels, cleaned))
        return self.store.overwrite("model_metrics", metrics)

    def run(self, start_step: int = 0) -> DataFrame:
        """Run from ``start_step`` to the end and return the stored model_metrics."""
        if not 0 <= start_step < len(STEPS):
            raise ValueError(f"start step must be 0..{len(STEPS) - 1}, got {start_step}")
        actions = [self.reset, self.ingest, self.clean, self.label, self.featurize, self.fit_and_score, self.evaluate]
        for step in range(start_step, len(STEPS)):
            actions[step]()
        return self.store.read("model_metrics")


def sentiment_experiment(feed: DataFrame, store: TableStore, settings: ExperimentSettings | None = None) -> DataFrame:
    """Feed to model_metrics in one job, writing every stage table."""
    return SentimentExperiment(store, feed, settings).run(0)


def resume_experiment(
    store: TableStore, start_step: int, feed: DataFrame | None = None, settings: ExperimentSettings | None = None
) -> DataFrame:
    """Continue a stopped experiment from ``start_step``, reusing the stored earlier tables."""
    return SentimentExperiment(store, feed, settings).run(start_step)


def minimum_slice(feed: DataFrame, settings: ExperimentSettings | None = None) -> DataFrame:
    """Naive Bayes accuracy on raw and cleaned reviews by length bucket, feed to metrics.

    A pure DataFrame plan apart from the two IDF fits and the two NB fits;
    no stage table is written.
    """
    s = settings or ExperimentSettings()
    truth = review_truth(feed, s.threshold, s.bounds)
    both = ingest_reviews(feed, ("id", "text")).select("id", "text", clean_text(F.col("text")).alias("clean_text"))
    docs = documents_from_columns(both, {"raw": "text", "clean": "clean_text"})
    build = FeatureBuild(docs, s.num_features)
    modelling = ModellingSet(build.vectors(), truth, s.seed, s.test_percent)
    try:
        preds = model_grid(modelling.df, ["NB"], s.variants, s.seed)
        counts = confusion_counts(with_truth(preds, truth, s.variants))
        result = with_metrics(counts).select(*SLICE_KEYS, "tp", "tn", "fp", "fn", *METRICS)
        return materialize(result)
    finally:
        modelling.release()
        build.release()


def run_stage_by_stage(feed: DataFrame, store: TableStore, settings: ExperimentSettings | None = None) -> DataFrame:
    """The results of ``minimum_slice``, with each stage reading only what earlier ones wrote to ``store``.

    Stored rows with an incoming key are replaced and others stay, so a second
    run on the same feed changes nothing. Returns model_metrics as read back.
    """
    s = settings or ExperimentSettings(models=["NB"])
    store.upsert("reviews_raw", ingest_reviews(feed))
    store.upsert("reviews_cleaned", clean_reviews(store.read_nonempty("reviews_raw"), s.bounds))
    store.upsert("reviews_labels", label_reviews(store.read_nonempty("reviews_cleaned"), s.threshold))
    documents = review_documents(store.read("reviews_raw"), store.read("reviews_cleaned"))
    store.upsert("reviews_features", feature_rows(materialize(batched_term_counts(documents, s.num_features))))
    labels = store.read_nonempty("reviews_labels")
    with ModellingSet(store.read_nonempty("reviews_features"), labels, s.seed, s.test_percent) as modelling:
        store.upsert("model_predictions", model_grid(modelling, s.models, s.variants, s.seed, parallelism=s.parallelism))
    scored = scored_rows(store.read("model_predictions"), labels, store.read("reviews_cleaned"))
    return store.upsert("model_metrics", sliced_metrics(scored))


def stage_row_counts(store: TableStore) -> DataFrame:
    """Row count of each stage table; refuses to report when model_metrics is empty."""
    if not store.exists("model_metrics") or store.read("model_metrics").isEmpty():
        raise ValueError("model_metrics is empty; the experiment produced no metrics")
    parts = [
        store.read(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in STAGE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_model_grid(store: TableStore, settings: ExperimentSettings | None = None) -> DataFrame:
    """Complete a stopped model grid: refit only pairs missing or incomplete in model_predictions.

    Complete pairs (every test id exactly once) are kept untouched; each
    refitted pair replaces its earlier rows as a whole.
    """
    return SentimentExperiment(store, None, settings).fit_and_score(only_missing=True)
