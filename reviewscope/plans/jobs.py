"""Ready-to-run jobs over an input folder.

Each job takes a session and the folder that holds the input tables
(``review_feed.parquet``, ``stored_predictions.parquet``,
``metric_archive.parquet``) and returns a DataFrame. Jobs that the workflow
defines as writing a stage table write it into a store under the session's
checkpoint folder (see ``default_store``), each job in its own namespace,
and return a scan of what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators import (
    cleaning,
    comparison,
    evaluation,
    features,
    ingest,
    models,
    phrases,
    scoring,
    split,
    trends,
    trust,
    tuning,
    validation,
)
from reviewscope.plans import experiment
from reviewscope.functions.parsing import utc_date
from reviewscope.functions.split import split_of
from reviewscope.functions.text import clean_text
from reviewscope.session import materialize
from reviewscope.sources.connector import ConnectorStore
from reviewscope.sources.feed import FEED_ORDER, read_review_feed
from reviewscope.sources.migration import migrate_tables
from reviewscope.sources.tables import STAGE_TABLES, TableStore, default_store, latest_per_key, scan_table, store_root


# -- inputs ---------------------------------------------------------------------
def feed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_review_feed(spark, f"{data_dir.rstrip('/')}/review_feed.parquet")


def stored_predictions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "stored_predictions")


def metric_archive_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "metric_archive")


class Reviews:
    """The raw, cleaned and labelled review frames derived from one feed (lazy).

    ``documents`` stacks both text variants straight from each ingested row,
    so jobs that derive everything from the feed need no join of the raw and
    cleaned frames. ``labels`` and ``truth`` (label and length bucket per review)
    carry no text through the collapse of repeated ids.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.feed = feed_of(spark, data_dir)
        self.raw = ingest.ingest_reviews(self.feed)
        self.cleaned = cleaning.clean_reviews(self.raw)
        self.labels = cleaning.label_reviews(ingest.ingest_reviews(self.feed, ("id", "score")))
        self.measures = cleaning.review_measures(self.feed)
        self.truth = cleaning.review_truth(self.feed)
        self.documents = _stacked(ingest.ingest_reviews(self.feed, ("id", "text")))


def _stacked(reviews_raw: DataFrame) -> DataFrame:
    """Both text variants of every review, from one row each."""
    with_clean = reviews_raw.select("id", "text", clean_text(F.col("text")).alias("clean_text"))
    return features.documents_from_columns(with_clean, {"raw": "text", "clean": "clean_text"})


def _store(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    return default_store(spark, data_dir, job)


# -- ingest -----------------------------------------------------------------------
def csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record typed by the lenient rule; nothing collapsed."""
    return ingest.parse_records(feed_of(spark, data_dir)).select(
        "file_name", "line_no", *ingest.RAW_COLUMNS
    )


def lenient_int_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every raw numeric feed value is coerced to an integer; failures give 0."""
    return ingest.lenient_int_profile(feed_of(spark, data_dir))


def ingest_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into reviews_raw (keyed by id) and return the table."""
    store = _store(spark, data_dir, "ingest_reviews")
    return store.overwrite("reviews_raw", ingest.ingest_reviews(feed_of(spark, data_dir)))


def ingest_limit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the first 50,000 records in feed order into reviews_raw."""
    store = _store(spark, data_dir, "ingest_limit")
    return store.overwrite("reviews_raw", ingest.ingest_limit(feed_of(spark, data_dir)))


def keyed_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appended predictions written into an empty keyed table: per key the latest write wins."""
    store = _store(spark, data_dir, "keyed_upsert")
    stored = stored_predictions_of(spark, data_dir)
    store.overwrite("scored_predictions", stored.limit(0))
    return store.upsert("scored_predictions", stored, key=evaluation.PREDICTION_KEY, order_by=("scored_at",))


def table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole stored table read back by name, unchanged."""
    return scan_table(spark, data_dir, "review_feed")


def repeated_review_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids delivered more than once: counts, first and kept record, and text changes."""
    return ingest.repeated_review_ids(feed_of(spark, data_dir))


def feed_validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feed field, how many records hold a null or unparsable value that becomes 0."""
    return ingest.feed_validation_report(feed_of(spark, data_dir))


# -- cleaning and labels --------------------------------------------------------------
def clean_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every review into reviews_cleaned (keyed by id) and return the table."""
    store = _store(spark, data_dir, "clean_reviews")
    return store.overwrite("reviews_cleaned", Reviews(spark, data_dir).cleaned)


def label_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every cleaned review into reviews_labels (keyed by id) and return the table."""
    store = _store(spark, data_dir, "label_reviews")
    return store.overwrite("reviews_labels", Reviews(spark, data_dir).labels)


def text_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned text length of every review, in characters."""
    return Reviews(spark, data_dir).measures.select("id", "text_length", "clean_text_length")


def strip_html_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's raw text with every markup tag replaced by a space."""
    return cleaning.stripped_tags(Reviews(spark, data_dir).raw)


def strip_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's raw text lowercased, with every symbol replaced by a space."""
    return cleaning.stripped_symbols(Reviews(spark, data_dir).raw)


def length_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per cleaned-length bucket (bounds 50 and 200 characters)."""
    return cleaning.length_bucket_counts(Reviews(spark, data_dir).measures)


def rating_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw score value with its parsed score, sentiment label and sentiment word."""
    return ingest.rating_label_profile(feed_of(spark, data_dir))


def bucket_label_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, positives and cleaned-length range per length bucket."""
    return cleaning.bucket_label_profile(Reviews(spark, data_dir).measures)


def approx_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of raw and cleaned length per bucket."""
    return cleaning.approx_length_quantiles(Reviews(spark, data_dir).measures)


# -- features --------------------------------------------------------------------------
def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reviews(spark, data_dir).documents


def union_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both text variants of every review stacked as (id, data_type, text_field) documents."""
    return _documents(spark, data_dir)


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase word tokens of both text variants of every review."""
    return features.tokenize(_documents(spark, data_dir)).select("id", "data_type", "tokens")


def feature_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens without stop words and tokens under three characters, per review and variant."""
    return features.feature_tokens(_documents(spark, data_dir)).select("id", "data_type", "tokens")


def sentiment_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty feature tokens most tied to positive and to negative reviews, per variant."""
    r = Reviews(spark, data_dir)
    return features.sentiment_tokens(features.feature_tokens(r.documents), r.labels)


def token_variant_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose raw and cleaned feature tokens differ, with both lists."""
    r = Reviews(spark, data_dir)
    return features.token_variant_diff(r.raw, r.cleaned)


def hashing_tf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-token counts in 1,024 hashed buckets, one row per review, variant and bucket."""
    tf = features.hashing_tf(features.feature_tokens(_documents(spark, data_dir)))
    return features.term_count_rows(tf)


def _with_build(spark: SparkSession, data_dir: str, produce) -> DataFrame:
    """Run ``produce(build)`` over a feature build, materialise it, release the build."""
    build = features.FeatureBuild(_documents(spark, data_dir))
    try:
        return materialize(produce(build))
    finally:
        build.release()


def idf_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of each hashed bucket, fitted per text variant."""
    return _with_build(spark, data_dir, lambda b: features.idf_weight_rows(spark, b.idf_models))


def _tfidf_weights(b) -> DataFrame:
    """(id, data_type, bucket, weight) of every bucket with a nonzero term count."""
    pairs = F.arrays_zip(
        features.vector_indices(F.col("features")).alias("bucket"),
        features.vector_values(F.col("features")).alias("weight"),
    )
    return b.vectors().select("id", "data_type", F.inline(pairs))


def tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts weighted by their variant's inverse document frequency."""
    return _with_build(spark, data_dir, _tfidf_weights)


def _feature_rows(spark: SparkSession, data_dir: str, job: str, idf_fit_filter=None) -> DataFrame:
    """Build reviews_features (keyed by id and data_type) from the feed as it is now, and store it."""
    store = _store(spark, data_dir, job)
    return experiment.store_features(store, _documents(spark, data_dir), idf_fit_filter=idf_fit_filter)


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reviews_features and show its vectors sparse."""
    table = _feature_rows(spark, data_dir, "feature_table")
    return features.sparse_view(table).select("id", "data_type", "indices", "values", "text_field")


def feature_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as dense lists of 1,024 single-precision floats."""
    return features.feature_export(_feature_rows(spark, data_dir, "feature_export"))


def feature_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One variant of exported features loaded back as vectors for model fitting."""
    exported = features.feature_export(_feature_rows(spark, data_dir, "feature_import"))
    return features.feature_import(exported, "clean").select("id", "indices", "values")


def hash_bucket_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed buckets that merge two or more distinct tokens, per variant."""
    def produce(b):
        doc_freq = features.idf_weight_rows(spark, b.idf_models)
        return features.hash_bucket_collisions(features.feature_tokens(b.documents), doc_freq, b.num_features)

    return _with_build(spark, data_dir, produce)


def train_only_idf_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with inverse document frequencies fitted on training reviews only."""
    table = _feature_rows(spark, data_dir, "train_only_idf_features", features.train_only_idf_filter())
    return features.sparse_view(table).select("id", "data_type", "indices", "values", "text_field")


def approx_vocabulary_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct feature tokens per variant."""
    return features.approx_vocabulary_size(features.feature_tokens(_documents(spark, data_dir)))


# -- split and models ----------------------------------------------------------------
def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's training or test assignment by a seeded hash of its id."""
    return split.train_test_split(Reviews(spark, data_dir).raw.select("id"))


def split_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and positives in the training and test sets per length bucket."""
    return split.split_profile(Reviews(spark, data_dir).truth)


def join_features_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling set: features and text per variant joined with each review's label."""
    r = Reviews(spark, data_dir)
    table = _feature_rows(spark, data_dir, "join_features_labels")
    n_buckets = F.size(features.vector_indices(F.col("features"))).alias("n_buckets")
    m = models.modelling_set(table.select("id", "data_type", n_buckets, "text_field"), r.labels)
    return m.select("id", "data_type", "text", "label", "n_buckets", "split")


def _single_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    r = Reviews(spark, data_dir)
    build = features.FeatureBuild(r.documents)
    modelling = models.ModellingSet(build.vectors(), r.labels)
    try:
        preds = models.model_grid(modelling.df, [name])
        return materialize(preds.select("data_type", "id", "prediction", "probability"))
    finally:
        modelling.release()
        build.release()


def naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes per variant, fitted on training rows, scoring the test rows."""
    return _single_model(spark, data_dir, "NB")


def logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression per variant, fitted on training rows, scoring the test rows."""
    return _single_model(spark, data_dir, "LR")


def decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-five decision tree per variant, fitted on training rows, scoring the test rows."""
    return _single_model(spark, data_dir, "DT")


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-tree random forest per variant, fitted on training rows, scoring the test rows."""
    return _single_model(spark, data_dir, "RF")


def gradient_boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rounds of gradient-boosted trees per variant, scoring the test rows."""
    return _single_model(spark, data_dir, "GBT")


def model_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps 0 to 5 of the experiment: all ten fits, predictions stored."""
    store = _store(spark, data_dir, "model_grid")
    run = experiment.SentimentExperiment(store, feed_of(spark, data_dir))
    for step in (run.reset, run.ingest, run.clean, run.label, run.featurize):
        step()
    return run.fit_and_score()


# -- evaluation of stored predictions --------------------------------------------------
def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.current_predictions(stored_predictions_of(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _current(spark, data_dir).drop("scored_at")
    return evaluation.with_truth(preds, Reviews(spark, data_dir).truth)


def labels_per_variant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's label repeated once per text variant."""
    return evaluation.labels_per_variant(Reviews(spark, data_dir).labels)


def join_predictions_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stored predictions with their true label."""
    r = Reviews(spark, data_dir)
    return evaluation.join_predictions_labels(
        _current(spark, data_dir).drop("scored_at"), evaluation.labels_per_variant(r.labels)
    )


def join_length_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled predictions with the cleaned text's length bucket."""
    return _scored(spark, data_dir)


def variant_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stored predictions of the clean text variant."""
    rows = evaluation.slice_filter(_current(spark, data_dir), {"data_type": "clean"})
    return rows.select("model_name", "id", "prediction", "probability", "scored_at")


def slice_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled predictions of one slice: naive Bayes, clean text, long reviews."""
    rows = evaluation.slice_filter(
        _scored(spark, data_dir), {"model_name": "NB", "data_type": "clean", "length_bucket": "long"}
    )
    return rows.select("id", "prediction", "probability", "rating_label")


def distinct_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model, variant and bucket combinations among labelled predictions, with row counts."""
    return evaluation.distinct_slices(_scored(spark, data_dir))


def slice_support_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled predictions, positives and predicted positives behind each slice's metrics."""
    return evaluation.slice_support(_scored(spark, data_dir))


def probability_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate against stored probability, in ten bands, per model and variant."""
    return evaluation.probability_calibration(_scored(spark, data_dir))


def confusion_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives per model, variant and bucket."""
    return evaluation.confusion_counts(_scored(spark, data_dir))


def sliced_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored predictions into model_metrics and return the table."""
    store = _store(spark, data_dir, "sliced_metrics")
    return store.overwrite("model_metrics", evaluation.sliced_metrics(_scored(spark, data_dir)))


def metric_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slice's F1 with the range in which chance alone could have put it."""
    return trust.metric_confidence(evaluation.confusion_counts(_scored(spark, data_dir)))


def overall_model_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and class-1 metrics per model and variant over all lengths."""
    return evaluation.overall_model_metrics(_scored(spark, data_dir))


def best_model_per_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best model by F1 for each variant and length bucket."""
    return evaluation.best_model_per_slice(evaluation.sliced_metrics(_scored(spark, data_dir)))


def metric_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliced metrics laid out with models as rows and length buckets as columns."""
    return evaluation.metric_matrix(evaluation.sliced_metrics(_scored(spark, data_dir)))


def variant_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned-text metrics side by side per metric, model and bucket."""
    return evaluation.variant_comparison(evaluation.sliced_metrics(_scored(spark, data_dir)))


def metrics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data from the metric archive: each model's latest value per bucket."""
    return evaluation.metrics_report(metric_archive_of(spark, data_dir))


def archive_metric_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-over-run change of every archived slice metric, flagging F1 drops."""
    return evaluation.archive_metric_drift(metric_archive_of(spark, data_dir))


def prediction_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current predictions evaluation cannot use or that contradict their probability."""
    r = Reviews(spark, data_dir)
    return evaluation.prediction_validation(_current(spark, data_dir), r.labels.select("id"))


# -- model comparisons ----------------------------------------------------------------
def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = evaluation.labels_per_variant(Reviews(spark, data_dir).labels)
    return evaluation.join_predictions_labels(_current(spark, data_dir), labels)


def model_version_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each retrained model version got newly right and newly wrong against the one before."""
    versioned = scan_table(spark, data_dir, "versioned_predictions")
    return comparison.model_version_comparison(versioned, Reviews(spark, data_dir).labels)


def paired_significance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which differences between models and text variants are more than chance."""
    return comparison.paired_significance(_scored(spark, data_dir))


def probability_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve and the best probability cut of every model and variant."""
    return comparison.probability_ranking(_labelled(spark, data_dir))


def product_sentiment_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of positive reviews month by month."""
    return comparison.product_sentiment_trend(feed_of(spark, data_dir))


def hard_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that most models get wrong, with their stars and text."""
    reviews = ingest.ingest_reviews(feed_of(spark, data_dir), ("id", "score", "text"))
    return comparison.hard_reviews(_labelled(spark, data_dir), reviews)


# -- reviews over time, reviewers and phrases ------------------------------------------
def review_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually dense runs of reviews of one product or by one reviewer."""
    return trends.review_bursts(trends.review_facts(feed_of(spark, data_dir)))


def sentiment_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each product's star ratings shifted most."""
    return trends.sentiment_change_points(trends.review_facts(feed_of(spark, data_dir)))


def reviewer_trust_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each reviewer's stars agree with those of other trusted reviewers."""
    return trust.reviewer_trust(trends.review_facts(feed_of(spark, data_dir)))


def frequent_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word sequences that recur in negative reviews."""
    r = Reviews(spark, data_dir)
    return phrases.frequent_phrases(r.cleaned, r.labels)


# -- validation of the classifiers -------------------------------------------------------
def cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten model and variant pairs on five folds of the reviews."""
    build = features.FeatureBuild(_documents(spark, data_dir))
    try:
        return validation.cross_validation(build.vectors(), Reviews(spark, data_dir).labels)
    finally:
        build.release()


def rolling_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes on each month, fitted on all months before it."""
    r = Reviews(spark, data_dir)
    landed = latest_per_key(ingest.parse_records(r.feed), ["id"], FEED_ORDER, ["id", "landed_at"])
    months = landed.select("id", F.trunc(utc_date(F.unix_seconds("landed_at")), "month").alias("month"))
    return validation.rolling_backtest(r.documents, r.labels, months)


def preprocessing_ablation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each token rule is worth to naive Bayes."""
    r = Reviews(spark, data_dir)
    return validation.preprocessing_ablation(r.documents, r.labels)


def tune_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best main setting of each classifier, and what it gains on the test reviews."""
    build = features.FeatureBuild(_documents(spark, data_dir), idf_fit_filter=features.train_only_idf_filter())
    try:
        return tuning.tune_models(build.vectors(), Reviews(spark, data_dir).labels)
    finally:
        build.release()


def learning_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each classifier's results grow with the number of training reviews."""
    r = Reviews(spark, data_dir)
    return tuning.learning_curve(r.documents, r.labels)


def train_test_leakage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results on test reviews whose text also occurs in the training set, and on the others."""
    r = Reviews(spark, data_dir)
    build = features.FeatureBuild(r.documents)
    try:
        return tuning.train_test_leakage(build.vectors(), r.labels, cleaning.text_digests(r.feed))
    finally:
        build.release()


def score_with_saved_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the ten models, then score the test reviews from the stored form."""
    r = Reviews(spark, data_dir)
    path = f"{store_root(spark).rstrip('/')}/reviewscope/models-{uuid.uuid4().hex}"
    scoring.fit_scoring_models(r.documents, r.labels, idf_fit_filter=features.train_only_idf_filter()).save(path)
    tests = r.documents.where(split_of(F.col("id")) == "test")
    return scoring.score_documents(tests, scoring.ScoringModels.load(path))


def migrate_stage_tables_job(spark: SparkSession, data_dir: str, fmt: str = "orc") -> DataFrame:
    """Build the six stage tables, copy them into another format and compare the copies."""
    r = Reviews(spark, data_dir)
    _feature_rows(spark, data_dir, "migrate_stage_tables")
    store = _store(spark, data_dir, "migrate_stage_tables")
    store.overwrite("reviews_raw", r.raw)
    store.overwrite("reviews_cleaned", r.cleaned)
    store.overwrite("reviews_labels", r.labels)
    store.overwrite("model_predictions", _current(spark, data_dir).drop("scored_at"))
    store.overwrite("model_metrics", evaluation.sliced_metrics(_scored(spark, data_dir)))
    return migrate_tables(store, STAGE_TABLES, f"{store.root}/copy-{uuid.uuid4().hex}", fmt)


# -- whole experiment ---------------------------------------------------------------------
def sentiment_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole experiment from the feed to model_metrics, writing every stage table."""
    store = _store(spark, data_dir, "sentiment_experiment")
    return experiment.sentiment_experiment(feed_of(spark, data_dir), store)


def minimum_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes accuracy on raw and cleaned text by length bucket, from the feed."""
    return experiment.minimum_slice(feed_of(spark, data_dir))


def run_through_connector_job(
    spark: SparkSession, data_dir: str, fmt: str = "orc", root: str | None = None, **options: str
) -> DataFrame:
    """The minimum slice with all six stage tables written and read through a connector.

    ``fmt`` and ``options`` name it. Tables go to ``root``, by default to a new
    folder, so the result rests on this feed alone.
    """
    root = root or f"{_store(spark, data_dir, 'run_through_connector').root}/{uuid.uuid4().hex}"
    return experiment.run_stage_by_stage(feed_of(spark, data_dir), ConnectorStore(spark, fmt, root, **options))


def stage_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every stage table after a full run; refuses empty metrics."""
    store = _store(spark, data_dir, "stage_row_counts")
    experiment.sentiment_experiment(feed_of(spark, data_dir), store)
    return experiment.stage_row_counts(store)
