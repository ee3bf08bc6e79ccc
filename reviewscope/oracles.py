"""DuckDB statements of results, by the name of the result they compute.

The statements read the input tables as views named after them
(``review_feed``, ``stored_predictions`` and so on) and restate
the workflow's rules independently of Spark; the test suite compares each
Spark result with its statement.
"""

from reviewscope.operators import cleaning_sql, comparison_sql, evaluation_sql, ingest_sql

ORACLE_SQL: dict[str, str] = {
    "csv_ingest": ingest_sql.CSV_INGEST_SQL,
    "lenient_int": ingest_sql.LENIENT_INT_SQL,
    "ingest_reviews": ingest_sql.INGEST_REVIEWS_SQL,
    "ingest_limit": ingest_sql.INGEST_LIMIT_SQL,
    "keyed_upsert": ingest_sql.KEYED_UPSERT_SQL,
    "table_scan": ingest_sql.TABLE_SCAN_SQL,
    "feed_validation_report": ingest_sql.FEED_VALIDATION_REPORT_SQL,
    "repeated_review_ids": ingest_sql.REPEATED_REVIEW_IDS_SQL,
    "rating_label": ingest_sql.RATING_LABEL_SQL,
    "clean_reviews": cleaning_sql.CLEAN_REVIEWS_SQL,
    "label_reviews": cleaning_sql.LABEL_REVIEWS_SQL,
    "text_length": cleaning_sql.TEXT_LENGTH_SQL,
    "strip_html_tags": cleaning_sql.STRIP_HTML_TAGS_SQL,
    "strip_symbols": cleaning_sql.STRIP_SYMBOLS_SQL,
    "length_bucket": cleaning_sql.LENGTH_BUCKET_SQL,
    "bucket_label_profile": cleaning_sql.BUCKET_LABEL_PROFILE_SQL,
    "train_test_split": cleaning_sql.TRAIN_TEST_SPLIT_SQL,
    "split_profile": cleaning_sql.SPLIT_PROFILE_SQL,
    "tokenize": cleaning_sql.TOKENIZE_SQL,
    "union_variants": cleaning_sql.UNION_VARIANTS_SQL,
    "labels_per_variant": evaluation_sql.LABELS_PER_VARIANT_SQL,
    "join_predictions_labels": evaluation_sql.JOIN_PREDICTIONS_LABELS_SQL,
    "join_length_bucket": evaluation_sql.JOIN_LENGTH_BUCKET_SQL,
    "variant_filter": evaluation_sql.VARIANT_FILTER_SQL,
    "slice_filter": evaluation_sql.SLICE_FILTER_SQL,
    "distinct_slices": evaluation_sql.DISTINCT_SLICES_SQL,
    "slice_support": evaluation_sql.SLICE_SUPPORT_SQL,
    "probability_calibration": evaluation_sql.PROBABILITY_CALIBRATION_SQL,
    "confusion_counts": evaluation_sql.CONFUSION_COUNTS_SQL,
    "sliced_metrics": evaluation_sql.SLICED_METRICS_SQL,
    "overall_model_metrics": evaluation_sql.OVERALL_MODEL_METRICS_SQL,
    "best_model_per_slice": evaluation_sql.BEST_MODEL_PER_SLICE_SQL,
    "metric_matrix": evaluation_sql.METRIC_MATRIX_SQL,
    "variant_comparison": evaluation_sql.VARIANT_COMPARISON_SQL,
    "metrics_report": evaluation_sql.METRICS_REPORT_SQL,
    "prediction_validation": evaluation_sql.PREDICTION_VALIDATION_SQL,
    "archive_metric_drift": evaluation_sql.ARCHIVE_METRIC_DRIFT_SQL,
    "model_version_comparison": comparison_sql.MODEL_VERSION_COMPARISON_SQL,
    "paired_significance": comparison_sql.PAIRED_SIGNIFICANCE_SQL,
    "probability_ranking": comparison_sql.PROBABILITY_RANKING_SQL,
    "product_sentiment_trend": comparison_sql.PRODUCT_SENTIMENT_TREND_SQL,
    "hard_reviews": comparison_sql.HARD_REVIEWS_SQL,
}
