"""DuckDB statements of the evaluation results over ``stored_predictions``,
``review_feed`` and ``metric_archive``."""

from reviewscope.operators.cleaning_sql import REVIEW_CTES
from reviewscope.operators.ingest_sql import KEYED_UPSERT_SQL

CURRENT = f"cur AS ({KEYED_UPSERT_SQL})"

SCORED = """lpv AS (
  SELECT id, v.data_type, rating_label FROM labels CROSS JOIN (VALUES ('raw'), ('clean')) AS v(data_type)
),
jpl AS (
  SELECT c.model_name, c.data_type, c.id, c.prediction, c.probability, l.rating_label
  FROM cur c JOIN lpv l ON c.id = l.id AND c.data_type = l.data_type
),
scored AS (
  SELECT j.*, b.length_bucket FROM jpl j LEFT JOIN cleaned b ON j.id = b.id
)"""

COUNTS = """counts AS (
  SELECT model_name, data_type, length_bucket,
         count(*) FILTER (WHERE prediction = 1 AND rating_label = 1) AS tp,
         count(*) FILTER (WHERE prediction = 0 AND rating_label = 0) AS tn,
         count(*) FILTER (WHERE prediction = 1 AND rating_label = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND rating_label = 1) AS fn
  FROM scored GROUP BY model_name, data_type, length_bucket
)"""

METRICS = """pr AS (
  SELECT *, (tp + tn)::DOUBLE / greatest(tp + tn + fp + fn, 1) AS accuracy,
         tp::DOUBLE / greatest(tp + fp, 1) AS "precision", tp::DOUBLE / greatest(tp + fn, 1) AS recall
  FROM counts
),
metrics AS (
  SELECT model_name, data_type, length_bucket, accuracy, "precision", recall,
         2 * "precision" * recall / greatest("precision" + recall, 0.000001) AS f1_score
  FROM pr
)"""

BASE = f"WITH {REVIEW_CTES}, {CURRENT}, {SCORED}"

LABELS_PER_VARIANT_SQL = f"WITH {REVIEW_CTES}, {CURRENT}, {SCORED}\nSELECT id, data_type, rating_label FROM lpv"

JOIN_PREDICTIONS_LABELS_SQL = f"{BASE}\nSELECT * FROM jpl"

JOIN_LENGTH_BUCKET_SQL = f"{BASE}\nSELECT * FROM scored"

VARIANT_FILTER_SQL = f"""WITH {CURRENT}
SELECT model_name, id, prediction, probability, scored_at FROM cur WHERE data_type = 'clean'"""

SLICE_FILTER_SQL = f"""{BASE}
SELECT id, prediction, probability, rating_label FROM scored
WHERE model_name = 'NB' AND data_type = 'clean' AND length_bucket = 'long'"""

DISTINCT_SLICES_SQL = f"""{BASE}
SELECT model_name, data_type, length_bucket, count(*) AS n_rows FROM scored GROUP BY ALL"""

SLICE_SUPPORT_SQL = f"""{BASE}
SELECT model_name, data_type, length_bucket, count(*) AS n_rows,
       count(*) FILTER (WHERE prediction IN (0, 1) AND rating_label IN (0, 1)) AS n_counted,
       count(*) FILTER (WHERE rating_label = 1) AS n_positive,
       count(*) FILTER (WHERE rating_label = 0) AS n_negative,
       count(*) FILTER (WHERE prediction = 1) AS n_predicted_positive,
       (count(*) FILTER (WHERE rating_label = 1))::DOUBLE / count(*) AS positive_share
FROM scored GROUP BY model_name, data_type, length_bucket"""

PROBABILITY_CALIBRATION_SQL = f"""{BASE},
banded AS (
  SELECT *, CASE WHEN probability >= 0 AND probability <= 1
                 THEN least(floor(probability * 10), 9)::INTEGER END AS bin
  FROM scored
)
SELECT model_name, data_type, bin, bin / 10.0 AS bin_low, count(*) AS n_rows,
       count(*) FILTER (WHERE rating_label = 1) AS n_positive,
       avg(CASE WHEN probability >= 0 AND probability <= 1 THEN probability END) AS mean_probability,
       (count(*) FILTER (WHERE rating_label = 1))::DOUBLE / count(*) AS positive_rate
FROM banded GROUP BY model_name, data_type, bin"""

CONFUSION_COUNTS_SQL = f"{BASE}, {COUNTS}\nSELECT * FROM counts"

SLICED_METRICS_SQL = f"{BASE}, {COUNTS}, {METRICS}\nSELECT * FROM metrics"

OVERALL_MODEL_METRICS_SQL = f"""{BASE},
{COUNTS.replace('length_bucket,', '').replace(', length_bucket', '')},
{METRICS.replace('length_bucket, ', '')}
SELECT m.model_name, m.data_type, c.tp, c.tn, c.fp, c.fn, m.accuracy, m."precision", m.recall, m.f1_score
FROM metrics m JOIN counts c USING (model_name, data_type)"""

BEST_MODEL_PER_SLICE_SQL = f"""{BASE}, {COUNTS}, {METRICS}
SELECT data_type, length_bucket, model_name, f1_score, accuracy, n_models
FROM (SELECT *, row_number() OVER (PARTITION BY data_type, length_bucket
                                   ORDER BY f1_score DESC, accuracy DESC, model_name) AS rk,
             count(*) OVER (PARTITION BY data_type, length_bucket) AS n_models
      FROM metrics)
WHERE rk = 1"""

_LONG = """long_metrics AS (
  SELECT model_name, data_type, length_bucket, 'accuracy' AS metric, accuracy AS value FROM metrics
  UNION ALL SELECT model_name, data_type, length_bucket, 'precision', "precision" FROM metrics
  UNION ALL SELECT model_name, data_type, length_bucket, 'recall', recall FROM metrics
  UNION ALL SELECT model_name, data_type, length_bucket, 'f1_score', f1_score FROM metrics
)"""

_MATRIX = """SELECT metric, data_type, model_name,
       max(value) FILTER (WHERE length_bucket = 'short') AS short,
       max(value) FILTER (WHERE length_bucket = 'medium') AS medium,
       max(value) FILTER (WHERE length_bucket = 'long') AS long
FROM long_metrics WHERE length_bucket IS NOT NULL
GROUP BY metric, data_type, model_name"""

METRIC_MATRIX_SQL = f"{BASE}, {COUNTS}, {METRICS}, {_LONG}\n{_MATRIX}"

VARIANT_COMPARISON_SQL = f"""{BASE}, {COUNTS}, {METRICS}, {_LONG}
SELECT metric, model_name, length_bucket, raw, clean, clean - raw AS clean_minus_raw
FROM (SELECT metric, model_name, length_bucket,
             max(value) FILTER (WHERE data_type = 'raw') AS raw,
             max(value) FILTER (WHERE data_type = 'clean') AS clean
      FROM long_metrics GROUP BY metric, model_name, length_bucket)"""

METRICS_REPORT_SQL = f"""WITH metrics AS (
  SELECT model_name, data_type, length_bucket, CAST(accuracy AS DOUBLE) AS accuracy,
         CAST("precision" AS DOUBLE) AS "precision", CAST(recall AS DOUBLE) AS recall,
         CAST(f1_score AS DOUBLE) AS f1_score
  FROM (SELECT *, row_number() OVER (PARTITION BY model_name, data_type, length_bucket ORDER BY computed_at DESC) AS rn
        FROM metric_archive WHERE length_bucket IS NOT NULL)
  WHERE rn = 1
), {_LONG}
{_MATRIX}"""

PREDICTION_VALIDATION_SQL = f"""WITH {REVIEW_CTES}, {CURRENT}
SELECT model_name, data_type, id, problem FROM (
  SELECT c.model_name, c.data_type, c.id,
         CASE WHEN c.prediction IS NULL THEN 'null_prediction'
              WHEN c.prediction NOT IN (0, 1) THEN 'bad_class'
              WHEN r.id IS NULL THEN 'unknown_review'
              WHEN c.probability IS NULL THEN 'null_probability'
              WHEN c.probability < 0 OR c.probability > 1 THEN 'bad_probability'
              WHEN (c.prediction = 1 AND c.probability <= 0.5) OR (c.prediction = 0 AND c.probability > 0.5)
                THEN 'inconsistent'
         END AS problem
  FROM cur c LEFT JOIN raw r ON c.id = r.id)
WHERE problem IS NOT NULL"""

ARCHIVE_METRIC_DRIFT_SQL = """WITH a AS (
  SELECT run_id, model_name, data_type, length_bucket, computed_at, accuracy::DOUBLE AS accuracy,
         "precision"::DOUBLE AS "precision", recall::DOUBLE AS recall, f1_score::DOUBLE AS f1_score
  FROM metric_archive
),
per_run AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, model_name, data_type, length_bucket
      ORDER BY computed_at DESC, accuracy DESC NULLS LAST, "precision" DESC NULLS LAST,
               recall DESC NULLS LAST, f1_score DESC NULLS LAST) AS rk
    FROM a)
  WHERE rk = 1
)
SELECT model_name, data_type, length_bucket, run_id, computed_at,
       lag(run_id) OVER w AS previous_run_id,
       accuracy, accuracy - lag(accuracy) OVER w AS accuracy_change,
       "precision", "precision" - lag("precision") OVER w AS precision_change,
       recall, recall - lag(recall) OVER w AS recall_change,
       f1_score, f1_score - lag(f1_score) OVER w AS f1_score_change,
       (f1_score - lag(f1_score) OVER w) < 0 AS f1_regressed
FROM per_run
WINDOW w AS (PARTITION BY model_name, data_type, length_bucket ORDER BY computed_at, run_id)"""
