"""DuckDB statements of the model comparisons over ``stored_predictions``,
``versioned_predictions`` and ``review_feed``."""

from reviewscope.operators.cleaning_sql import REVIEW_CTES
from reviewscope.operators.evaluation_sql import BASE
from reviewscope.operators.ingest_sql import _lenient

MODEL_VERSION_COMPARISON_SQL = f"""WITH {REVIEW_CTES},
judged AS (
  SELECT model_name, data_type, model_version, id, prediction = rating_label AS is_right
  FROM (SELECT DISTINCT * FROM versioned_predictions
        QUALIFY row_number() OVER (PARTITION BY model_version, model_name, data_type, id ORDER BY scored_at DESC) = 1)
  JOIN labels USING (id) WHERE prediction IN (0, 1)
),
versions AS (
  SELECT *, lag(model_version) OVER (PARTITION BY model_name, data_type ORDER BY model_version) AS previous_version
  FROM (SELECT DISTINCT model_name, data_type, model_version FROM judged)
)
SELECT v.model_name, v.data_type, v.model_version, v.previous_version, count(p.id) AS n_both,
       count(*) FILTER (WHERE NOT p.is_right AND c.is_right) AS n_fixed,
       count(*) FILTER (WHERE p.is_right AND NOT c.is_right) AS n_broken,
       avg(p.is_right::INTEGER) AS accuracy_before,
       avg(c.is_right::INTEGER) FILTER (WHERE p.id IS NOT NULL) AS accuracy_after
FROM versions v JOIN judged c USING (model_name, data_type, model_version)
LEFT JOIN judged p ON p.model_name = v.model_name AND p.data_type = v.data_type
  AND p.model_version = v.previous_version AND p.id = c.id
WHERE v.previous_version IS NOT NULL GROUP BY ALL"""

PAIRED_SIGNIFICANCE_SQL = f"""{BASE},
judged AS (SELECT *, prediction = rating_label AS is_right FROM scored WHERE prediction IN (0, 1)),
counted AS (
  SELECT a.model_name AS model_a, a.data_type AS data_type_a, b.model_name AS model_b, b.data_type AS data_type_b,
         a.length_bucket AS length_bucket,
         count(*) FILTER (WHERE a.is_right AND b.is_right) AS both_right,
         count(*) FILTER (WHERE a.is_right AND NOT b.is_right) AS only_a_right,
         count(*) FILTER (WHERE NOT a.is_right AND b.is_right) AS only_b_right,
         count(*) FILTER (WHERE NOT a.is_right AND NOT b.is_right) AS both_wrong
  FROM judged a JOIN judged b ON a.id = b.id AND (a.model_name, a.data_type) < (b.model_name, b.data_type)
  GROUP BY ALL
)
SELECT *, CASE WHEN only_a_right + only_b_right > 0
               THEN (only_a_right - only_b_right) ** 2 / (only_a_right + only_b_right) END AS statistic,
       coalesce(statistic > 3.841, false) AS significant
FROM counted"""

PROBABILITY_RANKING_SQL = f"""{BASE},
usable AS (SELECT * FROM jpl WHERE probability IS NOT NULL AND NOT isnan(probability)),
sizes AS (
  SELECT model_name, data_type, count(*) FILTER (WHERE rating_label = 1) AS n_positive,
         count(*) FILTER (WHERE rating_label = 0) AS n_negative,
         count(*) FILTER (WHERE rating_label = 1 AND probability > 0.5) AS tp,
         count(*) FILTER (WHERE probability > 0.5) AS predicted
  FROM usable GROUP BY ALL
),
cuts AS (
  SELECT model_name, data_type, probability, count(*) FILTER (WHERE rating_label = 1) AS pos,
         count(*) FILTER (WHERE rating_label = 0) AS neg
  FROM usable GROUP BY ALL
),
running AS (
  SELECT *, sum(pos) OVER w AS tp_at, sum(pos + neg) OVER w AS predicted_at, sum(neg) OVER w AS neg_from
  FROM cuts WINDOW w AS (PARTITION BY model_name, data_type ORDER BY probability DESC)
),
judged AS (
  SELECT r.*, n_positive, n_negative, tp, predicted, 2.0::DOUBLE * tp_at / (predicted_at + n_positive) AS f1
  FROM running r JOIN sizes USING (model_name, data_type)
)
SELECT model_name, data_type, n_positive, n_negative,
       CASE WHEN n_positive > 0 AND n_negative > 0
            THEN sum(pos * (n_negative - neg_from + neg / 2.0::DOUBLE)) / (n_positive::DOUBLE * n_negative) END AS auc,
       arg_max(probability, (f1, probability)) AS best_cut, max(f1) AS best_f1,
       CASE WHEN predicted + n_positive > 0 THEN 2.0::DOUBLE * tp / (predicted + n_positive) ELSE 0 END AS default_f1
FROM judged GROUP BY model_name, data_type, n_positive, n_negative, tp, predicted"""

PRODUCT_SENTIMENT_TREND_SQL = f"""WITH kept AS (
  SELECT product_id, landed_at, {_lenient('score', 'INTEGER')} AS stars, {_lenient('review_time', 'BIGINT')} AS written
  FROM (SELECT *, {_lenient('id', 'BIGINT')} AS review_id FROM review_feed)
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
),
monthly AS (
  SELECT product_id,
         CASE WHEN written > 0 AND written <= epoch(landed_at)
              THEN date_trunc('month', DATE '1970-01-01' + CAST(written // 86400 AS INTEGER))::DATE END AS month,
         count(*) AS n_reviews, count(*) FILTER (WHERE stars > 3) AS n_positive,
         count(*) FILTER (WHERE stars > 3) / count(*) AS positive_share
  FROM kept GROUP BY ALL
)
SELECT *, CASE WHEN month IS NOT NULL THEN positive_share - lag(positive_share)
               OVER (PARTITION BY product_id, month IS NULL ORDER BY month) END AS change
FROM monthly"""

HARD_REVIEWS_SQL = f"""{BASE}
SELECT j.id, j.data_type, j.rating_label, r.score, count(*) AS n_models,
       count(*) FILTER (WHERE prediction <> j.rating_label) AS n_wrong,
       list(model_name ORDER BY model_name) FILTER (WHERE prediction <> j.rating_label) AS wrong_models, r.text
FROM jpl j JOIN raw r ON r.id = j.id WHERE prediction IN (0, 1)
GROUP BY j.id, j.data_type, j.rating_label, r.score, r.text HAVING 2 * n_wrong > n_models"""
