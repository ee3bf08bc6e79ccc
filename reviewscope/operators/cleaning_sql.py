"""DuckDB statements of the cleaning, label and split results over ``review_feed``.

DuckDB lowercases 'İ' to a plain 'i' where Spark (Java) gives 'i' plus a
combining dot, so the statements spell that one mapping out first.
"""

from reviewscope.operators.ingest_sql import PARSED, RAW

_LOWER = "lower(replace(text, 'İ', 'i' || chr(775)))"
_CLEAN = (
    "trim(regexp_replace(regexp_replace(regexp_replace("
    f"{_LOWER}, '<[^>]+>', ' ', 'g'), '[^a-z0-9 \\t\\n\\x0B\\f\\r]', ' ', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ')"
)

CLEANED = f"""cleaned AS (
  SELECT id, score, clean_text, CAST(length(clean_text) AS INTEGER) AS clean_text_length,
         CASE WHEN length(clean_text) < 50 THEN 'short' WHEN length(clean_text) < 200 THEN 'medium' ELSE 'long' END
           AS length_bucket
  FROM (SELECT id, score, {_CLEAN} AS clean_text FROM raw)
)"""

LABELS = """labels AS (
  SELECT id, CASE WHEN score > 3 THEN 1 ELSE 0 END AS rating_label,
         CASE WHEN score > 3 THEN 'positive' ELSE 'negative' END AS sentiment_text
  FROM cleaned
)"""

REVIEW_CTES = f"{PARSED}, {RAW}, {CLEANED}, {LABELS}"

CLEAN_REVIEWS_SQL = f"WITH {REVIEW_CTES}\nSELECT * FROM cleaned"

LABEL_REVIEWS_SQL = f"WITH {REVIEW_CTES}\nSELECT * FROM labels"

TEXT_LENGTH_SQL = f"""WITH {REVIEW_CTES}
SELECT r.id, r.text_length, c.clean_text_length FROM raw r JOIN cleaned c USING (id)"""

STRIP_HTML_TAGS_SQL = f"""WITH {PARSED}, {RAW}
SELECT id, regexp_replace(text, '<[^>]+>', ' ', 'g') AS stripped FROM raw"""

STRIP_SYMBOLS_SQL = f"""WITH {PARSED}, {RAW}
SELECT id, regexp_replace({_LOWER}, '[^a-z0-9 \\t\\n\\x0B\\f\\r]', ' ', 'g') AS symbols_stripped FROM raw"""

LENGTH_BUCKET_SQL = f"""WITH {REVIEW_CTES}
SELECT length_bucket, count(*) AS n_reviews, min(clean_text_length) AS min_length, max(clean_text_length) AS max_length
FROM cleaned GROUP BY length_bucket"""

BUCKET_LABEL_PROFILE_SQL = f"""WITH {REVIEW_CTES}
SELECT length_bucket, count(*) AS n_reviews, CAST(sum(rating_label) AS BIGINT) AS n_positive,
       sum(rating_label)::DOUBLE / count(*) AS positive_share,
       min(clean_text_length) AS min_clean_length, max(clean_text_length) AS max_clean_length
FROM cleaned JOIN labels USING (id) GROUP BY length_bucket"""

SPLIT = """split AS (
  SELECT id, CASE WHEN ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 100 >= 80
                  THEN 'test' ELSE 'train' END AS split
  FROM raw
)"""

TRAIN_TEST_SPLIT_SQL = f"WITH {PARSED}, {RAW}, {SPLIT}\nSELECT * FROM split"

SPLIT_PROFILE_SQL = f"""WITH {REVIEW_CTES}, {SPLIT}
SELECT split, length_bucket, count(*) AS n_reviews, CAST(sum(rating_label) AS BIGINT) AS n_positive
FROM split JOIN cleaned USING (id) JOIN labels USING (id) GROUP BY split, length_bucket"""

TOKENIZE_SQL = f"""WITH {REVIEW_CTES}
SELECT id, 'raw' AS data_type, regexp_extract_all({_LOWER}, '[a-z0-9_]+') AS tokens FROM raw
UNION ALL
SELECT id, 'clean', regexp_extract_all(clean_text, '[a-z0-9_]+') FROM cleaned"""

UNION_VARIANTS_SQL = f"""WITH {REVIEW_CTES}
SELECT id, 'raw' AS data_type, coalesce(text, '') AS text_field FROM raw
UNION ALL
SELECT id, 'clean', coalesce(clean_text, '') FROM cleaned"""
