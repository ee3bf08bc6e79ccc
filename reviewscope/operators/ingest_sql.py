"""DuckDB statements of the ingest results, over the feed table ``review_feed``.

They restate the ingest rules in plain SQL so the Spark operators can be
checked against an independent engine. ``PARSED`` and ``RAW`` are shared
CTE fragments.
"""

# ASCII white space trimmed around numeric fields: space, tab, LF, VT, FF, CR.
_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _lenient(column: str, sql_type: str) -> str:
    t = f"trim({column}, {_BLANKS})"
    return f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS {sql_type}) END, 0)"


PARSED = f"""parsed AS (
  SELECT file_name, line_no, landed_at,
         {_lenient('id', 'BIGINT')} AS id,
         CAST({_lenient('score', 'INTEGER')} AS INTEGER) AS score,
         CAST({_lenient('helpfulness_numerator', 'INTEGER')} AS INTEGER) AS helpfulnessnumerator,
         CAST({_lenient('helpfulness_denominator', 'INTEGER')} AS INTEGER) AS helpfulnessdenominator,
         coalesce(text, '') AS text,
         CAST(length(coalesce(text, '')) AS INTEGER) AS text_length
  FROM review_feed
)"""

RAW = """raw AS (
  SELECT id, score, helpfulnessnumerator, helpfulnessdenominator, text, text_length
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
        FROM parsed)
  WHERE rn = 1
)"""

CSV_INGEST_SQL = f"""WITH {PARSED}
SELECT file_name, line_no, id, score, helpfulnessnumerator, helpfulnessdenominator, text, text_length FROM parsed"""

INGEST_REVIEWS_SQL = f"""WITH {PARSED}, {RAW}
SELECT * FROM raw"""

INGEST_LIMIT_SQL = f"""WITH {PARSED.replace('FROM review_feed', 'FROM (SELECT * FROM review_feed ORDER BY landed_at, file_name, line_no LIMIT 50000)')}, {RAW}
SELECT * FROM raw"""

LENIENT_INT_SQL = f"""WITH vals AS (
  SELECT id AS raw_value FROM review_feed
  UNION ALL SELECT score FROM review_feed
  UNION ALL SELECT helpfulness_numerator FROM review_feed
  UNION ALL SELECT helpfulness_denominator FROM review_feed
)
SELECT raw_value, {_lenient('raw_value', 'BIGINT')} AS parsed, count(*) AS n_rows
FROM vals GROUP BY raw_value"""


def _validation_row(field: str, sql_type: str) -> str:
    t = f"trim({field}, {_BLANKS})"
    ok = f"(regexp_full_match({t}, '[+-]?[0-9]+') AND try_cast({t} AS {sql_type}) IS NOT NULL)"
    return f"""SELECT '{field}' AS field, count(*) AS n_records,
       count(*) FILTER (WHERE {field} IS NULL) AS n_null,
       count(*) FILTER (WHERE {field} IS NOT NULL AND NOT {ok}) AS n_unparsable,
       count(*) FILTER (WHERE {_lenient(field, sql_type)} = 0) AS n_zero
FROM review_feed"""


FEED_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    _validation_row(f, t)
    for f, t in (
        ("id", "BIGINT"),
        ("score", "INTEGER"),
        ("helpfulness_numerator", "INTEGER"),
        ("helpfulness_denominator", "INTEGER"),
    )
)

RATING_LABEL_SQL = f"""SELECT raw_score, score,
       CASE WHEN score > 3 THEN 1 ELSE 0 END AS rating_label,
       CASE WHEN score > 3 THEN 'positive' ELSE 'negative' END AS sentiment_text,
       n_rows
FROM (SELECT score AS raw_score, CAST({_lenient('score', 'INTEGER')} AS INTEGER) AS score, count(*) AS n_rows
      FROM review_feed GROUP BY 1, 2)"""

TABLE_SCAN_SQL = "SELECT * FROM review_feed"

KEYED_UPSERT_SQL = """SELECT model_name, data_type, id, prediction, probability, scored_at
FROM (SELECT *, row_number() OVER (PARTITION BY model_name, data_type, id ORDER BY scored_at DESC) AS rn
      FROM stored_predictions)
WHERE rn = 1"""

REPEATED_REVIEW_IDS_SQL = f"""WITH {PARSED},
ranked AS (
  SELECT id, file_name, line_no,
         row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name, line_no) AS r_first,
         row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS r_last
  FROM parsed
),
agg AS (
  SELECT id, count(*) AS n_records, count(DISTINCT text) AS n_texts FROM parsed GROUP BY id HAVING count(*) > 1
),
deliveries AS (
  SELECT id, count(*) AS n_deliveries FROM (SELECT DISTINCT id, file_name, line_no FROM parsed) GROUP BY id
)
SELECT a.id, a.n_records, d.n_deliveries, a.n_texts,
       f.file_name AS first_file_name, f.line_no AS first_line_no,
       l.file_name AS latest_file_name, l.line_no AS latest_line_no,
       a.n_texts > 1 AS text_changed
FROM agg a
JOIN deliveries d USING (id)
JOIN ranked f ON f.id = a.id AND f.r_first = 1
JOIN ranked l ON l.id = a.id AND l.r_last = 1"""
