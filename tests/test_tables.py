"""Keyed upserts, CSV ingest, the ingest limit and the split."""

import os
import tempfile

from reviewscope.operators.ingest import first_records, ingest_reviews, parse_records
from reviewscope.operators.split import train_test_split
from reviewscope.plans.jobs import feed_of
from reviewscope.sources.feed import read_review_csv
from reviewscope.sources.tables import TableStore

# A made-up delivered CSV with quoting, a multi-line field, bad numbers and a repeated id.
CSV = '''Id,Extra,HelpfulnessNumerator,HelpfulnessDenominator,Score,Text
1,x,1,2,5,Great <br />Coffee!!
2,x,0,0,3,"So-so, ""fine"" I guess"
3,x,,n/a,4.0,"two
lines"
4,x,1,1, 4 ,
oops,x,0,0,1,bad id
1,x,2,2,2,changed my mind
'''


def test_csv_ingest_and_upsert(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "reviews_20120101_000.csv"), "w") as fh:
        fh.write(CSV)
    feed = read_review_csv(spark, folder)
    parsed = parse_records(feed).orderBy("line_no").collect()
    got = [(r["id"], r["score"], r["helpfulnessnumerator"], r["helpfulnessdenominator"], r["text_length"]) for r in parsed]
    assert got == [(1, 5, 1, 2, 20), (2, 3, 0, 0, 21), (3, 0, 0, 0, 9), (4, 4, 1, 1, 0), (0, 1, 0, 0, 6), (1, 2, 2, 2, 15)]
    raw = ingest_reviews(feed)
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = store.upsert("reviews_raw", raw)
    assert first.count() == 5
    assert first.where("id = 1").first()["score"] == 2
    again = store.upsert("reviews_raw", raw)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    limited = ingest_reviews(first_records(feed, 5))
    assert limited.where("id = 1").first()["score"] == 5


def test_upsert_keeps_other_rows_and_latest_wins(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    a = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k long, v string, t long")
    b = spark.createDataFrame([(2, "c", 2), (3, "d", 2)], "k long, v string, t long")
    store.upsert("t", a, key=["k"], order_by=["t"])
    out = store.upsert("t", b, key=["k"], order_by=["t"])
    assert sorted(map(tuple, out.collect())) == [(1, "a", 1), (2, "c", 2), (3, "d", 2)]
    older = spark.createDataFrame([(2, "old", 0)], "k long, v string, t long")
    out = store.upsert("t", older, key=["k"], order_by=["t"])
    assert sorted(map(tuple, out.collect())) == [(1, "a", 1), (2, "c", 2), (3, "d", 2)]


def test_ingest_limit_matches_sorting_the_whole_feed(spark, small_dir):
    feed = feed_of(spark, small_dir)
    n = 250
    got = sorted(map(tuple, ingest_reviews(first_records(feed, n)).collect()))
    pdf = feed.toPandas().sort_values(["landed_at", "file_name", "line_no"], kind="stable").head(n)
    head = spark.createDataFrame(pdf, schema=feed.schema)
    expected = sorted(map(tuple, ingest_reviews(head).collect()))
    assert got == expected


def test_split_does_not_depend_on_layout(spark, small_dir):
    ids = ingest_reviews(feed_of(spark, small_dir)).select("id")
    a = sorted(map(tuple, train_test_split(ids).collect()))
    b = sorted(map(tuple, train_test_split(ids.repartition(7)).collect()))
    assert a == b
    share = sum(1 for _i, s in a if s == "test") / len(a)
    assert 0.1 < share < 0.3
