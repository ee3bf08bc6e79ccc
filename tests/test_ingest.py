"""The first-n cut in feed order, against a brute-force sort of every record."""

import datetime as dt
from collections import Counter

from reviewscope.operators.ingest import first_records
from reviewscope.sources.feed import FEED_SCHEMA


def _feed_rows():
    """Made-up feed of three files; copies of one line straddle cuts, and line numbers leave gaps."""
    t1 = dt.datetime(2020, 1, 1)
    t2 = dt.datetime(2020, 1, 2)
    layout = [
        (t1, "b.csv", [1, 2, 2, 2, 5, 9, 9, 10]),
        (t1, "a.csv", [0, 3, 3]),
        (t2, "c.csv", [-1, 4, 4, 4, 4, 7]),
    ]
    names = FEED_SCHEMA.fieldNames()
    rows = []
    for landed_at, file_name, lines in layout:
        for line_no in lines:
            row = {name: None for name in names}
            row.update(
                file_name=file_name,
                line_no=line_no,
                landed_at=landed_at,
                id=str(line_no * 10),
                text=f"{file_name}:{line_no}",
                score="5",
            )
            rows.append(tuple(row[name] for name in names))
    return rows


def test_first_records_matches_sorted_prefix(spark):
    rows = _feed_rows()
    names = FEED_SCHEMA.fieldNames()
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    pos = {name: i for i, name in enumerate(names)}
    ordered = sorted(rows, key=lambda r: (r[pos["landed_at"]], r[pos["file_name"]], r[pos["line_no"]]))
    for n in range(0, len(rows) + 2):
        got = first_records(feed, n, lines_per_block=2).select(*names).collect()
        assert Counter(tuple(r) for r in got) == Counter(ordered[:n]), n


def test_repeated_review_ids_counts_copies_deliveries_and_texts(spark):
    from reviewscope.operators.ingest import repeated_review_ids

    names = FEED_SCHEMA.fieldNames()
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    # Made-up records: id 7 arrives as two copies of one line and again later with
    # new text; unparsable ids all become 0; id 9 arrives once.
    records = [
        ("7", "a.csv", 1, t1, "fine"),
        ("7", "a.csv", 1, t1, "fine"),
        (" 7 ", "b.csv", 4, t2, "better"),
        ("x", "a.csv", 2, t1, "one"),
        ("", "a.csv", 3, t1, "two"),
        (None, "b.csv", 1, t2, "two"),
        ("9", "b.csv", 2, t2, "solo"),
    ]
    rows = []
    for rid, file_name, line_no, landed_at, text in records:
        row = {name: None for name in names}
        row.update(id=rid, file_name=file_name, line_no=line_no, landed_at=landed_at, text=text)
        rows.append(tuple(row[name] for name in names))
    got = {r["id"]: r.asDict() for r in repeated_review_ids(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert set(got) == {0, 7}
    assert got[7] == dict(
        id=7, n_records=3, n_deliveries=2, n_texts=2, first_file_name="a.csv", first_line_no=1,
        latest_file_name="b.csv", latest_line_no=4, text_changed=True,
    )
    assert got[0] == dict(
        id=0, n_records=3, n_deliveries=3, n_texts=2, first_file_name="a.csv", first_line_no=2,
        latest_file_name="b.csv", latest_line_no=1, text_changed=True,
    )
