"""Changes between two versions of a table, and monthly counts over landing files."""

import datetime as dt
import random

import pytest

from reviewscope.sources.changes import apply_changes, table_changes
from reviewscope.sources.tables import TableMissing, TableStore


def test_changes_between_stored_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    kind = "id int, part string, text string, n double"
    old = [(1, "a", "same", 1.0), (1, "b", "", 1.0), (2, None, "x", None), (3, "a", "gone", 1.0), (4, None, None, float("nan"))]
    new = [(1, "a", "same", 1.0), (1, "b", None, 2.0), (2, None, "y", None), (5, None, "new", 1.0), (4, None, None, float("nan"))]
    for rows in (old, new):
        store.overwrite("t", spark.createDataFrame(rows, kind))
    first, second = (store.read("t", version) for version in store.versions("t"))
    found = table_changes(first, second, ["id", "part"])
    assert found.columns == ["id", "part", "change", "changed_columns", "before", "after"]
    got = {(r["id"], r["part"]): (r["change"], r["changed_columns"], r["before"] and tuple(r["before"]), r["after"] and tuple(r["after"])) for r in found.collect()}
    assert got == {
        (1, "b"): ("updated", ["text", "n"], ("", 1.0), (None, 2.0)),
        (2, None): ("updated", ["text"], ("x", None), ("y", None)),
        (3, "a"): ("deleted", [], ("gone", 1.0), None),
        (5, None): ("inserted", [], None, ("new", 1.0)),
    }
    assert table_changes(apply_changes(first, found, ["id", "part"]), second, ["id", "part"]).isEmpty()
    back = {(r["id"], r["part"]): r["change"] for r in table_changes(second, first, ["id", "part"]).collect()}
    assert back == {(1, "b"): "updated", (2, None): "updated", (3, "a"): "inserted", (5, None): "deleted"}
    with pytest.raises(TableMissing):
        store.read("t", 9)
