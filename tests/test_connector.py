"""The experiment with its stage tables behind other connectors."""

from reviewscope.plans import jobs
from reviewscope.plans.experiment import run_stage_by_stage
from reviewscope.sources.connector import ConnectorStore
from reviewscope.sources.tables import STAGE_TABLES, TABLE_KEYS
from tests.test_jobs import two_kinds, write_feed

METRICS = ["model_name", "data_type", "length_bucket", "accuracy", "precision", "recall", "f1_score"]


def rows_of(table):
    return sorted(map(repr, table.collect()))


def keyed_source(folder):
    """A connector that keeps tables as pickled rows and lets the last written row of a key win."""
    keys, kept = dict(TABLE_KEYS), folder
    vector_table = "id bigint, data_type string, features string, text_field string"

    from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

    from reviewscope.sources.tables import table_schema

    schemas = {name: vector_table if name == "reviews_features" else table_schema(name) for name in keys}

    class Writer(DataSourceWriter):
        def __init__(self, table):
            self.table = table

        def write(self, rows):
            import pickle
            import time
            import uuid

            with open(f"{kept}/{self.table}-{time.time_ns():020d}-{uuid.uuid4().hex}", "wb") as out:
                pickle.dump([tuple(row) for row in rows], out)
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def __init__(self, table, names):
            self.table, self.names = table, names

        def read(self, partition):
            import glob
            import pickle

            rows = {}
            for path in sorted(glob.glob(f"{kept}/{self.table}-*")):
                with open(path, "rb") as part:
                    for row in pickle.load(part):
                        rows[tuple(row[self.names.index(key)] for key in keys[self.table])] = row
            yield from rows.values()

    class Keyed(DataSource):
        @classmethod
        def name(cls):
            return "keyed"

        def schema(self):
            assert self.options["owner"] == "tests"
            return schemas[self.options["table"]]

        def reader(self, schema):
            return Reader(self.options["table"], schema.fieldNames())

        def writer(self, schema, overwrite):
            assert self.options["owner"] == "tests" and not overwrite
            return Writer(self.options["table"])

    return Keyed


def test_every_connector_gives_the_same_result(spark, tmp_path):
    feed_dir = write_feed(spark, tmp_path / "feed", [*two_kinds(1, 60), (61, 5, 'a "quoted",\r\nbroken line'), (62, 1, "")])
    feed = jobs.feed_of(spark, feed_dir)
    expected = rows_of(jobs.minimum_slice_job(spark, feed_dir).select(*METRICS))
    (tmp_path / "keyed").mkdir()
    spark.dataSource.register(keyed_source(str(tmp_path / "keyed")))
    stores = [
        ConnectorStore(spark, "orc", str(tmp_path / "orc"), compression="zlib"),
        ConnectorStore(spark, "json", str(tmp_path / "json"), ignoreNullFields="false"),
        ConnectorStore(spark, "keyed", owner="tests"),
    ]
    for store in stores:
        assert rows_of(run_stage_by_stage(feed, store)) == expected, store.fmt
        before = {name: rows_of(store.read(name)) for name in STAGE_TABLES}
        run_stage_by_stage(feed, store)
        for name in STAGE_TABLES:
            assert rows_of(store.read(name)) == before[name], (store.fmt, name)
            assert store.read(name).groupBy(*TABLE_KEYS[name]).count().where("count > 1").isEmpty()
        texts = {r["id"]: r["text"] for r in store.read("reviews_raw").where("id > 60").collect()}
        assert texts == {61: 'a "quoted",\r\nbroken line', 62: ""}


def test_other_rows_stay(spark, tmp_path):
    store = ConnectorStore(spark, "orc", str(tmp_path / "tables"))
    for first in (1, 31):
        run_stage_by_stage(jobs.feed_of(spark, write_feed(spark, tmp_path / "feed", two_kinds(first, 60))), store)
    assert {r["id"] for r in store.read("reviews_raw").collect()} == set(range(1, 91))
