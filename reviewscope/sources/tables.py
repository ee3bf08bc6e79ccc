"""Keyed stage tables stored as Parquet.

The experiment keeps six stage tables, each with a primary key: writing rows
whose key already exists replaces them, other rows stay. Parquet enforces no
key and a table cannot be overwritten while it is being read, so every write
produces a new numbered version directory and readers take the newest
complete one (Spark's writer leaves ``_SUCCESS`` only after a whole write).
A failed or interrupted write therefore never changes what readers see.
One writer per table is assumed.

The store root may be any Hadoop file system path (HDFS, object store,
local); listing goes through the Hadoop ``FileSystem`` API of the session.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.session import checkpoint_dir

# Schemas and keys of the stage tables.
REVIEWS_RAW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("helpfulnessnumerator", T.IntegerType()),
        T.StructField("helpfulnessdenominator", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("text_length", T.IntegerType()),
    ]
)
REVIEWS_CLEANED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("clean_text", T.StringType()),
        T.StructField("clean_text_length", T.IntegerType()),
        T.StructField("length_bucket", T.StringType()),
    ]
)
REVIEWS_LABELS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("rating_label", T.IntegerType()),
        T.StructField("sentiment_text", T.StringType()),
    ]
)
MODEL_PREDICTIONS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ]
)
MODEL_METRICS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("length_bucket", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
    ]
)


def _features_schema() -> T.StructType:
    from pyspark.ml.linalg import VectorUDT

    return T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("features", VectorUDT()),
            T.StructField("text_field", T.StringType()),
        ]
    )


TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "reviews_raw": ("id",),
    "reviews_cleaned": ("id",),
    "reviews_labels": ("id",),
    "reviews_features": ("id", "data_type"),
    "model_predictions": ("model_name", "data_type", "id"),
    "model_metrics": ("model_name", "data_type", "length_bucket"),
}

STAGE_TABLES = tuple(TABLE_KEYS)


def table_schema(name: str) -> T.StructType:
    return {
        "reviews_raw": REVIEWS_RAW,
        "reviews_cleaned": REVIEWS_CLEANED,
        "reviews_labels": REVIEWS_LABELS,
        "model_predictions": MODEL_PREDICTIONS,
        "model_metrics": MODEL_METRICS,
    }.get(name) or _features_schema()


class TableMissing(RuntimeError):
    """A stage table that a step needs has not been written."""


class TableStore:
    """Versioned keyed Parquet tables under one root directory."""

    VERSION_PREFIX = "version-"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_versions: dict[str, list[str]] = {}

    # -- file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def versions(self, name: str) -> list[int]:
        """The numbers of a table's complete versions, oldest first."""
        fs, p = self._fs_path(self.table_path(name))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            base = status.getPath().getName()
            if base.startswith(self.VERSION_PREFIX):
                _, success = self._fs_path(f"{status.getPath().toString()}/_SUCCESS")
                if fs.exists(success):
                    out.append(int(base[len(self.VERSION_PREFIX):]))
        return sorted(out)

    def _next_version_path(self, name: str) -> str:
        fs, p = self._fs_path(self.table_path(name))
        highest = 0
        if fs.exists(p):
            for status in fs.listStatus(p):
                base = status.getPath().getName()
                if base.startswith(self.VERSION_PREFIX):
                    highest = max(highest, int(base[len(self.VERSION_PREFIX):]))
        return f"{self.table_path(name)}/{self.VERSION_PREFIX}{highest + 1:06d}"

    # -- public API ------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Scan a complete version of a table, unchanged; the newest one by default."""
        versions = self.versions(name)
        if not versions or version not in (None, *versions):
            wanted = f"version {version} of table {name!r}" if versions else f"table {name!r}"
            raise TableMissing(f"{wanted} has not been written under {self.root}")
        path = f"{self.table_path(name)}/{self.VERSION_PREFIX}{version or versions[-1]:06d}"
        return self._load(name, path)

    def _load(self, name: str, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def _save(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)

    def read_nonempty(self, name: str) -> DataFrame:
        """Scan a table a later step depends on; refuse a missing or empty one."""
        df = self.read(name)
        if df.isEmpty():
            raise TableMissing(f"table {name!r} under {self.root} is empty")
        return df

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the table's new version and return a scan of it."""
        path = self._next_version_path(name)
        self._save(df, path, partition_by)
        self._own_versions.setdefault(name, []).append(path)
        return self.read(name)

    def drop_old_versions(self, name: str, keep: int = 1) -> int:
        """Delete versions of a table that this store object wrote, but for the last ``keep`` of them.

        Call it when no reader of an older version is left. Versions that other
        runs wrote stay; a lifecycle rule of the storage can expire those.
        """
        own = self._own_versions.get(name, [])
        old, self._own_versions[name] = own[: len(own) - max(1, keep)], own[-max(1, keep) :]
        for path in old:
            fs, p = self._fs_path(path)
            fs.delete(p, True)
        return len(old)

    def reset(self, name: str) -> DataFrame:
        """Replace the table with an empty one of its declared schema."""
        empty = self.spark.createDataFrame([], table_schema(name))
        return self.overwrite(name, empty)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] | None = None,
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Keyed write: incoming rows replace stored rows with an equal key.

        Without ``order_by`` the incoming frame must hold one row per key and
        always wins. With ``order_by`` the row whose ``order_by`` columns are
        greatest wins per key; when the stored table carries those columns the
        stored rows compete too, so writing older rows changes nothing.
        Stored rows whose key is absent from ``df`` are kept. Null key parts
        equal each other. Either way ``df`` is evaluated once.
        """
        key = list(key or TABLE_KEYS[name])
        if not self.exists(name) or (current := self.read(name)).isEmpty():
            return self.overwrite(name, latest_per_key(df, key, order_by) if order_by else df)
        incoming = df.select(*current.columns)
        if order_by and all(c in current.columns for c in order_by):
            return self.overwrite(name, latest_per_key(current.unionByName(incoming), key, order_by))
        if order_by:
            incoming = latest_per_key(df, key, order_by, current.columns)
        both = current.withColumn("_written", F.lit(0)).unionByName(incoming.withColumn("_written", F.lit(1)))
        return self.overwrite(name, latest_per_key(both, key, ["_written"], current.columns))

    def replace_groups(self, name: str, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Replace whole groups: stored rows of every group present in ``df`` go, others stay."""
        group_cols = list(group_cols)
        if self.exists(name):
            current = self.read(name)
            # No hint: adaptive execution broadcasts the group list when its
            # measured size is under the threshold, and shuffles it otherwise.
            groups = df.select(*group_cols).distinct()
            kept = current.join(groups, on=group_cols, how="left_anti")
            merged = kept.unionByName(df.select(*current.columns))
        else:
            merged = df
        return self.overwrite(name, merged)


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    earliest: bool = False,
) -> DataFrame:
    """One row per key: the row whose ``order_by`` columns are greatest, or least with ``earliest``.

    A single grouped aggregation with partial (map-side) reduction, so a hot key
    is reduced inside each task before the shuffle. ``columns`` names the result's
    columns, all of ``df`` by default; the shuffle carries only them and the order.
    Null key parts equal each other.
    """
    key = list(key)
    columns = list(columns or df.columns)
    others = [c for c in columns if c not in key]
    if not others:
        return df.select(*columns).distinct()
    order = F.struct(*[F.col(c) for c in order_by])
    pick = F.min_by if earliest else F.max_by
    picked = df.groupBy(*key).agg(pick(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*columns)


def store_root(spark: SparkSession) -> str:
    """The folder of all stage tables, the same for every application that is configured alike.

    ``spark.reviewscope.tables.dir`` names it. Without that setting it is the
    folder in ``spark.checkpoint.dir`` itself, not the subfolder that Spark adds
    to it for each application. A checkpoint folder set by a call only lasts as
    long as its application, and so do the tables under it.
    """
    for setting in ("spark.reviewscope.tables.dir", "spark.checkpoint.dir"):
        configured = spark.conf.get(setting, None)
        if configured:
            return configured
    return checkpoint_dir(spark)


def default_store(spark: SparkSession, data_dir: str, namespace: str = "experiment") -> TableStore:
    """A store for the tables derived from one input folder.

    It lies under ``store_root``, in a namespace named after the input folder, so
    runs over different inputs never mix and a later application over the same
    input finds the tables. ``namespace`` separates independent jobs over the
    same input.
    """
    root = store_root(spark)
    resolved = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(resolved.encode("utf-8")).hexdigest()[:12]
    base = os.path.basename(resolved.rstrip("/")) or "root"
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    return TableStore(spark, f"{root.rstrip('/')}/reviewscope/{safe}_{digest}/{namespace}")


def scan_table(spark: SparkSession, root: str | None, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a whole stored table by name, unchanged.

    With a ``root`` it is the file or folder ``<root>/<name>.<fmt>``. Without one,
    ``fmt`` is a connector that finds the table by its ``options``, to which
    ``table`` is added unless given.
    """
    if root is None:
        return spark.read.format(fmt).options(**{"table": name} | options).load()
    return spark.read.format(fmt).options(**options).load(f"{root.rstrip('/')}/{name}.{fmt}")
