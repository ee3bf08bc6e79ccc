"""Stage tables in another store than Parquet folders, through a connector that the caller names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.sources.tables import TABLE_KEYS, TableStore, latest_per_key, table_schema


class ConnectorStore(TableStore):
    """The stage tables, written and read with one connector and its ``options``.

    With a ``root``, ``fmt`` is a file format, and tables are versioned folders
    there. Without one, ``fmt`` is a connector that finds a table by the option
    ``table`` and replaces rows with an equal key itself, as wide-column stores do;
    its tables must exist. Vectors are stored as JSON text, which any store can
    hold and which keeps doubles exact.
    """

    def __init__(self, spark: SparkSession, fmt: str, root: str | None = None, **options: str):
        super().__init__(spark, root or "")
        self.fmt = fmt
        self.options = options

    def exists(self, name: str) -> bool:
        return super().exists(name) if self.root else True

    def read(self, name: str, version: int | None = None) -> DataFrame:
        if self.root:
            return super().read(name, version)
        return _with_vectors(name, self.spark.read.format(self.fmt).options(**{"table": name} | self.options).load())

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str] | None = None, order_by: Sequence[str] = ()
    ) -> DataFrame:
        if self.root:
            return super().upsert(name, df, key, order_by)
        rows = latest_per_key(df, list(key or TABLE_KEYS[name]), order_by) if order_by else df
        _as_text(rows).write.format(self.fmt).options(**{"table": name} | self.options).mode("append").save()
        return self.read(name)

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        if not self.root:
            raise NotImplementedError(f"{self.fmt} tables are only changed by key; use upsert")
        return super().overwrite(name, df, partition_by)

    def _load(self, name: str, path: str) -> DataFrame:
        schema = T.StructType([T.StructField(f.name, _stored_type(f)) for f in table_schema(name)])
        return _with_vectors(name, self.spark.read.format(self.fmt).options(**self.options).schema(schema).load(path))

    def _save(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        writer = _as_text(df).write.format(self.fmt).options(**self.options)
        (writer.partitionBy(*partition_by) if partition_by else writer).save(path)


def _stored_type(field: T.StructField) -> T.DataType:
    return T.StringType() if isinstance(field.dataType, VectorUDT) else field.dataType


def _vector_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, VectorUDT)]


def _as_text(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.to_json(F.struct(F.col(name).alias("v"))) for name in _vector_names(df.schema)})


def _with_vectors(name: str, df: DataFrame) -> DataFrame:
    wrapped = T.StructType([T.StructField("v", VectorUDT())])
    vectors = {column: F.from_json(column, wrapped).getField("v") for column in _vector_names(table_schema(name))}
    return df.withColumns(vectors).select(*table_schema(name).fieldNames())
