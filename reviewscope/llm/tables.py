"""Reading input tables and cutting a plan with a table in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewscope.session import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, *replaced: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a scan of it.

    Later steps read the table instead of repeating the work behind it, also
    after an executor is lost. Tables that this function returned before and that
    nothing reads any more can be passed as ``replaced``; they are then deleted.
    Parquet is buffered and read many rows at a time, so a table of very large rows
    needs a bound on ``rows_per_file``; 0 sets none.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    result.stored_at = path
    for old in replaced:
        delete(old)
    return result


def delete(table: DataFrame) -> None:
    """Delete a table that ``stored`` returned; other tables raise an error."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table.stored_at)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with equal keys, which follow each other, as one table each."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        values = rows[key].to_numpy()
        starts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1)]
        for start, end in zip(starts, starts[1:]):
            yield rows.slice(start, end - start)
        rest = rows.slice(starts[-1])  # may go on in the next batch
    if rest is not None and len(rest):
        yield rest
