"""What changed between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comparable(field: T.StructField) -> Column:
    """A column's value in a short form that only equal values share."""
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.sha2(F.col(field.name), 256).alias(field.name)
    if isinstance(field.dataType, T.UserDefinedType):
        return F.sha2(F.to_json(F.unwrap_udt(F.col(field.name))), 256).alias(field.name)
    return F.col(field.name)


def table_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key whose rows differ or that only one of the versions has.

    ``change`` is ``inserted``, ``deleted`` or ``updated``; ``changed_columns``
    names the columns that an update changed, in table order; ``before`` and
    ``after`` hold the two rows without their key. Both versions need the same
    columns and one row per key. Nulls equal each other, in keys too.

    Rows are compared by checksums of their texts, so only changed rows carry
    their texts to the result.
    """
    key = list(key)
    values = [field for field in before.schema if field.name not in key]
    names = [field.name for field in values]
    short = F.struct(*map(_comparable, values))
    side = lambda table, name: table.select(*key, F.lit(name).alias("side"), short.alias("row"))
    own = lambda name: F.max(F.when(F.col("side") == name, F.col("row"))).alias(name)
    differs = [F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name)) for name in names]
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    updated = F.when(F.col("change") == "updated", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    changed = (
        side(before, "old")
        .unionByName(side(after, "new"))
        .groupBy(*key)
        .agg(own("old"), own("new"))
        .withColumn("change", change)
        .withColumn("changed_columns", updated)
        .where("change <> 'updated' or size(changed_columns) > 0")
        .select(*key, "change", "changed_columns")
    )
    for table, name in ((before, "before"), (after, "after")):
        rows = table.select(*[F.col(k).alias(f"_{k}") for k in key], F.struct(*names).alias(name))
        same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
        changed = changed.join(rows, same_key, "left").drop(*[f"_{k}" for k in key])
    return changed


def apply_changes(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """``table`` after its rows were deleted, updated and inserted as ``changes`` says."""
    gone = changes.select(*[F.col(k).alias(f"_{k}") for k in key])
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
    new = changes.where("change <> 'deleted'").select(*key, "after.*")
    return table.join(gone, same_key, "left_anti").unionByName(new)
