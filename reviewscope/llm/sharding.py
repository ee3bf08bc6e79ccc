"""Shard assignment by a weighted hash tree of regions, racks and shards.

A document descends the tree: at each level every child draws a number from
the hash of the document's key and the child's name, stretched by the child's
weight, and the best draw wins. A child wins in proportion to its weight. When
a weight changes, only that child's draws change, so documents move only into
or out of the subtree whose weight changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.tables import stored, table

#: Groups of rows that number their slots separately before the counts are added up.
SLOT_BLOCKS = 4096


@dataclass(frozen=True)
class Leaf:
    """A shard's place in the tree and its weight."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def default_tree(shards: int, first: int = 8, regions: int = 2, racks: int = 2) -> list[Leaf]:
    """The first ``first`` shards spread over equal regions and racks; each later one is a region of its own.

    A tree with one more shard therefore gains a region and changes no other,
    so the new shard only takes documents, and only for itself.
    """
    leaves = []
    for shard in range(shards):
        if shard < first:
            region = shard * regions // first
            rack = shard * regions * racks // first
            leaves.append(Leaf(shard, f"region-{region}", f"rack-{rack}"))
        else:
            leaves.append(Leaf(shard, f"region-added-{shard}", f"rack-added-{shard}"))
    return leaves


def _winner(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The result of the child with the best draw; equal draws go to the name that sorts first."""
    if len(children) == 1:
        return children[0][2]
    draws = []
    for name, weight, _ in children:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(name).alias("name")))
    best = F.least(*draws)["name"]
    result = F.lit(None).cast("int")
    for name, _, found in children:
        result = F.when(best == name, found).otherwise(result)
    return result


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard that ``key`` reaches; a null key has a hash of its own and reaches one shard too."""

    def below(leaves: list[Leaf], levels: list[str]) -> Column:
        if not levels:
            return F.lit(leaves[0].shard)
        groups: dict[str, list[Leaf]] = {}
        for leaf in leaves:
            if leaf.weight > 0:
                groups.setdefault(str(getattr(leaf, levels[0])), []).append(leaf)
        children = [(f"{levels[0]}:{name}", sum(x.weight for x in own), below(own, levels[1:])) for name, own in groups.items()]
        return _winner(key, children)

    if not any(leaf.weight > 0 for leaf in tree):
        raise ValueError("the tree has no shard with a positive weight")
    return below(tree, ["region", "rack", "shard"])


def number_slots(rows: DataFrame, shard_col: str, order: list[str], blocks: int = SLOT_BLOCKS) -> DataFrame:
    """Add ``slot``: 0, 1, 2 and so on within each shard, without bringing a shard's rows together.

    Rows are numbered inside hashed blocks, and each block starts where the
    counts of the blocks before it end. Rows equal in ``order`` are copies, so
    which of them comes first makes no difference.
    """
    from pyspark.sql import Window

    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    counts = blocked.groupBy(shard_col, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(shard_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard_col, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard_col, "_block").orderBy(*order)
    # at most one row per shard and block
    return (
        blocked.withColumn("_row", F.row_number().over(within))
        .join(starts, [shard_col, "_block"])
        .withColumn("slot", F.col("_start") + F.col("_row") - 1)
        .drop("_block", "_start", "_row")
    )


def assign_shards(docs: DataFrame, shards: int, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's shard and slot, its size, its text's checksum, and its shard if there were one more.

    The key and the number of shards alone decide the shard. The size counts
    the text's UTF-8 bytes plus 1 for the record; a null text has none and the
    checksum of no bytes. Other columns of ``docs`` are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(key_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        shard_of(F.col(key_col), default_tree(shards)).alias("shard"),
        shard_of(F.col(key_col), default_tree(shards + 1)).alias("grown_shard"),
    )
    return number_slots(stored(placed, "placed"), "shard", ["doc_id", "size", "text_crc32"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents on eight shards, and show where they would lie on nine."""
    placed = assign_shards(table(spark, data_dir, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
