import zlib
from collections import Counter

from reviewscope.llm.sharding import Leaf, assign_shards, default_tree, shard_of


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "cast(id as string) as text", "'x' as shard", "1 as slot")
    rows = assign_shards(docs, 8).collect()
    assert len(rows) == 20_000
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    per_shard = Counter(r["shard"] for r in rows)
    assert set(per_shard) == set(range(8)) and max(per_shard.values()) < 1.1 * min(per_shard.values())
    assert abs(sum(r["grown_shard"] == 8 for r in rows) - 20_000 / 9) < 200
    for shard, count in per_shard.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(count))


def test_odd_rows(spark):
    text = "é" * 70_000
    rows = [(None, None), (None, "a"), (1, text), (1, text), (1, ""), (2, None)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 8).collect()
    assert sorted((r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in got) == sorted(
        (d or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in rows
    )
    assert len({r["shard"] for r in got if r["doc_id"] == 1}) == 1
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(spark.createDataFrame([], "doc_id bigint, text string"), 8).count() == 0


def test_weight_change_moves_rows_only_across_the_changed_subtree(spark):
    tree = default_tree(8)
    heavier = [Leaf(x.shard, x.region, x.rack, 2.0 if x.shard == 7 else 1.0) for x in tree]
    key = spark.range(20_000)
    moved = key.select(shard_of(key["id"], tree).alias("a"), shard_of(key["id"], heavier).alias("b")).where("a <> b").collect()
    changed_region = {x.shard for x in tree if x.region == tree[7].region}
    assert moved and all(r["b"] in changed_region for r in moved)


def test_shares_follow_weights(spark):
    tree = [Leaf(0, "a", "a1", 1.0), Leaf(1, "a", "a2", 2.0), Leaf(2, "b", "b1", 3.0), Leaf(3, "b", "b2", 0.0)]
    key = spark.range(30_000)
    share = Counter(r[0] for r in key.select(shard_of(key["id"], tree)).collect())
    assert 3 not in share
    for shard, weight in ((0, 1), (1, 2), (2, 3)):
        assert abs(share[shard] - 5_000 * weight) < 400
