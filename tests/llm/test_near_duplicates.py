import random

import numpy as np
import pytest

from reviewscope.llm import near_duplicates
from reviewscope.llm.components import connected_components
from reviewscope.llm.near_duplicates import bucket_keys, drop_near_duplicates, near_duplicate_groups
from reviewscope.llm.shingles import shingle_set


def plain_shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs, percent):
    """Component per id, by comparing all pairs."""
    sets = {i: plain_shingles(text) for i, text in docs}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and least[b] > least[a]:
                    least[b], changed = least[a], True
    return least


def families(draw, count):
    """Texts with copies, light and heavy edits, and chains of edits that drift away."""
    word, docs = lambda: "".join(draw.choices("abcdefgh", k=4)), []
    for _ in range(count):
        base = [word() for _ in range(draw.choice([3, 7, 60, 150]))]
        for _ in range(draw.randint(1, 12)):
            edited = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 3, 5])):
                edited[draw.randrange(len(edited))] = word()
            docs.append(" ".join(edited))
            if draw.random() < 0.4:
                base = edited
    draw.shuffle(docs)
    return list(enumerate(docs, 1000))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_MEMBERS, 3])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    docs = families(random.Random(11), 25)
    long = " ".join(str(i * i) for i in range(30_000))
    docs += [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one\vTWO"), (6, "one two\u00a0"), (7, long), (8, long + " x")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id int, text string, n_shingles int")
    for percent in (80, 85) if block > 3 else (85,):
        expected = brute_force([d for d in docs if d[0] != 3], percent) | {3: 3}
        rows = near_duplicate_groups(table, percent).collect()
        assert len(rows) == len(docs)
        sizes = {i: len(plain_shingles(text)) for i, text in docs}
        for row in rows:
            assert row["n_shingles"] == sizes[row["doc_id"]]
            assert row["component_id"] == expected[row["doc_id"]]
            assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_only_different_groups_meet_again(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 10)
    buckets = {
        1: {0: 1_000},  # one group fills the bucket
        2: {0: 1_000, 5_000: 1},  # a large group and a text of its own
        3: {0: 35, 1_000: 25, 2_000: 4, **{i: 1 for i in range(3_000, 3_020)}},
        4: {7: 1, 8: 2},
    }
    rows = [(bucket, first + i, first) for bucket, groups in buckets.items() for first, n in groups.items() for i in range(n)]
    grouped = spark.createDataFrame(rows, "bucket bigint, class_id bigint, component_id bigint")
    places = near_duplicates.places_between_groups(grouped).toPandas()
    counts = places.groupby("bucket").size()
    assert 1 not in counts and counts[2] < 1_000 + 200
    met = {}
    for (bucket, _), members in places.groupby(["bucket", "place"]):
        assert len(members) < 60
        ids = members["class_id"].tolist()
        met.setdefault(bucket, set()).update((a, b) for a in ids for b in ids)
    for bucket in (2, 3, 4):
        own = [row for row in rows if row[0] == bucket]
        assert all((a, b) in met[bucket] for _, a, one in own for _, b, other in own if one != other)


def test_odd_rows_and_kept_columns(spark):
    text = "a b c d e f g h"
    rows = [(5, text, "x"), (5, text, "x"), (7, text, "y"), (None, text, "z"), (None, None, "z"), (9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    got = near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True), (7, 5, False), (9, 9, True),
    ]
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 0, 5, 5, 9]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        near_duplicate_groups(docs, 50)


def test_sketch_estimates_stay_within_the_margin():
    import pyarrow as pa

    draw = np.random.RandomState(2)
    for size in (20, 300, 3_000, 30_000):
        for _ in range(20):
            common = draw.randint(0, 1 << 63, size).astype(np.uint64) * np.uint64(2)
            extra = round(size * 0.15 / 0.85 / 2)
            sets = [np.unique(np.concatenate([common, draw.randint(0, 1 << 63, extra).astype(np.uint64) * np.uint64(2)])) for _ in range(2)]
            exact = size / (size + 2 * extra)
            sketches = [near_duplicates.odd_sketch(s) for s in sets]
            rows = pa.table({
                "class_id": [1, 2], "component_id": [1, 2], "n_shingles": [len(s) for s in sets],
                "samples": [s[0] for s in sketches], "sketch": [s[1] for s in sketches],
                "bucket": [0, 0], "buckets": [[0], [0]],
            })
            assert abs(near_duplicates.Members(rows, 80).estimates(0)[1] - exact) < near_duplicates.ESTIMATE_MARGIN


def test_bands_find_links():
    draw, missed = np.random.RandomState(1), 0
    for _ in range(2_000):
        common, own = draw.randint(0, 1 << 63, 80).astype(np.uint64), draw.randint(0, 1 << 63, (2, 10)).astype(np.uint64)
        one, other = (np.concatenate([common, own[side]]) for side in (0, 1))
        missed += not (bucket_keys(one) == bucket_keys(other)).any()
    assert missed == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(300)] + [(500, 400), (400, 450), (7, 7), (None, 3), (600, 601), (601, 600)]
    got = connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert {(r[0], r[1]) for r in got} == {(i, 0) for i in range(1, 301)} | {(500, 400), (450, 400), (601, 600)}
    assert len(shingle_set("a b c d e f")) == 2


def test_no_short_pair_is_missed(spark):
    draw = random.Random(12)
    word, rows = lambda: f"{draw.getrandbits(40):x}", []
    for pair in range(10_000):
        words = [word() for _ in range(draw.choice([10, 10, 12, 20, 30]))]  # 85.7 % of the shingles in common, or more
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words, word()]))]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(8)
    assert near_duplicate_groups(docs, percent=85).where("component_id <> doc_id - doc_id % 2").count() == 0
