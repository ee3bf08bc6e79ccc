import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewscope.llm.clustering import ShallotSearch, cluster_vectors, embedding_clusters

COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def plain_clusters(x, first, rounds):
    """Rows as the operator returns them, by comparing every vector with every centroid."""
    x, centroids = np.array(x, object), np.array(first, object)
    for last in [False] * rounds + [True]:
        squares = np.array([((x - c) ** 2).sum(axis=1) for c in centroids]).T
        cluster = np.array([min(range(len(row)), key=lambda c: (row[c], c)) for row in squares])
        if not last:
            for c in set(cluster):
                members = x[cluster == c]
                centroids[c] = members.sum(axis=0) // len(members)
    distance = squares[np.arange(len(x)), cluster]
    inertia = {c: distance[cluster == c].sum() for c in set(cluster)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(int(c), d, inertia[c], distance.sum(), digest[c]) for c, d in zip(cluster, distance)]


def steps(vectors):
    return [[int(np.floor(256 * float(c))) for c in v] for v in vectors]


def clustered(spark, rows, **settings):
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    return sorted(map(tuple, cluster_vectors(table.repartition(5), F.col("vec_id"), **settings).collect()))


@pytest.mark.parametrize("spread", [0.01, 1.0, 1e12])
def test_same_clusters_as_comparing_everything(spark, spread):
    draw = random.Random(1)
    centres = [[draw.gauss(0, 2) for _ in range(3)] for _ in range(6)]
    vectors = [[spread * (draw.gauss(c, 0.5)) for c in draw.choice(centres)] for _ in range(400)]
    vectors += [vectors[0]] * 200
    got = clustered(spark, list(enumerate(vectors)), clusters=9, rounds=4, dimensions=3)
    assert [row[1:] for row in got] == plain_clusters(steps(vectors), steps(vectors[:9]), 4)


def test_ties_go_to_the_smaller_number(spark):
    vectors = [[a / 256, b / 256] for a in range(0, 12, 2) for b in range(0, 12, 2)]
    random.Random(2).shuffle(vectors)
    vectors[3] = vectors[1]  # two equal centroids, so one cluster starts empty
    got = clustered(spark, list(enumerate(vectors)), clusters=7, rounds=3, dimensions=2)
    assert [row[1:] for row in got] == plain_clusters(steps(vectors), steps(vectors[:7]), 3)


def test_bounds_spare_most_searches():
    draw = np.random.RandomState(3)
    centroids = draw.randint(0, 1000, (20, 4))
    x = np.repeat(centroids, 50, axis=0) + draw.randint(-2, 3, (1000, 4))
    cluster, second, upper, lower = np.zeros(1000, np.int32), np.ones(1000, np.int32), np.full(1000, np.inf), np.zeros(1000)
    ShallotSearch(centroids).assign(x, cluster, second, upper, lower)
    assert (cluster == np.repeat(np.arange(20), 50)).all()
    search, computed = ShallotSearch(centroids), []
    search.squares = lambda x, cluster: computed.append(len(x)) or np.zeros(len(x))
    search.assign(x, cluster, second, upper, lower)
    assert sum(computed) == 0


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    unusable = [(0, None), (1, [1.0, None]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [1.0]), (5, [1.0, 2.0, 3.0]), (6, [])]
    usable = [(7, [1.0, 2.0]), (7, [1.0, 2.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame([(*row, 5) for row in unusable + usable], "vec_id int, embedding array<double>, cluster int")
    found = cluster_vectors(table, F.col("vec_id"), dimensions=2)
    assert found.columns == COLUMNS
    got = found.collect()
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"], r["inertia"]) for r in got) == [("7", 0, 0, 0), ("7", 0, 0, 0), ("None", 2, 0, 0)]
    nothing = cluster_vectors(table.where("vec_id < 7"), F.col("vec_id"), dimensions=2)
    assert nothing.columns == COLUMNS and nothing.collect() == []


def test_stored_embeddings(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").orderBy("vec_id").collect()
    first = sorted(rows, key=lambda r: hashlib.sha256(f"2:{r['vec_id']}".encode()).hexdigest())[:40]
    expected = plain_clusters(steps([r["embedding"] for r in rows]), steps([r["embedding"] for r in first]), 5)
    found = embedding_clusters(spark, small_dir)
    assert found.columns == COLUMNS and {t for _, t in found.dtypes} == {"bigint", "int", "string"}
    assert sorted(map(tuple, found.collect())) == [(r["vec_id"], *row) for r, row in zip(rows, expected)]
