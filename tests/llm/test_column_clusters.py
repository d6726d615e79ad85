"""Clusters equal Lloyd's algorithm on whole vectors with Python's integers."""

import hashlib
import math
import random

import pytest

from shardlearn.llm.column_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster int, block int, distance string"


def lloyd(rows, k, rounds, width, seed):
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
               if v is not None and len(v) == width and all(x is not None and math.isfinite(x) and abs(x) <= 1 << 17 for x in v)]
    vectors.sort(key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in vectors[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        labels = [nearest(v)[1] for _, v in vectors]
        for c in set(labels):
            members = [v for (_, v), label in zip(vectors, labels) if label == c]
            centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *reversed(nearest(v))) for i, v in vectors]
    own = {c: sum(d for _, other, d in found if other == c) for _, c, _ in found}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, own[c], sum(own.values()), digests[c]) for i, c, d in found), key=str)


def made_up_vectors(width, n=300):
    rng = random.Random(width)
    rows = [(i * 3, [rng.gauss(i % 4, 0.5) for _ in range(width)]) for i in range(n)]
    rows += [rows[0]] * 20 + [(7, None), (8, []), (10, [0.5] * (width + 1)), (11, [None] * width),
                              (13, [math.nan] * width), (14, [math.inf] * width), (16, [1e30] * width),
                              (17, [-131072.0] * width), (None, [0.1] * width), (19, [0.0] * width), (20, [-0.0] * width)]
    return rows


@pytest.mark.parametrize("width,shard_columns,k", [(7, 3, 5), (4, 16, 3), (6, 1, 8)])
def test_equals_lloyd_on_whole_vectors(spark, width, shard_columns, k):
    rows = made_up_vectors(width)
    table = spark.createDataFrame([(*r, 1, 2, "d") for r in rows], SCHEMA).repartition(4)
    found = cluster_vectors(table, k=k, rounds=4, width=width, seed=5, shard_columns=shard_columns)
    assert sorted(map(tuple, found.collect()), key=str) == lloyd(rows, k, 4, width, 5)


def test_fewer_vectors_than_clusters(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in cluster_vectors(table, width=2).collect()}
    assert found[1].cluster != found[2].cluster and found[1].inertia == 0


def test_no_vectors(spark):
    found = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
