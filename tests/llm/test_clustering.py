"""Centroid clustering against plain Python integers."""

import hashlib
import math
import os
import random

import duckdb
import numpy as np
import pytest

from millrace.llm.clustering import add_products, cluster_vectors, embedding_clusters
from tests.conftest import data_root

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def plain_clusters(rows, clusters, rounds, dims, seed):
    """``(vec_id, cluster, distance)`` rows and the final centroids."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        vectors, middle = np.array([v for _, v in kept]), np.array(centroids)
        apart = ((vectors[:, None, :] - middle) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        cluster, _ = assign()
        for c in range(len(centroids)):
            members = [v for (_, v), own in zip(kept, cluster) if own == c]
            if members:
                centroids[c] = [sum(parts) // len(members) for parts in zip(*members)]
    cluster, distance = assign()
    return [(i, int(c), int(d)) for (i, _), c, d in zip(kept, cluster, distance)], centroids


def check(found, rows, clusters, rounds, dims, seed, digest=False):
    want, centroids = plain_clusters(rows, clusters, rounds, dims, seed)
    inertia = {}
    for _, c, d in want:
        inertia[c] = inertia.get(c, 0) + d
    final = [hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() if digest else v for v in centroids]
    assert sorted(map(tuple, found.collect())) == sorted(
        (i, c, d, inertia[c], sum(inertia.values()), final[c]) for i, c, d in want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_embeddings_table(spark, folder):
    tables = os.path.join(data_root(), folder)
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM '{tables}/embeddings.parquet'").fetchall()
    check(embedding_clusters(spark, tables), rows, 40, 5, 64, 2, digest=True)


def test_odd_rows(spark):
    chance = random.Random(3)
    rows = [(i, [chance.choice([-1.5, 0.1, 2.0, 900.25]) for _ in range(3)]) for i in range(200)]
    rows += [(5, [0.1, 0.1, 0.1])] * 30 + [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]),
                                          (904, [float("nan"), 0.0, 0.0]), (905, [0.0, float("inf"), 0.0])]
    vectors = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).repartition(5)
    check(cluster_vectors(vectors, 7, 4, 3, 1), rows, 7, 4, 3, 1)
    check(cluster_vectors(vectors.where("vec_id < 3"), 7, 4, 3), rows[:3], 7, 4, 3, 0)
    assert cluster_vectors(vectors.limit(0), 7, 4, 3).count() == 0


def test_products_of_large_numbers_are_exact():
    chance = np.random.default_rng(1)
    for largest in (100, 1 << 26):
        vectors = chance.integers(-largest, largest, (50, 64))
        change = chance.integers(-largest, largest, (4, 64)) * (chance.random((4, 64)) < 0.3)
        products = chance.integers(-100, 100, (50, 4))
        want = products + vectors @ change.T
        add_products(products, vectors, change)
        assert (products == want).all()
