"""Clustering of vectors around centroids, exact to the last unit.

Vectors become integers, so that sums, means and distances have one right value
whatever the order of the work.  A squared distance needs only the dot product of
vector and centroid besides their lengths.  Those products are kept for every
vector and centroid.  When a centroid moves, only the components that changed are
multiplied again and added to the product; then the nearest centroid is chosen anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.common import prepare_workers
from millrace.runtime import read_table, scratch_dir

SCALE = 256  # units in 1.0
LARGEST = 1 << 26  # units a component may have, so that squared distances fit 64 bits
EXACT_FLOAT = 1 << 53

STATE = ("vector array<int>, products array<bigint>, cluster int, distance bigint, "
         "sums array<bigint>, members bigint")


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id`` and integer ``vector`` of the embeddings with ``dims`` finite components."""
    usable = (F.size("embedding") == dims) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    units = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.when(
        F.forall("embedding", lambda x: F.abs(x.cast("double")) * SCALE < LARGEST), units).otherwise(
        F.raise_error(F.lit(f"a component is {LARGEST // SCALE} or more"))).cast("array<int>").alias("vector"))


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose id has the least hash; a few rows by definition."""
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(chosen.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([row.vector for row in rows], dtype=np.int64)


def add_products(products: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> None:
    """Add to each vector's products what the changed components of the centroids contribute."""
    bound = vectors.shape[1] * int(np.abs(vectors).max(initial=0)) * int(np.abs(change).max(initial=0))
    if bound < EXACT_FLOAT:  # whole numbers of this size are exact as floats, and much faster
        vectors = vectors.astype(np.float64)
    for centroid, parts in enumerate(change):
        moved = np.flatnonzero(parts)
        if len(moved):
            products[:, centroid] += (vectors[:, moved] @ parts[moved].astype(vectors.dtype)).astype(np.int64)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind.value_type))


def _assign(state: DataFrame, centroids: np.ndarray, before: np.ndarray, path: str) -> DataFrame:
    """Bring the products up to date, choose each vector's cluster, and store both.

    Every task adds one row for each cluster, with the sum of its members.
    """
    count, dims = centroids.shape
    change, lengths = centroids - before, (centroids ** 2).sum(axis=1)
    result = StructType([state.schema["vec_id"]] + StructType.fromDDL(STATE).fields)
    schema = to_arrow_schema(result)

    def rows(batch: list[pa.Array | None], size: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(size, field.type) if values is None else values.cast(field.type)
             for values, field in zip(batch, schema)], schema=schema)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, dims), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for batch in batches:
            size = batch.num_rows
            if not size:
                continue
            vectors = batch["vector"].flatten().to_numpy().reshape(size, dims).astype(np.int64)
            products = (batch["products"].flatten().to_numpy().reshape(size, count).copy()
                        if "products" in batch.schema.names else np.zeros((size, count), dtype=np.int64))
            add_products(products, vectors, change)
            apart = (vectors ** 2).sum(axis=1)[:, None] - 2 * products + lengths
            cluster = apart.argmin(axis=1)
            np.add.at(sums, cluster, vectors)
            members += np.bincount(cluster, minlength=count)
            yield rows([batch["vec_id"], _lists(vectors, schema.field("vector").type),
                        _lists(products, schema.field("products").type), pa.array(cluster),
                        pa.array(apart[np.arange(size), cluster]), None, None], size)
        yield rows([None, None, None, pa.array(np.arange(count)), None,
                    _lists(sums, schema.field("sums").type), pa.array(members)], count)

    state.mapInArrow(assign, result).write.parquet(path)
    return state.sparkSession.read.schema(result).parquet(path)


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's members, rounded down; empty clusters stay where they are."""
    parts = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, members, *sums in state.where("members > 0").groupBy("cluster").agg(F.sum("members"), *parts).collect():
        moved[cluster] = [int(total) // members for total in sums]
    return moved


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, dims: int, seed: int = 0) -> DataFrame:
    """Group ``vec_id, embedding`` rows around ``clusters`` centroids moved in ``rounds`` rounds.

    Vectors without exactly ``dims`` finite components are left out; the others count in
    whole units of 1/256, rounded down.  The first centroids are the vectors
    whose ids have the least SHA-256 with ``seed``.  A vector belongs to the nearest centroid,
    of equally near ones to that with the smaller number.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all), and the final ``centroid``.  Repeated rows each
    count; with fewer vectors than ``clusters`` there are fewer centroids; an empty table gives no rows.
    Components of 262,144 or more stop the job, as their distances may not fit.

    Each round stores vectors and products once and removes those of the round before.
    """
    spark = vectors.sparkSession
    prepare_workers(spark, rows=10_000)
    state = whole_vectors(vectors, dims)
    centroids = _first_centroids(state, clusters, seed)
    if not len(centroids):
        centroids = np.zeros((1, dims), dtype=np.int64)
    before, stored = np.zeros_like(centroids), None
    for step in range(rounds + 1):
        path = scratch_dir(spark, "centroid_products")
        table = _assign(state, centroids, before, path)
        if stored:
            _remove(spark, stored)
        stored, state = path, table.where("distance IS NOT NULL").select("vec_id", "vector", "products")
        before = centroids
        if step < rounds:
            centroids = _moved(table, centroids)
            if (centroids == before).all():
                break  # no further round would change anything
    found = table.where("distance IS NOT NULL").select("vec_id", "cluster", "distance")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    of_cluster = spark.createDataFrame(
        [(row.cluster, row.cluster_inertia, sum(r.cluster_inertia for r in inertia), centroids[row.cluster].tolist())
         for row in inertia], "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings`` among 40, after 5 rounds."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"), clusters=40, rounds=5, dims=64, seed=2)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")
