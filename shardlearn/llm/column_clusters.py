"""K-means with both vectors and centroids divided by columns.

A shard holds some columns of some vectors, and needs only these columns of the
centroids. In each of Lloyd's rounds

1. every shard computes the squared distances within its own columns,
2. the partial distances of a vector's shards are added, and the smallest sum wins,
3. the winners go back to the shards, which average their own columns.

Only k centroids pass through the driver. All arithmetic is in integers, so the
result depends on neither the order of rows nor the number of shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder

#: Components become integers: floor(SCALE * x).
SCALE = 1024
#: Vectors with a component beyond this size are left out, since their squared distances could pass 64 bits.
LARGEST = float(1 << 17)
#: Columns of a shard.
SHARD_COLUMNS = 16
#: Vectors of a shard.
SHARD_ROWS = 4096

SHARDS = "chunk long, block int, ids array<long>, cells binary"
PARTIAL = "chunk long, block int, distances binary"
LABELS = "chunk long, block int, labels binary, distances binary"
SUMS = "block int, cluster int, n long, sums array<long>"
ASSIGNED = "vec_id long, cluster int, distance long"


def usable(column: str, width: int) -> Column:
    """Whether a vector has ``width`` components, all of them finite and not beyond ``LARGEST``."""
    return F.expr(f"size(`{column}`) = {width} AND NOT exists(`{column}`, x -> x IS NULL OR isnan(x) OR abs(x) > {LARGEST}D)")


def _cut(width: int, shard_columns: int):
    """Cut batches of vectors into shards of integers. The ids go with the first columns."""
    def run(batches):
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(start, SHARD_ROWS)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                cells = np.floor(SCALE * values).astype(np.int32)
                firsts = range(0, width, shard_columns)
                blocks = [np.ascontiguousarray(cells[:, c:c + shard_columns]).tobytes() for c in firsts]
                ids = [part.column("id").to_pylist()] + [None] * (len(blocks) - 1)
                yield _batch(SHARDS, [chunk] * len(blocks), range(len(blocks)), ids, blocks)
                chunk += 1
    return run


_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _batch(schema: str, *columns) -> pa.RecordBatch:
    fields = [f.split(" ") for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[kind]) for c, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def _cells(data: bytes, block: int, width: int, shard_columns: int) -> np.ndarray:
    columns = min(shard_columns, width - block * shard_columns)
    return np.frombuffer(data, np.int32).reshape(-1, columns).astype(np.int64)


def _partial_distances(centroids: np.ndarray, shard_columns: int):
    """Squared distances of each shard's vectors to all centroids, within the shard's columns."""
    def run(batches):
        for batch in batches:
            chunks, blocks, cells = (batch.column(c).to_pylist() for c in ("chunk", "block", "cells"))
            out = []
            for block, data in zip(blocks, cells):
                own = centroids[:, block * shard_columns:(block + 1) * shard_columns]
                values = _cells(data, block, centroids.shape[1], shard_columns)
                distances = np.stack([np.square(values - c).sum(axis=1) for c in own])
                small = distances.max(initial=0) < 1 << 32
                out.append((b"4" if small else b"8") + distances.astype(np.uint32 if small else np.int64).tobytes())
            yield _batch(PARTIAL, chunks, blocks, out)
    return run


def _nearest(k: int, with_distances: bool):
    """Add up the partial distances of a chunk's shards; every shard gets the numbers of the nearest centroids."""
    def run(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(d, np.uint32 if d[:1] == b"4" else np.int64, offset=1).astype(np.int64)
                    for d in table.column("distances").to_pylist()).reshape(k, -1)
        labels = total.argmin(axis=0)  # the smaller number where distances are equal
        chunk, blocks = table.column("chunk")[0].as_py(), table.column("block").to_pylist()
        if with_distances:
            blocks = [0]
        distances = np.take_along_axis(total, labels[None], axis=0).tobytes() if with_distances else None
        return pa.Table.from_batches([_batch(LABELS, [chunk] * len(blocks), blocks,
                                             [labels.astype(np.int32).tobytes()] * len(blocks), [distances] * len(blocks))])
    return run


def _column_sums(k: int, width: int, shard_columns: int):
    """Sums of each shard's columns per cluster, one row per block of columns and cluster for the whole task."""
    def run(batches):
        sums, counts = {}, {}
        for batch in batches:
            for block, data, labels in zip(*(batch.column(c).to_pylist() for c in ("block", "cells", "labels"))):
                values, labels = _cells(data, block, width, shard_columns), np.frombuffer(labels, np.int32)
                own = sums.setdefault(block, np.zeros((k, values.shape[1]), np.int64))
                np.add.at(own, labels, values)
                counts[block] = counts.get(block, 0) + np.bincount(labels, minlength=k)
        rows = [(b, c, int(counts[b][c]), sums[b][c].tolist()) for b in sums for c in np.flatnonzero(counts[b])]
        if rows:
            yield _batch(SUMS, *zip(*rows))
    return run


def _rows(batches):
    for batch in batches:
        for ids, labels, distances in zip(*(batch.column(c).to_pylist() for c in ("ids", "labels", "distances"))):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.frombuffer(labels, np.int32)), pa.array(np.frombuffer(distances, np.int64))],
                names=["vec_id", "cluster", "distance"])


class ColumnClusters:
    """Vectors cut into shards, and centroids that move through Lloyd's rounds."""

    def __init__(self, vectors: DataFrame, centroids: np.ndarray, folder: str, shard_columns: int = SHARD_COLUMNS):
        """``vectors`` has the columns id and vector; ``centroids`` is an array of k rows of integers."""
        self.centroids, self.shard_columns, self.folder = centroids, shard_columns, folder
        self.k, self.width = centroids.shape
        spark = vectors.sparkSession
        # The written table fixes which vectors form a chunk, also when an executor is lost.
        vectors.mapInArrow(_cut(self.width, shard_columns), SHARDS).write.parquet(f"{folder}/shards")
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.shards = (spark.read.schema(SHARDS).parquet(f"{folder}/shards").repartition(parts, "block", "chunk")
                       .persist(StorageLevel.MEMORY_AND_DISK))

    def nearest(self, with_distances: bool = False) -> DataFrame:
        partial = self.shards.select("chunk", "block", "cells").mapInArrow(
            _partial_distances(self.centroids, self.shard_columns), PARTIAL)
        return partial.groupBy("chunk").applyInArrow(_nearest(self.k, with_distances), LABELS)

    def move(self) -> None:
        """One round: assign every vector, then replace each centroid by the mean of its vectors, rounded down."""
        labelled = self.shards.join(self.nearest().select("chunk", "block", "labels"), ["block", "chunk"])
        sums = labelled.select("block", "cells", "labels").mapInArrow(
            _column_sums(self.k, self.width, self.shard_columns), SUMS)
        added = [F.sum(F.get("sums", F.lit(j))).alias(f"s{j}") for j in range(min(self.shard_columns, self.width))]
        means = F.array(*[F.expr(f"(s{j} - pmod(s{j}, n)) DIV n") for j in range(len(added))])
        moved = sums.groupBy("block", "cluster").agg(F.sum("n").alias("n"), *added).select("block", "cluster", means.alias("means"))
        centroids = self.centroids.copy()
        for block, cluster, values in moved.collect():  # k centroids
            first = block * self.shard_columns
            size = min(self.shard_columns, self.width - first)
            centroids[cluster, first:first + size] = values[:size]
        self.centroids = centroids

    def assigned(self) -> DataFrame:
        """Each vector's nearest centroid and squared distance: vec_id, cluster, distance."""
        ids = self.shards.where("block = 0").select("chunk", "block", "ids")
        joined = ids.join(self.nearest(with_distances=True), ["block", "chunk"])
        joined.select("ids", "labels", "distances").mapInArrow(_rows, ASSIGNED).write.parquet(f"{self.folder}/assigned")
        return ids.sparkSession.read.schema(ASSIGNED).parquet(f"{self.folder}/assigned")

    def release(self) -> None:
        self.shards.unpersist()


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, seed: int = 3,
                    shard_columns: int = SHARD_COLUMNS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Cluster vectors by ``rounds`` of Lloyd's algorithm, exactly, in steps of 1/1024.

    The first centroids are the ``k`` vectors whose ids have the smallest hashes with
    ``seed``. Vectors equally far from several centroids go to the smallest number. A
    centroid without vectors stays where it is.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all vectors), centroid_sha256.

    Vectors that are null, have another width, or have a component that is null, not
    finite or beyond ``LARGEST`` are left out. A null id hashes like an empty one.
    Repeated rows are vectors of their own. Other columns play no part. With fewer than
    ``k`` vectors, each is a centroid. Without any, the result is empty.
    """
    spark = vectors.sparkSession
    kept = vectors.where(usable(vector_column, width)).select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.select("vector", order.alias("order")).orderBy("order", "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame([], f"{ASSIGNED}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.floor(SCALE * np.array([r.vector for r in first])).astype(np.int64)
    clusters = ColumnClusters(kept, centroids, run_folder(spark, "column_clusters"), shard_columns)
    try:
        for _ in range(rounds):
            clusters.move()
        assigned = clusters.assigned()
    finally:
        clusters.release()
    sums = {r.cluster: int(r.total) for r in
            assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20, 0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in clusters.centroids.tolist()]
    table = spark.createDataFrame([(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embedding vectors."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
