"""Principal components of embedding vectors, and the vectors shortened to them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.model_store import ModelStore
from ..sources.schemas import EMBEDDINGS
from ..sources.tables import load_examples, table_path

WIDTH, COMPONENTS = 64, 8


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _products(means: np.ndarray):
    """Sums of products of centred features, one partial matrix per partition."""
    def run(batches):
        total = np.zeros((len(means), len(means)))
        for batch in batches:
            x = _matrix(batch) - means
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                         names=["place", "value"])
    return run


def principal_components(examples: DataFrame, width: int, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, all variances in descending order, and the directions (rows) of the first ``components``.

    Partial matrices of width x width numbers are added up in Spark. Each
    direction points to where its largest entry is positive.
    """
    stats = examples.agg(F.count("*").alias("n"), *[F.avg(F.col("features")[j]).alias(f"m{j}") for j in range(width)]).first()
    if stats.n < 2:
        raise ValueError("principal components need two valid vectors")
    means = np.array([stats[f"m{j}"] for j in range(width)])
    sums = examples.select("features").mapInArrow(_products(means), "place int, value double").groupBy("place").agg(F.sum("value"))
    covariance = np.array([value for _, value in sorted(map(tuple, sums.collect()))]).reshape(width, width) / (stats.n - 1)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = np.maximum(variances[::-1], 0.0), directions.T[::-1][:components]
    largest = np.take_along_axis(directions, np.abs(directions).argmax(axis=1)[:, None], axis=1)
    return means, variances, directions * np.where(largest < 0, -1.0, 1.0)


def shortened(examples: DataFrame, means: np.ndarray, directions: np.ndarray) -> DataFrame:
    """example_id and the coordinates of each vector along ``directions``."""
    def run(batches):
        for batch in batches:
            values = (_matrix(batch) - means) @ directions.T
            offsets = np.arange(len(values) + 1, dtype=np.int32) * np.int32(len(directions))
            yield pa.RecordBatch.from_arrays(
                [batch.column("example_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))],
                names=["example_id", "features"])
    return examples.select("example_id", "features").mapInArrow(run, "example_id long, features array<double>")


def reduce_embeddings_pca(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The eight main directions of all valid embedding vectors.

    The run's version holds the valid examples, the rejected ones with a reason, the
    directions with the means, and every valid vector in eight numbers.
    """
    store = ModelStore(spark, store_dir or run_folder(spark, "embedding_components"))
    version = store.next_version()
    loaded = load_examples(spark, table_path(tables_dir, "embeddings"), "parquet", "vec_id", ["embedding"], "label",
                           WIDTH, schema=EMBEDDINGS)
    store.write("examples", loaded.where("reason IS NULL").drop("reason"), version)
    examples = store.read_version("examples", version)
    means, variances, directions = principal_components(examples, WIDTH, COMPONENTS)
    total = float(variances.sum())
    rows = [(i + 1, float(variances[i]), float(variances[i]) / total if total else 0.0, d.tolist()) for i, d in enumerate(directions)]
    table = spark.createDataFrame(rows, "component int, variance double, share double, direction array<double>")
    factors = table.select(F.lit("component").alias("name"), F.col("component").cast("long").alias("row_id"),
                           F.col("direction").alias("vector"))
    mean = spark.createDataFrame([("mean", 0, means.tolist())], "name string, row_id long, vector array<double>")
    store.publish(version, factors=factors.union(mean), reduced=shortened(examples, means, directions),
                  quarantine=loaded.where("reason IS NOT NULL").select("example_id", "reason"))
    return table
