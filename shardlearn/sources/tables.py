"""Batch and streaming readers for the training tables, with declared schemas.

A table named ``name`` lives at ``{tables_dir}/{name}.parquet``, which may be
a single Parquet file or a folder of Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dense import is_finite
from .schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_parquet_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file) with table ``name``'s schema.

    A file stream source watches folders; a single file is watched through its
    folder with a file-name filter.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(hadoop_path):
        return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(hadoop_path.getParent().toString())
    return reader.parquet(path)


def load_examples(spark: SparkSession, path: str, fmt: str, id_col: str, feature_cols: list[str],
                  label_col: str | None, width: int, schema=None, options: dict | None = None) -> DataFrame:
    """Read Parquet, CSV or JSON examples as (example_id, features array<double>, label, reason).

    ``feature_cols`` may name scalar or array columns; they are concatenated in
    the given order, with numeric values (float, decimal, integer) cast to
    double. ``reason`` names the first rule that a row breaks, or is null:
    null_features, ragged_features (not ``width`` values), bad_feature_value (null
    or not finite).
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.options(**(options or {})).load(path)
    arrays = [F.col(c).cast("array<double>") if isinstance(raw.schema[c].dataType, T.ArrayType)
              else F.array(F.col(c).cast("double")) for c in feature_cols]
    reason = (F.when(F.col("features").isNull(), "null_features")
              .when(F.size("features") != width, "ragged_features")
              .when(F.exists("features", lambda x: ~is_finite(x)), "bad_feature_value"))
    return raw.select(F.col(id_col).cast("long").alias("example_id"), F.concat(*arrays).alias("features"),
                      *([F.col(label_col).cast("double").alias("label")] if label_col else [])).withColumn("reason", reason)


def read_examples(spark: SparkSession, path: str, fmt: str, id_col: str, feature_cols: list[str],
                  label_col: str | None, width: int, schema=None, options: dict | None = None) -> DataFrame:
    """The rows of ``load_examples`` without ``reason``; an invalid row fails the job with an error that names it."""
    loaded = load_examples(spark, path, fmt, id_col, feature_cols, label_col, width, schema, options)
    error = F.raise_error(F.concat(F.lit("invalid features in example "), F.coalesce(F.col("example_id").cast("string"), F.lit("null")),
                                   F.lit(": "), F.col("reason")))
    return loaded.withColumn("features", F.when(F.col("reason").isNull(), F.col("features")).otherwise(error)).drop("reason")
