"""Feature preparation: statistics, standardization, splits, shards and blocks.

Statistics of a fixed-width dense vector are one aggregation with partial sums
per partition; the result has one value per feature, so it is small whatever
the number of rows and is applied back as literals. Splits, shards, batches
and blocks are pure functions of a key: no shuffle, no dependence on the
cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dense import element
from ..functions.hashing import key_hash, key_uniform

STATS_SCHEMA = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])


def feature_summary(examples: DataFrame, width: int, col: str = "features") -> DataFrame:
    """Per feature index: n, mean, sample deviation, min, max.

    The vector is exploded into (feature_id, value) and aggregated by
    feature_id; partial aggregation leaves one row per feature and partition
    before the shuffle, so the shuffle is tiny however many rows there are.
    """
    long = examples.select(F.posexplode(col).alias("feature_id", "v")).filter(F.col("feature_id") < width)
    return long.groupBy(F.col("feature_id").cast("long").alias("feature_id")).agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))


@dataclass
class Standardizer:
    """(x - mean) / sample deviation per feature; a zero or undefined deviation gives 0."""

    means: list[float]
    stddevs: list[float]

    @classmethod
    def fit(cls, examples: DataFrame, width: int, col: str = "features") -> "Standardizer":
        rows = feature_summary(examples, width, col).orderBy("feature_id").collect()
        return cls([r.mean if r.mean is not None else 0.0 for r in rows],
                   [r.stddev if r.stddev is not None else 0.0 for r in rows])

    @classmethod
    def from_table(cls, stats: DataFrame) -> "Standardizer":
        rows = stats.orderBy("feature_id").collect()
        return cls([r.mean for r in rows], [r.stddev for r in rows])

    @property
    def width(self) -> int:
        return len(self.means)

    def column(self, col: str = "features") -> Column:
        parts = []
        for j, (m, s) in enumerate(zip(self.means, self.stddevs)):
            if s and s > 0:
                parts.append((element(col, j) - F.lit(float(m))) / F.lit(float(s)))
            else:
                parts.append(F.lit(0.0))
        return F.array(*parts)

    def transform(self, df: DataFrame, col: str = "features") -> DataFrame:
        return df.withColumn(col, self.column(col))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(j, m, s) for j, (m, s) in enumerate(zip(self.means, self.stddevs))]
        return spark.createDataFrame(rows, "feature_id long, mean double, stddev double")


def split_column(key: str = "example_id", train_fraction: float = 0.8, salt: str = "split") -> Column:
    return F.when(key_uniform(salt, key) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def shard_column(n_shards: int, key: str = "example_id", salt: str = "shard") -> Column:
    return F.pmod(key_hash(salt, key), F.lit(n_shards)).cast("int")


def batch_filter(round_index: int, fraction: float, key: str = "example_id") -> Column:
    return key_uniform(f"batch{round_index}", key) < F.lit(fraction)


def block_column(n_blocks: int, feature: str = "feature_id") -> Column:
    """Feature block: non-negative remainder, so the intercept -1 goes to the last block."""
    return F.pmod(F.col(feature), F.lit(n_blocks)).cast("int")


def dense_to_coordinates(examples: DataFrame, col: str = "features") -> DataFrame:
    """(example_id, feature_id, value) for every non-zero entry; no shuffle."""
    return examples.select("example_id", F.posexplode(col).alias("feature_id", "value")).filter(
        F.col("value") != F.lit(0.0)
    ).select("example_id", F.col("feature_id").cast("long"), "value")


def embedding_value(feature: Column, c: int, dim_scale: float = 2.0) -> Column:
    """Initial embedding entry e_f[c] = (2*u('embedding', f:c) - 1) / 2."""
    key = F.concat(feature.cast("string"), F.lit(f":{c}"))
    return (F.lit(2.0) * key_uniform("embedding", key) - F.lit(1.0)) / F.lit(dim_scale)


def pooled_embeddings(rows: DataFrame, dim: int = 4) -> DataFrame:
    """sum(value * e_f) per example from its own coordinate array; no join, no shuffle."""
    def pooled(c):
        return F.aggregate(
            F.col("coords"), F.lit(0.0),
            lambda acc, p: acc + p["value"] * embedding_value(p["feature_id"], c),
        )
    return rows.select("example_id", F.array(*[pooled(c) for c in range(dim)]).alias("pooled"))


# --- reference SQL (DuckDB), used by tests ----------------------------------

_U_SQL = "((('0x' || substr(md5({s} || ':' || {k}), 1, 15))::BIGINT)::DOUBLE / 1152921504606846976.0)"
_H_SQL = "(('0x' || substr(md5({s} || ':' || {k}), 1, 15))::BIGINT)"


def u_sql(salt_sql: str, key_sql: str) -> str:
    return _U_SQL.format(s=salt_sql, k=key_sql)


def h_sql(salt_sql: str, key_sql: str) -> str:
    return _H_SQL.format(s=salt_sql, k=key_sql)
