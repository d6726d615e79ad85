"""Preparing training tables: cleaning, coordinates, hashing, splits, shards, statistics."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, features
from ..operators.ranking import global_row_number
from ..session import run_folder
from ..sources.tables import read_table

DENSE_WIDTH = cleaning.DENSE_WIDTH


def clean_dense_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean dense examples as a lazy DataFrame (nothing written)."""
    return cleaning.clean_dense(read_table(spark, tables_dir, "dense_examples"))


def clean_dense_examples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the clean dense table and its quarantine; return the published clean table.

    Both outputs come from one pass over the latest row per example_id, and
    each replaces its previous contents.
    """
    out_dir = out_dir or run_folder(spark, "clean_dense_examples")
    checked = cleaning.latest_dense_with_reason(read_table(spark, tables_dir, "dense_examples"))
    checked = checked.withColumn("source", F.lower(cleaning.strip_whitespace(F.col("source"))))
    # Deterministic, so a lost cache block is recomputed to the same rows.
    staged = checked.withColumn("_valid", F.col("reason").isNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged.filter("_valid").select(*cleaning.DENSE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/clean")
        staged.filter(~F.col("_valid")).select("example_id", "arrived_at", "reason").write.mode(
            "overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        staged.unpersist()
    return spark.read.parquet(f"{out_dir}/clean")


def quarantine_dense_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each dense example that fails validation, with its first failed rule."""
    return cleaning.quarantine_dense(read_table(spark, tables_dir, "dense_examples"))


def sparse_rows_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.sparse_rows(read_table(spark, tables_dir, "sparse_examples"))


def build_sparse_coordinates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the coordinate table and the quarantine of invalid sparse examples."""
    out_dir = out_dir or run_folder(spark, "sparse_coordinates")
    raw = read_table(spark, tables_dir, "sparse_examples")
    cleaning.quarantine_sparse(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    cleaning.sparse_coordinates(cleaning.sparse_rows(raw)).write.mode("overwrite").parquet(f"{out_dir}/coordinates")
    return spark.read.parquet(f"{out_dir}/coordinates")


def build_sparse_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label (0.0/1.0) of every valid sparse example, featureless ones included."""
    return cleaning.sparse_targets(sparse_rows_table(spark, tables_dir))


def hash_token_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokens hashed into 2^18 buckets as coordinates; each example's values sum to 1."""
    return cleaning.hashed_token_coordinates(read_table(spark, tables_dir, "sparse_examples"))


def clean_ratings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_ratings(read_table(spark, tables_dir, "ratings"))


def clean_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the clean ratings table and return it."""
    out_dir = out_dir or run_folder(spark, "clean_ratings")
    clean_ratings_table(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/ratings")
    return spark.read.parquet(f"{out_dir}/ratings")


def standardize_dense_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardized clean examples; the statistics are stored for scoring to reuse."""
    out_dir = out_dir or run_folder(spark, "standardize")
    clean = clean_dense_table(spark, tables_dir)
    scaler = features.Standardizer.fit(clean, DENSE_WIDTH)
    scaler.to_table(spark).write.mode("overwrite").parquet(f"{out_dir}/stats")
    return scaler.transform(clean).select("example_id", "features")


def feature_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each dense feature over the clean rows."""
    return features.feature_summary(clean_dense_table(spark, tables_dir), DENSE_WIDTH)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible train/test split from u('split', example_id) < 0.8."""
    return clean_dense_table(spark, tables_dir).select("example_id", features.split_column().alias("split"))


def shard_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data distribution: shard = h('shard', example_id) mod 8, independent of the cluster."""
    return clean_dense_table(spark, tables_dir).select("example_id", features.shard_column(8).alias("shard"))


def draw_minibatch(spark: SparkSession, tables_dir: str, round_index: int = 3, fraction: float = 0.1) -> DataFrame:
    """One round's reproducible mini-batch: rows with u('batch<t>', example_id) < fraction."""
    clean = clean_dense_table(spark, tables_dir)
    return clean.filter(features.batch_filter(round_index, fraction)).select("example_id", "label")


def examples_to_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean dense examples as non-zero (example_id, feature_id, value) coordinates."""
    return features.dense_to_coordinates(clean_dense_table(spark, tables_dir))


def shard_feature_blocks(spark: SparkSession, tables_dir: str, n_blocks: int = 16) -> DataFrame:
    """Model distribution: each sparse coordinate's block, pmod(feature_id, 16)."""
    coords = cleaning.sparse_coordinates(sparse_rows_table(spark, tables_dir))
    return coords.withColumn("block", features.block_column(n_blocks))


def pool_feature_embeddings(spark: SparkSession, tables_dir: str, dim: int = 4) -> DataFrame:
    """Initial feature embeddings pooled into one 4-vector per valid sparse example."""
    return features.pooled_embeddings(sparse_rows_table(spark, tables_dir), dim)


def feature_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per feature, its share of all target rows, and its rank by frequency."""
    rows = sparse_rows_table(spark, tables_dir)
    n_targets = rows.count()
    per = cleaning.sparse_coordinates(rows).groupBy("feature_id").agg(F.count("*").alias("n_examples"))
    per = per.withColumn("share", F.col("n_examples") / F.lit(float(max(n_targets, 1))))
    return global_row_number(per, [F.desc("n_examples"), F.asc("feature_id")], "rank")


def label_balance_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives and positive rate of the clean dense examples per source and split."""
    clean = clean_dense_table(spark, tables_dir).withColumn("split", features.split_column())
    return clean.groupBy("source", "split").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("label") == 1.0, 1)).alias("n_positive")
    ).withColumn("positive_rate", F.col("n_positive") / F.col("n"))


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and mean rating per item, ranked by popularity (ties to the smaller id)."""
    per = clean_ratings_table(spark, tables_dir).groupBy("item_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    return global_row_number(per, [F.desc("n_ratings"), F.asc("item_id")], "rank")


# --- reference SQL (DuckDB), used by tests ----------------------------------

def _u(salt: str, key: str) -> str:
    return features.u_sql(salt, key)


_CLEAN = "clean AS (" + cleaning.CLEAN_DENSE_EXAMPLES_SQL + ")"
_CLEAN_X = _CLEAN + ", x AS (SELECT example_id, j, features[j + 1] AS v FROM clean, range(16) t(j))"

FEATURE_SUMMARY_STATS_SQL = f"""
WITH {_CLEAN_X}
SELECT j::BIGINT AS feature_id, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM x GROUP BY j
"""

STANDARDIZE_DENSE_FEATURES_SQL = f"""
WITH {_CLEAN_X}, st AS (SELECT j, avg(v) AS m, stddev_samp(v) AS s FROM x GROUP BY j)
SELECT example_id, list(CASE WHEN s > 0 THEN (v - m) / s ELSE 0.0 END ORDER BY j) AS features
FROM x JOIN st USING (j) GROUP BY example_id
"""

SPLIT_TRAIN_TEST_SQL = f"""
WITH {_CLEAN}
SELECT example_id, CASE WHEN {_u("'split'", "example_id::VARCHAR")} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM clean
"""

SHARD_EXAMPLES_SQL = f"""
WITH {_CLEAN}
SELECT example_id, ({features.h_sql("'shard'", "example_id::VARCHAR")} % 8)::INTEGER AS shard FROM clean
"""

DRAW_MINIBATCH_SQL = f"""
WITH {_CLEAN}
SELECT example_id, label FROM clean WHERE {_u("'batch3'", "example_id::VARCHAR")} < 0.1
"""

EXAMPLES_TO_COORDINATES_SQL = f"""
WITH {_CLEAN_X}
SELECT example_id, j::BIGINT AS feature_id, v AS value FROM x WHERE v <> 0
"""

_COORDS = "coords AS (" + cleaning.BUILD_SPARSE_COORDINATES_SQL + ")"
_TARGETS = "targets AS (" + cleaning.BUILD_SPARSE_TARGETS_SQL + ")"

SHARD_FEATURE_BLOCKS_SQL = f"""
WITH {_COORDS}
SELECT example_id, feature_id, value, (((feature_id % 16) + 16) % 16)::INTEGER AS block FROM coords
"""

POOL_FEATURE_EMBEDDINGS_SQL = f"""
WITH {_COORDS}, {_TARGETS},
e AS (
  SELECT example_id, c,
         sum(value * (2 * {_u("'embedding'", "feature_id::VARCHAR || ':' || c::VARCHAR")} - 1) / 2) AS s
  FROM coords, range(4) t(c) GROUP BY ALL
)
SELECT t.example_id, list(coalesce(e.s, 0.0) ORDER BY r.c) AS pooled
FROM targets t CROSS JOIN range(4) r(c)
LEFT JOIN e ON e.example_id = t.example_id AND e.c = r.c
GROUP BY t.example_id
"""

FEATURE_DOCUMENT_FREQUENCY_SQL = f"""
WITH {_COORDS}, {_TARGETS}, per AS (SELECT feature_id, count(*) AS n_examples FROM coords GROUP BY feature_id)
SELECT feature_id, n_examples, n_examples / (SELECT count(*) FROM targets) AS share,
       row_number() OVER (ORDER BY n_examples DESC, feature_id)::INTEGER AS rank
FROM per
"""

LABEL_BALANCE_BY_SOURCE_SQL = f"""
WITH {_CLEAN}, s AS (
  SELECT *, CASE WHEN {_u("'split'", "example_id::VARCHAR")} < 0.8 THEN 'train' ELSE 'test' END AS split FROM clean
)
SELECT source, split, count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS n_positive,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS positive_rate
FROM s GROUP BY source, split
"""

ITEM_POPULARITY_SQL = """
WITH r AS (""" + cleaning.CLEAN_RATINGS_SQL + """), per AS (
  SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM r GROUP BY item_id
)
SELECT item_id, n_ratings, mean_rating, row_number() OVER (ORDER BY n_ratings DESC, item_id)::INTEGER AS rank
FROM per
"""
