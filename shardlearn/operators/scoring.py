"""Scoring against a weight table that may not fit on one machine.

Looking up weights is an equi-join of coordinates with the weight table on
feature_id. Feature frequencies follow a power law, and a shuffle join would
send every row of a hot feature to one task. The lookup therefore splits the
features: the few whose share of coordinates is at least ``hot_share`` (there
can be at most 1/hot_share of them, which bounds the broadcast) get their
weights broadcast, and the rest go through an ordinary shuffle join whose keys
are all light.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.losses import logistic_loss, sigmoid

HOT_SHARE = 0.001
INTERCEPT = -1


def hot_features(coords: DataFrame, hot_share: float | None = None) -> DataFrame:
    """Features holding at least ``hot_share`` of all coordinates, as a small local table.

    At most 1/hot_share features can qualify, so the list is bounded whatever
    the data size; it is computed once and reused by every round of a job.
    By default a feature is hot when it would hold half of an average shuffle
    partition (and always at 0.1%), so no cold key can overload a partition.
    """
    spark = coords.sparkSession
    if hot_share is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        hot_share = min(HOT_SHARE, 0.5 / max(partitions, 1))
    # One pass over the coordinates: their total comes from the per-feature counts.
    counts = coords.groupBy("feature_id").agg(F.count("*").alias("n")).persist()
    try:
        total = counts.agg(F.sum("n")).first()[0] or 0
        ids = counts.filter(F.col("n") >= F.lit(hot_share * max(total, 1))).select("feature_id").collect()
    finally:
        counts.unpersist()
    return spark.createDataFrame([(int(r.feature_id),) for r in ids], "feature_id long")


def lookup_weights(coords: DataFrame, weights: DataFrame, hot: DataFrame) -> DataFrame:
    """coords joined with weights (inner): hot features broadcast, the rest shuffled.

    ``hot`` must be a bounded key set such as the output of ``hot_features``.
    """
    hot_b = F.broadcast(hot)
    hot_weights = weights.join(hot_b, "feature_id", "left_semi")
    hot_part = coords.join(hot_b, "feature_id", "left_semi").join(F.broadcast(hot_weights), "feature_id")
    cold_part = coords.join(hot_b, "feature_id", "left_anti").join(
        weights.join(hot_b, "feature_id", "left_anti"), "feature_id")
    return hot_part.unionByName(cold_part)


def intercept_of(weights: DataFrame) -> float:
    row = weights.filter(F.col("feature_id") == INTERCEPT).select("weight").first()
    return 0.0 if row is None or row.weight is None else float(row.weight)


def sparse_margins(
    coords: DataFrame, targets: DataFrame, weights: DataFrame, hot: DataFrame, intercept: float
) -> DataFrame:
    """(example_id, label, margin) for every target row; unknown features add 0."""
    w = weights.select("feature_id", "weight")
    contrib = lookup_weights(coords.select("example_id", "feature_id", "value"), w, hot)
    sums = contrib.groupBy("example_id").agg(F.sum(F.col("value") * F.col("weight")).alias("_s"))
    return targets.join(sums, "example_id", "left").select(
        "example_id", "label", (F.lit(intercept) + F.coalesce(F.col("_s"), F.lit(0.0))).alias("margin")
    )


def with_logistic_scores(margins: DataFrame) -> DataFrame:
    m = F.col("margin")
    return margins.withColumn("score", sigmoid(m)).withColumn(
        "prediction", F.when(m > 0, 1).otherwise(0).cast("int"))


def logistic_terms(margins: DataFrame) -> DataFrame:
    """Adds residual r = sigmoid(m) - y and the logistic loss of each row."""
    m, y = F.col("margin"), F.col("label")
    return margins.withColumn("r", sigmoid(m) - y).withColumn("loss", logistic_loss(m, y))


# --- reference SQL (DuckDB), used by tests ----------------------------------

SPARSE_COORDS_TARGETS_MODEL_SQL = """
WITH valid AS (
  SELECT * FROM sparse_examples
  WHERE label IN (0, 1) AND feature_values IS NOT NULL
    AND len(feature_values) = len(feature_ids)
    AND NOT coalesce(list_bool_or(list_transform(feature_values, lambda v: v IS NULL OR isnan(v) OR isinf(v))), false)
), coords AS (
  SELECT example_id, feature_id, sum(value) AS value FROM (
    SELECT example_id, unnest(feature_ids) AS feature_id, unnest(feature_values) AS value FROM valid
  ) WHERE feature_id IS NOT NULL GROUP BY ALL HAVING sum(value) <> 0
), targets AS (SELECT example_id, label::DOUBLE AS label, arrived_at FROM valid),
model AS (
  SELECT feature_id, weight FROM param_log
  WHERE version IN (SELECT version FROM model_versions WHERE committed_at IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY version DESC, written_at DESC) = 1
), scored AS (
  SELECT t.example_id, t.label,
         coalesce((SELECT weight FROM model WHERE feature_id = -1), 0)
         + coalesce(sum(c.value * m.weight), 0) AS margin
  FROM targets t LEFT JOIN coords c ON c.example_id = t.example_id
  LEFT JOIN model m ON m.feature_id = c.feature_id
  GROUP BY t.example_id, t.label
)"""

SCORE_SPARSE_EXAMPLES_SQL = SPARSE_COORDS_TARGETS_MODEL_SQL + """
SELECT example_id, margin, 1 / (1 + exp(-margin)) AS score, CASE WHEN margin > 0 THEN 1 ELSE 0 END AS prediction
FROM scored
"""
