"""Operational views of the gradient stream and the worker registry.

All of them start from the deduplicated updates. Per-push and per-feature
aggregations combine partial results before their shuffle, so busy workers,
large pushes and hot features cost one row per partition. The worker
registry has one row per worker; Spark broadcasts it when its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dense import is_finite

PUSH_COLUMNS = ["worker_id", "staleness", "pushed_at", "n_rows", "norm"]


def pushes(deduped: DataFrame, columns: list[str] = PUSH_COLUMNS) -> DataFrame:
    """One row per push: update_id and ``columns``. ``deduped`` needs only what they are computed from."""
    g = F.col("grad")
    found = {
        "worker_id": F.max("worker_id"),
        "staleness": F.max("staleness"),
        "pushed_at": F.min("pushed_at"),
        "n_rows": F.count("*"),
        "norm": F.sqrt(F.sum(F.when(is_finite(g), g * g))),
    }
    return deduped.groupBy("update_id").agg(*[found[c].alias(c) for c in columns])


def push_norms(deduped: DataFrame, limit: float = 100.0) -> DataFrame:
    p = pushes(deduped)
    return p.select("update_id", "worker_id", "n_rows", "norm", (F.col("norm") > F.lit(limit)).alias("exploding"))


def staleness_profile(deduped: DataFrame, workers: DataFrame, bound: int = 4) -> DataFrame:
    p = pushes(deduped, ["worker_id", "staleness"])
    s = F.col("staleness")
    per_worker = p.groupBy("worker_id").agg(
        F.count("*").alias("n_pushes"),
        F.avg(s).alias("mean_staleness"),
        F.max(s).alias("max_staleness"),
        F.try_divide(F.count(F.when(s > bound, 1)), F.count(s)).alias("share_over_bound"),
    )
    return workers.select("worker_id", "pool").join(per_worker, "worker_id", "left").select(
        "worker_id", "pool", F.coalesce("n_pushes", F.lit(0).cast("long")).alias("n_pushes"),
        "mean_staleness", "max_staleness",
        F.when(F.col("share_over_bound").isNotNull(), F.col("share_over_bound").cast("double")).alias("share_over_bound"),
    )


def staleness_quantiles(deduped: DataFrame, workers: DataFrame, accuracy: int = 10000) -> DataFrame:
    p = pushes(deduped).filter(F.col("staleness").isNotNull())
    with_pool = p.join(workers.select("worker_id", "pool"), "worker_id")
    q = F.percentile_approx("staleness", [0.5, 0.99], accuracy)
    return with_pool.groupBy("pool").agg(F.count("*").alias("n_pushes"), q.alias("_q")).select(
        "pool", "n_pushes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def update_rate(deduped: DataFrame, workers: DataFrame, minutes: int = 1) -> DataFrame:
    rows = deduped.join(workers.select("worker_id", "pool"), "worker_id")
    return rows.groupBy(F.window("pushed_at", f"{minutes} minute").alias("w"), "pool").agg(
        F.countDistinct("update_id").alias("n_pushes"), F.count("*").alias("n_rows")
    ).select(F.col("w.start").alias("window_start"), "pool", "n_pushes", "n_rows")


def pool_throughput(deduped: DataFrame, workers: DataFrame) -> DataFrame:
    """Pushes and rows per pool and ``day``, and the share of rows whose flag ``is_usable`` is set."""
    rows = deduped.join(workers.select("worker_id", "pool"), "worker_id")
    per = rows.groupBy("pool", "day").agg(
        F.countDistinct("update_id").alias("n_pushes"),
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("is_usable"), 1)).alias("n_usable"),
    )
    return per.withColumn("usable_share", F.col("n_usable") / F.col("n_rows"))


def top_features_by_pushes(deduped: DataFrame, k: int = 20) -> DataFrame:
    """The k features touched by the most pushes (a distributed top-k)."""
    n_pushes_total = deduped.select("update_id").distinct().count()
    per_feature = deduped.groupBy("feature_id").agg(F.count("*").alias("n_pushes"))
    top = per_feature.orderBy(F.desc("n_pushes"), F.asc("feature_id")).limit(k)
    # At most k rows: ranking them in one window is cheap.
    w = Window.orderBy(F.desc("n_pushes"), F.asc("feature_id"))
    return top.select(
        F.row_number().over(w).alias("rank"), "feature_id", "n_pushes",
        (F.col("n_pushes") / F.lit(float(max(n_pushes_total, 1)))).alias("share"),
    )
