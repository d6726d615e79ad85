"""Monitoring jobs over the gradient stream and the worker registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import monitoring, sketches, updates
from ..sources.tables import read_table


def _deduped(spark, tables_dir, values=updates.UPDATE_VALUES):
    return updates.dedupe_redelivered(read_table(spark, tables_dir, "grad_updates"), values)


def _workers(spark, tables_dir):
    return read_table(spark, tables_dir, "workers")


def update_rate_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes and gradient rows per minute and worker pool."""
    return monitoring.update_rate(_deduped(spark, tables_dir), _workers(spark, tables_dir))


def staleness_profile_by_worker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes, mean and largest staleness and share over the bound, per worker."""
    deduped = _deduped(spark, tables_dir, ["worker_id", "staleness"])
    return monitoring.staleness_profile(deduped, _workers(spark, tables_dir))


def worker_pool_throughput(spark: SparkSession, tables_dir: str, max_staleness: int = 4) -> DataFrame:
    """Daily pushes, rows and usable share per worker pool."""
    # A day and a flag take less room in the shuffle than the time, gradient and staleness they are computed from.
    raw = read_table(spark, tables_dir, "grad_updates").withColumns(
        {"day": F.to_date("pushed_at"), "is_usable": updates.usable(max_staleness)})
    deduped = updates.dedupe_redelivered(raw, ["worker_id", "day", "is_usable"])
    return monitoring.pool_throughput(deduped, _workers(spark, tables_dir))


def top_updated_features(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty features touched by the most pushes."""
    return monitoring.top_features_by_pushes(_deduped(spark, tables_dir), k)


def push_gradient_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient norm of each push and whether it explodes (norm > 100)."""
    return monitoring.push_norms(_deduped(spark, tables_dir))


def approx_distinct_features_per_worker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct features each worker touches."""
    raw = read_table(spark, tables_dir, "grad_updates")
    return sketches.distinct_per_group(raw, "worker_id", "feature_id", 0.01).withColumnRenamed(
        "n_est", "n_features_est")


def approx_staleness_quantiles_by_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes and approximate median and 99th-percentile staleness per pool."""
    return monitoring.staleness_quantiles(_deduped(spark, tables_dir), _workers(spark, tables_dir))


def approx_heavy_hitter_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features with at least 1% of gradient rows, from mergeable per-partition counts."""
    raw = read_table(spark, tables_dir, "grad_updates")
    return sketches.heavy_hitters(raw, "feature_id", min_share=0.01, eps=0.0025)


# --- reference SQL (DuckDB), used by tests ----------------------------------

_DD = "dd AS (" + updates.DEDUPE_REDELIVERED_UPDATES_SQL + ")"
_FINITE = "grad IS NOT NULL AND NOT isnan(grad) AND NOT isinf(grad)"
_PUSHES = _DD + """, pushes AS (
  SELECT update_id, max(worker_id) AS worker_id, max(staleness) AS staleness FROM dd GROUP BY update_id
)"""

UPDATE_RATE_BY_MINUTE_SQL = f"""
WITH {_DD}
SELECT date_trunc('minute', dd.pushed_at) AS window_start, w.pool,
       count(DISTINCT dd.update_id) AS n_pushes, count(*) AS n_rows
FROM dd JOIN workers w USING (worker_id) GROUP BY ALL
"""

STALENESS_PROFILE_BY_WORKER_SQL = f"""
WITH {_PUSHES}, per AS (
  SELECT worker_id, count(*) AS n_pushes, avg(staleness) AS mean_staleness, max(staleness) AS max_staleness,
         count(*) FILTER (WHERE staleness > 4)::DOUBLE / nullif(count(staleness), 0) AS share_over_bound
  FROM pushes GROUP BY worker_id
)
SELECT w.worker_id, w.pool, coalesce(per.n_pushes, 0) AS n_pushes, per.mean_staleness, per.max_staleness,
       per.share_over_bound
FROM workers w LEFT JOIN per USING (worker_id)
"""

WORKER_POOL_THROUGHPUT_SQL = f"""
WITH {_DD}
SELECT w.pool, dd.pushed_at::DATE AS day, count(DISTINCT dd.update_id) AS n_pushes, count(*) AS n_rows,
       count(*) FILTER (WHERE {_FINITE} AND staleness IS NOT NULL AND staleness <= 4) AS n_usable,
       count(*) FILTER (WHERE {_FINITE} AND staleness IS NOT NULL AND staleness <= 4) / count(*) AS usable_share
FROM dd JOIN workers w USING (worker_id) GROUP BY ALL
"""

TOP_UPDATED_FEATURES_SQL = f"""
WITH {_DD}, per AS (SELECT feature_id, count(*) AS n_pushes FROM dd GROUP BY feature_id)
SELECT row_number() OVER (ORDER BY n_pushes DESC, feature_id)::INTEGER AS rank, feature_id, n_pushes,
       n_pushes / (SELECT count(DISTINCT update_id) FROM dd) AS share
FROM per ORDER BY n_pushes DESC, feature_id LIMIT 20
"""

PUSH_GRADIENT_NORMS_SQL = f"""
WITH {_DD}
SELECT update_id, max(worker_id) AS worker_id, count(*) AS n_rows,
       sqrt(sum(grad * grad) FILTER (WHERE {_FINITE})) AS norm,
       sqrt(sum(grad * grad) FILTER (WHERE {_FINITE})) > 100 AS exploding
FROM dd GROUP BY update_id
"""
