"""Snapshots of a versioned parameter log.

The log holds, per model version, the weights that changed in it; a version is
usable once the registry records it as committed. The model as of version V
is, for each feature, its latest write at a committed version <= V (within a
version, the latest ``written_at`` wins over replayed writes). That is one
aggregation by feature_id: nothing is collected, and the partial aggregate
keeps the shuffle at one row per feature and partition.

Questions over many snapshots (norms, quantiles, averages per version) use the
validity interval of each write instead of rebuilding every snapshot: the write
of feature f at version v holds until f's next committed write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_REGISTRY_VERSIONS = 1_000_000


def committed_versions(model_versions: DataFrame, up_to: int | None = None) -> DataFrame:
    done = model_versions.filter(F.col("committed_at").isNotNull())
    if up_to is not None:
        done = done.filter(F.col("version") <= up_to)
    return done.select("version")


def _committed_writes(param_log: DataFrame, model_versions: DataFrame, up_to: int | None) -> DataFrame:
    log = param_log
    if up_to is not None:
        log = log.filter(F.col("version") <= up_to)
    return log.join(committed_versions(model_versions, up_to), "version", "left_semi")


def params_as_of(param_log: DataFrame, model_versions: DataFrame, version: int | None = None,
                 values: tuple[str, ...] = ("weight", "state")) -> DataFrame:
    """Model as of ``version`` (latest complete version when None).

    Columns: feature_id, the ``values`` columns (weight and state by default),
    version. Asking only for weight keeps state out of the scan.
    """
    writes = _committed_writes(param_log, model_versions, version)
    latest = writes.groupBy("feature_id").agg(
        F.max_by(F.struct(*values, "version"), F.struct("version", "written_at")).alias("_p")
    )
    return latest.select("feature_id", *[f"_p.{v}" for v in values], "_p.version")


def load_latest(param_log: DataFrame, model_versions: DataFrame,
                values: tuple[str, ...] = ("weight", "state")) -> DataFrame:
    return params_as_of(param_log, model_versions, None, values)


def diff_versions(param_log: DataFrame, model_versions: DataFrame, a: int, b: int) -> DataFrame:
    """Features whose weight differs between the models as of ``a`` and ``b``.

    Both snapshots come from one aggregation: each side's ``max_by`` only sees
    rows of versions at or below its bound (a null ordering is skipped).
    """
    writes = _committed_writes(param_log, model_versions, max(a, b))
    order = F.struct("version", "written_at")

    def side(bound):
        return F.max_by(F.col("weight"), F.when(F.col("version") <= bound, order))

    both = writes.groupBy("feature_id").agg(side(a).alias("weight_a"), side(b).alias("weight_b"))
    wa = F.coalesce(F.col("weight_a"), F.lit(0.0))
    wb = F.coalesce(F.col("weight_b"), F.lit(0.0))
    return both.filter(wa != wb).select(
        "feature_id", wa.alias("weight_a"), wb.alias("weight_b"), (wb - wa).alias("delta")
    )


def committed_version_list(model_versions: DataFrame) -> list[int]:
    """Committed version numbers. The registry has one row per version, not per weight."""
    rows = committed_versions(model_versions).distinct().orderBy("version").limit(MAX_REGISTRY_VERSIONS + 1).collect()
    if len(rows) > MAX_REGISTRY_VERSIONS:
        raise ValueError("version registry too large to expand snapshots by interval")
    return [r.version for r in rows]


def write_intervals(param_log: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Each committed write with the version of the feature's next committed write.

    Columns: feature_id, version, weight, state, next_version (null if none).
    Partitioned once by feature_id; a feature has at most one row per version.
    """
    writes = _committed_writes(param_log, model_versions, None).repartition("feature_id")
    per_version = writes.groupBy("feature_id", "version").agg(
        F.max_by(F.struct("weight", "state"), F.col("written_at")).alias("_w")
    )
    w = Window.partitionBy("feature_id").orderBy("version")
    return per_version.select(
        "feature_id", "version", "_w.weight", "_w.state",
        F.lead("version").over(w).alias("next_version"),
    )


def snapshot_rows(param_log: DataFrame, model_versions: DataFrame, versions: list[int]) -> DataFrame:
    """(snapshot, feature_id, weight, version): the members of every requested snapshot.

    A write expands to the requested versions inside its validity interval, so
    the output has exactly the rows of the snapshots and no join is needed.
    """
    wanted = F.array(*[F.lit(int(v)).cast("long") for v in sorted(set(versions))]) if versions else F.array().cast("array<long>")
    iv = write_intervals(param_log, model_versions)
    covered = F.filter(
        wanted,
        lambda s: (s >= F.col("version")) & (F.col("next_version").isNull() | (s < F.col("next_version"))),
    )
    return iv.select(F.explode(covered).alias("snapshot"), "feature_id", "weight", "state", "version")


def weight_norms(param_log: DataFrame, model_versions: DataFrame) -> DataFrame:
    versions = committed_version_list(model_versions)
    rows = snapshot_rows(param_log, model_versions, versions)
    return rows.groupBy(F.col("snapshot").alias("version")).agg(
        F.count("*").alias("n_features"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("l2_norm"),
        F.max(F.abs("weight")).alias("max_abs_weight"),
        F.count(F.when(F.col("version") == F.col("snapshot"), 1)).alias("n_written"),
    )


def weight_quantiles(param_log: DataFrame, model_versions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 50% and 99% weights per committed snapshot (rank error <= n/accuracy)."""
    versions = committed_version_list(model_versions)
    rows = snapshot_rows(param_log, model_versions, versions)
    q = F.percentile_approx("weight", [0.01, 0.5, 0.99], accuracy)
    return rows.groupBy(F.col("snapshot").alias("version")).agg(q.alias("q")).select(
        "version", F.col("q")[0].alias("q01"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q99")
    )


def average_last_versions(param_log: DataFrame, model_versions: DataFrame, n_versions: int = 5) -> DataFrame:
    """Plain mean of the last ``n_versions`` committed snapshots; absent weights count 0."""
    last = committed_version_list(model_versions)[-n_versions:]
    rows = snapshot_rows(param_log, model_versions, last)
    k = float(len(last)) if last else 1.0
    return rows.groupBy("feature_id").agg((F.sum("weight") / F.lit(k)).alias("weight"))


def version_write_summary(param_log: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Per version: rows written, distinct features, replayed writes and commit time."""
    per_version = param_log.groupBy("version").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("feature_id").alias("n_features"),
        F.max("written_at").alias("last_written_at"),
    )
    registry = model_versions.select("version", "created_at", "committed_at")
    joined = registry.join(per_version, "version", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0).cast("long"))
    n_features = F.coalesce(F.col("n_features"), F.lit(0).cast("long"))
    seconds = (F.unix_micros("committed_at") - F.unix_micros("created_at")).cast("double") / F.lit(1e6)
    return joined.select(
        "version",
        F.col("committed_at").isNotNull().alias("committed"),
        n_rows.alias("n_rows"), n_features.alias("n_features"),
        (n_rows - n_features).alias("n_replayed"),
        seconds.alias("commit_seconds"),
        "last_written_at",
    )


def compact_log(param_log: DataFrame, model_versions: DataFrame, version: int) -> DataFrame:
    """Fold everything up to ``version`` into one snapshot; no model from that version on changes.

    Later versions keep their latest write per feature, complete or not, since an
    unfinished version may still complete. Of the complete versions up to
    ``version``, each feature keeps its latest write. One aggregation by version
    and feature does both, with old versions counting as one.
    """
    done = committed_versions(model_versions, version).withColumn("_done", F.lit(True))
    rows = param_log.join(done.distinct(), "version", "left").where((F.col("version") > version) | F.col("_done"))
    kept = rows.groupBy(F.greatest("version", F.lit(version)).alias("_slot"), "feature_id").agg(
        F.max_by(F.struct("version", "weight", "state", "written_at"), F.struct("version", "written_at")).alias("_w"))
    return kept.select("_w.version", "feature_id", "_w.weight", "_w.state", "_w.written_at")


# --- reference SQL (DuckDB), used by tests ----------------------------------

COMPACT_PARAM_LOG_SQL = """
WITH latest AS (
  SELECT * FROM param_log QUALIFY row_number() OVER (PARTITION BY version, feature_id ORDER BY written_at DESC) = 1
)
SELECT version, feature_id, weight, state, written_at FROM latest WHERE version > 40
UNION ALL
(SELECT version, feature_id, weight, state, written_at FROM latest
 WHERE version IN (SELECT version FROM model_versions WHERE committed_at IS NOT NULL AND version <= 40)
 QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY version DESC) = 1)
"""

_SNAPSHOT_SQL = """
SELECT feature_id, weight, state, version FROM param_log
WHERE version IN (SELECT version FROM model_versions WHERE committed_at IS NOT NULL AND version <= {bound})
QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY version DESC, written_at DESC) = 1
"""

LOAD_LATEST_MODEL_SQL = _SNAPSHOT_SQL.format(bound="9223372036854775807")
PARAMS_AS_OF_VERSION_SQL = _SNAPSHOT_SQL.format(bound=40)

DIFF_MODEL_VERSIONS_SQL = """
WITH a AS ({a}), b AS ({b})
SELECT coalesce(a.feature_id, b.feature_id) AS feature_id,
       coalesce(a.weight, 0) AS weight_a, coalesce(b.weight, 0) AS weight_b,
       coalesce(b.weight, 0) - coalesce(a.weight, 0) AS delta
FROM a FULL OUTER JOIN b ON a.feature_id = b.feature_id
WHERE coalesce(a.weight, 0) <> coalesce(b.weight, 0)
""".format(a=_SNAPSHOT_SQL.format(bound=30), b=_SNAPSHOT_SQL.format(bound=57))

_PER_SNAPSHOT_SQL = """
WITH w AS (
  SELECT feature_id, version, weight FROM param_log
  WHERE version IN (SELECT version FROM model_versions WHERE committed_at IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY feature_id, version ORDER BY written_at DESC) = 1
), v AS (SELECT version AS snapshot FROM model_versions WHERE committed_at IS NOT NULL),
snap AS (
  SELECT v.snapshot, w.feature_id, w.weight, w.version FROM v JOIN w ON w.version <= v.snapshot
  QUALIFY row_number() OVER (PARTITION BY v.snapshot, w.feature_id ORDER BY w.version DESC) = 1
)"""

WEIGHT_NORMS_BY_VERSION_SQL = _PER_SNAPSHOT_SQL + """
SELECT snapshot AS version, count(*) AS n_features, sqrt(sum(weight * weight)) AS l2_norm,
       max(abs(weight)) AS max_abs_weight, count(*) FILTER (WHERE version = snapshot) AS n_written
FROM snap GROUP BY snapshot
"""

AVERAGE_MODEL_VERSIONS_SQL = _PER_SNAPSHOT_SQL + """
, last5 AS (SELECT snapshot FROM v ORDER BY snapshot DESC LIMIT 5)
SELECT feature_id, sum(weight) / (SELECT count(*) FROM last5) AS weight
FROM snap WHERE snapshot IN (SELECT snapshot FROM last5) GROUP BY feature_id
"""

VERSION_WRITE_SUMMARY_SQL = """
SELECT m.version, m.committed_at IS NOT NULL AS committed,
       coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_features, 0) AS n_features,
       coalesce(p.n_rows, 0) - coalesce(p.n_features, 0) AS n_replayed,
       (epoch_us(m.committed_at) - epoch_us(m.created_at)) / 1e6 AS commit_seconds,
       p.last_written_at
FROM model_versions m LEFT JOIN (
  SELECT version, count(*) AS n_rows, count(DISTINCT feature_id) AS n_features,
         max(written_at) AS last_written_at
  FROM param_log GROUP BY version
) p ON m.version = p.version
"""


def average_models(shard_params: DataFrame, shard_sizes: DataFrame) -> DataFrame:
    """Row-weighted mean of shard models (after Zinkevich et al. 2010).

    ``shard_params``: (shard, feature_id, weight); ``shard_sizes``: (shard, n),
    one row per shard. A weight missing from a shard counts as 0, so the mean
    is sum_k(n_k * w_k) / sum_k(n_k) over all shards.
    """
    total = shard_sizes.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        raise ValueError("no rows in any shard")
    weighted = shard_params.join(shard_sizes, "shard")
    return weighted.groupBy("feature_id").agg(
        (F.sum(F.col("n") * F.col("weight")) / F.lit(float(total))).alias("weight"))
