"""Jobs over the parameter log, the gradient stream and the sparse model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, params, updates
from ..operators.evaluation import approx_auc, auc, auc_by_group, classification_summary
from ..operators.scoring import SPARSE_COORDS_TARGETS_MODEL_SQL as _SCORED
from ..operators.scoring import (INTERCEPT, hot_features, intercept_of, logistic_terms, sparse_margins,
                                 with_logistic_scores)
from ..operators.windows import assign_version
from ..session import run_folder
from ..sources.model_store import ModelStore, ReplaceableTable
from ..sources.tables import read_table


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "param_log"), read_table(spark, tables_dir, "model_versions")


def load_latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest complete version of the sparse model: one weight and state per feature."""
    return params.load_latest(*_log(spark, tables_dir))


def params_as_of_version(spark: SparkSession, tables_dir: str, version: int = 40) -> DataFrame:
    """The sparse model as it stood at a given complete version."""
    return params.params_as_of(*_log(spark, tables_dir), version)


def diff_model_versions(spark: SparkSession, tables_dir: str, a: int = 30, b: int = 57) -> DataFrame:
    """Features whose weights differ between two model versions, with the change."""
    return params.diff_versions(*_log(spark, tables_dir), a, b)


def average_model_versions(spark: SparkSession, tables_dir: str, n_versions: int = 5) -> DataFrame:
    """Plain mean of the last complete snapshots; absent weights count as 0."""
    return params.average_last_versions(*_log(spark, tables_dir), n_versions)


def weight_norms_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each complete snapshot: features, L2 norm, largest weight, features written."""
    return params.weight_norms(*_log(spark, tables_dir))


def approx_weight_quantiles_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1%, 50% and 99% weights of each complete snapshot."""
    return params.weight_quantiles(*_log(spark, tables_dir))


def version_write_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version: rows written, distinct features, replayed writes and commit time."""
    return params.version_write_summary(*_log(spark, tables_dir))


# --- gradient pushes -------------------------------------------------------

def dedupe_redelivered_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (push, feature): the copy with the earliest pushed_at."""
    return updates.dedupe_redelivered(read_table(spark, tables_dir, "grad_updates"))


def discount_stale_updates(spark: SparkSession, tables_dir: str, max_staleness: int = 4) -> DataFrame:
    """Bounded staleness: keep finite gradients with staleness <= 4, divided by max(1, staleness)."""
    return updates.discount_stale(read_table(spark, tables_dir, "grad_updates"), max_staleness)


def upserted_params(spark: SparkSession, tables_dir: str, rule: str, lr: float = 0.1,
                    max_staleness: int = 4) -> DataFrame:
    """Latest stored model with this batch of pushes applied (feature_id, weight, state, changed)."""
    latest = load_latest_model(spark, tables_dir)
    grads = updates.usable_gradients(read_table(spark, tables_dir, "grad_updates"), max_staleness)
    return updates.apply_updates(latest, grads, rule, lr)


def apply_updates_job(spark: SparkSession, tables_dir: str, rule: str = "sgd", lr: float = 0.1,
                      store_dir: str | None = None) -> DataFrame:
    """Apply the pushes, publish the changed features as a new version, return the full table.

    The version is recorded as complete only after its weights are written.
    """
    store = ModelStore(spark, store_dir or run_folder(spark, f"apply_updates_{rule}"))
    result = upserted_params(spark, tables_dir, rule, lr)
    staged = f"{store.root}/_staged_upsert"
    result.write.mode("overwrite").parquet(staged)
    result = spark.read.parquet(staged)
    version = max(store.next_version(), _next_input_version(spark, tables_dir))
    store.publish(version, "batch", params=result.filter("changed").select("feature_id", "weight", "state"))
    return result.select("feature_id", "weight", "state")


def _next_input_version(spark, tables_dir) -> int:
    row = read_table(spark, tables_dir, "model_versions").agg(F.max("version")).first()
    return 0 if row[0] is None else int(row[0]) + 1


def apply_updates_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the usable pushes to the latest model with plain gradient steps and publish them."""
    return apply_updates_job(spark, tables_dir, "sgd")


def apply_updates_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the usable pushes with momentum, velocity kept as state, and publish them."""
    return apply_updates_job(spark, tables_dir, "momentum")


def apply_updates_adagrad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the usable pushes with AdaGrad, squared-gradient sums kept as state, and publish them."""
    return apply_updates_job(spark, tables_dir, "adagrad")


def replay_updates_to_param_log(spark: SparkSession, tables_dir: str, lr: float = 0.1,
                                max_staleness: int = 4) -> DataFrame:
    """Weights each version would have had from the pushes of its time window.

    Pushes are assigned to version windows by an as-of lookup, summed per
    (version, feature), and accumulated per feature in version order. A
    feature has at most one row per version, so the running sum's partitions
    are bounded by the number of versions.
    """
    raw = read_table(spark, tables_dir, "grad_updates")
    versions = read_table(spark, tables_dir, "model_versions")
    usable = updates.discount_stale(updates.dedupe_redelivered(raw), max_staleness)
    windowed = assign_version(usable, "pushed_at", versions)
    per_window = windowed.groupBy("feature_id", "version").agg(F.sum("grad").alias("g"))
    from pyspark.sql import Window
    w = Window.partitionBy("feature_id").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return per_window.select("version", "feature_id", (F.lit(-lr) * F.sum("g").over(w)).alias("weight"))


# --- the stored sparse model on sparse examples ------------------------------

def _sparse_inputs(spark, tables_dir):
    rows = cleaning.sparse_rows(read_table(spark, tables_dir, "sparse_examples"))
    return cleaning.sparse_coordinates(rows), cleaning.sparse_targets(rows), rows


def scored_sparse(spark: SparkSession, tables_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """(example_id, label, margin) of every valid sparse example under ``weights``."""
    coords, targets, _ = _sparse_inputs(spark, tables_dir)
    weights = weights if weights is not None else params.load_latest(*_log(spark, tables_dir), values=("weight",))
    weights = weights.select("feature_id", "weight")
    return sparse_margins(coords, targets, weights.filter(F.col("feature_id") != INTERCEPT),
                          hot_features(coords), intercept_of(weights))


def score_sparse_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, score and prediction of every valid sparse example under the latest model."""
    return with_logistic_scores(scored_sparse(spark, tables_dir)).select(
        "example_id", "margin", "score", "prediction")


def _small(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize a result of a few rows (one per version at most) so cached inputs can be released."""
    return spark.createDataFrame(df.collect(), df.schema)


def evaluate_sparse_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC, accuracy and log loss of the latest model on all valid sparse examples."""
    margins = scored_sparse(spark, tables_dir).persist()
    try:
        a = auc(margins).select(F.lit(1).alias("_one"), "auc")
        s = classification_summary(margins).withColumn("_one", F.lit(1))
        return _small(spark, s.join(a, "_one").select("n", "n_positive", "auc", "accuracy", "log_loss"))
    finally:
        margins.unpersist()


def approx_auc_sparse_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the latest model from quantile buckets, without sorting the scores."""
    return approx_auc(scored_sparse(spark, tables_dir))


def pull_batch_params(spark: SparkSession, tables_dir: str, day: str = "2026-03-05") -> DataFrame:
    """Current weight of every feature touched by one day's examples, and how many touch it."""
    _, _, rows = _sparse_inputs(spark, tables_dir)
    start = F.lit(day).cast("date")
    batch = rows.filter((F.col("arrived_at") >= start.cast("timestamp")) & (F.col("arrived_at") < F.date_add(start, 1).cast("timestamp")))
    coords = cleaning.sparse_coordinates(batch)
    per_feature = coords.groupBy("feature_id").agg(F.count("*").alias("n_examples"))
    n_batch = batch.agg(F.count("*").alias("n_examples")).select(
        F.lit(INTERCEPT).cast("long").alias("feature_id"), "n_examples").filter(F.col("n_examples") > 0)
    wanted = per_feature.filter(F.col("feature_id") != INTERCEPT).unionByName(n_batch)
    latest = params.load_latest(*_log(spark, tables_dir), values=("weight",)).select("feature_id", "weight")
    return wanted.join(latest, "feature_id", "left").select(
        "feature_id", F.coalesce("weight", F.lit(0.0)).alias("weight"), "n_examples")


def sparse_gradient_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic gradient per feature and the objective at the latest stored model."""
    coords, targets, _ = _sparse_inputs(spark, tables_dir)
    weights = params.load_latest(*_log(spark, tables_dir), values=("weight",)).select("feature_id", "weight")
    n = targets.count()
    margins = logistic_terms(sparse_margins(
        coords, targets, weights.filter(F.col("feature_id") != INTERCEPT), hot_features(coords),
        intercept_of(weights))).persist()
    stats = margins.agg(F.sum("r").alias("r"), F.sum("loss").alias("loss")).first()
    objective = (stats.loss or 0.0) / max(n, 1)
    grads = coords.join(margins.select("example_id", "r"), "example_id").groupBy("feature_id").agg(
        (F.sum(F.col("r") * F.col("value")) / F.lit(float(max(n, 1)))).alias("grad"))
    intercept_row = margins.agg((F.sum("r") / F.lit(float(max(n, 1)))).alias("grad")).select(
        F.lit(INTERCEPT).cast("long").alias("feature_id"), "grad")
    out = grads.filter(F.col("feature_id") != INTERCEPT).unionByName(intercept_row).withColumn(
        "objective", F.lit(objective))
    # One row per feature, so it is written out rather than collected; then the cache is released.
    folder = run_folder(spark, "sparse_gradient_round")
    try:
        out.write.mode("overwrite").parquet(folder)
    finally:
        margins.unpersist()
    return spark.read.parquet(folder)


def backtest_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log loss and AUC of each complete version on the examples of its own time window."""
    log, versions = _log(spark, tables_dir)
    coords, targets, rows = _sparse_inputs(spark, tables_dir)
    committed = params.committed_version_list(versions)
    last = versions.agg(F.max("version")).first()[0]
    candidates = [v for v in committed if v != last]
    windowed = assign_version(rows.select("example_id", "arrived_at"), "arrived_at", versions, open_start=False)
    windowed = windowed.filter(F.col("version").isin(candidates)).select("example_id", F.col("version").alias("window"))
    snaps = params.snapshot_rows(log, versions, candidates).select(
        F.col("snapshot").alias("window"), "feature_id", "weight")
    hot = hot_features(coords)
    labelled = targets.join(windowed, "example_id")
    ex_coords = coords.join(windowed, "example_id")
    # Weights are looked up per (window, feature): each example only meets its own version's model.
    hot_keys = F.broadcast(hot)
    hot_w = snaps.join(hot_keys, "feature_id", "left_semi")
    hot_part = ex_coords.join(hot_keys, "feature_id", "left_semi").join(F.broadcast(hot_w), ["window", "feature_id"])
    cold_part = ex_coords.join(hot_keys, "feature_id", "left_anti").join(
        snaps.join(hot_keys, "feature_id", "left_anti"), ["window", "feature_id"])
    contrib = hot_part.unionByName(cold_part).filter(F.col("feature_id") != INTERCEPT)
    sums = contrib.groupBy("example_id").agg(F.sum(F.col("value") * F.col("weight")).alias("_s"))
    intercepts = snaps.filter(F.col("feature_id") == INTERCEPT).select("window", F.col("weight").alias("_b"))
    margins = labelled.join(sums, "example_id", "left").join(F.broadcast(intercepts), "window", "left").select(
        "example_id", "label", "window",
        (F.coalesce("_b", F.lit(0.0)) + F.coalesce("_s", F.lit(0.0))).alias("margin"))
    margins = margins.persist()
    from ..functions.losses import logistic_loss
    try:
        per = margins.groupBy(F.col("window").alias("version")).agg(
            F.count("*").alias("n"), F.avg(logistic_loss(F.col("margin"), F.col("label"))).alias("log_loss"))
        aucs = auc_by_group(margins, "window").withColumnRenamed("window", "version")
        return _small(spark, per.join(aucs, "version", "left").select("version", "n", "log_loss", "auc"))
    finally:
        margins.unpersist()


# --- reference SQL (DuckDB), used by tests ----------------------------------

_USABLE = """usable AS (
  SELECT * FROM (""" + updates.DEDUPE_REDELIVERED_UPDATES_SQL + """)
  WHERE grad IS NOT NULL AND NOT isnan(grad) AND NOT isinf(grad) AND staleness IS NOT NULL AND staleness <= 4
)"""

_UPSERT = """
WITH p AS (""" + params.LOAD_LATEST_MODEL_SQL + """), """ + _USABLE + """,
g AS (SELECT feature_id, sum(grad / greatest(1, staleness)) AS g FROM usable GROUP BY feature_id),
j AS (
  SELECT coalesce(p.feature_id, g.feature_id) AS feature_id, coalesce(p.weight, 0.0) AS w0,
         coalesce(p.state, 0.0) AS s0, g.g
  FROM p FULL OUTER JOIN g ON p.feature_id = g.feature_id
)"""

APPLY_UPDATES_SGD_SQL = _UPSERT + """
SELECT feature_id, CASE WHEN g IS NULL THEN w0 ELSE w0 - 0.1 * g END AS weight, s0 AS state FROM j
"""

APPLY_UPDATES_MOMENTUM_SQL = _UPSERT + """
SELECT feature_id,
       CASE WHEN g IS NULL THEN w0 ELSE w0 - 0.1 * (0.9 * s0 + g) END AS weight,
       CASE WHEN g IS NULL THEN s0 ELSE 0.9 * s0 + g END AS state
FROM j
"""

APPLY_UPDATES_ADAGRAD_SQL = _UPSERT + """
SELECT feature_id,
       CASE WHEN g IS NULL THEN w0 ELSE w0 - 0.1 * g / (sqrt(s0 + g * g) + 1e-8) END AS weight,
       CASE WHEN g IS NULL THEN s0 ELSE s0 + g * g END AS state
FROM j
"""

_WINDOWS = """windows AS (
  SELECT version, created_at AS start_at, lead(created_at) OVER (ORDER BY version) AS end_at,
         row_number() OVER (ORDER BY version) AS rn
  FROM model_versions
)"""

REPLAY_UPDATES_TO_PARAM_LOG_SQL = "WITH " + _USABLE + ", " + _WINDOWS + """,
a AS (
  SELECT w.version, u.feature_id, u.grad / greatest(1, u.staleness) AS g
  FROM usable u JOIN windows w
    ON (u.pushed_at >= w.start_at OR w.rn = 1) AND (w.end_at IS NULL OR u.pushed_at < w.end_at)
), s AS (SELECT version, feature_id, sum(g) AS g FROM a GROUP BY ALL)
SELECT version, feature_id,
       -0.1 * sum(g) OVER (PARTITION BY feature_id ORDER BY version ROWS UNBOUNDED PRECEDING) AS weight
FROM s
"""

EVALUATE_SPARSE_MODEL_SQL = _SCORED + """,
pn AS (
  SELECT margin, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY margin
), cum AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM pn
)
SELECT (SELECT count(*) FROM scored) AS n,
       (SELECT count(*) FILTER (WHERE label = 1) FROM scored) AS n_positive,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (nb + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc,
       (SELECT avg(CASE WHEN (CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END) = label THEN 1.0 ELSE 0.0 END) FROM scored) AS accuracy,
       (SELECT avg(greatest(margin, 0) - label * margin + ln(1 + exp(-abs(margin)))) FROM scored) AS log_loss
FROM cum
"""

SPARSE_GRADIENT_ROUND_SQL = _SCORED + """,
r AS (SELECT example_id, 1 / (1 + exp(-margin)) - label AS r,
             greatest(margin, 0) - label * margin + ln(1 + exp(-abs(margin))) AS loss FROM scored),
n AS (SELECT count(*) AS n, avg(loss) AS objective, avg(r) AS rbar FROM r)
SELECT c.feature_id, sum(r.r * c.value) / (SELECT n FROM n) AS grad, (SELECT objective FROM n) AS objective
FROM coords c JOIN r USING (example_id) GROUP BY c.feature_id
UNION ALL
SELECT -1, rbar, objective FROM n
"""

PULL_BATCH_PARAMS_SQL = _SCORED + """,
batch AS (SELECT example_id FROM targets WHERE arrived_at::DATE = DATE '2026-03-05'),
bc AS (SELECT c.* FROM coords c JOIN batch USING (example_id)),
wanted AS (
  SELECT feature_id, count(*) AS n_examples FROM bc WHERE feature_id <> -1 GROUP BY feature_id
  UNION ALL
  SELECT -1, count(*) FROM batch HAVING count(*) > 0
)
SELECT w.feature_id, coalesce(m.weight, 0.0) AS weight, w.n_examples
FROM wanted w LEFT JOIN model m USING (feature_id)
"""

BACKTEST_MODEL_VERSIONS_SQL = _SCORED.split(", model AS (")[0] + ", " + _WINDOWS + """,
committed AS (SELECT version FROM model_versions WHERE committed_at IS NOT NULL
              AND version <> (SELECT max(version) FROM model_versions)),
w AS (
  SELECT feature_id, version, weight FROM param_log
  WHERE version IN (SELECT version FROM model_versions WHERE committed_at IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY feature_id, version ORDER BY written_at DESC) = 1
), snap AS (
  SELECT c.version AS snapshot, w.feature_id, w.weight FROM committed c JOIN w ON w.version <= c.version
  QUALIFY row_number() OVER (PARTITION BY c.version, w.feature_id ORDER BY w.version DESC) = 1
), ex AS (
  SELECT t.example_id, t.label, win.version
  FROM targets t JOIN windows win
    ON t.arrived_at >= win.start_at AND (win.end_at IS NULL OR t.arrived_at < win.end_at)
  WHERE win.version IN (SELECT version FROM committed)
), m AS (
  SELECT ex.example_id, ex.label, ex.version,
         coalesce((SELECT weight FROM snap s WHERE s.snapshot = ex.version AND s.feature_id = -1), 0)
         + coalesce(sum(c.value * s.weight), 0) AS margin
  FROM ex LEFT JOIN coords c ON c.example_id = ex.example_id
  LEFT JOIN snap s ON s.snapshot = ex.version AND s.feature_id = c.feature_id
  GROUP BY ex.example_id, ex.label, ex.version
), pn AS (
  SELECT version, margin, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM m GROUP BY version, margin
), cum AS (
  SELECT version, pos, neg,
         coalesce(sum(neg) OVER (PARTITION BY version ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM pn
), a AS (
  SELECT version, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                       THEN sum(pos * (nb + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
  FROM cum GROUP BY version
)
SELECT m.version, count(*) AS n, avg(greatest(margin, 0) - label * margin + ln(1 + exp(-abs(margin)))) AS log_loss,
       any_value(a.auc) AS auc
FROM m JOIN a USING (version) GROUP BY m.version
"""


def compact_param_log(spark: SparkSession, tables_dir: str, store_dir: str | None = None, version: int = 40) -> DataFrame:
    """Replace the parameter log by one in which all versions up to ``version`` are a single snapshot.

    A log that is in ``store_dir`` already is compacted again.
    """
    table = ReplaceableTable(spark, store_dir or run_folder(spark, "compact_log"))
    log, versions = _log(spark, tables_dir)
    table.replace(params.compact_log(table.read() if table.exists() else log, versions, version))
    return table.read()
