"""Many logistic models fitted to their optimum in the same passes over the examples.

Examples belong to groups, and each model learns from some of the groups: all but
one in cross-validation, a single one when shards learn on their own. A pass adds up
the gradient and curvature of every model that has not converged; the sums are
combined in Spark, so the driver gets one small matrix per model. Newton steps need
some ten passes, however many models there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import key_hash
from ..operators.cleaning import DENSE_WIDTH, clean_dense
from ..operators.features import Standardizer, shard_column
from ..operators.params import average_models
from ..session import run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_table
from .data_parallel import dense_set
from .serving import DenseModel

FOLDS = 5
PENALTIES = (0.001, 0.01, 0.1, 1.0)
SHARDS = 8


@dataclass
class LogisticTask:
    """One model: the groups it learns from, its statistics, and the penalty of each weight (the intercept's first)."""

    groups: np.ndarray  # one boolean per group
    scaler: Standardizer
    penalty: np.ndarray
    theta: np.ndarray | None = None
    objective: float = np.inf
    n: int = 0


def _design(features: np.ndarray, scaler: Standardizer) -> np.ndarray:
    """Standardized features after a column of ones; constant features are 0."""
    sd = np.array(scaler.stddevs)
    scale = np.divide(1.0, sd, out=np.zeros_like(sd), where=sd > 0)
    return np.hstack([np.ones((len(features), 1)), (features - np.array(scaler.means)) * scale])


def _losses(m: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum(m, 0) - y * m + np.log1p(np.exp(-np.abs(m)))


def _sums(tasks: dict[int, LogisticTask], points: dict[int, np.ndarray], held_out: bool):
    """Per partition and model: number of rows and total loss, then gradient and curvature unless ``held_out``."""
    def run(batches):
        totals = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            y, group = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("y", "group"))
            for i, task in tasks.items():
                own = task.groups[group] ^ held_out
                if not own.any():
                    continue
                a, labels = _design(x[own], task.scaler), y[own]
                m = a @ points[i]
                found = [[len(labels), _losses(m, labels).sum()]]
                if not held_out:
                    p = 0.5 * (1.0 + np.tanh(0.5 * m))
                    found += [a.T @ (p - labels), ((a * (p * (1.0 - p))[:, None]).T @ a).ravel()]
                totals[i] = totals.get(i, 0.0) + np.concatenate(found)
        for i, values in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), i, np.int32)), pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)],
                names=["model", "place", "value"])
    return run


def _pass(rows: DataFrame, tasks: dict[int, LogisticTask], points: dict[int, np.ndarray], held_out: bool = False) -> dict:
    parts = rows.select("features", "y", "group").mapInArrow(_sums(tasks, points, held_out), "model int, place int, value double")
    found = {}
    for r in parts.groupBy("model", "place").agg(F.sum("value").alias("value")).collect():
        found.setdefault(r.model, {})[r.place] = r.value
    return {i: np.array([values[j] for j in range(len(values))]) for i, values in found.items()}


def fit_logistic_together(rows: DataFrame, tasks: list[LogisticTask], tolerance: float = 1e-9, max_passes: int = 100) -> int:
    """Fit all ``tasks`` on rows of (features, y, group); returns the number of passes.

    Each model minimizes its mean logistic loss plus half its penalized squares. A
    step that would raise the objective is halved. Models without rows keep theta None.
    """
    width = tasks[0].scaler.width + 1
    points = {i: np.zeros(width) for i in range(len(tasks))}
    steps = {}
    for passes in range(1, max_passes + 1):
        found = _pass(rows, {i: tasks[i] for i in points}, points)
        for i in list(points):
            task = tasks[i]
            if i not in found:
                del points[i]
                continue
            n, loss, sums = found[i][0], found[i][1], found[i][2:] / found[i][0]
            objective = loss / n + 0.5 * float(task.penalty @ points[i] ** 2)
            if objective > task.objective + 1e-12 * abs(task.objective):
                steps[i] = steps[i] / 2
            else:
                task.theta, task.objective, task.n = points[i], objective, int(n)
                gradient = sums[:width] + task.penalty * task.theta
                curvature = sums[width:].reshape(width, width) + np.diag(task.penalty)
                steps[i] = -np.linalg.lstsq(curvature, gradient, rcond=1e-14)[0]
            points[i] = task.theta + steps[i]
            if np.abs(steps[i]).max() < tolerance:
                task.theta = points.pop(i)
        if not points:
            return passes
    raise ValueError(f"{len(points)} models have no optimum after {max_passes} passes")


def held_out_losses(rows: DataFrame, tasks: list[LogisticTask]) -> list[tuple[int, float]]:
    """Number and total loss of the rows that each model has not learned from, in one pass."""
    fitted = {i: t for i, t in enumerate(tasks) if t.theta is not None}
    found = _pass(rows, fitted, {i: t.theta for i, t in fitted.items()}, held_out=True)
    return [(int(found[i][0]), float(found[i][1])) if i in found else (0, 0.0) for i in range(len(tasks))]


# --- cross-validation -------------------------------------------------------------------------

def leave_one_out_scalers(rows: DataFrame, width: int, n_groups: int) -> list[Standardizer]:
    """For each group, mean and sample deviation of the features over all other groups' rows, from one aggregation."""
    aggs = [F.count("*").alias("n")]
    aggs += [F.expr(f"{f}(features[{j}]) AS {f}{j}") for j in range(width) for f in ("avg", "var_pop")]
    stats = {r["group"]: r for r in rows.groupBy("group").agg(*aggs).collect()}
    scalers = []
    for left_out in range(n_groups):
        n, mean, squares = 0, np.zeros(width), np.zeros(width)
        for group, r in sorted(stats.items()):
            if group != left_out:
                own = np.array([r[f"avg{j}"] for j in range(width)])
                total = n + r.n
                squares += np.array([r[f"var_pop{j}"] for j in range(width)]) * r.n + (own - mean) ** 2 * (n * r.n / total)
                mean, n = mean + (own - mean) * (r.n / total), total
        scalers.append(Standardizer(mean.tolist(), np.sqrt(squares / max(n - 1, 1)).tolist()))
    return scalers


def cross_validate_logistic(rows: DataFrame, width: int, penalties=PENALTIES, folds: int = FOLDS) -> list[tuple[float, int, float]]:
    """(l2, rows scored, mean held-out log loss) for each penalty; ``rows`` has (features, y, group), group being the fold."""
    scalers = leave_one_out_scalers(rows, width, folds)
    tasks = [LogisticTask(np.arange(folds) != fold, scalers[fold], np.array([0.0] + [l2] * width))
             for l2 in penalties for fold in range(folds)]
    fit_logistic_together(rows, tasks)
    losses = np.array(held_out_losses(rows, tasks)).reshape(len(penalties), folds, 2).sum(axis=1)
    return [(l2, int(n), float(loss / n) if n else None) for l2, (n, loss) in zip(penalties, losses)]


def tune_logistic_cross_validation(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Compare four penalties by five-fold cross-validation, and publish the model refitted with the best one."""
    clean = clean_dense(read_table(spark, tables_dir, "dense_examples"))
    fold = F.pmod(key_hash("fold", "example_id"), F.lit(FOLDS)).cast("int")
    rows = clean.select("features", F.col("label").alias("y"), fold.alias("group")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = cross_validate_logistic(rows, DENSE_WIDTH)
        best = min((r for r in results if r[1]), key=lambda r: (r[2], -r[0]), default=None)
        if best is None:
            raise ValueError("empty training table")
        final = LogisticTask(np.ones(FOLDS, bool), Standardizer.fit(rows, DENSE_WIDTH), np.array([0.0] + [best[0]] * DENSE_WIDTH))
        fit_logistic_together(rows, [final])
    finally:
        rows.unpersist()
    table = spark.createDataFrame([(*r, r is best) for r in results], "l2 double, n long, log_loss double, best boolean")
    model = DenseModel(final.theta, final.scaler, {"target": "label", "loss": "logistic", "l2": best[0], "folds": FOLDS})
    model.publish(ModelStore(spark, store_dir or run_folder(spark, "tuned_logistic")), [(0, float(final.objective))], validation=table)
    return table


# --- shards that learn on their own ----------------------------------------------------------------

def train_oneshot_averaging(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each of eight shards fits its own logistic model; the models are averaged once, weighted by their rows.

    The intercept is penalized too, so that a shard with a single class has an optimum.
    """
    data = dense_set(spark, tables_dir, "label")
    rows = data.rows.select("features", "y", shard_column(SHARDS).alias("group"))
    as_given = Standardizer([0.0] * data.width, [1.0] * data.width)
    tasks = [LogisticTask(np.arange(SHARDS) == shard, as_given, np.full(data.width + 1, 0.01)) for shard in range(SHARDS)]
    try:
        fit_logistic_together(rows, tasks)
    finally:
        data.release()
    fitted = [(shard, t) for shard, t in enumerate(tasks) if t.theta is not None]
    models = spark.createDataFrame([(shard, j - 1, float(w)) for shard, t in fitted for j, w in enumerate(t.theta)],
                                   "shard int, feature_id long, weight double")
    sizes = spark.createDataFrame([(shard, t.n) for shard, t in fitted], "shard int, n long")
    averaged = average_models(models, sizes)
    store = ModelStore(spark, store_dir or run_folder(spark, "oneshot_averaging"))
    store.publish(store.next_version(), "batch", params=averaged, stats=data.scaler.to_table(spark), shards=models,
                  settings={"target": "label", "loss": "logistic", "l2": 0.01, "shards": SHARDS})
    return averaged
