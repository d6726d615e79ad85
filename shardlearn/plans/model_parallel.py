"""Model-parallel training: the weight table stays distributed (Li et al. 2014).

A round is the parameter-server cycle written as joins between the examples, cached
in two layouts (see ``SparseExamples``), and a weight table partitioned by feature:

    pull    weights join the coordinates of their features in place
    compute margins and residuals summed per example_id
    push    residual * value summed per feature_id (partial sums first)
    update  weights join gradients on feature_id, then checkpoint

Only scalars (the intercept, the objective) reach the driver. Each round's
weights are checkpointed to reliable storage, so the plan of round t does not
contain rounds 0..t-1 and an executor loss recomputes one round at most.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.losses import loss_derivative, loss_value
from ..operators import cleaning
from ..operators.features import block_column, dense_to_coordinates
from ..operators.scoring import INTERCEPT, hot_features, sparse_margins
from ..operators.sparse_examples import SparseExamples
from ..session import checkpoint_root, cut_lineage, run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_table
from .data_parallel import Optimizer, dense_set


@dataclass
class SparseFit:
    weights: DataFrame          # feature_id, weight, state (checkpointed, distributed)
    intercept: float
    intercept_state: float
    history: list[tuple[int, float]] = field(default_factory=list)

    def table(self, spark: SparkSession) -> DataFrame:
        b = spark.createDataFrame([(INTERCEPT, float(self.intercept), float(self.intercept_state))],
                                  "feature_id long, weight double, state double")
        return self.weights.select("feature_id", "weight", "state").unionByName(b)


def _stepped(rule: str, lr: float, g, beta: float = 0.9, eps: float = 1e-8):
    """New weight and state columns after one step; the same rules as ``Optimizer``."""
    weight, state = F.col("weight"), F.col("state")
    if rule == "sgd":
        return weight - F.lit(lr) * g, state
    if rule == "momentum":
        state = F.lit(beta) * state + g
        return weight - F.lit(lr) * state, state
    if rule == "adagrad":
        state = state + g * g
        return weight - F.lit(lr) * g / (F.sqrt(state) + F.lit(eps)), state
    raise ValueError(f"unknown rule {rule!r}")


def fit_sparse_linear(examples: SparseExamples, loss: str, rounds: int, lr: float, l2: float = 0.0, rule: str = "sgd",
                      initial: DataFrame | None = None) -> SparseFit:
    """Synchronous linear model of sparse examples, with the same mathematics as ``fit_linear``.

    Weights and states start at 0, or at those of ``initial`` (feature_id, weight),
    whose features stay in the model even if no example has them.
    """
    if examples.n == 0:
        raise ValueError("empty training table")
    spark, n = examples.targets.sparkSession, examples.n
    weights, b = examples.by_example.select("feature_id").distinct(), 0.0
    if initial is None:
        weights = weights.withColumn("weight", F.lit(0.0))
    else:
        row = initial.where(F.col("feature_id") == INTERCEPT).select("weight").first()
        b = row.weight if row else 0.0
        weights = weights.join(initial.where(F.col("feature_id") != INTERCEPT).select("feature_id", "weight"), "feature_id", "full_outer")
    weights = examples.table(weights.select("feature_id", F.coalesce("weight", F.lit(0.0)).alias("weight"), F.lit(0.0).alias("state")))
    intercept, step = np.array([b]), Optimizer(rule, lr, state=np.zeros(1))
    history = []
    for t in range(rounds + 1):
        m, y = F.col("margin"), F.col("label")
        terms = examples.margins(weights, intercept[0]).select(
            "example_id", loss_derivative(loss, m, y).alias("r"), loss_value(loss, m, y).alias("loss")).persist(StorageLevel.MEMORY_AND_DISK)
        sums = terms.agg(F.sum("r").alias("r"), F.sum("loss").alias("loss")).first()
        penalty = 0.5 * l2 * (weights.agg(F.sum(F.col("weight") * F.col("weight"))).first()[0] or 0.0) if l2 else 0.0
        history.append((t, sums.loss / n + penalty))
        if t < rounds:
            g = F.coalesce("g", F.lit(0.0)) + F.lit(l2) * F.col("weight")
            weight, state = _stepped(rule, lr, g)
            weights = examples.table(weights.join(examples.feature_means(terms), "feature_id", "left").select(
                "feature_id", weight.alias("weight"), state.alias("state")))
            intercept = step.step(intercept, np.array([sums.r / n]))
        terms.unpersist()
    return SparseFit(weights, float(intercept[0]), float(step.state[0]), history)


def _sparse_table(spark: SparkSession, tables_dir: str, store: ModelStore) -> SparseExamples:
    """All valid sparse examples; invalid ones go to the store's quarantine with a reason."""
    raw = read_table(spark, tables_dir, "sparse_examples")
    cleaning.quarantine_sparse(raw).write.mode("overwrite").parquet(f"{store.root}/quarantine")
    rows = cleaning.sparse_rows(raw)
    return SparseExamples(cleaning.sparse_coordinates(rows), cleaning.sparse_targets(rows))


def _publish(store: ModelStore, fit: SparseFit, **settings) -> int:
    return store.publish(store.next_version(), params=fit.table(store.spark), settings=settings,
                         history=store.spark.createDataFrame(fit.history, "round int, objective double"))


def _sparse_job(spark, tables_dir, store_dir, name, rounds, lr, rule):
    store = ModelStore(spark, store_dir or run_folder(spark, name))
    examples = _sparse_table(spark, tables_dir, store)
    try:
        version = _publish(store, fit_sparse_linear(examples, "logistic", rounds, lr, rule=rule),
                           loss="logistic", rounds=rounds, lr=lr, rule=rule)
    finally:
        examples.release()
    return store.read_version("param_log", version).select("feature_id", "weight", "state")


def train_sparse_logistic_ps(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parameter-server sparse logistic regression with distributed weights (10 rounds, lr 1)."""
    return _sparse_job(spark, tables_dir, store_dir, "sparse_logistic_ps", 10, 1.0, "sgd").drop("state")


def train_sparse_logistic_adagrad(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parameter-server sparse logistic regression with per-feature AdaGrad (lr 0.1)."""
    return _sparse_job(spark, tables_dir, store_dir, "sparse_logistic_adagrad", 10, 0.1, "adagrad")


def train_sparse_linear_losses(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Distributed weights trained with momentum for squared and for hinge loss (10 rounds, lr 0.01), a version each."""
    store = ModelStore(spark, store_dir or run_folder(spark, "sparse_linear_losses"))
    examples = _sparse_table(spark, tables_dir, store)
    tables = []
    try:
        for loss in ("squared", "hinge"):
            version = _publish(store, fit_sparse_linear(examples, loss, 10, 0.01, rule="momentum"),
                               loss=loss, rounds=10, lr=0.01, rule="momentum")
            tables.append(store.read_version("param_log", version).select(F.lit(loss).alias("loss"), "feature_id", "weight", "state"))
    finally:
        examples.release()
    return tables[0].unionByName(tables[1])


# --- ridge regression by conjugate gradients -------------------------------------------------

def fit_sparse_ridge(examples: SparseExamples, l2: float, tolerance: float = 1e-5, max_rounds: int = 1000) -> SparseFit:
    """The exact ridge solution for any number of features, by conjugate gradients.

    All blocks of the weight table search together. Each keeps its weights, their
    residuals, directions and scales in its own partition, and the driver gets only
    scalar products. No matrix over features is ever built: its product with a
    direction is one pass over the examples. The search ends when the residual
    leaves no weight further than about ``tolerance`` from the solution.
    """
    if examples.n == 0:
        raise ValueError("empty training table")
    n = float(examples.n)
    y = examples.targets.agg(F.avg("label").alias("mean"), F.avg(F.col("label") * F.col("label")).alias("square")).first()
    squares = examples.by_example.groupBy("feature_id").agg((F.sum(F.col("value") * F.col("value")) / n + l2).alias("scale"))
    right = examples.feature_means(examples.targets.select("example_id", F.col("label").alias("r")))
    table = examples.table(squares.join(right, "feature_id").select(
        "feature_id", F.lit(0.0).alias("weight"), F.col("g").alias("residual"), F.lit(0.0).alias("direction"), "scale",
        F.col("g").alias("right")))
    b, r0, p0, beta, before = 0.0, y.mean, 0.0, 0.0, None
    history = []
    for t in range(max_rounds + 1):
        sums = table.select("residual", "direction", "weight", "right", (F.col("residual") / F.col("scale")).alias("z")).agg(
            *[F.expr(f"coalesce(sum({a} * {b}), 0D) AS `{a} {b}`") for a, b in (
                ("residual", "residual"), ("residual", "z"), ("z", "z"), ("z", "direction"), ("direction", "direction"),
                ("weight", "right"), ("weight", "residual"))]).first()
        history.append((t, 0.5 * (y.square - sums["weight right"] - sums["weight residual"] - b * (y.mean + r0))))
        if math.sqrt(sums["residual residual"] + r0 * r0) <= tolerance * l2 / 10:
            weights = table.select("feature_id", "weight", F.lit(0.0).alias("state"))
            return SparseFit(weights, b, 0.0, history)
        product = sums["residual z"] + r0 * r0
        beta = product / before if before else 0.0
        before = product
        p0 = r0 + beta * p0
        direction_square = sums["z z"] + 2 * beta * sums["z direction"] + beta * beta * sums["direction direction"]
        table = table.withColumn("direction", F.col("residual") / F.col("scale") + F.lit(beta) * F.col("direction"))
        along = examples.margins(table.select("feature_id", F.col("direction").alias("weight")), p0).select(
            "example_id", F.col("margin").alias("r")).persist(StorageLevel.MEMORY_AND_DISK)
        u = along.agg(F.sum("r").alias("sum"), F.sum(F.col("r") * F.col("r")).alias("square")).first()
        step = product / (u.square / n + l2 * direction_square)
        moved = table.join(examples.feature_means(along), "feature_id", "left")
        table = examples.table(moved.select(
            "feature_id", (F.col("weight") + F.lit(step) * F.col("direction")).alias("weight"),
            (F.col("residual") - F.lit(step) * (F.coalesce("g", F.lit(0.0)) + F.lit(l2) * F.col("direction"))).alias("residual"),
            "direction", "scale", "right"))
        along.unpersist()
        b, r0 = b + step * p0, r0 - step * u.sum / n
    raise ValueError(f"no solution after {max_rounds} rounds")


def train_sparse_ridge_blocks(spark: SparkSession, tables_dir: str, store_dir: str | None = None, n_blocks: int | None = None) -> DataFrame:
    """Ridge regression of the label on all sparse features, its weights in blocks that are solved together."""
    store = ModelStore(spark, store_dir or run_folder(spark, "sparse_ridge"))
    rows = cleaning.sparse_rows(read_table(spark, tables_dir, "sparse_examples"))
    examples = SparseExamples(cleaning.sparse_coordinates(rows), cleaning.sparse_targets(rows), n_blocks)
    try:
        version = _publish(store, fit_sparse_ridge(examples, 0.01), loss="squared", l2=0.01, n_blocks=examples.n_blocks)
    finally:
        examples.release()
    return store.read_version("param_log", version).select("feature_id", "weight")


# --- block coordinate descent -----------------------------------------------------------

BLOCK_SCHEMA = "block int, feature_ids array<long>, gram array<double>, weights array<double>"


def _block_step(n: float, l2: float, n_blocks: int):
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                ids = list(row.feature_ids)
                k = len(ids)
                g_by_id = dict(zip(row.grad_ids, row.grads)) if row.grad_ids is not None else {}
                g = np.array([g_by_id.get(f, 0.0) for f in ids])
                gram = np.array(row.gram, dtype=float).reshape(k, k)
                pen = np.diag([0.0 if f == INTERCEPT else l2 for f in ids])
                delta = np.linalg.solve(gram / n + pen, g) / n_blocks
                out.append((row.block, ids, list(row.gram), list(np.array(row.weights) - delta)))
            yield pd.DataFrame(out, columns=["block", "feature_ids", "gram", "weights"])
    return run


def fit_block_coordinate(rows: DataFrame, width: int, n_blocks: int, rounds: int, l2: float):
    """Ridge regression split by feature blocks; all blocks take exact block steps together.

    Block b moves by -solve(X_b'X_b/n + l2*P_b, g_b)/n_blocks, where g is the
    full gradient at the shared model. Each block's Gram matrix is aggregated
    once and stays with the block's weights in one row of the block table,
    range-partitioned so that every block has its own partition.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ids = list(range(-1, width))
    members = {b: [f for f in ids if f % n_blocks == b] for b in range(n_blocks)}

    def x(f):
        return "1.0D" if f < 0 else f"features[{f}]"

    # Only products within a block are needed: sum_b k_b^2 sums, not width^2.
    sums = ["count(*) AS n"] + [f"sum({x(i)} * {x(j)}) AS `b{b}_{i}_{j}`"
                                for b, m in members.items() for a, i in enumerate(m) for j in m[a:]]
    stats = rows.agg(*[F.expr(e) for e in sums]).first()
    n = float(stats["n"] or 0)
    if n == 0:
        raise ValueError("empty training table")
    blocks = []
    for b, m in members.items():
        sub = np.zeros((len(m), len(m)))
        for a, i in enumerate(m):
            for c in range(a, len(m)):
                sub[a, c] = sub[c, a] = stats[f"b{b}_{i}_{m[c]}"] or 0.0
        blocks.append((b, m, [float(v) for v in sub.ravel()], [0.0] * len(m)))
    table = cut_lineage(spark.createDataFrame(blocks, BLOCK_SCHEMA).repartitionByRange(n_blocks, "block"))

    coords = dense_to_coordinates(rows).unionByName(
        rows.select("example_id", F.lit(INTERCEPT).cast("long").alias("feature_id"), F.lit(1.0).alias("value")))
    coords = coords.repartition("example_id").persist(StorageLevel.MEMORY_AND_DISK)
    targets = rows.select("example_id", F.col("y").alias("label")).repartition("example_id").persist(
        StorageLevel.MEMORY_AND_DISK)
    hot = hot_features(coords)
    history = []
    try:
        for t in range(rounds + 1):
            weights = table.select(F.explode(F.arrays_zip("feature_ids", "weights")).alias("p")).select(
                F.col("p.feature_ids").alias("feature_id"), F.col("p.weights").alias("weight"))
            margins = sparse_margins(coords, targets, weights, hot, 0.0).withColumn(
                "r", F.col("margin") - F.col("label")).persist(StorageLevel.MEMORY_AND_DISK)
            sse = margins.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0
            pen = weights.filter(F.col("feature_id") != INTERCEPT).agg(
                F.sum(F.col("weight") * F.col("weight"))).first()[0] or 0.0
            history.append((t, sse / (2 * n) + 0.5 * l2 * pen))
            if t == rounds:
                margins.unpersist()
                break
            grads = coords.join(margins.select("example_id", "r"), "example_id").groupBy("feature_id").agg(
                (F.sum(F.col("r") * F.col("value")) / F.lit(n)).alias("g"))
            grads = weights.join(grads, "feature_id", "left").select(
                "feature_id", (F.coalesce("g", F.lit(0.0)) + F.when(F.col("feature_id") != INTERCEPT,
                                                                    F.lit(l2) * F.col("weight")).otherwise(0.0)).alias("g"))
            per_block = grads.groupBy(block_column(n_blocks).alias("block")).agg(
                F.collect_list("feature_id").alias("grad_ids"), F.collect_list("g").alias("grads"))
            joined = table.join(per_block, "block", "left").repartitionByRange(n_blocks, "block")
            table = cut_lineage(joined.mapInPandas(_block_step(n, l2, n_blocks), BLOCK_SCHEMA))
            margins.unpersist()
    finally:
        coords.unpersist()
        targets.unpersist()
    return table, history


def block_weights(table: DataFrame) -> DataFrame:
    return table.select(F.explode(F.arrays_zip("feature_ids", "weights")).alias("p")).select(
        F.col("p.feature_ids").alias("feature_id"), F.col("p.weights").alias("weight"))


def train_block_coordinate_ridge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ridge regression split into 4 feature blocks taking exact block steps together."""
    data = dense_set(spark, tables_dir, "target")
    try:
        table, history = fit_block_coordinate(data.rows, data.width, 4, 20, 0.01)
    finally:
        data.release()
    store = ModelStore(spark, store_dir or run_folder(spark, "block_coordinate"))
    weights = block_weights(table)
    store.publish(store.next_version(), "batch", params=weights, stats=data.scaler.to_table(spark),
                  history=spark.createDataFrame(history, "round int, objective double"))
    return weights
