"""Data-parallel, synchronous training on dense examples.

The examples are cleaned, standardized and cached once, hash-partitioned by
example_id. A model has one weight per feature, so it travels to the tasks as
literals inside the round's expression; every round is one aggregation whose
partial sums are combined before the shuffle, and only the summed gradient -
one number per parameter - comes back to the driver: the synchronous barrier
of map-reduce learning. Nothing about a round grows with the number of rows
except the scan itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sqltext as sq
from ..functions.dense import dot, element, gram_aggregates, gram_from_row
from ..functions.hashing import key_hash
from ..operators.cleaning import DENSE_WIDTH, clean_dense
from ..operators.features import Standardizer, shard_column, split_column
from ..session import run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_table


@dataclass
class DenseSet:
    """Standardized dense rows (example_id, features, y[, split]) and their scaler."""

    rows: DataFrame
    scaler: Standardizer
    width: int

    def release(self):
        self.rows.unpersist()


def dense_set(spark: SparkSession, tables_dir: str, target: str = "label", holdout: bool = False,
              clean: DataFrame | None = None) -> DenseSet:
    """Clean rows with a non-null ``target``, standardized over the rows used for fitting.

    With ``holdout``, rows carry ``split`` and the statistics come from training rows only.
    """
    base = clean if clean is not None else clean_dense(read_table(spark, tables_dir, "dense_examples"))
    base = base.filter(F.col(target).isNotNull())
    if holdout:
        base = base.withColumn("split", split_column())
    fit_rows = base.filter(F.col("split") == "train") if holdout else base
    scaler = Standardizer.fit(fit_rows, DENSE_WIDTH)
    cols = ["example_id", scaler.column("features").alias("features"), F.col(target).cast("double").alias("y")]
    if holdout:
        cols.append("split")
    rows = base.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    return DenseSet(rows, scaler, DENSE_WIDTH)


# --- optimizer rules on the driver-side parameter vector ----------------------

@dataclass
class Optimizer:
    rule: str = "sgd"
    lr: float = 1.0
    beta: float = 0.9
    eps: float = 1e-8
    state: np.ndarray | None = None

    def step(self, theta: np.ndarray, grad: np.ndarray) -> np.ndarray:
        if self.state is None:
            self.state = np.zeros_like(theta)
        if self.rule == "sgd":
            return theta - self.lr * grad
        if self.rule == "momentum":
            self.state = self.beta * self.state + grad
            return theta - self.lr * self.state
        if self.rule == "adagrad":
            self.state = self.state + grad * grad
            return theta - self.lr * grad / (np.sqrt(self.state) + self.eps)
        raise ValueError(f"unknown rule {self.rule!r}")


@dataclass
class LinearFit:
    """theta[0] is the intercept, theta[1:] the feature weights."""

    theta: np.ndarray
    state: np.ndarray
    history: list[tuple[int, float]] = field(default_factory=list)

    def params_table(self, spark: SparkSession) -> DataFrame:
        rows = [(j - 1, float(self.theta[j]), float(self.state[j])) for j in range(len(self.theta))]
        return spark.createDataFrame(rows, "feature_id long, weight double, state double")

    def history_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.history, "round int, objective double")


def _penalty(theta: np.ndarray, l2: float) -> float:
    return 0.5 * l2 * float(np.sum(theta[1:] ** 2))


def linear_round(rows: DataFrame, width: int, loss: str, theta: np.ndarray,
                 batch_round: int | None = None, batch_fraction: float = 1.0):
    """One pass: total loss over all rows, and the gradient sums over the round's batch."""
    m = sq.dot("features", theta[1:], theta[0])
    bt = "true"
    if batch_fraction < 1.0:
        u = (f"CAST(conv(substring(md5(concat('batch{batch_round}:', CAST(example_id AS STRING))), 1, 15), 16, 10)"
             f" AS BIGINT) / {sq.num(2.0 ** 60)}")
        bt = f"({u} < {sq.num(batch_fraction)})"
    staged = rows.selectExpr("features", f"{m} AS m", "y", f"{bt} AS bt").selectExpr(
        "features", f"{sq.loss_derivative(loss, 'm', 'y')} AS r", f"{sq.loss_value(loss, 'm', 'y')} AS lv", "bt")
    aggs = ["count(*) AS n", "sum(lv) AS loss", "count(CASE WHEN bt THEN 1 END) AS nb",
            "sum(CASE WHEN bt THEN r END) AS g_b"]
    aggs += [f"sum(CASE WHEN bt THEN r * features[{j}] END) AS g{j}" for j in range(width)]
    row = staged.agg(*[F.expr(a) for a in aggs]).first()
    grad_sums = np.array([row["g_b"] or 0.0] + [row[f"g{j}"] or 0.0 for j in range(width)])
    return row["n"], row["loss"] or 0.0, row["nb"], grad_sums


def fit_linear(rows: DataFrame, width: int, loss: str, rounds: int, lr: float, l2: float = 0.0,
               rule: str = "sgd", batch_fraction: float = 1.0) -> LinearFit:
    """Linear, logistic or hinge model by synchronous (mini-)batch gradient descent.

    Round t uses rows with u('batch' + t, example_id) < batch_fraction (all rows
    when the fraction is 1); a round with no rows changes nothing. History row t
    is the full-data objective mean(loss) + l2/2*|w|^2 after t updates.
    """
    theta = np.zeros(width + 1)
    reg = np.ones(width + 1)
    reg[0] = 0.0
    opt = Optimizer(rule, lr)
    history = []
    for t in range(rounds + 1):
        n, loss_sum, nb, gsum = linear_round(rows, width, loss, theta, t, batch_fraction)
        if n == 0:
            raise ValueError("empty training table")
        history.append((t, loss_sum / n + _penalty(theta, l2)))
        if t == rounds or nb == 0:
            continue
        theta = opt.step(theta, gsum / nb + l2 * reg * theta)
    state = opt.state if opt.state is not None else np.zeros_like(theta)
    return LinearFit(theta, state, history)


def publish_linear(spark: SparkSession, fit: LinearFit, scaler: Standardizer | None,
                   store_dir: str | None, name: str, settings: dict | None = None) -> ModelStore:
    store = ModelStore(spark, store_dir or run_folder(spark, name))
    artifacts = {"history": fit.history_table(spark)}
    if scaler is not None:
        artifacts["stats"] = scaler.to_table(spark)
    store.publish(store.next_version(), "batch", params=fit.params_table(spark), settings=settings or {}, **artifacts)
    return store


def _linear_job(spark, tables_dir, store_dir, name, target, loss, rounds, lr, l2, rule="sgd",
                batch_fraction=1.0, with_state=False):
    data = dense_set(spark, tables_dir, target)
    try:
        fit = fit_linear(data.rows, data.width, loss, rounds, lr, l2, rule, batch_fraction)
    finally:
        data.release()
    settings = {"target": target, "loss": loss, "rounds": rounds, "lr": lr, "l2": l2, "rule": rule, "batch_fraction": batch_fraction}
    publish_linear(spark, fit, data.scaler, store_dir, name, settings)
    table = fit.params_table(spark)
    return table if with_state else table.select("feature_id", "weight")


def train_logistic_sync(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Synchronous full-batch logistic regression (20 rounds, lr 4) on the clean dense examples."""
    return _linear_job(spark, tables_dir, store_dir, "logistic_sync", "label", "logistic", 20, 4.0, 0.0)


def train_linear_regression_sync(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Synchronous ridge regression by gradient descent (20 rounds, lr 0.1, l2 0.01)."""
    return _linear_job(spark, tables_dir, store_dir, "ridge_sync", "target", "squared", 20, 0.1, 0.01)


def train_linear_svm_sync(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Synchronous linear SVM by subgradient descent (20 rounds, lr 1, l2 0.001)."""
    return _linear_job(spark, tables_dir, store_dir, "svm_sync", "label", "hinge", 20, 1.0, 0.001)


def train_logistic_minibatch(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Logistic regression by mini-batch SGD with reproducible 10% batches per round."""
    return _linear_job(spark, tables_dir, store_dir, "logistic_minibatch", "label", "logistic", 20, 4.0, 0.0,
                       batch_fraction=0.1)


def train_logistic_momentum(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Synchronous logistic regression with momentum (lr 1, l2 0.01)."""
    return _linear_job(spark, tables_dir, store_dir, "logistic_momentum", "label", "logistic", 20, 1.0, 0.01,
                       rule="momentum", with_state=True)


def train_logistic_adagrad(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Synchronous logistic regression with AdaGrad (lr 0.5, l2 0.01)."""
    return _linear_job(spark, tables_dir, store_dir, "logistic_adagrad", "label", "logistic", 20, 0.5, 0.01,
                       rule="adagrad", with_state=True)


def sync_gradient_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map-reduce round at the zero model: logistic gradient per feature and the objective."""
    data = dense_set(spark, tables_dir, "label")
    try:
        n, loss_sum, nb, gsum = linear_round(data.rows, data.width, "logistic", np.zeros(data.width + 1))
    finally:
        data.release()
    if n == 0:
        raise ValueError("empty training table")
    rows = [(j - 1, float(gsum[j] / n), float(loss_sum / n)) for j in range(data.width + 1)]
    return spark.createDataFrame(rows, "feature_id long, grad double, objective double")


def scored_dense(rows: DataFrame, theta: np.ndarray) -> DataFrame:
    m = dot("features", theta[1:], theta[0])
    return rows.withColumn("margin", m)


def evaluate_logistic_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out AUC, accuracy and log loss of synchronous logistic regression fitted on the training split."""
    from ..operators.evaluation import classification_report
    data = dense_set(spark, tables_dir, "label", holdout=True)
    try:
        fit = fit_linear(data.rows.filter(F.col("split") == "train"), data.width, "logistic", 20, 4.0, 0.0)
        test = scored_dense(data.rows.filter(F.col("split") == "test"), fit.theta).withColumnRenamed("y", "label")
        return _collected(spark, classification_report(test).select("n", "auc", "accuracy", "log_loss"))
    finally:
        data.release()


def _collected(spark: SparkSession, one_row: DataFrame) -> DataFrame:
    """Materialize a one-row summary so the cached input can be released."""
    rows = one_row.collect()
    return spark.createDataFrame(rows, one_row.schema)


def evaluate_regression_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE, MAE and R squared of synchronous ridge regression fitted on the training split."""
    from ..operators.evaluation import regression_report
    data = dense_set(spark, tables_dir, "target", holdout=True)
    try:
        fit = fit_linear(data.rows.filter(F.col("split") == "train"), data.width, "squared", 20, 0.1, 0.01)
        test = scored_dense(data.rows.filter(F.col("split") == "test"), fit.theta)
        return _collected(spark, regression_report(test, "y", "margin"))
    finally:
        data.release()


# --- multiclass -----------------------------------------------------------------

@dataclass
class SoftmaxFit:
    theta: np.ndarray  # (classes, width + 1); column 0 is the intercept
    history: list[tuple[int, float]]

    def params_table(self, spark):
        rows = [(c, j - 1, float(self.theta[c, j])) for c in range(self.theta.shape[0])
                for j in range(self.theta.shape[1])]
        return spark.createDataFrame(rows, "class int, feature_id long, weight double")


def softmax_margins(features, theta: np.ndarray) -> list:
    return [dot(features, theta[c, 1:], theta[c, 0]) for c in range(theta.shape[0])]


def fit_softmax(rows: DataFrame, width: int, n_classes: int, rounds: int, lr: float, l2: float = 0.0) -> SoftmaxFit:
    """Multiclass logistic regression: r_c = softmax(m)_c - [y = c], full batch."""
    theta = np.zeros((n_classes, width + 1))
    history = []
    for t in range(rounds + 1):
        k = n_classes
        ms = [sq.dot("features", theta[c, 1:], theta[c, 0]) for c in range(k)]
        top = "greatest(" + ", ".join(f"m{c}" for c in range(k)) + ")"
        staged = rows.selectExpr("features", "CAST(y AS INT) AS y", *[f"{m} AS m{c}" for c, m in enumerate(ms)])
        staged = staged.selectExpr("features", "y", *[f"m{c}" for c in range(k)], f"{top} AS top")
        staged = staged.selectExpr("features", "y", "top", *[f"m{c}" for c in range(k)],
                                   *[f"exp(m{c} - top) AS e{c}" for c in range(k)])
        z = "(" + " + ".join(f"e{c}" for c in range(k)) + ")"
        my = sq.by_group("y", [f"m{c}" for c in range(k)])
        staged = staged.selectExpr(
            "features", f"ln({z}) + top - {my} AS ce",
            *[f"e{c} / {z} - CASE WHEN y = {c} THEN 1.0D ELSE 0.0D END AS r{c}" for c in range(k)])
        aggs = ["count(*) AS n", "sum(ce) AS ce"]
        for c in range(k):
            aggs.append(f"sum(r{c}) AS g{c}_b")
            aggs += [f"sum(r{c} * features[{j}]) AS g{c}_{j}" for j in range(width)]
        aggs = [F.expr(a) for a in aggs]
        row = staged.agg(*aggs).first()
        n = row["n"]
        if n == 0:
            raise ValueError("empty training table")
        history.append((t, row["ce"] / n + 0.5 * l2 * float(np.sum(theta[:, 1:] ** 2))))
        if t == rounds:
            break
        g = np.array([[row[f"g{c}_b"]] + [row[f"g{c}_{j}"] for j in range(width)] for c in range(n_classes)]) / n
        g[:, 1:] += l2 * theta[:, 1:]
        theta = theta - lr * g
    return SoftmaxFit(theta, history)


def _softmax_fit(spark, tables_dir):
    data = dense_set(spark, tables_dir, "label_class")
    try:
        fit = fit_softmax(data.rows, data.width, 4, 20, 1.0, 0.0)
    finally:
        data.release()
    return data, fit


def train_softmax_sync(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Four-class softmax regression by synchronous full-batch gradient descent."""
    data, fit = _softmax_fit(spark, tables_dir)
    store = ModelStore(spark, store_dir or run_folder(spark, "softmax_sync"))
    factors = spark.createDataFrame(
        [("softmax", c, [float(v) for v in fit.theta[c]]) for c in range(fit.theta.shape[0])],
        "name string, row_id long, vector array<double>")
    store.publish(store.next_version(), "batch", factors=factors, stats=data.scaler.to_table(spark),
                  history=spark.createDataFrame(fit.history, "round int, objective double"))
    return fit.params_table(spark)


def predict_softmax_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and predicted class of every clean dense example."""
    data, fit = _softmax_fit(spark, tables_dir)
    clean = clean_dense(read_table(spark, tables_dir, "dense_examples"))
    ms = softmax_margins(data.scaler.column("features"), fit.theta)
    k = len(ms)
    staged = clean.select("example_id", *[m.alias(f"m{c}") for c, m in enumerate(ms)])
    top = F.greatest(*[F.col(f"m{c}") for c in range(k)])
    staged = staged.select("example_id", *[F.col(f"m{c}") for c in range(k)], top.alias("top"))
    exps = [F.exp(F.col(f"m{c}") - F.col("top")) for c in range(k)]
    staged = staged.select("example_id", "top", *[F.col(f"m{c}") for c in range(k)],
                           *[e.alias(f"e{c}") for c, e in enumerate(exps)])
    z = sum((F.col(f"e{c}") for c in range(1, k)), F.col("e0"))
    first_top = None
    for c in reversed(range(k)):
        first_top = F.when(F.col(f"m{c}") == F.col("top"), F.lit(c)) if first_top is None else \
            F.when(F.col(f"m{c}") == F.col("top"), F.lit(c)).otherwise(first_top)
    return staged.select("example_id", F.array(*[F.col(f"e{c}") / z for c in range(k)]).alias("probs"),
                         first_top.cast("int").alias("prediction"))


# --- k-means -------------------------------------------------------------------------

@dataclass
class KMeansFit:
    centroids: np.ndarray
    sizes: list[int]
    history: list[tuple[int, float]]


def _assign(features, centroids: np.ndarray):
    """Squared distances to each centroid, the smallest one and its cluster (ties to the lower)."""
    dists = []
    for c in range(centroids.shape[0]):
        d = None
        for j in range(centroids.shape[1]):
            diff = element(features, j) - F.lit(float(centroids[c, j]))
            d = diff * diff if d is None else d + diff * diff
        dists.append(d)
    return dists


def kmeans_stats(rows: DataFrame, width: int, centroids: np.ndarray):
    """Per cluster: rows, summed squared distance and feature sums (ties to the lower cluster)."""
    k = centroids.shape[0]
    dists = [sq.squared_distance("features", centroids[c]) for c in range(k)]
    staged = rows.selectExpr("features", *[f"{d} AS d{c}" for c, d in enumerate(dists)])
    best = "least(" + ", ".join(f"d{c}" for c in range(k)) + ")"
    staged = staged.selectExpr("features", *[f"d{c}" for c in range(k)], f"{best} AS dmin")
    cluster = "CASE " + " ".join(f"WHEN d{c} = dmin THEN {c}" for c in range(k)) + " END"
    staged = staged.selectExpr("features", "dmin", f"{cluster} AS cluster")
    aggs = ["count(*) AS n", "sum(dmin) AS sse"] + [f"sum(features[{j}]) AS s{j}" for j in range(width)]
    per = staged.groupBy("cluster").agg(*[F.expr(a) for a in aggs]).collect()
    return {r["cluster"]: r for r in per}


def initial_centroids(rows: DataFrame, k: int) -> np.ndarray:
    """The k rows with the smallest h('init', example_id), in that order (a distributed top-k)."""
    first = rows.orderBy(key_hash("init", "example_id"), "example_id").limit(k).select("features").collect()
    return np.array([r.features for r in first], dtype=float)


def fit_kmeans(rows: DataFrame, width: int, k: int, rounds: int) -> KMeansFit:
    """Lloyd's algorithm; an empty cluster keeps its centroid."""
    centroids = initial_centroids(rows, k)
    history, sizes = [], [0] * k
    for t in range(1, rounds + 1):
        per = kmeans_stats(rows, width, centroids)
        history.append((t, float(sum(r["sse"] for r in per.values()))))
        sizes = [int(per[c]["n"]) if c in per else 0 for c in range(k)]
        new = centroids.copy()
        for c, r in per.items():
            new[c] = np.array([r[f"s{j}"] for j in range(width)]) / r["n"]
        centroids = new
    return KMeansFit(centroids, sizes, history)


def _kmeans(spark, tables_dir):
    data = dense_set(spark, tables_dir, "label")
    fit = fit_kmeans(data.rows, data.width, 5, 10)
    return data, fit


def train_kmeans_sync(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ten synchronous Lloyd rounds with k = 5 from the rows of smallest h('init', id)."""
    data, fit = _kmeans(spark, tables_dir)
    data.release()
    store = ModelStore(spark, store_dir or run_folder(spark, "kmeans_sync"))
    rows = [(c, [float(v) for v in fit.centroids[c]], fit.sizes[c]) for c in range(len(fit.sizes))]
    table = spark.createDataFrame(rows, "cluster int, centroid array<double>, size long")
    factors = table.select(F.lit("centroid").alias("name"), F.col("cluster").cast("long").alias("row_id"),
                           F.col("centroid").alias("vector"))
    store.publish(store.next_version(), "batch", factors=factors, stats=data.scaler.to_table(spark),
                  history=spark.createDataFrame(fit.history, "round int, sse double"))
    return table


def evaluate_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and within-cluster squared distance of each k-means cluster."""
    data, fit = _kmeans(spark, tables_dir)
    try:
        per = kmeans_stats(data.rows, data.width, fit.centroids)
    finally:
        data.release()
    rows = [(c, int(per[c]["n"]) if c in per else 0, float(per[c]["sse"]) if c in per else 0.0)
            for c in range(fit.centroids.shape[0])]
    return spark.createDataFrame(rows, "cluster int, n long, sse double")


# --- local SGD with model averaging ----------------------------------------------------

def fit_local_sgd(rows: DataFrame, width: int, n_shards: int, local_steps: int, rounds: int, lr: float,
                  l2: float = 0.0, loss: str = "logistic") -> LinearFit:
    """Each shard takes ``local_steps`` full-shard steps from the shared model (after Stich 2019).

    Shards come from h('shard', example_id), so they do not depend on the
    cluster. All shards step together in one pass over the data per local
    step; the new shared model is the row-weighted mean of the shard models.
    """
    sharded = rows.withColumn("shard", shard_column(n_shards)).persist(StorageLevel.MEMORY_AND_DISK)
    theta = np.zeros(width + 1)
    history = []
    reg = np.ones(width + 1)
    reg[0] = 0.0
    for t in range(rounds + 1):
        models = {k: theta.copy() for k in range(n_shards)}
        sizes = {}
        for step in range(local_steps if t < rounds else 1):
            m = sq.by_group("shard", [sq.dot("features", models[k][1:], models[k][0]) for k in range(n_shards)])
            staged = sharded.selectExpr("shard", "features", "y", f"{m} AS m").selectExpr(
                "shard", "features", f"{sq.loss_derivative(loss, 'm', 'y')} AS r",
                f"{sq.loss_value(loss, 'm', 'y')} AS lv")
            aggs = ["count(*) AS n", "sum(lv) AS lv", "sum(r) AS g_b"] + [
                f"sum(r * features[{j}]) AS g{j}" for j in range(width)]
            per = staged.groupBy("shard").agg(*[F.expr(a) for a in aggs]).collect()
            if step == 0:
                total = sum(r["n"] for r in per)
                if total == 0:
                    raise ValueError("empty training table")
                history.append((t, sum(r["lv"] for r in per) / total + _penalty(theta, l2)))
                sizes = {r["shard"]: r["n"] for r in per}
                if t == rounds:
                    break
            for r in per:
                k = r["shard"]
                g = np.array([r["g_b"]] + [r[f"g{j}"] for j in range(width)]) / r["n"] + l2 * reg * models[k]
                models[k] = models[k] - lr * g
        if t == rounds:
            break
        total = sum(sizes.values())
        theta = sum(models[k] * n for k, n in sizes.items()) / total
    sharded.unpersist()
    return LinearFit(theta, np.zeros_like(theta), history)


def train_local_sgd(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Local SGD: 4 shards take 5 local steps per round, then models are averaged by rows."""
    data = dense_set(spark, tables_dir, "label")
    try:
        fit = fit_local_sgd(data.rows, data.width, 4, 5, 20, 4.0)
    finally:
        data.release()
    publish_linear(spark, fit, data.scaler, store_dir, "local_sgd")
    return fit.params_table(spark).select("feature_id", "weight")


# --- consensus ADMM ---------------------------------------------------------------------

def _shard_grams(sharded: DataFrame, width: int, target: str = "y"):
    per = sharded.groupBy("shard").agg(*gram_aggregates("features", width, target)).collect()
    return {r["shard"]: gram_from_row(r, width) for r in per}


def _shard_newton_sums(models: dict, width: int):
    """Per partition and shard: logistic gradient and Hessian sums at that shard's point.

    A Hessian has (width+1)^2 entries, more fields than whole-stage code
    generation handles, so NumPy matrix products on Arrow batches build it.
    """
    def run(batches):
        acc = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            x = b.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            a = np.hstack([np.ones((len(x), 1)), x])
            y = b.column("y").to_numpy(zero_copy_only=False)
            shard = b.column("shard").to_numpy(zero_copy_only=False)
            for k in np.unique(shard):
                sel = shard == k
                ak = a[sel]
                p = 1.0 / (1.0 + np.exp(-(ak @ models[int(k)])))
                part = np.concatenate([ak.T @ (p - y[sel]), ((ak * (p * (1.0 - p))[:, None]).T @ ak).ravel()])
                acc[int(k)] = acc.get(int(k), 0.0) + part
        if acc:
            keys = sorted(acc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int32()), pa.array([acc[k].tolist() for k in keys], pa.list_(pa.float64()))],
                names=["shard", "sums"])
    return run


def _newton_logistic_shards(sharded, width, n_total, models, z, duals, rho, n_shards, tol=1e-7, max_iter=50):
    """Exact per-shard argmin of sum(logistic)/n + rho/2|v - z + d_k|^2 by Newton steps.

    Each step is one pass over the rows; the per-shard gradient and Hessian
    sums return one row per partition and shard. Newton converges
    quadratically, so once every step is below ``tol`` the point reached is
    accurate to about tol^2.
    """
    d = width + 1
    for _ in range(max_iter):
        parts = sharded.select("shard", "features", "y").mapInArrow(
            _shard_newton_sums(models, width), "shard int, sums array<double>").collect()
        per = {}
        for r in parts:
            per[r.shard] = per.get(r.shard, 0.0) + np.array(r.sums)
        biggest = 0.0
        for k in range(n_shards):
            v = models[k]
            grad = rho * (v - z + duals[k])
            hess = rho * np.eye(d)
            if k in per:
                grad = grad + per[k][:d] / n_total
                hess = hess + per[k][d:].reshape(d, d) / n_total
            stepv = np.linalg.solve(hess, grad)
            models[k] = v - stepv
            biggest = max(biggest, float(np.max(np.abs(stepv))))
        if biggest < tol:
            break
    return models


def fit_admm(rows: DataFrame, width: int, loss: str, n_shards: int, rounds: int, rho: float,
             l2: float = 0.0) -> LinearFit:
    """Consensus ADMM over K shards (Boyd et al. 2011); the model is z.

    w_k = argmin sum_k(loss)/n + rho/2*|w - z + d_k|^2 with n all rows;
    z = K*rho*mean(w_k + d_k)/(l2 + K*rho) for weights, the plain mean for the
    intercept; d_k += w_k - z. For squared loss the shard Gram matrices are
    aggregated once and every argmin is exact; for logistic loss each argmin is
    solved by distributed Newton steps.
    """
    sharded = rows.withColumn("shard", shard_column(n_shards)).persist(StorageLevel.MEMORY_AND_DISK)
    d = width + 1
    grams = _shard_grams(sharded, width)
    n_total = sum(v[0] for v in grams.values())
    if n_total == 0:
        raise ValueError("empty training table")
    big_g = sum(v[1] for v in grams.values())
    big_c = sum(v[2] for v in grams.values())
    big_tt = sum(v[3] for v in grams.values())
    z = np.zeros(d)
    duals = {k: np.zeros(d) for k in range(n_shards)}
    models = {k: np.zeros(d) for k in range(n_shards)}
    history = []

    def objective(theta):
        if loss == "squared":
            val = (theta @ big_g @ theta - 2 * theta @ big_c + big_tt) / (2 * n_total)
        else:
            m = sq.dot("features", theta[1:], theta[0])
            row = sharded.selectExpr(f"{sq.loss_value('logistic', m, 'y')} AS lv").agg(F.sum("lv")).first()
            val = row[0] / n_total
        return float(val) + _penalty(theta, l2)

    history.append((0, objective(z)))
    for t in range(1, rounds + 1):
        if loss == "squared":
            for k in range(n_shards):
                _, g, c, _ = grams.get(k, (0.0, np.zeros((d, d)), np.zeros(d), 0.0))
                models[k] = np.linalg.solve(g / n_total + rho * np.eye(d), c / n_total + rho * (z - duals[k]))
        elif loss == "logistic":
            models = _newton_logistic_shards(sharded, width, n_total, models, z, duals, rho, n_shards)
        else:
            raise ValueError(f"ADMM supports squared and logistic loss, not {loss!r}")
        avg = sum(models[k] + duals[k] for k in range(n_shards)) / n_shards
        z = n_shards * rho * avg / (l2 + n_shards * rho)
        z[0] = avg[0]
        for k in range(n_shards):
            duals[k] = duals[k] + models[k] - z
        history.append((t, objective(z)))
    sharded.unpersist()
    return LinearFit(z, np.zeros(d), history)


def train_admm_consensus(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Consensus ADMM ridge regression over 8 shards (rho 0.05, l2 0.01, 20 rounds)."""
    data = dense_set(spark, tables_dir, "target")
    try:
        fit = fit_admm(data.rows, data.width, "squared", 8, 20, 0.05, 0.01)
    finally:
        data.release()
    publish_linear(spark, fit, data.scaler, store_dir, "admm")
    return fit.params_table(spark).select("feature_id", "weight")


# --- converged solvers --------------------------------------------------------------------

def fit_ridge_exact(rows: DataFrame, width: int, l2: float) -> np.ndarray:
    """Closed-form ridge from one aggregation of X'X and X't (intercept unpenalized)."""
    row = rows.agg(*gram_aggregates("features", width, "y")).first()
    n, g, c, _ = gram_from_row(row, width)
    if n == 0:
        raise ValueError("empty training table")
    pen = l2 * np.eye(width + 1)
    pen[0, 0] = 0.0
    # A constant (zero after standardization) feature has an all-zero row; the penalty keeps it solvable.
    return np.linalg.solve(g / n + pen, c / n)


def train_ridge_converged(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Exact ridge solution from one aggregation of X'X and X'y."""
    data = dense_set(spark, tables_dir, "target")
    try:
        theta = fit_ridge_exact(data.rows, data.width, 0.01)
    finally:
        data.release()
    fit = LinearFit(theta, np.zeros_like(theta), [])
    publish_linear(spark, fit, data.scaler, store_dir, "ridge_converged")
    return fit.params_table(spark).select("feature_id", "weight")


def train_logistic_converged(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """L2-regularized logistic regression to convergence with MLlib's L-BFGS."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    data = dense_set(spark, tables_dir, "label")
    try:
        train = data.rows.select(array_to_vector("features").alias("fv"), F.col("y").alias("label"))
        lr = LogisticRegression(featuresCol="fv", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                                standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)
        model = lr.fit(train)
    finally:
        data.release()
    theta = np.array([model.intercept] + list(model.coefficients.toArray()))
    fit = LinearFit(theta, np.zeros_like(theta), [])
    publish_linear(spark, fit, data.scaler, store_dir, "logistic_converged")
    return fit.params_table(spark).select("feature_id", "weight")
