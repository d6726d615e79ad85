"""Small neural networks trained as Spark jobs.

``fit_mlp`` is dataflow plus map-reduce: the layers are replicated to every
partition, each partition backpropagates its rows with NumPy matrix products
on Arrow batches, and the per-partition gradient sums are added up - one pass
per round. ``fit_embedding_net`` adds a parameter
table: feature embeddings live in a distributed, checkpointed DataFrame that
is read by a join and updated by a join, while the dense layers on top are
replicated like the MLP's.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sqltext as sq
from ..operators import cleaning
from ..operators.cleaning import DENSE_WIDTH
from ..operators.evaluation import auc
from ..operators.features import embedding_value, split_column
from ..operators.sparse_examples import ExampleBlocks, SparseExamples
from ..session import cut_lineage, run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_table
from .data_parallel import dense_set


def key_uniform_py(salt: str, key: str) -> float:
    """The driver-side twin of ``functions.hashing.key_uniform`` for initial weights."""
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:15], 16) / 2.0 ** 60


@dataclass
class Layers:
    w1: np.ndarray  # (hidden, inputs)
    b1: np.ndarray
    w2: np.ndarray  # (hidden,)
    b2: float

    @classmethod
    def initial(cls, inputs: int, hidden: int, salt: str = "mlp") -> "Layers":
        w1 = np.array([[(2 * key_uniform_py(salt, f"W1:{k}:{j}") - 1) / math.sqrt(inputs) for j in range(inputs)]
                       for k in range(hidden)])
        w2 = np.array([(2 * key_uniform_py(salt, f"w2:{k}") - 1) / math.sqrt(hidden) for k in range(hidden)])
        return cls(w1, np.zeros(hidden), w2, 0.0)

    @classmethod
    def from_names(cls, inputs: int, hidden: int) -> "Layers":
        """Starting weights (2*u(layer, row:column) - 1)/sqrt(inputs of the layer), and zero biases."""
        w1, w2 = (np.array([[(2 * key_uniform_py(layer, f"{i}:{j}") - 1) / math.sqrt(columns) for j in range(columns)]
                            for i in range(rows)]) for layer, rows, columns in (("hidden", hidden, inputs), ("output", 1, hidden)))
        return cls(w1, np.zeros(hidden), w2[0], 0.0)

    def factors(self, spark: SparkSession) -> DataFrame:
        rows = [("W1", k, [float(v) for v in self.w1[k]]) for k in range(len(self.b1))]
        rows += [("b1", 0, [float(v) for v in self.b1]), ("w2", 0, [float(v) for v in self.w2]),
                 ("b2", 0, [float(self.b2)])]
        return spark.createDataFrame(rows, "name string, row_id long, vector array<double>")

    def margin_sql(self, col: str) -> list[str]:
        """SQL for the hidden activations h0..hH-1."""
        hidden = [f"tanh({sq.dot(col, self.w1[k], self.b1[k])})" for k in range(len(self.b1))]
        return hidden


def _backpropagate(layers: Layers, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """For rows x with labels y: gradient sums of all layers, the gradient at the hidden units per row, and the summed loss."""
    h = np.tanh(x @ layers.w1.T + layers.b1)
    m = h @ layers.w2 + layers.b2
    r = 1.0 / (1.0 + np.exp(-m)) - y
    dh = r[:, None] * layers.w2[None, :] * (1.0 - h * h)
    g = np.concatenate([(dh.T @ x).ravel(), dh.sum(axis=0), h.T @ r, [r.sum()]])
    return g, dh, float(np.sum(np.maximum(m, 0) - y * m + np.log1p(np.exp(-np.abs(m)))))


def _step(layers: Layers, g: np.ndarray, lr: float) -> Layers:
    """The layers after a step against the mean gradient ``g``."""
    hidden, k = len(layers.b1), layers.w1.size
    return Layers(layers.w1 - lr * g[:k].reshape(layers.w1.shape), layers.b1 - lr * g[k:k + hidden],
                  layers.w2 - lr * g[k + hidden:k + 2 * hidden], layers.b2 - lr * g[-1])


def _mlp_partition_sums(layers: Layers, width: int):
    """Per-partition backpropagation in NumPy: one row of summed gradients per partition.

    The gradient has hidden*(width + 2) + 1 entries - more fields than
    whole-stage code generation handles - so matrix products on Arrow batches
    do this step instead of a wide SQL aggregate.
    """
    def run(batches):
        acc, n, lv = None, 0, 0.0
        for b in batches:
            if b.num_rows == 0:
                continue
            x = b.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            y = b.column("y").to_numpy(zero_copy_only=False)
            g, _, loss = _backpropagate(layers, x, y)
            acc = g if acc is None else acc + g
            n += len(y)
            lv += loss
        if acc is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([acc.tolist()], pa.list_(pa.float64())), pa.array([n], pa.int64()),
                 pa.array([lv], pa.float64())], names=["g", "n", "lv"])
    return run


def mlp_round(rows: DataFrame, width: int, layers: Layers):
    """(n, summed loss, summed gradient) over all rows at ``layers``.

    Partial sums come back one row per partition (as in a tree aggregate):
    their number is bounded by the partition count, not by the data.
    """
    parts = rows.select("features", "y").mapInArrow(
        _mlp_partition_sums(layers, width), "g array<double>, n long, lv double").collect()
    n = sum(p.n for p in parts)
    grad = np.sum([np.array(p.g) for p in parts], axis=0) if parts else None
    return n, sum(p.lv for p in parts), grad


def fit_mlp(rows: DataFrame, width: int, hidden: int, rounds: int, lr: float, layers: Layers | None = None):
    """Full-batch gradient descent for one tanh hidden layer and a logistic output, from ``layers`` if given."""
    layers = layers or Layers.initial(width, hidden)
    history = []
    for t in range(rounds + 1):
        n, lv, g = mlp_round(rows, width, layers)
        if not n:
            raise ValueError("empty training table")
        history.append((t, lv / n))
        if t == rounds:
            break
        layers = _step(layers, g / n, lr)
    return layers, history


def mlp_scores(rows: DataFrame, layers: Layers) -> DataFrame:
    hcount = len(layers.b1)
    staged = rows.selectExpr("example_id", "y", *[f"{h} AS h{k}" for k, h in enumerate(layers.margin_sql("features"))])
    m = sq.num(layers.b2) + "".join(f" + h{k} * {sq.num(layers.w2[k])}" for k in range(hcount))
    return staged.selectExpr("example_id", "y AS label", f"({m}) AS margin").withColumn(
        "score", F.expr(sq.sigmoid("margin")))


def train_mlp_dataflow(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                       hidden: int = 8, rounds: int = 60, lr: float = 1.0, layers: Layers | None = None) -> DataFrame:
    """Train on the training split (statistics from it) and score the test split."""
    data = dense_set(spark, tables_dir, "label", holdout=True)
    try:
        layers, history = fit_mlp(data.rows.filter(F.col("split") == "train"), data.width, hidden, rounds, lr, layers)
        scored = mlp_scores(data.rows.filter(F.col("split") == "test"), layers)
        store = ModelStore(spark, store_dir or run_folder(spark, "mlp"))
        store.write("scores", scored, 0)
        store.publish(0, "batch", factors=layers.factors(spark), stats=data.scaler.to_table(spark),
                      history=spark.createDataFrame(history, "round int, objective double"))
    finally:
        data.release()
    return store.read_version("scores", 0).select("example_id", "score")


def train_mlp_dataflow_settings(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The network with starting weights that depend on their places only (50 rounds, lr 1), so that runs can be compared."""
    return train_mlp_dataflow(spark, tables_dir, store_dir, 8, 50, 1.0, Layers.from_names(DENSE_WIDTH, 8))


# --- embedding network over sparse examples --------------------------------------------------

def initial_embeddings(features: DataFrame, dim: int) -> DataFrame:
    """feature_id, e0, e1 ...: (2*u('embedding', f:c) - 1)/2 for each feature f and place c."""
    return features.select("feature_id", *[embedding_value(F.col("feature_id"), c).alias(f"e{c}") for c in range(dim)])


def _pooled(examples: SparseExamples, embeddings: DataFrame, dim: int) -> DataFrame:
    columns = [f"e{c}" for c in range(dim)]
    return examples.example_sums(embeddings, columns).select(
        "example_id", F.col("label").alias("y"), F.array(*columns).alias("features"))


def fit_embedding_net(examples: SparseExamples, dim: int, hidden: int, rounds: int, lr: float, layers: Layers | None = None,
                      features: DataFrame | None = None):
    """Pooled embeddings sum(value * e_f) feed a tanh layer and a logistic output.

    The embeddings are a distributed table, kept in parts. In each round every block of
    examples gets those of its features and gives back their gradients (see
    ``ExampleBlocks``). The table has the features of ``features``, or of the examples; those in no example keep
    their starting values.
    """
    n = examples.n
    if n == 0:
        raise ValueError("empty training table")
    blocks, history = ExampleBlocks(examples), []
    features = (blocks.features if features is None else features).select("feature_id").distinct()
    columns = [f"e{c}" for c in range(dim)]
    emb = cut_lineage(blocks.in_parts(initial_embeddings(features, dim), columns))
    layers = layers or Layers.initial(dim, hidden, "embedding_net")
    for t in range(rounds + 1):
        def backward(x, y, layers=layers):
            g, dh, loss = _backpropagate(layers, x, y)
            return dh @ layers.w1, np.append(g, loss)

        after = blocks.backpropagated(emb, columns, backward)
        if t < rounds:
            after = cut_lineage(blocks.stepped(emb, columns, after, lr / n))
        # One row of layer gradients and loss per block.
        total = np.sum([r.total for r in after.where("total IS NOT NULL").select("total").collect()], axis=0) / n
        history.append((t, float(total[-1])))
        if t < rounds:
            emb, layers = after, _step(layers, total[:-1], lr)
    emb = examples.table(emb.select(F.inline(F.arrays_zip("feature_id", *columns))))
    blocks.release()
    return emb, layers, history


def train_embedding_net(spark: SparkSession, tables_dir: str, store_dir: str | None = None, dim: int = 4, hidden: int = 4,
                        rounds: int = 20, lr: float = 2.0, layers: Layers | None = None) -> DataFrame:
    """Train on the training split of valid sparse examples; score the test split."""
    rows = cleaning.sparse_rows(read_table(spark, tables_dir, "sparse_examples")).withColumn("split", split_column())
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    parts = {name: rows.where(F.col("split") == name) for name in ("train", "test")}
    parts = {name: SparseExamples(cleaning.sparse_coordinates(part), cleaning.sparse_targets(part)) for name, part in parts.items()}
    store = ModelStore(spark, store_dir or run_folder(spark, "embedding_net"))
    try:
        emb, layers, history = fit_embedding_net(parts["train"], dim, hidden, rounds, lr, layers, cleaning.sparse_coordinates(rows))
        store.write("scores", mlp_scores(_pooled(parts["test"], emb, dim), layers), 0)
        test_auc = auc(store.read_version("scores", 0)).first().auc
        vectors = emb.select(F.lit("embedding").alias("name"), F.col("feature_id").alias("row_id"),
                             F.array(*[f"e{c}" for c in range(dim)]).alias("vector"))
        store.publish(0, "batch", factors=layers.factors(spark).unionByName(vectors),
                      history=spark.createDataFrame([(t, o, test_auc) for t, o in history],
                                                    "round int, objective double, test_auc double"))
    finally:
        for part in parts.values():
            part.release()
        rows.unpersist()
    return store.read_version("scores", 0).select("example_id", "score")


def train_embedding_net_scores(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The embedding network with starting weights that depend on their places only (8 units, 20 rounds, lr 0.5)."""
    return train_embedding_net(spark, tables_dir, store_dir, 4, 8, 20, 0.5, Layers.from_names(4, 8))
