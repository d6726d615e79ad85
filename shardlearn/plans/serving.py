"""Dense linear models as they are published, loaded and served.

A published version holds everything that scoring needs: weights, the statistics
that standardize features, and the training settings. Scoring fits nothing, so an
example gets the same score alone or among others, whenever it arrives.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dense import dot
from ..functions.losses import sigmoid
from ..operators.cleaning import clean_dense
from ..operators.features import Standardizer
from ..session import run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_table
from .data_parallel import dense_set, fit_linear

#: Examples that arrive from this time on are scored by the model of those before.
SCORE_FROM = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)


@dataclass
class DenseModel:
    """theta[0] is the intercept, theta[1:] the weights of the standardized features."""

    theta: np.ndarray
    scaler: Standardizer
    settings: dict = field(default_factory=dict)

    def publish(self, store: ModelStore, history: list[tuple[int, float]] = (), **artifacts: DataFrame) -> int:
        """Store the model as a new version and return its number."""
        spark = store.spark
        params = spark.createDataFrame([(j - 1, float(w)) for j, w in enumerate(self.theta)], "feature_id long, weight double")
        return store.publish(store.next_version(), "batch", params=params, settings=self.settings, stats=self.scaler.to_table(spark),
                             history=spark.createDataFrame(list(history), "round int, objective double"), **artifacts)

    @classmethod
    def load(cls, store: ModelStore, version: int | None = None) -> DenseModel:
        """Read one version, or the newest complete one."""
        version = store.latest_version() if version is None else version
        if version is None:
            raise ValueError(f"no complete model at {store.root}")
        weights = {r.feature_id: r.weight for r in store.read_version("param_log", version).collect()}
        theta = np.array([weights.get(j, 0.0) for j in range(-1, max(weights) + 1)])
        return cls(theta, Standardizer.from_table(store.read_version("stats", version)), store.settings(version))

    def score(self, examples: DataFrame) -> DataFrame:
        """example_id, margin, score (the probability of label 1) and prediction; also for streams."""
        margins = examples.select("example_id", dot(self.scaler.column("features"), self.theta[1:], self.theta[0]).alias("margin"))
        return margins.select("example_id", "margin", sigmoid(F.col("margin")).alias("score"),
                              F.when(F.col("margin") > 0, 1).otherwise(0).cast("int").alias("prediction"))


def train_dense_logistic(examples: DataFrame, store: ModelStore, rounds: int = 20, lr: float = 4.0, l2: float = 0.0) -> int:
    """Fit logistic regression on clean examples and publish it; returns the version."""
    data = dense_set(examples.sparkSession, "", clean=examples)
    try:
        fit = fit_linear(data.rows, data.width, "logistic", rounds, lr, l2)
    finally:
        data.release()
    settings = {"target": "label", "loss": "logistic", "rule": "sgd", "rounds": rounds, "lr": lr, "l2": l2}
    return DenseModel(fit.theta, data.scaler, settings).publish(store, fit.history)


def score_arrivals_stored_model(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish a model of the earlier examples, then score newly arrived ones with what was published."""
    store = ModelStore(spark, store_dir or run_folder(spark, "served_logistic"))
    clean = clean_dense(read_table(spark, tables_dir, "dense_examples"))
    train_dense_logistic(clean.where(F.col("arrived_at") < F.lit(SCORE_FROM)), store)
    return DenseModel.load(store).score(clean.where(F.col("arrived_at") >= F.lit(SCORE_FROM)))


def predict_dense_logistic(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Scores of every clean example under the synchronous logistic model.

    A complete model in ``store_dir`` is used as it is; otherwise one is trained and
    published there first.
    """
    store = ModelStore(spark, store_dir or run_folder(spark, "logistic_predictions"))
    clean = clean_dense(read_table(spark, tables_dir, "dense_examples"))
    if store.latest_version() is None:
        train_dense_logistic(clean, store)
    return DenseModel.load(store).score(clean)
