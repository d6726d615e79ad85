"""Chaining preparation, training and scoring as a ``pyspark.ml`` Pipeline.

Each stage is a thin Estimator around this library's trainers; fitting the
pipeline fits the stages in order on the training rows. What a model predicts can
be a feature of the next one. The fitted chain keeps its numbers as parameters, so
it is stored and loaded as a whole, and scores new rows as it did when it was fitted.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sqltext as sq
from ..operators.cleaning import DENSE_WIDTH, clean_dense
from ..operators.features import Standardizer, split_column
from ..session import run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_table
from .data_parallel import fit_linear, fit_softmax


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted stage: the column it reads, the column it writes, and its numbers."""

    input = Param(Params._dummy(), "input", "column that is read", TypeConverters.toString)
    output = Param(Params._dummy(), "output", "column that is written", TypeConverters.toString)
    numbers = Param(Params._dummy(), "numbers", "fitted values, row by row", TypeConverters.toListFloat)
    rows = Param(Params._dummy(), "rows", "number of rows of fitted values", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, input=None, output=None, numbers=None, rows=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fitted(self) -> np.ndarray:
        return np.array(self.getOrDefault("numbers")).reshape(self.getOrDefault("rows"), -1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOrDefault("output"), self.column(self.getOrDefault("input")))


class StandardizeModel(FittedStage):
    """(x - mean) / deviation; the numbers are the means, then the deviations."""

    def column(self, source: str):
        return Standardizer(*self.fitted().tolist()).column(source)


class LinearScoreModel(FittedStage):
    """A linear model's score; the numbers are the intercept and the weights."""

    def column(self, source: str):
        theta = self.fitted()[0]
        return F.expr(sq.dot(source, theta[1:], theta[0]))


class LogisticScoreModel(LinearScoreModel):
    """The probability of label 1."""

    def column(self, source: str):
        theta = self.fitted()[0]
        return F.expr(sq.sigmoid(sq.dot(source, theta[1:], theta[0])))


class ClassProbabilitiesModel(FittedStage):
    """The probability of each class; a row of numbers is a class's intercept and weights."""

    def column(self, source: str):
        margins = F.array(*[F.expr(sq.dot(source, theta[1:], theta[0])) for theta in self.fitted()])
        powers = F.transform(margins, lambda m: F.exp(m - F.array_max(margins)))
        total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
        return F.transform(powers, lambda p: p / total)


def _training_rows(dataset: DataFrame, column: str, label: str) -> tuple[DataFrame, int]:
    rows = dataset.where(F.col(label).isNotNull()).select(
        "example_id", F.col(column).alias("features"), F.col(label).cast("double").alias("y")).persist(StorageLevel.MEMORY_AND_DISK)
    first = rows.select("features").first()
    if first is None:
        rows.unpersist()
        raise ValueError(f"no training rows with {label}")
    return rows, len(first.features)


class Standardize(Estimator):
    """Per-feature (x - mean)/sd with statistics of the rows it is fitted on."""

    def __init__(self, col: str = "features", width: int = DENSE_WIDTH):
        super().__init__()
        self.col, self.width = col, width

    def _fit(self, dataset: DataFrame) -> StandardizeModel:
        scaler = Standardizer.fit(dataset, self.width, self.col)
        return StandardizeModel(input=self.col, output=self.col, numbers=scaler.means + scaler.stddevs, rows=2)


class LinearScore(Estimator):
    """Synchronous gradient-descent model whose score is written to ``output``."""

    def __init__(self, label: str, loss: str, rounds: int, lr: float, l2: float = 0.0, col: str = "features", output: str = "score"):
        super().__init__()
        self.label, self.loss, self.rounds, self.lr, self.l2, self.col, self.output = label, loss, rounds, lr, l2, col, output

    def _fit(self, dataset: DataFrame) -> LinearScoreModel:
        rows, width = _training_rows(dataset, self.col, self.label)
        try:
            fit = fit_linear(rows, width, self.loss, self.rounds, self.lr, self.l2)
        finally:
            rows.unpersist()
        model = LogisticScoreModel if self.loss == "logistic" else LinearScoreModel
        return model(input=self.col, output=self.output, numbers=fit.theta.tolist(), rows=1)


class ClassProbabilities(Estimator):
    """Synchronous multiclass model, fitted on rows with a class, that gives every row its class probabilities."""

    def __init__(self, label: str, n_classes: int, rounds: int, lr: float, col: str = "features", output: str = "probabilities"):
        super().__init__()
        self.label, self.n_classes, self.rounds, self.lr, self.col, self.output = label, n_classes, rounds, lr, col, output

    def _fit(self, dataset: DataFrame) -> ClassProbabilitiesModel:
        rows, width = _training_rows(dataset, self.col, self.label)
        try:
            fit = fit_softmax(rows, width, self.n_classes, self.rounds, self.lr)
        finally:
            rows.unpersist()
        return ClassProbabilitiesModel(input=self.col, output=self.output, numbers=fit.theta.ravel().tolist(), rows=self.n_classes)


def dense_chain() -> Pipeline:
    """A ridge model of ``target``, whose prediction is a feature of the logistic model of ``label``."""
    return Pipeline(stages=[
        Standardize(),
        LinearScore("target", "squared", 20, 0.1, 0.01, output="target_score"),
        SQLTransformer(statement="SELECT *, concat(features, array(target_score)) AS inputs FROM __THIS__"),
        Standardize("inputs", DENSE_WIDTH + 1),
        LinearScore("label", "logistic", 20, 4.0, col="inputs"),
    ])


def class_chain() -> Pipeline:
    """A model of four classes, whose probabilities are features of the logistic model of ``label``."""
    return Pipeline(stages=[
        Standardize(),
        ClassProbabilities("label_class", 4, 20, 1.0),
        Standardize("probabilities", 4),
        SQLTransformer(statement="SELECT *, concat(features, probabilities) AS inputs FROM __THIS__"),
        LinearScore("label", "logistic", 20, 1.0, col="inputs"),
    ])


def publish_chain(chain: PipelineModel, store: ModelStore) -> int:
    """Store a fitted chain as one version."""
    version = store.next_version()
    chain.write().overwrite().save(f"{store.root}/chain/version={version}")
    return store.publish(version)


def load_chain(store: ModelStore, version: int | None = None) -> PipelineModel:
    """One stored chain, or the newest complete one."""
    version = store.latest_version() if version is None else version
    if version is None:
        raise ValueError(f"no complete chain at {store.root}")
    return PipelineModel.load(f"{store.root}/chain/version={version}")


def _fitted_chain(spark: SparkSession, tables_dir: str, chain: Pipeline, store: ModelStore) -> tuple[PipelineModel, DataFrame]:
    """Fit a chain on the training split, publish it, and load it again, with all clean examples."""
    clean = clean_dense(read_table(spark, tables_dir, "dense_examples")).withColumn("split", split_column())
    train = clean.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_chain(chain.fit(train), store)
    finally:
        train.unpersist()
    return load_chain(store), clean


def training_chain(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fit the chain of two models on the training split, then apply the stored chain to every clean example."""
    store = ModelStore(spark, store_dir or run_folder(spark, "training_chain"))
    model, clean = _fitted_chain(spark, tables_dir, dense_chain(), store)
    return model.transform(clean).select("example_id", "split", "target_score", "score",
                                         F.when(F.col("score") > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def training_chain_scores(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fit the chain with class probabilities on the training split, and score the held-out examples with the stored chain."""
    store = ModelStore(spark, store_dir or run_folder(spark, "class_chain"))
    model, clean = _fitted_chain(spark, tables_dir, class_chain(), store)
    return model.transform(clean.where(F.col("split") == "test")).select(
        "example_id", "score", F.when(F.col("score") > 0.5, 1).otherwise(0).cast("int").alias("prediction"))
