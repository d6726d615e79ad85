"""Gradient-boosted decision trees for signals that linear models miss.

MLlib grows each tree level by level over the distributed examples; only split
statistics and the trees themselves reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_dense
from ..operators.features import split_column
from ..session import checkpoint_root, run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_table

TREES, DEPTH, STEP_SIZE = 40, 3, 0.15
#: Examples that each leaf has at least.
LEAF_ROWS = 10


def _vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("vector", array_to_vector("features"))


def fit_boosted_trees(examples: DataFrame, store: ModelStore, trees: int = TREES, depth: int = DEPTH,
                      step_size: float = STEP_SIZE) -> int:
    """Fit trees for ``label`` on ``features`` and publish them with the training log loss after each tree."""
    checkpoint_root(examples.sparkSession)
    rows = _vectors(examples).select("vector", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=step_size,
                              minInstancesPerNode=LEAF_ROWS, seed=0).fit(rows)
        # MLlib's boosting loss is twice the log loss.
        losses = [loss / 2 for loss in model.evaluateEachIteration(rows)]
    finally:
        rows.unpersist()
    version = store.next_version()
    model.write().overwrite().save(f"{store.root}/trees/version={version}")
    history = examples.sparkSession.createDataFrame(list(enumerate(losses, 1)), "round int, objective double")
    return store.publish(version, "batch", history=history,
                         settings={"target": "label", "trees": trees, "depth": depth, "step_size": step_size})


def score_with_trees(examples: DataFrame, store: ModelStore, version: int | None = None) -> DataFrame:
    """example_id and the probability of label 1, from the stored trees (the newest complete version by default)."""
    model = GBTClassificationModel.load(f"{store.root}/trees/version={store.latest_version() if version is None else version}")
    return model.transform(_vectors(examples)).select("example_id", vector_to_array("probability")[1].alias("score"))


def train_boosted_trees(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fit boosted trees on the training split and score the held-out examples with the stored model."""
    store = ModelStore(spark, store_dir or run_folder(spark, "boosted_trees"))
    clean = clean_dense(read_table(spark, tables_dir, "dense_examples")).withColumn("split", split_column())
    fit_boosted_trees(clean.where(F.col("split") == "train"), store)
    return score_with_trees(clean.where(F.col("split") == "test"), store)
