"""Comparing training modes on one objective.

Every stored configuration runs with its own trainer on the same standardized
rows; each records the objective mean(loss) + l2/2*|w|^2 after every round.
A round is a short job that leaves most of a cluster idle, so several
configurations run at the same time.
The comparison table is small (configurations x rounds), so ranking it with
windows over (loss, round) is cheap.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.features import dense_to_coordinates
from ..operators.sparse_examples import SparseExamples
from ..session import run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_table
from . import data_parallel as D
from . import model_parallel as MP

#: Configurations that run at the same time.
AT_ONCE = 6


def _run_config(cfg, labelled: D.DenseSet, regression: D.DenseSet):
    data = regression if cfg.loss == "squared" else labelled
    rows, width = data.rows, data.width
    l2 = cfg.l2 or 0.0
    mode = cfg.mode
    if mode == "sync_gd":
        fit = D.fit_linear(rows, width, cfg.loss, cfg.rounds, cfg.lr, l2, cfg.rule or "sgd")
        return fit.history, fit.params_table(rows.sparkSession)
    if mode == "minibatch_sgd":
        fit = D.fit_linear(rows, width, cfg.loss, cfg.rounds, cfg.lr, l2, cfg.rule or "sgd", cfg.batch_fraction)
        return fit.history, fit.params_table(rows.sparkSession)
    if mode == "local_sgd":
        fit = D.fit_local_sgd(rows, width, cfg.n_shards, cfg.local_steps, cfg.rounds, cfg.lr, l2, cfg.loss)
        return fit.history, fit.params_table(rows.sparkSession)
    if mode == "admm":
        fit = D.fit_admm(rows, width, cfg.loss, cfg.n_shards, cfg.rounds, cfg.rho, l2)
        return fit.history, fit.params_table(rows.sparkSession)
    if mode == "sparse_ps":
        examples = SparseExamples(dense_to_coordinates(rows), rows.select("example_id", F.col("y").alias("label")))
        try:
            fit = MP.fit_sparse_linear(examples, cfg.loss, cfg.rounds, cfg.lr, l2, cfg.rule or "sgd")
        finally:
            examples.release()
        return fit.history, fit.table(rows.sparkSession)
    if mode == "block_coordinate":
        table, history = MP.fit_block_coordinate(rows, width, cfg.n_blocks, cfg.rounds, l2)
        return history, MP.block_weights(table)
    raise ValueError(f"unknown training mode {mode!r}")


def compare_modes(spark: SparkSession, configs: list, labelled: D.DenseSet, regression: D.DenseSet,
                  store: ModelStore | None = None) -> DataFrame:
    def run(cfg):
        history, model = _run_config(cfg, labelled, regression)
        if store is not None:
            store.write(f"model_config_{cfg.config_id}", model, 0)
        return [(cfg.config_id, int(t), cfg.mode, cfg.loss, float(obj)) for t, obj in history]

    with ThreadPoolExecutor(AT_ONCE) as pool:
        records = [r for found in pool.map(inheritable_thread_target(spark)(run), configs) for r in found]
    table = spark.createDataFrame(records, "config_id int, round int, mode string, loss string, objective double")
    by_config = Window.partitionBy("config_id").orderBy("round")
    by_round = Window.partitionBy("loss", "round").orderBy(F.round("objective", 9))
    return table.select(
        "config_id", "round", "mode", "loss", "objective",
        (F.lag("objective").over(by_config) - F.col("objective")).alias("improvement"),
        F.rank().over(by_round).cast("int").alias("rank"),
    )


def compare_training_modes(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run every stored training configuration and rank the modes by objective per round."""
    configs = read_table(spark, tables_dir, "run_configs").collect()
    labelled = D.dense_set(spark, tables_dir, "label")
    regression = D.dense_set(spark, tables_dir, "target")
    store = ModelStore(spark, store_dir or run_folder(spark, "compare_modes"))
    try:
        result = compare_modes(spark, configs, labelled, regression, store)
        result.write.mode("overwrite").parquet(f"{store.root}/comparison")
        store.commit(0, "batch")
    finally:
        labelled.release()
        regression.release()
    return spark.read.parquet(f"{store.root}/comparison")
