"""Click models that live on: trained day by day, or retrained and promoted if they got better."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.losses import logistic_loss
from ..operators import cleaning, params
from ..operators.evaluation import auc_by_group
from ..operators.scoring import INTERCEPT, hot_features, intercept_of, logistic_terms, sparse_margins
from ..operators.sparse_examples import SparseExamples
from ..session import run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_table
from .model_parallel import fit_sparse_linear

#: Step size, and the pull that keeps rarely useful weights at zero.
FTRL_LR, FTRL_L1 = 0.1, 1.0
#: Weights beyond this size count as active.
ACTIVE = 1e-6
#: Examples that arrive from this time on decide whether a retrained model is better.
TEST_FROM = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)


def ranking_quality(margins: DataFrame, group: str) -> DataFrame:
    """Per group: n, log_loss and auc of (label, margin); margins equal in nine places are ties."""
    per = margins.groupBy(group).agg(F.count("*").alias("n"), F.avg(logistic_loss(F.col("margin"), F.col("label"))).alias("log_loss"))
    rounded = margins.select(group, "label", (F.round("margin", 9) + F.lit(0.0)).alias("margin"))
    return per.join(auc_by_group(rounded, group), group, "left").select(group, "n", "log_loss", "auc")


# --- daily online learning ----------------------------------------------------------------------

def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


FTRL_STATE = "feature_id long, weight double, z double, q double"


def ftrl_step(state: DataFrame, gradients: DataFrame, lr: float = FTRL_LR, l1: float = FTRL_L1) -> DataFrame:
    """Follow the regularized leader for one batch (McMahan et al. 2013).

    ``state`` and the result have columns ``FTRL_STATE``; ``gradients`` has feature_id
    and g, summed over the batch. New features start at 0.
    """
    zero = F.lit(0.0)
    joined = state.join(gradients, "feature_id", "full_outer").select(
        "feature_id", *[F.coalesce(c, zero).alias(c) for c in ("weight", "z", "q", "g")])
    g, q = F.col("g"), F.col("q")
    moved = joined.select(
        "feature_id", (F.col("z") + g - (F.sqrt(q + g * g) - F.sqrt(q)) / F.lit(lr) * F.col("weight")).alias("z"), (q + g * g).alias("q"))
    z = F.col("z")
    weight = F.when(F.abs(z) <= l1, zero).otherwise(-F.lit(lr) * (z - F.signum(z) * l1) / (F.lit(1.0) + F.sqrt("q")))
    return moved.select("feature_id", weight.alias("weight"), "z", "q")


def learn_days(spark: SparkSession, rows: DataFrame, store: ModelStore, until: dt.date | None = None) -> None:
    """Score, then learn, each day of ``rows`` (see ``cleaning.sparse_rows``) that comes after the last published one.

    Every day publishes a version with weights, state and the margins from before
    learning. A run that stops, on purpose after ``until`` or not, goes on from there.
    """
    latest = store.latest_version()
    done = None if latest is None else dt.date.fromisoformat(store.settings(latest)["day"])
    by_day = rows.withColumn("day", utc_day("arrived_at"))
    if done is not None:
        by_day = by_day.where(F.col("day") > F.lit(done))
    if until is not None:
        by_day = by_day.where(F.col("day") <= F.lit(until))
    folder = run_folder(spark, "examples_by_day")  # so that a day's work reads that day only
    by_day.write.partitionBy("day").parquet(folder)
    arrived = spark.read.schema(by_day.schema).parquet(folder)
    for day in [r.day for r in arrived.select("day").distinct().orderBy("day").collect()]:
        state = (spark.createDataFrame([], FTRL_STATE) if latest is None
                 else store.read_version("ftrl", latest).select("feature_id", "weight", "z", "q"))
        today = arrived.where(F.col("day") == F.lit(day))
        coords = cleaning.sparse_coordinates(today).persist(StorageLevel.MEMORY_AND_DISK)
        terms = logistic_terms(sparse_margins(coords, cleaning.sparse_targets(today), state.where(F.col("feature_id") != INTERCEPT),
                                              hot_features(coords), intercept_of(state))).persist(StorageLevel.MEMORY_AND_DISK)
        sums = coords.join(terms.select("example_id", "r"), "example_id").groupBy("feature_id").agg(F.sum(F.col("r") * F.col("value")).alias("g"))
        intercept = terms.agg(F.lit(INTERCEPT).cast("long").alias("feature_id"), F.sum("r").alias("g"))
        version = store.next_version()
        store.write("ftrl", ftrl_step(state, sums.unionByName(intercept)), version)
        learned = store.read_version("ftrl", version)
        active = learned.agg(F.lit(day).alias("day"), F.count(F.when(F.abs("weight") > ACTIVE, 1)).alias("n_active"))
        store.publish(version, params=learned.select("feature_id", "weight"), settings={"day": day.isoformat(), "lr": FTRL_LR, "l1": FTRL_L1},
                      active=active, scores=terms.select("example_id", "label", "margin", F.lit(day).alias("day")))
        latest = version
        terms.unpersist()
        coords.unpersist()


def train_sparse_ftrl_daily(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Learn from sparse examples day by day; returns how well each day was predicted before it was learned from."""
    store = ModelStore(spark, store_dir or run_folder(spark, "ftrl_daily"))
    learn_days(spark, cleaning.sparse_rows(read_table(spark, tables_dir, "sparse_examples")), store)
    if store.latest_version() is None:
        return spark.createDataFrame([], "day date, n long, log_loss double, auc double, n_active long")
    done = params.committed_versions(store.model_versions())
    scores, active = (store.read(kind).join(done, "version", "left_semi") for kind in ("scores", "active"))
    return ranking_quality(scores, "day").join(active, "day").select("day", "n", "log_loss", "auc", "n_active")


# --- retraining and promotion ---------------------------------------------------------------------

def retrain_and_promote(store: ModelStore, train: DataFrame, test: DataFrame, rounds: int = 10, lr: float = 0.1) -> DataFrame:
    """Retrain the store's newest model, and publish the result only if it predicts ``test`` better.

    ``train`` and ``test`` are as from ``cleaning.sparse_rows``. Readers of the store
    see the current model until the new version is complete. Returns model, n,
    log_loss, auc and promoted, for the current model and the candidate.
    """
    spark = store.spark
    current = store.latest_params().select("feature_id", "weight")
    examples = SparseExamples(cleaning.sparse_coordinates(train), cleaning.sparse_targets(train))
    try:
        candidate = current
        if examples.n:
            candidate = fit_sparse_linear(examples, "logistic", rounds, lr, initial=current).table(spark).select("feature_id", "weight")
    finally:
        examples.release()
    coords, targets = cleaning.sparse_coordinates(test).persist(StorageLevel.MEMORY_AND_DISK), cleaning.sparse_targets(test)
    try:
        hot = hot_features(coords)
        scored = [sparse_margins(coords, targets, weights.where(F.col("feature_id") != INTERCEPT), hot, intercept_of(weights))
                  .withColumn("model", F.lit(name)) for name, weights in (("current", current), ("candidate", candidate))]
        found = {r.model: r for r in ranking_quality(scored[0].unionByName(scored[1]), "model").collect()}
    finally:
        coords.unpersist()
    promoted = bool(found) and found["candidate"].log_loss < found["current"].log_loss
    if promoted:
        store.publish(store.next_version(), params=candidate, settings={"loss": "logistic", "rounds": rounds, "lr": lr})
    rows = [(name, *((found[name].n, found[name].log_loss, found[name].auc) if found else (0, None, None)),
             promoted and name == "candidate") for name in ("current", "candidate")]
    return spark.createDataFrame(rows, "model string, n long, log_loss double, auc double, promoted boolean")


def retrain_promote_sparse_model(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Retrain the stored click model on earlier examples, and promote it if it predicts the newest ones better.

    The stored model comes from the parameter log, unless ``store_dir`` has one already.
    """
    store = ModelStore(spark, store_dir or run_folder(spark, "promoted_model"))
    if store.latest_version() is None:
        store.publish(0, params=params.load_latest(read_table(spark, tables_dir, "param_log"), read_table(spark, tables_dir, "model_versions")))
    rows = cleaning.sparse_rows(read_table(spark, tables_dir, "sparse_examples"))
    return retrain_and_promote(store, rows.where(F.col("arrived_at") < F.lit(TEST_FROM)), rows.where(F.col("arrived_at") >= F.lit(TEST_FROM)))
