"""Streaming jobs over the training tables read as streams of Parquet files."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sqltext as sq
from ..operators import cleaning, params, updates
from ..operators.features import Standardizer
from ..operators.scoring import INTERCEPT, hot_features, sparse_margins, with_logistic_scores
from ..session import run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_parquet_stream, read_table, table_path

LATENESS = "48 hours"


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# --- asynchronous gradient pushes ----------------------------------------------------

def _changes(spark: SparkSession, updates_path: str, root: str, max_staleness: int, lateness: str,
             max_files_per_trigger: int | None, available_now: bool) -> DataFrame:
    """Write the counted copies of all pushes as they change, and return these changes as a stream."""
    stream = read_parquet_stream(spark, updates_path, "grad_updates", max_files_per_trigger)
    path = f"{root}/changes"
    _run(updates.earliest_copies(stream, max_staleness, lateness).writeStream.outputMode("append").format("parquet")
         .option("path", path).option("checkpointLocation", f"{root}/_progress/changes"), available_now)
    reader = spark.readStream.schema(updates.CHANGES)
    if max_files_per_trigger:  # a micro-batch of pushes leaves one file of changes per state partition
        reader = reader.option("maxFilesPerTrigger", int(spark.conf.get("spark.sql.shuffle.partitions")))
    return reader.parquet(path)


def apply_async_updates(spark: SparkSession, updates_path: str, initial: DataFrame, store_dir: str,
                        lr: float = 0.1, max_staleness: int = 4, lateness: str = LATENESS,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep w = initial - lr * sum(discounted gradient) per feature from a stream of pushes.

    Version 0 of the store is the frozen initial model; each micro-batch publishes
    the weights it changed as the next version. Of the copies of a (push, feature)
    update, the one that was pushed first counts, in whatever order they arrive.
    Rows behind the watermark (``lateness``) could be dropped, so the lateness must
    exceed the largest delay of the source. SGD only: it is the rule whose result
    does not depend on arrival order.

    A null weight marks a feature that is no longer in the model, since its only
    update was replaced by an earlier copy that is not usable.
    """
    store = ModelStore(spark, store_dir)
    if store.latest_version() is None:
        store.publish(0, "batch", params=initial.select("feature_id", "weight", "state"))
    frozen = store.read_version("param_log", 0).select("feature_id", F.col("weight").alias("w0"))
    stream = read_parquet_stream(spark, updates_path, "grad_updates", max_files_per_trigger)

    quarantine = _run(updates.quarantine_updates(stream, max_staleness).writeStream.format("parquet")
                      .option("path", f"{store.root}/quarantine")
                      .option("checkpointLocation", f"{store.root}/_progress/quarantine"), available_now)

    changes = _changes(spark, updates_path, store.root, max_staleness, lateness, max_files_per_trigger, available_now)
    totals = changes.where("n_usable <> 0").groupBy("feature_id").agg(
        F.sum(F.col("n_usable") * F.col("grad")).alias("g"), F.sum("n_usable").alias("n"))

    def publish(batch: DataFrame, batch_id: int):
        weight = F.coalesce("w0", F.when(F.col("n") > 0, 0.0)) - F.when(F.col("n") > 0, F.lit(lr) * F.col("g")).otherwise(0.0)
        changed = batch.join(frozen, "feature_id", "left").select("feature_id", weight.alias("weight"))
        store.publish(batch_id + 1, "stream", params=changed)

    main = _run(totals.writeStream.outputMode("update").foreachBatch(publish)
                .option("checkpointLocation", f"{store.root}/_progress/updates"), available_now)
    return store, main, quarantine


def stream_apply_async_updates(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole asynchronous job over the push table; returns the final weight per feature."""
    initial = params.load_latest(read_table(spark, tables_dir, "param_log"),
                                 read_table(spark, tables_dir, "model_versions"))
    store, _, _ = apply_async_updates(spark, table_path(tables_dir, "grad_updates"), initial,
                                      store_dir or run_folder(spark, "async_updates"))
    return store.latest_params().select("feature_id", "weight").where("weight IS NOT NULL")


# --- streaming ingest of dense examples -------------------------------------------------

def ingest_dense_examples(spark: SparkSession, examples_path: str, store_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Merge arriving dense examples into the clean table by example_id.

    State keeps the latest row per example_id (by arrived_at), so a late row
    with an older arrived_at never replaces a newer one. Each micro-batch
    rewrites the clean and quarantine tables as version b from version b - 1:
    rows of the changed ids are replaced, valid ones into the clean table and
    failing ones into quarantine.
    """
    store = ModelStore(spark, store_dir)
    stream = read_parquet_stream(spark, examples_path, "dense_examples", max_files_per_trigger)
    latest = stream.groupBy("example_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cleaning.DENSE_COLUMNS if c != "example_id"]),
                 F.col("arrived_at")).alias("_r"))

    def merge(batch: DataFrame, batch_id: int):
        rows = batch.select("example_id", *[F.col(f"_r.{c}").alias(c) for c in cleaning.DENSE_COLUMNS
                                            if c != "example_id"])
        rows = rows.withColumn("reason", cleaning.dense_rejection_reason()).persist()
        committed = [v for v in params.committed_version_list(store.model_versions()) if v < batch_id]
        clean_new = rows.filter(F.col("reason").isNull()).select(
            "example_id", "features", "label", "label_class", "target",
            F.lower(cleaning.strip_whitespace(F.col("source"))).alias("source"), "arrived_at")
        bad_new = rows.filter(F.col("reason").isNotNull()).select("example_id", "arrived_at", "reason")
        if committed:
            prev = committed[-1]
            ids = rows.select("example_id")
            clean_new = store.read_version("clean", prev).join(ids, "example_id", "left_anti").unionByName(clean_new)
            bad_new = store.read_version("quarantine", prev).join(ids, "example_id", "left_anti").unionByName(bad_new)
        store.publish(batch_id, "stream", clean=clean_new, quarantine=bad_new)
        rows.unpersist()

    query = _run(latest.writeStream.outputMode("update").foreachBatch(merge)
                 .option("checkpointLocation", f"{store.root}/_progress/ingest"), available_now)
    return store, query


def stream_ingest_dense_examples(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge arriving dense examples into the clean table by id; returns that table."""
    store, _ = ingest_dense_examples(spark, table_path(tables_dir, "dense_examples"),
                                     store_dir or run_folder(spark, "ingest_dense"))
    return store.read_version("clean", store.latest_version())


# --- streaming scoring ------------------------------------------------------------------

def score_sparse_stream(spark: SparkSession, examples_path: str, weights: DataFrame, store_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append the score of every valid arriving example under a model frozen at the start."""
    store = ModelStore(spark, store_dir)
    if store.latest_version() is None:
        store.publish(0, "batch", params=weights.select("feature_id", "weight"))
    frozen = store.read_version("param_log", 0).select("feature_id", "weight")
    b_row = frozen.filter(F.col("feature_id") == INTERCEPT).first()
    intercept = 0.0 if b_row is None else float(b_row.weight)
    table = frozen.filter(F.col("feature_id") != INTERCEPT)
    stream = read_parquet_stream(spark, examples_path, "sparse_examples", max_files_per_trigger)

    def score(batch: DataFrame, batch_id: int):
        rows = cleaning.sparse_rows(batch).persist()
        coords = cleaning.sparse_coordinates(rows)
        margins = sparse_margins(coords, cleaning.sparse_targets(rows), table, hot_features(coords), intercept)
        out = with_logistic_scores(margins).select("example_id", "margin", "score", "prediction")
        out.write.mode("overwrite").parquet(f"{store.root}/scores/batch={batch_id}")
        rows.unpersist()

    query = _run(stream.writeStream.foreachBatch(score)
                 .option("checkpointLocation", f"{store.root}/_progress/scores"), available_now)
    return store, query


def stream_score_sparse_examples(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Score arriving sparse examples with the latest committed weights."""
    weights = params.load_latest(read_table(spark, tables_dir, "param_log"),
                                 read_table(spark, tables_dir, "model_versions"))
    store, _ = score_sparse_stream(spark, table_path(tables_dir, "sparse_examples"), weights,
                                   store_dir or run_folder(spark, "stream_scores"))
    return spark.read.parquet(f"{store.root}/scores").select("example_id", "margin", "score", "prediction")


# --- online learning ----------------------------------------------------------------------

def online_logistic(spark: SparkSession, examples_path: str, scaler: Standardizer, store_dir: str,
                    lr: float = 1.0, max_files_per_trigger: int | None = None, available_now: bool = True):
    """One logistic gradient step per micro-batch; each batch publishes a model version.

    Batch b starts from the latest complete version before b, so a replayed
    batch recomputes and overwrites the same version. Invalid rows are skipped.
    """
    store = ModelStore(spark, store_dir)
    width = scaler.width
    if store.latest_version() is None:
        zero = spark.createDataFrame([(j, 0.0, 0.0) for j in range(-1, width)], "feature_id long, weight double, state double")
        store.publish(0, "batch", params=zero, stats=scaler.to_table(spark))
    stream = read_parquet_stream(spark, examples_path, "dense_examples", max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int):
        version = batch_id + 1
        before = [v for v in params.committed_version_list(store.model_versions()) if v < version][-1]
        current = {r.feature_id: r.weight for r in store.read_version("param_log", before).collect()}
        theta = np.array([current.get(j - 1, 0.0) for j in range(width + 1)])
        valid = batch.filter(cleaning.dense_rejection_reason().isNull())
        rows = valid.select(scaler.column("features").alias("features"), F.col("label").alias("y"))
        m = sq.dot("features", theta[1:], theta[0])
        staged = rows.selectExpr("features", "y", f"{m} AS m").selectExpr(
            "features", f"{sq.loss_derivative('logistic', 'm', 'y')} AS r")
        agg = staged.agg(F.count("*").alias("n"), F.sum("r").alias("g_b"),
                         *[F.expr(f"sum(r * features[{j}])").alias(f"g{j}") for j in range(width)]).first()
        if agg.n:
            g = np.array([agg.g_b] + [agg[f"g{j}"] for j in range(width)]) / agg.n
            theta = theta - lr * g
        table = spark.createDataFrame([(j - 1, float(theta[j]), 0.0) for j in range(width + 1)],
                                      "feature_id long, weight double, state double")
        store.publish(version, "stream", params=table,
                      history=spark.createDataFrame([(version, int(agg.n or 0))], "round int, n long"))

    query = _run(stream.writeStream.foreachBatch(step)
                 .option("checkpointLocation", f"{store.root}/_progress/online"), available_now)
    return store, query


def stream_online_logistic(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Online logistic regression over the dense examples stream; returns the newest model."""
    clean = cleaning.clean_dense(read_table(spark, tables_dir, "dense_examples"))
    scaler = Standardizer.fit(clean, cleaning.DENSE_WIDTH)
    store, _ = online_logistic(spark, table_path(tables_dir, "dense_examples"), scaler,
                               store_dir or run_folder(spark, "online_logistic"))
    latest = store.latest_version()
    return store.read_version("param_log", latest).select(
        "feature_id", "weight", F.lit(latest).cast("long").alias("version"))


# --- monitoring the update stream -------------------------------------------------------

def update_rate_stream(spark: SparkSession, updates_path: str, workers: DataFrame, store_dir: str,
                       lateness: str = LATENESS, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> ModelStore:
    """Pushes and gradient rows per minute and worker pool, from the push stream.

    Of the copies of a (push, feature) update, the one that was pushed first
    counts; an earlier copy that arrives later moves the update to its own minute.
    Each micro-batch publishes the table of counts as a new version, with newer
    counts in place of older ones.
    """
    store = ModelStore(spark, store_dir)
    changes = _changes(spark, updates_path, store.root, 0, lateness, max_files_per_trigger, available_now)
    counts = changes.join(workers.select("worker_id", "pool"), "worker_id").groupBy(
        F.window("pushed_at", "1 minute").start.alias("window_start"), "pool").agg(
        F.sum("n_pushes").alias("n_pushes"), F.sum("n_rows").alias("n_rows"))

    def merge(batch: DataFrame, batch_id: int):
        before = store.model_versions().where((F.col("version") < batch_id) & F.col("committed_at").isNotNull()).agg(F.max("version")).first()[0]
        if before is not None:
            keys = ["window_start", "pool"]
            batch = store.read_version("counts", before).join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        store.publish(batch_id, "stream", counts=batch)

    _run(counts.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", f"{store.root}/_progress/counts"), available_now)
    return store


def stream_update_rate_by_minute(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The per-minute update rate computed from the push table read as a stream."""
    store = update_rate_stream(spark, table_path(tables_dir, "grad_updates"), read_table(spark, tables_dir, "workers"),
                               store_dir or run_folder(spark, "update_rate_stream"))
    return store.read_version("counts", store.latest_version()).where("n_rows > 0").select(
        "window_start", "pool", "n_pushes", "n_rows")
