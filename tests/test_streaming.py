"""Streams equal their batch jobs, whatever the file order, batch size or restarts."""

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from shardlearn.operators import cleaning, params
from shardlearn.operators.features import Standardizer
from shardlearn.plans import parameters as Q
from shardlearn.sources.tables import read_table
from shardlearn.streaming import jobs as S

from .frames import assert_same_rows


def _split_files(src: str, folder: str, n: int, reverse: bool = False):
    """Write the table as n Parquet files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    size = -(-table.num_rows // n)
    parts = [table.slice(i * size, size) for i in range(n)]
    if reverse:
        parts = parts[::-1]
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def test_async_updates_equal_batch_upsert_after_restart(spark, sf001, scratch):
    src = os.path.join(sf001, "grad_updates.parquet")
    inbox = os.path.join(scratch, "inbox")
    paths = _split_files(src, os.path.join(scratch, "all"), 4)
    os.makedirs(inbox)
    initial = params.load_latest(read_table(spark, sf001, "param_log"), read_table(spark, sf001, "model_versions"))
    store_dir = os.path.join(scratch, "store")
    for p in paths[:2]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    S.apply_async_updates(spark, inbox, initial, store_dir, max_files_per_trigger=1)
    for p in paths[2:]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    store, _, _ = S.apply_async_updates(spark, inbox, initial, store_dir, max_files_per_trigger=1)
    got = store.latest_params().select("feature_id", "weight").toPandas()
    expected = Q.upserted_params(spark, sf001, "sgd").select("feature_id", "weight").toPandas()
    assert_same_rows(got, expected, ["feature_id"], rtol=1e-9, atol=1e-12)
    # One version per micro-batch; Spark may add batches that only advance the watermark.
    assert store.latest_version() >= 4
    bad = spark.read.parquet(os.path.join(store_dir, "quarantine"))
    assert bad.filter("reason IS NULL").count() == 0 and bad.count() > 0


def test_ingest_out_of_order_equals_clean_table(spark, sf001, scratch):
    src = os.path.join(sf001, "dense_examples.parquet")
    folder = os.path.join(scratch, "dense")
    _split_files(src, folder, 3, reverse=True)
    store, _ = S.ingest_dense_examples(spark, folder, os.path.join(scratch, "store"), max_files_per_trigger=1)
    got = store.read_version("clean", store.latest_version()).toPandas()
    expected = cleaning.clean_dense(read_table(spark, sf001, "dense_examples")).toPandas()
    assert_same_rows(got, expected, ["example_id"])
    bad = store.read_version("quarantine", store.latest_version()).toPandas()
    assert set(bad.example_id).isdisjoint(set(got.example_id))


def test_stream_scores_once_after_restart(spark, sf001, scratch):
    src = os.path.join(sf001, "sparse_examples.parquet")
    paths = _split_files(src, os.path.join(scratch, "all"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    weights = Q.load_latest_model(spark, sf001)
    store_dir = os.path.join(scratch, "store")
    os.link(paths[0], os.path.join(inbox, "a.parquet"))
    S.score_sparse_stream(spark, inbox, weights, store_dir)
    for i, p in enumerate(paths[1:]):
        os.link(p, os.path.join(inbox, f"b{i}.parquet"))
    S.score_sparse_stream(spark, inbox, weights, store_dir)
    got = spark.read.parquet(os.path.join(store_dir, "scores")).select(
        "example_id", "margin", "score", "prediction").toPandas()
    expected = Q.score_sparse_examples(spark, sf001).toPandas()
    assert_same_rows(got, expected, ["example_id"], rtol=1e-9, atol=1e-12)


def test_online_logistic_one_version_per_batch(spark, sf001, scratch):
    folder = os.path.join(scratch, "dense")
    _split_files(os.path.join(sf001, "dense_examples.parquet"), folder, 3)
    clean = cleaning.clean_dense(read_table(spark, sf001, "dense_examples"))
    scaler = Standardizer.fit(clean, 16)
    store, _ = S.online_logistic(spark, folder, scaler, os.path.join(scratch, "store"), max_files_per_trigger=1)
    assert store.latest_version() == 3
    first = store.read_version("param_log", 1).toPandas().set_index("feature_id")["weight"].sort_index()
    last = store.read_version("param_log", 3).toPandas().set_index("feature_id")["weight"].sort_index()
    assert (first != 0).any() and (first != last).any()


@pytest.mark.parametrize("reverse", [False, True])
def test_earliest_copies_count_in_any_order(spark, odd, scratch, reverse):
    from shardlearn.plans import monitoring as M
    folder = os.path.join(scratch, "pushes")
    _split_files(os.path.join(odd, "grad_updates.parquet"), folder, 3, reverse)
    initial = params.load_latest(read_table(spark, odd, "param_log"), read_table(spark, odd, "model_versions"))
    store, _, _ = S.apply_async_updates(spark, folder, initial, os.path.join(scratch, "weights"), lateness="30 days",
                                        max_files_per_trigger=1)
    got = store.latest_params().select("feature_id", "weight").where("weight IS NOT NULL").toPandas()
    expected = Q.upserted_params(spark, odd, "sgd").select("feature_id", "weight").toPandas()
    assert_same_rows(got, expected, ["feature_id"], rtol=1e-9, atol=1e-9)
    store = S.update_rate_stream(spark, folder, read_table(spark, odd, "workers"), os.path.join(scratch, "rates"),
                                 "30 days", max_files_per_trigger=1)
    got = store.read_version("counts", store.latest_version()).where("n_rows > 0").toPandas()
    assert_same_rows(got, M.update_rate_by_minute(spark, odd).toPandas(), ["window_start", "pool"])


def test_an_update_that_is_replaced_by_an_unusable_copy_leaves_the_model(spark, scratch):
    from shardlearn.sources.schemas import GRAD_UPDATES
    day = [dt.datetime(2026, 3, d) for d in range(1, 5)]
    # Made-up pushes: feature 5 comes first with a usable gradient, then with an earlier copy that has none.
    arrivals = [[(1, 7, 5, 2.0, 0, 0, day[2]), (2, 7, 6, 1.0, 2, 0, day[2])], [(1, 7, 5, None, 0, 0, day[1]), (2, 7, 6, 9.0, 0, 0, day[3])]]
    initial = spark.createDataFrame([(1, 0.5, None)], "feature_id long, weight double, state double")
    for rows in arrivals:
        spark.createDataFrame(rows, GRAD_UPDATES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        store, _, _ = S.apply_async_updates(spark, f"{scratch}/in", initial, f"{scratch}/out")
    assert {r.feature_id: r.weight for r in store.latest_params().collect()} == {1: 0.5, 5: None, 6: -0.05}


def test_pushes_are_followed_in_groups(spark, scratch):
    from shardlearn.operators import updates
    from shardlearn.sources.tables import read_parquet_stream
    spark.range(20_000).selectExpr(
        "id DIV 2 AS update_id", "1 AS worker_id", "id % 2 AS feature_id", "1.0D AS grad", "0L AS staleness", "0L AS base_version",
        "timestamp_seconds(1772000000 + id) AS pushed_at").coalesce(1).write.parquet(f"{scratch}/in")
    query = updates.earliest_copies(read_parquet_stream(spark, f"{scratch}/in", "grad_updates"), 4, "48 hours").writeStream.format(
        "parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    states = [operator["numRowsTotal"] for progress in query.recentProgress for operator in progress["stateOperators"]]
    assert 0 < max(states) <= 1024  # a call and a state for each of 10,000 pushes would take minutes over a large table
    totals = spark.read.parquet(f"{scratch}/out").selectExpr("sum(n_rows)", "sum(n_usable)", "sum(n_pushes)").first()
    assert totals[:2] == (20_000, 20_000) and totals[2] >= 10_000


def test_update_rate_stream_equals_batch(spark, sf001, scratch):
    from shardlearn.plans import monitoring as M
    got = S.stream_update_rate_by_minute(spark, sf001, scratch).toPandas()
    assert_same_rows(got, M.update_rate_by_minute(spark, sf001).toPandas(), ["window_start", "pool"])
