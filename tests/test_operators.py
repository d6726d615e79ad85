"""Small hand-made inputs with odd rows, checked against brute force."""

import math
import os

import numpy as np
import pytest

from shardlearn.operators import cleaning, params, updates
from shardlearn.operators.evaluation import approx_auc, auc
from shardlearn.operators.ranking import global_row_number
from shardlearn.plans.data_parallel import fit_linear
from shardlearn.sources.tables import read_examples


def test_one_logistic_step_by_hand(spark):
    rows = spark.createDataFrame(
        [(0, [1.0, 0.0], 1.0), (1, [0.0, 1.0], 0.0), (2, [1.0, 1.0], 1.0), (3, [0.0, 0.0], 0.0)],
        "example_id long, features array<double>, y double")
    fit = fit_linear(rows, 2, "logistic", 1, 1.0)
    np.testing.assert_allclose(fit.theta, [0.0, 0.25, 0.0], atol=1e-15)
    assert math.isclose(fit.history[0][1], math.log(2), abs_tol=1e-12)
    assert round(fit.history[1][1], 6) == 0.634543


def test_apply_updates_rules(spark):
    p = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 4.0), (3, 3.0, 1.0)], "feature_id long, weight double, state double")
    g = spark.createDataFrame([(1, 0.5), (2, 0.0), (4, -1.0)], "feature_id long, grad double")
    sgd = {r.feature_id: r for r in updates.apply_updates(p, g, "sgd", 0.1).collect()}
    assert sgd[1].weight == 1.0 - 0.05 and sgd[3].weight == 3.0 and sgd[4].weight == 0.1 and sgd[1].state == 0.0
    mom = {r.feature_id: r for r in updates.apply_updates(p, g, "momentum", 0.1).collect()}
    assert mom[2].state == 0.9 * 4.0 and mom[2].weight == 2.0 - 0.1 * 3.6 and mom[3].state == 1.0
    ada = {r.feature_id: r for r in updates.apply_updates(p, g, "adagrad", 0.1).collect()}
    assert ada[4].state == 1.0 and math.isclose(ada[4].weight, 0.1 / (1 + 1e-8))


def test_dedupe_keeps_earliest_copy_and_discount(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(1, 7, 5, 0.4, 2, 0, t0 + dt.timedelta(minutes=1)), (1, 7, 5, 0.4, 2, 0, t0),
            (1, 7, 6, float("nan"), 1, 0, t0), (2, 8, 5, 1.0, None, 0, t0), (3, 8, 5, 1.0, 9, 0, t0)]
    raw = spark.createDataFrame(rows, "update_id long, worker_id int, feature_id long, grad double, staleness long, base_version long, pushed_at timestamp")
    dd = updates.dedupe_redelivered(raw)
    assert dd.count() == 4
    kept = updates.discount_stale(dd, 4).collect()
    assert [(r.update_id, r.grad) for r in kept] == [(1, 0.2)]


def test_dedupe_of_some_columns_keeps_the_same_copies(spark):
    import datetime as dt
    t0, t1 = (dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc) for hour in (0, 1))
    rows = [(1, 7, 5, 0.4, 2, 0, t1), (1, 8, 5, None, None, 1, t0), (1, 8, 5, None, None, 1, t0), (1, 7, 6, 1.0, 3, 0, t0),
            (2, 7, 5, 1.0, 4, 0, None), (2, 9, 5, 2.0, 5, 0, t1), (3, 7, 5, 1.0, 4, 0, None),
            (None, 7, None, 1.0, 9, 0, t1), (None, None, None, 2.0, 6, 0, t0), (4, 7, 5, float("nan"), 1, 0, t0)]
    raw = spark.createDataFrame(rows, "update_id long, worker_id int, feature_id long, grad double, staleness long, base_version long, pushed_at timestamp")
    some = updates.dedupe_redelivered(raw, ["worker_id", "staleness"])
    assert some.columns == ["update_id", "feature_id", "worker_id", "staleness"]
    found = sorted(map(tuple, some.collect()), key=str)
    assert found == sorted(map(tuple, updates.dedupe_redelivered(raw).select(some.columns).collect()), key=str)
    assert found == [(1, 5, 8, None), (1, 6, 7, 3), (2, 5, 9, 5), (3, 5, None, None), (4, 5, 7, 1), (None, None, None, 6)]


def test_pool_throughput_counts_earliest_copies(spark, scratch):
    import datetime as dt
    from shardlearn.plans.monitoring import worker_pool_throughput
    t0, t1 = (dt.datetime(2026, 3, day, 23, 59, tzinfo=dt.timezone.utc) for day in (2, 3))
    rows = [(1, 7, 5, 1.0, 2, 0, t0), (1, 7, 5, float("nan"), 2, 0, t1), (1, 7, 6, None, 2, 0, t0), (2, 7, 5, 1.0, 5, 0, t1),
            (2, 7, 5, 1.0, 4, 0, t0), (3, 8, 5, 1.0, None, 0, t1), (3, 8, 5, 1.0, None, 0, t1), (4, 7, 5, 1.0, 1, 0, None),
            (None, 7, 5, 1.0, 1, 0, t1), (5, None, 5, 1.0, 1, 0, t1), (6, 99, 5, 1.0, 1, 0, t1)]
    raw = spark.createDataFrame(rows, "update_id long, worker_id int, feature_id long, grad double, staleness long, base_version long, pushed_at timestamp")
    raw.write.parquet(f"{scratch}/grad_updates.parquet")
    spark.createDataFrame([(7, "a"), (8, None)], "worker_id int, pool string").write.parquet(f"{scratch}/workers.parquet")
    found = {(r.pool, r.day and r.day.day): (r.n_pushes, r.n_rows, r.n_usable, r.usable_share)
             for r in worker_pool_throughput(spark, scratch).collect()}
    assert found == {("a", 2): (2, 3, 2, 2 / 3), ("a", 3): (0, 1, 1, 1.0), (None, 3): (1, 1, 0, 0.0)}


def test_snapshots_and_diff(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([
        (0, 1, 1.0, None, t), (1, 1, 2.0, 0.5, t), (1, 1, 2.5, 0.5, t + dt.timedelta(seconds=1)),
        (2, 2, 9.0, None, t), (3, 1, 7.0, None, t)],
        "version long, feature_id long, weight double, state double, written_at timestamp")
    versions = spark.createDataFrame([(0, t, t, "batch"), (1, t, t, "batch"), (2, t, None, "batch"), (3, t, t, "batch")],
                                     "version long, created_at timestamp, committed_at timestamp, writer string")
    as_of_2 = {r.feature_id: (r.weight, r.version) for r in params.params_as_of(log, versions, 2).collect()}
    assert as_of_2 == {1: (2.5, 1)}
    diff = {r.feature_id: r.delta for r in params.diff_versions(log, versions, 0, 3).collect()}
    assert diff == {1: 6.0}
    norms = {r.version: (r.n_features, r.n_written) for r in params.weight_norms(log, versions).collect()}
    assert norms == {0: (1, 1), 1: (1, 1), 3: (1, 1)}
    avg = {r.feature_id: r.weight for r in params.average_last_versions(log, versions, 2).collect()}
    assert avg == {1: (2.5 + 7.0) / 2}


def test_sparse_rows_sum_repeats_and_reject(spark):
    rows = [(1, 1, [5, 5, 6], [1.0, 2.0, 0.0], [], None), (2, 0, [], [], [], None),
            (3, 1, [1], None, [], None), (4, 2, [1], [1.0], [], None), (5, 1, [1, 2], [1.0], [], None),
            (6, 0, [3], [float("inf")], [], None)]
    raw = spark.createDataFrame(rows, "example_id long, label int, feature_ids array<long>, feature_values array<double>, tokens array<string>, arrived_at timestamp")
    valid = cleaning.sparse_rows(raw)
    coords = sorted((r.example_id, r.feature_id, r.value) for r in cleaning.sparse_coordinates(valid).collect())
    assert coords == [(1, 5, 3.0)]
    assert sorted(r.example_id for r in cleaning.sparse_targets(valid).collect()) == [1, 2]
    reasons = {r.example_id: r.reason for r in cleaning.quarantine_sparse(raw).collect()}
    assert reasons == {3: "null_values", 4: "bad_label", 5: "length_mismatch", 6: "bad_value"}


def test_hashing_case_and_space_do_not_matter(spark):
    # Made-up tokens for the test.
    raw = spark.createDataFrame([(1, [" Site=A ", "site=a", "", "geo=x"])], "example_id long, tokens array<string>")
    got = {r.feature_id: r.value for r in cleaning.hashed_token_coordinates(raw).collect()}
    assert sorted(got.values()) == [1 / 3, 2 / 3]


def test_auc_ties_and_missing_class(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (2.0, 1.0), (0.0, 0.0)], "margin double, label double")
    assert auc(scored).first().auc == pytest.approx((1 + 0.5 + 1 + 1) / 4)
    assert approx_auc(scored).first().auc_est == pytest.approx(0.875, abs=0.13)
    one_class = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "margin double, label double")
    assert auc(one_class).first().auc is None


def test_global_row_number_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).selectExpr("id", "id % 7 AS g")
    ranked = global_row_number(df, [df.g.desc(), df.id.asc()], "rank").toPandas()
    expected = ranked.sort_values(["g", "id"], ascending=[False, True]).reset_index(drop=True)
    assert expected["rank"].tolist() == list(range(1, 5001))


def test_average_models(spark):
    p = spark.createDataFrame([(0, 1, 1.0), (1, 1, 3.0), (1, 2, 2.0)], "shard int, feature_id long, weight double")
    n = spark.createDataFrame([(0, 1), (1, 3)], "shard int, n long")
    got = {r.feature_id: r.weight for r in params.average_models(p, n).collect()}
    assert got == {1: (1 + 9) / 4, 2: 6 / 4}


def test_read_examples_concatenates_and_rejects(spark, scratch):
    path = os.path.join(scratch, "ex.json")
    # Made-up examples for the test; the last one is deliberately broken.
    with open(path, "w") as f:
        f.write('{"id": 1, "a": 1, "v": [2.0, 3.0], "y": 1}\n{"id": 2, "a": 0.5, "v": [1.0, 0.0], "y": 0}\n')
    df = read_examples(spark, path, "json", "id", ["a", "v"], "y", width=3)
    assert [r.features for r in df.orderBy("example_id").collect()] == [[1.0, 2.0, 3.0], [0.5, 1.0, 0.0]]
    with open(path, "a") as f:
        f.write('{"id": 3, "a": null, "v": [1.0, 1.0], "y": 0}\n')
    with pytest.raises(Exception, match="invalid features in example 3"):
        read_examples(spark, path, "json", "id", ["a", "v"], "y", width=3).collect()


def test_published_clean_and_quarantine_cover_every_id(spark, odd, scratch):
    from shardlearn.plans.preparation import clean_dense_examples

    from .conftest import duck_for
    from .frames import assert_same_rows
    clean = clean_dense_examples(spark, odd, scratch).toPandas()
    bad = spark.read.parquet(os.path.join(scratch, "quarantine")).toPandas()
    con = duck_for(odd)
    assert_same_rows(clean, con.sql(cleaning.CLEAN_DENSE_EXAMPLES_SQL).df(), ["example_id"])
    all_ids = set(con.sql("SELECT DISTINCT example_id FROM dense_examples").df().example_id)
    assert set(clean.example_id) | set(bad.example_id) == all_ids
    assert not set(clean.example_id) & set(bad.example_id)
