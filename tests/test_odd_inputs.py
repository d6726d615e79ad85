"""Legal input that leaves nothing to divide or to count."""

import datetime as dt

from shardlearn.operators.evaluation import approx_auc
from shardlearn.operators.monitoring import staleness_profile
from shardlearn.operators.windows import assign_version


def test_worker_with_unknown_staleness_only(spark):
    pushes = spark.createDataFrame([(1, 7, 1, 0.5, None, dt.datetime(2026, 3, 2))],
                                   "update_id long, worker_id int, feature_id long, grad double, staleness long, pushed_at timestamp")
    row = staleness_profile(pushes, spark.createDataFrame([(7, "a")], "worker_id int, pool string")).first()
    assert (row.n_pushes, row.share_over_bound) == (1, None)


def test_approximate_auc_of_no_rows(spark):
    row = approx_auc(spark.createDataFrame([], "margin double, label int")).first()
    assert (row.n, row.auc_est) == (0, None)


def test_rows_before_the_first_version(spark):
    day = [dt.datetime(2026, 3, d) for d in (1, 2, 3, 4)]
    versions = spark.createDataFrame([(0, day[1]), (1, day[3])], "version long, created_at timestamp")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(day)], "id long, t timestamp")
    assert {(r.id, r.version) for r in assign_version(rows, "t", versions).collect()} == {(0, 0), (1, 0), (2, 0), (3, 1)}
    assert {(r.id, r.version) for r in assign_version(rows, "t", versions, open_start=False).collect()} == {(1, 0), (2, 0), (3, 1)}
