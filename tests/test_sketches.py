"""Approximate jobs checked against exact answers and their stated error bounds."""

import math

import numpy as np
import pytest

from shardlearn.operators import params, updates
from shardlearn.plans import monitoring as M
from shardlearn.plans import parameters as Q

from .conftest import duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    from .conftest import tables_dir
    d = tables_dir(scale)
    exact = duck_for(d).sql("SELECT feature_id, count(*) AS c FROM grad_updates GROUP BY 1").df()
    n = exact.c.sum()
    got = M.approx_heavy_hitter_features(spark, d).toPandas().set_index("feature_id")["n_rows_est"]
    counts = exact.set_index("feature_id")["c"]
    assert set(counts[counts >= 0.01 * n].index) <= set(got.index)
    assert not set(counts[counts < 0.005 * n].index) & set(got.index)
    for f, est in got.items():
        assert abs(est - counts[f]) <= 0.005 * n


def test_distinct_features_per_worker(spark, sf001):
    exact = duck_for(sf001).sql(
        "SELECT worker_id, count(DISTINCT feature_id) AS c FROM grad_updates GROUP BY 1").df().set_index("worker_id")
    got = M.approx_distinct_features_per_worker(spark, sf001).toPandas().set_index("worker_id")
    assert set(got.index) == set(exact.index)
    rel = (got["n_features_est"] - exact["c"]).abs() / exact["c"]
    assert rel.max() <= 0.05


def _rank_ok(values, reported, p, slack=0.01):
    v = np.sort(np.asarray(values))
    n = len(v)
    target = math.ceil(p * n)
    ranks = np.where(v == reported)[0] + 1
    assert len(ranks), f"{reported} is not a value of the input"
    assert np.min(np.abs(ranks - target)) <= slack * n


def test_staleness_quantiles(spark, sf001):
    con = duck_for(sf001)
    pushes = con.sql(f"""
        WITH dd AS ({updates.DEDUPE_REDELIVERED_UPDATES_SQL})
        SELECT w.pool, max(staleness) AS s FROM dd JOIN workers w USING (worker_id)
        GROUP BY dd.update_id, w.pool HAVING max(staleness) IS NOT NULL""").df()
    got = M.approx_staleness_quantiles_by_pool(spark, sf001).toPandas()
    for row in got.itertuples():
        values = pushes[pushes.pool == row.pool].s.to_numpy()
        assert row.n_pushes == len(values)
        _rank_ok(values, row.p50, 0.5)
        _rank_ok(values, row.p99, 0.99)


def test_weight_quantiles(spark, sf001):
    con = duck_for(sf001)
    snaps = con.sql(params._PER_SNAPSHOT_SQL + " SELECT snapshot, weight FROM snap").df()
    got = Q.approx_weight_quantiles_by_version(spark, sf001).toPandas()
    assert set(got.version) == set(snaps.snapshot)
    for row in got.itertuples():
        values = snaps[snaps.snapshot == row.version].weight.to_numpy()
        for p, q in [(0.01, row.q01), (0.5, row.q50), (0.99, row.q99)]:
            _rank_ok(values, q, p)


def test_approx_auc_close_to_exact(spark, sf001):
    exact = Q.evaluate_sparse_model(spark, sf001).first()
    approx = Q.approx_auc_sparse_model(spark, sf001).first()
    assert (approx.n, approx.n_positive) == (exact.n, exact.n_positive)
    assert abs(approx.auc_est - exact.auc) <= 0.005
