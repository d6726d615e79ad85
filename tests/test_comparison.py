"""Comparison of training modes on small configuration sets built by the test."""

import threading
from collections import namedtuple

import numpy as np

from shardlearn.plans import comparison as C
from shardlearn.plans import data_parallel as D

from . import reference_math as R

Config = namedtuple("Config", "config_id mode loss rounds lr l2 n_shards local_steps rho n_blocks rule batch_fraction")


def test_modes_ranked_per_round(spark, sf001):
    configs = [
        Config(1, "sync_gd", "logistic", 3, 4.0, 0.0, None, None, None, None, "sgd", 1.0),
        Config(2, "sparse_ps", "logistic", 3, 4.0, 0.0, None, None, None, None, "sgd", 1.0),
        Config(3, "local_sgd", "logistic", 3, 4.0, 0.0, 4, 2, None, None, "sgd", 1.0),
        Config(4, "admm", "squared", 3, None, 0.01, 8, None, 0.05, None, None, None),
        Config(5, "block_coordinate", "squared", 3, None, 0.01, None, None, None, 4, None, None),
    ]
    labelled = D.dense_set(spark, sf001, "label")
    regression = D.dense_set(spark, sf001, "target")
    try:
        out = C.compare_modes(spark, configs, labelled, regression).toPandas()
    finally:
        labelled.release()
        regression.release()
    assert len(out) == 5 * 4
    ids, x, y = R.clean_rows(sf001, "label")
    _, _, objectives = R.gd(R.standardize(x), y, "logistic", 3, 4.0)
    sync = out[out.config_id == 1].sort_values("round")
    np.testing.assert_allclose(sync.objective, objectives, atol=1e-10)
    ps = out[out.config_id == 2].sort_values("round")
    np.testing.assert_allclose(ps.objective, objectives, atol=1e-10)
    assert np.isnan(sync.improvement.iloc[0])
    np.testing.assert_allclose(sync.improvement.iloc[1:], -np.diff(objectives), atol=1e-10)
    for (loss, rnd), g in out.groupby(["loss", "round"]):
        rounded = g.objective.round(9)
        for row in g.itertuples():
            assert row.rank == 1 + (rounded < round(row.objective, 9)).sum()


def test_configurations_run_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=20)  # breaks if one waits for the other to end

    def run(cfg, labelled, regression):
        both.wait()
        return [(0, 1.0 / cfg.config_id)], None

    monkeypatch.setattr(C, "_run_config", run)
    configs = [Config(i, "sync_gd", "logistic", 0, 1.0, 0.0, None, None, None, None, "sgd", 1.0) for i in (2, 1)]
    assert {r.config_id: r.rank for r in C.compare_modes(spark, configs, None, None).collect()} == {1: 2, 2: 1}


def test_logistic_admm_exact_argmin(spark, sf001):
    ids, x, y = R.clean_rows(sf001, "label")
    expected = R.admm_logistic(R.standardize(x), y, ids, 4, 3, 0.02, 0.01)
    data = D.dense_set(spark, sf001, "label")
    try:
        fit = D.fit_admm(data.rows, data.width, "logistic", 4, 3, 0.02, 0.01)
    finally:
        data.release()
    np.testing.assert_allclose(fit.theta, expected, atol=1e-9)
