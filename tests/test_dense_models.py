"""Dense models that are tuned, published, reloaded and served."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardlearn.operators.cleaning import clean_dense
from shardlearn.operators.features import Standardizer
from shardlearn.plans import newton, serving, trees
from shardlearn.sources.model_store import ModelStore
from shardlearn.sources.tables import read_table

from . import reference_math as R


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return clean_dense(read_table(spark, sf001, "dense_examples")).persist()


def test_arrivals_are_scored_with_earlier_examples(spark, sf001, clean, scratch):
    ids, x, y = R.clean_rows(sf001, "label")
    arrived = dict((r.example_id, r.arrived_at) for r in clean.select("example_id", "arrived_at").collect())
    old = np.array([arrived[i] < dt.datetime(2026, 3, 12) for i in ids])
    xs = R.standardize(x, old)
    theta, _, _ = R.gd(xs[old], y[old], "logistic", 20, 4.0)
    got = serving.score_arrivals_stored_model(spark, sf001, scratch).toPandas().sort_values("example_id")
    assert 0 < len(got) < len(ids) and got.example_id.tolist() == ids[~old].tolist()
    margins = R.with_intercept(xs[~old]) @ theta
    np.testing.assert_allclose(got.margin, margins, atol=1e-8)
    np.testing.assert_allclose(got.score, 1 / (1 + np.exp(-margins)), atol=1e-9)
    assert (got.prediction == (got.margin > 0)).all()


def test_a_reloaded_model_scores_as_the_fitted_one_alone_and_in_company(spark, clean, scratch):
    store = ModelStore(spark, scratch)
    rng = np.random.default_rng(1)
    scaler = Standardizer.fit(clean, 16)
    scaler.stddevs[3] = 0.0
    model = serving.DenseModel(rng.normal(size=17), scaler, {"lr": 4.0, "loss": "logistic"})
    assert model.publish(store) == 0
    store.write_params(spark.createDataFrame([(0, 9.0)], "feature_id long, weight double"), 1)  # never completed
    loaded = serving.DenseModel.load(store)
    assert loaded.settings == model.settings
    fitted = {r.example_id: r.margin for r in model.score(clean).collect()}
    assert {r.example_id: r.margin for r in loaded.score(clean).collect()} == fitted
    for row in clean.limit(3).collect():
        alone = loaded.score(spark.createDataFrame([row], clean.schema)).first()
        assert alone.margin == fitted[row.example_id]
    with pytest.raises(ValueError, match="no complete model"):
        serving.DenseModel.load(ModelStore(spark, f"{scratch}/none"))


def test_a_stored_model_is_not_trained_again(spark, sf001, clean, scratch):
    first = serving.predict_dense_logistic(spark, sf001, scratch).orderBy("example_id").collect()
    again = serving.predict_dense_logistic(spark, sf001, scratch).orderBy("example_id").collect()
    assert first == again and ModelStore(spark, scratch).latest_version() == 0


def test_cross_validation_equals_separate_fits(spark, sf001, scratch, monkeypatch):
    ids, x, y = R.clean_rows(sf001, "label")
    folds = np.array([R.h("fold", i) % 5 for i in ids])
    expected = {}
    for l2 in (0.001, 0.01, 0.1, 1.0):
        total = 0.0
        for fold in range(5):
            xs = R.standardize(x, folds != fold)
            theta = R.logistic_newton(xs[folds != fold], y[folds != fold], l2)
            total += R.loss_and_r("logistic", R.with_intercept(xs[folds == fold]) @ theta, y[folds == fold])[0].sum()
        expected[l2] = total / len(ids)
    passes = []
    run = newton._pass
    monkeypatch.setattr(newton, "_pass", lambda *a, **k: passes.append(1) or run(*a, **k))
    got = {r.l2: r for r in newton.tune_logistic_cross_validation(spark, sf001, scratch).collect()}
    assert sorted(got) == sorted(expected) and len(passes) < 40  # for 21 models
    for l2, loss in expected.items():
        assert got[l2].n == len(ids) and abs(got[l2].log_loss / loss - 1) < 1e-7
    best = min(expected, key=expected.get)
    assert [l2 for l2, r in got.items() if r.best] == [best]
    model = serving.DenseModel.load(ModelStore(spark, scratch))
    np.testing.assert_allclose(model.theta, R.logistic_newton(R.standardize(x), y, best), atol=1e-7)
    assert model.settings["l2"] == best


def test_models_without_rows_and_with_one_class(spark):
    rows = spark.createDataFrame([([1.0, 2.0], 1.0, 0), ([3.0, 2.0], 1.0, 0)], "features array<double>, y double, group int")
    plain = Standardizer([0.0, 0.0], [1.0, 1.0])
    tasks = [newton.LogisticTask(np.arange(2) == g, plain, np.full(3, 0.01)) for g in range(2)]
    newton.fit_logistic_together(rows, tasks)
    assert tasks[1].theta is None and np.isfinite(tasks[0].theta).all() and tasks[0].n == 2


def test_oneshot_averaging(spark, sf001, scratch):
    ids, x, y = R.clean_rows(sf001, "label")
    a = R.with_intercept(R.standardize(x))
    shards = np.array([R.h("shard", i) % 8 for i in ids])
    total = np.zeros(17)
    for shard in np.unique(shards):
        own, labels, theta = a[shards == shard], y[shards == shard], np.zeros(17)
        for _ in range(60):
            p = 1 / (1 + np.exp(-(own @ theta)))
            g = own.T @ (p - labels) / len(own) + 0.01 * theta
            theta = theta - np.linalg.solve((own * (p * (1 - p))[:, None]).T @ own / len(own) + 0.01 * np.eye(17), g)
        total += theta * len(own)
    got = newton.train_oneshot_averaging(spark, sf001, scratch).toPandas().sort_values("feature_id")
    assert got.feature_id.tolist() == list(range(-1, 16))
    np.testing.assert_allclose(got.weight, total / len(ids), atol=1e-6)
    assert ModelStore(spark, scratch).latest_params().count() == 17


def test_boosted_trees(spark, sf001, clean, scratch):
    scored = trees.train_boosted_trees(spark, sf001, scratch).toPandas().set_index("example_id").score
    labels = clean.select("example_id", "label").toPandas().set_index("example_id").label
    test = np.array([R.u("split", i) >= 0.8 for i in labels.index])
    assert sorted(scored.index) == sorted(labels.index[test]) and ((scored > 0) & (scored < 1)).all()
    y, p = labels[scored.index].to_numpy(), scored.to_numpy()
    better = (p[y == 1][:, None] > p[y == 0]).mean() + (p[y == 1][:, None] == p[y == 0]).mean() / 2
    share = labels[~test].mean()
    assert len(y) >= 200 and better >= 0.8
    loss = -np.log(np.where(y == 1, p, 1 - p)).mean()
    assert loss <= 0.8 * -np.log(np.where(y == 1, share, 1 - share)).mean()
    store = ModelStore(spark, scratch)
    history = [r.objective for r in store.read_version("history", 0).orderBy("round").collect()]
    assert len(history) == trees.TREES and history == sorted(history, reverse=True)
    train = trees.score_with_trees(clean.where(~F.col("example_id").isin(scored.index.tolist())), store).toPandas()
    y, p = labels[train.example_id].to_numpy(), train.score.to_numpy()
    assert abs(-np.log(np.where(y == 1, p, 1 - p)).mean() - history[-1]) < 1e-9
