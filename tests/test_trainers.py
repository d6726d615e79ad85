"""Trainers compared with independent NumPy versions of the same mathematics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardlearn.plans import data_parallel as D
from shardlearn.plans import model_parallel as MP

from . import reference_math as R


def _weights(df, value="weight"):
    pdf = df.toPandas().sort_values("feature_id")
    return pdf["feature_id"].to_numpy(), pdf[value].to_numpy()


@pytest.fixture(scope="module")
def dense(sf001):
    ids, x, y = R.clean_rows(sf001, "label")
    return ids, R.standardize(x), y


@pytest.fixture(scope="module")
def regression(sf001):
    ids, x, t = R.clean_rows(sf001, "target")
    return ids, R.standardize(x), t


@pytest.mark.parametrize("job,loss,lr,l2,rule,batch", [
    (D.train_logistic_sync, "logistic", 4.0, 0.0, "sgd", None),
    (D.train_linear_svm_sync, "hinge", 1.0, 0.001, "sgd", None),
    (D.train_logistic_minibatch, "logistic", 4.0, 0.0, "sgd", 0.1),
    (D.train_logistic_momentum, "logistic", 1.0, 0.01, "momentum", None),
    (D.train_logistic_adagrad, "logistic", 0.5, 0.01, "adagrad", None),
])
def test_linear_trainers(spark, sf001, dense, scratch, job, loss, lr, l2, rule, batch):
    ids, xs, y = dense
    theta, state, _ = R.gd(xs, y, loss, 20, lr, l2, rule, batch, ids)
    result = job(spark, sf001, scratch)
    fid, w = _weights(result)
    assert list(fid) == list(range(-1, 16))
    np.testing.assert_allclose(w, theta, atol=1e-8)
    if "state" in result.columns:
        np.testing.assert_allclose(_weights(result, "state")[1], state, atol=1e-8)


def test_linear_regression(spark, sf001, regression, scratch):
    ids, xs, t = regression
    theta, _, _ = R.gd(xs, t, "squared", 20, 0.1, 0.01)
    np.testing.assert_allclose(_weights(D.train_linear_regression_sync(spark, sf001, scratch))[1], theta, atol=1e-8)


def test_sync_gradient_round(spark, sf001, dense):
    ids, xs, y = dense
    a = R.with_intercept(xs)
    expected = a.T @ (0.5 - y) / len(y)
    pdf = D.sync_gradient_round(spark, sf001).toPandas().sort_values("feature_id")
    np.testing.assert_allclose(pdf["grad"].to_numpy(), expected, atol=1e-12)
    np.testing.assert_allclose(pdf["objective"].to_numpy(), np.log(2), atol=1e-12)


def test_ridge_converged(spark, sf001, regression, scratch):
    ids, xs, t = regression
    np.testing.assert_allclose(_weights(D.train_ridge_converged(spark, sf001, scratch))[1],
                               R.ridge_exact(xs, t, 0.01), atol=1e-9)


def test_logistic_converged(spark, sf001, dense, scratch):
    ids, xs, y = dense
    got = _weights(D.train_logistic_converged(spark, sf001, scratch))[1]
    np.testing.assert_allclose(got, R.logistic_newton(xs, y, 0.01), atol=1e-4)


def test_softmax(spark, sf001, scratch):
    ids, x, cls = R.clean_rows(sf001, "label_class")
    theta = R.softmax_gd(R.standardize(x), cls, 4, 20, 1.0)
    pdf = D.train_softmax_sync(spark, sf001, scratch).toPandas().sort_values(["class", "feature_id"])
    np.testing.assert_allclose(pdf["weight"].to_numpy(), theta.ravel(), atol=1e-8)
    sums = pdf.groupby("feature_id")["weight"].sum().to_numpy()
    np.testing.assert_allclose(sums, 0.0, atol=1e-9)


def test_kmeans(spark, sf001, dense, scratch):
    ids, xs, _ = dense
    centers, sizes = R.kmeans(xs, ids, 5, 10)
    pdf = D.train_kmeans_sync(spark, sf001, scratch).toPandas().sort_values("cluster")
    np.testing.assert_allclose(np.array(pdf["centroid"].tolist()), centers, atol=1e-8)
    assert pdf["size"].tolist() == sizes.tolist()


def test_local_sgd(spark, sf001, dense, scratch):
    ids, xs, y = dense
    np.testing.assert_allclose(_weights(D.train_local_sgd(spark, sf001, scratch))[1],
                               R.local_sgd(xs, y, ids, 4, 5, 20, 4.0), atol=1e-8)


def test_local_sgd_one_step_is_sync(spark, sf001, dense):
    data = D.dense_set(spark, sf001, "label")
    try:
        local = D.fit_local_sgd(data.rows, data.width, 4, 1, 5, 4.0)
        sync = D.fit_linear(data.rows, data.width, "logistic", 5, 4.0)
    finally:
        data.release()
    np.testing.assert_allclose(local.theta, sync.theta, atol=1e-10)


def test_admm(spark, sf001, regression, scratch):
    ids, xs, t = regression
    np.testing.assert_allclose(_weights(D.train_admm_consensus(spark, sf001, scratch))[1],
                               R.admm_ridge(xs, t, ids, 8, 20, 0.05, 0.01), atol=1e-8)


def test_block_coordinate(spark, sf001, regression, scratch):
    ids, xs, t = regression
    theta, objectives = R.block_coordinate(xs, t, 4, 20, 0.01)
    np.testing.assert_allclose(_weights(MP.train_block_coordinate_ridge(spark, sf001, scratch))[1], theta, atol=1e-8)
    assert all(b <= a + 1e-12 for a, b in zip(objectives, objectives[1:]))


@pytest.mark.parametrize("job,rule,lr", [(MP.train_sparse_logistic_ps, "sgd", 1.0),
                                         (MP.train_sparse_logistic_adagrad, "adagrad", 0.1)])
def test_sparse_trainers(spark, sf001, scratch, job, rule, lr):
    feats, w, sw, b, sb = R.sparse_logistic(sf001, 10, lr, rule)
    pdf = job(spark, sf001, scratch).toPandas().set_index("feature_id").sort_index()
    assert list(pdf.index) == [-1] + list(feats)
    np.testing.assert_allclose(pdf["weight"].to_numpy(), np.concatenate([[b], w]), atol=1e-9)
    if "state" in pdf:
        np.testing.assert_allclose(pdf["state"].to_numpy(), np.concatenate([[sb], sw]), atol=1e-9)


def _mlp_numpy(xs, y, hidden, rounds, lr):
    from shardlearn.plans.networks import Layers
    layers = Layers.initial(xs.shape[1], hidden)
    w1, b1, w2, b2 = layers.w1.copy(), layers.b1.copy(), layers.w2.copy(), layers.b2
    for _ in range(rounds):
        h = np.tanh(xs @ w1.T + b1)
        r = 1 / (1 + np.exp(-(h @ w2 + b2))) - y
        dh = r[:, None] * w2[None, :] * (1 - h * h)
        w1, b1 = w1 - lr * dh.T @ xs / len(y), b1 - lr * dh.mean(0)
        w2, b2 = w2 - lr * h.T @ r / len(y), b2 - lr * r.mean()
    return w1, b1, w2, b2


def test_mlp_matches_numpy(spark, sf001, dense):
    from shardlearn.plans.networks import fit_mlp
    ids, xs, y = dense
    data = D.dense_set(spark, sf001, "label")
    try:
        layers, history = fit_mlp(data.rows, data.width, 8, 4, 1.0)
    finally:
        data.release()
    w1, b1, w2, b2 = _mlp_numpy(xs, y, 8, 4, 1.0)
    np.testing.assert_allclose(layers.w1, w1, atol=1e-10)
    np.testing.assert_allclose(layers.w2, w2, atol=1e-10)
    assert history[-1][1] < history[0][1]


def test_mlp_law_on_held_out_rows(spark, scratch):
    from shardlearn.operators.evaluation import auc
    from shardlearn.plans.networks import train_mlp_dataflow
    from .conftest import tables_dir
    d = tables_dir("sf0.1")
    scores = train_mlp_dataflow(spark, d, scratch)
    pdf = scores.toPandas()
    assert not pdf.example_id.duplicated().any()
    assert ((pdf.score > 0) & (pdf.score < 1)).all()
    labels = D.dense_set(spark, d, "label", holdout=True)
    try:
        joined = scores.join(labels.rows.select("example_id", F.col("y").alias("label")), "example_id")
        if joined.count() >= 500:
            assert auc(joined, "score", "label").first().auc >= 0.85
    finally:
        labels.release()
