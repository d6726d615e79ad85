"""The embedding network and the training chain."""

import numpy as np

from shardlearn.operators import cleaning
from shardlearn.operators.sparse_examples import ExampleBlocks, SparseExamples
from shardlearn.plans import networks as N
from shardlearn.plans.chain import training_chain
from shardlearn.sources.tables import read_table

from . import reference_math as R
from .test_sparse_models import Sparse


def _layers(inputs, hidden):
    w = [[(2 * R.u("hidden", f"{i}:{j}") - 1) / inputs ** 0.5 for j in range(inputs)] for i in range(hidden)]
    return np.array(w), np.zeros(hidden), np.array([(2 * R.u("output", f"0:{i}") - 1) / hidden ** 0.5 for i in range(hidden)]), 0.0


def _backpropagated(x, y, w, c, v, a, lr):
    """The layers after one step, and the gradient of the mean loss with respect to each row of x."""
    h = np.tanh(x @ w.T + c)
    r = (1 / (1 + np.exp(-(h @ v + a))) - y) / len(y)
    dh = r[:, None] * v * (1 - h * h)
    return (w - lr * dh.T @ x, c - lr * dh.sum(axis=0), v - lr * h.T @ r, a - lr * r.sum()), dh @ w


def _scores(x, w, c, v, a):
    return 1 / (1 + np.exp(-(np.tanh(x @ w.T + c) @ v + a)))


def test_network_with_fixed_start(spark, sf001, scratch):
    ids, x, y = R.clean_rows(sf001, "label")
    train = np.array([R.u("split", i) < 0.8 for i in ids])
    xs, layers = R.standardize(x, train), _layers(16, 8)
    for _ in range(50):
        layers, _ = _backpropagated(xs[train], y[train], *layers, 1.0)
    got = N.train_mlp_dataflow_settings(spark, sf001, scratch).toPandas().sort_values("example_id")
    assert got.example_id.tolist() == ids[~train].tolist()
    np.testing.assert_allclose(got.score, _scores(xs[~train], *layers), atol=1e-8)


def test_embedding_network_with_fixed_start(spark, sf001, scratch):
    data = Sparse(sf001)
    train = np.array([R.u("split", i) < 0.8 for i in data.ids])
    x = data.x[:, 1:]
    e = np.array([[(2 * R.u("embedding", f"{f}:{c}") - 1) / 2 for c in range(4)] for f in data.features])
    layers = _layers(4, 8)
    for _ in range(20):
        layers, back = _backpropagated(x[train] @ e, data.y[train], *layers, 0.5)
        e = e - 0.5 * x[train].T @ back
    got = N.train_embedding_net_scores(spark, sf001, scratch).toPandas().sort_values("example_id")
    assert got.example_id.tolist() == data.ids[~train].tolist()
    np.testing.assert_allclose(got.score, _scores(x[~train] @ e, *layers), atol=1e-8)


def test_embedding_net_learns(spark, sf0001, scratch):
    rows = cleaning.sparse_rows(read_table(spark, sf0001, "sparse_examples"))
    coords = cleaning.sparse_coordinates(rows)
    emb, layers, history = N.fit_embedding_net(SparseExamples(coords, cleaning.sparse_targets(rows)), 4, 4, 5, 2.0)
    assert history[-1][1] < history[0][1]
    assert emb.count() == coords.select("feature_id").distinct().count()


def test_training_chain_scores_every_clean_example(spark, sf0001):
    out = training_chain(spark, sf0001).toPandas()
    clean = cleaning.clean_dense(read_table(spark, sf0001, "dense_examples")).count()
    assert len(out) == clean and not out.example_id.duplicated().any()
    assert ((out.score > 0) & (out.score < 1)).all()
    assert set(out.split) <= {"train", "test"}


def test_blocks_of_examples_hold_each_feature_once(spark):
    """Examples 3 and null have no features, example 2 comes with two labels."""
    coords = spark.createDataFrame([(i, f, float(i + f)) for i in (1, 2) for f in (5, 6, 6)], "example_id long, feature_id long, value double")
    targets = spark.createDataFrame([(1, 0), (2, 1), (2, 0), (3, 1), (None, 1)], "example_id long, label int")
    blocks = ExampleBlocks(SparseExamples(coords, targets))
    assert sorted(r.feature_id for r in blocks.features.collect()) == [5, 6]
    table = spark.createDataFrame([(5, 1.0), (6, 10.0), (7, 100.0)], "feature_id long, e double")
    rows = blocks.backpropagated(table, ["e"], lambda x, y: (x + y[:, None], np.array([x.sum(), y.sum()]))).collect()
    # Sums per example: 1 * 6 + 10 * 14 = 146 and 1 * 7 + 10 * 16 = 167.
    assert {r.feature_id: r.e for r in rows if r.total is None} == {5: 6 * 146 + 7 * 335, 6: 14 * 146 + 16 * 335}
    assert [r.total for r in rows if r.total] == [[146 + 2 * 167, 3]]


def test_blocks_and_parts_exchange_one_row_for_many_features(spark):
    """Example 1 has the features 0 to 99; the table lacks feature 0, and no example has feature 100."""
    coords = spark.range(100).selectExpr("1L AS example_id", "id AS feature_id", "2D AS value")
    blocks = ExampleBlocks(SparseExamples(coords, spark.createDataFrame([(1, 1), (2, 0)], "example_id long, label int")))
    table = blocks.in_parts(spark.range(1, 101).selectExpr("id AS feature_id", "CAST(id AS double) AS e"), ["e"])
    sums = blocks.backpropagated(table, ["e"], lambda x, y: (x + y[:, None], np.array([x.sum(), y.sum()])))
    assert sums.count() == 2  # the sums of all features, and the total
    after = blocks.stepped(table, ["e"], sums, 0.5).collect()
    assert [r.feature_id for r in after] == [list(range(1, 101))]
    assert [r.total for r in after] == [[9900, 1]]
    # Example 1 sums up to 2 * 4950; its gradient is 1 more.
    assert after[0].e == [i - 9901.0 for i in range(1, 100)] + [100]
