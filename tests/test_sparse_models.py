"""Models of sparse examples with a distributed weight table, compared with NumPy."""

import numpy as np
import pytest

from shardlearn.operators import cleaning
from shardlearn.plans import click_models as C
from shardlearn.plans import model_parallel as MP
from shardlearn.sources.model_store import ModelStore

from . import reference_math as R
from .conftest import duck_for, tables_dir


class Sparse:
    """Valid sparse examples as arrays; column 0 is the intercept."""

    def __init__(self, directory):
        con = duck_for(directory)
        coords = con.sql(cleaning.BUILD_SPARSE_COORDINATES_SQL).df()
        targets = con.sql(cleaning.BUILD_SPARSE_TARGETS_SQL).df().sort_values("example_id")
        self.ids, self.y = targets.example_id.to_numpy(), targets.label.to_numpy()
        self.features, column = np.unique(coords.feature_id, return_inverse=True)
        self.x = np.zeros((len(self.ids), len(self.features) + 1))
        self.x[:, 0] = 1
        self.x[np.searchsorted(self.ids, coords.example_id), column + 1] = coords.value


def _table(df, value="weight"):
    rows = df.toPandas().sort_values("feature_id")
    return rows.feature_id.tolist(), rows[value].to_numpy()


def test_momentum_for_squared_and_hinge_loss(spark, sf001, scratch):
    data = Sparse(sf001)
    got = MP.train_sparse_linear_losses(spark, sf001, scratch)
    for version, loss in enumerate(("squared", "hinge")):
        w = state = np.zeros(data.x.shape[1])
        means = []
        for _ in range(10):
            values, r = R.loss_and_r(loss, data.x @ w, data.y)
            means.append(values.mean())
            state = 0.9 * state + data.x.T @ r / len(data.y)
            w = w - 0.01 * state
        ids, weights = _table(got.where(f"loss = '{loss}'"))
        assert ids == [-1, *data.features]
        np.testing.assert_allclose(weights, w, atol=1e-9)
        np.testing.assert_allclose(_table(got.where(f"loss = '{loss}'"), "state")[1], state, atol=1e-9)
        history = ModelStore(spark, scratch).read_version("history", version).orderBy("round").collect()
        np.testing.assert_allclose([h.objective for h in history][:10], means, atol=1e-9)


@pytest.mark.parametrize("scale,blocks", [("sf0.01", None), ("odd", 3)])
def test_ridge_blocks_reach_the_exact_solution(spark, scratch, scale, blocks):
    data = Sparse(tables_dir(scale))
    penalty = np.diag([0.0] + [0.01] * len(data.features))
    w = np.linalg.solve(data.x.T @ data.x / len(data.y) + penalty, data.x.T @ data.y / len(data.y))
    ids, weights = _table(MP.train_sparse_ridge_blocks(spark, tables_dir(scale), scratch, blocks))
    assert ids == [-1, *data.features]
    np.testing.assert_allclose(weights, w, atol=1e-6)
    assert abs((data.x @ weights).mean() - data.y.mean()) < 1e-6
    history = [h.objective for h in ModelStore(spark, scratch).read_version("history", 0).orderBy("round").collect()]
    best = ((data.x @ w - data.y) ** 2).mean() / 2 + 0.005 * (w[1:] ** 2).sum()
    assert abs(history[-1] - best) < 1e-9 and len(history) < 80


def _quality(margins, y):
    loss = R.loss_and_r("logistic", margins, y)[0].mean()
    rounded = np.round(margins, 9)
    pairs = np.sign(rounded[y == 1][:, None] - rounded[y == 0][None, :])
    return loss, (pairs.mean() + 1) / 2 if pairs.size else None


def _arrivals(directory, data):
    rows = duck_for(directory).sql("SELECT example_id, arrived_at FROM sparse_examples").df().set_index("example_id").arrived_at
    return rows[data.ids].to_numpy().astype("datetime64[us]")


def test_daily_learning_equals_numpy_after_a_stop(spark, sf001, scratch):
    data = Sparse(sf001)
    days = _arrivals(sf001, data).astype("datetime64[D]")
    z = q = w = np.zeros(data.x.shape[1])
    expected = []
    for day in np.unique(days):
        x, y = data.x[days == day], data.y[days == day]
        m = x @ w
        g = x.T @ (1 / (1 + np.exp(-m)) - y)
        z, q = z + g - (np.sqrt(q + g * g) - np.sqrt(q)) / 0.1 * w, q + g * g
        w = np.where(np.abs(z) <= 1, 0, -0.1 * (z - np.sign(z)) / (1 + np.sqrt(q)))
        expected.append((day.item(), len(y), *_quality(m, y), int((np.abs(w) > 1e-6).sum())))
    store = ModelStore(spark, scratch)
    rows = cleaning.sparse_rows(C.read_table(spark, sf001, "sparse_examples"))
    C.learn_days(spark, rows, store, until=expected[4][0])
    assert store.latest_version() == 4
    store.write("ftrl", spark.createDataFrame([(1, 9.0, 9.0, 9.0)], C.FTRL_STATE), 5)  # a day that was not completed
    got = C.train_sparse_ftrl_daily(spark, sf001, scratch).orderBy("day").collect()
    assert [(r.day, r.n, r.n_active) for r in got] == [(e[0], e[1], e[4]) for e in expected]
    np.testing.assert_allclose([r.log_loss for r in got], [e[2] for e in expected], rtol=1e-9)
    np.testing.assert_allclose([r.auc for r in got], [e[3] for e in expected], rtol=1e-9)
    assert abs(got[0].log_loss - np.log(2)) < 1e-12
    final = store.read_version("param_log", store.latest_version()).toPandas().set_index("feature_id").weight
    np.testing.assert_allclose(final[data.features], w[1:][: len(data.features)], atol=1e-9)


def test_retrained_model_is_published_only_if_better(spark, sf001, scratch):
    data = Sparse(sf001)
    old = _arrivals(sf001, data) < np.datetime64("2026-03-14")
    model = C.params.load_latest(C.read_table(spark, sf001, "param_log"), C.read_table(spark, sf001, "model_versions"))
    weights = model.toPandas().set_index("feature_id").weight
    w = weights.reindex([-1, *data.features]).fillna(0.0).to_numpy()
    current = _quality(data.x[~old] @ w, data.y[~old])
    for _ in range(10):
        w = w - 0.1 * data.x[old].T @ (1 / (1 + np.exp(-(data.x[old] @ w))) - data.y[old]) / old.sum()
    candidate = _quality(data.x[~old] @ w, data.y[~old])
    got = {r.model: r for r in C.retrain_promote_sparse_model(spark, sf001, scratch).collect()}
    for name, (loss, auc) in (("current", current), ("candidate", candidate)):
        assert got[name].n == (~old).sum()
        np.testing.assert_allclose([got[name].log_loss, got[name].auc], [loss, auc], rtol=1e-8)
    store = ModelStore(spark, scratch)
    better = candidate[0] < current[0]
    assert got["candidate"].promoted == better and not got["current"].promoted and store.latest_version() == int(better)
    kept = store.latest_params().toPandas().set_index("feature_id").weight
    unseen = sorted(set(weights.index) - set(data.features) - {-1})
    assert unseen and (kept[unseen] == weights[unseen]).all()


@pytest.mark.parametrize("label,promoted", [(1, True), (0, False)])
def test_both_outcomes_of_a_retraining(spark, scratch, label, promoted):
    schema = "example_id long, label double, coords array<struct<feature_id: long, value: double>>"
    train = spark.createDataFrame([(i, 1.0, [(5, 1.0)]) for i in range(9)], schema)
    test = spark.createDataFrame([(i, float(label), [(5, 1.0)]) for i in range(3)] + [(9, float(label), [])], schema)
    store = ModelStore(spark, scratch)
    store.publish(0, params=spark.createDataFrame([(-1, 0.1), (7, 2.0)], "feature_id long, weight double"))
    got = {r.model: r for r in C.retrain_and_promote(store, train, test).collect()}
    assert got["candidate"].promoted == promoted and got["current"].auc is None and got["current"].n == 4
    assert store.latest_version() == int(promoted)
    assert {r.feature_id for r in store.latest_params().collect()} == ({-1, 5, 7} if promoted else {-1, 7})
    without = C.retrain_and_promote(store, train, test.where("label > 2")).collect()
    assert [tuple(r) for r in without] == [("current", 0, None, None, False), ("candidate", 0, None, None, False)]


def test_rounds_do_not_sort_the_examples_again(spark):
    from shardlearn.operators.sparse_examples import SparseExamples
    coords = spark.range(400).selectExpr("id DIV 4 AS example_id", "id % 50 AS feature_id", "1.0D AS value")
    targets = spark.range(100).selectExpr("id AS example_id", "0.0D AS label")
    examples = SparseExamples(coords, targets)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        examples.by_feature.count()
        means = examples.feature_means(targets.selectExpr("example_id", "1.0D AS r"))
        weights = examples.by_feature.join(spark.range(50).withColumnRenamed("id", "feature_id"), "feature_id")
        for rows in (means, weights):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and ":- Sort" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        examples.release()
