"""Factor tables and recommendations obey their laws on the ratings table."""

import numpy as np
import pytest

from shardlearn.operators.cleaning import clean_ratings
from shardlearn.plans import factorization as FZ
from shardlearn.sources.model_store import ModelStore
from shardlearn.sources.tables import read_table

from . import reference_math as R
from .conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_factors_and_recommendations(spark, scratch, scale, monkeypatch):
    monkeypatch.setattr(FZ, "ITEM_BLOCK", 100)
    directory = tables_dir(scale)
    ratings = clean_ratings(read_table(spark, directory, "ratings")).toPandas()
    factors = FZ.train_factorization_als(spark, directory, scratch).toPandas()
    assert not factors.duplicated(["side", "id"]).any() and factors.vector.map(len).eq(4).all()
    sides = {side: dict(zip(g.id, g.vector.map(np.array))) for side, g in factors.groupby("side")}
    heldout = np.array([R.u("split", f"{u}:{i}") >= 0.8 for u, i in zip(ratings.user_id, ratings.item_id)])
    train, test = ratings[~heldout], ratings[heldout]
    assert set(sides["user"]) == set(train.user_id) and set(sides["item"]) == set(train.item_id)
    test = test[test.user_id.isin(sides["user"]) & test.item_id.isin(sides["item"])]
    errors = [r.rating - sides["user"][r.user_id] @ sides["item"][r.item_id] for r in test.itertuples()]
    rmse, base = np.sqrt(np.mean(np.square(errors))), np.sqrt(((test.rating - train.rating.mean()) ** 2).mean())
    assert rmse <= 0.8 and rmse <= 0.9 * base
    history = ModelStore(spark, scratch).read_version("history", 0).first()
    assert abs(history.heldout_rmse - rmse) < 1e-5 and abs(history.baseline_rmse - base) < 1e-9

    got = FZ.recommend_top_items(spark, directory, scratch).toPandas()
    assert ModelStore(spark, scratch).latest_version() == 0  # nothing was trained again
    rated = ratings.groupby("user_id").item_id.agg(set)
    items = sorted(sides["item"])
    matrix = np.array([sides["item"][i] for i in items])
    by_user = {user: g.sort_values("rank") for user, g in got.groupby("user_id")}
    for user, vector in sides["user"].items():
        best = sorted((-s, i) for s, i in zip(matrix @ vector, items) if i not in rated[user])[:10]
        assert by_user[user]["rank"].tolist() == list(range(1, len(best) + 1))
        np.testing.assert_allclose(by_user[user].score, [-s for s, _ in best], atol=1e-12)
        assert not set(by_user[user].item_id) & rated[user]


def test_equal_scores_go_to_smaller_items(spark):
    factors = spark.createDataFrame([("user", 1, [1.0]), ("user", 2, [0.0])] + [("item", i, [float(i % 3)]) for i in range(9)],
                                    "name string, row_id long, vector array<double>")
    ratings = spark.createDataFrame([(1, 5), (1, 77)], "user_id long, item_id long")
    got = FZ.recommend(factors, ratings, 4).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r.item_id) for r in got] == [(1, 2), (1, 8), (1, 1), (1, 4), (2, 0), (2, 1), (2, 2), (2, 3)]
