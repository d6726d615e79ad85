"""Stored chains, principal components and compacted logs."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shardlearn.operators import params
from shardlearn.plans import chain, embeddings
from shardlearn.plans import parameters as Q
from shardlearn.sources.model_store import ModelStore, ReplaceableTable
from shardlearn.sources.tables import read_table

from . import reference_math as R


def _softmax(m):
    e = np.exp(m - m.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def test_class_chain_scores(spark, sf001, scratch):
    ids, x, y = R.clean_rows(sf001, "label")
    classed, _, classes = R.clean_rows(sf001, "label_class")
    train = np.array([R.u("split", i) < 0.8 for i in ids])
    xs = R.standardize(x, train)
    known = np.isin(ids, classed) & train
    theta = R.softmax_gd(xs[known], classes[np.isin(classed, ids[known])], 4, 20, 1.0)
    inputs = np.hstack([xs, R.standardize(_softmax(R.with_intercept(xs) @ theta.T), train)])
    theta, _, _ = R.gd(inputs[train], y[train], "logistic", 20, 1.0)
    margins = R.with_intercept(inputs[~train]) @ theta
    got = chain.training_chain_scores(spark, sf001, scratch).toPandas().sort_values("example_id")
    assert got.example_id.tolist() == ids[~train].tolist()
    np.testing.assert_allclose(got.score, 1 / (1 + np.exp(-margins)), atol=1e-8)
    assert (got.prediction == (margins > 0)).all()


def test_a_reloaded_chain_equals_the_fitted_one(spark, sf0001, scratch, monkeypatch):
    fitted = []
    publish = chain.publish_chain
    monkeypatch.setattr(chain, "publish_chain", lambda model, store: fitted.append(model) or publish(model, store))
    scores = chain.training_chain(spark, sf0001, scratch)
    clean = Q.cleaning.clean_dense(read_table(spark, sf0001, "dense_examples"))
    expected = {r.example_id: (r.target_score, r.score) for r in fitted[0].transform(clean).collect()}
    assert {r.example_id: (r.target_score, r.score) for r in scores.collect()} == expected
    with pytest.raises(ValueError, match="no complete chain"):
        chain.load_chain(ModelStore(spark, f"{scratch}/none"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_principal_components(spark, scratch, scale):
    from .conftest import tables_dir
    table = pq.read_table(f"{tables_dir(scale)}/embeddings.parquet").to_pylist()
    valid = [r for r in table if r["embedding"] is not None and len(r["embedding"]) == 64 and np.isfinite(
        np.array(r["embedding"], dtype=float)).all()]
    x = np.array([r["embedding"] for r in valid], dtype=float)
    variances, directions = np.linalg.eigh(np.cov(x.T))
    got = embeddings.reduce_embeddings_pca(spark, tables_dir(scale), scratch).orderBy("component").collect()
    assert [r.component for r in got] == list(range(1, 9))
    np.testing.assert_allclose([r.variance for r in got], variances[::-1][:8], rtol=1e-9)
    np.testing.assert_allclose([r.share for r in got], variances[::-1][:8] / variances.sum(), rtol=1e-9)
    found = np.array([r.direction for r in got])
    np.testing.assert_allclose(np.abs((found * directions.T[::-1][:8]).sum(axis=1)), 1.0, atol=1e-9)
    store = ModelStore(spark, scratch)
    short = {r.example_id: r.features for r in store.read_version("reduced", 0).collect()}
    np.testing.assert_allclose([short[r["vec_id"]] for r in valid], (x - x.mean(axis=0)) @ found.T, atol=1e-9)
    rejected = store.read_version("quarantine", 0).collect()
    assert len(rejected) == len(table) - len(valid) and all(r.reason for r in rejected)


def test_invalid_vectors_have_a_reason(spark, scratch):
    rows = [(1, [1.0, 2.0], 1.0), (2, None, None), (3, [1.0], 0.0), (4, [1.0, None], 0.0), (5, [float("nan"), 1.0], 0.0)]
    spark.createDataFrame(rows, "i long, v array<double>, y double").write.parquet(f"{scratch}/x")
    loaded = embeddings.load_examples(spark, f"{scratch}/x", "parquet", "i", ["v"], "y", 2)
    assert {r.example_id: r.reason for r in loaded.collect()} == {
        1: None, 2: "null_features", 3: "ragged_features", 4: "bad_feature_value", 5: "bad_feature_value"}


def test_compacting_changes_no_later_model(spark, sf001, scratch):
    log, versions = read_table(spark, sf001, "param_log"), read_table(spark, sf001, "model_versions")
    small = Q.compact_param_log(spark, sf001, scratch)
    assert small.count() < log.count()
    for version in (40, 45, 57, None):
        before = params.params_as_of(log, versions, version)
        after = params.params_as_of(small, versions, version)
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    again = Q.compact_param_log(spark, sf001, scratch)
    assert small.exceptAll(again).isEmpty() and again.exceptAll(small).isEmpty()


def test_readers_see_the_old_or_the_new_table(spark, scratch):
    table = ReplaceableTable(spark, scratch)
    assert not table.exists()
    table.replace(spark.range(10))
    old = table.read()
    table.store.write("rows", spark.range(3), 1)  # a replacement that was not completed
    assert table.read().count() == 10
    table.replace(spark.range(20))
    assert old.count() == 10 and table.read().count() == 20
    table.replace(table.read().where(F.col("id") < 5))  # a table may be made from itself
    assert table.read().count() == 5
