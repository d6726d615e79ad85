"""Row order and partition count change trained weights only by rounding."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardlearn.operators import cleaning
from shardlearn.plans import data_parallel as D
from shardlearn.operators.sparse_examples import SparseExamples
from shardlearn.plans.model_parallel import fit_sparse_linear
from shardlearn.sources.tables import read_table


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partitions=st.integers(min_value=1, max_value=17))
def test_dense_training_ignores_partitioning(spark, sf0001, partitions):
    data = D.dense_set(spark, sf0001, "label")
    try:
        base = D.fit_linear(data.rows, data.width, "logistic", 5, 4.0)
        shuffled = data.rows.repartition(partitions, F.rand(7)).orderBy(F.rand(3))
        other = D.fit_linear(shuffled, data.width, "logistic", 5, 4.0)
    finally:
        data.release()
    np.testing.assert_allclose(other.theta, base.theta, atol=1e-9)


def test_sparse_training_ignores_partitioning(spark, sf0001):
    rows = cleaning.sparse_rows(read_table(spark, sf0001, "sparse_examples"))
    coords = cleaning.sparse_coordinates(rows)
    targets = cleaning.sparse_targets(rows)
    a = fit_sparse_linear(SparseExamples(coords.repartition(3, "example_id"), targets.repartition(2)), "logistic", 3, 1.0)
    b = fit_sparse_linear(SparseExamples(coords.repartition(11, F.rand(1)), targets.repartition(5, F.rand(2)), 5), "logistic", 3, 1.0)
    wa = a.table(spark).toPandas().set_index("feature_id").sort_index()
    wb = b.table(spark).toPandas().set_index("feature_id").sort_index()
    np.testing.assert_allclose(wa.weight.to_numpy(), wb.weight.to_numpy(), atol=1e-9)
