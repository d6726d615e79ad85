"""Plans that must hold at any scale: pushed-down scans, bounded broadcasts, constant round plans."""

import re

from shardlearn.operators import cleaning
from shardlearn.operators.scoring import hot_features, sparse_margins
from shardlearn.plans import monitoring as M
from shardlearn.plans import parameters as Q
from shardlearn.operators.sparse_examples import SparseExamples
from shardlearn.plans.model_parallel import fit_sparse_linear
from shardlearn.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_reaches_scan(spark, sf001):
    plan = _plan(Q.params_as_of_version(spark, sf001, 40))
    assert "PushedFilters: [IsNotNull(version), LessThanOrEqual(version,40)]" in plan


def _columns_read(df, table: str) -> set[str]:
    line = next(x for x in _plan(df).splitlines() if "FileScan" in x and table in x)
    return set(re.findall(r"(\w+)#", line.split("FileScan parquet")[1].split("]")[0]))


def test_staleness_profile_moves_only_what_it_needs(spark, sf001):
    columns = _columns_read(M.staleness_profile_by_worker(spark, sf001), "grad_updates")
    assert columns == {"update_id", "feature_id", "worker_id", "staleness", "pushed_at"}


def test_pool_throughput_moves_flags_instead_of_gradients(spark, sf001):
    plan = _plan(M.worker_pool_throughput(spark, sf001))
    kept = re.findall(r"min_by\((?:struct|named_struct)\((.*?)\), pushed_at", plan)
    assert kept and all("is_usable" in x and "grad" not in x and "base_version" not in x for x in kept)


def test_sparse_rounds_keep_weights_distributed(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = cleaning.sparse_rows(read_table(spark, sf001, "sparse_examples"))
        coords, targets = cleaning.sparse_coordinates(rows), cleaning.sparse_targets(rows)
        examples = SparseExamples(coords, targets)
        short = fit_sparse_linear(examples, "logistic", 1, 1.0)
        long = fit_sparse_linear(examples, "logistic", 4, 1.0)
        # Each round's weights are a checkpoint, so the plan does not grow with rounds.
        def nodes(df):
            return len(df._jdf.queryExecution().logical().toString().strip().splitlines())
        assert nodes(short.weights) == nodes(long.weights)
        margins = sparse_margins(coords, targets, long.weights, hot_features(coords), long.intercept)
        plan = _plan(margins)
        # Only the bounded hot-feature weights are broadcast; the rest join by shuffle.
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        hot = hot_features(coords).count()
        assert hot <= 1000
        # Within a round, neither cached layout of the examples is shuffled: only weights and partial sums are.
        factors = examples.targets.withColumnRenamed("label", "r")
        for frame in (examples.margins(long.weights, 0.0), examples.feature_means(factors)):
            lines = _plan(frame).splitlines()
            below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange" in line and "ENSURE_REQUIREMENTS" in line]
            assert below and all("partial_sum" in line or "weight" in line for line in below)
        examples.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
