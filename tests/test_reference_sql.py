"""Jobs with an exact answer, compared with independent DuckDB SQL over the same tables."""

import pytest

from shardlearn.operators import cleaning, params, updates
from shardlearn.operators.scoring import SCORE_SPARSE_EXAMPLES_SQL
from shardlearn.plans import monitoring as M
from shardlearn.plans import parameters as Q
from shardlearn.plans import preparation as P

from .conftest import duck_for
from .frames import assert_same_rows

CASES = [
    ("clean_dense_examples", P.clean_dense_table, cleaning.CLEAN_DENSE_EXAMPLES_SQL, ["example_id"]),
    ("quarantine_dense_examples", P.quarantine_dense_examples, cleaning.QUARANTINE_DENSE_EXAMPLES_SQL, ["example_id"]),
    ("build_sparse_coordinates", P.build_sparse_coordinates, cleaning.BUILD_SPARSE_COORDINATES_SQL, ["example_id", "feature_id"]),
    ("build_sparse_targets", P.build_sparse_targets, cleaning.BUILD_SPARSE_TARGETS_SQL, ["example_id"]),
    ("hash_token_features", P.hash_token_features, cleaning.HASH_TOKEN_FEATURES_SQL, ["example_id", "feature_id"]),
    ("clean_ratings", P.clean_ratings, cleaning.CLEAN_RATINGS_SQL, ["user_id", "item_id"]),
    ("feature_summary_stats", P.feature_summary_stats, P.FEATURE_SUMMARY_STATS_SQL, ["feature_id"]),
    ("standardize_dense_features", P.standardize_dense_features, P.STANDARDIZE_DENSE_FEATURES_SQL, ["example_id"]),
    ("split_train_test", P.split_train_test, P.SPLIT_TRAIN_TEST_SQL, ["example_id"]),
    ("shard_examples", P.shard_examples, P.SHARD_EXAMPLES_SQL, ["example_id"]),
    ("draw_minibatch", P.draw_minibatch, P.DRAW_MINIBATCH_SQL, ["example_id"]),
    ("examples_to_coordinates", P.examples_to_coordinates, P.EXAMPLES_TO_COORDINATES_SQL, ["example_id", "feature_id"]),
    ("shard_feature_blocks", P.shard_feature_blocks, P.SHARD_FEATURE_BLOCKS_SQL, ["example_id", "feature_id"]),
    ("pool_feature_embeddings", P.pool_feature_embeddings, P.POOL_FEATURE_EMBEDDINGS_SQL, ["example_id"]),
    ("feature_document_frequency", P.feature_document_frequency, P.FEATURE_DOCUMENT_FREQUENCY_SQL, ["feature_id"]),
    ("label_balance_by_source", P.label_balance_by_source, P.LABEL_BALANCE_BY_SOURCE_SQL, ["source", "split"]),
    ("item_popularity", P.item_popularity, P.ITEM_POPULARITY_SQL, ["item_id"]),
    ("load_latest_model", Q.load_latest_model, params.LOAD_LATEST_MODEL_SQL, ["feature_id"]),
    ("params_as_of_version", Q.params_as_of_version, params.PARAMS_AS_OF_VERSION_SQL, ["feature_id"]),
    ("compact_param_log", Q.compact_param_log, params.COMPACT_PARAM_LOG_SQL, ["version", "feature_id"]),
    ("diff_model_versions", Q.diff_model_versions, params.DIFF_MODEL_VERSIONS_SQL, ["feature_id"]),
    ("average_model_versions", Q.average_model_versions, params.AVERAGE_MODEL_VERSIONS_SQL, ["feature_id"]),
    ("weight_norms_by_version", Q.weight_norms_by_version, params.WEIGHT_NORMS_BY_VERSION_SQL, ["version"]),
    ("version_write_summary", Q.version_write_summary, params.VERSION_WRITE_SUMMARY_SQL, ["version"]),
    ("dedupe_redelivered_updates", Q.dedupe_redelivered_updates, updates.DEDUPE_REDELIVERED_UPDATES_SQL, ["update_id", "feature_id"]),
    ("discount_stale_updates", Q.discount_stale_updates, updates.DISCOUNT_STALE_UPDATES_SQL, []),
    ("apply_updates_sgd", Q.apply_updates_sgd, Q.APPLY_UPDATES_SGD_SQL, ["feature_id"]),
    ("apply_updates_momentum", Q.apply_updates_momentum, Q.APPLY_UPDATES_MOMENTUM_SQL, ["feature_id"]),
    ("apply_updates_adagrad", Q.apply_updates_adagrad, Q.APPLY_UPDATES_ADAGRAD_SQL, ["feature_id"]),
    ("replay_updates_to_param_log", Q.replay_updates_to_param_log, Q.REPLAY_UPDATES_TO_PARAM_LOG_SQL, ["version", "feature_id"]),
    ("score_sparse_examples", Q.score_sparse_examples, SCORE_SPARSE_EXAMPLES_SQL, ["example_id"]),
    ("evaluate_sparse_model", Q.evaluate_sparse_model, Q.EVALUATE_SPARSE_MODEL_SQL, []),
    ("sparse_gradient_round", Q.sparse_gradient_round, Q.SPARSE_GRADIENT_ROUND_SQL, ["feature_id"]),
    ("pull_batch_params", Q.pull_batch_params, Q.PULL_BATCH_PARAMS_SQL, ["feature_id"]),
    ("backtest_model_versions", Q.backtest_model_versions, Q.BACKTEST_MODEL_VERSIONS_SQL, ["version"]),
    ("update_rate_by_minute", M.update_rate_by_minute, M.UPDATE_RATE_BY_MINUTE_SQL, ["window_start", "pool"]),
    ("staleness_profile_by_worker", M.staleness_profile_by_worker, M.STALENESS_PROFILE_BY_WORKER_SQL, ["worker_id"]),
    ("worker_pool_throughput", M.worker_pool_throughput, M.WORKER_POOL_THROUGHPUT_SQL, ["pool", "day"]),
    ("top_updated_features", M.top_updated_features, M.TOP_UPDATED_FEATURES_SQL, ["rank"]),
    ("push_gradient_norms", M.push_gradient_norms, M.PUSH_GRADIENT_NORMS_SQL, ["update_id"]),
]


def _sort_all(df):
    return df.sort_values(list(df.columns)).reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql, keys):
    from .conftest import tables_dir
    d = tables_dir(scale)
    actual = job(spark, d).toPandas()
    expected = duck_for(d).sql(sql).df()
    if not keys:
        actual, expected = _sort_all(actual[list(expected.columns)]), _sort_all(expected)
    assert_same_rows(actual, expected, keys, rtol=1e-9, atol=1e-9)
