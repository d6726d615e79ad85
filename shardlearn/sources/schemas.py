"""Declared schemas of the raw tables. Reads never infer a schema."""

from pyspark.sql import types as T

_ts = T.TimestampType()

GRAD_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("worker_id", T.IntegerType()),
    T.StructField("feature_id", T.LongType()),
    T.StructField("grad", T.DoubleType()),
    T.StructField("staleness", T.LongType()),
    T.StructField("base_version", T.LongType()),
    T.StructField("pushed_at", _ts),
])

DENSE_EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.DoubleType()),
    T.StructField("label_class", T.IntegerType()),
    T.StructField("target", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("arrived_at", _ts),
])

SPARSE_EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("feature_ids", T.ArrayType(T.LongType())),
    T.StructField("feature_values", T.ArrayType(T.DoubleType())),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("arrived_at", _ts),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", _ts),
])

PARAM_LOG = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("feature_id", T.LongType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("state", T.DoubleType()),
    T.StructField("written_at", _ts),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("created_at", _ts),
    T.StructField("committed_at", _ts),
    T.StructField("writer", T.StringType()),
])

WORKERS = T.StructType([
    T.StructField("worker_id", T.IntegerType()),
    T.StructField("pool", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("cores", T.IntegerType()),
    T.StructField("joined_at", _ts),
    T.StructField("left_at", _ts),
])

RUN_CONFIGS = T.StructType([
    T.StructField("config_id", T.IntegerType()),
    T.StructField("mode", T.StringType()),
    T.StructField("loss", T.StringType()),
    T.StructField("rounds", T.IntegerType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("l2", T.DoubleType()),
    T.StructField("n_shards", T.IntegerType()),
    T.StructField("local_steps", T.IntegerType()),
    T.StructField("rho", T.DoubleType()),
    T.StructField("n_blocks", T.IntegerType()),
    T.StructField("rule", T.StringType()),
    T.StructField("batch_fraction", T.DoubleType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

TABLES = {
    "grad_updates": GRAD_UPDATES,
    "dense_examples": DENSE_EXAMPLES,
    "sparse_examples": SPARSE_EXAMPLES,
    "ratings": RATINGS,
    "param_log": PARAM_LOG,
    "model_versions": MODEL_VERSIONS,
    "workers": WORKERS,
    "run_configs": RUN_CONFIGS,
    "embeddings": EMBEDDINGS,
}
