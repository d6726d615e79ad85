"""Validation and correction of raw training tables.

Every raw table can carry repeats, corrections and broken rows. The cleaners
keep the latest version of each key (one shuffle on the key, which is close to
unique, so no group is large), then sort that version into *clean* or
*quarantined* with the first rule it fails. Work that stays inside one input
row (summing repeated feature ids, hashing tokens) is done with array
expressions, so it needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dense import is_finite
from ..functions.hashing import key_hash

DENSE_WIDTH = 16
HASH_BUCKETS = 2 ** 18

DENSE_COLUMNS = ["example_id", "features", "label", "label_class", "target", "source", "arrived_at"]


def strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def latest_by_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the row with the largest ``order`` value.

    Rows equal in the key and ``order`` must be exact copies, so the choice is
    deterministic. ``max_by`` aggregates partially before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order)).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def dense_rejection_reason(width: int = DENSE_WIDTH) -> Column:
    """First failed rule of a dense example, or null when the row is valid."""
    features, label = F.col("features"), F.col("label")
    bad_value = F.exists(features, lambda x: ~is_finite(x))
    return (
        F.when(features.isNull(), F.lit("null_features"))
        .when(F.size(features) != width, F.lit("ragged_features"))
        .when(bad_value, F.lit("bad_feature_value"))
        .when(label.isNull() | ~label.isin(0.0, 1.0), F.lit("bad_label"))
    )


def latest_dense_with_reason(raw: DataFrame, width: int = DENSE_WIDTH) -> DataFrame:
    """Latest row per example_id, with ``reason`` (null when valid)."""
    latest = latest_by_key(raw.select(*DENSE_COLUMNS), ["example_id"], "arrived_at")
    return latest.withColumn("reason", dense_rejection_reason(width))


def clean_dense(raw: DataFrame, width: int = DENSE_WIDTH) -> DataFrame:
    """The clean dense training table: one valid latest row per example_id."""
    checked = latest_dense_with_reason(raw, width)
    return checked.filter(F.col("reason").isNull()).select(
        "example_id", "features", "label", "label_class", "target",
        F.lower(strip_whitespace(F.col("source"))).alias("source"), "arrived_at",
    )


def quarantine_dense(raw: DataFrame, width: int = DENSE_WIDTH) -> DataFrame:
    """Latest rows that fail validation, with the first failed rule."""
    checked = latest_dense_with_reason(raw, width)
    return checked.filter(F.col("reason").isNotNull()).select("example_id", "arrived_at", "reason")


# --- sparse examples -------------------------------------------------------

def sparse_rejection_reason() -> Column:
    ids, values, label = F.col("feature_ids"), F.col("feature_values"), F.col("label")
    return (
        F.when(label.isNull() | ~label.isin(0, 1), F.lit("bad_label"))
        .when(values.isNull(), F.lit("null_values"))
        .when(F.size(values) != F.size(ids), F.lit("length_mismatch"))
        .when(F.exists(values, lambda v: ~is_finite(v)), F.lit("bad_value"))
    )


def _summed_coordinates(ids: Column, values: Column) -> Column:
    """array<struct<feature_id, value>>: values of repeated ids summed, zero sums dropped."""
    def total(d):
        return F.aggregate(
            F.zip_with(ids, values, lambda i, v: F.when(i == d, v).otherwise(F.lit(0.0))),
            F.lit(0.0), lambda acc, x: acc + x,
        )
    pairs = F.transform(
        F.array_distinct(ids), lambda d: F.struct(d.alias("feature_id"), total(d).alias("value"))
    )
    return F.filter(pairs, lambda p: p["feature_id"].isNotNull() & (p["value"] != F.lit(0.0)))


def checked_sparse_rows(raw: DataFrame) -> DataFrame:
    """Sparse examples with ``reason`` (null when valid) and, when valid, ``coords``.

    ``coords`` keeps an example's coordinates in its own row, so coordinates,
    targets and pooled features all come from one scan without a shuffle.
    """
    return (
        raw.withColumn("reason", sparse_rejection_reason())
        .withColumn(
            "coords",
            F.when(F.col("reason").isNull(),
                   _summed_coordinates(F.col("feature_ids"), F.col("feature_values"))),
        )
    )


def sparse_rows(raw: DataFrame) -> DataFrame:
    """Valid sparse examples: example_id, label (double), coords, arrived_at."""
    return checked_sparse_rows(raw).filter(F.col("reason").isNull()).select(
        "example_id", F.col("label").cast("double").alias("label"), "coords", "arrived_at"
    )


def sparse_coordinates(rows: DataFrame) -> DataFrame:
    """Coordinate table (example_id, feature_id, value) from ``sparse_rows``."""
    return rows.select("example_id", F.inline("coords"))


def sparse_targets(rows: DataFrame) -> DataFrame:
    """Targets table (example_id, label), featureless examples included."""
    return rows.select("example_id", "label")


def quarantine_sparse(raw: DataFrame) -> DataFrame:
    return checked_sparse_rows(raw).filter(F.col("reason").isNotNull()).select(
        "example_id", "arrived_at", "reason"
    )


def hashed_token_coordinates(raw: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Feature hashing of raw tokens (after Weinberger et al. 2009).

    Tokens are stripped and lower-cased; each goes to bucket h('feat', t) mod
    n_buckets, and a bucket's value is its share of the example's kept tokens.
    """
    kept = F.filter(
        F.transform(F.col("tokens"), lambda t: F.lower(strip_whitespace(t))),
        lambda t: t.isNotNull() & (t != F.lit("")),
    )
    with_buckets = raw.select(
        "example_id",
        F.transform(kept, lambda t: F.pmod(key_hash("feat", t), F.lit(n_buckets))).alias("b"),
    )
    coords = F.transform(
        F.array_distinct(F.col("b")),
        lambda d: F.struct(
            d.alias("feature_id"),
            (F.size(F.filter(F.col("b"), lambda x: x == d)) / F.size(F.col("b"))).alias("value"),
        ),
    )
    return with_buckets.select("example_id", F.inline(coords))


# --- ratings ---------------------------------------------------------------

def clean_ratings(raw: DataFrame) -> DataFrame:
    """Current valid rating per (user_id, item_id)."""
    r = F.col("rating")
    valid = raw.filter(r.isNotNull() & ~F.isnan(r) & (r >= 1.0) & (r <= 5.0))
    return latest_by_key(valid.select("user_id", "item_id", "rating", "rated_at"),
                         ["user_id", "item_id"], "rated_at")


# --- reference SQL (DuckDB), used by tests ----------------------------------

_DENSE_LATEST_SQL = """
WITH latest AS (
  SELECT * FROM dense_examples
  QUALIFY row_number() OVER (PARTITION BY example_id ORDER BY arrived_at DESC) = 1
), checked AS (
  SELECT *, CASE
    WHEN features IS NULL THEN 'null_features'
    WHEN len(features) <> 16 THEN 'ragged_features'
    WHEN list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'bad_feature_value'
    WHEN label IS NULL OR label NOT IN (0.0, 1.0) THEN 'bad_label'
  END AS reason
  FROM latest
)"""

CLEAN_DENSE_EXAMPLES_SQL = _DENSE_LATEST_SQL + """
SELECT example_id, features, label, label_class, target,
       lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) AS source, arrived_at
FROM checked WHERE reason IS NULL
"""

QUARANTINE_DENSE_EXAMPLES_SQL = _DENSE_LATEST_SQL + """
SELECT example_id, arrived_at, reason FROM checked WHERE reason IS NOT NULL
"""

_SPARSE_VALID_SQL = """
WITH valid AS (
  SELECT * FROM sparse_examples
  WHERE label IN (0, 1) AND feature_values IS NOT NULL
    AND len(feature_values) = len(feature_ids)
    AND NOT coalesce(list_bool_or(list_transform(feature_values, lambda v: v IS NULL OR isnan(v) OR isinf(v))), false)
)"""

BUILD_SPARSE_COORDINATES_SQL = _SPARSE_VALID_SQL + """
, pairs AS (
  SELECT example_id, unnest(feature_ids) AS feature_id, unnest(feature_values) AS value FROM valid
)
SELECT example_id, feature_id, sum(value) AS value
FROM pairs WHERE feature_id IS NOT NULL
GROUP BY example_id, feature_id HAVING sum(value) <> 0
"""

BUILD_SPARSE_TARGETS_SQL = _SPARSE_VALID_SQL + """
SELECT example_id, label::DOUBLE AS label FROM valid
"""

HASH_TOKEN_FEATURES_SQL = """
WITH toks AS (
  SELECT example_id, lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g')) AS t
  FROM (SELECT example_id, unnest(tokens) AS t FROM sparse_examples)
), kept AS (
  SELECT example_id,
         (('0x' || substr(md5('feat:' || t), 1, 15))::BIGINT % 262144) AS feature_id
  FROM toks WHERE t IS NOT NULL AND t <> ''
)
SELECT example_id, feature_id,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY example_id) AS value
FROM kept GROUP BY example_id, feature_id
"""

CLEAN_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1.0 AND 5.0
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC) = 1
"""
