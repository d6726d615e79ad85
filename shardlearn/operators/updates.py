"""Gradient pushes from workers: redelivery, staleness and upserts into the weight table.

A push (``update_id``) carries one row per feature it touched. Redelivered
copies of a (push, feature) row count once; rows that are invalid or too stale
are dropped; the rest are discounted by their staleness, summed per feature and
applied to the parameter table with one full outer join on ``feature_id``.
Summing aggregates partially before its shuffle, so a hot feature such as the
intercept costs one row per partition, not one per push.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.dense import is_finite

RULES = ("sgd", "momentum", "adagrad")
UPDATE_VALUES = ["worker_id", "grad", "staleness", "base_version", "pushed_at"]


def dedupe_redelivered(raw: DataFrame, values: list[str] = UPDATE_VALUES) -> DataFrame:
    """One row per (update_id, feature_id): its copy with the earliest pushed_at.

    The result has the ids and the columns ``values``. The shuffle carries no
    others, so name only those that are needed.

    ``min_by`` aggregates partially before the shuffle, so even a push with a
    very large number of redelivered copies reaches its task as one row per
    partition.
    """
    first = raw.groupBy("update_id", "feature_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in values]), F.col("pushed_at")).alias("_u")
    )
    return first.select("update_id", "feature_id", *[F.col(f"_u.{c}").alias(c) for c in values])


def usable(max_staleness: int) -> "F.Column":
    return is_finite(F.col("grad")) & F.col("staleness").isNotNull() & (F.col("staleness") <= max_staleness)


def discount_stale(updates: DataFrame, max_staleness: int = 4) -> DataFrame:
    """Bounded staleness (after Zhang et al. 2016): drop bad or too-stale rows, divide by staleness.

    Works unchanged on a streaming DataFrame.
    """
    kept = updates.filter(usable(max_staleness))
    return kept.select(
        "update_id", "feature_id",
        (F.col("grad") / F.greatest(F.lit(1).cast("long"), F.col("staleness"))).alias("grad"),
        "staleness", "pushed_at",
    )


def quarantine_updates(updates: DataFrame, max_staleness: int = 4) -> DataFrame:
    """Rows that ``discount_stale`` drops, with the reason."""
    reason = (
        F.when(~is_finite(F.col("grad")), F.lit("bad_grad"))
        .when(F.col("staleness").isNull(), F.lit("null_staleness"))
        .otherwise(F.lit("over_stale"))
    )
    return updates.filter(~usable(max_staleness)).withColumn("reason", reason)


#: Changes of the counted updates. The last three columns count rows, usable rows and pushes: 1 adds, -1 takes back.
CHANGES = "feature_id long, worker_id int, pushed_at timestamp, grad double, n_rows int, n_usable int, n_pushes int"
#: Pushes are followed in this many groups, so that each Python call handles many of them.
PUSH_GROUPS = 1024
#: Copies of a group that are compared with the counted ones at once, at least.
_COMPARED = 100_000
_MINUTE = 60_000_000
#: Stand for null ids, since pandas would turn a column with nulls into inexact floats.
_NO_ID = {"update_id": -1 << 63, "feature_id": -1 << 63, "worker_id": -1 << 31}
_COUNTED = np.dtype([("update_id", "i8"), ("feature_id", "i8"), ("time", "i8"), ("seen", "i8"), ("grad", "f8"), ("worker_id", "i4")])


def _earliest(copies: list[pd.DataFrame]) -> pd.DataFrame:
    """The earliest copy of each (push, feature) update; ``seen`` is the latest time of any copy of its push."""
    rows = pd.concat(copies, ignore_index=True)
    rows["seen"] = rows.groupby("update_id")["seen"].transform("max")
    return rows.sort_values(["update_id", "feature_id", "time"]).drop_duplicates(["update_id", "feature_id"])


def _push_minutes(rows: pd.DataFrame, sign: int) -> pd.DataFrame:
    minutes = rows[["update_id", "worker_id"]].assign(time=rows["time"] // _MINUTE * _MINUTE)
    return minutes.drop_duplicates().assign(n_pushes=sign)


def _changed(before: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
    """What to add to and take back from the updates ``before`` to get those of ``counted``."""
    added = counted[counted["place"] < 0].assign(n_rows=1)
    replaced = before.drop(index=counted["place"][counted["place"] >= 0]).assign(n_rows=-1)
    rows = pd.concat([added, replaced]) if len(replaced) else added
    usable_grad = rows["grad"].notna()  # null is not a number here
    rows = rows.assign(grad=rows["grad"].fillna(0.0), n_usable=rows["n_rows"] * usable_grad, n_pushes=0)

    touched = rows["update_id"].unique()
    minutes = pd.concat([_push_minutes(counted[counted["update_id"].isin(touched)], 1),
                         _push_minutes(before[before["update_id"].isin(touched)], -1)])
    minutes = minutes.groupby(["time", "worker_id"], as_index=False)["n_pushes"].sum()
    minutes = minutes[minutes["n_pushes"] != 0].assign(feature_id=0, grad=0.0, n_rows=0, n_usable=0)
    columns = ["feature_id", "time", "worker_id", "grad", "n_rows", "n_usable", "n_pushes"]
    return pd.concat([rows[columns], minutes[columns]], ignore_index=True)


def earliest_copies(stream: DataFrame, max_staleness: int, lateness: str) -> DataFrame:
    """``dedupe_redelivered`` for a stream of pushes, as ``CHANGES`` that later copies can take back.

    A (push, feature) update counts when its first copy arrives, with its discounted
    gradient, or 0 if that is not usable. When another copy arrives that was pushed
    earlier, the counted one is taken back and the earlier one counts. A push itself
    counts once for every minute in which it has updates. Pushes are remembered
    for ``lateness`` after the watermark has passed their last copy.
    """
    keep_ms = stream.sparkSession.sql(f"SELECT unix_millis(timestamp_millis(0) + INTERVAL {lateness})").first()[0]

    def count(_, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        known = np.frombuffer(state.get[0] if state.exists else b"", _COUNTED)
        before = pd.DataFrame({name: known[name] for name in _COUNTED.names})
        before["place"] = np.arange(len(before))
        counted, waiting, n_waiting = before, [], 0
        for batch in batches:
            waiting.append(batch.assign(seen=batch["time"], place=-1))
            n_waiting += len(batch)
            if n_waiting >= max(len(counted), _COMPARED):
                counted, waiting, n_waiting = _earliest([counted, *waiting]), [], 0
        if waiting:
            counted = _earliest([counted, *waiting])
        changes = _changed(before, counted)

        # The next watermark is at least this group's latest time less the lateness.
        last_ms = max(int(counted["seen"].max()) // 1000, state.getCurrentWatermarkMs())
        counted = counted[counted["seen"] // 1000 + keep_ms >= last_ms - keep_ms]
        kept = np.empty(len(counted), _COUNTED)
        for name in _COUNTED.names:
            kept[name] = counted[name]
        state.update((kept.tobytes(),))
        state.setTimeoutTimestamp(last_ms + keep_ms + 1)
        if len(changes):
            yield changes

    grad = F.when(usable(max_staleness), F.col("grad") / F.greatest(F.lit(1).cast("long"), F.col("staleness")))
    rows = stream.withWatermark("pushed_at", lateness).where("pushed_at IS NOT NULL").select(
        *[F.coalesce(F.col(name), F.lit(no_id)).alias(name) for name, no_id in _NO_ID.items()], F.coalesce(grad, F.lit(float("nan"))).alias("grad"), "pushed_at",
        F.unix_micros("pushed_at").alias("time"), F.pmod(F.xxhash64("update_id"), F.lit(PUSH_GROUPS)).alias("push_group"))
    changes = rows.groupBy("push_group").applyInPandasWithState(
        count, "feature_id long, time long, worker_id int, grad double, n_rows int, n_usable int, n_pushes int", "counted binary",
        "append", GroupStateTimeout.EventTimeTimeout)
    ids = {name: F.nullif(F.col(name), F.lit(_NO_ID[name])) for name in ("feature_id", "worker_id")}
    return changes.withColumns(ids | {"pushed_at": F.timestamp_micros("time")}).drop("time")


def summed_gradients(updates: DataFrame) -> DataFrame:
    """G: gradient rows summed per feature (feature_id, grad)."""
    return updates.groupBy("feature_id").agg(F.sum("grad").alias("grad"))


def usable_gradients(raw: DataFrame, max_staleness: int = 4) -> DataFrame:
    """Deduplicated, valid, discounted gradients summed per feature."""
    return summed_gradients(discount_stale(dedupe_redelivered(raw), max_staleness))


def apply_updates(
    params: DataFrame,
    gradients: DataFrame,
    rule: str = "sgd",
    lr: float = 0.1,
    beta: float = 0.9,
    eps: float = 1e-8,
) -> DataFrame:
    """Upsert summed gradients into a parameter table (feature_id, weight, state).

    ``sgd``: w -= lr*g. ``momentum``: state = beta*state + g; w -= lr*state.
    ``adagrad`` (Duchi et al. 2011): state += g^2; w -= lr*g/(sqrt(state) + eps).
    New features start at weight 0 and state 0; a null state counts as 0;
    features without a gradient keep weight and state exactly. The result has
    a ``changed`` flag marking features that received a gradient.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")
    p = params.select("feature_id", "weight", F.coalesce(F.col("state"), F.lit(0.0)).alias("state"))
    joined = p.join(gradients.select("feature_id", "grad"), "feature_id", "full_outer")
    w0 = F.coalesce(F.col("weight"), F.lit(0.0))
    s0 = F.coalesce(F.col("state"), F.lit(0.0))
    g = F.col("grad")
    has = g.isNotNull()
    if rule == "sgd":
        s1 = s0
        w1 = w0 - F.lit(lr) * g
    elif rule == "momentum":
        s1 = F.lit(beta) * s0 + g
        w1 = w0 - F.lit(lr) * s1
    else:
        s1 = s0 + g * g
        w1 = w0 - F.lit(lr) * g / (F.sqrt(s1) + F.lit(eps))
    return joined.select(
        "feature_id",
        F.when(has, w1).otherwise(w0).alias("weight"),
        F.when(has, s1).otherwise(s0).alias("state"),
        has.alias("changed"),
    )


# --- reference SQL (DuckDB), used by tests ----------------------------------

DEDUPE_REDELIVERED_UPDATES_SQL = """
SELECT update_id, feature_id, worker_id, grad, staleness, base_version, pushed_at
FROM grad_updates
QUALIFY row_number() OVER (PARTITION BY update_id, feature_id ORDER BY pushed_at) = 1
"""

DISCOUNT_STALE_UPDATES_SQL = """
SELECT update_id, feature_id, grad / greatest(1, staleness) AS grad, staleness, pushed_at
FROM grad_updates
WHERE grad IS NOT NULL AND NOT isnan(grad) AND NOT isinf(grad)
  AND staleness IS NOT NULL AND staleness <= 4
"""
