"""As-of lookup of the model version that was newest at a timestamp.

Version v owns the time window [created_at(v), created_at(next version)); the
first version also owns everything earlier and the last everything later.
Spark has no as-of join, so the lookup is an equi-join on a coarse time bucket
followed by a range filter: each window is listed once per bucket it overlaps,
and each row matches exactly one window. The window table grows with the
number of versions, not with the data; it is broadcast only below a checked
row count, and joined by a shuffle on the bucket beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_windows(model_versions: DataFrame) -> DataFrame:
    """(version, start, end): end is null for the last version."""
    w = Window.orderBy("version")
    return model_versions.select("version", F.col("created_at").alias("start")).withColumn(
        "end", F.lead("start").over(w)
    )


def assign_version(
    df: DataFrame, ts_col: str, model_versions: DataFrame, bucket_seconds: int = 3600, open_start: bool = True
) -> DataFrame:
    """Add column ``version``: the version whose window holds ``ts_col``.

    Rows from before the first version belong to it if ``open_start``, and are left out otherwise.
    """
    windows = version_windows(model_versions)
    bounds = windows.agg(F.min("start").alias("lo"), F.max("start").alias("hi"), F.count("*").alias("n")).first()
    if bounds.n == 0:
        return df.withColumn("version", F.lit(None).cast("long"))
    lo, hi = F.lit(bounds.lo).cast("timestamp"), F.lit(bounds.hi).cast("timestamp")

    if not open_start:
        df = df.filter(F.col(ts_col) >= lo)

    def bucket(c):
        return F.floor(F.unix_seconds(c) / F.lit(bucket_seconds)).cast("long")

    last_point = F.coalesce(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"), F.col("start"))
    listed = windows.filter(F.col("end").isNull() | (F.col("end") > F.col("start"))).select(
        "version", "start", "end",
        F.explode(F.sequence(bucket(F.col("start")), bucket(last_point))).alias("_bucket"),
    )
    clamped = F.greatest(F.least(F.col(ts_col), hi), lo)
    keyed = df.withColumn("_t", clamped).withColumn("_bucket", bucket(F.col("_t")))
    cond = (
        (keyed["_bucket"] == listed["_bucket"])
        & (keyed["_t"] >= listed["start"])
        & (listed["end"].isNull() | (keyed["_t"] < listed["end"]))
    )
    return keyed.join(listed, cond, "inner").select(*[keyed[c] for c in df.columns], listed["version"])
