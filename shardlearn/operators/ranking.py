"""Global order statistics without funnelling rows into one task.

A window with no partition moves every row to a single task. Instead, rows are
range-partitioned and sorted across the cluster, each partition's count (or
sum) is gathered - one small row per partition - and the exclusive prefix over
partitions is added back to a within-partition running position. The sorted
frame is checkpointed first so that both passes see the same partition
boundaries, even if an executor is lost in between.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, cut_lineage


def _sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    return cut_lineage(tagged.withColumn("_mid", F.monotonically_increasing_id()))


def _offsets(per_partition: list, n_partitions_hint: int) -> Column:
    size = max([r[0] for r in per_partition], default=-1) + 1
    totals = [0] * size
    for pid, total in per_partition:
        totals[pid] = total or 0
    exclusive = [0] + list(accumulate(totals))[:-1] if totals else []
    return F.array(*[F.lit(v) for v in exclusive]) if exclusive else F.array(F.lit(0))


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position in the total order ``order`` (which must break ties)."""
    s = _sorted_checkpoint(df, order)
    counts = [(r["_pid"], r["n"]) for r in s.groupBy("_pid").agg(F.count("*").alias("n")).collect()]
    offsets = _offsets(counts, len(counts))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    pos = local + F.element_at(offsets, F.col("_pid") + 1) + F.lit(1)
    return s.withColumn(name, pos.cast("int")).drop("_pid", "_mid")


def totals_before(df: DataFrame, order_col: str, sum_cols: list[str]) -> DataFrame:
    """Add ``{c}_before``: sum of c over rows with a smaller ``order_col`` (distinct per row)."""
    s = _sorted_checkpoint(df, [F.col(order_col)])
    agg = s.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in sum_cols]).collect()
    w = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = s
    for c in sum_cols:
        offsets = _offsets([(r["_pid"], r[c]) for r in agg], len(agg))
        running = F.coalesce(F.sum(c).over(w), F.lit(0))
        out = out.withColumn(f"{c}_before", running + F.element_at(offsets, F.col("_pid") + 1))
    return out.drop("_pid", "_mid")


def grouped_totals_before(df: DataFrame, group_col: str, order_col: str, sum_col: str,
                          max_groups: int = 1_000_000) -> DataFrame:
    """Add ``{sum_col}_before``: the sum over rows of the same group with a smaller ``order_col``.

    One global sort by (group, order) spreads every group over as many tasks
    as its size needs; the running total within the group is the global
    running total minus the total of all earlier groups (one small row per
    group, bounded by ``max_groups``).
    """
    spark = df.sparkSession
    s = _sorted_checkpoint(df, [F.col(group_col), F.col(order_col)])
    agg = s.groupBy("_pid").agg(F.sum(sum_col).alias(sum_col)).collect()
    offsets = _offsets([(r["_pid"], r[sum_col]) for r in agg], len(agg))
    w = Window.partitionBy("_pid").orderBy(group_col, order_col).rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum(sum_col).over(w), F.lit(0)) + F.element_at(offsets, F.col("_pid") + 1)
    groups = s.groupBy(group_col).agg(F.sum(sum_col).alias("_g")).orderBy(group_col).limit(max_groups + 1).collect()
    if len(groups) > max_groups:
        raise ValueError("too many groups for per-group offsets")
    starts, acc = [], 0
    for r in groups:
        starts.append((r[group_col], acc))
        acc += r["_g"] or 0
    start_table = spark.createDataFrame(starts, f"{group_col} {s.schema[group_col].dataType.simpleString()}, _start long")
    out = s.withColumn(f"{sum_col}_before", running).join(F.broadcast(start_table), group_col)
    return out.withColumn(f"{sum_col}_before", F.col(f"{sum_col}_before") - F.col("_start")).drop("_pid", "_mid", "_start")
