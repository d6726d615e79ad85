"""One-pass summaries with stated error bounds.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``).
- Quantiles use ``percentile_approx``: every answer is a value of the input
  whose rank is within n/accuracy of the requested rank.
- Heavy hitters use mergeable per-partition counts: each partition counts its
  own keys exactly (an Arrow batch at a time) and emits only keys holding at
  least ``eps`` of its rows, plus its row total. Summing those over
  partitions underestimates any key by less than eps*N, and the shuffle
  carries at most 1/eps + 1 rows per partition whatever the key count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("n_est"))


def _partition_heavy(eps: float, key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, total = np.empty(0, np.int64), np.empty(0, np.int64), 0
        for b in batches:
            col = b.column(key).to_numpy(zero_copy_only=False)
            total += len(col)
            u, c = np.unique(col, return_counts=True)
            keys, inv = np.unique(np.concatenate([keys, u]), return_inverse=True)
            merged = np.zeros(len(keys), np.int64)
            np.add.at(merged, inv, np.concatenate([counts, c]))
            counts = merged
        keep = counts >= eps * total
        out_keys = np.concatenate([keys[keep], [0]])
        out_counts = np.concatenate([counts[keep], [total]])
        is_total = np.zeros(len(out_keys), bool)
        is_total[-1] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_keys, pa.int64()), pa.array(out_counts, pa.int64()), pa.array(is_total)],
            names=["key", "n", "is_total"],
        )
    return run


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, eps: float = 0.0025) -> DataFrame:
    """Keys with share >= min_share (never those below min_share - eps), counts within eps*N.

    The key column must be a non-null long.
    """
    partials = df.select(F.col(key).cast("long").alias(key)).mapInArrow(
        _partition_heavy(eps, key), "key long, n long, is_total boolean")
    summed = partials.groupBy("is_total", "key").agg(F.sum("n").alias("n"))
    total = summed.filter("is_total").agg(F.sum("n")).first()[0] or 0
    threshold = (min_share - eps) * total
    return summed.filter(~F.col("is_total") & (F.col("n") >= F.lit(threshold))).select(
        F.col("key").alias(key), F.col("n").alias("n_rows_est"))


def quantiles_per_group(df: DataFrame, group: str, value: str, probs: list[float],
                        accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(value, probs, accuracy).alias("_q")
    return df.groupBy(group).agg(F.count(value).alias("n"), q)
