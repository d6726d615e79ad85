"""Sparse examples laid out for many rounds against a distributed weight table.

The weight table is partitioned by feature. So that no round has to move the
examples, their coordinates are cached in two layouts:

- by example: residuals meet them in place, and only sums per feature are shuffled;
- by feature, without the hot ones: weights meet them in place, and only sums per
  example are shuffled. A hot feature's weight is broadcast to the first layout
  instead, since all its coordinates in one partition would hold up the others.

Both are cached in order, so that no round has to sort them for its joins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, cut_lineage
from .scoring import hot_features


class SparseExamples:
    def __init__(self, coords: DataFrame, targets: DataFrame, n_blocks: int | None = None):
        """``n_blocks`` is the number of partitions of the weight table and of both layouts."""
        spark = coords.sparkSession
        checkpoint_root(spark)
        self.n_blocks = n_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.targets = targets.select("example_id", "label").repartition(self.n_blocks, "example_id").sortWithinPartitions(
            "example_id").persist(StorageLevel.MEMORY_AND_DISK)
        self.n = self.targets.count()
        self.by_example = coords.select("example_id", "feature_id", "value").repartition(self.n_blocks, "example_id").sortWithinPartitions(
            "example_id").persist(StorageLevel.MEMORY_AND_DISK)
        self.hot = F.broadcast(hot_features(self.by_example))  # at most as many as the share that makes them hot allows
        self.by_feature = self.by_example.join(self.hot, "feature_id", "left_anti").repartition(self.n_blocks, "feature_id").sortWithinPartitions(
            "feature_id").persist(StorageLevel.MEMORY_AND_DISK)

    def table(self, rows: DataFrame) -> DataFrame:
        """Checkpoint a table with one row per feature, each block in its own partition."""
        return cut_lineage(rows.repartition(self.n_blocks, "feature_id"))

    def example_sums(self, table: DataFrame, columns: list[str]) -> DataFrame:
        """(example_id, label, *columns) of every target: the sums of value * column over its features in ``table``."""
        table = table.select("feature_id", *columns)
        hot = self.by_example.join(F.broadcast(table.join(self.hot, "feature_id", "left_semi")), "feature_id")
        result, names = self.targets, ("_hot", "_cold")
        for rows, name in zip((hot, self.by_feature.join(table, "feature_id")), names):
            result = result.join(rows.groupBy("example_id").agg(*[F.sum(F.col("value") * F.col(c)).alias(name + c) for c in columns]),
                                 "example_id", "left")
        return result.select("example_id", "label", *[
            sum((F.coalesce(name + c, F.lit(0.0)) for name in names), F.lit(0.0)).alias(c) for c in columns])

    def margins(self, weights: DataFrame, intercept: float) -> DataFrame:
        """(example_id, label, margin) of every target; features without a weight add 0."""
        return self.example_sums(weights, ["weight"]).select(
            "example_id", "label", (F.lit(float(intercept)) + F.col("weight")).alias("margin"))

    def feature_means(self, factors: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
        """Means over all examples of value * factor, per feature.

        ``factors`` has example_id and the keys of ``columns``, whose values name the
        results; by default r gives g.
        """
        columns = columns or {"r": "g"}
        joined = self.by_example.join(factors.select("example_id", *columns), "example_id")
        return joined.groupBy("feature_id").agg(*[
            (F.sum(F.col(factor) * F.col("value")) / F.lit(float(self.n))).alias(name) for factor, name in columns.items()])

    def release(self) -> None:
        for cached in (self.by_feature, self.by_example, self.targets):
            cached.unpersist()


#: Coordinates in a block of examples: the lower number while there are fewer blocks than partitions.
BLOCK_COORDINATES, MOST_COORDINATES = 100_000, 1_000_000

PACKED = ("block long, features array<struct<part:long,feature_id:array<long>>>, "
          "example binary, place binary, value binary, target binary, label binary")


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    """The entries of all lists, one list after another."""
    return pc.list_flatten(column).to_numpy()


def _lists(flat: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(flat))


def _places(known: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where ``known``, which ascends, has the ids ``asked``; its length for those that it lacks."""
    at = np.searchsorted(known, asked)
    return np.where((at < len(known)) & (np.append(known, 0)[at] == asked), at, len(known))


def _pack(key: tuple, coords: pa.Table, targets: pa.Table) -> pa.Table:
    """One block as one row: places of its examples and features instead of their ids, the features part by part."""
    ids, no_id = pc.fill_null(targets["example_id"], 0).to_numpy(), pc.is_null(targets["example_id"]).to_numpy()
    known = np.unique(ids[~no_id])
    coords = coords.filter(pc.is_in(coords["example_id"], pa.array(known, pa.int64())))
    features, first, place = np.unique(coords["feature_id"].to_numpy(), return_index=True, return_inverse=True)
    part = coords["part"].to_numpy()[first]
    order = np.argsort(part, kind="stable")
    parts, sizes = np.unique(part, return_counts=True)
    lists = pa.StructArray.from_arrays([pa.array(parts, pa.int64()), _lists(features[order], sizes)], names=["part", "feature_id"])
    columns = {"example": np.searchsorted(known, coords["example_id"].to_numpy()).astype(np.int32),
               "place": np.argsort(order)[place].astype(np.int32), "value": coords["value"].to_numpy(),
               "target": np.where(no_id, len(known), np.searchsorted(known, ids)).astype(np.int32),
               "label": targets["label"].to_numpy().astype(np.float64)}
    return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "features": pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), lists),
                     **{name: pa.array([column.tobytes()], pa.binary()) for name, column in columns.items()}})


class ExampleBlocks:
    """Sparse examples in blocks, for models with several values per feature.

    In each round a block gets the values of the features that it holds, once each,
    and gives back one sum per feature. Only these are shuffled, not the coordinates.

    A table of features can be kept in parts (see ``in_parts``). Then what a block and
    a part exchange is one row of arrays, and no round joins or sorts single features.
    """

    def __init__(self, examples: SparseExamples):
        self.n_blocks = examples.n_blocks
        coords = examples.by_example.dropna()
        n = coords.count()
        self.n_parts = max(n // MOST_COORDINATES, min(n // BLOCK_COORDINATES, self.n_blocks)) + 1
        block = F.pmod(F.xxhash64("example_id"), F.lit(self.n_parts)).alias("block")
        self.packed = (coords.select("*", block, self._part()).groupBy("block").cogroup(examples.targets.select("*", block).groupBy("block"))
                       .applyInArrow(_pack, PACKED).repartition(self.n_blocks, "block").persist(StorageLevel.MEMORY_AND_DISK))
        self.held = self.packed.select("block", F.inline("features")).repartition(self.n_blocks, "part").persist(StorageLevel.MEMORY_AND_DISK)
        self.features = self.held.select("block", F.explode("feature_id").alias("feature_id"))

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("feature_id"), F.lit(self.n_parts)).alias("part")

    def in_parts(self, table: DataFrame, columns: list[str]) -> DataFrame:
        """A table with one row per feature as one row per part: arrays of its ascending feature ids and of each column."""
        rows = table.groupBy(self._part()).agg(F.sort_array(F.collect_list(F.struct("feature_id", *columns))).alias("rows"))
        return rows.select("part", *[F.col(f"rows.{name}").alias(name) for name in ("feature_id", *columns)]).repartition(self.n_blocks, "part")

    def backpropagated(self, table: DataFrame, columns: list[str], backward: Callable) -> DataFrame:
        """Sums of value * gradient per block and feature, under the names of ``columns``.

        ``backward`` takes the examples' sums of value * column, as a matrix, and their
        labels; it returns the gradient for each entry of the matrix, and a vector. That
        comes as ``total`` in a row of its own for each block. For a table in parts the
        sums are in parts too.
        """
        if "part" not in table.columns:
            sums = self.backpropagated(self.in_parts(table, columns), columns, backward)
            return sums.select("total", F.inline_outer(F.arrays_zip("feature_id", *columns)))

        def look_up(held: pa.Table, part: pa.Table) -> pa.Table:
            at, lengths = _places(_flat(part["feature_id"]), _flat(held["feature_id"])), pc.list_value_length(held["feature_id"]).to_numpy()
            return pa.table({name: held[name] for name in ("block", "part", "feature_id")} | {
                name: _lists(np.append(_flat(part[name]), 0.0)[at], lengths) for name in columns})

        def run(block: pa.Table, features: pa.Table) -> pa.Table:
            example, place, target = (np.frombuffer(block[name][0].as_py(), np.int32) for name in ("example", "place", "target"))
            value, label = (np.frombuffer(block[name][0].as_py(), np.float64) for name in ("value", "label"))
            features = features.sort_by("part")
            lengths = pc.list_value_length(features["feature_id"]).to_numpy()
            n_features, n_examples = int(lengths.sum()), int(target.max(initial=-1)) + 1
            sums = [np.bincount(example, value * _flat(features[name])[place], n_examples) for name in columns]
            gradient, total = backward(np.stack(sums, axis=1)[target], label)
            out = {"part": features["part"], "feature_id": features["feature_id"]}
            for c, name in enumerate(columns):
                per_example = np.bincount(target, gradient[:, c], n_examples)
                out[name] = _lists(np.bincount(place, value * per_example[example], n_features), lengths)
            # There are as many parts as blocks, so the totals are spread over them.
            return pa.concat_tables([pa.table(out), pa.table({"part": block["block"], "total": pa.array([total], pa.list_(pa.float64()))})],
                                    promote_options="default")

        arrays = "part long, feature_id array<long>, " + ", ".join(f"{name} array<double>" for name in columns)
        values = self.held.groupBy("part").cogroup(table.select("part", "feature_id", *columns).groupBy("part")).applyInArrow(look_up, "block long, " + arrays)
        return self.packed.drop("features").groupBy("block").cogroup(values.groupBy("block")).applyInArrow(run, arrays + ", total array<double>")

    def stepped(self, table: DataFrame, columns: list[str], sums: DataFrame, rate: float) -> DataFrame:
        """A table in parts after the step -rate * ``sums`` (from ``backpropagated``), whose totals are added up per part."""
        def step(part: pa.Table, sums: pa.Table) -> pa.Table:
            features, totals = _flat(part["feature_id"]), [x for x in sums["total"].to_pylist() if x is not None]
            at, n = _places(features, _flat(sums["feature_id"])), len(features)
            out = {"part": (part if len(part) else sums)["part"][:1], "feature_id": _lists(features, [n])}
            for name in columns:
                out[name] = _lists(_flat(part[name]) - rate * np.bincount(at, _flat(sums[name]), n + 1)[:n], [n])
            return pa.table(out | {"total": pa.array([np.sum(totals, axis=0) if totals else None], pa.list_(pa.float64()))})

        return table.select("part", "feature_id", *columns).groupBy("part").cogroup(sums.groupBy("part")).applyInArrow(step, sums.schema)

    def release(self) -> None:
        self.held.unpersist()
        self.packed.unpersist()
