"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its word shingles. Its sketch has one 16-bit register
for each part of the hash space: the leading zeros of the smallest hash there
(6 bits) and the bits that follow (10 bits). Bands of registers find candidates,
an estimate corrected for chance matches of such short registers drops those far
below the threshold, and the full sets confirm the rest.

No step lists all pairs of a group. Documents with equal sets are one node from
the start. Within a band, all members are compared with one central member, the
one that shares most bands with others, which settles most groups of near copies.

Members of bands that are still in different components then meet by their rarest
shingles. With all sets in one order, rare shingles first, similar sets share a
shingle so early in both that enough others can follow (a prefix filter, after
Xiao et al. 2008). Copies with too many changes of their own share none that early,
so they meet nobody, however large their group is. No similar pair is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import words as w
from .components import connected_components

BANDS = 40
#: Registers per band. A pair with a similarity of 0.8 shares a band with a probability of 1 - 6e-6, one of 0.85 with 1 - 6e-9.
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
VALUE_BITS = 48
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
#: Bytes of text whose shingles are found together.
TEXT_BLOCK = 1 << 19
#: Sketches whose empty registers are filled together.
SKETCH_BLOCK = 256
#: Candidates are dropped only if their estimate is so many standard errors below the threshold.
MARGIN = 6.0
#: Sizes of sets are divided into classes; the largest of a class is about this many times its smallest.
SIZE_CLASS = 1.03


def shingle_sets(block: w.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and where each text's begin.

    Words are what white space separates, with A-Z in lower case. A text with
    fewer words than ``size`` has all of them as its one shingle.
    """
    words = w.find_words(block, fold=True)
    starts, hashes = w.windows(words, size)
    rows = words.rows[starts]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = w.range_hash(w.running_hash(words.hashes), words.first[short], words.first[short + 1])
    hashes, rows = np.concatenate([hashes, whole]), np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[:len(hashes)]
    return hashes[new], np.searchsorted(rows[new], np.arange(block.rows + 1))


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of each set; ``EMPTY`` where a part of the hash space has no element."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    values = w.mix(hashes ^ np.uint64(w.BASE))
    part = ((values >> np.uint64(VALUE_BITS)) * np.uint64(REGISTERS)) >> np.uint64(64 - VALUE_BITS)
    least = np.full((len(first) - 1) * REGISTERS, 1 << VALUE_BITS, np.int64)
    np.minimum.at(least, rows * REGISTERS + part.astype(np.int64), (values & np.uint64((1 << VALUE_BITS) - 1)).astype(np.int64))
    fraction, exponent = np.frexp(np.maximum(least, 1).astype(float))
    found = (VALUE_BITS - exponent).astype(np.int64) << MANTISSA_BITS | ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)
    return np.where(least == 1 << VALUE_BITS, EMPTY, found.astype(np.uint16)).reshape(-1, REGISTERS)


def _lenders() -> np.ndarray:
    """Who lends to an empty register: row ``part`` holds that part's place in each register's own random order, then the part."""
    parts, own = np.arange(REGISTERS, dtype=np.uint64)[:, None], np.arange(REGISTERS, dtype=np.uint64)
    keys = w.mix(w.mix(parts + np.uint64(1)) ^ (own * np.uint64(w.BASE)))
    keys[own.astype(int), own.astype(int)] = 0  # a filled register keeps its value
    places = np.argsort(np.argsort(keys, axis=0), axis=0)
    return (places << 8 | np.arange(REGISTERS)[:, None]).astype(np.uint16)


LENDERS = _lenders()


def band_hashes(sketches: np.ndarray) -> np.ndarray:
    """One hash per band of each sketch.

    An empty register takes the value of the filled one that comes first in its own
    random order. So each register of a small set stands for a random element, and
    bands agree as independently as those of large sets.
    """
    out = np.zeros((len(sketches), BANDS), np.uint64)
    places = np.arange(REGISTERS, dtype=np.uint64) * np.uint64(w.BASE)
    for begin in range(0, len(sketches), SKETCH_BLOCK):
        some = sketches[begin:begin + SKETCH_BLOCK]
        holes = (some == EMPTY).any(axis=1, keepdims=True)
        rows, parts = np.nonzero((some != EMPTY) & holes)
        filled = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])[:len(rows)])
        lender = np.tile(np.arange(REGISTERS), (len(some), 1))
        lender[rows[filled]] = np.minimum.reduceat(LENDERS[parts], filled, axis=0) & 0xFF
        values = np.take_along_axis(some, lender, axis=1).astype(np.uint64) + (lender.astype(np.uint64) << np.uint64(16))
        values = w.mix(values + places)
        out[begin:begin + SKETCH_BLOCK] = w.mix(values.reshape(-1, BAND_REGISTERS, BANDS).sum(axis=1, dtype=np.uint64))
    return out


def chance_matches(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Expected equal registers of two unrelated sets of these sizes.

    A register's smallest hash is close to exponentially distributed; the sum runs
    over the levels of leading zeros, whose cells all have the same width.
    """
    a, b = n_a / REGISTERS, n_b / REGISTERS
    total = np.zeros(len(a))
    for level in range(VALUE_BITS):
        high, width = 2.0 ** -level, 2.0 ** -(level + 1 + MANTISSA_BITS)
        total += width * (np.exp(-(a + b) * high / 2) - np.exp(-(a + b) * high))
    return REGISTERS * total * a * b / np.maximum(a + b, 1e-300)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity from registers, corrected for chance matches, and the number of registers in use."""
    used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    equal = ((a == b) & (a != EMPTY)).sum(axis=1)
    return (equal - chance_matches(n_a, n_b)) / np.maximum(used, 1), used


def _sketch(size: int, with_sets: bool):
    names = ["doc_id", "set_id", "n_shingles", "registers", *(["shingles"] if with_sets else [])]

    def sketch(batches):
        for batch in batches:
            for block in w.blocks(batch.column(1), TEXT_BLOCK):
                hashes, first = shingle_sets(block, size)
                sums = np.append(np.uint64(0), np.cumsum(w.mix(hashes), dtype=np.uint64))
                columns = [batch.column(0).slice(block.first_row, block.rows),
                           pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)), pa.array(np.diff(first)),
                           w.binary_rows(registers(hashes, first))]
                if with_sets:
                    columns.append(pa.array([hashes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return sketch


def _bands(batches):
    for batch in batches:
        hashes = band_hashes(w.array_rows(batch.column(1), np.uint16)) if len(batch) else np.zeros((0, BANDS), np.uint64)
        hashes = hashes + np.arange(BANDS, dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.ravel().view(np.int64)),
                                          pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)),
                                          pa.array(np.repeat(batch.column(2).to_numpy(), BANDS))], names=["band", "a", "size"])


def _likely(percent: int):
    """Pairs (a, b) with both sketches and set sizes to those not far below the threshold."""
    threshold = percent / 100

    def likely(batches):
        for batch in batches:
            if not len(batch):
                continue
            a, b, sketch_a, sketch_b, n_a, n_b = batch.columns
            estimate, used = estimated_similarity(*(w.array_rows(x, np.uint16) for x in (sketch_a, sketch_b)), n_a.to_numpy(), n_b.to_numpy())
            error = np.sqrt(threshold * (1 - threshold) / np.maximum(used, 1))
            found = pa.array(np.flatnonzero(estimate >= threshold - MARGIN * error))
            yield pa.RecordBatch.from_arrays([a.take(found), b.take(found)], names=["a", "b"])

    return likely


def _confirm(percent: int):
    """Pairs (a, b) with both sets to those at or above the threshold."""
    def confirm(batches):
        for batch in batches:
            a, b, set_a, set_b = batch.columns
            linked = []
            for i in range(len(batch)):
                x, y = (np.frombuffer(sets[i].as_buffer(), np.uint64) for sets in (set_a, set_b))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    linked.append(i)
            yield pa.RecordBatch.from_arrays([a.take(pa.array(linked, pa.int64())), b.take(pa.array(linked, pa.int64()))], names=["a", "b"])

    return confirm


def _shingle_rows(batches):
    """Each shingle of each set as a row."""
    for batch in batches:
        node, component, sets = batch.columns
        for i in range(len(batch)):
            shingles = np.frombuffer(sets[i].as_buffer(), np.int64)
            n = len(shingles)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles), pa.array(np.full(n, node[i].as_py())), pa.array(np.full(n, component[i].as_py())), pa.array(np.full(n, n))],
                names=["shingle", "node", "component", "n"])


def _early_sharers(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets (node, component, shingles) from different components that may be similar.

    All sets are ordered by how many others share a shingle, rarest first. A pair
    can only be similar if a shared shingle has at least as many followers in both
    sets, itself included, as the pair needs in common. Sets meet in classes of
    sizes, so that this is known before they do.
    """
    rows = sets.select("node", "component", "shingles").mapInArrow(_shingle_rows, "shingle long, node long, component long, n long")
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sharers"), F.min("component").alias("low"), F.max("component").alias("high"))
    order = Window.partitionBy("node").orderBy(F.desc("sharers"), F.desc("shingle"))
    early = (rows.join(shared.where("sharers > 1"), "shingle").withColumn("followers", F.row_number().over(order))
             .where(f"low <> high AND 100 * followers >= {percent} * n").select("shingle", "node", "component", "n", "followers"))

    def size_class(n: str) -> str:
        return f"CAST(floor(ln({n}) / ln({SIZE_CLASS}D)) AS INT)"

    smallest, largest = f"(({percent} * n + 99) DIV 100)", f"(100 * n DIV {percent})"
    early = early.withColumn("own", F.expr(size_class("n"))).withColumn(
        "other", F.explode(F.expr(f"sequence({size_class(smallest)}, {size_class(largest)})")))
    # The smallest partner of a class needs the fewest shingles in common.
    partner = f"greatest({smallest}, CAST(floor(pow({SIZE_CLASS}D, other)) AS BIGINT) - 1)"
    early = early.where(f"followers * {100 + percent} >= {percent} * (n + {partner})")
    early = early.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    a, b = (early.where(side).select("shingle", "low", "high", *[F.col(c).alias(f"{c}_{name}") for c in ("node", "component", "n", "followers")])
            for name, side in (("a", "own <= other"), ("b", "own >= other")))
    return (a.join(b, ["shingle", "low", "high"]).where("component_a <> component_b")
            .where(f"least(followers_a, followers_b) * {100 + percent} >= {percent} * (n_a + n_b)")
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar. Sketches are smaller than sets, which travel only for the pairs that sketches leave."""
    sketches = sets.select("node", "registers", F.expr("octet_length(shingles) DIV 8"))
    likely = (pairs.join(sketches.toDF("a", "sketch_a", "n_a"), "a").join(sketches.toDF("b", "sketch_b", "n_b"), "b")
              .select("a", "b", "sketch_a", "sketch_b", "n_a", "n_b").mapInArrow(_likely(percent), "a long, b long"))
    # With a shuffle in between, even if the joins need none, no task runs both checks and keeps two Python workers in memory.
    likely = likely.repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    full = sets.select("node", "shingles")
    return cut_lineage(likely.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
                       .select("a", "b", "set_a", "set_b").mapInArrow(_confirm(percent), "a long, b long"))


def _links(nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Components (node, component) of distinct sets, or None if no two are similar."""
    members = (nodes.select("set_id", "registers", "n_shingles").mapInArrow(_bands, "band long, a long, size long")
               .withColumn("members", F.count("*").over(Window.partitionBy("band"))).where("members > 1")
               .persist(StorageLevel.MEMORY_AND_DISK))
    # How many others a member meets over all its bands: high for the original of many copies.
    rank = members.groupBy("a").agg(F.sum("members").alias("rank"))
    ranked = cut_lineage(members.drop("members").join(rank, "a"))
    members.unpersist()
    members = ranked
    if members.isEmpty():
        return None
    candidates = nodes.join(members.select(F.col("a").alias("set_id")).distinct(), "set_id").select("doc_id")
    # Dealt out by node once, so that the sets are not shuffled again.
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = cut_lineage(
        texts.join(candidates, "doc_id").mapInArrow(
            _sketch(size, True), "doc_id long, set_id long, n_shingles long, registers binary, shingles binary")
        .select(F.col("set_id").alias("node"), "shingles", "registers").repartition(parts, "node").dropDuplicates(["node"]))
    centres = members.groupBy("band").agg(F.max(F.struct("rank", "a", "size")).alias("centre")).select(
        "band", F.col("centre.a").alias("b"), F.col("centre.size").alias("other_size"))
    # Sets whose sizes differ too much can't be similar.
    comparable = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    pairs = members.join(centres, "band").where("a <> b").where(comparable).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    components = connected_components(_similar(pairs, sets, percent))

    placed = members.select("band", "a").join(components.withColumnRenamed("node", "a"), "a", "left").withColumn(
        "component", F.coalesce("component", "a"))
    open_ = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    open_ = cut_lineage(placed.join(open_, "band", "left_semi").select(F.col("a").alias("node"), "component").distinct())
    found = _similar(_early_sharers(sets.join(open_, "node"), percent), sets, percent)
    if found.isEmpty():
        return components
    # The new links connect components, of which there are few.
    component = open_.select("node", "component")
    merged = connected_components(found.join(component.toDF("a", "low"), "a").join(component.toDF("b", "high"), "b").select(
        F.col("low").alias("a"), F.col("high").alias("b"))).toDF("component", "merged")
    alone = merged.select(F.col("component").alias("node"), "component")  # nodes that had no link before
    return (components.union(alone).distinct().join(merged, "component", "left")
            .select("node", F.coalesce("merged", "component").alias("component")))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Group documents that near-duplicate links connect.

    Two documents are linked if their sets of word shingles have a Jaccard
    similarity of ``percent`` / 100 or more, counted on the full sets. Returns a row
    per document: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, itself included) and kept (it is that document).

    A null or empty text has no shingles and no links. Documents with equal sets
    are linked. Rows that repeat an id are grouped row by row. Rows without an id are
    linked with equal sets only, and kept is null for them. Other columns are not used.
    Sets count as equal if their 64-bit digests are.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch(shingle_words, False), "doc_id long, set_id long, n_shingles long, registers binary"))
    nodes = cut_lineage(sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("registers").alias("registers"), F.any_value("n_shingles").alias("n_shingles")))
    components = _links(nodes, texts, shingle_words, percent)
    groups = nodes.select("set_id", F.col("doc_id").alias("least"))
    if components is not None:
        groups = groups.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id"))
        least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
        groups = groups.join(least, "component").select("set_id", "component_id")
    else:
        groups = groups.withColumnRenamed("least", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.drop("registers").join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), 3, 85)
