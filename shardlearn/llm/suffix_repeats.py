"""Repeated passages by a sparse suffix array over a whole corpus.

Of all suffixes only those are retained that begin at minimiser positions: the
smallest hash among the short word groups of every stretch of ``min_words``
words. The choice depends on the words alone, so two copies of a passage retain
the same places in it. Spark sorts the retained suffixes, neighbours in that
order are compared, and a match is extended to the right and to the left.

A suffix carries only the words that can matter, as 16-bit hashes. The sort
splits by ranges of the whole order, so copies of one passage spread over many
tasks however many there are. Where more suffixes share a seed than are compared
with each other, all their ranges of ``min_words`` words are counted instead. They
are taken from the sorted suffixes, which thus pass through one shuffle only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import words as w

#: Words whose hash starts a suffix; two suffixes match only if these are equal.
SEED_WORDS = 16
#: How many following suffixes each one is compared with. More than one, because
#: the suffix with the longest match to the right need not be the one that also
#: matches furthest to the left.
REACH = 8

SUFFIX = "seed long, after binary, before binary, doc_id long, position int"
ORDER = ["seed", "after", "before", "doc_id", "position"]
MATCH = f"{SUFFIX}, start_word int, end_word int, range long"


def minimisers(hashes: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Of places with a hash each, the smallest in every run of ``span`` consecutive ones."""
    if len(starts) < span:
        return np.zeros(0, np.int64)
    # The place itself goes into the low bits, so a minimum also tells where it is.
    bits = np.uint64(int(len(starts)).bit_length())
    places = (hashes >> bits << bits) | np.arange(len(starts), dtype=np.uint64)
    padded = np.full(-(-len(places) // span) * span, ~np.uint64(0))
    padded[:len(places)] = places
    parts = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(parts, axis=1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[:len(places) - span + 1], ahead[span - 1:len(places)])
    # A run that passes from one text to the next is none.
    lowest = lowest[starts[span - 1:] - starts[:len(lowest)] == span - 1]
    return np.unique(lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _retain(min_words: int):
    context = min_words - SEED_WORDS

    def retain(batches):
        for batch in batches:
            ids = batch.column(0)
            for block in w.blocks(batch.column(1)):
                words = w.find_words(block)
                starts, hashes = w.windows(words, SEED_WORDS)
                chosen = minimisers(hashes, starts, context + 1)
                places, seeds = starts[chosen], hashes[chosen]
                if not len(places):
                    continue
                rows = words.rows[places]
                short = np.maximum(words.hashes >> np.uint64(48), np.uint64(1)).astype(">u2")
                around = np.zeros((2, len(places), context), ">u2")
                for side, (first, step) in enumerate(((SEED_WORDS, 1), (-1, -1))):
                    at = places[:, None] + first + step * np.arange(context)
                    inside = (at >= words.first[rows][:, None]) & (at < words.first[rows + 1][:, None])
                    around[side][inside] = short[at[inside]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(seeds.view(np.int64)), w.binary_rows(around[0]), w.binary_rows(around[1]),
                    ids.take(pa.array(rows + block.first_row)),
                    pa.array((places - words.first[rows]).astype(np.int32))],
                    names=["seed", "after", "before", "doc_id", "position"])

    return retain


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two contexts share from their beginning; 0 stands for the end of a text."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), same.shape[1], np.argmin(same, axis=1))


def _matches(table: pa.Table, min_words: int) -> pa.Table:
    """The ranges that suffixes share with their neighbours, if long enough."""
    seed = table["seed"].to_numpy()
    after, before = w.array_rows(table["after"], ">u2"), w.array_rows(table["before"], ">u2")
    right, left = np.zeros(len(seed), np.int64), np.zeros(len(seed), np.int64)
    for step in range(1, REACH + 1):
        a = np.flatnonzero(seed[step:] == seed[:-step])
        if not len(a):
            break
        b = a + step
        ahead, behind = SEED_WORDS + _common(after[a], after[b]), _common(before[a], before[b])
        enough = ahead + behind >= min_words
        for side in (a[enough], b[enough]):
            right[side] = np.maximum(right[side], ahead[enough])
            left[side] = np.maximum(left[side], behind[enough])
    found = np.flatnonzero(right)
    position = table["position"].to_numpy()[found]
    out = pa.table({"doc_id": table["doc_id"].take(found), "start_word": (position - left[found]).astype(np.int32),
                    "end_word": (position + right[found]).astype(np.int32)})
    return _complete(out)


def _complete(table: pa.Table) -> pa.Table:
    """All columns of a match, null where ``table`` has none."""
    schema = [("seed", pa.int64()), ("after", pa.binary()), ("before", pa.binary()), ("doc_id", pa.int64()),
              ("position", pa.int32()), ("start_word", pa.int32()), ("end_word", pa.int32()), ("range", pa.int64())]
    return pa.table({name: table[name] if name in table.column_names else pa.nulls(len(table), kind)
                     for name, kind in schema}, schema=pa.schema(schema))


def _compare(min_words: int):
    """Over one sorted partition: matches, ranges around crowded seeds, and the suffixes at its two ends, whose neighbours lie elsewhere."""
    def compare(batches):
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            table, n_known = pa.Table.from_batches([batch]), 0
            if rest is None:
                yield from _complete(table.slice(0, REACH)).to_batches()
            else:
                table, n_known = pa.concat_tables([rest, table]), len(rest)
            yield from _matches(table, min_words).to_batches()
            yield from _ranges_around(table.take(_crowded(table, n_known)), min_words).to_batches()
            rest = table.slice(max(0, len(table) - REACH))
        if rest is not None:
            yield from _complete(rest).to_batches()

    return compare


def _crowded(table: pa.Table, n_known: int) -> np.ndarray:
    """Suffixes after the first ``n_known`` whose seed has, or may have, more suffixes than each one is compared with.

    Seeds at either end of ``table`` may have more beyond it. Of suffixes with the same words
    around them only the first is taken: comparing neighbours finds all that they share.
    """
    seed = table["seed"].to_numpy()
    begins = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
    sizes = np.diff(begins, append=len(seed))
    many = sizes > REACH + 1
    many[[0, -1]] = True
    places = np.flatnonzero(np.repeat(many, sizes))
    places = places[places >= n_known]
    after, before = table["after"].combine_chunks(), table["before"].combine_chunks()
    earlier = np.maximum(places - 1, 0)
    same = (places > 0) & (seed[places] == seed[earlier])
    for column in (after, before):
        same &= pc.equal(column.take(pa.array(places)), column.take(pa.array(earlier))).to_numpy(zero_copy_only=False)
    return places[~same]


def _ranges_around(table: pa.Table, min_words: int) -> pa.Table:
    """All ranges of ``min_words`` words that hold a suffix's seed, with a hash of their words."""
    if not len(table):
        return _complete(table.select([]))
    context = min_words - SEED_WORDS
    after, before = w.array_rows(table["after"], ">u2"), w.array_rows(table["before"], ">u2")
    seed = table["seed"].to_numpy().view(np.uint64)
    line = np.concatenate([before[:, ::-1].astype(np.uint64), seed[:, None], after.astype(np.uint64)], axis=1)
    left = np.arange(context + 1)
    # Zeros stand for what lies beyond the text.
    row, left = np.nonzero((left <= (before != 0).sum(axis=1)[:, None]) & (context - left <= (after != 0).sum(axis=1)[:, None]))
    starts = row * line.shape[1] + context - left
    hashes = w.range_hash(w.running_hash(line.ravel()), starts, starts + context + 1)
    first = table["position"].to_numpy()[row] - left
    return _complete(pa.table({"range": hashes.view(np.int64), "doc_id": table["doc_id"].take(pa.array(row)), "start_word": first.astype(np.int32)}))


def _repeated_ranges(compared: DataFrame, min_words: int) -> DataFrame:
    """The ranges around crowded seeds that occur more than once."""
    ranges = compared.where("range IS NOT NULL").select("range", "doc_id", "start_word")
    repeated = ranges.groupBy("range").agg(F.count("*").alias("n")).where("n > 1").select("range")
    return ranges.join(repeated, "range", "left_semi").select("doc_id", "start_word", (F.col("start_word") + min_words).alias("end_word"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge ranges (doc_id, start_word, end_word) that overlap or touch within a document."""
    ordered = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start_word") <= reached, 0).otherwise(1)
    return (ranges.withColumn("_begins", begins).withColumn("_part", F.sum("_begins").over(ordered))
            .groupBy("doc_id", "_part").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"))
            .drop("_part"))


def repeated_passages(documents: DataFrame, min_words: int = 50, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Where texts hold passages of ``min_words`` or more words that occur again, in any text.

    Returns one row per maximal range: doc_id, start_word, end_word (words count
    from 0, the end is not included) and n_words. Words are what white space
    separates, compared as they are. A document without such a passage has no
    row, so null, empty and short texts have none. A repeated row is a copy like
    any other, and its ranges appear once under the shared id. Other columns are
    not used.
    """
    if min_words <= SEED_WORDS:
        raise ValueError(f"min_words must exceed {SEED_WORDS}")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    compare = _compare(min_words)
    compared = (texts.mapInArrow(_retain(min_words), SUFFIX).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
                .mapInArrow(compare, MATCH).persist(StorageLevel.MEMORY_AND_DISK))
    # A few rows for each partition: its first and last suffixes, compared across the borders.
    borders = (compared.where("seed IS NOT NULL").select(*ORDER).distinct().repartition(1).sortWithinPartitions(*ORDER)
               .mapInArrow(compare, MATCH))
    ranges = (compared.unionByName(borders).where("end_word IS NOT NULL").select("doc_id", "start_word", "end_word")
              .union(_repeated_ranges(compared, min_words)).distinct())
    return merge_ranges(ranges).withColumn("n_words", F.col("end_word") - F.col("start_word"))


def corpus_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of 50 or more words that the documents repeat."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
