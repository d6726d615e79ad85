"""Collocations: phrases whose words stand together more often than their parts suggest.

Counting every run of words needs memory for mostly rare ones. Two passes avoid that:

1. Each run of up to four words becomes a 32-bit hash. Hash partitions divide their range,
   and every partition keeps a Misra-Gries summary of its hashes.
   Its capacity exceeds the partition's mass divided by ``min_count``, so that less
   than ``min_count`` is ever deducted from a counter: every frequent run survives.
   The summaries of blocks of text merge in any order, as many at a time as the
   summary has counters, so that the work grows no faster than the text.
2. Survivors are marked in a bit map of fixed size, whatever the corpus. Runs that
   are marked, like all runs within them, are counted exactly, by their words. Where
   a large corpus fills the map, more rare runs are counted; no frequent one is lost.
   Hashes are 64 times as fine as the map, so longer ones would hardly mark fewer runs.
   They would take more room, and the more so the more hash partitions there are.

Scores and ranks are then joins over the table of frequent runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .words import Block, blocks, find_words, hash_of, mix, windows

#: Longest phrase in words.
LONGEST = 4
#: A phrase counts from this many occurrences in its language.
MIN_COUNT = 30
#: A phrase that a longer one holds in this share of its places is part of the longer one.
MAX_INSIDE_PERCENT = 80
#: Phrases reported per language.
TOP = 2000
#: Score of a phrase whose parts never stand apart.
FULL_SCORE = 1_000_000
#: Counters of a summary, as a multiple of its mass divided by ``min_count``. More counters let fewer rare runs survive.
SPARE = 4
#: Hash partitions for each shuffle partition, which takes them one by one. More of them need less memory at a time.
PARTS_PER_TASK = 8
#: Keys that are merged into a summary at once, at least.
MERGED_KEYS = 1 << 18
#: Bits of the map of survivors (8 MB).
MAP_BITS = 1 << 26
#: Texts are worked on in blocks of about this many bytes.
TEXT_BLOCK = 4 << 20
#: Groups over which a language's phrases are spread to find the best ones.
RANK_GROUPS = 64

#: Bytes that end a piece of text, which no phrase crosses: . , ; : ! ? and line breaks.
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
#: Bytes of words.
WORD = ~PIECE_END
WORD[[0x09, 0x20]] = False

SUMMARY_SCHEMA = "part int, mass long, marks binary"
MAP_SCHEMA = "part int, bits binary"
COUNT_SCHEMA = "lang string, phrase string, size int, count long"


def _pieces(texts: pa.Array) -> Iterator[Block]:
    """Blocks of texts; a text beyond a block's size is cut between pieces."""
    for block in blocks(texts, TEXT_BLOCK):
        if block.rows > 1 or len(block.data) <= 2 * TEXT_BLOCK:
            yield block
            continue
        ends = np.flatnonzero(PIECE_END[block.data]) + 1
        start = 0
        while start < len(block.data):
            later = ends[np.searchsorted(ends, start + TEXT_BLOCK):]
            end = int(later[0]) if len(later) else len(block.data)
            yield Block(block.first_row, block.data[start:end], np.array([0, end - start]))
            start = end


class _Runs:
    """Words of a block, and the hashes of all runs of up to ``longest`` words within one piece and language."""

    def __init__(self, block: Block, langs: pa.Array, longest: int):
        self.block = block
        self.words = find_words(block, WORD, fold=True)
        names = langs.slice(block.first_row, block.rows).dictionary_encode()
        self.langs = names.dictionary
        self.word_lang = names.indices.to_numpy(zero_copy_only=False)[self.words.rows]
        seeds = np.array([hash_of(name) for name in self.langs.to_pylist()], np.uint64)
        piece = np.cumsum(PIECE_END[block.data])[self.words.starts] if len(self.words.starts) else np.zeros(0, np.int64)
        self.starts, self.hashes = [], []
        for size in range(1, longest + 1):
            starts, hashes = windows(self.words, size)
            whole = piece[starts] == piece[starts + size - 1]
            starts = starts[whole]
            self.starts.append(starts)
            hashes = mix(hashes[whole] ^ seeds[self.word_lang[starts]])
            self.hashes.append((hashes >> np.uint64(32)).astype(np.uint32))


def _runs(batches, longest: int) -> Iterator[_Runs]:
    for batch in batches:
        langs = pc.fill_null(batch.column("lang").cast(pa.string()), "und")
        for block in _pieces(batch.column("text")):
            yield _Runs(block, langs, longest)


# --- first pass: which runs may be frequent ---------------------------------------------

def _packed(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending keys as differences, and counts, byte by byte, so that they compress well."""
    values = np.stack([np.diff(keys, prepend=np.uint32(0)), counts.astype(np.uint32)])
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1))
    return len(keys).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(2, 4, n)
    values = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint32)[:, :, 0]
    return np.cumsum(values[0], dtype=np.uint32), values[1].astype(np.int64)


def _summaries(longest: int, parts: int):
    """Counts of each block's runs, one row per hash partition, and rows that give the mass of all blocks."""
    def run(batches):
        masses = np.zeros(parts, np.int64)
        for runs in _runs(batches, longest):
            keys, counts = np.unique(np.concatenate(runs.hashes), return_counts=True)
            firsts = np.searchsorted(_part_of(keys, parts), np.arange(parts + 1, dtype=np.uint64))
            masses += np.diff(np.concatenate([[0], np.cumsum(counts)])[firsts])
            yield _batch([(int(p), 0, _packed(keys[firsts[p]:firsts[p + 1]], counts[firsts[p]:firsts[p + 1]]))
                          for p in np.flatnonzero(np.diff(firsts))], SUMMARY_TYPES)
        yield _batch([(int(p), int(masses[p]), None) for p in np.flatnonzero(masses)], SUMMARY_TYPES)
    return run


SUMMARY_TYPES = pa.schema([("part", pa.int32()), ("mass", pa.int64()), ("marks", pa.binary())])
MAP_TYPES = pa.schema([("part", pa.int32()), ("bits", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class MisraGries:
    """Counters of at most ``capacity`` keys; no count is too low by more than ``deducted``.

    ``deducted`` stays below the total mass divided by ``capacity``. Keys that are added
    wait until they are as many as the counters, since each merge goes through all counters.
    """

    def __init__(self, capacity: int):
        self.capacity, self.deducted = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting, self.n_waiting = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting >= max(self.capacity, MERGED_KEYS):
            self.merge_waiting()

    def merge_waiting(self) -> None:
        if self.waiting:
            keys, counts = map(np.concatenate, zip(*self.waiting))
            self.waiting, self.n_waiting = [], 0
            self.merge(keys, counts)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        firsts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint32(1)))
        self.keys, self.counts = keys[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts
        if len(self.keys) > self.capacity:
            place = len(self.keys) - self.capacity - 1
            least = int(np.partition(self.counts, place)[place])
            self.deducted += least
            left = self.counts > least
            self.keys, self.counts = self.keys[left], self.counts[left] - least

    def possible(self, min_count: int) -> np.ndarray:
        """Keys that may have ``min_count`` occurrences: all that do, and some others."""
        return self.keys[self.counts + self.deducted >= min_count]


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The hash partition of each key; ascending keys have ascending partitions."""
    return (keys.astype(np.uint64) * np.uint64(parts)) >> np.uint64(32)


def _map_places(part, keys: np.ndarray, parts: int, map_bits: int) -> np.ndarray:
    """Places of keys in the map, where ``part`` is their hash partition, or 0 for places in its part of the map."""
    each = np.uint64(map_bits // parts)
    within = (keys.astype(np.uint64) * np.uint64(parts)) & np.uint64(0xFFFFFFFF)
    return np.asarray(part, np.uint64) * each + ((within * each) >> np.uint64(32))


def _survivors(min_count: int, parts: int, map_bits: int):
    """Merge the summaries of each hash partition; return its part of the map."""
    def finished(part, summary):
        summary.merge_waiting()
        places = _map_places(0, summary.possible(min_count), parts, map_bits)
        bits = np.zeros(map_bits // parts, bool)
        bits[places] = True
        return _batch([(part, pa.compress(np.packbits(bits).tobytes(), "zstd", asbytes=True))], MAP_TYPES)

    def run(batches):
        part, mass, summary = None, 0, None
        for batch in batches:
            for p, m, marks in zip(*(c.to_pylist() for c in batch.columns)):
                if p != part:
                    if summary is not None:
                        yield finished(part, summary)
                    part, mass, summary = p, 0, None
                if marks is None:
                    mass += m  # these rows come first
                    continue
                if summary is None:
                    summary = MisraGries(SPARE * mass // min_count + 1)
                summary.add(*_unpacked(marks))
        if summary is not None:
            yield finished(part, summary)
    return run


def frequent_run_map(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST,
                     map_bits: int = MAP_BITS) -> tuple[int, np.ndarray]:
    """The number of hash partitions, and a map in which every run with ``min_count`` occurrences is marked."""
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(PARTS_PER_TASK * tasks, map_bits)
    found = (documents.mapInArrow(_summaries(longest, parts), SUMMARY_SCHEMA)
             .repartition(tasks, "part").sortWithinPartitions("part", F.col("marks").isNotNull())
             .mapInArrow(_survivors(min_count, parts, map_bits), MAP_SCHEMA))
    each = map_bits // parts
    marked = np.zeros(map_bits, bool)
    for row in found.collect():  # together no more than the map's size
        bits = np.frombuffer(pa.decompress(row.bits, -(-each // 8), "zstd", asbytes=True), np.uint8)
        marked[row.part * each:(row.part + 1) * each] = np.unpackbits(bits, count=each)
    return parts, np.packbits(marked)


# --- second pass: exact counts --------------------------------------------------------------

def _exact_counts(longest: int, parts: int, map_bits: int, marked):
    """Counts of each block's marked runs by their words, and the number of words of each language."""
    def is_marked(hashes, bits):
        places = _map_places(_part_of(hashes, parts), hashes, parts, map_bits)
        return (bits[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8)) & 1 == 1

    def run(batches):
        bits = marked.value
        for runs in _runs(batches, longest):
            n = len(runs.words.starts)
            if not n:
                continue
            words = _word_column(runs.block, runs.words).dictionary_encode()
            word_ids = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            totals = np.bincount(runs.word_lang, minlength=len(runs.langs))
            yield _counts(runs.langs, pa.nulls(len(totals), pa.string()), 0, totals)

            # Runs get ids step by step, from the ids of the run without its last word and of that word.
            ids, texts, langs = runs.word_lang.astype(np.int64), None, np.arange(len(runs.langs))
            open_runs = np.ones(n + longest, bool)  # where a marked run of the last size begins
            for size in range(1, longest + 1):
                starts, hashes = runs.starts[size - 1], runs.hashes[size - 1]
                inside = open_runs[starts] & (open_runs[starts + 1] if size > 1 else True)
                starts, hashes = starts[inside], hashes[inside]
                starts = starts[is_marked(hashes, bits)]
                if not len(starts):
                    break
                last = word_ids[starts + size - 1]
                keys, own, counts = np.unique(ids[starts] * len(words.dictionary) + last,
                                              return_inverse=True, return_counts=True)
                before, last = np.divmod(keys, len(words.dictionary))
                langs = langs[before]
                last_words = words.dictionary.take(pa.array(last))
                texts = last_words if texts is None else pc.binary_join_element_wise(
                    texts.take(pa.array(before)), last_words, pa.scalar(" ", pa.large_string()))
                yield _counts(runs.langs.take(pa.array(langs)), texts, size, counts)
                ids = np.zeros(n, np.int64)
                ids[starts] = own
                open_runs = np.zeros(n + longest, bool)
                open_runs[starts] = True
    return run


def _counts(langs: pa.Array, phrases: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [langs, phrases.cast(pa.string()), pa.array(np.full(len(counts), size, np.int32)), pa.array(counts.astype(np.int64))],
        names=["lang", "phrase", "size", "count"])


def _word_column(block: Block, words) -> pa.Array:
    """All words of a block, in lower case, as a column of their own."""
    taken = block.data[WORD[block.data]]
    upper = (taken >= 0x41) & (taken <= 0x5A)
    taken = np.where(upper, taken + np.uint8(32), taken)
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(words.starts), [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(taken.tobytes())])


def frequent_runs(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, text_column: str = "text",
                  lang_column: str = "lang", map_bits: int = MAP_BITS) -> DataFrame:
    """All runs of up to ``longest`` words with ``min_count`` occurrences in a language: lang, phrase, size, count.

    A row of size 0 without a phrase gives the number of words of each language.
    """
    texts = documents.select(F.col(f"`{text_column}`").cast("string").alias("text"),
                             F.col(f"`{lang_column}`").cast("string").alias("lang"))
    parts, marked = frequent_run_map(texts, min_count, longest, map_bits)
    shared = documents.sparkSession.sparkContext.broadcast(marked)
    counts = texts.mapInArrow(_exact_counts(longest, parts, map_bits, shared), COUNT_SCHEMA)
    return (counts.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))
            .where((F.col("size") == 0) | (F.col("count") >= min_count)))


# --- scores ------------------------------------------------------------------------------------

def _words(first: str, count: str) -> str:
    return f"array_join(slice(words, {first}, {count}), ' ')"


def scored_phrases(runs: DataFrame, max_inside_percent: int = MAX_INSIDE_PERCENT) -> DataFrame:
    """Phrases with their weakest cut: lang, phrase, a, l, r, n, score.

    A cut divides a phrase into two parts with l and r occurrences. Its score is
    twice the phrase's occurrences per occurrence of a part, times ``FULL_SCORE``.
    """
    found = runs.where("size > 0")
    phrases = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    parts = found.select("lang", F.col("phrase").alias("part"), F.col("count").alias("part_count"))
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), "words", "size",
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr(_words("1", "k")).alias("head"),
                       F.expr(_words("k + 1", "size - k")).alias("rest"))
    cuts = (cuts.join(parts.withColumnsRenamed({"part": "head", "part_count": "l"}), ["lang", "head"])
            .join(parts.withColumnsRenamed({"part": "rest", "part_count": "r"}), ["lang", "rest"]))
    score = F.expr(f"CAST({2 * FULL_SCORE} * CAST(a AS DECIMAL(20, 0)) AS DECIMAL(38, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select(
        "lang", "count", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "count", "words", "length", F.explode(
        F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("first"))
    inner = inner.groupBy("lang", F.expr(_words("first", "length")).alias("phrase")).agg(F.max("count").alias("longer"))
    own = F.coalesce(F.expr("CAST(longer AS DECIMAL(20, 0)) * 100") < F.expr(f"CAST(a AS DECIMAL(20, 0)) * {max_inside_percent}"),
                     F.lit(True))
    totals = runs.where("size = 0").select("lang", F.col("count").alias("n"))
    return (weakest.join(inner, ["lang", "phrase"], "left").where(own).join(totals, "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_phrases(scored: DataFrame, top: int = TOP) -> DataFrame:
    """The best phrases of each language, ranked from 1: by score, then occurrences, then the phrase itself."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    near = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
    ranked = near.where(F.col("place") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST,
                 max_inside_percent: int = MAX_INSIDE_PERCENT, top: int = TOP, text_column: str = "text",
                 lang_column: str = "lang", map_bits: int = MAP_BITS) -> DataFrame:
    """Collocations of each language of ``documents``, best first.

    Texts are lower-cased (A-Z) and divided into pieces at punctuation and line
    breaks, and those into words at spaces and tabs. Phrases of 2 to ``longest``
    words with ``min_count`` occurrences are scored by their weakest cut, unless a
    longer phrase holds nearly all their occurrences.

    Columns: lang, rank, phrase, a (occurrences), l and r (those of the parts at the
    weakest cut), n (words of the language), score.

    A null text is empty. A null language is "und". Repeated rows count repeatedly.
    Other columns play no part. An empty table gives an empty one.
    """
    folder = run_folder(documents.sparkSession, "phrases")
    frequent_runs(documents, min_count, longest, text_column, lang_column, map_bits).write.parquet(folder)
    return top_phrases(scored_phrases(documents.sparkSession.read.parquet(folder), max_inside_percent), top)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of each language over all documents."""
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
