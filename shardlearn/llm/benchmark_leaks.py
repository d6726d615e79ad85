"""Benchmark passages in training documents, found by their rarest words.

A document holds an item if most of the item's words stand there in order, and
most of its last part, which holds the answer. So few words may be missing that
some of the item's rarest ones must be there. Places with enough of those are
found through an index of the benchmark, and only they are checked word by word,
by the longest common subsequence. No item is lost on the way, however long it
is, however many there are, and however many documents hold it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words as w

#: Hashed words whose documents are counted. Equal numbers for different words cost time, not a wrong result.
TERMS = 1 << 15
#: Words in at most this share of documents are all looked up; others only if an item has too few of these.
RARE_SHARE = 0.01
#: Share of the words to be found that must be key words: more look up commoner words, fewer leave more places to check.
KEY_SHARE = 0.3
#: Share of an item's words, and of its last part's, that a document must hold in order.
MIN_COMMON = 0.7
ANSWER_SHARE = 0.25
#: Items of so many words or fewer must stand in a document as they are.
VERBATIM_WORDS = 5
#: A longer item's words may be spread over twice its length, or over so many words more than it has.
MORE_WORDS = 16
#: Items per pass over the documents; their words are broadcast.
ITEMS_PER_PASS = 20_000

RESULT = "doc_id long, item_id long, similarity double, common double, start_word long"


def _terms(words: w.Words) -> np.ndarray:
    return (words.hashes % np.uint64(TERMS)).astype(np.int64)


def _find(block: w.Block) -> w.Words:
    return w.find_words(block, w.ALPHANUMERIC, fold=True)


def _document_frequency(batches):
    total, n = np.zeros(TERMS, np.int64), 0
    for batch in batches:
        for block in w.blocks(batch.column(0)):
            words = _find(block)
            pairs = np.unique(words.rows * TERMS + _terms(words))
            total += np.bincount(pairs % TERMS, minlength=TERMS)
            n += block.rows
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, seen)), pa.array(np.append(n, total[seen]))], names=["term", "n"])


def inverse_frequencies(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """Weight of each term from the number of documents that have it; above 0 also for one that all have."""
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    frequency = np.zeros(TERMS + 1)
    for term, n in texts.mapInArrow(_document_frequency, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        frequency[term + 1] = n
    total, frequency = frequency[0], frequency[1:]
    return np.log((total + 1) / (frequency + 0.5))


@dataclass
class Items:
    """Benchmark items, and an index from their key words to them.

    A text that holds item i has ``key_hits[i]`` of its key words or more within ``spans[i]`` words.
    """

    ids: list[int]
    words: list[np.ndarray]
    weights: list[np.ndarray]
    needed: np.ndarray
    spans: np.ndarray
    key_hits: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    items: np.ndarray


def index_items(ids: list[int], words: w.Words, weights: np.ndarray) -> Items:
    """``words`` holds a text for each of ``ids``; ``weights`` are those of all terms."""
    counts = words.counts
    needed = np.array([_needed(n) for n in counts.tolist()], np.int64)
    own_weights = weights[_terms(words)]
    # Rarest words of each item first.
    order = np.lexsort((-own_weights, words.rows))
    rank = np.arange(len(order)) - np.repeat(words.first[:-1], counts)
    rare = w.per_text(words.first, own_weights >= -math.log(RARE_SHARE))
    n_keys = np.maximum(counts - needed + np.maximum(1, (KEY_SHARE * needed).astype(int)), rare)
    chosen = order[rank < np.repeat(n_keys, counts)]
    pairs = np.unique(np.rec.fromarrays([words.hashes[chosen], words.rows[chosen]], names="word,item"))
    keys, first = np.unique(pairs["word"], return_index=True)
    spans = np.where(counts <= VERBATIM_WORDS, counts, np.maximum(2 * counts, counts + MORE_WORDS))
    cut = lambda values: [values[a:b] for a, b in zip(words.first, words.first[1:])]
    return Items(ids, cut(words.hashes), cut(own_weights), needed, spans,
                 n_keys - (counts - needed), keys, np.append(first, len(pairs)), pairs["item"])


def _needed(n: int) -> int:
    """How many of ``n`` words must be found."""
    return n if n <= VERBATIM_WORDS else math.ceil(MIN_COMMON * n - 1e-9)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and the first 0, 1, 2, ... words of ``b``."""
    best = np.zeros(len(b) + 1, np.int64)
    for word in a:
        best[1:] = np.maximum(best[1:], best[:-1] + (b == word))
        best = np.maximum.accumulate(best)
    return best


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    return int(_common(a, b)[-1])


def likely_places(words: w.Words, items: Items) -> np.ndarray:
    """Rows (text, item, first word, end) of stretches with enough key words; whatever holds an item lies in one of them."""
    if not len(items.keys) or not len(words.hashes):
        return np.zeros((0, 4), np.int64)
    key = np.minimum(np.searchsorted(items.keys, words.hashes), len(items.keys) - 1)
    at = np.flatnonzero(items.keys[key] == words.hashes)
    key = key[at]
    counts = items.first[key + 1] - items.first[key]
    item = items.items[np.repeat(items.first[key] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    at = np.repeat(at, counts)
    order = np.argsort(item * len(words.hashes) + at)
    item, at = item[order], at[order]
    text, span = words.rows[at], items.spans[item]
    last = np.arange(len(at)) + items.key_hits[item] - 1
    inside = last < len(at)
    last = np.where(inside, last, 0)
    enough = np.flatnonzero(inside & (item[last] == item) & (text[last] == text) & (at[last] - at < span))
    text, item, at, span = text[enough], item[enough], at[enough], span[enough]
    # Stretches are two spans long and begin a span apart, so one of them holds all of a match that begins up to a span before.
    number = (at - words.first[text]) // span
    found = np.concatenate([np.stack([text, item, x], axis=1) for x in (np.maximum(number - 1, 0), number)])
    text, item, number = np.unique(found, axis=0).T
    begin = words.first[text] + number * items.spans[item]
    return np.stack([text, item, begin, np.minimum(begin + 2 * items.spans[item], words.first[text + 1])], axis=1)


def _search(broadcast):
    def search(batches):
        items = broadcast.value
        for batch in batches:
            for block in w.blocks(batch.column(1)):
                words = _find(block)
                best: dict[tuple[int, int], tuple] = {}
                for text, item, low, high in likely_places(words, items).tolist():
                    own, near = items.words[item], words.hashes[low:high]
                    if np.isin(near, own).sum() < items.needed[item]:
                        continue
                    if len(own) <= VERBATIM_WORDS:
                        places = np.flatnonzero((np.lib.stride_tricks.sliding_window_view(near, len(own)) == own).all(axis=1))
                        if len(places):
                            found = (1.0, 1.0, low + int(places[0]) - int(words.first[text]))
                            best[text, item] = min(best.get((text, item), found), found)
                        continue
                    # From the end, so that the latest start of the longest match is known.
                    common = _common(own[::-1], near[::-1])
                    answer = own[-max(1, round(len(own) * ANSWER_SHARE)):]
                    if common[-1] >= items.needed[item] and common_words(answer, near) >= MIN_COMMON * len(answer):
                        start = high - int(np.searchsorted(common, common[-1])) - int(words.first[text])
                        weights = items.weights[item]
                        found = (int(common[-1]) / len(own), float(weights[np.isin(own, near)].sum() / weights.sum()), start)
                        best[text, item] = max(best.get((text, item), found), found)
                if best:
                    doc_ids = batch.column(0)
                    rows = [(doc_ids[block.first_row + text].as_py(), items.ids[item], similarity, common, start)
                            for (text, item), (common, similarity, start) in sorted(best.items())]
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                        zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))],
                        names=["doc_id", "item_id", "similarity", "common", "start_word"])

    return search


def find_benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with edits; items of up to five words count only verbatim.

    Returns a row per document and item found: doc_id, item_id, similarity (share
    of the item's words found, rare words weighing more), common (share of its words
    found in order) and start_word. Words are runs of letters, digits and characters beyond ASCII,
    without case. Documents without a leak, null and empty texts have no row, nor
    have items without words. Repeated rows of either table give repeated rows;
    other columns are not used.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    items = benchmark.select(F.col(item_column).cast("long").alias("item_id"),
                             F.col(item_text_column).cast("string").alias("text")).where("text IS NOT NULL")
    passes = -(-items.count() // ITEMS_PER_PASS)
    if not passes:
        return spark.createDataFrame([], RESULT)
    weights = inverse_frequencies(texts)
    found = []
    for number in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        (block,) = list(w.blocks(some["text"], 1 << 62)) or [None]
        if block is None:
            continue
        some_items = index_items(some["item_id"].to_pylist(), _find(block), weights)
        found.append(texts.mapInArrow(_search(spark.sparkContext.broadcast(some_items)), RESULT))
    return reduce(DataFrame.unionByName, found)


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark table."""
    return find_benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
