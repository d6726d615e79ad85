"""Quality rules for single texts, among them repetition found with suffix arrays.

The suffixes of all texts of a block are sorted together by prefix doubling; a
text's own number is part of its words' values, so no match crosses texts.
Longest common prefixes of neighbours give the maximal repeated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words as w

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: A passage counts as repeated from this many words on.
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Longest passage that a text may hold twice, in words.
MAX_LONGEST_REPEAT = 60

RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "longest_repeat long, base_failed boolean, kept boolean")


def suffix_order(words: w.Words) -> np.ndarray:
    """Word positions sorted by the suffixes that begin there, each text's together."""
    n, rows = len(words.hashes), words.rows
    ends = words.first[rows + 1]
    values = w.mix(words.hashes + rows.astype(np.uint64) * np.uint64(w.BASE))
    order = np.argsort(values)
    fresh = np.append(True, values[order][1:] != values[order][:-1])[:n]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    single = fresh & np.append(fresh[1:], True)
    open_ = order[~single]
    length = 1
    while len(open_):
        # Sort each group of equal prefixes by the rank of what follows them.
        follows = open_ + length
        beyond = np.where(follows < ends[open_], rank[np.minimum(follows, n - 1)] + 1, 0)
        key = rank[open_] * (n + 1) + beyond
        by = np.argsort(key)
        open_, key = open_[by], key[by]
        old = key // (n + 1)
        place = np.arange(len(open_))
        first = np.append(True, key[1:] != key[:-1])
        group = np.append(True, old[1:] != old[:-1])
        rank[open_] = old + np.maximum.accumulate(np.where(first, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        open_ = open_[~(first & np.append(first[1:], True))]
        length *= 2
    out = np.empty(n, np.int64)
    out[rank] = np.arange(n)
    return out


def repeats(words: w.Words, least: int = REPEAT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the longest repeated passage at each word that begins one of ``least`` words."""
    n = len(words.hashes)
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order, rows = suffix_order(words), words.rows
    a, b = order[:-1], order[1:]
    sums = w.running_hash(words.hashes)
    room = words.first[rows + 1]
    limit = np.minimum(room[a] - a, room[b] - b)
    pairs = np.flatnonzero((rows[a] == rows[b]) & (limit >= least) & (words.hashes[a] == words.hashes[b]))
    a, b, limit = a[pairs], b[pairs], limit[pairs]
    same = w.range_hash(sums, a, a + least) == w.range_hash(sums, b, b + least)
    a, b, high = a[same], b[same], limit[same]
    low = np.full(len(a), least)
    while (low < high).any():  # longest common prefixes, all by one binary search
        middle = (low + high + 1) // 2
        same = w.range_hash(sums, a, a + middle) == w.range_hash(sums, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    longest = np.zeros(n, np.int64)
    longest[a] = low
    longest[b] = np.maximum(longest[b], low)
    starts = np.flatnonzero(longest)
    return starts, longest[starts]


def _duplicate_lines(block: w.Block, words: w.Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    text = np.searchsorted(block.offsets, starts, "right") - 1
    following = np.append(starts[1:], len(block.data))
    ends = following - (block.data[following - 1] == 0x0A)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    sums = w.running_hash(w.BYTE_VALUES[False][block.data])
    lines = w.mix(w.range_hash(sums, starts, ends) + text.astype(np.uint64) * np.uint64(w.BASE))
    distinct = np.unique(lines, return_index=True)[1]
    return np.bincount(text, minlength=block.rows) - np.bincount(text[distinct], minlength=block.rows)


def _apply(max_longest_repeat: int):
    def rules(batches):
        for batch in batches:
            for block in w.blocks(batch.column(1)):
                words = w.find_words(block)
                starts, lengths = repeats(words)
                n_words = words.counts
                n_repeat = w.per_text(words.first, w.covered(len(words.hashes), starts, starts + lengths))
                longest = np.zeros(block.rows, np.int64)
                np.maximum.at(longest, words.rows[starts], lengths)
                characters = (block.data & 0xC0) != 0x80
                failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    batch.column(0).slice(block.first_row, block.rows), n_words,
                    w.per_text(block.offsets, characters & w.NOT_SPACE[block.data]),
                    w.per_text(block.offsets, SYMBOLS[block.data]), _duplicate_lines(block, words), n_repeat, longest,
                    failed, ~failed & (longest <= max_longest_repeat))],
                    names=[x.split()[0] for x in RESULT.split(", ")])

    return rules


def apply_repetition_rules(documents: DataFrame, max_longest_repeat: int = MAX_LONGEST_REPEAT,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure each text and decide whether it is kept.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in passages
    of five or more words that the text repeats), longest_repeat (words), and:

    - base_failed: fewer than 10 words, or over 20 % of them in repeated passages
    - kept: neither that nor a repeated passage beyond ``max_longest_repeat`` words

    Words are what white space separates. A null or empty text has zeros and
    fails. Repeated rows each get their own row; other columns are not used.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(_apply(max_longest_repeat), RESULT)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return apply_repetition_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
