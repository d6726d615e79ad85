"""Words, word hashes and window hashes of many texts at once.

Tasks get texts as Arrow columns. The functions here work on the bytes of a
whole block of texts with NumPy, so no Python code runs per word. UTF-8 keeps
ASCII bytes for ASCII characters, which makes classes of bytes exact classes of
characters for the word rules below.

Hashes are polynomials modulo 2^64 over random values, followed by a mixing
step. They depend only on the bytes of a word, never on the process or machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

UPPER = slice(ord("A"), ord("Z") + 1)
LOWER = slice(ord("a"), ord("z") + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold:
        values[UPPER] = values[LOWER]
    return values


BYTE_VALUES = {fold: _byte_values(fold) for fold in (False, True)}

#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
for _part in (slice(0x30, 0x3A), UPPER, LOWER, slice(0x80, 0x100)):
    ALPHANUMERIC[_part] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers["up"]) < n:
        size = 1 << int(n - 1).bit_length()
        for name, base in (("up", BASE), ("down", INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` takes the hash of any range."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end), equal for equal contents anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Texts that lie one after another in ``data``; text i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> str:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes().decode("utf-8", "replace")


@dataclass
class Words:
    """Words of a block: byte ranges, hashes, and where each text's words begin in these arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int | None = None) -> Iterator[Block]:
    """Cut a column of texts into blocks, of at most ``block_rows`` texts. A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts), row + (block_rows or len(texts)))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def find_words(block: Block, word_bytes: np.ndarray = NOT_SPACE, fold: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` in each text; ``fold`` hashes A-Z like a-z."""
    data, offsets = block.data, block.offsets
    inside = word_bytes[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    begins[offsets[filled]] = inside[offsets[filled]]
    finishes[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = range_hash(running_hash(BYTE_VALUES[fold][data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def hash_of(word: str, fold: bool = False) -> int:
    """The hash that ``find_words`` gives to this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    ends = np.array([len(data)])
    return int(range_hash(running_hash(BYTE_VALUES[fold][data]), np.array([0]), ends)[0])


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all windows of ``size`` consecutive words of one text."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.flatnonzero(np.arange(n) + size <= np.repeat(words.first[1:], words.counts))
    return starts, range_hash(running_hash(words.hashes), starts, starts + size)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges [start, end)."""
    change = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(ends, minlength=n + 1)[:n + 1]
    return np.cumsum(change[:n]) > 0


def per_text(first: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` over each text's part, which begins at ``first``."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def joined(block: Block, words: Words, keep: np.ndarray | None = None) -> pa.Array:
    """Each text's words (those to keep), with one space between two words."""
    keep = np.ones(len(words.starts), bool) if keep is None else keep
    rows = words.rows[keep]
    starts, ends = words.starts[keep], words.ends[keep]
    data = np.append(block.data, np.uint8(0x20))
    taken = np.zeros(len(data) + 1, np.int8)
    taken[starts] += 1
    taken[ends] -= 1
    taken = np.cumsum(taken[:-1], dtype=np.int8) > 0
    # The byte after a word separates it from the text's next kept word.
    between = ends[:-1][rows[1:] == rows[:-1]]
    taken[between] = True
    data[between] = 0x20
    offsets = np.concatenate([[0], np.cumsum(taken)])[block.offsets]
    return pa.Array.from_buffers(pa.large_string(), block.rows, [
        None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data[taken].tobytes())])


def binary_rows(values: np.ndarray) -> pa.Array:
    """Each row of a two-dimensional array as one binary value."""
    width = values.shape[1] * values.itemsize
    offsets = np.arange(len(values) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(values), [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())])


def array_rows(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """The reverse of ``binary_rows`` for a column whose values all have the same width."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), dtype).reshape(len(parts), -1)


def per_text_sum(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of real values over each text's part, which begins at ``first``."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]
