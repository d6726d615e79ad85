"""Removal of word windows that occur more than once in a corpus.

Every window of fixed length gets a Rabin-Karp hash. A shuffle by hash range
counts all hashes, and the repeated ones return to the texts they came from,
where overlapping windows merge into maximal ranges of words to remove.

Texts travel in blocks of about a thousand. A block sends each of its hashes at
most twice, whatever the number of copies it holds, sorted and packed by range,
so a passage that a third of all texts share costs little more than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words as w

#: Texts per block, in bytes.
TEXT_BLOCK = 4 << 20
#: Windows whose hashes one group of the count holds, on average.
WINDOWS_PER_RANGE = 1 << 21
BYTES_PER_WORD = 6

PACKED = "range long, block long, hashes binary, texts binary"
PACKED_ARROW = pa.schema([("range", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary()), ("texts", pa.binary())])


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit values as differences, byte by byte, which shuffle compression shortens well."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _is_in(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)] == values


def _send(window: int, ranges: int):
    """Blocks of texts to rows: the packed texts, and the block's hashes by hash range."""
    bounds = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)

    def send(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in w.blocks(batch.column(1), TEXT_BLOCK):
                own = batch.slice(block.first_row, block.rows)
                hashes = np.sort(w.windows(w.find_words(block), window)[1])
                third = np.zeros(len(hashes), bool)
                third[2:] = hashes[2:] == hashes[:-2]
                hashes = hashes[~third]
                cuts = np.append(np.searchsorted(hashes, bounds), len(hashes))
                filled = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array([-1 - number, *filled.tolist()], pa.int64()),
                    pa.array([number] * (len(filled) + 1), pa.int64()),
                    pa.array([None, *(pack_sorted(hashes[cuts[i]:cuts[i + 1]]) for i in filled)], pa.binary()),
                    pa.array([_packed(own)] + [None] * len(filled), pa.binary())], schema=PACKED_ARROW)
                number += 1

    return send


def _count(rows: pa.Table) -> pa.Table:
    """Of one hash range: to each block, those of its hashes that occur twice or more anywhere."""
    if rows["hashes"].null_count:
        return rows  # packed texts, on their way to the last step
    sent = [unpack_sorted(x) for x in rows["hashes"].to_pylist()]
    every = np.sort(np.concatenate(sent))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    del every
    found = [np.unique(x[_is_in(x, repeated)]) for x in sent]
    keep = [i for i, x in enumerate(found) if len(x)]
    return pa.table([rows["range"].take(keep), rows["block"].take(keep),
                     pa.array([pack_sorted(found[i]) for i in keep], pa.binary()),
                     pa.nulls(len(keep), pa.binary())], schema=PACKED_ARROW)


def _remove(window: int, id_type: pa.DataType):
    def remove(rows: pa.Table) -> pa.Table:
        packed = [x for x in rows["texts"].to_pylist() if x is not None]
        repeated = [unpack_sorted(x) for x in rows["hashes"].to_pylist() if x is not None]
        repeated = np.sort(np.concatenate(repeated)) if repeated else np.zeros(0, np.uint64)
        out = []
        for table in (pa.ipc.open_stream(x).read_all() for x in packed):
            (block,) = w.blocks(table.column(1), 1 << 62)
            words = w.find_words(block)
            starts, hashes = w.windows(words, window)
            starts = starts[_is_in(hashes, repeated)]
            gone = w.covered(len(words.hashes), starts, starts + window)
            out.append(pa.table({
                "doc_id": table.column(0).cast(id_type), "text": w.joined(block, words, ~gone).cast(pa.string()),
                "n_words": pa.array(words.counts, pa.int64()),
                "n_removed": pa.array(w.per_text(words.first, gone), pa.int64())}))
        return pa.concat_tables(out)

    return remove


def remove_repeated_windows(documents: DataFrame, window: int = 35, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Remove each word in a window of ``window`` words that also starts anywhere else.

    Words are what white space separates, compared as they are. "Anywhere else"
    includes the same text, and windows are judged on the input. Returns doc_id,
    text (the words that stay, one space between two), n_words and n_removed.

    A null or empty text gives an empty text and zeros. A text with fewer words
    than a window stays whole. A repeated row is a copy like any other. Other
    columns of ``documents`` are not used. Two different windows share a 64-bit
    hash with a probability of 2^-64.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, size // BYTES_PER_WORD // WINDOWS_PER_RANGE)
    return (texts.mapInArrow(_send(window, ranges), PACKED)
            .groupBy("range").applyInArrow(_count, PACKED)
            .groupBy("block").applyInArrow(_remove(window, pa.int64()), "doc_id long, text string, n_words long, n_removed long"))


def removed_window_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what removing repeated windows of 35 words leaves: word counts and a checksum of the text."""
    left = remove_repeated_windows(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
