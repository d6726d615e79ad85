"""Fuzzy search for short license notices.

A notice with at most k edits, cut into k + 1 pieces, holds one piece unchanged
(the pigeonhole principle). Exact searches for the pieces locate candidates in a
whole block of texts at once; the regex library's bounded-error matching then
verifies the edits at each candidate and reports the span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words as w

#: Phrases that name a license by themselves, found word by word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wording of short notices (letters and digits only), their label and how many edits they may have.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    ("released under the mit license", "mit", 3),
    ("licensed under the apache license version 2 0", "apache", 4),
    ("licensed under the gnu general public license", "gpl", 4),
    ("this program is free software you can redistribute it and or modify it", "gpl", 6),
    ("redistribution and use in source and binary forms with or without modification", "bsd", 6),
    ("subject to the terms of the mozilla public license", "mpl", 4),
    ("licensed under cc by", "cc", 1),
    ("licensed under a creative commons attribution", "cc", 4),
]

NOTICE = "array<struct<label:string,start_word:long,end_word:long,edits:long>>"
RESULT = (f"doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          f"score double, notices {NOTICE}")
NOTICE_ARROW = pa.list_(pa.struct([("label", pa.string()), ("start_word", pa.int64()), ("end_word", pa.int64()), ("edits", pa.int64())]))


def pieces(notice: str, edits: int) -> list[tuple[int, bytes]]:
    """The notice cut into edits + 1 parts of nearly equal length, with their offsets."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


def _places(data: bytes, piece: bytes):
    at = data.find(piece)
    while at >= 0:
        yield at
        at = data.find(piece, at + 1)


class _Finder:
    def __init__(self, notices: list[tuple[str, str, int]]):
        self.notices = [(len(text), label, edits, pieces(text, edits),
                         regex.compile(rb"(?b)(?:%s){e<=%d}" % (text.encode(), edits))) for text, label, edits in notices]

    def find(self, texts: pa.Array) -> dict[int, dict[tuple[str, int, int], tuple[int, float]]]:
        """Per text with notices: (label, first byte, last byte) to edits and similarity."""
        _, offsets, buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
        data = buffer.to_pybytes() if buffer is not None else b""
        found: dict[int, dict] = {}
        for length, label, edits, parts, pattern in self.notices:
            # Candidates that lie closer than the edits allow are one and the same.
            starts = sorted({at - offset for offset, piece in parts for at in _places(data, piece)})
            last = None
            for start in starts:
                if last is not None and start <= last:
                    continue
                text = int(np.searchsorted(offsets, max(start + edits, 0), "right")) - 1
                text = min(text, len(texts) - 1)
                low = max(start - edits, int(offsets[text]))
                high = min(start + length + 2 * edits, int(offsets[text + 1]))
                match = pattern.search(data, low, high)
                if match:
                    n = sum(match.fuzzy_counts)
                    span = (label, match.start() - int(offsets[text]), match.end() - int(offsets[text]))
                    found.setdefault(text, {})[span] = (n, 1 - n / length)
                    last = match.start() + edits
        return found


def _phrase_places(words: w.Words, phrase: str) -> np.ndarray:
    hashes = np.array([w.hash_of(x) for x in phrase.split()], np.uint64)
    at = np.flatnonzero(words.hashes == hashes[0])
    at = at[at + len(hashes) <= words.first[words.rows[at] + 1]]
    for i, value in enumerate(hashes):
        at = at[words.hashes[at + i] == value]
    return at


def _scan(notices: list[tuple[str, str, int]]):
    lower = np.arange(256, dtype=np.uint8)
    lower[w.UPPER] = lower[w.LOWER]

    def scan(batches):
        finder = _Finder(notices)
        for batch in batches:
            for block in w.blocks(batch.column(1)):
                words = w.find_words(block, w.ALPHANUMERIC, fold=True)
                n_base, base = np.zeros(block.rows, np.int64), [set() for _ in range(block.rows)]
                first, last = np.full(block.rows, np.iinfo(np.int64).max), np.full(block.rows, -1)
                for phrase, label in PHRASES.items():
                    at = _phrase_places(words, phrase)
                    rows = words.rows[at]
                    place = at - words.first[rows]
                    n_base += np.bincount(rows, minlength=block.rows)
                    np.minimum.at(first, rows, place)
                    np.maximum.at(last, rows, place)
                    for row in np.unique(rows):
                        base[row].add(label)
                plain = w.joined(w.Block(0, lower[block.data], block.offsets), words)
                labels, score = [set(x) for x in base], (n_base > 0).astype(float)
                spans: list[list[dict]] = [[] for _ in range(block.rows)]
                for row, found in finder.find(plain).items():
                    text = plain[row].as_buffer().to_pybytes()
                    for (label, start, end), (edits, similarity) in sorted(found.items(), key=lambda x: x[0][1:]):
                        labels[row].add(label)
                        score[row] = max(score[row], similarity)
                        begin = text.count(b" ", 0, start + (text[start:start + 1] == b" "))
                        spans[row].append({"label": label, "start_word": begin, "edits": edits,
                                           "end_word": text.count(b" ", 0, end - (text[end - 1:end] == b" ")) + 1})
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first_row, block.rows), pa.array(words.counts), pa.array(n_base),
                    pa.array(first, mask=n_base == 0), pa.array(last, mask=n_base == 0),
                    pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x)) for x in labels]),
                    pa.array(score), pa.array(spans, NOTICE_ARROW)],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"])

    return scan


def find_license_notices(documents: DataFrame, notices: list[tuple[str, str, int]] = NOTICES,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find license phrases and notices, the latter with up to a given number of edits.

    ``notices`` lists (wording, label, most edits); the wording has lower-case
    ASCII words with one space between them. Texts are compared without case
    (A-Z), line breaks and punctuation. Returns per document:

    - n_words; words are runs of letters, digits and characters beyond ASCII
    - n_base, first_word, last_word, base_labels: places of the exact phrases in ``PHRASES``
    - notices: label, word range and edits of each notice found
    - labels: all labels, sorted and joined by commas; score: the best similarity, 1 for a phrase

    A null or empty text has zeros, nulls and empty labels. Repeated rows each
    get their own row; other columns are not used.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(_scan(notices), RESULT)


def document_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return find_license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
