"""Token-id files: Parquet with one list of ids per document.

Ids are dictionary-encoded and bit-packed; the ascending document ids are
delta-encoded. Row groups and pages have fixed limits, and each page's value
range is in the page index, so a reader that wants a few documents, or only
their metadata, reads little more than that.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from . import words as w

#: Bytes of words and their ids that a worker process remembers before it starts afresh.
REMEMBERED_BYTES = 96 << 20
#: What Python takes for a remembered word beside its own bytes and those of its ids.
WORD_OVERHEAD = 160

#: Bytes of text whose distinct words are looked up together.
TEXT_BLOCK = 1 << 20

LATIN = "A-Za-zÀ-ÖØ-öø-įı-ſ"
#: Words of Latin letters, digits and ASCII signs, but for contractions and the brackets of special tokens.
PLAIN = re.compile(f"[!-&(-;=-~{LATIN}]+")
LETTERS = re.compile(f"[{LATIN}]+")
PARTS = re.compile(f"[{LATIN}]+|[^{LATIN}]+")

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
}


class WordTokens(dict):
    """Ids of words, as bytes, each tokenized when it is first met.

    White space never belongs to a token, so equal words have equal ids. Letters
    and punctuation don't share tokens either, apart from contractions, so plain
    words are put together from parts, which are remembered like words of their own.
    """

    _of_file: dict[str, WordTokens] = {}

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.remembered = 0
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        upper = string.ascii_uppercase
        self.folds = self._prepared(upper) == self._prepared(upper.lower())
        # What the model gets to see for each letter, if it sees runs of letters whole.
        letters = [c for c in map(chr, range(0x180)) if LETTERS.fullmatch(c)]
        seen = {c: self._prepared(c) for c in letters}
        whole = self._prepared("".join(letters)) == ["".join(x[0] for x in seen.values() if x)]
        self.letters = {ord(c): x[0] for c, x in seen.items()} if whole else None
        #: First bytes of added tokens, which are matched with case.
        self.openings = np.zeros(256, bool)
        self.openings[[x.content.encode()[0] for x in self.tokenizer.get_added_tokens_decoder().values()]] = True

    def _prepared(self, text: str) -> list[str]:
        """The strings that the model would get for a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    @classmethod
    def of(cls, tokenizer_file: str) -> WordTokens:
        """Kept from task to task of a worker process."""
        if tokenizer_file not in cls._of_file:
            cls._of_file[tokenizer_file] = cls(tokenizer_file)
        return cls._of_file[tokenizer_file]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        parts = PARTS.findall(text) if not LETTERS.fullmatch(text) and PLAIN.fullmatch(text) else ()
        ids = b"".join([self[x.encode()] for x in parts]) if len(parts) > 1 else self._tokenize(text)
        self.remembered += len(word) + len(ids) + WORD_OVERHEAD
        if self.remembered > REMEMBERED_BYTES:
            self.clear()
            self.remembered = 0
        self[word] = ids
        return ids

    def _tokenize(self, text: str) -> bytes:
        if self.letters and LETTERS.fullmatch(text):
            ids = [x.id for x in self.model.tokenize(text.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def _fold(block: w.Block, openings: np.ndarray) -> tuple[w.Words, bytes]:
    """Words and bytes of a block without case, but with case in words that hold one of the bytes ``openings``."""
    words = w.find_words(block, fold=True)
    data = np.frombuffer(block.data.tobytes().lower(), np.uint8)
    cased = np.unique(np.searchsorted(words.starts, np.flatnonzero(openings[block.data]), "right") - 1)
    if len(cased):
        sizes = words.ends[cased] - words.starts[cased]
        ends = np.cumsum(sizes)
        own = np.repeat(words.starts[cased] - ends + sizes, sizes) + np.arange(ends[-1])
        data = data.copy()
        data[own] = block.data[own]
        words.hashes[cased] = w.range_hash(w.running_hash(w.BYTE_VALUES[False][data[own]]), ends - sizes, ends)
    return words, data.tobytes()


def _encode(tokenizer_file: str, end_id: int):
    def encode(batches):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        known = WordTokens.of(tokenizer_file)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for block in w.blocks(batch.column(1), TEXT_BLOCK):
                words, data = _fold(block, known.openings) if known.folds else (w.find_words(block), block.data.tobytes())
                _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
                found = [known[data[a:b]] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                # The end id is one more word, which closes each text.
                lengths = np.append(np.fromiter(map(len, found), np.int64, len(found)) // 4, 1)
                ids = np.frombuffer(b"".join(found) + end, np.int32)
                word = np.insert(word, words.first[1:], len(found))
                upto = np.cumsum(lengths[word])
                shift = (np.cumsum(lengths) - lengths)[word] - (upto - lengths[word])
                ids = ids[np.repeat(shift, lengths[word]) + np.arange(upto[-1])]
                offsets = np.append(0, upto[words.first[1:] + np.arange(block.rows)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                own = batch.slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays([own.column(0), tokens, own.column(2)], names=["doc_id", "tokens", "metadata"])

    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      id_column: str = "doc_id", text_column: str = "text", order_column: str | None = None) -> None:
    """Tokenize whole texts and write them in ascending order of their ids, or of ``order_column`` (of integers).

    The files hold doc_id, tokens (array<int>, with ``end_id`` after each text)
    and metadata: a struct of all other columns, under their own names. The
    tokenizer must split at white space and drop it, and add no other tokens.

    A null or empty text has the end id alone. Without ``order_column``, repeated
    ids stay side by side in one file, and null ids come first.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (id_column, text_column)]
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                            F.struct(*(others or [F.lit(True).alias("present")])).alias("metadata"))
    schema = rows.select("doc_id", F.array(F.lit(0)).alias("tokens"), "metadata").schema
    order = f"metadata.`{order_column}`" if order_column else "doc_id"
    (rows.repartitionByRange(order).sortWithinPartitions(order).mapInArrow(_encode(tokenizer_file, end_id), schema)
     .write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files; Spark reads only the columns and pages that a query needs."""
    return spark.read.parquet(path)


def _checksum(batches):
    for batch in batches:
        tokens = batch.column(4)
        offsets, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                                         names=["doc_id", "file", "row", "place", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, path: str, order_column: str | None = None) -> DataFrame:
    """Read token files back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    ``order_column`` must be that of ``write_token_files``.
    """
    order = f"metadata.`{order_column}`" if order_column else "doc_id"
    stored = read_token_files(spark, path).select("doc_id", F.col("_metadata.file_path").alias("file"),
                                                  F.col("_metadata.row_index").alias("row"), F.col(order).cast("long").alias("place"), "tokens")
    rows = stored.mapInArrow(_checksum, "doc_id long, file string, row long, place long, n_tokens long, ids_crc32 long")
    within = rows.withColumn("upto", F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")))
    # One row per file: the order of files is that of their ids.
    files = within.groupBy("file").agg(F.min("place").alias("least"), F.max("upto").alias("ids"))
    before = F.sum("ids").over(Window.orderBy(F.col("least").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return within.join(files, "file").select(
        "doc_id", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files with the tokenizer in ``TOKENIZER_DIR``, and index what was written."""
    path = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_file_index(spark, path)
