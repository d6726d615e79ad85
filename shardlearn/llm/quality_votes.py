"""Text quality by a vote of labelled neighbours in a latent semantic space.

Terms are words and the shapes of neighbouring characters (letters, capitals,
digits, each sign), so that form counts as much as content. TF-IDF vectors of
labelled documents span the latent space; every document is compared with all
labelled ones, block by block, and the nearest vote with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words as w

#: Labelled documents that vote. With ``DIMENSIONS`` numbers each, they are small enough to broadcast.
LABELLED_DOCUMENTS = 4000
DIMENSIONS = 64
NEIGHBOURS = 15
#: Texts whose terms are counted together, at most.
BLOCK_ROWS = 1024
#: A prime, so that the remainder of three shapes side by side depends on each.
SHAPE_TERMS = 1531
WORD_TERMS = 448
#: Terms for words that repeat the one, two, three ... words before them.
REPEAT_TERMS = 16
TERMS = SHAPE_TERMS + WORD_TERMS + REPEAT_TERMS

SHAPES = np.arange(256, dtype=np.uint32)
SHAPES[w.LOWER] = SHAPES[0x80:] = ord("a")
SHAPES[w.UPPER] = ord("A")
SHAPES[0x30:0x3A] = ord("0")


@dataclass
class VoteModel:
    inverse_frequency: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    #: The score of texts without any term.
    empty: float


def term_counts(block: w.Block) -> np.ndarray:
    """How often each text of a block has each term."""
    found = []
    shapes = SHAPES[block.data]
    if len(shapes) > 2:
        text = np.repeat(np.arange(block.rows) * TERMS, np.diff(block.offsets))
        inside = text[:-2] == text[2:]
        groups = shapes[:-2] << np.uint32(16) | shapes[1:-1] << np.uint32(8) | shapes[2:]
        found.append((text[:-2] + groups % np.uint32(SHAPE_TERMS))[inside])
    words = w.find_words(block, fold=True)
    hashes, rows = words.hashes, words.rows * TERMS
    found.append(rows + SHAPE_TERMS + (hashes % np.uint64(WORD_TERMS)).astype(np.int64))
    for back in range(1, min(REPEAT_TERMS, len(rows))):
        same = np.flatnonzero((hashes[back:] == hashes[:-back]) & (rows[back:] == rows[:-back]))
        found.append(rows[same] + SHAPE_TERMS + WORD_TERMS + back)
    return np.bincount(np.concatenate(found), minlength=block.rows * TERMS).reshape(block.rows, TERMS)


def _document_frequency(batches):
    total, n = np.zeros(TERMS, np.int64), 0
    for batch in batches:
        for block in w.blocks(batch.column(0), block_rows=BLOCK_ROWS):
            total += (term_counts(block) > 0).sum(axis=0)
            n += block.rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, TERMS)), pa.array(np.append(n, total))], names=["term", "n"])


def _vectors(counts: np.ndarray, inverse_frequency: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts) * inverse_frequency
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit_quality_votes(documents: DataFrame, labels: DataFrame, n_documents: int = LABELLED_DOCUMENTS, id_column: str = "doc_id",
                      text_column: str = "text", label_column: str = "quality") -> VoteModel:
    """Prepare the vote: term frequencies over all documents, and vectors of a bounded sample of labelled ones.

    ``labels`` has ids of ``documents`` with labels 0 and 1; other labels are not
    used. The sample is drawn by a hash of the id. Ids are chosen before any text is
    read, so only the sample's texts leave their place. A null text counts as empty.
    Empty texts get the share of label 1 among labelled empty ones, or all labelled
    ones where these are few. Without labels, every text scores 0.5.
    """
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    frequency = np.zeros(TERMS + 1)
    for term, n in texts.mapInArrow(_document_frequency, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        frequency[term + 1] = n
    inverse = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 0.1
    own = F.col(f"`{id_column}`").cast("long").alias("doc_id")
    known = labels.select(own, F.col(f"`{label_column}`").cast("int").alias("label")).where("label IN (0, 1)")
    chosen = (documents.select(own).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label")
              .limit(n_documents).groupBy("doc_id").agg(F.max("label").alias("label")))
    sample = (documents.select(own, F.col(f"`{text_column}`").cast("string").alias("text"))
              .join(F.broadcast(chosen), "doc_id")  # n_documents rows at most
              .orderBy("doc_id", "text").limit(n_documents).select("text", "label").toArrow())
    label = sample["label"].to_numpy().astype(np.float32)
    counts = [term_counts(block) for block in w.blocks(sample["text"], block_rows=BLOCK_ROWS)]
    vectors = np.concatenate([np.zeros((0, TERMS))] + [_vectors(c, inverse) for c in counts])
    filled = vectors.any(axis=1)
    share = float(label.mean()) if len(label) else 0.5
    empty = (float(label[~filled].sum()) + share) / (np.count_nonzero(~filled) + 1)
    vectors, label = vectors[filled], label[filled]
    _, directions = np.linalg.eigh(vectors.T @ vectors)
    directions = directions[:, -DIMENSIONS:].astype(np.float32)
    return VoteModel(inverse, directions, _latent(vectors, directions), label, empty)


def _latent(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    found = vectors.astype(np.float32) @ directions
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def _vote(broadcast):
    def vote(batches):
        model: VoteModel = broadcast.value
        nearest = min(NEIGHBOURS, len(model.labels))
        for batch in batches:
            for block in w.blocks(batch.column(1), block_rows=BLOCK_ROWS):
                counts = term_counts(block)
                if not nearest:
                    yield _scores(batch, block, np.full(block.rows, model.empty))
                    continue
                likeness = _latent(_vectors(counts, model.inverse_frequency), model.directions) @ model.vectors.T
                who = np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]
                weight = np.maximum(np.take_along_axis(likeness, who, axis=1), 0) ** 8 + 1e-9
                score = (weight * model.labels[who]).sum(axis=1) / weight.sum(axis=1)
                yield _scores(batch, block, np.where(counts.any(axis=1), score, model.empty))

    return vote


def _scores(batch: pa.RecordBatch, block: w.Block, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.rows),
                                       pa.array(np.clip(score, 0, 1).astype(float))], names=["doc_id", "score"])


def vote_quality(documents: DataFrame, model: VoteModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts: doc_id and score (0 to 1, higher means that label 1 is likelier).

    A null text is empty, and empty texts have a score of their own. Repeated rows
    each get their own row; other columns are not used.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(_vote(documents.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of them, chosen by a checksum of the id, is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_votes(documents, labels.where(~held_out))
    return vote_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score",
                                                 (F.col("score") >= 0.5).cast("int").alias("predicted"))
