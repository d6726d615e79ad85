"""Language of every word by a linear-chain conditional random field.

A word's features are itself (a lexicon), its affixes and inner letter groups;
learned transitions carry the language from word to word, and forward-backward
gives each word's probabilities. So text that switches languages is labelled
piece by piece, and a document's language is the one with most of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words as w

#: Labelled documents that the model is fitted on, about as many of each language.
TRAINING_DOCUMENTS = 600
#: Feature weights per language.
FEATURES = 1 << 17
#: Words per chain; a longer text is labelled in chains of this length.
CHAIN_WORDS = 128
#: Mean words between switches of language in training chains, which are made of pieces of the labelled texts.
SWITCH_WORDS = 24
ROUNDS = 12
STEP = 0.5
UNKNOWN = "und"

RUNS = "array<struct<lang:string,start_word:int,end_word:int>>"
RESULT = f"doc_id long, lang_pred string, score double, runs {RUNS}"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(block: w.Block, words: w.Words) -> np.ndarray:
    """Feature numbers of each word: lexicon, prefixes and suffixes of 1 to 3 bytes, two inner groups."""
    sums = w.running_hash(w.BYTE_VALUES[True][block.data])
    starts, ends = words.starts, words.ends
    parts = [words.hashes]
    for size in (1, 2, 3):
        parts.append(w.range_hash(sums, starts, np.minimum(starts + size, ends)))
        parts.append(w.range_hash(sums, np.maximum(ends - size, starts), ends))
    for skip in (1, 3):
        parts.append(w.range_hash(sums, np.minimum(starts + skip, ends), np.minimum(starts + skip + 3, ends)))
    out = np.empty((len(starts), len(parts)), np.int32)
    for i, hashes in enumerate(parts):
        out[:, i] = w.mix(hashes + np.uint64(i)) % np.uint64(FEATURES)
    return out


def emission_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Each word's score for each language, without what came before and after."""
    scores = np.zeros((len(features), weights.shape[1]), np.float32)
    for column in features.T:
        scores += weights[column]
    return scores


def chains(first: np.ndarray, length: int = CHAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of chains of up to ``length`` words, longest first; none passes from text to text."""
    counts = np.diff(first)
    per_text = -(-counts // length)
    text = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = first[text] + number * length
    lengths = np.minimum(first[text + 1] - starts, length)
    order = np.argsort(-lengths, kind="stable")
    return starts[order], lengths[order]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray,
                     lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected number of each transition."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    ahead = np.empty_like(local)
    alive = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths.max(initial=0)) + 1)]
    for t in range(len(alive) - 1):
        at = starts[:alive[t]] + t if t else starts
        now = local[at] * (ahead[at - 1] @ move) if t else local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    behind = np.ones_like(local)
    expected = np.zeros_like(transitions)
    for t in range(len(alive) - 2, 0, -1):
        at = starts[:alive[t]] + t
        later = local[at] * behind[at]
        back = later @ move.T
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
        total = (ahead[at - 1] * back).sum(axis=1, keepdims=True)
        expected += (ahead[at - 1] / total).T @ later * move
    both = ahead * behind
    return both / np.maximum(both.sum(axis=1, keepdims=True), 1e-30), expected


def _switching(first: np.ndarray, labels: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of labelled texts in random order, as word positions and their labels."""
    cuts = np.flatnonzero(random.random(first[-1]) < 1 / SWITCH_WORDS)
    cuts = np.unique(np.concatenate([first, cuts]))
    pieces = random.permutation(len(cuts) - 1)
    sizes = np.diff(cuts)[pieces]
    order = np.repeat(cuts[pieces] - (np.cumsum(sizes) - sizes), sizes) + np.arange(first[-1])
    return order, np.repeat(labels, np.diff(first))[order]


def fit_language_model(labelled: DataFrame, n_documents: int = TRAINING_DOCUMENTS, id_column: str = "doc_id",
                       text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Fit the model on a bounded sample of texts with a known language.

    The sample is drawn by a hash of the id, so that each language gets about the
    same number of documents. Rows without text or language are not used. Without
    any labelled text, every text with letters is taken for one language, ``und``.
    """
    rows = labelled.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                           F.col(lang_column).cast("string").alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast("double") * F.col("count")
    chosen = (rows.select("doc_id", "lang").join(rows.groupBy("lang").count(), "lang").orderBy(share, "doc_id")
              .limit(n_documents).select("doc_id").distinct())
    sample = rows.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "lang").toArrow()
    if not len(sample):
        return LanguageModel([UNKNOWN], np.zeros((FEATURES, 1), np.float32), np.zeros((1, 1)))
    languages = sorted(set(sample["lang"].to_pylist()))
    features, counts = [], []
    for block in w.blocks(sample["text"]):  # block by block, which bounds the memory that byte arrays take
        words = w.find_words(block, w.ALPHANUMERIC, fold=True)
        features.append(word_features(block, words))
        counts.append(words.counts)
    features, first = np.concatenate(features), np.append(0, np.cumsum(np.concatenate(counts)))
    label = np.array([languages.index(x) for x in sample["lang"].to_pylist()])
    k, n = len(languages), len(features)
    weights, transitions = np.zeros((FEATURES, k), np.float32), np.zeros((k, k))
    if k == 1 or not n:
        return LanguageModel(languages, weights, transitions)
    order, truth = _switching(first, label, np.random.default_rng(0))
    features = features[order]
    starts, lengths = chains(np.array([0, n]))
    follows = np.setdiff1d(np.arange(n), starts)
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[follows - 1], truth[follows]), 1)
    squares, move_squares = np.full((FEATURES, k), 1e-6, np.float32), np.full((k, k), 1e-6)
    for _ in range(ROUNDS):
        error, expected = forward_backward(emission_scores(weights, features), transitions, starts, lengths)
        error *= -1
        error[np.arange(n), truth] += 1
        slope = np.zeros_like(weights)
        for column in features.T:
            for i in range(k):
                slope[:, i] += np.bincount(column, error[:, i], FEATURES)
        squares += slope ** 2
        weights += (STEP * slope / np.sqrt(squares)).astype(np.float32)
        move_slope = seen - expected
        move_squares += move_slope ** 2
        transitions += STEP * move_slope / np.sqrt(move_squares)
    return LanguageModel(languages, weights, transitions)


def _tag(broadcast):
    def tag(batches):
        model: LanguageModel = broadcast.value
        k = len(model.languages)
        names = np.array([*model.languages, UNKNOWN], object)
        ascii_letters = np.zeros(256, bool)
        ascii_letters[w.UPPER] = ascii_letters[w.LOWER] = True
        for batch in batches:
            for block in w.blocks(batch.column(1)):
                words = w.find_words(block, w.ALPHANUMERIC, fold=True)
                scores = emission_scores(model.weights, word_features(block, words))
                found, _ = forward_backward(scores, model.transitions, *chains(words.first))
                total = np.stack([w.per_text_sum(words.first, found[:, i]) for i in range(k)], axis=1)
                best = total.argmax(axis=1)
                score = total[np.arange(block.rows), best] / np.maximum(words.counts, 1)
                lettered = w.per_text(block.offsets, ascii_letters[block.data]) > 0
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, block.text(i)))
                best, score = np.where(lettered, best, k), np.where(lettered, np.clip(score, 0, 1), 0.0)
                label, rows = found.argmax(axis=1), words.rows
                begins = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (rows[1:] != rows[:-1]))[:len(label)])
                ends = np.append(begins[1:], len(label))
                offset = words.first[rows[begins]]
                runs = pa.StructArray.from_arrays([
                    pa.array(names[label[begins]], pa.string()), pa.array((begins - offset).astype(np.int32)),
                    pa.array((ends - offset).astype(np.int32))], names=["lang", "start_word", "end_word"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first_row, block.rows), pa.array(names[best], pa.string()), pa.array(score.astype(float)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first).astype(np.int32)), runs)],
                    names=["doc_id", "lang_pred", "score", "runs"])

    return tag


def tag_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Label the words of whole texts with their languages.

    Returns doc_id, lang_pred (the language with most probability over all
    words), score (its share, 0 to 1) and runs (language, first and last word of
    each stretch; the end is not included). Words are runs of letters, digits and
    characters beyond ASCII. A text that is null or has no letter is ``und`` with
    score 0. Repeated rows each get their own row; other columns are not used.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(_tag(documents.sparkSession.sparkContext.broadcast(model)), RESULT)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, chosen by a checksum of the id, is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(documents.where(~held_out))
    return tag_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runs")
