"""Operators on single texts: licenses, languages, quality, tokens, mixing and benchmark leaks."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shardlearn.llm import benchmark_leaks, language_tagging, license_notices, quality_votes, source_mixing, token_files

from .texts import documents, no_documents, sentence


def test_license_phrases_and_notices(spark):
    table = spark.createDataFrame([
        (1, "See the MIT  license. The mit\nLicense!"), (2, "Licensd under the Apache Licence, Version 2.0"),
        (3, "x # Permission is hereby granted, free of charge,\n# to any person obtaining a copy"), (4, "limit license"),
        (5, None), (6, ""), (7, "GNU General Public License"), (7, "GNU General Public License")], "doc_id long, text string")
    rows = license_notices.find_license_notices(table).orderBy("doc_id").collect()
    found = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows]
    assert found == [
        (1, 7, 2, 2, 5, "mit", "mit"), (2, 8, 0, None, None, "", "apache"), (3, 14, 0, None, None, "", "mit"),
        (4, 2, 0, None, None, "", ""), (5, 0, 0, None, None, "", ""), (6, 0, 0, None, None, "", ""),
        (7, 4, 1, 1, 1, "gpl", "gpl"), (7, 4, 1, 1, 1, "gpl", "gpl")]
    assert [tuple(n) for n in rows[1].notices] == [("apache", 0, 8, 2)]
    assert [tuple(n) for n in rows[2].notices] == [("mit", 1, 14, 0)]
    assert license_notices.find_license_notices(no_documents(spark)).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["it's we'll 'tis", "a<|endoftext|>b", "a<|ENDOFTEXT|>b <|EndOfText|> <B>Bold</B>", "İstanbul ŉ ²x ﬁ ΑΣ.", "\x1c\x1d a", "12ab x_y-z... «été» é"]
    table = documents(spark).unionByName(
        spark.createDataFrame([(1000 + i, x) for i, x in enumerate(odd)], "doc_id long, text string"), allowMissingColumns=True)
    token_files.write_token_files(table, f"{scratch}/tokens", path)
    start, expected = 0, []
    for r in sorted(table.collect(), key=lambda r: r.doc_id):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_file_index(spark, f"{scratch}/tokens").collect())) == expected
    stored = token_files.read_token_files(spark, f"{scratch}/tokens")
    assert stored.where("metadata.source = 'b'").count() == table.where("source = 'b'").count()
    token_files.write_token_files(no_documents(spark), f"{scratch}/none", path)
    assert token_files.token_file_index(spark, f"{scratch}/none").count() == 0


def test_mixing_reaches_target_weights(spark):
    table = spark.range(20_000).selectExpr("id AS doc_id", "repeat('a', 99) AS text", "IF(id % 10 = 0, 'small', 'large') AS source")
    found = {r.source: r["count"] for r in source_mixing.mix_sources(table, {"small": 1, "large": 1}).groupBy("source").count().collect()}
    assert abs(found["small"] - 10_000) < 500 and abs(found["large"] - 10_000) < 500
    # The number of copies follows a Poisson distribution with a mean of 5, and copies are numbered from 1.
    copies = source_mixing.mix_sources(table.where("source = 'small'"), total_rate=5.0).groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max("copy").alias("last"))
    assert copies.where("n <> last").isEmpty()
    mean, variance = copies.agg(F.sum("n") / 2000, F.sum(F.col("n") * F.col("n")) / 2000 - 25).first()
    assert abs(mean - 5) < 0.3 and abs(variance - 5) < 1.5


def test_mixing_keeps_columns_of_odd_rows(spark):
    table = documents(spark)
    mixed = source_mixing.mix_sources(table, total_rate=20.0)
    assert mixed.columns == table.columns
    assert {r.source for r in mixed.select("source").distinct().collect()} == {"a", "b", None}
    assert source_mixing.mix_sources(table, {"a": 1}).where("source <> 'a' OR source IS NULL").isEmpty()
    assert source_mixing.mix_sources(no_documents(spark)).count() == 0


@pytest.fixture(scope="module")
def languages(spark):
    # Two made-up languages with other syllables.
    import random

    rng = random.Random(1)
    made = {"xa": ["korin", "ta", "mokor", "rinta", "orko"], "xb": ["sjel", "isj", "elis", "ej", "jelsi"]}
    rows = [(i, " ".join(rng.choice(made[lang]) for _ in range(60)), lang) for i, lang in enumerate(["xa", "xb"] * 30)]
    rows += [(100, None, "xa"), (101, "korin ta", None)]
    return language_tagging.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_code_switched_text_is_labelled_by_piece(spark, languages):
    table = spark.createDataFrame([(1, "korin ta mokor rinta orko ta korin sjel isj elis ej jelsi isj sjel elis ej"), (2, None),
                                   (3, "12 ... 34"), (4, "MOKOR"), (5, "")], "doc_id long, text string")
    rows = language_tagging.tag_languages(table, languages).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["xb", "und", "und", "xa", "und"]
    assert [tuple(x) for x in rows[0].runs] == [("xa", 0, 7), ("xb", 7, 16)]
    assert all(0 <= r.score <= 1 for r in rows)
    assert language_tagging.tag_languages(documents(spark), languages).count() == documents(spark).count()


def test_forward_backward_equals_enumeration():
    from itertools import product

    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    found, expected_moves = language_tagging.forward_backward(scores, moves, np.array([0]), np.array([4]))
    total, marginal, transitions = 0.0, np.zeros((4, 3)), np.zeros((3, 3))
    for path in product(range(3), repeat=4):
        weight = np.exp(sum(scores[i, x] for i, x in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for i, x in enumerate(path):
            marginal[i, x] += weight
        for a, b in zip(path, path[1:]):
            transitions[a, b] += weight
    assert np.allclose(found, marginal / total) and np.allclose(expected_moves, transitions / total)


def test_quality_votes_tell_form_apart(spark):
    import random

    rng = random.Random(2)
    rows = []
    for i in range(200):
        text = sentence(rng, rng.randint(5, 60))
        rows.append((i, text if i % 4 else text.upper().replace(" ", "!! "), int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_votes.fit_quality_votes(table, table.where("doc_id < 120"))
    found = quality_votes.vote_quality(table.where("doc_id >= 120"), model).join(table, "doc_id")
    assert found.where((F.col("score") >= 0.5).cast("int") != F.col("quality")).isEmpty()
    odd = quality_votes.vote_quality(documents(spark), model)
    assert odd.count() == documents(spark).count() and odd.where("score NOT BETWEEN 0 AND 1").isEmpty()


def test_benchmark_leaks_are_found_with_edits(spark):
    import random

    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda: "".join(rng.choice(letters) for _ in range(6))
    text = lambda n: [word() for _ in range(n)]
    items = [text(rng.randint(12, 50)) for _ in range(12)]
    rows, expected = [(i, " ".join(text(150))) for i in range(60)], set()
    for i, item in enumerate(items):
        edited = [word() if j % 9 == 4 else x for j, x in enumerate(item)]
        rows.append((100 + i, " ".join(text(40) + edited + text(33)).upper()))
        expected.add((100 + i, i))
    rows += [(200, None), (201, ""), (202, " ".join(items[0][:4]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(50, None), (51, "")], "item_id long, text string")
    found = benchmark_leaks.find_benchmark_leaks(table, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert benchmark_leaks.find_benchmark_leaks(no_documents(spark), benchmark).count() == 0
    assert benchmark_leaks.find_benchmark_leaks(table, benchmark.limit(0)).count() == 0


def test_longest_common_subsequence():
    a, b = np.array([1, 2, 3, 4, 5]), np.array([2, 9, 3, 5, 4, 1])
    assert benchmark_leaks.common_words(a, b) == 3


def made_up_words(rng, n):
    return ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(n)]


def found_leaks(spark, texts, items):
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    return {(r.doc_id, r.item_id, r.start_word) for r in benchmark_leaks.find_benchmark_leaks(table, benchmark).collect()}


def test_leaks_that_many_documents_hold_are_found(spark):
    import random

    rng = random.Random(4)
    item = made_up_words(rng, 30)
    texts = [made_up_words(rng, 50) + (item if i % 3 == 0 else []) + made_up_words(rng, 40) for i in range(90)]
    assert found_leaks(spark, texts, [item]) == {(i, 0, 50) for i in range(0, 90, 3)}


def test_leaks_are_found_with_thousands_of_items(spark):
    import random

    rng = random.Random(5)
    items = [made_up_words(rng, rng.randint(15, 40)) for _ in range(3000)]
    texts = [made_up_words(rng, 40) + items[i] + made_up_words(rng, 40) for i in range(0, 3000, 10)]
    assert found_leaks(spark, texts, items) == {(i, 10 * i, 40) for i in range(300)}


@pytest.mark.parametrize("size", [1, 3, 5, 6, 250, 1000])
def test_short_and_long_items_are_found(spark, size):
    import random

    rng = random.Random(size)
    item = made_up_words(rng, size)
    texts = [made_up_words(rng, 300) for _ in range(30)]
    texts[3][100:100] = item
    if size > 1:
        texts[4][100:100] = item[:size // 2]
    assert found_leaks(spark, texts, [item]) == {(3, 0, 100)}


def test_pipeline_keeps_documents_with_null_and_shared_ids(spark, scratch):
    import random

    rng = random.Random(6)
    texts = [" ".join(made_up_words(rng, 30)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (7, texts[4])]
    table = spark.createDataFrame([(*x, "xa") for x in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([(1, texts[4])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clear = corpus_pipeline.identify_language(spark, table, scratch)
    assert sorted(r.text for r in clear.collect()) == sorted(x for _, x in rows)
    single = corpus_pipeline.remove_near_duplicates(spark, table, scratch)
    assert sorted(r.text for r in single.collect()) == sorted(texts)
    clean = corpus_pipeline.remove_benchmark_leaks(spark, single, scratch)
    assert {(r.doc_id, r.text) for r in clean.collect()} == set(rows[:4])


def test_quality_equals_a_plain_cosine_vote(spark):
    import random

    from shardlearn.llm import words

    rng = random.Random(8)
    rows = [(i, sentence(rng, rng.randint(3, 40)) + "!" * rng.randint(0, 9), i % 2) for i in range(90)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_votes.fit_quality_votes(table, table.where("doc_id < 60"))
    for row in quality_votes.vote_quality(table, model).collect():
        block = next(words.blocks(pa.array([rows[row.doc_id][1]])))
        vector = np.sqrt(quality_votes.term_counts(block)[0]) * model.inverse_frequency
        vector = vector @ model.directions
        cosines = [float(v @ vector) / np.linalg.norm(vector) for v in model.vectors]
        nearest = sorted(range(60), key=lambda i: -cosines[i])[:quality_votes.NEIGHBOURS]
        weights = [max(cosines[i], 0) ** 8 + 1e-9 for i in nearest]
        assert abs(row.score - sum(x * model.labels[i] for x, i in zip(weights, nearest)) / sum(weights)) < 1e-3


def test_quality_of_empty_texts_and_without_labels(spark):
    rows = [(i, "a good text" if i % 2 else None, i % 2) for i in range(40)] + [(50, "", None), (51, "text", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in quality_votes.vote_quality(table, quality_votes.fit_quality_votes(table, table)).collect()}
    assert scores[50] == scores[0] < 0.1 and scores[1] > 0.9
    unlabelled = quality_votes.fit_quality_votes(table, table.where("quality > 1"))
    assert {r.score for r in quality_votes.vote_quality(table, unlabelled).collect()} == {0.5}
    assert quality_votes.vote_quality(no_documents(spark), unlabelled).count() == 0


def test_copies_of_mixed_documents_lie_apart_in_token_files(spark, scratch):
    texts = spark.createDataFrame([(i, f"text {i}", "s", 0) for i in range(50)], "doc_id long, text string, source string, position long")
    mixed = source_mixing.mix_sources(texts, {"s": 1}, total_rate=8.0).select(*texts.columns)
    mixed.write.parquet(f"{scratch}/mixed")
    index = corpus_pipeline.write_tokens(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).orderBy("start").collect()
    ids = [r.doc_id for r in index]
    assert len(ids) == mixed.count() > 200
    assert [r.start for r in index[1:]] == list(np.cumsum([r.n_tokens for r in index]))[:-1]
    assert sum(a == b for a, b in zip(ids, ids[1:])) < len(ids) / 8


def test_languages_without_labels(spark):
    table = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "12", None)], "doc_id long, text string, lang string")
    found = language_tagging.tag_languages(table, language_tagging.fit_language_model(table)).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 1.0), ("und", 0.0), ("und", 0.0)]


@pytest.mark.parametrize("n", [0, 60])
def test_whole_pipeline(spark, scratch, n):
    """With columns whose names the stages use themselves, and without documents."""
    import random

    rng = random.Random(7)
    texts = [" ".join(made_up_words(rng, 40)) for _ in range(n)]
    texts += [x + " end" for x in texts[:5]] + ["12 34"] * (n > 0)
    rows = [(i, x, "xa" if i % 3 else None, "s", 1, 2, 3.0, "c", 4) for i, x in enumerate(texts)]
    schema = ("doc_id long, text string, lang string, source string, row_key int, place int, mix_rate double, mix_source string, own int")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, texts[9])] if n else [], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    index = corpus_pipeline.run(spark, scratch)
    assert index.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    found = {r.doc_id for r in index.collect()}
    assert found <= set(range(n + 5)) - {9} and len(found) >= n / 3
    assert not any({i, n + i} <= found for i in range(5))  # near copies
