"""Mined phrases equal a count of every run of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from shardlearn.llm import phrases as P

SCHEMA = "doc_id long, text string, lang string, phrase string, size int, count long, n string"


def count_everything(rows, min_count, longest, max_inside, top):
    """The same result from counts of all runs."""
    runs, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                runs.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    phrases = {key: a for key, a in runs.items() if len(key[1]) > 1 and a >= min_count}
    best = defaultdict(list)
    for (lang, words), a in phrases.items():
        longer = [b for (other, w), b in phrases.items() if other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * b >= max_inside * a for b in longer):
            continue
        cuts = [(runs[lang, words[:k]], runs[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
        best[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return sorted((lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
                  for lang, found in best.items()
                  for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top]))


def made_up_texts(seed=1):
    rng = random.Random(seed)
    words = ["New", "new", "york", "city", "of", "the", "a", "été", "漢字", "x-1", "(b)", "\x0b"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["en", "en", "en", "de", None, "und"])))
    rows += [(400, None, "en"), (401, "", None), (402, " ,. ", "fr"), (None, "new york " * 3000, "en"),
             (403, "Ends With. No break", "en"), (404, "z" * 9000, "en"), (404, "z" * 9000, "en")]
    return [(*row, "p", 1, 2, "n") for row in rows]


def test_equals_a_count_of_all_runs(spark):
    rows = made_up_texts()
    found = P.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), min_count=7, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = count_everything([r[1:3] for r in rows], 7, 4, 80, 40)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_a_full_map_loses_nothing(spark):
    rows = made_up_texts(2)
    found = P.mine_phrases(spark.createDataFrame(rows, SCHEMA), min_count=5, map_bits=64)
    assert sorted(map(tuple, found.collect())) == count_everything([r[1:3] for r in rows], 5, 4, 80, 2000)


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(P, "TEXT_BLOCK", 50)
    text = "one two three four. " * 40 + "five six " * 30
    blocks = list(P._pieces(pa.array([text, "short"])))
    assert len(blocks) > 10
    assert b"".join(b.data.tobytes() for b in blocks) == (text + "short").encode()
    assert all(b.data.tobytes().endswith(b".") for b in blocks[:-2])


def test_no_documents(spark):
    assert P.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    stream = np.concatenate([rng.integers(0, 50_000, 60_000), np.repeat(rng.integers(0, 50_000, 40), 30)]).astype(np.uint32)
    rng.shuffle(stream)
    summary = P.MisraGries(len(stream) // 30 + 1)
    for part in np.array_split(stream, 37):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    keys, counts = np.unique(stream, return_counts=True)
    assert summary.deducted < 30
    assert np.isin(keys[counts >= 30], summary.possible(30)).all()


def test_merging_goes_through_the_counters_a_few_times_only(monkeypatch):
    merged = []

    class Counted(P.MisraGries):
        def merge(self, keys, counts):
            merged.append(len(self.keys) + len(keys))
            super().merge(keys, counts)

    monkeypatch.setattr(P, "MisraGries", Counted)
    monkeypatch.setattr(P, "MERGED_KEYS", 100, raising=False)
    rng = np.random.default_rng(4)
    blocks = [np.unique(np.append(rng.integers(0, 1 << 32, 500), 77)).astype(np.uint32) for _ in range(400)]
    rows = [(0, len(keys), None) for keys in blocks]
    rows += [(0, 0, P._packed(keys, np.ones(len(keys), np.int64))) for keys in blocks]
    found = list(P._survivors(30, 1, 1 << 16)([P._batch(rows, P.SUMMARY_TYPES)]))
    assert sum(merged) <= 3 * sum(map(len, blocks))
    bits = np.unpackbits(np.frombuffer(P.pa.decompress(found[0].column("bits")[0].as_py(), 1 << 13, "zstd", asbytes=True), np.uint8))
    assert bits[P._map_places(0, np.array([77], np.uint32), 1, 1 << 16)].all() and bits.sum() < 100


def test_summaries_take_no_more_room_with_more_hash_partitions():
    import pyarrow as pa
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 5_000, 2_000)) for _ in range(60)]
    batch = pa.RecordBatch.from_pydict({"text": texts + [None], "lang": ["en"] * 60 + [None]})
    room = {}
    for parts in (8, 256):
        rows = [row for found in P._summaries(4, parts)([batch, batch]) for row in found.to_pylist()]
        masses, counted = Counter(), Counter()
        for row in rows:
            masses[row["part"]] += row["mass"]
            counted[row["part"]] += 0 if row["marks"] is None else int(P._unpacked(row["marks"])[1].sum())
        assert counted == masses and masses.total() == 2 * 60 * (2_000 * 4 - 6)
        room[parts] = sum(len(row["marks"]) for row in rows if row["marks"] is not None)
    assert room[256] < 1.1 * room[8]


def test_packed_counters_come_back():
    keys = np.array([0, 5, 1 << 31, (1 << 32) - 1], np.uint32)
    counts = np.array([1, 70_000, 2, 1])
    for part in (slice(0), slice(4)):
        got = P._unpacked(P._packed(keys[part], counts[part]))
        assert (got[0] == keys[part]).all() and (got[1] == counts[part]).all()
