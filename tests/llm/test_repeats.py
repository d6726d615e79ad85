"""Operators that find repetition, against brute-force versions."""

from collections import Counter

import numpy as np
import pytest

from shardlearn.llm import near_duplicates, repeated_windows, repetition_rules, suffix_repeats, words

from .texts import documents, lower, no_documents, split


def repeated_places(rows, size):
    """Per row, the words in a window of this size that starts anywhere else as well."""
    seen = Counter(tuple(x[i:i + size]) for x in rows for i in range(len(x) - size + 1))
    out = []
    for x in rows:
        gone = set()
        for i in range(len(x) - size + 1):
            if seen[tuple(x[i:i + size])] > 1:
                gone.update(range(i, i + size))
        out.append(gone)
    return out


@pytest.mark.parametrize("seed", [0, 1])
def test_repeated_windows_equal_brute_force(spark, seed):
    table = documents(spark, seed)
    rows = [(r.doc_id, split(r.text)) for r in table.collect()]
    gone = repeated_places([x for _, x in rows], 35)
    expected = sorted((i, " ".join(w for j, w in enumerate(x) if j not in g), len(x), len(g)) for (i, x), g in zip(rows, gone))
    assert sorted(map(tuple, repeated_windows.remove_repeated_windows(table).collect())) == expected
    assert sum(map(len, gone)) > 0


def test_packed_hashes_round_trip():
    values = np.sort(words.mix(np.arange(1000, dtype=np.uint64)))
    assert (repeated_windows.unpack_sorted(repeated_windows.pack_sorted(values)) == values).all()


@pytest.mark.parametrize("seed", [0, 1])
def test_suffix_repeats_equal_brute_force(spark, seed):
    table = documents(spark, seed)
    rows = [(r.doc_id, split(r.text)) for r in table.collect()]
    expected = {}
    for (i, _), gone in zip(rows, repeated_places([x for _, x in rows], 50)):
        if gone:
            expected.setdefault(i, set()).update(gone)
    found = {}
    for r in suffix_repeats.repeated_passages(table).collect():
        assert r.n_words == r.end_word - r.start_word >= 50
        found.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    assert found == expected


def test_suffix_repeats_in_crowded_passages(spark):
    """Many texts hold different parts of one passage, so a text's partners are not its neighbours in suffix order."""
    draw = np.random.default_rng(5)
    passage = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(300):
        start, size = draw.integers(0, 60), draw.integers(20, 60)
        rows.append([f"a{i}.{j}" for j in range(5)] + passage[start:start + size] + [f"b{i}.{j}" for j in range(5)])
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], "doc_id long, text string")
    expected = {i: gone for i, gone in enumerate(repeated_places(rows, 50)) if gone}
    found = {}
    for r in suffix_repeats.repeated_passages(table).collect():
        found.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    assert found == expected


def test_suffixes_pass_through_one_shuffle(spark):
    """They are the bulk of the data: each carries the words around it."""
    draw = np.random.default_rng(6)
    passage = " ".join(f"w{i}" for i in range(80))
    table = spark.createDataFrame([(i, f"a{draw.integers(9)} {passage} b{i}") for i in range(40)], "doc_id long, text string")
    found = suffix_repeats.repeated_passages(table)
    assert {r.doc_id for r in found.collect()} == set(range(40))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    sorts = [line for line in plan.splitlines() if "InMemoryRelation" in line and "seed" in line and "end_word" not in line]
    assert not sorts and not any("Join" in line and "seed" in line for line in plan.splitlines())


def test_suffix_order_is_one_of_suffixes():
    import pyarrow as pa

    texts = ["a b a b a b c", "b a b a", "", "c c c c c"]
    (block,) = words.blocks(pa.array(texts))
    found = words.find_words(block)
    order = repetition_rules.suffix_order(found)
    assert sorted(order) == list(range(len(found.hashes)))
    # Suffixes with a common beginning are neighbours: no other suffix lies between two that share more.
    parts = [text.split()[i:] for text in texts for i in range(len(text.split()))]
    rows = found.rows
    for length in (1, 2, 3):
        keys = [(int(rows[i]), *parts[i][:length]) for i in order if len(parts[i]) >= length]
        assert len(set(keys)) == 1 + sum(a != b for a, b in zip(keys, keys[1:]))


def test_repetition_rules_equal_brute_force(spark):
    table = documents(spark)
    found = sorted(tuple(r)[:6] + (r.base_failed,) for r in repetition_rules.apply_repetition_rules(table).collect())
    expected = []
    for r in table.collect():
        x = split(r.text)
        repeated = len(repeated_places([x], 5)[0])
        lines = [line for line in (r.text or "").split("\n") if split(line)]
        expected.append((r.doc_id, len(x), sum(map(len, x)), sum(c in "#*$%&|<>" for c in r.text or ""),
                         len(lines) - len(set(lines)), repeated, len(x) < 10 or 100 * repeated > 20 * len(x)))
    assert found == sorted(expected)


def test_near_duplicate_checks_never_share_a_stage(spark, monkeypatch):
    """Otherwise each running task keeps two Python workers in memory instead of one."""
    monkeypatch.setattr(near_duplicates, "cut_lineage", lambda frame: frame)
    pairs = spark.range(1).selectExpr("id AS a", "id + 1 AS b")
    sets = spark.range(2).selectExpr("id AS node", "CAST('8 bytes.' AS BINARY) AS shingles",
                                     f"CAST(repeat('ab', {near_duplicates.REGISTERS}) AS BINARY) AS registers")
    found = near_duplicates._similar(pairs, sets, 80)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    steps = [line.lstrip(" :+-") for line in plan]
    depths = [len(line) - len(step) for line, step in zip(plan, steps)]
    last, first = [i for i, step in enumerate(steps) if step.startswith("MapInArrow")]
    between = [steps[i] for i in range(last + 1, first) if depths[i] < min(depths[i + 1:first + 1])]
    assert any("BroadcastHashJoin" in step for step in between)  # the tables are small, so the joins need no shuffle
    assert any(step.startswith("Exchange") for step in between)
    assert [tuple(row) for row in found.collect()] == [(0, 1)]


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    table = documents(spark, n=25)
    sets = {}
    for r in table.collect():
        x = split(lower(r.text))
        sets[r.doc_id] = {tuple(x[i:i + size]) for i in range(max(1, len(x) - size + 1))} if x else set()
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    found = {tuple(r) for r in near_duplicates.near_duplicate_groups(table, size, percent).collect()}
    assert found == {(i, len(x), top(i), top(i) == i) for i, x in sets.items()}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_copies_of_short_texts_are_linked(spark, size, percent):
    """Each text of 5 to 30 words has a copy without its last word, and no other partner."""
    rows, expected = [], set()
    for i in range(3000):
        x = [f"w{i}.{j}" for j in range(5 + i % 26)]
        rows += [(2 * i, " ".join(x)), (2 * i + 1, " ".join(x[:-1]))]
        n = len(x) - size + 1
        linked = n > 1 and 100 * (n - 1) >= percent * n
        expected |= {(2 * i, 2 * i), (2 * i + 1, 2 * i + (not linked))}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(table, size, percent).select("doc_id", "component_id")
    assert set(map(tuple, found.collect())) == expected


def test_near_copies_of_near_copies_equal_brute_force(spark):
    """Groups in which links run between edited copies of edited copies, many of them just below the threshold."""
    import random

    rng = random.Random(5)
    texts = []
    for group in range(12):
        family = [[f"w{group}.{j}" for j in range(rng.randint(20, 120))]]
        for _ in range(25):
            x = list(rng.choice(family))
            for _ in range(rng.randint(1, 6)):
                place = rng.randrange(len(x))
                x[place:place + rng.randint(0, 1)] = [f"n{rng.randrange(10 ** 9)}"] * rng.randint(0, 2)
            family.append(x)
        texts += family
    sets = [{tuple(x[i:i + 3]) for i in range(len(x) - 2)} for x in texts]
    root = list(range(len(texts)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(table, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: top(i) for i in range(len(texts))}
    assert 30 < len({top(i) for i in range(len(texts))}) < 300


def test_similarity_estimate_is_close():
    rng = np.random.default_rng(0)
    values = words.mix(np.arange(40_000, dtype=np.uint64))
    for shared in (0, 500, 900):
        a, b = np.unique(values[:1000]), np.unique(values[1000 - shared:2000 - shared])
        sketches = near_duplicates.registers(np.concatenate([a, b]), np.array([0, 1000, 2000]))
        found, _ = near_duplicates.estimated_similarity(sketches[:1], sketches[1:], np.array([1000]), np.array([1000]))
        assert abs(found[0] - shared / (2000 - shared)) < 0.12



@pytest.mark.parametrize("operator", [
    repeated_windows.remove_repeated_windows, suffix_repeats.repeated_passages, repetition_rules.apply_repetition_rules,
    near_duplicates.near_duplicate_groups])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(no_documents(spark)).count() == 0
