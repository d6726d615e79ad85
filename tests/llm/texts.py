"""Small made-up document tables, among them rows that are empty, null, repeated or very long."""

import random
import re

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "sa", "te", "vo") for b in ("n", "rt", "sh", "lo", "di", "", "ck", "é")]
SPACE = "[^\\x20\\x09-\\x0D]+"
SCHEMA = "doc_id long, text string, source string, n_words long, tokens string, mix_rate double, seed long, copy string"


def split(text):
    return re.findall(SPACE, text or "")


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, seed=0, n=40):
    """Random texts with copies, near copies and shared passages, and columns whose names clash with results."""
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(n)]
    texts += [f"{sentence(rng, 20)}\n{passage}\t{sentence(rng, 30)}" for _ in range(4)]
    texts += [texts[0], texts[0].upper()]
    for i in range(1, 6):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append("  ".join(words))
    texts += [None, "", " \n\t ", "one", "…", "x" * 5000, ("same line\n" * 300), passage * 20, "Ünïcödé 漢字 \U0001F600 é", "1 2 3"]
    rows = [(i * 7, text, rng.choice(["a", "a", "b", None]), 1, "t", 0.5, 3, "c") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-3:], SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
