"""Small made-up texts for the corpus operators, odd cases included."""

import random
import re

WORD = r"[^\x20\x09-\x0D]+"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéilnorstu", k=rng.randint(2, 8))) for _ in range(words))


def documents(spark, texts, **columns):
    """A table of the texts with ids 10, 20, ... and any further constant columns."""
    rows = [(10 * (i + 1), text, *columns.values()) for i, text in enumerate(texts)]
    extra = "".join(f", {name} string" for name in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string{extra}")


def near_copies(seed, words, edits):
    """A text, and copies of it with ever more words replaced."""
    base = prose(seed, words).split(" ")
    rng = random.Random(seed)
    for n in edits:
        copy = list(base)
        for i in rng.sample(range(words), n):
            copy[i] = "x" * (i % 7 + 1)
        yield " ".join(copy)


ODD = [None, "", " \t\n", "one", "One", "two  words", "a b c d", "a b c d e", "a a a a a a a a a", "éè \U0001f600 ok"]
