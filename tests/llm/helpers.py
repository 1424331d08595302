"""Small tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

#: Texts that break careless code: none, empty, blank, very long, and repeated ones.
ODD_TEXTS = [None, "", " \n\t ", "word", "!!! ???", "héllo wörld 日本語", "a b " * 30_000, "same text here now", "same text here now"]


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Invented words in a random order."""
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(words))


def documents(spark, texts, **columns):
    """``(doc_id, text)`` and further columns of the same length."""
    rows = [(i, t, *[columns[c][i] for c in columns]) for i, t in enumerate(texts)]
    kinds = "".join(f", {c} string" for c in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)
