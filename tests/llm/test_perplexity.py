"""The distributed automaton compared with probabilities worked out word by word."""

import math
import random
import time
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from idstitch.llm import perplexity
from tests.llm.helpers import ODD_TEXTS, documents, prose


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lower = lower.replace(blank, " ")
    return [w for w in lower.split(" ") if w] + [None]


def _brute(texts, trained, order, prior=perplexity.PRIOR):
    """(tokens, known, base score, score) of each text; None is the end, which also stands before the text."""
    counts = Counter()
    for text in (t for t, use in zip(texts, trained) if use):
        line = [None, *_words(text)]
        for i in range(1, len(line)):
            for size in range(1, order + 1):
                if i - size + 1 >= 0:
                    counts[tuple(line[i - size + 1 : i + 1])] += 1
    total = sum(n for g, n in counts.items() if len(g) == 1)
    distinct = sum(1 for g in counts if len(g) == 1)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (distinct + 1))
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    out = []
    for text in texts:
        line = [None, *_words(text)]
        grams = [tuple(line[max(0, i - order + 1) : i + 1]) for i in range(1, len(line))]
        base = sum(math.log10(chance(g[-1:])) for g in grams)
        known = sum(counts[g[-1:]] > 0 for g in grams)
        out.append((len(grams), known, base, sum(math.log10(chance(g)) for g in grams)))
    return out


@pytest.mark.parametrize("order,chunk", [(1, 1 << 20), (2, 900), (3, 2_000)])
def test_equals_plain_probabilities(spark, monkeypatch, order, chunk):
    monkeypatch.setattr(perplexity, "CHUNK_BYTES", chunk)
    rng = random.Random(order)
    texts = [prose(rng, rng.randrange(30), 25) for _ in range(150)]
    texts += [texts[3], "W1 w2\tW3\x0bw4 x", *ODD_TEXTS[:6]]
    trained = [i % 4 > 0 for i in range(len(texts))]
    docs = documents(spark, texts).repartition(3)
    found = perplexity.score_texts(docs, F.col("doc_id") % 4 > 0, order=order).orderBy("doc_id").collect()
    expected = _brute(texts, trained, order)
    assert [(r.n_tokens, r.n_known) for r in found] == [e[:2] for e in expected]
    assert [r.base_score for r in found] == pytest.approx([e[2] for e in expected])
    assert [r.score for r in found] == pytest.approx([e[3] for e in expected])


def test_chunks_read_in_pieces(spark):
    """A chunk may hold more rows than Spark hands to Python at a time."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(30), 25) for _ in range(100)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        found = perplexity.score_texts(documents(spark, texts), F.col("doc_id") % 4 > 0).orderBy("doc_id").collect()
    finally:
        spark.conf.set(size, before)
    expected = _brute(texts, [i % 4 > 0 for i in range(100)], perplexity.ORDER)
    assert [(r.n_tokens, r.n_known) for r in found] == [e[:2] for e in expected]
    assert [r.score for r in found] == pytest.approx([e[3] for e in expected])


def test_odd_texts_and_no_training(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("chunk", F.lit("other"))
    found = perplexity.score_texts(docs, F.lit(True)).collect()
    assert len(found) == len(ODD_TEXTS) and all(r.score <= 0 for r in found)
    untrained = perplexity.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert {(r.n_known, r.train_tokens, r.base_score, r.score) for r in untrained} == {(0, 0, 0.0, 0.0)}
    assert perplexity.score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_word_order_counts(spark):
    """Held-out sentences of the corpus are likelier than their words in another order."""
    rng = random.Random(9)
    follows = {w: [rng.randrange(200) for _ in range(3)] for w in range(200)}
    texts = []
    for i in range(600):
        line = [rng.randrange(200)]
        while len(line) < 40:
            line.append(rng.choice(follows[line[-1]]))
        texts.append(" ".join(f"w{w}" for w in line))
    shuffled = [" ".join(rng.sample(t.split(), 40)) for t in texts[:100]]
    docs = documents(spark, texts + shuffled)
    scores = [r.score for r in perplexity.score_texts(docs, F.col("doc_id").between(100, 599)).orderBy("doc_id").collect()]
    assert sum(a > b for a, b in zip(scores[:100], scores[600:])) == 100


def test_reading_takes_less_time_than_counting():
    rng = random.Random(3)
    texts = pd.Series([" ".join(f"w{rng.randrange(20_000)}" for _ in range(1_000)) for _ in range(300)])
    start = time.process_time()
    grams = perplexity.Grams(texts, pd.Series([True] * len(texts)), perplexity.ORDER)
    counted = time.process_time()
    scores = perplexity.Automaton(grams, int(grams.lengths.sum()), len(grams.keys[0]), perplexity.PRIOR).read()
    assert len(scores) == grams.lengths.sum() + 1
    assert time.process_time() - counted < counted - start
