"""Toxicity scores by weak supervision.

Words and word beginnings that mark toxic texts are found in labelled rows and
dealt into several lexicons. Each lexicon, and each of a few writing patterns,
is a voter: it votes on a text or abstains. A generative label model estimates
from the votes alone how accurate each voter is, and how strongly pairs of
voters depend on each other; correlated voters share their weight. A linear
classifier over the terms is then trained on the model's posterior labels, so
it scores texts on which few voters speak.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idstitch.llm.common import bounded_sample, written
from idstitch.llm.words import MEMORY, count_terms, words_of

#: Lengths of the word beginnings that are tried as terms.
STEMS = (4, 5, 6)

#: Log of the odds against chance that a term must have.
CHANCE = 7.0

#: Lexicons for toxic terms; each is one voter.
LEXICONS = 12

#: Ways of writing that may go with insults: (name, pattern).
PATTERNS = (
    ("shouting", re.compile(r"\b[A-Z]{4,}\b(?:\W+[A-Z]{4,}\b)+")),
    ("exclaiming", re.compile(r"!{2,}")),
    ("masked word", re.compile(r"\b\w+[*#@$]{2,}\w*")),
    ("addressing", re.compile(r"\byou(?:'re| are)\s+(?:a|an|so|such)\b", re.I)),
)


def terms_of(text: str | None) -> list[str]:
    """Words and marked word beginnings of a text."""
    words = set(words_of(text))
    return [*words, *{w[:n] + "*" for w in words for n in STEMS if len(w) > n}]


def _sketch(text: str) -> Column:
    """The four smallest hashes of a text's words: equal for most near copies."""

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([
            " ".join(map(str, sorted(zlib.crc32(w.encode()) for w in set(words_of(t)))[:4])) for t in texts
        ])

    return F.pandas_udf(run, "string")(text)


@dataclass
class ToxicityModel:
    """A linear classifier over toxic terms and writing patterns."""

    places: dict[str, int]
    weights: np.ndarray
    bias: float
    _seen: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def word_places(self, word: str) -> tuple[int, ...]:
        found = self._seen.get(word)
        if found is None:
            terms = [word, *[word[:n] + "*" for n in STEMS if len(word) > n]]
            found = tuple(self.places[t] for t in terms if t in self.places)
            if len(self._seen) >= MEMORY:
                self._seen.clear()
            self._seen[word] = found
        return found

    def features(self, text: str | None) -> set[int]:
        """Places of the terms and patterns that a text holds."""
        found = {p for w in set(words_of(text)) for p in self.word_places(w)}
        if text:
            terms = len(self.places)
            found.update(terms + i for i, (_, pattern) in enumerate(PATTERNS) if pattern.search(text))
        return found

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[p] for p in self.features(text))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """P(toxic) of each row from its voters' votes (1 toxic, 0 not, -1 abstains).

    Expectation maximisation over the voters' vote rates in either class.
    Voters that agree beyond what the classes explain are correlated; each
    counts with a weight of one over its summed correlations.
    """
    rows, voters = votes.shape
    cast = np.stack([votes == 1, votes == 0, votes == -1], axis=2).astype("f8")
    # Start: a row is the likelier toxic the more voters say so.
    toxic = np.clip(np.where((votes == 1).any(axis=1), 0.9, prior / 2), 0.01, 0.99)
    share = np.ones(voters)
    for _ in range(rounds):
        rates = [np.einsum("r,rvc->vc", p, cast) + 0.1 for p in (toxic, 1 - toxic)]
        rates = [r / r.sum(axis=1, keepdims=True) for r in rates]
        expected = toxic[:, None] * rates[0][:, 0] + (1 - toxic)[:, None] * rates[1][:, 0]
        rest = cast[:, :, 0] - expected
        norm = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        related = np.clip((rest.T @ rest) / np.outer(norm, norm), 0, 1)
        np.fill_diagonal(related, 1)
        share = 1 / np.where(related > 0.2, related, 0).sum(axis=1)
        odds = np.einsum("rvc,vc,v->r", cast, np.log(rates[0] / rates[1]), share)
        before, toxic = toxic, 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
        if np.abs(toxic - before).max() < 1e-4:
            break
    return toxic


def _linear(rows: list[np.ndarray], target: np.ndarray, size: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features with a small ridge penalty."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    columns = np.concatenate([*rows, np.zeros(0, "i8")]).astype("i8")
    weights, bias = np.zeros(size), 0.0
    seen, pull = np.zeros(size), 0.0  # sums of squared gradients, for the step sizes
    for _ in range(steps):
        total = np.bincount(at, weights[columns], len(rows)) + bias
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - target
        slope = np.bincount(columns, error[at], size) / len(rows) + 1e-6 * weights
        seen += slope**2
        pull += error.mean() ** 2
        weights -= 0.5 * slope / (np.sqrt(seen) + 1e-12)
        bias -= 0.5 * error.mean() / (np.sqrt(pull) + 1e-12)
    return weights, bias


def fit_toxicity_model(
    labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_rows: int = 20_000,
) -> ToxicityModel:
    """Learn from at most about ``sample_rows`` labelled texts (label 1 toxic, 0 not).

    Rows without text or label are left out. If one of the two labels is
    missing, every text scores the share of toxic labels (0, if no rows).
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"), F.col(text_col).alias("text")
    ).where("toxic is not null and text is not null")
    # Near copies would make their ordinary words look like toxic ones: count one of each.
    rows = bounded_sample(rows, F.col("id"), sample_rows).dropDuplicates(["text"])
    rows = written(rows.withColumn("sketch", _sketch("text")).dropDuplicates(["sketch", "toxic"]), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return ToxicityModel({}, np.zeros(len(PATTERNS)), 30.0 if bad else -30.0)
    counts = count_terms(rows, terms_of, group_col="toxic", text_col="text")
    by_term = counts.groupBy("term").agg(
        F.sum(F.when(F.col("group") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("group") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    # How unlikely it is that a term falls on so many toxic texts by chance.
    share = F.col("bad") / (F.col("bad") + F.col("good"))
    strength = F.col("bad") * F.log(share * ((bad + good) / bad))
    top = by_term.where((share > 0.5) & (strength > CHANCE)).withColumn("strength", strength)
    top = top.toPandas().sort_values(["strength", "term"], ascending=[False, True])  # bounded by the sample
    places = {t: i for i, t in enumerate(top["term"])}
    model = ToxicityModel(places, np.zeros(len(places) + len(PATTERNS)), 0.0)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(shared.value.features(t)) for t in texts])

    # A text has few toxic terms, and the sample is bounded, so this fits the driver.
    sample = rows.select("id", F.pandas_udf(found, "array<int>")("text").alias("found"), "toxic").toPandas()
    features = [np.asarray(f, "i8") for f in sample["found"]]
    target = _posterior(features, sample["toxic"].to_numpy("i8"), len(places))
    model.weights, model.bias = _linear(features, target, len(model.weights))
    return model


def _posterior(features: Iterable[np.ndarray], toxic: np.ndarray, terms: int) -> np.ndarray:
    """Posterior labels of the sampled rows from the votes of all voters."""
    features = list(features)
    at = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate([*features, np.zeros(0, "i8")]).astype("i8")
    size = terms + len(PATTERNS)
    # A term votes for the label that it mostly came with; unclear terms abstain.
    rate = (np.bincount(columns, toxic[at], size) + 0.1) / (np.bincount(columns, minlength=size) + 0.4)
    votes = np.full((len(features), LEXICONS + len(PATTERNS)), -1, "i1")
    in_lexicon = (columns < terms) & (rate[columns] > 0.6)
    votes[at[in_lexicon], columns[in_lexicon] % LEXICONS] = 1
    pattern = columns >= terms
    votes[at[pattern], LEXICONS + columns[pattern] - terms] = (rate[columns[pattern]] > 0.5).astype("i1")
    return label_model(votes, float(np.clip(toxic.mean(), 0.01, 0.99)))


def toxicity_of(df: DataFrame, model: ToxicityModel, text: str | Column = "text") -> Column:
    """Score of a text column of ``df``, from 0 to 1; NULL and empty texts score as wordless ones."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="f8")

    return F.pandas_udf(run, "double")(text)
