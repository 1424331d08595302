"""Language identification from word frequencies, with backoff to n-grams.

A word that was seen in training is scored by its log frequency in each
language. For an unseen word its longest character n-grams decide, then
shorter ones, until some were seen. A text's language is the one with the
highest mean score over all of its words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idstitch.llm.common import bounded_sample
from idstitch.llm.words import MEMORY, count_terms, words_of

#: Returned for a text without letters.
UNDETERMINED = "und"

#: Longest n-grams tried for an unseen word.
LONGEST_GRAM = 5


def _grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word, marked apart from words by their spaces."""
    padded = f" {word} "
    return [padded[i : i + size] + "\n" for i in range(max(1, len(padded) - size + 1))]


@dataclass
class LanguageModel:
    """Log frequencies per language: a table with a row for each known word and n-gram."""

    languages: list[str]
    rows: dict[str, int]
    table: np.ndarray
    _seen: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def word_scores(self, word: str) -> np.ndarray:
        """The word's own scores, or the mean scores of its longest known n-grams."""
        found = self._seen.get(word)
        if found is None:
            row = self.rows.get(word)
            found = None if row is None else self.table[row]
            for size in range(LONGEST_GRAM, 0, -1) if found is None else ():
                known = [row for g in _grams(word, size) if (row := self.rows.get(g)) is not None]
                if known:
                    found = self.table[known].mean(axis=0)
                    break
            found = np.zeros(len(self.languages), "f4") if found is None else found
            if len(self._seen) >= MEMORY:
                self._seen.clear()
            self._seen[word] = found
        return found

    def covers(self, text: str | None) -> bool:
        """Whether training saw at least half of the text's words, or some letter of each.

        An untrained model covers every text with letters.
        """
        words = words_of(text)
        if not words or not self.languages:
            return bool(words)
        seen = sum(w in self.rows or any(f"{letter}\n" in self.rows for letter in w) for w in words)
        return 2 * seen >= len(words)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, share of the evidence for it between 0 and 1)."""
        words = words_of(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        mean = np.sum([self.word_scores(w) for w in words], axis=0) / len(words)
        # Neighbouring words aren't independent; a long text counts as ten words.
        odds = np.exp((mean - mean.max()) * min(len(words), 10))
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_language_model(
    labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    sample_rows: int = 20_000, share: float = 5e-7,
) -> LanguageModel:
    """Learn from at most about ``sample_rows`` labelled texts.

    A term is kept if at least this ``share`` of all sightings are its own, so
    the model has fewer than ``1 / share`` terms, whatever the texts hold.
    Rows without text or language are left out. Without any, every text is
    ``und``.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).where("lang is not null and text is not null")
    words = count_terms(bounded_sample(rows, F.col("id"), sample_rows), words_of, group_col="lang", text_col="text")

    def grams(term: str) -> list[str]:
        return [g for size in range(1, LONGEST_GRAM + 1) for g in _grams(term, size)]

    # An n-gram counts once for each distinct word, as unseen words are rare ones.
    words = words.persist()
    counts = words.unionByName(count_terms(words, grams, group_col="group", text_col="term"))
    sightings = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.groupBy("term").agg(F.sum("n").alias("all")).where(F.col("all") >= share * sightings)
    found = counts.join(common.select("term"), "term").select("group", "term", "n").toPandas()
    totals = {r["group"]: r["n"] for r in words.groupBy("group").agg(F.sum("n").alias("n")).collect()}
    words.unpersist()
    languages = sorted(totals)
    at, names = pd.factorize(found["term"])
    table = np.zeros((len(names), len(languages)), "f4")
    np.add.at(table, (at, pd.Index(languages).get_indexer(found["group"])), found["n"].to_numpy("f4"))
    size = np.array([totals[lang] for lang in languages], "f4")
    table = np.log((table + 0.5) / (size + 0.5 * len(names)))
    return LanguageModel(languages, {name: row for row, name in enumerate(names)}, table)


def language_of(df: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """Struct ``(lang_pred, score)`` for a text column of ``df``.

    NULL, empty and letterless texts are ``und`` with score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return F.pandas_udf(run, "lang_pred string, score double")(text)


def is_covered(df: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """Whether the model has evidence for a text column's language (see ``LanguageModel.covers``)."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.covers(t) for t in texts], dtype=bool)

    return F.pandas_udf(run, "boolean")(text)
