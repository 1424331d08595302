"""Word counts over many texts, as features for small language models."""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Digits, fractions and other signs for numbers, which ``\w`` takes for part of a word.
_NUMBERS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha())

#: Runs of letters.
WORD = re.compile(rf"[^\W_{_NUMBERS}]+")

#: The same where the only signs for numbers are decimal digits; many times faster.
_PLAIN_WORD = re.compile(r"[^\W\d_]+")

#: Distinct words that a Python worker keeps looked-up results for.
MEMORY = 300_000


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of a text, in order."""
    text = text.lower() if text else ""
    found = _PLAIN_WORD.findall(text)
    return found if "".join(found).isalpha() else WORD.findall(text)


def count_terms(
    df: DataFrame, terms: Callable[[str], list[str]], *, group_col: str, text_col: str, each_once: bool = False
) -> DataFrame:
    """``(group, term, n)``: how often each group's texts hold a term (or how many texts do)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[object, Counter] = {}
            for group, text in zip(batch["group"], batch["text"]):
                found = terms(text)
                counts.setdefault(group, Counter()).update(set(found) if each_once else found)
            for group, own in counts.items():
                yield pd.DataFrame({"group": group, "term": list(own), "n": list(own.values())})

    rows = df.select(F.col(group_col).alias("group"), F.col(text_col).alias("text"))
    kind = rows.schema["group"].dataType.simpleString()
    return (
        rows.where("`group` is not null and text is not null")
        .mapInPandas(run, f"`group` {kind}, term string, n long")
        .groupBy("group", "term").agg(F.sum("n").alias("n"))
    )
