"""Find licence notices in texts, with DataFrame functions alone.

A positional index of rare words: of each text only the words that occur in
licence notices are kept, with their positions. Document frequencies over all
texts tell which words of a notice are rarest. These are looked up first; two
of them at the right distance propose a place for the notice, which counts if
its mandatory key phrase stands there word for word. Ordinary words of the
notice add to its score but are never searched for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idstitch.llm.common import written

#: Everything but ASCII letters, digits and non-ASCII characters separates words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice, as lower-case words, and the phrase of it that must be there."""

    label: str
    text: str
    key: str
    base: bool = False  # its key phrase's places are counted and returned


_GPL_HEADER = "gnu general public license as published by the free software foundation"

#: Common one-line notices, file headers and opening sentences of licence texts.
NOTICES = (
    Notice("mit", "released under the mit license", "under the mit license", base=True),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2", base=True),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           "hereby granted free of charge to any person"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    *(
        Notice(f"gpl-{n}", f"under the terms of the {key}", key)
        for n in (2, 3) for key in (f"{_GPL_HEADER} either version {n}", f"{_GPL_HEADER} version {n}")
    ),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "use copy modify and or distribute this software"),
    Notice("cc0", "dedicated to the public domain under cc0", "public domain under cc0"),
)


def _licence_words(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``found``: ``(at, word)`` of the words in the vocabulary.

    The split text is a column of its own: inside a lambda function, an
    expression would be computed again for each word.
    """
    parts = F.col("parts")
    # Separators at either end leave an empty part there.
    lead = F.when(parts[0] == "", 1).otherwise(0)
    trail = F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    split = rows.withColumn("parts", F.split(F.coalesce("text", F.lit("")), _BETWEEN)).drop("text")
    split = split.withColumn("lead", lead).withColumn("n_words", (F.size(parts) - F.col("lead") - trail).cast("long"))
    places = F.array_compact(F.transform(
        parts,
        lambda w, i: F.when(F.lower(w).isin(vocabulary), F.struct((i - F.col("lead")).alias("at"), F.lower(w).alias("word"))),
    ))
    return split.withColumn("found", places).drop("parts", "lead")


def _starts(found: Column, word: str, step: int) -> Column:
    """Where a phrase would start whose word number ``step`` is each ``word`` of the text."""
    return F.transform(F.filter(found, lambda x: x["word"] == word), lambda x: x["at"] - step)


def _proposed(found: Column, notice: Notice, rarity: dict[str, float]) -> Column:
    """Starts of the key phrase: the shifted places of its words, intersected from the rarest word on.

    Texts without the rarest word, which are most, end there.
    """
    key = notice.key.split()
    order = sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))
    starts = _starts(found, key[order[0]], order[0])
    for i in order[1:]:
        starts = F.array_intersect(starts, _starts(found, key[i], i))
    rarest = F.exists(found, lambda x: x["word"] == key[order[0]])
    return F.when(rarest, starts).otherwise(F.array().cast("array<int>"))


def _share(found: Column, starts: Column, notice: Notice, rarity: dict[str, float]) -> Column:
    """Best share of the notice's word weights that stand in their place (0: nowhere)."""
    words, key = notice.text.split(), notice.key.split()
    offset = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
    total = sum(rarity[w] for w in words)

    def weighted(word: str, step: int) -> Column:
        weight = F.lit(rarity[word]).alias("weight")
        held = F.array_intersect(starts, _starts(found, word, step))
        return F.transform(held, lambda start: F.struct(start.alias("start"), weight))

    there = F.array_sort(F.concat(*[weighted(w, i - offset) for i, w in enumerate(words)]))

    def add(best: Column, hit: Column) -> Column:
        """Add up the weights of each start, which stand together, and keep the largest sum."""
        weight = hit["weight"] + F.when(best["start"] == hit["start"], best["sum"]).otherwise(0.0)
        return F.struct(hit["start"].alias("start"), weight.alias("sum"), F.greatest(best["most"], weight).alias("most"))

    nothing = F.struct(F.lit(None).cast("int").alias("start"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("most"))
    return F.when(F.size(starts) > 0, F.aggregate(there, nothing, add)["most"] / total).otherwise(0.0)


def scan_licenses(df: DataFrame, text_col: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Add the licence notices of each text to the rows of ``df``.

    New columns: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (how
    many base phrases stand in the text, and the first word's number of the
    first and the last; NULL without any); ``base_labels`` and ``labels``
    (distinct, sorted, comma-joined); ``score`` (0 to 1, the best notice's
    share of weighted words). Own columns of these names are replaced, and the
    text is left out. ASCII letters match in either case. A NULL text counts
    as empty; repeated rows are scanned each.
    """
    vocabulary = sorted({w for n in notices for w in [*n.text.split(), *n.key.split()]})
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    kept = [c for c in df.columns if c.lower() not in (*added, text_col.lower())]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept])
    texts = df.select(row.alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    index = written(_licence_words(texts, vocabulary), "license-index")
    counts = index.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").count()
    known = dict(map(tuple, counts.collect()))  # a row per word of the notices
    total = index.count()
    rarity = {w: math.log(1 + (total + 1) / (known.get(w, 0) + 1)) for w in vocabulary}

    found = F.col("found")
    scanned = index.select(
        "row", "n_words", "found", *[_proposed(found, n, rarity).alias(f"starts_{i}") for i, n in enumerate(notices)]
    )
    starts = [F.col(f"starts_{i}") for i in range(len(notices))]

    def labels(which: list[int]) -> Column:
        named = [F.when(F.size(starts[i]) > 0, F.lit(notices[i].label)) for i in which]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))), ",")

    base = [i for i, n in enumerate(notices) if n.base]
    base_starts = F.concat(*[starts[i] for i in base])
    return scanned.select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept],
        "n_words",
        F.size(base_starts).cast("long").alias("n_base"),
        F.array_min(base_starts).cast("long").alias("first_word"),
        F.array_max(base_starts).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(list(range(len(notices)))).alias("labels"),
        F.least(F.lit(1.0), F.greatest(*[_share(found, s, n, rarity) for s, n in zip(starts, notices)])).alias("score"),
    )
