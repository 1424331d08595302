"""Near-duplicate documents by SimHash fingerprints.

A text's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it. Fingerprints that differ in few bits are linked, and
linked documents form groups.

Equal fingerprints are reduced to one row first, so copies are never compared.
Fingerprints within ``radius`` bits of each other agree on at least
``blocks - radius`` of any ``blocks`` slices of their bits; each choice of two
slices is a key, and rows that share a key meet in a cell. Cells of a common
key are split, and each pair of its parts meets in a cell of its own, so no
task gets an unbounded group.

In a cell the comparison is bit-sliced: bit i of 64 fingerprints lies in one
machine word, so a few bitwise operations advance 64 distances at once.
Distances are counted in carry-save form (a ones, a twos and an "over" word),
and a block is abandoned once all its distances exceed the radius. A cell
returns a spanning forest of its links, never all of its pairs.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idstitch.llm.common import written
from idstitch.operators.components import component_labels

#: Words end at ASCII white space only.
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

#: Rows of one side of a comparison; a cell holds about twice as many at most.
PART_ROWS = 2_048

#: Rows compared with each other at once.
STRIPE = 1_024

_ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, ASCII letters lower-cased, repeats counted.

    A text with fewer words than a shingle is one shingle; one without words
    (NULL too) has the fingerprint zero.
    """
    words = WORD.findall((text or "").encode("utf-8").lower())  # bytes.lower changes A-Z alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1)
    starts = np.append(0, ends[:-1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(64, "i8")
    for lo in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[lo : lo + 4096].view("u1"), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype="i4")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str | Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column, as a long that holds its 64 bits."""

    def run(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle) for t in texts), "u8", len(texts))
        return pd.Series(found.view("i8"))

    return F.pandas_udf(run, "long")(text)


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: word j of plane i holds bit i of the fingerprints from 64 j on."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view("u1"), bitorder="little").reshape(-1, 64)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


#: Comparisons of a stripe with itself that would be a repeat: places j <= i.
_REPEATS = np.ascontiguousarray(np.packbits(np.tri(STRIPE, dtype="u1"), axis=1, bitorder="little")).view("<u8")


def close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int, *, same: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) where ``left[i]`` and ``right[j]`` differ in ``radius`` bits or fewer.

    ``same`` says that both are one stripe; then only places i < j count.
    """
    planes = _planes(right)
    # digits[k] holds bit k of every distance; they start so that radius + 1 overflows.
    width = radius.bit_length()
    spare = (1 << width) - (radius + 1)
    digits = [np.full((len(left), planes.shape[1]), _ALL if spare >> k & 1 else 0, "u8") for k in range(width)]
    over = np.zeros((len(left), planes.shape[1]), "u8")
    if same:
        over |= _REPEATS[: len(left), : planes.shape[1]]
    rows = np.arange(len(left))
    for i in range(64):
        asked = (left[rows] >> np.uint64(i) & np.uint64(1)) * _ALL
        carry = planes[i] ^ asked[:, None]
        for digit in digits:
            carried = digit & carry
            digit ^= carry
            carry = carried
        over |= carry
        if i % 8 == 7:  # rows whose distances all exceed the radius are done
            open_rows = (over != _ALL).any(axis=1)
            if not open_rows.all():
                rows, over, digits = rows[open_rows], over[open_rows], [d[open_rows] for d in digits]
            if not len(rows):
                break
    row, word = np.nonzero(over != _ALL)
    near = np.unpackbits((~over[row, word]).view("u1").reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(near)
    i, j = rows[row[at]], word[at] * 64 + bit
    inside = j < len(right)
    return i[inside], j[inside]


def _forest(prints: np.ndarray, keys: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the close fingerprints of the cells in sorted rows.

    Rows are compared in stripes. A stripe may hold many small cells (links
    between them are right too); a cell of several stripes has each pair of
    its stripes compared.
    """
    n = len(prints)
    label = np.arange(n)
    last = np.searchsorted(keys, keys, side="right")  # the end of each row's cell
    for lo in range(0, n, STRIPE):
        hi = min(lo + STRIPE, n)
        for start in range(lo, max(hi, int(last[hi - 1])), STRIPE):
            i, j = close_pairs(prints[lo:hi], prints[start : start + STRIPE], radius, same=start == lo)
            i, j = i + lo, j + start
            while len(i):  # join the groups of both ends, then point each row at its group's first
                a, b = label[i], label[j]
                apart = a != b
                if not apart.any():
                    break
                i, j, a, b = i[apart], j[apart], a[apart], b[apart]
                np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
                while (label != label[label]).any():
                    label = label[label]
    linked = np.nonzero(label != np.arange(n))[0]
    return prints[linked], prints[label[linked]]


def _cells(prints: DataFrame, radius: int) -> DataFrame:
    """``(cell, print)``: cells in which every pair within the radius meets at least once."""
    blocks = radius + 2  # two of them agree
    edges = [round(64 * b / blocks) for b in range(blocks + 1)]

    def slice_of(b: int) -> Column:
        width = edges[b + 1] - edges[b]
        return F.shiftrightunsigned("print", edges[b]).bitwiseAND(F.lit((1 << width) - 1))

    keys = F.array(*[
        F.xxhash64(F.lit(n), slice_of(a), slice_of(b))
        for n, (a, b) in enumerate(itertools.combinations(range(blocks), 2))
    ])
    keyed = prints.select("print", F.explode(keys).alias("key"))
    common = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    common = common.select("key", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(F.lit("part"), "print"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)),
    )
    return keyed.join(common, "key").select(F.explode(pairs).alias("cell"), "print")


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``(a, b)``: links that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per distinct fingerprint, in a long column named
    ``print``. The links are a part of all close pairs that leaves the same
    connected groups.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            found = _forest(rows["print"].to_numpy("i8").view("u8"), rows["cell"].to_numpy("i8"), radius)
            return pd.DataFrame({"a": found[0].view("i8"), "b": found[1].view("i8")})

        rest = None  # the last cell of a batch may go on in the next
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            open_cell = rows["cell"].to_numpy() == rows["cell"].iloc[-1]
            rest = rows[open_cell]
            if not open_cell.all():
                yield linked(rows[~open_cell])
        if rest is not None:
            yield linked(rest)

    cells = _cells(prints, radius).repartition("cell").sortWithinPartitions("cell")
    return cells.mapInPandas(run, "a long, b long").distinct()


def fingerprint_groups(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``(print, root)``: the group of each distinct fingerprint that is close to another one."""
    links = written(fingerprint_links(prints, radius), "simhash-links")
    return component_labels(links).select(F.col("node").alias("print"), F.col("label").alias("root"))


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for each row of ``df``.

    ``component_id`` is the smallest id among the documents that can be
    reached over links of ``radius`` differing bits or fewer. Texts without
    words (NULL too) share the fingerprint zero and are linked like others.
    Repeated rows stay; a row without an id gets its group's smallest id, or
    NULL if the group has none. Other columns are ignored.
    """
    rows = df.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("print"))
    rows = written(rows, "simhash-prints")
    prints = rows.groupBy("print").agg(F.min("id").alias("first_id"))
    roots = fingerprint_groups(prints.select("print"), radius)
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(firsts, "root").select("print", "component_id")
    return rows.join(groups, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each group, that with the smallest id stays.

    One row stays even where ids repeat or are NULL (these come last). All
    columns are kept.
    """
    packed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
        F.col(f"`{id_col}`").alias("id"),
        fingerprint_column(F.col(f"`{text_col}`"), shingle).alias("print"),
        F.monotonically_increasing_id().alias("place"),
    )
    rows = written(packed, "simhash-rows")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "place")
    prints = rows.groupBy("print").agg(F.min(order).alias("first"))
    roots = fingerprint_groups(prints.select("print"), radius)
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.place").alias("place"))
    return rows.join(kept, "place", "left_semi").select(*[F.col(f"row.`{c}`").alias(c) for c in df.columns])
