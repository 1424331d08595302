"""Find documents that hold benchmark items, by greedy string tiling.

Runs of a few words that a document shares with an item are seeds. For each
item with a seed, the longest common run of words is marked, then the longest
run that overlaps no marked one, and so on. The share of the item's words that
end up marked is its coverage, which is high too where its passages stand in
another order. Equal runs are found by running Karp-Rabin hashes, and then
compared word by word.

Items are sent to the tasks in blocks of bounded size; a larger benchmark
means more blocks, not larger ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and marks of scripts that put no spaces between words: Thai, Lao,
#: Burmese, Khmer, Tai, Balinese, Javanese, Chinese and Japanese.
_UNSPACED = (
    "\u0E01-\u0E3A\u0E40-\u0E4E\u0E81-\u0ECE\u1000-\u103F\u1050-\u108F\u1780-\u17D3\u1950-\u19CF\u1A20-\u1A7C"
    "\u1B00-\u1B4C\uA980-\uA9C0\uAA60-\uAADF\u3005-\u3007\u3041-\u309F\u30A1-\u30FA\u30FC-\u30FF\u3105-\u312F"
    "\u31A0-\u31BF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\U00020000-\U0003FFFF"
)
UNSPACED = re.compile(f"[{_UNSPACED}]")
WORD = re.compile(r"\w+")
WORD_OR_CHARACTER = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")

#: Bytes of item text that are sent to the tasks at once.
BLOCK_BYTES = 16_000_000

_BASE = np.uint64(0x9E37_79B9_7F4A_7C15)


def _words(text: str | None) -> list[str]:
    """Lower-case words; in scripts without spaces each character is a word of its own."""
    text = (text or "").lower()
    return (WORD_OR_CHARACTER if UNSPACED.search(text) else WORD).findall(text)


class _Running:
    """Hashes of all runs of any length in a sequence of word numbers."""

    def __init__(self, words: np.ndarray):
        # powers[n] = base**n; sums[n] adds up words weighted by them. Both wrap at 64 bits.
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(len(words), _BASE, "u8")), dtype="u8")
        self.sums = np.append(np.uint64(0), np.cumsum((words + 7).astype("u8") * self.powers[:-1], dtype="u8"))

    def runs(self, size: int, most: int) -> np.ndarray:
        """Hash of the run of ``size`` words at each place, comparable up to ``most`` places."""
        count = len(self.sums) - size
        if count <= 0:
            return np.zeros(0, "u8")
        # Bring each run to the same power, so that its place doesn't matter.
        lift = _powers(most)[most - np.arange(count)]
        return (self.sums[size:] - self.sums[:count]) * lift


def _powers(most: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(most, _BASE, "u8")), dtype="u8")


def tiles(item: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: ``(item place, text place, length)`` of common runs, longest first.

    Runs don't overlap in either sequence and have ``shortest`` words or more.
    """
    most = max(len(item), len(text))
    own, other = _Running(item), _Running(text)
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    found = []

    def common(size: int) -> tuple[list[tuple[int, int]], dict[int, list[int]]]:
        """Unmarked runs of ``size`` words with equal hashes: those of the item, and the text's places by hash."""
        ours, at = _free_runs(own, free_item, size, most)
        theirs, places = _free_runs(other, free_text, size, most)
        shared = np.isin(theirs, ours)
        by_hash: dict[int, list[int]] = {}
        for key, place in zip(theirs[shared].tolist(), places[shared].tolist()):
            by_hash.setdefault(key, []).append(place)
        return list(zip(ours.tolist(), at.tolist())) if by_hash else [], by_hash

    size = min(len(item), len(text))
    while size >= shortest:
        # A common run holds shorter ones, so halving finds the longest.
        low = shortest - 1
        while low < size:
            middle = (low + size + 1) // 2
            ours, theirs = (_free_runs(r, f, middle, most)[0] for r, f in ((own, free_item), (other, free_text)))
            low, size = (middle, size) if np.isin(ours, theirs).any() else (low, middle - 1)
        if size < shortest:
            break
        runs, by_hash = common(size)
        for key, i in runs:
            for j in by_hash.get(key, ()):
                if (
                    free_item[i : i + size].all() and free_text[j : j + size].all()
                    and np.array_equal(item[i : i + size], text[j : j + size])
                ):
                    found.append((i, j, size))
                    free_item[i : i + size] = free_text[j : j + size] = False
                    break
        size -= 1
    return found


def _free_runs(running: _Running, free: np.ndarray, size: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs of ``size`` words that hold no marked word."""
    marked = np.append(0, np.cumsum(~free))
    places = np.nonzero(marked[size:] == marked[:-size])[0]
    return running.runs(size, most)[places], places


class Benchmark:
    """A block of items, indexed by their runs of ``shortest`` words."""

    def __init__(self, items: list[tuple[int, str]], shortest: int, coverage: float):
        self.shortest, self.coverage = shortest, coverage
        self.numbers: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray]] = []
        for item_id, text in items:
            words = _words(text)
            if len(words) >= shortest:
                numbers = [self.numbers.setdefault(w, len(self.numbers)) for w in words]
                self.items.append((item_id, np.array(numbers, "i8")))
        seeds = [(self._seeds(words), i) for i, (_, words) in enumerate(self.items)]
        hashes = np.concatenate([np.zeros(0, "u8"), *[s for s, _ in seeds]])
        owners = np.concatenate([np.zeros(0, "i8"), *[np.full(len(s), i) for s, i in seeds]])
        order = np.argsort(hashes, kind="stable")
        self.seeds, self.owners = hashes[order], owners[order]

    def _seeds(self, words: np.ndarray) -> np.ndarray:
        """Hash of the ``shortest`` words from each place on."""
        runs = np.lib.stride_tricks.sliding_window_view(words.astype("u8"), self.shortest)
        return runs @ _powers(self.shortest - 1)

    def contained(self, text: str | None) -> list[dict]:
        """The items that a text covers far enough, with their tiles."""
        get = self.numbers.get
        words = np.array([get(w, -1) for w in _words(text)], "i8")
        if len(words) < self.shortest:
            return []
        known = np.nonzero(np.lib.stride_tricks.sliding_window_view(words >= 0, self.shortest).all(axis=1))[0]
        if not len(known):
            return []
        seeds = np.unique(self._seeds(words)[known])
        lo, hi = np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, side="right")
        shared = np.concatenate([np.zeros(0, "i8"), *[self.owners[a:b] for a, b in zip(lo, hi) if b > a]])
        found = []
        for i, count in zip(*np.unique(shared, return_counts=True)):
            item_id, item = self.items[i]
            # A seed covers as many words as a shortest run; with too few seeds the item can't be held.
            if count * self.shortest < self.coverage * len(item):
                continue
            runs = tiles(item, words, self.shortest)
            covered = sum(size for _, _, size in runs) / len(item)
            if covered >= self.coverage:
                found.append({
                    "item_id": item_id, "coverage": covered,
                    "tiles": [{"item_start": a, "text_start": b, "length": n} for a, b, n in runs],
                })
        return found


_FOUND = "array<struct<item_id: long, coverage: double, tiles: array<struct<item_start: int, text_start: int, length: int>>>>"


def _lookup(shared):
    """Function of a text column: the items of a broadcast block that each text holds."""

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.contained(t) for t in texts])

    return F.pandas_udf(run, _FOUND)


def _contained_in(
    df: DataFrame, text: Column, items: DataFrame, shortest: int, coverage: float
) -> Iterator[Column]:
    """For each block of items, a column with the items that a text covers."""
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 2 * total // BLOCK_BYTES + 1  # hashing fills blocks unevenly
    for i in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        benchmark = Benchmark(list(map(tuple, block)), shortest, coverage)
        yield _lookup(df.sparkSession.sparkContext.broadcast(benchmark))(text)


def contaminated(
    df: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    shortest: int = 5, coverage: float = 0.8,
) -> DataFrame:
    """``(<id_col>, item_id, coverage, tiles)`` for each item that a document of ``df`` holds.

    ``items`` has ``item_id`` and ``text``. An item is held if common runs of
    ``shortest`` words or more cover a share of at least ``coverage`` of its
    words; case and punctuation don't count, and in scripts without spaces each
    character is a word. Items of fewer than ``shortest`` words can't be told
    from ordinary text and are never reported. NULL and empty texts hold
    nothing; repeated rows are reported each.
    """
    parts = []
    for found in _contained_in(df, F.col(text_col), items, shortest, coverage):
        rows = df.select(F.col(id_col), found.alias("_found"))
        parts.append(rows.select(id_col, F.inline("_found")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_contaminated(
    df: DataFrame, items: DataFrame, *, text_col: str = "text", shortest: int = 5, coverage: float = 0.8
) -> DataFrame:
    """The rows of ``df`` that hold no item (see ``contaminated``), with all columns."""
    kept = df
    for found in _contained_in(df, F.col(f"`{text_col}`"), items, shortest, coverage):
        kept = kept.where(F.size(found) == 0)
    return kept
