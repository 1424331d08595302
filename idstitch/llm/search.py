"""Exact top-k search by inner product over integer vectors.

Distributed histogram selection: every candidate is scored against a block of
queries, and the scores are only counted, in a histogram per query. The bin
that holds the k-th best score becomes the range of the next, finer histogram,
until the bin is a single score. A last pass keeps the rows at or above that
score; ties at it go to the smaller id. Scores are computed anew in each pass,
which is cheaper than storing one per pair.

Queries are taken in blocks of bounded size, so the tasks' memory depends on
neither table's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idstitch.llm.common import written

#: Queries that one pass over the candidates answers.
QUERY_BLOCK = 4_096

#: Candidates scored at once in a task.
ROW_BLOCK = 1_024

#: Bins of a histogram; a range of N scores takes log(N) / log(BINS) passes.
BINS = 256


def quantized(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; NULL if the vector can't be used.

    A vector that is NULL or empty or holds a NULL, NaN or infinite component
    gives NULL, and takes no part in a search.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))
    finite = F.forall(
        vector,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != F.lit(float("inf"))),
    )
    return F.when((F.size(vector) > 0) & F.coalesce(finite, F.lit(False)), whole)


def _scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer products, one row per vector and one column per query."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0))
    if largest * queries.shape[1] < 2**53:  # then floating-point sums are exact, and fast
        return (vectors.astype("f8") @ queries.astype("f8").T).astype("i8")
    return vectors @ queries.T


class _Block:
    """A block of queries with what is known of each k-th best score."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors

    def scored(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, scores, candidate?) for runs of rows; a row is no candidate for its own id."""
        for batch in batches:
            for lo in range(0, len(batch), ROW_BLOCK):
                part = batch.iloc[lo : lo + ROW_BLOCK]
                part = part[part["vector"].map(len) == self.vectors.shape[1]]
                if len(part):
                    ids = part["id"].to_numpy("i8")
                    yield ids, _scores(np.stack(part["vector"].to_numpy()), self.vectors), ids[:, None] != self.ids


def _score_ranges(rows: DataFrame, block) -> pd.DataFrame:
    def run(batches):
        b = block.value
        n = np.zeros(len(b.ids), "i8")
        low, high = np.full(len(n), np.iinfo("i8").max), np.full(len(n), np.iinfo("i8").min)
        for _, scores, other in b.scored(batches):
            n += other.sum(axis=0)
            low = np.minimum(low, np.where(other, scores, np.iinfo("i8").max).min(axis=0))
            high = np.maximum(high, np.where(other, scores, np.iinfo("i8").min).max(axis=0))
        yield pd.DataFrame({"q": np.arange(len(n)), "n": n, "low": low, "high": high})[n > 0]

    found = rows.mapInPandas(run, "q int, n long, low long, high long")
    return found.groupBy("q").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toPandas()


def _histograms(rows: DataFrame, block, low: np.ndarray, high: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Rows per query and bin; bin i holds the scores from ``low + i * width`` on, none above ``high``."""

    def run(batches):
        b = block.value
        counts = np.zeros((len(b.ids), BINS), "i8")
        columns = np.arange(len(b.ids)) * BINS
        for _, scores, other in b.scored(batches):
            inside = other & (scores >= low) & (scores <= high)
            bins = np.where(inside, scores - low, 0) // width
            counts += np.bincount((bins + columns)[inside], minlength=counts.size).reshape(counts.shape)
        q, at = np.nonzero(counts)
        yield pd.DataFrame({"q": q, "at": at, "n": counts[q, at]})

    found = rows.mapInPandas(run, "q int, at int, n long").groupBy("q", "at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros((len(low), BINS), "i8")
    out[found["q"], found["at"]] = found["n"]
    return out


def _kth_scores(rows: DataFrame, block, k: int) -> np.ndarray:
    """Each query's k-th best score (its lowest, if it has fewer candidates)."""
    queries = len(block.value.ids)
    ranges = _score_ranges(rows, block)
    low, high, wanted = np.zeros(queries, "i8"), np.zeros(queries, "i8"), np.ones(queries, "i8")
    at = ranges["q"].to_numpy("i8")
    low[at], high[at], wanted[at] = ranges["low"], ranges["high"], np.minimum(ranges["n"], k)
    while True:
        width = np.maximum(1, -(-(high - low + 1) // BINS))
        # Rows of the histogram from its highest bin down, until the k-th is reached.
        downward = np.cumsum(_histograms(rows, block, low, high, width)[:, ::-1], axis=1)
        reached = (downward >= wanted[:, None]).argmax(axis=1)
        above = np.where(reached > 0, downward[np.arange(queries), reached - 1], 0)
        low = low + (BINS - 1 - reached) * width
        high, wanted = low + width - 1, wanted - above
        has_any = np.isin(np.arange(queries), at)
        if (width[has_any] == 1).all():
            return np.where(has_any, low, np.iinfo("i8").max)


def _best_rows(rows: DataFrame, block, kth: np.ndarray, k: int) -> DataFrame:
    """Rows at or above each query's k-th score; a task keeps at most k of those at it."""

    def run(batches):
        b = block.value
        ties: dict[int, np.ndarray] = {}
        for ids, scores, other in b.scored(batches):
            r, q = np.nonzero(other & (scores > kth))
            yield pd.DataFrame({"query_id": b.ids[q], "vec_id": ids[r], "score": scores[r, q]})
            r, q = np.nonzero(other & (scores == kth))
            order = np.argsort(q, kind="stable")
            found, starts = np.unique(q[order], return_index=True)
            for query, same in zip(found, np.split(ids[r[order]], starts[1:])):
                ties[query] = np.sort(np.append(ties.get(query, same[:0]), same))[:k]
        for query, same in ties.items():
            yield pd.DataFrame({"query_id": b.ids[query], "vec_id": same, "score": kth[query]})

    return rows.mapInPandas(run, "query_id long, vec_id long, score long")


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, *, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k candidates with the largest inner product.

    Both tables hold an id and an array of integers; other columns are
    ignored. Rows whose id or vector is NULL take no part, nor do candidates
    of another length than the query. An id names one vector: a query is not
    its own candidate, and repeated query rows are answered once; repeated
    candidate rows each take a place. Ties go to
    the smaller id. Without queries the result is empty; a query with fewer
    than k candidates returns them all.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector")
    ).where("id is not null and vector is not null")
    rows = written(pick(vectors), "search-vectors")
    asked = pick(queries).dropDuplicates(["id"])
    asked = written(asked.withColumn("length", F.size("vector")), "search-queries")
    sizes = asked.groupBy("length").count().collect()
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for length, count in sorted(map(tuple, sizes)):
        blocks = -(-count // (QUERY_BLOCK // 2))  # hashing fills blocks unevenly
        for i in range(blocks):
            block = asked.where((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == i))
            block = block.select("id", "vector").toPandas()
            if len(block):
                shared = spark.sparkContext.broadcast(
                    _Block(block["id"].to_numpy("i8"), np.stack(block["vector"].to_numpy()))
                )
                found = found.unionByName(_best_rows(rows, shared, _kth_scores(rows, shared, k), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
