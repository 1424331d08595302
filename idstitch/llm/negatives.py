"""Hard negatives for training embeddings: near misses of an anchor and its positives.

An anchor's positives are the rows of its own label with the largest inner
products. A hard negative has another label and scores nearly as high as a
positive: inside a window below it, so that it is neither easy nor likely to be
a positive that lacks its label.

Both searches run on cover trees. One more component brings all vectors of a
tree to the same norm, so a vector's distance to an anchor falls as their inner
product grows, and a node's covering radius bounds the products of all rows
below it. A search skips nodes outside its window, opens the leaf with the
highest bound first, scores the leaf's rows exactly and ends when no bound
reaches the rows it has.

Tasks plant a tree on each bounded run of their rows. Anchors come in blocks of
bounded size, so memory depends on neither table's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idstitch.llm.common import written
from idstitch.operators.numbering import dense_number
from idstitch.sources.store import work_dir

#: Rows of a tree, of a leaf at most, and children of a node at most.
TREE_ROWS, LEAF_ROWS, CHILDREN = 16_384, 256, 16

#: Anchors that one pass over the rows answers.
ANCHOR_BLOCK = 4_096

_FOUND = "search int, score long, id long"


class CoverTree:
    """A cover tree over integer vectors, for searches by inner product."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        plain = vectors.astype("f8")
        norms = (plain**2).sum(axis=1)
        self.reach = float(norms.max())  # the squared norm that all points get
        self._points = np.column_stack([plain, np.sqrt(self.reach - norms)])
        self.centres: list[int] = []
        self.radii: list[float] = []
        self.parents: list[int] = []
        self.leaves: dict[int, np.ndarray] = {}
        waiting = [(0, np.arange(len(ids)), -1)]
        while waiting:
            waiting += self._plant(*waiting.pop())

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self._points[rows] - self._points[centre]) ** 2).sum(axis=1))

    def _plant(self, centre: int, rows: np.ndarray, parent: int) -> list[tuple[int, np.ndarray, int]]:
        """Add a node and return its children: rows around centres that are more than half its radius apart."""
        node, nearest = len(self.centres), self._distances(rows, centre)
        radius = float(nearest.max())
        self.centres.append(centre)
        self.radii.append(radius)
        self.parents.append(parent)
        if len(rows) <= LEAF_ROWS or radius == 0:
            self.leaves[node] = rows
            return []
        centres, owner = [centre], np.zeros(len(rows), "i8")
        most = min(CHILDREN, -(-2 * len(rows) // LEAF_ROWS))
        while len(centres) < most and nearest.max() > radius / 2:
            centres.append(int(rows[nearest.argmax()]))
            distances = self._distances(rows, centres[-1])
            closer = distances < nearest
            owner[closer], nearest[closer] = len(centres) - 1, distances[closer]
        return [(child, rows[owner == i], node) for i, child in enumerate(centres)]

    def _bounds(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Highest product that each leaf can hold for each search; -inf if none can lie in the window."""
        size = (vectors**2).sum(axis=1)
        total = size + self.reach
        slack = 1e-9 * total + 1e-6  # far above the rounding errors of distances
        products = self._points[self.centres, :-1] @ vectors.T
        upper = np.empty_like(products)
        for node, (radius, parent) in enumerate(zip(self.radii, self.parents)):
            # Squared distance = total - 2 * product.
            away = np.sqrt(np.maximum(total - 2 * products[node], 0))
            most = (total - np.maximum(away - radius, 0) ** 2) / 2 + slack
            least = (total - (away + radius) ** 2) / 2 - slack
            most[(most < low) | (least > high)] = -np.inf
            upper[node] = most if parent < 0 else np.minimum(most, upper[parent])
        return upper[list(self.leaves)]

    def search(
        self, anchors: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
        *, k: int, same_label: bool,
    ) -> pd.DataFrame:
        """``(search, score, id)``: each search's k best rows with scores from ``low`` to ``high``.

        ``same_label`` searches the rows of the anchor's label, else those of all others.
        """
        upper = self._bounds(vectors.astype("f8"), low, high)
        leaves = list(self.leaves.values())
        for i, rows in enumerate(leaves):
            kinds = np.unique(self.labels[rows])
            held = np.isin(labels, kinds) if same_label else (labels != kinds[0]) | (len(kinds) > 1)
            upper[i, ~held] = -np.inf
        order = np.argsort(-upper, axis=0)
        own, score, row = np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "i8")
        worst = np.full(len(anchors), -np.inf)  # the k-th best score so far
        start = 0
        while start < len(order):  # the best leaf first, then the next 2, 4, 8, ...
            turn = order[start : 2 * start + 1]
            bound = np.take_along_axis(upper, turn, axis=0)
            opened = (bound > -np.inf) & (bound >= worst)
            if not opened.any():
                break
            start += len(turn)
            found = [(own, score, row)]
            for leaf in np.unique(turn[opened]):
                asked = np.flatnonzero(((turn == leaf) & opened).any(axis=0))
                scores = inner_products(self.vectors[leaves[leaf]], vectors[asked])
                r, s = np.nonzero((scores >= np.maximum(low, worst)[asked]) & (scores <= high[asked]))
                rows, searches = leaves[leaf][r], asked[s]
                right = ((self.labels[rows] == labels[searches]) == same_label) & (self.ids[rows] != anchors[searches])
                found.append((searches[right], scores[r[right], s[right]], rows[right]))
            own, score, row = map(np.concatenate, zip(*found))
            best = np.lexsort((self.ids[row], -score, own))
            own, score, row = own[best], score[best], row[best]
            place = np.arange(len(own)) - np.searchsorted(own, own)
            worst[own[place == k - 1]] = score[place == k - 1]
            own, score, row = own[place < k], score[place < k], row[place < k]
        return pd.DataFrame({"search": own, "score": score.astype("i8"), "id": self.ids[row]})


def inner_products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact products of integer vectors, one row per vector and one column per query."""
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0))
    if largest * rows.shape[1] < 2**53:  # then floating-point sums are exact, and fast
        return rows.astype("f8") @ queries.astype("f8").T
    return rows @ queries.T


def _trees(batches: Iterator[pd.DataFrame]) -> Iterator[CoverTree]:
    """Cover trees over runs of at most about ``TREE_ROWS`` rows."""
    held: list[pd.DataFrame] = []

    def planted() -> CoverTree:
        rows = pd.concat(held)
        held.clear()
        return CoverTree(rows["id"].to_numpy("i8"), rows["label"].to_numpy("i8"), np.stack(rows["vector"].to_numpy()))

    for batch in batches:
        for at in range(0, len(batch), TREE_ROWS):
            held.append(batch.iloc[at : at + TREE_ROWS])
            if sum(map(len, held)) >= TREE_ROWS:
                yield planted()
    if sum(map(len, held)):
        yield planted()


def _searched(rows: DataFrame, searches: tuple, *, k: int, same_label: bool) -> DataFrame:
    """``(search, score, id, rank)``: the k best rows of the whole table for each search."""
    shared = rows.sparkSession.sparkContext.broadcast(searches)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree in _trees(batches):
            yield tree.search(*shared.value, k=k, same_label=same_label)

    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    found = rows.select("id", "label", "vector").mapInPandas(run, _FOUND)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector",
) -> DataFrame:
    """The best rows of other labels that score from ``low`` to ``high`` percent of a positive's score.

    Both tables hold an id, an integer label and an array of integers; other
    columns are ignored. Returns ``(anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score)`` for each anchor and each of its
    ``positives`` best rows of the same label; ties go to the smaller id. Fewer
    rows are returned where fewer fit, none for a positive below zero.

    Rows with a NULL id, label or vector take no part, nor do rows whose vectors
    have another length than the anchor's. An anchor is no candidate for its own
    id; repeated anchors are answered once, repeated candidates each count.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<long>").alias("vector"), F.size(vector_col).alias("length"),
    ).where("id is not null and label is not null and length > 0")
    rows = written(pick(vectors), "negatives-vectors")
    asked = dense_number(pick(anchors).dropDuplicates(["id"]), [F.col("length"), F.col("id")], "number")
    asked = asked.withColumn("block", F.expr(f"(number - 1) div {ANCHOR_BLOCK}"))
    out = work_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for length, block in sorted(map(tuple, asked.select("length", "block").distinct().collect())):
        own = asked.where((F.col("length") == length) & (F.col("block") == block)).toPandas()
        same_length = rows.where(F.col("length") == length)
        ids, labels = own["id"].to_numpy("i8"), own["label"].to_numpy("i8")
        points = np.stack(own["vector"].to_numpy())
        any_score = np.full(len(own), np.iinfo("i8").min), np.full(len(own), np.iinfo("i8").max)
        near = _searched(same_length, (ids, labels, points, *any_score), k=positives, same_label=True).toPandas()
        at, score = near["search"].to_numpy("i8"), near["score"].to_numpy("i8")
        if not len(near):
            continue
        window = -(-low * score // 100), high * score // 100
        found = _searched(
            same_length, (ids[at], labels[at], points[at], *window), k=negatives, same_label=False
        )
        pairs = spark.createDataFrame(pd.DataFrame({
            "search": np.arange(len(at)), "anchor_id": ids[at], "positive_id": near["id"], "positive_score": score,
        }))
        found.join(F.broadcast(pairs), "search").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)
