"""Which links hold together what should be apart.

Links are ranked, 1 being the strongest. Adding them from the strongest on joins
nodes into ever larger parts. A link that joins two parts with nodes of different
labels is the weakest link of the strongest path between those nodes: without it
they would be apart, or joined by something weaker still.

Links cannot be added one by one on a cluster. Instead every node picks its
strongest link, and all nodes that the picks connect become one. As a node's other
links are weaker than its pick, it is known from which rank on the node belongs to
the larger part, and so which labels the part has at each rank. The picks at least
halve the nodes of every connected group, so few passes suffice for any shape.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idstitch.sources.store import as_files

#: Rank of a link that does not exist: weaker than all.
NEVER = (1 << 63) - 1


def _counted(df: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """``df``, stored, and for how many of its rows the condition holds."""
    df = as_files(df)
    return df, df.where(condition).count()


def _picks(links: DataFrame, staying: DataFrame | None = None) -> tuple[DataFrame, int]:
    """``(node, pick, root)``: each node's strongest link, and the node that stands for all that the picks connect.

    Nodes of ``staying`` pick nothing. Also returns the number of picks.
    """
    ends = links.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other"), "rank"),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other"), "rank"),
    )))
    if staying is not None:
        ends = ends.join(staying.select("node"), "node", "left_anti")
    picks = ends.groupBy("node").agg(F.min("rank").alias("pick"), F.min_by("other", "rank").alias("other"))
    picks, n = _counted(picks)
    # Following the picks, ranks fall until two nodes have picked the same link; the smaller one is the root.
    same = picks.select(F.col("node").alias("other"), F.col("pick").alias("other_pick"))
    root = F.when((F.col("pick") == F.col("other_pick")) & (F.col("node") < F.col("other")), F.col("node"))
    found = picks.join(same, "other", "left").select("node", "pick", F.coalesce(root, "other").alias("root"))
    moved = n
    while moved:
        further = found.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found, moved = _counted(found.join(further, "root", "left").select(
            "node", "pick", F.coalesce("next", "root").alias("root"), (F.col("next") != F.col("root")).alias("moved")
        ), "moved")
        found = found.drop("moved")
    return found, n


def _joined(links: DataFrame, picks: DataFrame) -> DataFrame:
    """The strongest link between each two roots."""
    for end in "ab":
        roots = picks.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        links = links.join(roots, end, "left").withColumn(end, F.coalesce(f"root_{end}", end)).drop(f"root_{end}")
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return as_files(links.where("a != b").groupBy(*pair).agg(F.min("rank").alias("rank")))


def merging_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``rank`` of every link that is the weakest on the strongest path between two differently labelled nodes.

    ``links`` has ``(a, b, rank)`` with distinct ranks; loops are ignored.
    ``labels`` has ``(node, label)``, one row for each labelled node.
    """
    links = links.where("a != b").select("a", "b", "rank")
    # A node without label goes with its strongest link, which then separates no labels.
    while True:
        picks, n = _picks(links, labels)
        if not n:
            break
        links = _joined(links, picks)

    # From rank ``mixed`` on, a node's part has several labels.
    nodes = as_files(labels.select("node", "label", F.lit(NEVER).alias("mixed")))
    # Links inside a node; whether they join different labels shows once all stronger links are in.
    inside = links.select("rank", F.col("a").alias("node")).limit(0)
    found = []
    while True:
        picks, n = _picks(links)
        if not n:
            break
        gone = picks.where("node != root").join(nodes, "node")
        inside = inside.join(gone.select("node", "pick", "root", "mixed"), "node", "left")
        found.append(inside.where("rank < pick and mixed <= rank").select("rank"))
        inside = inside.where("pick is null or rank >= pick").select("rank", F.coalesce("root", "node").alias("node"))
        inside = inside.unionByName(gone.select(F.col("pick").alias("rank"), F.col("root").alias("node")))
        roots = nodes.select(F.col("node").alias("root"), F.col("label").alias("root_label"))
        since = F.when(F.col("label") != F.col("root_label"), F.col("pick")).otherwise(F.greatest("pick", "mixed"))
        changed = gone.join(roots, "root").groupBy(F.col("root").alias("node")).agg(F.min(since).alias("since"))
        inside, found[-1] = as_files(inside), as_files(found[-1])
        nodes = as_files(nodes.join(gone.select("node"), "node", "left_anti").join(changed, "node", "left").select(
            "node", "label", F.least("mixed", "since").alias("mixed")
        ))
        links = _joined(links, picks)
    last = inside.join(nodes, "node").where("mixed <= rank").select("rank")
    return functools.reduce(DataFrame.unionByName, found, last)
