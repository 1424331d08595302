"""Graph diagnostics over the Normal links of a run: hop depth and bridges.

Both are level-synchronous breadth-first searches run as DataFrame joins,
one round per level (the number of rounds is the groups' depth, not their
size); each round is written to files.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idstitch.operators.outliers import NORMAL
from idstitch.plans.reports import group_anchors
from idstitch.sources import store


#: Tables that one plan stacks before they are written as one.
MOST_TABLES = 50


def _stacked(tables: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, tables)


def normal_links(seeded: DataFrame) -> DataFrame:
    """Undirected Normal links as arcs both ways, self-loops and repeats removed."""
    e = seeded.where((F.col("anomaly") == NORMAL) & (F.col("src") != F.col("dst")))
    one = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    return one.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        one.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).transform(store.as_files)


def anchor_nodes(res) -> DataFrame:
    """``(group_id, node_id)`` of each group's anchor (smallest value, then type)."""
    anchors = group_anchors(res.lookup)
    d = res.dictionary.select("node_id", F.col("value").alias("anchor_value"), F.col("type").alias("anchor_type"))
    cond = (anchors["anchor_value"] == d["anchor_value"]) & anchors["anchor_type"].eqNullSafe(d["anchor_type"])
    return anchors.join(d, cond).select("group_id", "node_id", anchors["anchor_value"], anchors["anchor_type"])


def bfs_levels(arcs: DataFrame, roots: DataFrame) -> DataFrame:
    """``(node, hops, parent)``: breadth-first level from the nearest root.

    ``parent`` is the smallest neighbour one level closer (NULL for roots).
    Each round expands only the newest level. Links are undirected, so what it
    reaches is new unless it lies in one of the last two levels.
    """
    frontier = roots.select(
        F.col("node"), F.lit(0).alias("hops"), F.lit(None).cast("long").alias("parent")
    ).transform(store.as_files)
    levels, recent = [frontier], frontier
    for k in itertools.count(1):
        step = frontier.join(arcs, frontier["node"] == arcs["src"]).groupBy(arcs["dst"].alias("node")).agg(
            F.min(arcs["src"]).alias("parent")
        )
        fresh = step.join(recent.select("node"), "node", "left_anti").select(
            "node", F.lit(k).alias("hops"), "parent"
        ).transform(store.as_files)
        if fresh.isEmpty():
            return _stacked(levels)
        levels.append(fresh)
        if len(levels) > MOST_TABLES:
            levels = [_stacked(levels).transform(store.as_files)]
        recent, frontier = frontier.unionByName(fresh), fresh


def hops_from_anchor(res) -> DataFrame:
    """Each grouped identifier with its group's anchor and its hop distance from it."""
    anchors = anchor_nodes(res).transform(store.as_files)
    arcs = normal_links(res.edges)
    levels = bfs_levels(arcs, anchors.select(F.col("node_id").alias("node")))
    d = res.dictionary.select("node_id", "value", "type")
    comp = res.components.select("node_id", "group_id")
    return (
        comp.join(levels, comp["node_id"] == levels["node"])
        .join(anchors.select("group_id", "anchor_value", "anchor_type"), "group_id")
        .join(d, "node_id")
        .select("value", "type", "anchor_value", "anchor_type", F.col("hops").cast("int"))
    )


def bridge_links(res, windowed: DataFrame) -> DataFrame:
    """Normal links whose removal splits their group.

    A breadth-first tree is grown from each group's anchor. Every link not in
    the tree closes a cycle: both of its ends walk up the tree (the deeper one
    first) until they meet, marking each tree link they pass as covered.
    Walkers at the same position are merged each round, so the work per round
    is bounded by the number of distinct positions. Tree links never covered
    are the bridges.
    """
    anchors = anchor_nodes(res)
    arcs = normal_links(res.edges)
    levels = bfs_levels(arcs, anchors.select(F.col("node_id").alias("node")))
    tree = levels.where(F.col("parent").isNotNull()).select(
        F.col("node").alias("child"), "parent"
    )
    lv = levels.select(F.col("node").alias("_n"), F.col("hops").alias("_h"), F.col("parent").alias("_p"))
    links = arcs.where(F.col("src") < F.col("dst"))
    tree_links = tree.select(F.least("child", "parent").alias("src"), F.greatest("child", "parent").alias("dst"))
    non_tree = links.join(tree_links, ["src", "dst"], "left_anti").select(
        F.col("src").alias("x"), F.col("dst").alias("y")
    ).distinct()

    def positions(w: DataFrame) -> DataFrame:
        a = lv.select(F.col("_n").alias("_xn"), F.col("_h").alias("xh"), F.col("_p").alias("xp"))
        b = lv.select(F.col("_n").alias("_yn"), F.col("_h").alias("yh"), F.col("_p").alias("yp"))
        return w.join(a, w["x"] == a["_xn"]).join(b, w["y"] == b["_yn"]).select("x", "y", "xh", "xp", "yh", "yp")

    walkers = non_tree.transform(store.as_files)
    covered = []
    while walkers.limit(1).count():
        pos = positions(walkers)
        move_x = F.col("xh") >= F.col("yh")
        move_y = F.col("yh") >= F.col("xh")
        cov = pos.select(
            F.explode(F.array(F.when(move_x, F.col("x")), F.when(move_y, F.col("y")))).alias("child")
        ).where(F.col("child").isNotNull()).distinct()
        covered.append(cov.transform(store.as_files))
        if len(covered) > MOST_TABLES:
            covered = [_stacked(covered).distinct().transform(store.as_files)]
        walkers = pos.select(
            F.when(move_x, F.col("xp")).otherwise(F.col("x")).alias("x"),
            F.when(move_y, F.col("yp")).otherwise(F.col("y")).alias("y"),
        ).where(F.col("x") != F.col("y")).distinct().transform(store.as_files)
    bridges = tree.join(_stacked(covered), "child", "left_anti") if covered else tree
    bridges = bridges.select(
        F.least("child", "parent").alias("a"), F.greatest("child", "parent").alias("b")
    ).transform(store.as_files)
    return with_sightings(bridges, res, windowed).drop("a", "b")


def with_sightings(links: DataFrame, res, windowed: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with the text of both ends and ``n_sightings``, the observations of either order."""
    d = res.dictionary.select("node_id", "value", "type")
    da = d.select(F.col("node_id").alias("a"), F.col("value").alias("value_a"), F.col("type").alias("type_a"))
    db = d.select(F.col("node_id").alias("b"), F.col("value").alias("value_b"), F.col("type").alias("type_b"))
    named = links.join(da, "a").join(db, "b")
    by_type = res.params.get("match_on") != "value"
    keys = ["node_1", "type_1", "node_2", "type_2"] if by_type else ["node_1", "node_2"]
    rows = windowed.where(F.col("node_1").isNotNull() & F.col("node_2").isNotNull())
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def sightings(first: str, second: str) -> F.Column:
        cond = (counts["node_1"] == named[f"value_{first}"]) & (counts["node_2"] == named[f"value_{second}"])
        if by_type:
            cond = cond & counts["type_1"].eqNullSafe(named[f"type_{first}"]) & counts["type_2"].eqNullSafe(
                named[f"type_{second}"]
            )
        return cond

    same_text = (named["value_a"] == named["value_b"]) & (
        named["type_a"].eqNullSafe(named["type_b"]) if by_type else F.lit(True)
    )
    fwd = named.join(counts, sightings("a", "b"), "left").groupBy("a", "b").agg(F.sum("n").alias("_f"))
    rev = named.join(counts, sightings("b", "a"), "left").groupBy("a", "b").agg(F.sum("n").alias("_r"))
    out = named.join(fwd, ["a", "b"]).join(rev, ["a", "b"])
    total = F.coalesce(F.col("_f"), F.lit(0)) + F.when(same_text, F.lit(0)).otherwise(
        F.coalesce(F.col("_r"), F.lit(0))
    )
    return out.select("a", "b", "value_a", "type_a", "value_b", "type_b", total.cast("long").alias("n_sightings"))
