"""Group labels: seeding, mirroring, label rounds and connected components.

Two ways to reach the groups are offered:

* ``propagate_labels`` / ``label_rounds`` follow the pipeline's own round
  rule, which moves the smallest label two hops per round; the number of
  rounds grows with the graph's diameter. They exist for audit: the
  convergence trace and the round that last changed each arc.
* ``component_labels`` finds the groups by randomised contraction: linked
  nodes are joined and only the links between joined nodes go on, so the graph
  shrinks in each round and long paths resolve in a logarithmic number of
  rounds.

Every loop runs on the Spark driver as a sequence of DataFrame jobs; each
round is cut from its lineage by writing it to files (or to a published
table when a state folder is given, so a stopped run resumes from the last
completed round). Only one change count per round returns to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from idstitch.functions.columns import asc_nulls_last
from idstitch.operators.numbering import dense_number
from idstitch.operators.outliers import NORMAL
from idstitch.sources import store


#: Rounds whose choices one plan joins; the driver keeps every plan that it ran, with its steps.
LEVELS = 4

#: Links from which on a round's choices are no longer copied to the driver and every executor for a join.
#: Spark judges by the size of files, and numbers take up far less there than in memory.
MOST_COPIED = 500_000


class NotConvergedError(RuntimeError):
    """Raised when labels still change after the allowed number of rounds."""


def seed_groups(edges: DataFrame, label_offset: int = 0) -> DataFrame:
    """Give each Normal edge its own label: its rank among *all* edges by (src, dst).

    Outlier edges take part in the ranking but get a NULL label, so they
    leave gaps in the numbering. Ranking runs on range partitions.
    """
    ranked = dense_number(edges, asc_nulls_last("src", "dst"), "_rank", offset=label_offset)
    return ranked.withColumn(
        "group_id", F.when(F.col("anomaly") == NORMAL, F.col("_rank")).cast("long")
    ).drop("_rank")


def mirror_edges(edges: DataFrame) -> DataFrame:
    """Append a reversed copy of every edge (outliers too), keeping all other columns.

    A self-loop yields two equal rows. One scan produces both copies.
    """
    others = [c for c in edges.columns if c not in ("src", "dst")]
    both = F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst"), *others),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), *others),
    )
    return edges.select(F.inline(both)).select(*edges.columns)


def _cut(df: DataFrame, state_path: str | None, folder: str | None = None) -> DataFrame:
    """Materialise one round: a published table if resumable, else files (below ``folder``, if given)."""
    if state_path is None:
        return store.as_files(df, folder)
    store.publish(df, state_path)
    return store.read_table(df.sparkSession, state_path)


def _stored_rounds(spark, state_dir: str | None) -> list[DataFrame]:
    """The links that earlier starts stored for each round, first to last."""
    tables = []
    while state_dir and store.current_version(spark, f"{state_dir}/links={len(tables)}"):
        tables.append(store.read_table(spark, f"{state_dir}/links={len(tables)}"))
    return tables


def _heads(links: DataFrame, k: int) -> DataFrame:
    """``(node, head)``: of a node and its neighbours, the one that comes first in round ``k``'s order."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
    )))
    place = lambda node: F.xxhash64(F.lit(k), node)
    first = ends.groupBy("node").agg(F.min_by("other", place("other")).alias("other"))
    return first.select(
        "node", F.when(place("other") < place("node"), F.col("other")).otherwise(F.col("node")).alias("head")
    )


def component_labels(
    links: DataFrame,
    nodes: DataFrame | None = None,
    *,
    state_dir: str | None = None,
    on_round: Callable[[int, int], None] | None = None,
) -> DataFrame:
    """``(node, label, last_round)``: the label is one node of the connected component.

    ``links`` has columns ``(a, b)`` (undirected, any order, self-links
    ignored); ``nodes`` (column ``node``) adds isolated nodes. Linked nodes
    need not be among them.

    Randomised contraction: in each round the nodes get a new random order,
    every node joins the first of itself and its neighbours, and the links
    between joined nodes go on to the next round without loops and repeats. A
    round leaves at most about three quarters of the nodes, whatever the
    graph's shape, so long chains and hubs take few rounds and later rounds
    are small. It ends when no link is left; then the rounds' choices are
    joined from the last one back. ``last_round`` is the last round in which a
    node's group was joined to another node (NULL if none).

    With ``state_dir``, the links of each round are stored there, and a new
    start goes on after the last complete round. ``on_round(k, n)`` is told
    how many links round ``k`` has left.
    """
    spark = links.sparkSession
    folder = store.work_dir(spark, "rounds")

    def kept(df: DataFrame, k: int) -> tuple[DataFrame, int]:
        count = Observation()
        df = df.observe(count, F.count(F.lit(1)).alias("n"))
        return _cut(df, f"{state_dir}/links={k}" if state_dir else None, f"{folder}/links={k}"), int(count.get["n"])

    def between(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    def moderate(df: DataFrame, n_links: int) -> DataFrame:
        return df.hint("merge") if n_links > MOST_COPIED else df

    rounds = _stored_rounds(spark, state_dir)
    if rounds:
        left = rounds[-1].count()
    else:
        links = links.where("a != b").select(*between("a", "b"))
        if nodes is not None:  # a link to itself keeps a node until the end of the first round
            links = links.unionByName(nodes.select(F.col("node").alias("a"), F.col("node").alias("b")))
        first, left = kept(links.distinct(), 0)
        rounds = [first]
    sizes = {len(rounds) - 1: left}  # links left after a round; unknown for most rounds before a restart
    choices = {}  # by round; those of rounds before a restart are found again from the links
    while left:
        k = len(rounds)
        heads = choices[k] = store.as_files(_heads(rounds[-1], k), folder)
        heads = moderate(heads, left)
        joined = rounds[-1].join(heads.select(F.col("node").alias("a"), F.col("head").alias("_a")), "a")
        joined = joined.join(heads.select(F.col("node").alias("b"), F.col("head").alias("_b")), "b")
        links_left, left = kept(joined.where("_a != _b").select(*between("_a", "_b")).distinct(), k)
        rounds.append(links_left)
        sizes[k] = left
        store.remove_work_dir(spark, f"{folder}/links={k - 1}")
        if on_round is not None:
            on_round(k, left)

    labels = spark.createDataFrame([], "node long, label long, last_round int")
    for k in range(len(rounds) - 1, 0, -1):
        later = labels.select(F.col("node").alias("head"), "label", "last_round")
        moved = F.when(F.col("head") != F.col("node"), F.lit(k))
        heads = choices[k] if k in choices else _heads(rounds[k - 1], k)
        labels = heads.join(moderate(later, sizes.get(k, MOST_COPIED + 1)), "head", "left").select(
            "node", F.coalesce("label", "head").alias("label"), F.coalesce("last_round", moved).alias("last_round")
        )
        if k % LEVELS == 1 and k > 1:
            labels = store.as_files(labels, folder)
    labels = _cut(labels, f"{state_dir}/labels" if state_dir else None)
    store.remove_work_dir(spark, folder)
    return labels


def normal_components(
    edges: DataFrame, *, state_dir: str | None = None, on_round: Callable[[int, int], None] | None = None
) -> DataFrame:
    """``(node_id, group_id, last_round)`` for every end of a Normal edge.

    Direction is ignored; outlier edges do not connect. ``group_id`` is the
    number of one of the component's nodes.
    """
    normal = edges.where(F.col("anomaly") == NORMAL)
    loops = normal.where("src = dst").select(F.col("src").alias("node"))
    found = component_labels(
        normal.select(F.col("src").alias("a"), F.col("dst").alias("b")), loops, state_dir=state_dir, on_round=on_round
    )
    return found.select(F.col("node").alias("node_id"), F.col("label").alias("group_id"), "last_round")


def node_seed_labels(seeded: DataFrame) -> DataFrame:
    """``(node_id, seed)``: the smallest seed label among a node's Normal edges."""
    normal = seeded.where(F.col("anomaly") == NORMAL)
    ends = F.array(
        F.struct(F.col("src").alias("node_id"), F.col("group_id").alias("seed")),
        F.struct(F.col("dst").alias("node_id"), F.col("group_id").alias("seed")),
    )
    return normal.select(F.inline(ends)).groupBy("node_id").agg(F.min("seed").alias("seed"))


def connected_components(seeded: DataFrame) -> DataFrame:
    """``(node_id, group_id)`` for every end of a Normal edge.

    As ``normal_components``, but ``group_id`` is the smallest seed label
    among the Normal edges of the node's component. The smallest seed is
    aggregated per component and joined back (no window, so a giant component
    is not sent to one task).
    """
    found = normal_components(seeded).withColumnRenamed("group_id", "label")
    per_label = found.join(node_seed_labels(seeded), "node_id").groupBy("label").agg(F.min("seed").alias("group_id"))
    return found.join(per_label, "label").select("node_id", F.col("group_id").cast("long"))


def _neighbour_min(arcs: DataFrame, values: DataFrame, col: str) -> DataFrame:
    """``(node, col)``: minimum of ``values[col]`` over each node's arc targets."""
    return (
        arcs.join(values, arcs["dst"] == values["node"])
        .groupBy(arcs["src"].alias("node"))
        .agg(F.min(values[col]).alias(col))
    )


def label_rounds(
    arcs: DataFrame,
    *,
    rounds: int | None = None,
    max_rounds: int = 1000,
    on_round: Callable[[int, int], None] | None = None,
) -> DataFrame:
    """Run the pipeline's label rounds over the Normal arcs of ``mirror_edges``.

    One round sets, from the previous labels, ``m(w) = min label(w->x)`` and
    then ``label(u->v) = min m(w)`` over arcs ``w->v``. After the first round
    every arc into ``v`` carries the same label, so the state is kept per
    node: ``(node, label, in_arcs, last_round)``. Round 0 compares with the
    per-arc seed labels. ``rounds=None`` runs to the first round that changes
    nothing (raising after ``max_rounds``); ``on_round(k, n_changed)``
    receives the number of arcs each round changed.
    """
    a = arcs.where(F.col("anomaly") == NORMAL).select("src", "dst", "group_id")
    a = a.transform(store.as_files)
    # Round 0 starts from the per-arc seed labels.
    m0 = a.groupBy(F.col("src").alias("node")).agg(F.min("group_id").alias("m"))
    l1 = _neighbour_min(a, m0, "m").select(F.col("node").alias("_v"), F.col("m").alias("_l"))
    per_arc = a.join(l1, a["dst"] == l1["_v"]).withColumn("_chg", F.col("group_id") != F.col("_l"))
    state = per_arc.groupBy(F.col("dst").alias("node")).agg(
        F.min("_l").alias("label"),
        F.count(F.lit(1)).alias("in_arcs"),
        F.when(F.max("_chg"), F.lit(0)).cast("int").alias("last_round"),
        F.sum(F.col("_chg").cast("long")).alias("_n"),
    )
    obs = Observation()
    state = state.observe(obs, F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).drop("_n")
    state = state.transform(store.as_files)
    n_changed = int(obs.get["n"])
    if on_round is not None:
        on_round(0, n_changed)
    done = 1
    if rounds is not None and done >= rounds:
        return state
    k = 1
    while True:
        if rounds is None and n_changed == 0:
            return state
        if rounds is None and k >= max_rounds:
            raise NotConvergedError(f"labels still changing after {max_rounds} rounds")
        m = _neighbour_min(a, state.select("node", "label"), "label").withColumnRenamed("label", "m")
        new = _neighbour_min(a, m, "m").withColumnRenamed("m", "new")
        nxt = state.join(new, "node").select(
            "node", F.col("new").alias("label"), "in_arcs",
            F.when(F.col("new") != F.col("label"), F.lit(k)).otherwise(F.col("last_round"))
            .cast("int").alias("last_round"),
            F.when(F.col("new") != F.col("label"), F.col("in_arcs")).otherwise(F.lit(0)).alias("_d"),
        )
        obs = Observation()
        nxt = nxt.observe(obs, F.coalesce(F.sum("_d"), F.lit(0)).alias("n")).drop("_d")
        state = nxt.transform(store.as_files)
        n_changed = int(obs.get["n"])
        if on_round is not None:
            on_round(k, n_changed)
        k += 1
        done += 1
        if rounds is not None and done >= rounds:
            return state


def propagate_labels(arcs: DataFrame, rounds: int = 1) -> DataFrame:
    """Arcs with their labels after a fixed number of rounds (depth-limited matching).

    Outlier arcs keep a NULL label. ``rounds=0`` returns the seed labels.
    """
    if rounds <= 0:
        return arcs.select("src", "dst", "edge_id", "anomaly", "group_id")
    state = label_rounds(arcs, rounds=rounds)
    lab = state.select(F.col("node").alias("_v"), F.col("label").alias("_l"))
    return arcs.join(lab, arcs["dst"] == lab["_v"], "left").select(
        "src", "dst", "edge_id", "anomaly",
        F.when(F.col("anomaly") == NORMAL, F.col("_l")).cast("long").alias("group_id"),
    )
