"""Merkle manifest of a dataset: one root digest that fixes every row.

Rows are leaves of one tree per group (such as a source); the groups' roots are
the leaves of a last tree. A proof holds the siblings of a row's ancestors, so
a received copy of the row can be checked against the root alone.

Trees are built by slot pivots. A parent's children are spread into ``FANOUT``
columns by conditional aggregates. All columns joined give the parent's digest;
without a child's own column they give its siblings. No group of rows is larger
than ``FANOUT``, however large a source is.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idstitch.llm.common import written
from idstitch.operators.numbering import dense_number

#: Children of a node.
FANOUT = 16

_SLOTS = [f"slot{i}" for i in range(FANOUT)]


def row_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of the fields' texts, each with its length in bytes in front; NULL is written ``-``."""

    def part(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        size = F.octet_length(text).cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(size, F.lit(":"), text))

    return F.sha2(F.concat(*[part(f) for f in fields]), 256)


def root_from(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def path_digest(path: str | Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's to the root's, left to right."""
    siblings = F.transform(path, lambda run: F.concat(run["before"], run["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _parents(runs: DataFrame) -> DataFrame:
    size = F.ceil(F.col("size") / FANOUT).cast("long")
    digest = F.sha2(F.concat_ws("", *_SLOTS), 256)
    return runs.select("tree", F.col("parent").alias("place"), size.alias("size"), digest.alias("digest"))


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of siblings of each level, and ``(tree, height, digest)`` of the trees' roots.

    ``nodes`` has a node's tree, its place there, the tree's size and the digest.
    """
    levels: list[DataFrame] = []
    roots: list[DataFrame] = []
    while True:
        roots.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        spread = [F.expr(f"max(if(place % {FANOUT} = {i}, digest, null)) as {name}") for i, name in enumerate(_SLOTS)]
        runs = nodes.where("size > 1").groupBy("tree", "size", F.expr(f"place div {FANOUT}").alias("parent"))
        level = written(runs.agg(*spread), "manifest-level")
        if level.isEmpty():
            return levels, functools.reduce(DataFrame.unionByName, roots)
        levels.append(level)
        nodes = _parents(level)


def _proved(nodes: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``nodes`` with their ``path``; ``roots`` has the trees' heights, their own paths and columns to hand down."""
    handed = [c for c in roots.columns if c not in ("tree", "height", "path")]
    before, after = (
        ", ".join(f"if(place % {FANOUT} {side} {i}, {name}, null)" for i, name in enumerate(_SLOTS)) for side in "><"
    )
    own_run = F.expr(f"struct(concat_ws('', {before}) as before, concat_ws('', {after}) as after)")

    def roots_at(height: int) -> DataFrame:
        return roots.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "path", *handed)

    def below(children: DataFrame, height: int, parents: DataFrame) -> DataFrame:
        """Paths of the nodes of a height, from those of their parents."""
        runs = levels[height].join(parents.withColumnRenamed("place", "parent"), ["tree", "parent"]).drop("size")
        children = children.withColumn("parent", F.expr(f"place div {FANOUT}"))
        return children.join(runs, ["tree", "parent"]).select(
            *[c for c in children.columns if c != "parent"], F.concat(F.array(own_run), "path").alias("path"), *handed
        )

    known = roots_at(len(levels))
    for height in range(len(levels) - 1, 0, -1):
        inner = below(_parents(levels[height - 1]).select("tree", "place"), height, known)
        known = inner.unionByName(roots_at(height))
    single = nodes.join(roots_at(0).drop("place"), "tree").select(*nodes.columns, "path", *handed)
    return below(nodes, 0, known).unionByName(single.where("size = 1")) if levels else single


def manifest(
    rows: DataFrame, *, digest_col: str = "leaf", group_col: str = "source", order_col: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Proof and roots of every row: ``keep``, the digest, ``subroot``, ``root`` and ``path``.

    ``path`` lists, from the leaf up, the digests before and after the node in
    its run of siblings, joined as text. A group's rows are ordered by
    ``order_col``, NULL first, then by digest; groups are ordered by name, NULL
    first. Equal rows each have a place of their own. No rows give no rows.
    """
    leaves = written(rows.select(
        F.col(group_col).alias("group"), F.col(order_col).alias("order"), F.col(digest_col).alias("digest"),
        F.struct(*[F.col(c) for c in keep]).alias("row"),
    ), "manifest-leaves")
    first = lambda *names: [F.col(n).asc_nulls_first() for n in names]
    leaves = dense_number(leaves, first("group", "order", "digest"), "number")
    groups = leaves.groupBy("group").agg(F.min("number").alias("start"), F.count(F.lit(1)).alias("size"))
    groups = dense_number(groups, first("group"), "tree")
    leaves = leaves.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("number") - F.col("start")).alias("place"), "size", "digest", "row"
    )
    levels, subroots = _levels(leaves)

    subroots = written(subroots, "manifest-subroots")
    whole = subroots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
        F.lit(subroots.count()).alias("size"), "digest", F.col("tree").alias("own_tree"), "height",
    )
    top_levels, top = _levels(whole.select("tree", "place", "size", "digest"))
    root = top.first()
    top = top.select("tree", "height", F.expr("array()").cast("array<struct<before: string, after: string>>").alias("path"))
    groups_proved = _proved(whole, top_levels, top).select(
        F.col("own_tree").alias("tree"), "height", "path", F.col("digest").alias("subroot")
    )
    return _proved(leaves, levels, written(groups_proved, "manifest-groups")).select(
        "row.*", F.col("digest").alias(digest_col), "subroot", F.lit(root["digest"] if root else None).alias("root"), "path"
    )


def check_copies(
    docs: DataFrame, received: dict[str, str], *, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group_col: str = "source", id_col: str = "doc_id",
) -> DataFrame:
    """Check received copies of rows against the manifest of the originals.

    ``received`` names, for the fields that were sent, the column with the value
    that arrived. Returns each row's id, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (see ``path_digest``), ``folded_root`` (what the copy and
    the row's proof lead to) and ``verified`` (it is the root). Any field may be
    NULL; other columns of ``docs`` are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), row_digest(fields).alias("leaf"),
        row_digest([received.get(f, f) for f in fields]).alias("copy"),
    )
    proved = manifest(rows, group_col="group", order_col="id", keep=("id", "copy"))
    return proved.select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", path_digest("path").alias("proof_sha256"),
        root_from("copy", "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
