"""Edge degree, its z-score, and the outlier flag.

The degree used by the outlier test belongs to an *edge* and depends on
column order: ``max(out_degree(src), in_degree(dst))``, where out_degree
counts edges with the node first and in_degree edges with the node second.
``a->b, b->c`` therefore gives both edges degree 1. It is not undirected
node degree.

Statistics are per edge, so a hub holding a share ``p`` of all edges scores
about ``sqrt((1 - p) / p)``: above roughly 10% it stays under a threshold of
3, and above roughly 90% the ordinary edges are the ones flagged. The test is
two-sided on purpose: abnormally low degrees count too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NORMAL, OUTLIER = "Normal", "Outlier"


def node_degrees(edges: DataFrame) -> DataFrame:
    """``(node_id, out_degree, in_degree)`` for every end of an edge.

    Both ends are stacked in one scan and counted by one partial
    aggregation, so a hub is combined map-side rather than in one task.
    """
    ends = F.array(
        F.struct(F.col("src").alias("node_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("node_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )
    return (
        edges.select(F.inline(ends))
        .groupBy("node_id")
        .agg(F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"))
    )


def edge_degrees(edges: DataFrame) -> DataFrame:
    """Add ``edge_degree`` to each edge (aggregate, then two many-to-one joins).

    A hub shows up as one hot join key; adaptive execution splits that
    partition of the edge side instead of sending the hub to one task.
    """
    deg = node_degrees(edges)
    out_d = deg.select(F.col("node_id").alias("_o_node"), F.col("out_degree").alias("_out"))
    in_d = deg.select(F.col("node_id").alias("_i_node"), F.col("in_degree").alias("_in"))
    joined = (
        edges.join(out_d, edges["src"] == out_d["_o_node"], "left")
        .join(in_d, edges["dst"] == in_d["_i_node"], "left")
    )
    return joined.withColumn(
        "edge_degree", F.greatest(F.col("_out"), F.col("_in")).cast("long")
    ).drop("_o_node", "_out", "_i_node", "_in")


def degree_stats(edges: DataFrame) -> DataFrame:
    """One row: ``n_edges``, mean and sample standard deviation of edge_degree."""
    return edges.agg(
        F.count(F.lit(1)).cast("long").alias("n_edges"),
        F.avg("edge_degree").cast("double").alias("mean_degree"),
        F.stddev_samp("edge_degree").cast("double").alias("stddev_degree"),
    )


def score_edges(edges: DataFrame) -> DataFrame:
    """Add ``z_score = (edge_degree - mean) / stddev``.

    0 when the standard deviation is 0 (all degrees equal), NULL when there
    is a single edge. The one-row statistics are attached by a broadcast
    cross join, whose size is fixed at one row.
    """
    stats = degree_stats(edges)
    z = (
        F.when(F.col("_n") <= 1, F.lit(None).cast("double"))
        .when(F.col("_sd") == 0, F.lit(0.0))
        .otherwise((F.col("edge_degree") - F.col("_mean")) / F.col("_sd"))
    )
    one_row = F.broadcast(
        stats.select(
            F.col("n_edges").alias("_n"), F.col("mean_degree").alias("_mean"),
            F.col("stddev_degree").alias("_sd"),
        )
    )
    return edges.crossJoin(one_row).withColumn("z_score", z.cast("double")).drop("_n", "_mean", "_sd")


def flag_outliers(edges: DataFrame, z_threshold: float | None = 3.0) -> DataFrame:
    """Add ``anomaly``: ``Outlier`` when ``|z_score| > z_threshold``, else ``Normal``.

    Strict and two-sided; a NULL score is ``Normal``; no row is dropped.
    ``z_threshold=None`` turns flagging off (every edge ``Normal``); 0 keeps
    its literal meaning (every edge off the mean is an outlier).
    """
    if z_threshold is None:
        flag = F.lit(NORMAL)
    else:
        flag = F.when(F.abs(F.col("z_score")) > F.lit(float(z_threshold)), F.lit(OUTLIER)).otherwise(
            F.lit(NORMAL)
        )
    return edges.withColumn("anomaly", flag)
