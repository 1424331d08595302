"""Reports over a resolution run: group shapes, hubs, outliers, sources.

Every report is an aggregation over the run's tables; group-level figures
are aggregated per group and joined back (never a window over a group, so a
giant group is not sent to one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idstitch.functions.columns import nulls_last_struct
from idstitch.operators.outliers import NORMAL, OUTLIER
from idstitch.plans.pipeline import Resolution
from idstitch.sources import store


def group_anchors(lookup: DataFrame) -> DataFrame:
    """``(group_id, anchor_value, anchor_type)``: each group's smallest member.

    Smallest by value then type in code-point order, NULL type last.
    """
    return lookup.groupBy("group_id").agg(F.min(nulls_last_struct("value", "type")).alias("_a")).select(
        "group_id", F.col("_a._v0").alias("anchor_value"), F.col("_a._v1").alias("anchor_type")
    )


def group_sizes(lookup: DataFrame) -> DataFrame:
    return lookup.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("group_size"))


def group_size_distribution(lookup: DataFrame) -> DataFrame:
    """How many groups there are of each size."""
    return (
        group_sizes(lookup)
        .groupBy("group_size")
        .agg(F.count(F.lit(1)).cast("long").alias("n_groups"))
        .select("group_size", "n_groups", (F.col("n_groups") * F.col("group_size")).alias("n_identifiers"))
    )


def largest_groups(lookup: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` largest groups, ties broken by anchor value then type."""
    per_group = lookup.groupBy("group_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_members"),
        F.count_if(F.col("type") == "customer_id").cast("long").alias("n_customer_ids"),
        F.count_distinct("type").cast("long").alias("n_types"),
    )
    ranked = per_group.join(group_anchors(lookup), "group_id")
    order = [F.col("n_members").desc(), F.col("anchor_value").asc_nulls_last(),
             F.col("anchor_type").asc_nulls_last()]
    # A distributed top-k (TakeOrderedAndProject); the window then runs on `top` rows only.
    best = ranked.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "anchor_value", "anchor_type", "n_members", "n_customer_ids", "n_types",
    )


def group_type_mix(lookup: DataFrame) -> DataFrame:
    """Members of each type in each group."""
    mix = lookup.groupBy("group_id", "type").agg(F.count(F.lit(1)).cast("long").alias("n_identifiers"))
    return mix.join(group_anchors(lookup), "group_id").select(
        "anchor_value", "anchor_type", "type", "n_identifiers"
    )


def multi_customer_groups(lookup: DataFrame, customer_type: str = "customer_id") -> DataFrame:
    """Groups holding two or more distinct customer values, with those values."""
    customers = (
        lookup.where(F.col("type") == customer_type)
        .select("group_id", "value")
        .distinct()
        .groupBy("group_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_customer_ids"),
            F.array_sort(F.collect_list("value")).alias("customer_ids"),
        )
        .where(F.col("n_customer_ids") >= 2)
    )
    sizes = lookup.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("n_members"))
    return customers.join(sizes, "group_id").join(group_anchors(lookup), "group_id").select(
        "anchor_value", "anchor_type", "n_customer_ids", "customer_ids", "n_members"
    )


def outlier_identifiers(res: Resolution) -> DataFrame:
    """Identifiers at an end of an outlier edge, with how abnormal those edges are."""
    out = res.edges.where(F.col("anomaly") == OUTLIER)
    ends = out.select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("node_id"), "edge_degree", "z_score"
    )
    per_node = ends.groupBy("node_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_outlier_edges"),
        F.max("edge_degree").cast("long").alias("max_degree"),
        F.max(F.abs("z_score")).cast("double").alias("max_abs_z"),
    )
    normal = res.edges.where(F.col("anomaly") == NORMAL)
    grouped = normal.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct().withColumn("_g", F.lit(True))
    d = res.dictionary.select("node_id", "value", "type")
    return per_node.join(grouped, "node_id", "left").join(d, "node_id").select(
        "value", "type", "n_outlier_edges", "max_degree", "max_abs_z",
        F.coalesce(F.col("_g"), F.lit(False)).alias("also_grouped"),
    )


def source_contribution(res: Resolution) -> DataFrame:
    """Sightings per source in the window, edges it saw first, and its outlier edges."""
    rows = res.windowed.groupBy("edge_source").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    edges = res.edges.groupBy("edge_source").agg(
        F.count(F.lit(1)).cast("long").alias("n_edges"),
        F.count_if(F.col("anomaly") == OUTLIER).cast("long").alias("n_outlier_edges"),
    )
    joined = rows.join(edges, rows["edge_source"].eqNullSafe(edges["edge_source"]), "left")
    return joined.select(
        rows["edge_source"], "n_rows",
        F.coalesce(F.col("n_edges"), F.lit(0)).cast("long").alias("n_edges"),
        F.coalesce(F.col("n_outlier_edges"), F.lit(0)).cast("long").alias("n_outlier_edges"),
    )


def text_pair_groups(res: Resolution) -> DataFrame:
    """Group of each distinct text pair that encodes to a Normal edge.

    Under either matching mode all edges from one text pair share degree,
    score and flag, and they connect, so a text pair has one group.
    """
    d = res.dictionary.select("node_id", "value", "type")
    lab = res.labelled_edges.where(F.col("anomaly") == NORMAL).select("src", "dst", "group_id")
    s = d.select(F.col("node_id").alias("src"), F.col("value").alias("node_1"), F.col("type").alias("type_1"))
    t = d.select(F.col("node_id").alias("dst"), F.col("value").alias("node_2"), F.col("type").alias("type_2"))
    enc = lab.join(s, "src").join(t, "dst")
    keys = ["node_1", "node_2"] if res.params.get("match_on") == "value" else ["node_1", "type_1", "node_2", "type_2"]
    return enc.groupBy(*keys).agg(F.min("group_id").alias("group_id"))


def group_time_span(res: Resolution) -> DataFrame:
    """First and last sighting, sightings and sources of every group."""
    keys = ["node_1", "node_2"] if res.params.get("match_on") == "value" else ["node_1", "type_1", "node_2", "type_2"]
    pair_groups = text_pair_groups(res)
    rows = res.windowed.where(F.col("node_1").isNotNull() & F.col("node_2").isNotNull())
    cond = [rows[k].eqNullSafe(pair_groups[k]) if k.startswith("type") else rows[k] == pair_groups[k] for k in keys]
    sighted = rows.join(pair_groups, cond).select("group_id", "observed_at", "edge_source")
    per_group = sighted.groupBy("group_id").agg(
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
        F.count(F.lit(1)).cast("long").alias("n_sightings"),
        F.count_distinct("edge_source").cast("long").alias("n_sources"),
    )
    return per_group.join(group_anchors(res.lookup), "group_id").select(
        "anchor_value", "anchor_type", "first_observed", "last_observed", "n_sightings", "n_sources"
    )


def outlier_merge_impact(res: Resolution) -> DataFrame:
    """For each outlier end: its outlier partners and the groups they (and it) hold."""
    out = res.edges.where(F.col("anomaly") == OUTLIER).where(F.col("src") != F.col("dst"))
    both = out.select(F.col("src").alias("node_id"), F.col("dst").alias("partner")).unionByName(
        out.select(F.col("dst").alias("node_id"), F.col("src").alias("partner"))
    ).distinct()
    all_ends = res.edges.where(F.col("anomaly") == OUTLIER).select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("node_id")
    ).distinct()
    comp = res.components.select(F.col("node_id").alias("_n"), F.col("group_id").alias("_g"))
    partner_groups = both.join(comp, both["partner"] == comp["_n"], "left").select("node_id", "partner", "_g")
    own_groups = all_ends.join(comp, all_ends["node_id"] == comp["_n"], "left").select(
        "node_id", F.lit(None).cast("long").alias("partner"), "_g"
    )
    per_node = partner_groups.unionByName(own_groups).groupBy("node_id").agg(
        F.count_distinct("partner").cast("long").alias("n_outlier_partners"),
        F.count_distinct("_g").cast("long").alias("n_groups_touched"),
    )
    d = res.dictionary.select("node_id", "value", "type")
    return per_node.join(d, "node_id").select("value", "type", "n_outlier_partners", "n_groups_touched")


def membership_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two lookups: each identifier ``added``, ``removed``, ``changed`` or ``same``.

    Two identifiers' fellow-member sets are equal exactly when their groups
    overlap completely: ``|A ∩ B| = |A| = |B|``. Identifiers with the same old and
    new group have the same answer, so it is found once per pair of groups
    (no member lists, and identifier text meets the answers in one join).
    """
    o = old.select("value", "type", F.col("group_id").alias("g_old"))
    n = new.select("value", "type", F.col("group_id").alias("g_new"))
    cond = (o["value"] == n["value"]) & o["type"].eqNullSafe(n["type"])
    both = o.join(n, cond, "full_outer").select(
        F.coalesce(o["value"], n["value"]).alias("value"),
        F.when(o["value"].isNotNull(), o["type"]).otherwise(n["type"]).alias("type"),
        "g_old", "g_new",
    ).transform(store.as_files)
    overlaps = both.groupBy("g_old", "g_new").agg(F.count(F.lit(1)).alias("overlap")).transform(store.as_files)
    for side in ("old", "new"):
        sizes = overlaps.groupBy(f"g_{side}").agg(F.sum("overlap").alias(f"{side}_size"))
        overlaps = overlaps.join(sizes.where(F.col(f"g_{side}").isNotNull()), f"g_{side}", "left")
    status = (
        F.when(F.col("g_old").isNull(), F.lit("added"))
        .when(F.col("g_new").isNull(), F.lit("removed"))
        .when((F.col("overlap") == F.col("old_size")) & (F.col("overlap") == F.col("new_size")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    answers = overlaps.select(
        F.col("g_old").alias("_o"), F.col("g_new").alias("_n"), status.alias("status"),
        F.col("old_size").cast("long"), F.col("new_size").cast("long"),
    )
    same_groups = F.col("g_old").eqNullSafe(F.col("_o")) & F.col("g_new").eqNullSafe(F.col("_n"))
    return both.join(answers, same_groups).select("value", "type", "status", "old_size", "new_size")


def value_match_merges(by_value: DataFrame, by_value_type: DataFrame) -> DataFrame:
    """Identifiers whose fellow members differ between the two matching modes."""
    ch = membership_changes(by_value, by_value_type)
    return ch.where(F.col("status") != "same").select(
        "value", "type", F.col("old_size").alias("size_value"), F.col("new_size").alias("size_value_type")
    )


def approx_quantiles(values: DataFrame, col: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """``(q, value)`` rows: approximate quantiles, exact for q = 1 (the maximum).

    ``percentile_approx`` keeps a bounded sketch per partition (rank error
    about ``1 / accuracy`` of the row count) and merges sketches.
    """
    inner = [q for q in qs if q < 1.0]
    aggs = [F.max(col).alias("_max")]
    if inner:
        aggs.append(F.percentile_approx(col, inner, accuracy).alias("_p"))
    row = values.agg(*aggs)
    entries = [F.struct(F.lit(float(q)).alias("q"), F.col("_p")[i].alias("v")) for i, q in enumerate(inner)]
    entries += [F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("v")) for q in qs if q >= 1.0]
    return row.select(F.inline(F.array(*entries)))
