"""What the resolved identities are used for: lasting numbers, audience figures, upload checks.

``lookup`` is always the identity lookup of a run: one row per identifier,
``(value, type, group_id)``. Group sizes are not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idstitch.operators import components as cc
from idstitch.operators.numbering import dense_number
from idstitch.sources import known_ids, store


def stable_identity_ids(lookup: DataFrame, known: DataFrame, seen: DataFrame, store_dir: str) -> DataFrame:
    """Give every identity a number that lasts from run to run.

    An identity's number is the smallest dictionary number among its members,
    so new members never change it and merged identities keep the smaller one.
    The dictionary starts as ``known``; identifiers of ``seen`` (value, type,
    first_seen) that it lacks get the next numbers, which are stored in
    ``<store_dir>/dictionary`` and read by the next run. ``is_new`` tells that
    ``known`` holds no member. The table is replaced in ``<store_dir>/identities``.
    """
    spark = lookup.sparkSession
    dictionary_path = f"{store_dir}/dictionary"
    dictionary = known
    if store.current_version(spark, dictionary_path):
        dictionary = store.read_table(spark, dictionary_path)
    merged = known_ids.upsert_known_ids(dictionary, seen, dictionary_path)

    numbers = merged.groupBy(F.col("value").alias("_v"), F.col("type").alias("_t")).agg(F.min("node_id").alias("_n"))
    old = known.select(F.col("value").alias("_kv"), F.col("type").alias("_kt"), F.lit(True).alias("_old")).distinct()
    members = (
        lookup.join(numbers, (F.col("value") == F.col("_v")) & F.col("type").eqNullSafe(F.col("_t")))
        .join(old, (F.col("value") == F.col("_kv")) & F.col("type").eqNullSafe(F.col("_kt")), "left")
    )
    identities = members.groupBy("group_id").agg(
        F.min("_n").cast("long").alias("identity_id"), (F.count("_old") == 0).alias("is_new")
    )
    store.publish(
        lookup.join(identities, "group_id").select("value", "type", "identity_id", "is_new"),
        f"{store_dir}/identities",
    )
    return store.read_table(spark, f"{store_dir}/identities")


def monthly_people_reached(windowed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct identifiers and distinct people that each source saw per month.

    A person is a group. Sightings are reduced to distinct identifiers per
    month and source before they meet the lookup.
    """
    month = F.trunc(F.to_date("observed_at"), "month").alias("month")
    ends = F.array(*[
        F.struct(F.col(f"node_{i}").alias("value"), F.col(f"type_{i}").alias("type")) for i in (1, 2)
    ])
    seen = windowed.select(month, "edge_source", F.inline(ends)).distinct()
    groups = lookup.select(F.col("value").alias("_v"), F.col("type").alias("_t"), "group_id")
    people = (
        seen.join(groups, (F.col("value") == F.col("_v")) & F.col("type").eqNullSafe(F.col("_t")))
        .groupBy("month", "edge_source", "group_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return people.groupBy("month", "edge_source").agg(
        F.sum("n").cast("long").alias("n_identifiers"), F.count(F.lit(1)).cast("long").alias("n_people")
    )


def value_groups(lookup: DataFrame) -> DataFrame:
    """``(value, group_id)`` of a run that matched on the value alone."""
    return lookup.select("value", "group_id").distinct()


def upload_merge_preview(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """How many existing groups each uploaded file would join together.

    ``lines`` has ``file_name``, ``node_1`` and ``node_2``. Each file is judged
    alone: its lines link the groups of their values, and values without a
    group can connect groups too. One component search serves all files.
    """
    links = lines.groupBy("file_name", "node_1", "node_2").agg(F.count(F.lit(1)).alias("n")).transform(store.as_files)
    values = links.select("file_name", F.explode(F.array("node_1", "node_2")).alias("value")).distinct()
    placed = values.join(value_groups(lookup), "value", "left").withColumn(
        "_new", F.when(F.col("group_id").isNull(), F.col("value"))
    ).transform(store.as_files)
    # A node is an existing group or a new value, as one file sees it.
    nodes = dense_number(
        placed.select("file_name", "group_id", "_new").distinct(), [F.col("file_name"), F.col("group_id"), F.col("_new")],
        "node",
    )
    at = placed.join(
        nodes.select(F.col("file_name").alias("_f"), F.col("group_id").alias("_g"), F.col("_new").alias("_w"), "node"),
        (F.col("file_name") == F.col("_f")) & F.col("group_id").eqNullSafe(F.col("_g")) & F.col("_new").eqNullSafe(F.col("_w")),
    ).select("file_name", "value", "node")
    a = at.select("file_name", F.col("value").alias("node_1"), F.col("node").alias("a"))
    b = at.select("file_name", F.col("value").alias("node_2"), F.col("node").alias("b"))
    found = cc.component_labels(
        links.join(a, ["file_name", "node_1"]).join(b, ["file_name", "node_2"]).select("a", "b"), nodes
    )
    joined = nodes.join(found, "node").groupBy("file_name", "label").agg(
        F.count("group_id").alias("n_old"), F.count("_new").alias("n_new")
    )
    figures = joined.groupBy("file_name").agg(
        F.sum("n_new").cast("long").alias("n_new_values"),
        F.sum("n_old").cast("long").alias("n_groups_touched"),
        F.count_if(F.col("n_old") > 0).cast("long").alias("n_groups_after"),
        F.max("n_old").cast("long").alias("max_joined"),
    )
    n_lines = links.groupBy("file_name").agg(F.sum("n").cast("long").alias("n_lines"))
    return n_lines.join(figures, "file_name")
