"""Identifier dictionary and encoded, de-duplicated edges.

An identifier is a ``(value, type)`` pair of exact text. The dictionary gives
each identifier of the window a dense ``long`` in text order; the graph work
runs on those numbers.

Two matching modes decide which identifiers an observation links:

* ``"value"``: every identifier whose value equals ``node_1`` links to every
  identifier whose value equals ``node_2``, whatever the types;
* ``"value_type"``: the row links exactly ``(node_1, type_1)`` to
  ``(node_2, type_2)``; a NULL type matches only a NULL type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idstitch.functions.columns import asc_nulls_last, edge_fingerprint, nulls_last_struct
from idstitch.operators.numbering import dense_number

MATCH_MODES = ("value", "value_type")

EDGE_COLUMNS = ["observed_at", "src", "type_1", "dst", "type_2", "edge_source"]


def _check_mode(match_on: str) -> None:
    if match_on not in MATCH_MODES:
        raise ValueError(f"match_on must be one of {MATCH_MODES}, got {match_on!r}")


def stack_identifiers(pairs: DataFrame) -> DataFrame:
    """Both ends of every observation as ``(observed_at, value, type)``.

    One scan produces two rows per input row; repeats, NULL times and NULL
    values are kept.
    """
    ends = F.array(
        F.struct(F.col("observed_at"), F.col("node_1").alias("value"), F.col("type_1").alias("type")),
        F.struct(F.col("observed_at"), F.col("node_2").alias("value"), F.col("type_2").alias("type")),
    )
    return pairs.select(F.inline(ends))


def first_seen(identifiers: DataFrame) -> DataFrame:
    """Earliest time of each ``(value, type)``; NULL value or type are identifiers too."""
    return identifiers.groupBy("value", "type").agg(F.min("observed_at").alias("first_seen"))


def build_dictionary(pairs: DataFrame, offset: int = 0) -> DataFrame:
    """Number the identifiers of ``pairs`` ``offset + 1 ...`` densely.

    Order is value then type by code points, NULLs last. The numbering runs
    on range partitions (see ``numbering``), never in one task.
    """
    seen = first_seen(stack_identifiers(pairs))
    numbered = dense_number(seen, asc_nulls_last("value", "type"), "node_id", offset=offset)
    return numbered.select("node_id", "value", "type", "first_seen")


def _value_nodes(dictionary: DataFrame, side: str) -> DataFrame:
    return dictionary.where(F.col("value").isNotNull()).select(
        F.col("node_id").alias(side), F.col("value").alias(f"_v_{side}"),
        F.col("type").alias(f"_t_{side}"),
    )


def _join_ends(rows: DataFrame, dictionary: DataFrame, match_on: str) -> DataFrame:
    """Replace node_1/node_2 by node numbers through two equi-joins."""
    left, right = _value_nodes(dictionary, "src"), _value_nodes(dictionary, "dst")
    on_src = rows["node_1"] == left["_v_src"]
    on_dst = rows["node_2"] == right["_v_dst"]
    if match_on == "value_type":
        on_src = on_src & rows["type_1"].eqNullSafe(left["_t_src"])
        on_dst = on_dst & rows["type_2"].eqNullSafe(right["_t_dst"])
    return rows.join(left, on_src, "inner").join(right, on_dst, "inner")


def encode_pairs(pairs: DataFrame, dictionary: DataFrame, match_on: str = "value_type") -> DataFrame:
    """Encode every observation (repeats kept) into ``(src, dst)`` node numbers."""
    _check_mode(match_on)
    rows = pairs.where(F.col("node_1").isNotNull() & F.col("node_2").isNotNull())
    return _join_ends(rows, dictionary, match_on).select(*EDGE_COLUMNS)


def dedupe_edges(edges: DataFrame) -> DataFrame:
    """One edge per ordered ``(src, dst)``, carrying its earliest sighting.

    The kept sighting is first by ``observed_at, edge_source, type_1,
    type_2`` ascending with NULLs last. ``min`` over a struct is a partial
    aggregate, so a pair seen millions of times is combined map-side.
    """
    first = F.min(nulls_last_struct("observed_at", "edge_source", "type_1", "type_2")).alias("k")
    return edges.groupBy("src", "dst").agg(first).select(
        F.col("k._v0").alias("observed_at"), "src", F.col("k._v2").alias("type_1"),
        "dst", F.col("k._v3").alias("type_2"), F.col("k._v1").alias("edge_source"),
    )


def distinct_edges(pairs: DataFrame, dictionary: DataFrame, match_on: str = "value_type") -> DataFrame:
    """``dedupe_edges(encode_pairs(...))`` computed with far less data movement.

    Each ordered node pair comes from exactly one distinct text pair
    (``(node_1, node_2)`` in value mode, with the types in value-type mode),
    so the earliest sighting is taken per text pair *before* the joins.
    Repeated sightings never reach a shuffle of the joins, and the joins
    need no second de-duplication.
    """
    _check_mode(match_on)
    keys = ["node_1", "node_2"] if match_on == "value" else ["node_1", "type_1", "node_2", "type_2"]
    rows = pairs.where(F.col("node_1").isNotNull() & F.col("node_2").isNotNull())
    first = F.min(nulls_last_struct("observed_at", "edge_source", "type_1", "type_2")).alias("k")
    per_text_pair = rows.groupBy(*keys).agg(first)
    if match_on == "value":
        per_text_pair = per_text_pair.select(
            "node_1", "node_2", F.col("k._v2").alias("type_1"), F.col("k._v3").alias("type_2"), "k"
        )
    joined = _join_ends(per_text_pair, dictionary, match_on)
    return joined.select(
        F.col("k._v0").alias("observed_at"), "src", F.col("type_1"), "dst", F.col("type_2"),
        F.col("k._v1").alias("edge_source"),
    )


def fingerprint_edges(edges: DataFrame, separator: str = ":") -> DataFrame:
    """Add ``edge_id`` = MD5 of ``src<separator>dst`` and drop the type columns."""
    return edges.select(
        "observed_at", "src", "dst", edge_fingerprint("src", "dst", separator).alias("edge_id"),
        "edge_source",
    )


def with_fingerprint(edges: DataFrame, separator: str = ":") -> DataFrame:
    """Add ``edge_id`` and keep every other column."""
    return edges.withColumn("edge_id", edge_fingerprint("src", "dst", separator))
