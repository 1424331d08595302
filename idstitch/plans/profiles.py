"""What is known about each person, and how people move between source systems.

Both reports start from the people of ``plans.people`` and follow all of their
identifiers. An observation counts for a person if either end is theirs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idstitch.functions.columns import nulls_last_struct
from idstitch.operators.numbering import dense_number
from idstitch.plans.people import People
from idstitch.sources import store

#: Identifier types that a profile names the current value of.
CONTACTS = ("customer_id", "email", "phone", "device_id")

#: Touches in a row that one window holds, as a power of two.
_BLOCK_BITS = 16


def _of_members(people: People, seen: DataFrame) -> DataFrame:
    """``seen`` (value, type, ...) with the ``group_id`` of the person, without identifiers of nobody."""
    members = people.groups.where("group_id is not null").select("group_id", F.col("value").alias("_v"), F.col("type").alias("_t"))
    same = (seen["value"] == members["_v"]) & seen["type"].eqNullSafe(members["_t"])
    return seen.join(members, same).drop("_v", "_t")


def _ends(windowed: DataFrame) -> DataFrame:
    end = lambda n: F.struct(F.col(f"node_{n}").alias("value"), F.col(f"type_{n}").alias("type"))
    return windowed.select("observed_at", "edge_source", F.inline(F.array(end(1), end(2)))).where("value is not null")


def person_profiles(people: People, contacts: Sequence[str] = CONTACTS) -> DataFrame:
    """One row per person: anchor, current contacts, number of identifiers, time span and sources.

    The anchor is the first member in text order. A contact is the member of that
    type seen last, of equal ones the first in text order; NULL if there is none.
    """
    seen = _ends(people.windowed).groupBy("value", "type", "edge_source").agg(
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen")
    )
    seen = _of_members(people, seen).transform(store.as_files)
    members = seen.groupBy("group_id", "value", "type").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    age = F.lit(dt.datetime(9999, 1, 1).isoformat(sep=" ")).cast("timestamp_ntz") - F.col("last_seen")
    current = [F.min(F.when(F.col("type") == c, F.struct(age.alias("age"), "value"))).alias(c) for c in contacts]
    profiles = members.groupBy("group_id").agg(
        F.min(nulls_last_struct("value", "type")).alias("anchor"), *current,
        F.count(F.lit(1)).alias("n_identifiers"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )
    sources = seen.groupBy("group_id").agg(F.sort_array(F.collect_set("edge_source")).alias("sources"))
    return profiles.join(sources, "group_id").select(
        F.col("anchor._v0").alias("anchor_value"), F.col("anchor._v1").alias("anchor_type"),
        *[F.col(f"{c}.value").alias(c) for c in contacts], "n_identifiers", "first_seen", "last_seen", "sources",
    )


def source_journeys(people: People) -> DataFrame:
    """Moves of people from one source system to the next, in order of time.

    A person's touches are the distinct times and sources of their observations;
    each touch and the next one are a move, also within one source. Returns
    ``(from_source, to_source, n_moves, n_people, mean_hours)``.

    All touches are numbered in one order over the cluster and looked at in blocks
    that overlap by one, so a person with very many touches is spread over tasks.
    """
    touches = _ends(people.windowed).where("edge_source is not null").distinct()
    touches = _of_members(people, touches).select("group_id", "observed_at", "edge_source").distinct()
    order = [F.col(c).asc() for c in ("group_id", "observed_at", "edge_source")]
    block = F.shiftright("place", _BLOCK_BITS)
    starts = F.pmod("place", F.lit(1 << _BLOCK_BITS)) == 0
    blocks = F.when(starts, F.array(block, block - 1)).otherwise(F.array(block))
    dealt = dense_number(touches, order, "place").withColumn("block", F.explode(blocks))
    following = F.lead(F.struct("group_id", "observed_at", "edge_source")).over(Window.partitionBy("block").orderBy("place"))
    moves = dealt.withColumn("next", following).where(F.col("next.group_id") == F.col("group_id"))
    gap = F.col("next.observed_at") - F.col("observed_at")
    seconds = gap.cast("interval second").cast("decimal(18,6)")
    per_person = moves.groupBy(
        F.col("edge_source").alias("from_source"), F.col("next.edge_source").alias("to_source"), "group_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(seconds).alias("seconds"))
    return per_person.groupBy("from_source", "to_source").agg(
        F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_people"),
        (F.sum("seconds").cast("double") / F.sum("n") / 3600).alias("mean_hours"),
    )
