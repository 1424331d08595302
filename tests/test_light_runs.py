"""Runs that are only asked for groups carry numbers, not text, through their steps."""

from __future__ import annotations

from idstitch import jobs
from idstitch.plans import pipeline, reports
from tests.helpers import chain, pairs_df, partition_of

ROWS = chain("a", 5) + chain("b", 3) + [("a1", "y", "c1", "x"), ("c1", "x", "c1", "x")]
RUN = dict(as_of="2024-07-01", match_on="value")


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_groups_are_the_same_without_first_sightings(spark):
    pairs = pairs_df(spark, ROWS)
    whole = pipeline.run_resolution(pairs, **RUN)
    light = pipeline.run_resolution(pairs, **RUN, first_sightings=False)
    assert light.edges.columns == ["src", "dst", "edge_degree", "z_score", "anomaly"]
    assert sorted(light.edges.collect()) == sorted(whole.edges.select(light.edges.columns).collect())
    assert partition_of(light.groups.collect()) == partition_of(whole.groups.collect())


def test_members_are_found_without_gathering_groups(spark):
    run = pipeline.run_resolution(pairs_df(spark, ROWS), **RUN, first_sightings=False)
    assert "Aggregate" not in _plan(run.members)
    assert sorted(run.members.collect()) == sorted(run.lookup.select("value", "type", "group_id").collect())


def test_seeded_edges_are_stored_as_numbers(spark, sf0001):
    stored = spark.read.parquet(*jobs.seed_groups(spark, sf0001).inputFiles())
    assert not {"edge_source", "edge_id", "type_1"} & set(stored.columns)


def test_membership_changes_join_text_with_the_answers_once(spark):
    members = lambda rows: spark.createDataFrame(rows, "value string, type string, group_id long")
    old = members([("a", "x", 1), ("b", None, 1), ("c", "x", 2), ("d", "x", 3)])
    new = members([("a", "x", 7), ("b", None, 7), ("c", "x", 8), ("e", "x", 8)])
    changes = reports.membership_changes(old, new)
    assert {tuple(r) for r in changes.collect()} == {
        ("a", "x", "same", 2, 2), ("b", None, "same", 2, 2), ("c", "x", "changed", 1, 2),
        ("d", "x", "removed", 1, None), ("e", "x", "added", None, 2),
    }
    assert _plan(changes.select("value", "type", "status")).count("Join ") <= 3
