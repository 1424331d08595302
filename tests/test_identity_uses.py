"""Lasting identity numbers, audience figures, source checks and upload checks against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter, defaultdict

import pytest

from idstitch import jobs
from idstitch.plans import identities
from idstitch.sources import uploads
from idstitch.streaming import pairs as streams
from idstitch.sources.pairs import LIVE_PAIR_SCHEMA
from tests import brute
from tests.helpers import UnionFind


@pytest.fixture(scope="module")
def rows(sf0001):
    return brute.read_rows(os.path.join(sf0001, "id_pairs.parquet"))


@pytest.fixture(scope="module")
def standard(rows):
    return brute.resolve(rows)


def groups_by_value(lookup):
    return {value: members for (value, _), members in lookup.items()}


def test_identity_numbers(spark, sf0001, standard):
    got = {(r["value"], r["type"]): (r["identity_id"], r["is_new"])
           for r in jobs.assign_stable_identity_ids(spark, sf0001).collect()}
    known = brute.read_rows(os.path.join(sf0001, "known_ids.parquet"))
    numbers = {}
    for r in known:
        key = (r["value"], r["type"])
        numbers[key] = min(r["node_id"], numbers.get(key, r["node_id"]))
    old, top = set(numbers), max(r["node_id"] for r in known)
    for i, key in enumerate(sorted(set(standard.node_id) - old, key=brute.text_key)):
        numbers[key] = top + 1 + i
    assert got == {m: (min(numbers[x] for x in g), not (g & old)) for m, g in standard.lookup.items()}


def test_new_identifiers_keep_their_numbers_in_the_next_run(spark, scratch):
    known = spark.createDataFrame([(5, "a", "x", None)], "node_id long, value string, type string, first_seen timestamp_ntz")

    def run(*groups):
        members = [(v, "x", i, len(g)) for i, g in enumerate(groups) for v in g]
        lookup = spark.createDataFrame(members, "value string, type string, group_id long, n_members long")
        seen = lookup.selectExpr("value", "type", "cast(null as timestamp_ntz) as first_seen")
        return {r["value"]: (r["identity_id"], r["is_new"])
                for r in identities.stable_identity_ids(lookup, known, seen, scratch).collect()}

    assert run("ab", "mn") == {"a": (5, False), "b": (5, False), "m": (7, True), "n": (7, True)}
    # An identifier that sorts first joins, and a new identity appears.
    assert run("ab", "cmn", "d") == {"a": (5, False), "b": (5, False), "c": (7, True), "m": (7, True), "n": (7, True),
                                     "d": (10, True)}


def test_monthly_people(spark, sf0001, standard):
    ids, people = defaultdict(set), defaultdict(set)
    for r in standard.window:
        for end in ((r["node_1"], r["type_1"]), (r["node_2"], r["type_2"])):
            if end in standard.lookup:
                key = (r["observed_at"].date().replace(day=1), r["edge_source"])
                ids[key].add(end)
                people[key].add(standard.lookup[end])
    got = {(r["month"], r["edge_source"]): (r["n_identifiers"], r["n_people"])
           for r in jobs.monthly_people_reached(spark, sf0001).collect()}
    assert got == {k: (len(ids[k]), len(people[k])) for k in ids}


def test_groups_without_each_source(spark, sf0001, rows, standard):
    expected = {}
    for source in {r["edge_source"] for r in standard.window}:
        rest = brute.resolve([r for r in rows if r["edge_source"] != source]).lookup
        for group in standard.members():
            parts = {rest[m] for m in group if m in rest}
            lost = sum(m not in rest for m in group)
            if lost or len(parts) != 1:
                expected[(source, *brute.anchor(group))] = (len(group), len(parts), lost)
    got = jobs.group_stability_by_source(spark, sf0001).collect()
    assert {(r["edge_source"], r["anchor_value"], r["anchor_type"]): (r["n_members"], r["n_parts"], r["n_lost"])
            for r in got} == expected
    assert len(got) == len(expected)


def test_upload_preview(spark, sf0001, standard):
    table = spark.read.parquet(os.path.join(sf0001, "pair_uploads.parquet"))
    accepted = uploads.accepted_rows(uploads.classify_lines(uploads.first_deliveries(table))).collect()
    by_value = groups_by_value(standard.lookup)
    files = defaultdict(list)
    for r in accepted:
        if r["observed_at"] >= dt.datetime(2023, 7, 12):
            files[r["file_name"]].append((r["node_1"], r["node_2"]))
    expected = {}
    for name, links in files.items():
        uf = UnionFind()
        number = {}
        node = lambda v: number.setdefault(by_value.get(v, v), len(number))
        for a, b in links:
            uf.union(node(a), node(b))
        old = {i for key, i in number.items() if isinstance(key, frozenset)}
        joined = Counter(uf.find(i) for i in old)
        expected[name] = (len(links), len(number) - len(old), len(old), len(joined), max(joined.values(), default=0))
    got = {r["file_name"]: (r["n_lines"], r["n_new_values"], r["n_groups_touched"], r["n_groups_after"], r["max_joined"])
           for r in jobs.upload_merge_preview(spark, sf0001).collect()}
    assert got == expected


def _status(a, b, groups):
    if a is None or b is None:
        return "incomplete"
    held = [groups[v] for v in (a, b) if v in groups]
    return ["new", "extends", "same" if len(set(held)) == 1 else "joins"][len(held)]


def test_live_tags(spark, sf0001, standard):
    live = brute.read_rows(os.path.join(sf0001, "live_pairs.parquet"))
    groups = groups_by_value(standard.lookup)
    got = jobs.stream_tag_live_pairs(spark, sf0001).collect()
    assert {r["arrival_id"]: r["status"] for r in got} == {
        r["arrival_id"]: _status(r["node_1"], r["node_2"], groups) for r in live}
    assert len(got) == len(live)
    ids = {r["arrival_id"]: r for r in got}
    numbers = {(groups.get(r[f"node_{i}"]), ids[r["arrival_id"]][f"group_{i}"]) for r in live for i in (1, 2)}
    assert len(numbers) == len({a for a, _ in numbers}) == len({b for _, b in numbers})
    assert sorted(jobs.stream_tag_live_pairs(spark, sf0001).collect()) == sorted(got), "a restart repeats nothing"


def test_live_tags_over_several_batches(spark, sf0001, scratch):
    live = spark.read.parquet(os.path.join(sf0001, "live_pairs.parquet"))
    live.repartition(3).write.parquet(f"{scratch}/all")
    parts = sorted(f for f in os.listdir(f"{scratch}/all") if f.startswith("part-"))
    os.mkdir(f"{scratch}/in")
    groups = spark.createDataFrame([("unknown", 1)], "value string, group_id long")
    for part in parts:
        shutil.copy(f"{scratch}/all/{part}", f"{scratch}/in/{part}")
        stream = streams.file_stream(spark, f"{scratch}/in", LIVE_PAIR_SCHEMA)
        streams.stream_tag_pairs(stream, groups, f"{scratch}/out", f"{scratch}/checkpoint")
    got = streams.tagged_pairs(spark, f"{scratch}/out")
    assert len(parts) == 3
    assert sorted(got.collect()) == sorted(streams.tag_pairs(live, groups).collect())


def test_relations_are_replaced_by_every_run(spark, sf0001, rows, standard):
    expected = {
        ("id_edges", "view", len(rows)),
        ("id_dictionary", "table", len(standard.node_id)),
        ("int_encoded_ids", "table", len(standard.edges)),
        ("main_edges_table", "table", 2 * len(standard.edges)),
        ("resolved_groups", "table", jobs.resolve_identities(spark, sf0001).count()),
    }
    for _ in range(2):
        assert {tuple(r) for r in jobs.build_project_relations(spark, sf0001).collect()} == expected
    stored = spark.table("resolved_groups")
    for part in stored.inputFiles():
        got = [tuple(r) for r in spark.read.parquet(part).collect()]
        assert got == sorted(got, key=lambda r: [(v is None, 0 if v is None else v) for v in (r[0], r[2], r[1])])
