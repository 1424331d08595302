"""Hops and bridges on a small made-up graph whose answers can be read off."""

from __future__ import annotations

import random
import re

from idstitch.operators import components, graph
from idstitch.operators.components import component_labels
from idstitch.plans import pipeline
from idstitch.sources import store
from tests.helpers import pairs_df

RING = [(f"r{i}", "x", f"r{(i + 1) % 7}", "x") for i in range(7)]
TAIL = [("r3", "x", "t0", "x"), ("t1", "x", "t0", "x"), ("t1", "x", "t2", "x")]


def test_ring_with_a_tail(spark, monkeypatch):
    monkeypatch.setattr(graph, "MOST_TABLES", 2)
    rows = [*RING, *TAIL, TAIL[0]]
    pairs = pairs_df(spark, rows)
    res = pipeline.run_resolution(pairs, as_of="2024-06-30", z_threshold=None)
    hops = {r["value"]: r["hops"] for r in graph.hops_from_anchor(res).collect()}
    assert hops == {"r0": 0, "r1": 1, "r2": 2, "r3": 3, "r4": 3, "r5": 2, "r6": 1, "t0": 4, "t1": 5, "t2": 6}
    bridges = {frozenset((r["value_a"], r["value_b"])): r["n_sightings"] for r in graph.bridge_links(res, pairs).collect()}
    assert bridges == {frozenset(("r3", "t0")): 2, frozenset(("t0", "t1")): 1, frozenset(("t1", "t2")): 1}


def test_long_searches_keep_their_true_size(spark, capsys):
    """Plans are made from size estimates, which must not be multiplied in every round."""
    rng = random.Random(8)
    names = rng.sample(range(10_000), 200)
    path = spark.createDataFrame(list(zip(names, names[1:])), "a long, b long")
    found = component_labels(path)
    assert found.select("label").distinct().count() == 1
    capsys.readouterr()
    found.explain(mode="cost")
    sizes = re.findall(r"sizeInBytes=([\d.E+]+) (\w+)", capsys.readouterr().out)
    assert sizes and all(float(n) < 10_000 and unit in ("B", "KiB") for n, unit in sizes)


def test_single_nodes_keep_their_own_group(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (7, 7)], "a long, b long")
    nodes = spark.createDataFrame([(3,), (5,), (5,)], "node long")
    found = component_labels(links, nodes).collect()
    groups = {r["node"]: r["label"] for r in found}
    assert len(found) == 4 and groups[5] == 5
    assert groups[1] == groups[2] == groups[3] in (1, 2, 3)


def test_large_rounds_copy_no_table_to_every_task(spark, monkeypatch):
    plans, write = [], store.as_files

    def noted(df, folder=None):
        if df.columns == ["a", "b"]:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, folder)

    monkeypatch.setattr(store, "as_files", noted)
    monkeypatch.setattr(components, "MOST_COPIED", 0)
    found = component_labels(spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long"))
    assert found.select("label").distinct().count() == 1 and found.count() == 51
    assert len(plans) > 2 and not any("BroadcastHashJoin" in plan for plan in plans)
