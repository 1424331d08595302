"""Small hand-built inputs for the rules of the resolution job.

All identifiers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from idstitch.functions.columns import parse_pair_time
from idstitch.operators import components as cc
from idstitch.operators import encode, outliers, prepare
from idstitch.plans import pipeline
from idstitch.sources import store
from idstitch.sources.pairs import read_pairs_csv
from idstitch.streaming.pairs import hour_start
from tests.helpers import T0, chain, null_rows, pairs_df, partition_of

D = dt.datetime

# Three groups: a ring of four identifiers, a shop tablet with five visitors, and a pair.
RING = [
    ("tab-07", "device_id", "rae@ring.test", "email", D(2023, 3, 5, 18, 4, 9)),
    ("+49 30 5550", "phone", "rae@ring.test", "email", D(2023, 8, 14, 7, 30, 0)),
    ("+49 30 5550", "phone", "L-88", "loyalty_id", D(2023, 11, 2, 12, 0, 1)),
    ("tab-07", "device_id", "L-88", "loyalty_id", D(2023, 3, 6, 0, 0, 0)),
]
VISITORS = [("shop-tablet", "device_id", f"visitor{n}@shop.test", "email", D(2023, 6, n, 10, n, 0)) for n in range(1, 6)]
PAIR = [("L-01", "loyalty_id", "zoe@pair.test", "email", D(2023, 12, 24, 20, 0, 0))]
FEED = RING + VISITORS + PAIR


def ends_of(rows):
    return frozenset(end for a, ta, b, tb, _ in rows for end in ((a, ta), (b, tb)))


def resolve(spark, rows, **kw):
    kw.setdefault("as_of", "2025-02-01")
    kw.setdefault("window_days", 720)
    kw.setdefault("match_on", "value_type")
    return pipeline.run_resolution(pairs_df(spark, rows), **kw)


def groups_of(res):
    return [tuple(r) for r in res.groups.collect()]


def test_feed_dictionary_edges_and_groups(spark):
    res = resolve(spark, FEED, as_of="2023-12-31", z_threshold=None)
    numbered = {(r["value"], r["type"]): r["node_id"] for r in res.dictionary.collect()}
    assert numbered == {end: n for n, end in enumerate(sorted(ends_of(FEED)), 1)}
    assert res.edges.count() == len(FEED)
    assert partition_of(groups_of(res)) == {ends_of(RING), ends_of(VISITORS), ends_of(PAIR)}


def test_feed_arcs_and_rounds(spark):
    res = resolve(spark, FEED, as_of="2023-12-31", z_threshold=None)
    arcs = pipeline.seeded_arcs(res)
    assert arcs.count() == 2 * len(FEED)
    trace = [tuple(r) for r in pipeline.convergence_trace(arcs).orderBy("round").collect()]
    assert [r for r, _ in trace] == list(range(len(trace)))
    assert all(n > 0 for _, n in trace[:-1]) and trace[-1][1] == 0
    assert len({r["label"] for r in cc.label_rounds(arcs).collect()}) == 3


def test_feed_short_window_and_zero_threshold(spark):
    res = resolve(spark, FEED, as_of="2023-12-31", window_days=60, z_threshold=None)
    assert partition_of(groups_of(res)) == {ends_of(RING[2:3]), ends_of(PAIR)}
    zero = resolve(spark, FEED, as_of="2023-12-31", z_threshold=0.0).edges.collect()
    assert {r["anomaly"] == "Normal" for r in zero if r["z_score"] != 0} == {False}


def test_feed_single_edge_and_empty_window(spark):
    res = resolve(spark, FEED, as_of="2023-12-31", window_days=10, z_threshold=0.0)
    (edge,) = res.edges.collect()
    assert edge["z_score"] is None and edge["anomaly"] == "Normal"
    assert partition_of(groups_of(res)) == {ends_of(PAIR)}
    empty = resolve(spark, FEED, as_of="2024-06-01", window_days=10, z_threshold=0.0).groups
    assert empty.count() == 0 and empty.columns == ["group_id", "value", "type"]


def test_window_bounds(spark):
    rows = [
        ("a", "t", "b", "t", D(2024, 1, 2, 0, 0, 0)),
        ("c", "t", "d", "t", D(2024, 1, 1, 23, 59, 59)),
        ("e", "t", "f", "t", D(2024, 3, 1, 0, 0, 0)),
        ("g", "t", "h", "t", None),
    ]
    kept = prepare.filter_lookback(pairs_df(spark, rows), window_days=30, as_of="2024-02-01")
    assert sorted(r["node_1"] for r in kept.collect()) == ["a", "e"]


def test_zero_threshold_flags_everything(spark):
    rows = [("a", "t", "x", "t"), ("b", "t", "x", "t"), ("c", "t", "y", "t")]
    res = resolve(spark, rows, as_of="2024-06-30", z_threshold=0.0)
    out = groups_of(res)
    assert len(out) == 5 and all(g is None for g, _, _ in out)


def test_shared_value_modes(spark):
    rows = [("1", "customer_id", "a", "email"), ("1", "shop", "b", "email")]
    by_type = resolve(spark, rows, as_of="2024-06-30")
    assert by_type.edges.count() == 2
    assert len(partition_of(groups_of(by_type))) == 2
    by_value = resolve(spark, rows, as_of="2024-06-30", match_on="value")
    assert by_value.edges.count() == 4
    assert [len(g) for g in partition_of(groups_of(by_value))] == [4]


def test_repeat_and_reverse(spark):
    rows = [
        ("a", "t", "b", "t", T0 + dt.timedelta(hours=2), "app"),
        ("a", "t", "b", "t", T0 + dt.timedelta(hours=1), "crm"),
        ("b", "t", "a", "t", T0 + dt.timedelta(hours=3), "pos"),
    ]
    res = resolve(spark, rows, as_of="2024-06-30")
    edges = {(r["src"], r["dst"]): (r["observed_at"], r["edge_source"]) for r in res.edges.collect()}
    assert edges == {(1, 2): (T0 + dt.timedelta(hours=1), "crm"), (2, 1): (T0 + dt.timedelta(hours=3), "pos")}
    assert pipeline.seeded_arcs(res).count() == 4
    assert len(partition_of(groups_of(res))) == 1


def test_self_loop(spark):
    res = resolve(spark, [("a", "t", "a", "t")], as_of="2024-06-30")
    assert res.edges.count() == 1
    assert pipeline.seeded_arcs(res).count() == 2
    assert groups_of(res) == [(1, "a", "t")]


def test_degree_follows_column_order(spark):
    rows = [("a", "t", "b", "t"), ("b", "t", "c", "t")]
    res = resolve(spark, rows, as_of="2024-06-30")
    assert {r["edge_degree"] for r in res.edges.collect()} == {1}


def hub_rows(first_hub="h1"):
    rows = [(f"c{i:02d}", "customer_id", f"e{i:02d}", "email") for i in range(1, 29)]
    return rows + [(first_hub, "device_id", "unknown", "email"), ("h2", "device_id", "unknown", "email")]


def test_hub_scores_and_groups(spark):
    res = resolve(spark, hub_rows(), as_of="2024-06-30", z_threshold=3.0)
    z = {round(r["z_score"], 3) for r in res.edges.collect()}
    assert z == {3.679, -0.263}
    out = groups_of(res)
    assert [len(g) for g in partition_of(out)] == [2] * 28
    assert null_rows(out) == {("h1", "device_id"), ("h2", "device_id"), ("unknown", "email")}


def test_dominant_hub_flags_the_ordinary_pair(spark):
    rows = [(f"n{i:02d}", "device_id", "hub", "email") for i in range(29)] + [("p", "x", "q", "x")]
    res = resolve(spark, rows, as_of="2024-06-30", z_threshold=3.0)
    flags = {(r["src"], r["dst"]): (round(r["z_score"], 3), r["anomaly"]) for r in res.edges.collect()}
    assert {v for v in flags.values()} == {(0.183, "Normal"), (-5.295, "Outlier")}
    assert [len(g) for g in partition_of(groups_of(res))] == [30]


def test_identifier_listed_twice(spark):
    out = groups_of(resolve(spark, hub_rows("e01"), as_of="2024-06-30", z_threshold=3.0))
    e1 = [g for g, v, _ in out if v == "e01"]
    assert len(e1) == 2 and None in e1


def test_label_is_numeric_minimum(spark):
    rows = [(f"a{i}", "t", f"b{i}", "t") for i in range(8)] + [("y", "t", "z1", "t"), ("y", "t", "z2", "t")]
    res = resolve(spark, rows, as_of="2024-06-30", z_threshold=3.0)
    labels = cc.connected_components(cc.seed_groups(res.edges)).join(res.dictionary, "node_id").collect()
    assert {r["group_id"] for r in labels if r["value"] in ("y", "z1", "z2")} == {9}


def test_tied_times_keep_first_source(spark):
    rows = [("a", "t", "b", "t", T0, "web"), ("a", "t", "b", "t", T0, "crm")]
    res = resolve(spark, rows, as_of="2024-06-30")
    assert [r["edge_source"] for r in res.edges.collect()] == ["crm"]


def test_fingerprint_separator(spark):
    edges = spark.createDataFrame([(T0, 1, 112, "s"), (T0, 11, 12, "s")], "observed_at timestamp_ntz, src long, dst long, edge_source string")
    with_sep = {r["edge_id"] for r in encode.fingerprint_edges(edges).collect()}
    without = {r["edge_id"] for r in encode.fingerprint_edges(edges, separator="").collect()}
    assert len(with_sep) == 2 and len(without) == 1


def test_one_edge(spark):
    res = resolve(spark, [("a", "t", "b", "t")], as_of="2024-06-30")
    row = res.edges.collect()[0]
    assert row["z_score"] is None and row["anomaly"] == "Normal"
    assert partition_of(groups_of(res)) == {frozenset({("a", "t"), ("b", "t")})}


def test_long_chain(spark):
    rows = [(f"n{i:05d}", "x", f"n{i + 1:05d}", "x") for i in range(4999)]
    res = resolve(spark, rows, as_of="2024-06-30", z_threshold=None)
    comps = res.components
    assert comps.count() == 5000
    assert comps.select("group_id").distinct().count() == 1
    arcs = pipeline.audit_arcs(res)
    assert arcs.count() == 2 * len(rows) and arcs.where("group_id is null").count() == 0
    with pytest.raises(cc.NotConvergedError):
        cc.label_rounds(pipeline.seeded_arcs(res), max_rounds=5)


def test_chain_in_random_order(spark):
    import random

    order = list(range(3000))
    random.Random(7).shuffle(order)
    rows = [(f"v{order[i]:05d}", "x", f"v{order[i + 1]:05d}", "x") for i in range(2999)] + chain("w", 40)
    res = resolve(spark, rows, as_of="2024-06-30", z_threshold=None)
    sizes = sorted(r["count"] for r in res.components.groupBy("group_id").count().collect())
    assert sizes == [41, 3000]


def test_null_end(spark):
    res = resolve(spark, [("a", "t", None, "t")], as_of="2024-06-30")
    assert res.dictionary.count() == 2
    assert res.edges.count() == 0
    assert res.groups.count() == 0


def test_csv_text_fidelity(spark, scratch):
    path = f"{scratch}/pairs.csv"
    with open(path, "w") as f:
        f.write("timestamp,node_1,type_1,node_2,type_2,edge_source\n")
        f.write("2024-10-26 9:05:01,007,customer_id,A@x.test,email,web\n")
        f.write("2024-10-26 19:05:01,7,customer_id,a@x.test,email,web\n")
    df = read_pairs_csv(spark, path)
    rows = df.collect()
    assert all(r["observed_at"] is not None for r in rows)
    ids = encode.first_seen(encode.stack_identifiers(df)).collect()
    assert {r["value"] for r in ids} == {"007", "7", "A@x.test", "a@x.test"}


def test_outlier_flag_off_and_on(spark):
    e = spark.createDataFrame([(1, 2, 3, 1.0), (1, 3, 3, -4.0)], "src long, dst long, edge_degree long, z_score double")
    assert {r["anomaly"] for r in outliers.flag_outliers(e, None).collect()} == {"Normal"}
    assert [r["anomaly"] for r in outliers.flag_outliers(e, 3.0).orderBy("dst").collect()] == ["Normal", "Outlier"]


def test_propagate_one_round_is_partial(spark):
    res = resolve(spark, [(f"n{i:03d}", "x", f"n{i + 1:03d}", "x") for i in range(20)], as_of="2024-06-30",
                  z_threshold=None)
    one = cc.propagate_labels(pipeline.seeded_arcs(res), rounds=1)
    assert one.count() == 40
    assert one.select("group_id").distinct().count() > 1
    assert one.where(F.col("group_id").isNull()).count() == 0


def test_hour_start_keeps_hours_that_a_time_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("select timestamp_ntz'2024-03-10 02:30:59.123456' as t")
        assert times.select(hour_start("t").cast("string")).first()[0] == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_half_written_version_is_not_read(spark, scratch):
    import os

    store.publish(spark.range(3), f"{scratch}/t")
    os.makedirs(f"{scratch}/t/v99999999999999999999-stopped")  # a write that never finished
    assert store.read_table(spark, f"{scratch}/t").count() == 3
    store.publish(spark.range(5), f"{scratch}/t")
    assert store.read_table(spark, f"{scratch}/t").count() == 5


def test_time_ending_in_a_newline_is_no_time(spark):
    times = spark.createDataFrame([("2024-01-02 03:04:05\n",), ("2024-01-02 03:04:05",)], "t string")
    assert [r[0] is None for r in times.select(parse_pair_time("t")).collect()] == [True, False]
