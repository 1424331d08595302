"""Group-based reports against the plain-Python resolution in ``tests.brute``.

The sf0.001 tables are resolved both ways (also under every stored run
setting, and as streams); a second, made-up table with a
placeholder hub exercises the outlier reports, since the shipped tables carry
no edge beyond the standard threshold.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from idstitch import jobs
from idstitch.plans import pipeline, reports
from tests import brute
from tests.helpers import UnionFind, pairs_df


@pytest.fixture(scope="module")
def rows(sf0001):
    return brute.read_rows(os.path.join(sf0001, "id_pairs.parquet"))


@pytest.fixture(scope="module")
def standard(rows):
    return brute.resolve(rows)


def lookup_members(rows_out, value="value", type_="type", group="group_id"):
    """identifier -> frozenset of members, from rows carrying a group column."""
    groups = defaultdict(set)
    for r in rows_out:
        if r[group] is not None:
            groups[r[group]].add((r[value], r[type_]))
    return {m: frozenset(s) for s in groups.values() for m in s}


def test_published_lookup(spark, sf0001, standard):
    got = jobs.publish_identity_lookup(spark, sf0001).collect()
    assert lookup_members(got) == standard.lookup
    assert all(r["n_members"] == len(standard.lookup[(r["value"], r["type"])]) for r in got)
    assert len(got) == len(standard.lookup)


def test_group_time_span(spark, sf0001, standard):
    spans: dict = {}
    for r, es in zip(standard.window, standard.row_edges):
        groups = {standard.lookup[standard.ident(e[0])] for e in es if not standard.outlier[e]}
        for g in groups:
            s = spans.setdefault(g, [r["observed_at"], r["observed_at"], 0, set()])
            s[0] = min(s[0], r["observed_at"])
            s[1] = max(s[1], r["observed_at"])
            s[2] += 1
            if r["edge_source"] is not None:
                s[3].add(r["edge_source"])
    expected = {brute.anchor(g): (a, b, n, len(src)) for g, (a, b, n, src) in spans.items()}
    got = {(r["anchor_value"], r["anchor_type"]): (r["first_observed"], r["last_observed"], r["n_sightings"],
                                                   r["n_sources"])
           for r in jobs.group_time_span(spark, sf0001).collect()}
    assert got == expected


def _labelled(standard):
    labelled = set()
    for r in standard.window:
        if r["expected_group"] is None:
            continue
        for v, t in ((r["node_1"], r["type_1"]), (r["node_2"], r["type_2"])):
            if v is not None:
                labelled.add(((v, t), r["expected_group"]))
    return labelled


def test_compare_groups(spark, sf0001, standard):
    labelled = _labelled(standard)
    assert labelled, "the sample tables carry expected groups"
    ident_group = {i: standard.lookup.get(i) for i, _ in labelled}
    pairs = defaultdict(set)
    for ident, exp in labelled:
        pairs[(exp, ident_group[ident])].add(ident)
    exp_per_group = defaultdict(set)
    groups_per_exp = defaultdict(set)
    for exp, g in pairs:
        if g is not None:
            exp_per_group[g].add(exp)
            groups_per_exp[exp].add(g)
    expected = {}
    for (exp, g), idents in pairs.items():
        if g is None:
            status = "unresolved"
        elif len(exp_per_group[g]) >= 2:
            status = "merged"
        elif len(groups_per_exp[exp]) >= 2:
            status = "split"
        else:
            status = "match"
        expected[(exp, g)] = (len(idents), status)
    lookup_rows = jobs.publish_identity_lookup(spark, sf0001).collect()
    label_members = lookup_members(lookup_rows)
    id_to_members = {r["group_id"]: label_members[(r["value"], r["type"])] for r in lookup_rows}
    got = {}
    for r in jobs.compare_groups(spark, sf0001).collect():
        g = None if r["group_id"] is None else id_to_members[r["group_id"]]
        got[(r["expected_group"], g)] = (r["n_identifiers"], r["status"])
    assert got == expected


def test_pairwise_label_agreement(spark, sf0001, standard):
    labels = defaultdict(set)
    for ident, exp in _labelled(standard):
        labels[ident].add(exp)
    single = sorted((i for i, e in labels.items() if len(e) == 1), key=brute.text_key)
    true_p = pred_p = agree = 0
    for a, b in combinations(single, 2):
        t = labels[a] == labels[b]
        ga, gb = standard.lookup.get(a), standard.lookup.get(b)
        p = ga is not None and ga == gb
        true_p += t
        pred_p += p
        agree += t and p
    [row] = jobs.pairwise_label_agreement(spark, sf0001).collect()
    assert (row["n_labelled"], row["true_pairs"], row["predicted_pairs"], row["agreeing_pairs"]) == (
        len(single), true_p, pred_p, agree)
    precision = agree / pred_p if pred_p else None
    recall = agree / true_p if true_p else None
    assert row["precision"] == pytest.approx(precision)
    assert row["recall"] == pytest.approx(recall)
    if precision and recall:
        assert row["f1"] == pytest.approx(2 * precision * recall / (precision + recall))


def _changes(old: dict, new: dict) -> dict:
    out = {}
    for ident in set(old) | set(new):
        o, n = old.get(ident), new.get(ident)
        if o is None:
            status = "added"
        elif n is None:
            status = "removed"
        else:
            status = "same" if o == n else "changed"
        out[ident] = (status, len(o) if o else None, len(n) if n else None)
    return out


def test_group_membership_changes(spark, sf0001, rows, standard):
    old = brute.resolve(rows, as_of="2025-01-01")
    expected = _changes(old.lookup, standard.lookup)
    got = {(r["value"], r["type"]): (r["status"], r["old_size"], r["new_size"])
           for r in jobs.group_membership_changes(spark, sf0001).collect()}
    assert got == expected
    assert {s for s, *_ in got.values()} >= {"same", "changed"}


def test_value_match_merges(spark, sf0001, rows, standard):
    by_type = brute.resolve(rows, match_on="value_type")
    expected = {k: (a, b) for k, (s, a, b) in _changes(standard.lookup, by_type.lookup).items() if s != "same"}
    got = {(r["value"], r["type"]): (r["size_value"], r["size_value_type"])
           for r in jobs.value_match_merges(spark, sf0001).collect()}
    assert got == expected


# Made-up feed: 200 ordinary customer/email pairs and a placeholder email
# shared by fifteen customers, five of whom also have an ordinary email.
HUB_ROWS = (
    [(f"c{i}", "customer_id", f"e{i}@mail.test", "email") for i in range(200)]
    + [(f"h{j}", "customer_id", "unknown", "email") for j in range(15)]
    + [(f"h{j}", "customer_id", f"e{j}@mail.test", "email") for j in range(5)]
    + [("unknown", "email", "unknown", "email")]
)


def _hub_inputs(spark):
    when = dt.datetime(2025, 3, 1, 8, 0, 0)
    rows = [dict(observed_at=when, node_1=a, type_1=b, node_2=c, type_2=d, edge_source="web", expected_group=None)
            for a, b, c, d in HUB_ROWS]
    res = pipeline.run_resolution(pairs_df(spark, [(*r, when) for r in HUB_ROWS]), **brute.STANDARD)
    return brute.resolve(rows), res


def test_outlier_reports_on_hub(spark):
    ref, res = _hub_inputs(spark)
    out_edges = [e for e in ref.edges if ref.outlier[e]]
    assert out_edges, "the hub edges are flagged"
    ends = defaultdict(list)
    for e in out_edges:
        for node in {e[0], e[1]}:
            ends[ref.ident(node)].append(e)
    normal_nodes = {n for e in ref.edges if not ref.outlier[e] for n in e}
    expected = {
        ident: (len(es), max(ref.degree[e] for e in es), max(abs(ref.z[e]) for e in es),
                ref.node_id[ident] in normal_nodes)
        for ident, es in ends.items()
    }
    got = {(r["value"], r["type"]): (r["n_outlier_edges"], r["max_degree"], r["max_abs_z"], r["also_grouped"])
           for r in reports.outlier_identifiers(res).collect()}
    assert got.keys() == expected.keys()
    for k, (n, deg, z, grouped) in expected.items():
        assert got[k][0] == n and got[k][1] == deg and got[k][3] == grouped
        assert got[k][2] == pytest.approx(z)

    partners = defaultdict(set)
    for a, b in out_edges:
        if a != b:
            partners[ref.ident(a)].add(ref.ident(b))
            partners[ref.ident(b)].add(ref.ident(a))
    expected_impact = {}
    for ident in ends:
        groups = {ref.lookup[x] for x in partners[ident] | {ident} if x in ref.lookup}
        expected_impact[ident] = (len(partners[ident]), len(groups))
    got_impact = {(r["value"], r["type"]): (r["n_outlier_partners"], r["n_groups_touched"])
                  for r in reports.outlier_merge_impact(res).collect()}
    assert got_impact == expected_impact
    assert got_impact[("unknown", "email")] == (15, 5)


def test_run_settings(spark, sf0001, rows):
    settings = pq.read_table(os.path.join(sf0001, "run_settings.parquet")).to_pylist()
    expected_summary, expected_rows = {}, {}
    for s in settings:
        thr = s["z_threshold"]
        thr = None if thr is None or math.isnan(thr) else thr
        ref = brute.resolve(rows, as_of=str(s["as_of"]), window_days=s["window_days"], z_threshold=thr,
                            match_on=s["match_on"])
        out = _output_rows(ref)
        expected_rows[s["run_id"]] = out
        expected_summary[s["run_id"]] = (len(ref.window), len(ref.node_id), len(ref.edges),
                                         sum(ref.outlier.values()), len(set(ref.lookup.values())), len(out))
    got = {r["run_id"]: (r["n_rows"], r["n_identifiers"], r["n_edges"], r["n_outlier_edges"], r["n_groups"],
                         r["n_output_rows"])
           for r in jobs.run_settings_summary(spark, sf0001).collect()}
    assert got == expected_summary

    per_run = defaultdict(list)
    for r in jobs.resolve_all_run_settings(spark, sf0001).collect():
        per_run[r["run_id"]].append(r)
    for run_id, out in expected_rows.items():
        members = lookup_members(per_run[run_id])
        got_rows = {((r["value"], r["type"]), None if r["group_id"] is None else members[(r["value"], r["type"])])
                    for r in per_run[run_id]}
        assert got_rows == out and len(per_run[run_id]) == len(out), run_id


def _output_rows(ref: brute.Run) -> set:
    """Groups output of a run: each end of a Normal edge with its group, outlier ends with None."""
    out = set()
    for a, b in ref.edges:
        for x in (a, b):
            ident = ref.ident(x)
            out.add((ident, None if ref.outlier[(a, b)] else ref.lookup[ident]))
    return out


def _as_members(rows_out) -> set:
    members = lookup_members(rows_out)
    return {((r["value"], r["type"]), None if r["group_id"] is None else members[(r["value"], r["type"])])
            for r in rows_out}


def test_stream_windowed_resolution_matches_batch(spark, sf0001, standard):
    got = jobs.stream_windowed_resolution(spark, sf0001).collect()
    assert _as_members(got) == _output_rows(standard)
    assert len(got) == len(_output_rows(standard))


def test_stream_incremental_groups_match_all_history(spark, sf0001, rows):
    # No window and no flagging: every row with both values counts, whatever its time.
    idents = {(r["node_1"], r["type_1"]) for r in rows} | {(r["node_2"], r["type_2"]) for r in rows}
    ids = {k: i for i, k in enumerate(sorted(idents, key=brute.text_key))}
    inv = {i: k for k, i in ids.items()}
    by_value = defaultdict(list)
    for v, t in idents:
        if v is not None:
            by_value[v].append((v, t))
    uf = UnionFind()
    for r in rows:
        if r["node_1"] is None or r["node_2"] is None:
            continue
        left, right = by_value[r["node_1"]], by_value[r["node_2"]]
        for x in left:
            uf.union(ids[x], ids[right[0]])
        for y in right:
            uf.union(ids[left[0]], ids[y])
    expected = {}
    for g in uf.groups():
        members = frozenset(inv[i] for i in g)
        for m in members:
            expected[m] = members
    got = jobs.stream_incremental_groups(spark, sf0001).collect()
    assert lookup_members(got) == expected
    assert len(got) == len(expected)


def test_connected_component_labels(spark, sf0001, standard):
    # Seed label of an edge = its rank among all edges by (src, dst); a node's
    # group is the smallest seed label of a Normal edge in its component.
    seed = {e: i + 1 for i, e in enumerate(standard.edges)}
    smallest: dict = {}
    for e, label in seed.items():
        if not standard.outlier[e]:
            members = standard.lookup[standard.ident(e[0])]
            smallest[members] = min(smallest.get(members, label), label)
    expected = {standard.node_id[m]: label for members, label in smallest.items() for m in members}
    got = {r["node_id"]: r["group_id"] for r in jobs.connected_components(spark, sf0001).collect()}
    assert got == expected
