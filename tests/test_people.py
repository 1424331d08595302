"""People without hubs, and people per window, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from idstitch import jobs
from tests import brute
from tests.helpers import UnionFind, null_rows, partition_of


def _peeled(edges, threshold=3.0):
    """{edge: round} of removed edges; an edge is ((value, type), (value, type))."""
    left, removed, k = set(edges), {}, 0
    while True:
        k += 1
        outs, ins = defaultdict(int), defaultdict(int)
        for a, b in left:
            outs[a] += 1
            ins[b] += 1
        degree = {e: max(outs[e[0]], ins[e[1]]) for e in left}

        def hub(end, counts):
            found = set()
            for value in {e[end][0] for e in left}:
                others = [d for e, d in degree.items() if e[end][0] != value]
                if len(others) < 2 or len(set(others)) == 1:
                    continue
                mean = sum(others) / len(others)
                sd = math.sqrt(sum((d - mean) ** 2 for d in others) / (len(others) - 1))
                found |= {i for i, n in counts.items() if i[0] == value and (n - mean) / sd > threshold}
            return found

        first, second = hub(0, outs), hub(1, ins)
        gone = {e for e in left if e[0] in first or e[1] in second}
        if not gone:
            return removed
        removed |= dict.fromkeys(gone, k)
        left -= gone


def _edges(rows):
    run = brute.resolve(rows)
    return run, {(run.ident(a), run.ident(b)) for a, b in run.edges}


def _hub_rows():
    rows = [(f"c{i}", "customer_id", f"e{i if i > 150 else i // 2}", "email") for i in range(200)]
    rows += [(f"c{i}", "customer_id", "unknown", "email") for i in range(0, 200, 4)]  # a fifth of all edges
    return rows + [(f"c{i}", "customer_id", "kiosk", "device_id") for i in range(1, 40, 4)]


def test_equals_plain_python(spark, sf0001):
    rows = brute.read_rows(f"{sf0001}/id_pairs.parquet")
    _, edges = _edges(rows)
    removed = _peeled(edges)
    assert removed
    groups = UnionFind()
    for a, b in edges - removed.keys():
        groups.union(repr(a), repr(b))
    names = {repr(i): i for e in edges for i in e}
    found = jobs.resolve_identities_without_hubs(spark, sf0001).collect()
    assert partition_of(found) == {frozenset(names[i] for i in g) for g in groups.groups()}
    assert null_rows(found) == {i for e in removed for i in e}
    assert len(found) == len({tuple(r) for r in found})
