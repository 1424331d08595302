"""A plain-Python resolution used as the expected answer in the tests.

It follows the documented rules one row at a time: window, dictionary in
code-point order, value-alone or value-and-type edges, degree
``max(out(src), in(dst))``, two-sided z-score test, then union-find over the
Normal edges. It is only meant for small tables.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow.parquet as pq

from tests.helpers import UnionFind

STANDARD = {"as_of": "2025-07-01", "window_days": 720, "z_threshold": 3.0, "match_on": "value"}


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def text_key(ident):
    """Identifier order: value, then type, code points, NULLs last."""
    v, t = ident
    return (v is None, v or "", t is None, t or "")


@dataclass
class Run:
    window: list[dict]
    node_id: dict
    edges: list[tuple]
    degree: dict
    z: dict
    outlier: dict
    lookup: dict = field(default_factory=dict)  # identifier -> frozenset of members
    row_edges: list = field(default_factory=list)  # per window row: its edges

    def members(self) -> set[frozenset]:
        return set(self.lookup.values())

    def ident(self, node):
        return self._inv[node]

    def __post_init__(self):
        self._inv = {i: k for k, i in self.node_id.items()}


def resolve(rows: list[dict], as_of=STANDARD["as_of"], window_days=STANDARD["window_days"],
            z_threshold=STANDARD["z_threshold"], match_on=STANDARD["match_on"]) -> Run:
    cutoff = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=window_days)
    window = [r for r in rows if r["observed_at"] is not None and r["observed_at"] >= cutoff]
    idents = {(r["node_1"], r["type_1"]) for r in window} | {(r["node_2"], r["type_2"]) for r in window}
    node_id = {k: i + 1 for i, k in enumerate(sorted(idents, key=text_key))}
    by_value = defaultdict(list)
    for (v, _), i in node_id.items():
        if v is not None:
            by_value[v].append(i)
    row_edges = []
    for r in window:
        if r["node_1"] is None or r["node_2"] is None:
            row_edges.append([])
        elif match_on == "value":
            row_edges.append([(a, b) for a in by_value[r["node_1"]] for b in by_value[r["node_2"]]])
        else:
            row_edges.append([(node_id[(r["node_1"], r["type_1"])], node_id[(r["node_2"], r["type_2"])])])
    edges = sorted({e for es in row_edges for e in es})
    out_deg, in_deg = defaultdict(int), defaultdict(int)
    for a, b in edges:
        out_deg[a] += 1
        in_deg[b] += 1
    degree = {e: max(out_deg[e[0]], in_deg[e[1]]) for e in edges}
    n = len(edges)
    z = {}
    if n:
        mean = sum(degree.values()) / n
        sd = math.sqrt(sum((d - mean) ** 2 for d in degree.values()) / (n - 1)) if n > 1 else None
        for e in edges:
            z[e] = None if n <= 1 else (0.0 if sd == 0 else (degree[e] - mean) / sd)
    outlier = {e: z_threshold is not None and z[e] is not None and abs(z[e]) > z_threshold for e in edges}
    run = Run(window, node_id, edges, degree, z, outlier, row_edges=row_edges)
    uf = UnionFind()
    for a, b in edges:
        if not outlier[(a, b)]:
            uf.union(a, b)
    for group in uf.groups():
        members = frozenset(run.ident(x) for x in group)
        for m in members:
            run.lookup[m] = members
    return run


def anchor(members: frozenset):
    return min(members, key=text_key)
