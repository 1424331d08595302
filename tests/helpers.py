"""Small builders and brute-force references used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from idstitch.sources.pairs import PAIR_SCHEMA

T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


def pairs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (node_1, type_1, node_2, type_2[, observed_at[, edge_source]])."""
    full = []
    for r in rows:
        n1, t1, n2, t2 = r[:4]
        ts = r[4] if len(r) > 4 else T0
        src = r[5] if len(r) > 5 else "web"
        full.append((ts, n1, t1, n2, t2, src))
    return spark.createDataFrame(full, PAIR_SCHEMA)


def chain(prefix: str, n: int) -> list[tuple]:
    return [(f"{prefix}{i}", "x", f"{prefix}{i + 1}", "x") for i in range(n)]


def partition_of(rows, group_col=0, key_cols=(1, 2)) -> set[frozenset]:
    """Set of member sets of the non-NULL groups of ``(group_id, value, type)`` rows."""
    groups: dict = {}
    for r in rows:
        if r[group_col] is None:
            continue
        groups.setdefault(r[group_col], set()).add(tuple(r[c] for c in key_cols))
    return {frozenset(m) for m in groups.values()}


def null_rows(rows) -> set:
    return {(r[1], r[2]) for r in rows if r[0] is None}


class UnionFind:
    def __init__(self):
        self.parent: dict = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)

    def groups(self) -> set[frozenset]:
        out: dict = {}
        for x in list(self.parent):
            out.setdefault(self.find(x), set()).add(x)
        return {frozenset(v) for v in out.values()}
