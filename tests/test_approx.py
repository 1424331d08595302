"""Approximate reports against exact answers, within their stated error bounds."""

from __future__ import annotations

import bisect
import os
from collections import Counter, defaultdict

import pytest

from idstitch import jobs
from tests import brute


def _rank_ok(sorted_values: list, value, q: float, slack: float = 0.01) -> bool:
    """Some 1-based rank of ``value`` lies within ``slack * n`` of ``q * n``."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    return lo - slack * n <= q * n + 1e-9 and hi + slack * n >= q * n - 1e-9


@pytest.fixture(scope="module")
def rows(sf0001):
    return brute.read_rows(os.path.join(sf0001, "id_pairs.parquet"))


def test_distinct_identifiers_by_type(spark, sf001):
    all_rows = brute.read_rows(os.path.join(sf001, "id_pairs.parquet"))
    values, ends = defaultdict(set), Counter()
    for r in all_rows:
        for v, t in ((r["node_1"], r["type_1"]), (r["node_2"], r["type_2"])):
            if v is not None:
                values[t].add(v)
                ends[t] += 1
    got = {r["type"]: (r["est_distinct"], r["n_ends"])
           for r in jobs.approx_distinct_identifiers_by_type(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for t, (est, n_ends) in got.items():
        exact = len(values[t])
        assert n_ends == ends[t]
        if exact < 1000:
            assert est == exact, t
        else:
            assert abs(est - exact) <= 0.05 * exact, t


def test_edge_degree_quantiles(spark, sf0001, rows):
    ref = brute.resolve(rows)
    degrees = sorted(ref.degree.values())
    got = {r["q"]: r["edge_degree"] for r in jobs.approx_edge_degree_quantiles(spark, sf0001).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert got[1.0] == degrees[-1]
    for q, v in got.items():
        assert _rank_ok(degrees, v, q), (q, v)


def test_group_size_quantiles(spark, sf0001, rows):
    ref = brute.resolve(rows)
    sizes = sorted(len(g) for g in ref.members())
    got = [tuple(r) for r in jobs.approx_group_size_quantiles(spark, sf0001).collect()]
    assert sorted(q for q, _, _ in got) == [0.5, 0.9, 0.99, 1.0]
    assert {n for _, _, n in got} == {len(sizes)}
    for q, v, _ in got:
        if q == 1.0:
            assert v == sizes[-1]
        assert _rank_ok(sizes, v, q), (q, v)
