"""Links behind wrong merges, compared with adding links one by one."""

from __future__ import annotations

import random
from collections import defaultdict

from idstitch import jobs
from idstitch.operators.merges import merging_links
from tests import brute


def _one_by_one(links, labels):
    """Ranks of the merging links; ``links`` are (a, b, rank), ``labels`` maps a node to its label."""
    part, members = {}, {}

    def of(node):
        if node not in part:
            part[node], members[node] = node, [node]
        return part[node]

    found = set()
    for a, b, rank in sorted(links, key=lambda link: link[2]):
        a, b = of(a), of(b)
        if a == b:
            continue
        have = [{labels[m] for m in members[p] if m in labels} for p in (a, b)]
        if all(have) and len(have[0] | have[1]) > 1:
            found.add(rank)
        for m in members.pop(b):
            part[m] = a
            members[a].append(m)
    return found


def test_random_graphs(spark):
    rng = random.Random(5)
    links, labels, start = [], {}, 0
    for size in [2, 3, 4, 5, 8, 12, 20] * 12 + [150]:
        nodes = range(start, start + size)
        shape = rng.choice(["any", "chain", "star"])
        for i in range(1, size):
            links.append((start + {"any": rng.randrange(i), "chain": i - 1, "star": 0}[shape], start + i))
        links += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(rng.randrange(size))]
        share, kinds = rng.random(), rng.choice([1, 2, 2, 5])
        labels |= {n: f"p{rng.randrange(kinds)}" for n in nodes if rng.random() < share}
        start += size
    links = sorted({(min(link), max(link)) for link in links})
    ranks = rng.sample(range(1, len(links) + 1), len(links))
    links = [(a, b, rank) for (a, b), rank in zip(links, ranks)]
    found = merging_links(
        spark.createDataFrame(links, "a long, b long, rank long"),
        spark.createDataFrame(list(labels.items()), "node long, label string"),
    ).collect()
    expected = _one_by_one(links, labels)
    assert len(expected) > 50
    assert sorted(r[0] for r in found) == sorted(expected)


def test_no_links_and_no_labels(spark):
    links = spark.createDataFrame([(1, 2, 1), (2, 2, 2)], "a long, b long, rank long")
    labels = spark.createDataFrame([(1, "x"), (2, "y")], "node long, label string")
    assert [r[0] for r in merging_links(links, labels).collect()] == [1]
    assert merging_links(links, labels.limit(0)).count() == 0
    assert merging_links(links.limit(0), labels).count() == 0


def test_job_equals_plain_python(spark, sf0001):
    run = brute.resolve(brute.read_rows(f"{sf0001}/id_pairs.parquet"))
    seen, expected_groups = defaultdict(int), defaultdict(set)
    for row, edges in zip(run.window, run.row_edges):
        for link in {(min(e), max(e)) for e in edges}:
            seen[link] += 1
        for n in "12":
            if row["expected_group"] is not None and row[f"node_{n}"] is not None:
                expected_groups[run.node_id[row[f"node_{n}"], row[f"type_{n}"]]].add(row["expected_group"])
    labels = {node: min(groups) for node, groups in expected_groups.items() if len(groups) == 1}
    # A link needs one order that is no outlier; sightings of both orders count.
    links = {(min(e), max(e)) for e in run.edges if e[0] != e[1] and not run.outlier[e]}
    ranked = sorted(links, key=lambda link: (-seen[link], link))
    merging = _one_by_one([(*link, rank) for rank, link in enumerate(ranked)], labels)
    expected = {(*run.ident(a), *run.ident(b), seen[a, b]) for a, b in (ranked[rank] for rank in merging)}
    found = jobs.weakest_merging_links(spark, sf0001).collect()
    assert expected
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
