"""Hard negatives compared with a search through all rows."""

import random

import numpy as np

from idstitch.llm import negatives


def _brute(rows, anchors, positives=5, count=3):
    out = set()
    for a, label, vector in anchors:
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [(n, -t) for t, n, l in scored if l != label and 50 * -s <= 100 * -t <= 95 * -s]
            out |= {(a, p, rank, n, -s, t) for rank, (n, t) in enumerate(fits[:count], 1)}
    return out


def _found(spark, rows, anchors):
    table = lambda r: spark.createDataFrame(r, "vec_id long, label int, vector array<long>").repartition(3)
    found = [tuple(r) for r in negatives.hard_negatives(table(rows), table(anchors)).collect()]
    assert len(found) == len(set(found))
    return set(found)


def _clustered(rng, rows, dims, labels=4):
    centres = [[rng.randrange(-200, 200) for _ in range(dims)] for _ in range(labels + 2)]
    return [
        (i, rng.randrange(labels), [c + rng.randrange(-60, 60) for c in rng.choice(centres)]) for i in range(rows)
    ]


def test_equals_brute_force_with_ties(spark):
    rng = random.Random(5)
    rows = _clustered(rng, 1_500, 8)
    rows += [(i, i % 4, rows[7][2]) for i in range(1_500, 1_900)]  # many equal vectors
    anchors = [r for r in rows if r[0] % 50 == 0]
    expected = _brute(rows, anchors)
    assert len(expected) > 100
    assert _found(spark, rows, anchors) == expected


def test_blocks_of_anchors_and_small_trees(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    rows = _clustered(random.Random(6), 300, 5)
    assert _found(spark, rows, rows[:30]) == _brute(rows, rows[:30])


def test_a_search_opens_few_leaves():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4_000, 4_000, (40, 16))
    vectors = np.repeat(centres, 200, axis=0) + rng.integers(-50, 50, (8_000, 16))
    tree = negatives.CoverTree(np.arange(8_000), np.zeros(8_000, "i8"), vectors)
    assert sorted(np.concatenate(list(tree.leaves.values()))) == list(range(8_000))
    scores = vectors @ vectors[0]
    window = np.array([np.sort(scores)[-20]]), np.array([scores.max()])
    bounds = tree._bounds(vectors[:1].astype("f8"), *window)
    assert (bounds > -np.inf).mean() < 0.3
    for leaf, bound in zip(tree.leaves.values(), bounds[:, 0]):
        inside = scores[leaf][scores[leaf] >= window[0]]
        assert not len(inside) or bound >= inside.max()


def test_odd_rows(spark):
    rows = [(1, 0, [4, 4]), (2, 0, [5, 5]), (3, 1, [4, 3]), (3, 1, [4, 3]), (4, None, [9, 9]), (5, 1, None), (None, 1, [1, 1]),
            (6, 1, []), (7, 1, [4, 4, 4])]
    assert {r[:4] for r in map(tuple, negatives.hard_negatives(
        spark.createDataFrame(rows, "vec_id long, label int, vector array<long>"),
        spark.createDataFrame(rows[:1] * 2, "vec_id long, label int, vector array<long>"),
    ).collect())} == {(1, 2, 1, 3), (1, 2, 2, 3)}
    assert _found(spark, [], []) == set()
    assert _found(spark, rows[:1], rows[:1]) == set()
    opposite = [(1, 0, [5]), (2, 0, [-5]), (3, 1, [-4])]
    assert _found(spark, opposite, opposite[:1]) == set()
