import random

from pyspark.sql import functions as F

from idstitch.llm import search


def _brute(rows, queries, k):
    out = []
    for q, vector in queries:
        scored = [(-sum(a * b for a, b in zip(vector, v)), i) for i, v in rows if i != q]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def _found(spark, rows, queries, k):
    table = lambda r: spark.createDataFrame(r, "vec_id long, vector array<long>")
    return sorted(map(tuple, search.top_k(table(rows), table(queries), k).collect()))


def test_equals_brute_force_with_ties(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randrange(-900, 900) for _ in range(6)]) for i in range(500)]
    rows += [(i, rows[3][1]) for i in range(500, 900)]  # many equal vectors
    queries = [r for r in rows if r[0] % 100 in (0, 3)]
    assert _found(spark, rows, queries, 10) == _brute(rows, queries, 10)


def test_close_scores_all_count(spark):
    rows = [(0, [1]), (1, [0]), (2, [1000]), (3, [1100])]
    assert _found(spark, rows, rows[:1], 2) == _brute(rows, rows[:1], 2)
    rows = [(0, [1]), *((i, [i * i % 5003]) for i in range(1, 400))]
    assert _found(spark, rows, rows[:1], 10) == _brute(rows, rows[:1], 10)


def test_large_components_stay_exact(spark):
    rows = [(i, [2**30 + i, -(2**30) - 3 * i]) for i in range(40)]
    assert _found(spark, rows, rows[:3], 5) == _brute(rows, rows[:3], 5)


def test_few_candidates_and_unusable_rows(spark):
    rows = [(1, [1, 2]), (2, [3, 4])]
    assert _found(spark, rows + [(3, None), (None, [1, 1]), (4, [1, 2, 3])], rows[:1], 10) == [(1, 1, 2, 11)]
    assert _found(spark, rows[:1], rows[:1], 10) == []
    assert search.top_k(
        spark.createDataFrame([], "vec_id long, vector array<long>"),
        spark.createDataFrame([], "vec_id long, vector array<long>"),
    ).count() == 0


def test_quantized(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), ([],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r.q for r in df.select(search.quantized(F.col("v")).alias("q")).collect()] == [[512, -1]] + [None] * 5
