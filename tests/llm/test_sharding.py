import random
from collections import Counter

from idstitch.llm.sharding import _rank, interleave_shards


def _table(spark, sources):
    rows = [(i, s, "x") for i, s in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, source string, shard string")


def test_shards_are_even_and_hold_the_mixture(spark):
    sources = ["a"] * 3000 + ["b"] * 1500 + [None] * 480 + ["rare"] * 7
    out = interleave_shards(_table(spark, sources), "source", shards=8).collect()
    assert sorted(r.doc_id for r in out) == list(range(len(sources)))
    sizes = Counter(r["shard"] for r in out)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in out if r["shard"] == shard) == list(range(size))
    for source, whole in Counter(sources).items():
        per_shard = Counter(r["shard"] for r in out if r.source == source)
        assert all(abs(per_shard[s] - whole / 8) <= 2 for s in range(8)), source


def test_many_sources_of_one_row_do_not_meet(spark):
    sources = ["large"] * 2000 + [f"small-{i}" for i in range(2000)]
    out = interleave_shards(_table(spark, sources), "source", shards=8).collect()
    large = Counter(r["shard"] for r in out if r.source == "large")
    assert all(200 <= large[s] <= 300 for s in range(8)), large  # half of 500 rows


def test_ranks_equal_plain_python(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("abb"), rng.choice([0.0, 0.25, rng.random()])) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, source string, place double")
    expected = {}
    for source in "ab":
        group = sorted((place, i) for i, s, place in rows if s == source)
        expected |= {i: rank for rank, (_, i) in enumerate(group)}
    ranked = _rank(df, "place", ["source"], 40, ["id"], "rank").collect()
    assert {r.id: r["rank"] for r in ranked} == expected


def test_one_hot_repeated_row_and_few_rows(spark):
    same = spark.createDataFrame([(1, "a")] * 5000, "doc_id long, source string")
    sizes = Counter(r["shard"] for r in interleave_shards(same, "source").collect())
    assert sum(sizes.values()) == 5000 and max(sizes.values()) - min(sizes.values()) <= 1
    few = interleave_shards(_table(spark, ["a", "b"]), "source").collect()
    assert len({r["shard"] for r in few}) == 2 and {r.slot for r in few} == {0}


def test_empty_table(spark):
    assert interleave_shards(_table(spark, ["a"]).where("false"), "source").count() == 0
