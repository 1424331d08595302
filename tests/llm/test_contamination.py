import random
import time

import numpy as np

from idstitch.llm import contamination
from tests.llm.helpers import ODD_TEXTS, documents, prose


def _brute_tiles(item, text, shortest):
    """Greedy tiling by trying every pair of places for the longest free common run."""
    item, text = list(item), list(text)
    free_i, free_t, found = [True] * len(item), [True] * len(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and free_i[i + n] and free_t[j + n]
                       and item[i + n] == text[j + n]):
                    n += 1
                if n > best[2]:
                    best = (i, j, n)
        if best[2] < shortest:
            return found
        found.append(best)
        i, j, n = best
        free_i[i : i + n] = free_t[j : j + n] = [False] * n


def test_tiles_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        item, text = rng.integers(0, 4, rng.integers(3, 25)), rng.integers(0, 4, rng.integers(3, 40))
        found = contamination.tiles(item, text, 3)
        assert [n for *_, n in found] == [n for *_, n in _brute_tiles(item, text, 3)]


def test_long_item_in_a_long_text():
    rng = np.random.default_rng(2)
    item = rng.integers(0, 5000, 2000)
    text = np.concatenate([rng.integers(0, 5000, 50_000), item[900:], rng.integers(0, 5000, 50_000), item[:900]])
    start = time.monotonic()
    assert contamination.tiles(item, text, 5)[:2] == [(900, 50_000, 1100), (0, 101_100, 900)]
    assert time.monotonic() - start < 5


def test_finds_whole_reordered_and_punctuated_items_only(spark):
    rng = random.Random(2)
    items = [prose(rng, 40, 5000) for _ in range(4)]
    words = items[1].split()
    texts = [
        prose(rng, 100) + " " + items[0].upper().replace(" ", ", ") + " " + prose(rng, 50),
        " ".join([*words[20:], prose(rng, 30), *words[:20]]),  # both halves, in the other order
        " ".join(items[2].split()[:20]),  # only half of it
        prose(rng, 500), *ODD_TEXTS,
    ]
    table = spark.createDataFrame([*enumerate(items), (8, None), (9, "word"), (10, "")], "item_id long, text string")
    df = documents(spark, texts, item_id=["clash"] * len(texts))
    found = contamination.contaminated(df, table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1)]
    assert all(r.coverage == 1.0 for r in found)
    kept = contamination.without_contaminated(df, table)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == list(range(2, len(texts)))


def test_scripts_without_spaces(spark):
    items = ["水在标准大气压下，多少度会沸腾？请回答。", "ประเทศไทยมีกี่จังหวัด", "GPU 计算的速度为什么比 CPU 快"]
    texts = [f"前言。{items[0]}后记abc", f"ถามว่า{items[1]}ครับ", f"问题：{items[2]}？", "水在标准，大气压很高。多少人会来？", "速度为什么"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.contaminated(documents(spark, texts), table).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(i, i, 1.0) for i in range(3)]


def test_blocks_of_items_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 500)
    rng = random.Random(3)
    items = [prose(rng, 20, 5000) for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    df = documents(spark, items)
    assert sorted((r.doc_id, r.item_id) for r in contamination.contaminated(df, table).collect()) == [
        (i, i) for i in range(20)
    ]
    assert contamination.without_contaminated(df, table).count() == 0
    assert contamination.contaminated(df, table.where("false")).count() == 0
    assert contamination.contaminated(df.where("false"), table).count() == 0
