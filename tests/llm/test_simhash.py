import random

import numpy as np
import xxhash

from idstitch.llm import simhash
from tests.llm.helpers import ODD_TEXTS, documents, prose


def _brute_print(text, size=3):
    """The definition, one bit at a time."""
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\v\f\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _brute_groups(prints, radius):
    """Smallest index reachable over close pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_follows_its_definition():
    rng = random.Random(2)
    texts = [*ODD_TEXTS[:6], "Ab ÀB aB\x0bx", "a b c d", *[prose(rng, n) for n in (1, 2, 3, 4, 50)]]
    assert [simhash.fingerprint(t) for t in texts] == [_brute_print(t) for t in texts]


def test_close_pairs_equals_bit_counts():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 5, "u8")
    flips = np.uint64(1) << rng.integers(0, 64, (200, 5), "u8")
    prints = np.unique(np.bitwise_xor.reduce(flips * rng.integers(0, 2, (200, 5), "u8"), axis=1) ^ base[rng.integers(0, 5, 200)])
    for radius in (0, 1, 3, 4):
        found = set(zip(*map(np.ndarray.tolist, simhash.close_pairs(prints, prints, radius, same=True))))
        bits = np.bitwise_count(prints[:, None] ^ prints[None])
        assert found == {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(bits <= radius))) if i < j}


def _near_prints(rng, centres, members):
    out = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(members):
            out.add(centre)
            centre ^= 1 << rng.randrange(64)  # a chain, so that groups are wider than the radius
            centre ^= 1 << rng.randrange(64)
    return sorted(out)


def test_groups_equal_brute_force_and_survive_split_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 16)
    prints = _near_prints(random.Random(4), 6, 40)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(s,) for s in signed], "print long")
    root = {r["print"]: r["root"] for r in simhash.fingerprint_groups(table).collect()}
    found = {}
    for s in signed:
        found.setdefault(root.get(s, s), set()).add(s)
    wanted = {}
    for s, label in zip(signed, _brute_groups(prints, 3)):
        wanted.setdefault(label, set()).add(s)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_documents_and_odd_rows(spark):
    rng = random.Random(5)
    texts = [prose(rng, 60) for _ in range(30)] + ODD_TEXTS
    texts += [t + " end" for t in texts[:5]] + texts[:3]
    df = documents(spark, texts, component_id=["clash"] * len(texts))
    rows = sorted(simhash.near_duplicates(df).collect())
    prints = [_brute_print(t) for t in texts]
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in rows] == _brute_groups(prints, 3)
    kept = simhash.keep_one_of_each(df).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(_brute_groups(prints, 3)))
    assert kept[0].asDict().keys() == {"doc_id", "text", "component_id"}
    assert simhash.near_duplicates(df.where("false")).count() == 0


def test_repeated_and_missing_ids_leave_one_row(spark):
    df = spark.createDataFrame([(7, "a b c d")] * 3 + [(None, "a b c d"), (None, "x y z")], "doc_id long, text string")
    assert sorted(map(str, (r.doc_id for r in simhash.keep_one_of_each(df).collect()))) == ["7", "None"]
