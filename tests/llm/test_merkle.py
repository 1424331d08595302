"""The manifest compared with one built row by row."""

import hashlib

from pyspark.sql import functions as F

from idstitch.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(digests):
    """(root, per leaf the runs above it as (siblings before, siblings after))."""
    paths = [[] for _ in digests]
    at = list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 16] for i in range(0, len(digests), 16)]
        for leaf, place in enumerate(at):
            run = runs[place // 16]
            paths[leaf].append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
            at[leaf] = place // 16
        digests = [_digest(*run) for run in runs]
    return digests[0], paths


def _expected(rows):
    by_source = {}
    for doc_id, source, text, copy in rows:
        by_source.setdefault(source, []).append((doc_id, text, copy))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([_leaf(d, s, t) for d, t, _ in sorted(by_source[s])]) for s in order]
    root, tops = _tree([sub for sub, _ in trees])
    out = []
    for source, (sub, paths), top in zip(order, trees, tops):
        for (doc_id, text, copy), path in zip(sorted(by_source[source]), paths):
            folded = _leaf(doc_id, source, copy)
            for before, after in path + top:
                folded = _digest(before, folded, after)
            proof = _digest(*[b + a for b, a in path + top])
            out.append((doc_id, _leaf(doc_id, source, text), sub, root, proof, folded, folded == root))
    return sorted(out)


def _found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, copy string")
    df = df.withColumn("row", F.lit(1)).withColumn("leaf", F.lit("other"))  # names that the operator uses itself
    return sorted(map(tuple, merkle.check_copies(df, {"text": "copy"}, fields=FIELDS).collect()))


def test_equals_a_plain_tree(spark):
    sizes = {"web": 300, "Ärzte": 17, "a": 16, "one": 1, None: 33}
    sizes.update({f"s{i}": 1 + i % 3 for i in range(20)})
    rows = []
    for source, size in sizes.items():
        rows += [(len(rows) + i, source, f"Text {i}é", f"Text {i}é" if i % 4 else f"text {i}é") for i in range(size)]
    found = _found(spark, rows)
    assert found == _expected(rows)
    assert {r[-1] for r in found} == {True, False}


def test_one_source_and_one_row(spark):
    rows = [(i, "a", "x" * i, "x" * i) for i in range(40)]
    assert _found(spark, rows) == _expected(rows)
    assert _found(spark, rows[:1]) == _expected(rows[:1])


def test_odd_rows(spark):
    assert _found(spark, []) == []
    rows = [(None, None, None, None), (None, None, None, None), (1, None, "", ""), (1, None, "z" * 300_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, copy string")
    found = merkle.check_copies(df, {"text": "copy"}, fields=FIELDS).collect()
    assert len(found) == 4 and [r.verified for r in found].count(False) == 1
