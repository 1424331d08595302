"""Tokens, edits and packing against the tokenizer library itself."""

import os
import random
import zlib

import numpy as np
import pytest

from idstitch.llm import packing
from idstitch.llm.token_edits import TokenTree, apply_edit, count_after_edits, token_tree
from idstitch.llm.tokens import PieceEncoder, vocabulary_path
from tests.llm.helpers import ODD_TEXTS, documents, prose

PARTS = ["a", "bc", " ", " ", "  ", "\n", "\t", "'", "'s", "'re", "1", "é", "​", "\x1c", ".", "!", "<|endoftext|>", "語", "　", "²"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _mixed(rng, n=12):
    return "".join(rng.choices(PARTS, k=rng.randint(0, n)))


def test_pieces_give_the_tokenizers_ids(tokenizer):
    rng, encoder = random.Random(1), PieceEncoder(vocabulary_path())
    for text in [*[t or "" for t in ODD_TEXTS], *[_mixed(rng) for _ in range(5000)]]:
        assert np.frombuffer(encoder.encode(text), "u2").tolist() == _ids(tokenizer, text), repr(text)


def test_edits_give_the_counts_of_a_new_encoding(tokenizer):
    rng, encoder = random.Random(2), PieceEncoder(vocabulary_path())
    for _ in range(800):
        text = _mixed(rng, 40)
        tree = TokenTree.of(text, encoder)
        for _ in range(5):
            start = rng.randint(0, len(text) + 2)
            text, _ = apply_edit(text, tree, start, start + rng.randint(0, 9), _mixed(rng, 4), encoder)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(_ids(tokenizer, text))), repr(text)


def test_edits_encode_little_of_a_long_text():
    encoder = PieceEncoder(vocabulary_path())
    text = prose(random.Random(3), 20_000)
    tree = TokenTree.load(TokenTree.of(text, encoder).dump())
    assert apply_edit(text, tree, 50_000, 50_004, "new", encoder)[1] < 40


def test_edit_columns_on_odd_rows(spark, tokenizer):
    df = documents(spark, ODD_TEXTS).selectExpr("*", """case when doc_id % 3 > 0 then array(
        named_struct('start', 2, 'end', 5, 'new', ' x y'), null, named_struct('start', null, 'end', null, 'new', null)) end edits""")
    stored = df.withColumn("tree", token_tree("text")).select("doc_id", count_after_edits("text", "tree", "edits").alias("r"))
    built = df.select("doc_id", count_after_edits("text", None, "edits").alias("r"))
    assert stored.collect() == built.collect()
    for doc, r in stored.collect():
        text = ODD_TEXTS[doc] or ""
        after = text[:2] + " x y" + text[5:] if doc % 3 else text
        assert r.text_after == after
        assert (r.tokens_before, r.tokens_after) == (len(_ids(tokenizer, text)), len(_ids(tokenizer, after)))


def test_packing_uses_every_token_once(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 20_000)
    rng = random.Random(4)
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 3000)) for _ in range(60)] + [prose(rng, 8)] * 40
    df = documents(spark, texts, start=["clash"] * len(texts))
    rows = packing.pack_documents(df, window=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(pieces) == list(range(len(texts)))
    for doc, text in enumerate(texts):
        ids, at = np.array([*_ids(tokenizer, text), 1], "<u4"), 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    used = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        used.append(at)
    assert max(used) <= 256 and sum(used) / (256 * len(used)) > 0.97
    assert packing.pack_documents(df.where("false")).count() == 0


def test_neighbours_are_ranked_by_all_shared_tokens():
    rng = np.random.default_rng(6)
    pieces = [rng.zipf(1.3, rng.integers(1, 300)).clip(max=3000).astype("u2") for _ in range(150)]
    counts = [dict(zip(*(x.tolist() for x in np.unique(p, return_counts=True)))) for p in pieces]
    mean = sum(map(len, pieces)) / len(pieces)

    def score(seed, other):
        total = 0
        for t in counts[seed].keys() & counts[other].keys():
            known, n = sum(t in c for c in counts), counts[other][t]
            rarity = np.log(1 + (len(pieces) - known + 0.5) / (known + 0.5))
            total += rarity * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(pieces[other]) / mean))
        return total

    index = packing.ShardIndex(pieces)
    for seed in range(0, 150, 30):
        scores = np.array([score(seed, other) for other in range(150)])
        found = index.neighbours(seed, np.arange(150) != seed)
        assert sorted(found) == [i for i in np.nonzero(scores)[0] if i != seed]
        assert (np.diff(scores[found]) < 1e-4).all()


def test_rarity_counts_over_all_pieces():
    """Token 5 is rare in this shard but common elsewhere, token 6 the other way round."""
    pieces = [np.array(p, "u2") for p in ([5, 6], [5, 7], [6, 7], [6, 8], [6, 9])]
    unused = np.arange(5) > 0
    assert packing.ShardIndex(pieces).neighbours(0, unused)[0] == 1
    rarity = packing.rarities(np.array([0, 0, 0, 0, 0, 900, 4, 2, 1, 1]), 1000)
    assert packing.ShardIndex(pieces, rarity, 2.0).neighbours(0, unused).tolist() == [2, 3, 4, 1]


def test_neighbours_share_rare_words():
    rng = np.random.default_rng(5)
    topics = [rng.integers(1000 * t, 1000 * t + 60, (20, 50), "u2") for t in range(8)]
    pieces = [p for i in range(20) for t in topics for p in [t[i]]]
    sequences = list(packing.fill_windows(pieces, 200))
    pure = sum(len({piece % 8 for piece, *_ in s}) == 1 for s in sequences)
    assert pure >= 0.9 * len(sequences)
