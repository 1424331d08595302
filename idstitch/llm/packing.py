"""Pack documents into training sequences, each with its lexical neighbours.

Documents are tokenized once. Whole windows of a long document are sequences
of their own; what is left of each document is packed. For this the rest
pieces are dealt into shards of bounded size (pieces that share rare tokens
tend to meet), and each shard gets an inverted index with BM25 weights. A seed
piece asks the index for unused neighbours, which fill its window in the order
of their scores; the last is cut at the window's end and its rest stays for a
later window. Only a shard's last sequence can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idstitch.llm.common import written
from idstitch.llm.tokens import PieceEncoder, vocabulary_path

#: Tokens in the rest pieces of a shard, on average.
SHARD_TOKENS = 2_000_000

#: Tokens in at least one of so many pieces have their weights in full rows, which add up faster.
FREQUENT = 16

_K1, _B = 1.2, 0.75


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(token, n)``: how many pieces hold each token."""
    known = np.zeros(1 << 16, "i8")
    for batch in batches:
        for ids in batch["ids"]:
            known[np.unique(np.frombuffer(ids, "u2"))] += 1
    at = np.nonzero(known)[0]
    yield pd.DataFrame({"token": at, "n": known[at]})


def rarities(known: np.ndarray, pieces: int) -> np.ndarray:
    """BM25 rarity of tokens that so many of the pieces hold."""
    return np.log(1 + (pieces - known + 0.5) / (known + 0.5)).astype("f4")


class ShardIndex:
    """BM25 inverted index over the pieces of one shard.

    ``rarity`` (by token) and ``mean_length`` describe all pieces that are
    packed; by default they are taken from the shard's own.
    """

    def __init__(self, pieces: list[np.ndarray], rarity: np.ndarray | None = None, mean_length: float | None = None):
        distinct = [np.unique(p, return_counts=True) for p in pieces]
        sizes = np.array([len(t) for t, _ in distinct])
        terms = np.concatenate([t for t, _ in distinct])
        times = np.concatenate([n for _, n in distinct]).astype("f4")
        owner = np.repeat(np.arange(len(pieces)), sizes)
        lengths = np.array([len(p) for p in pieces], "f4")
        known = np.bincount(terms)
        rarity = rarities(known, len(pieces)) if rarity is None else rarity
        norm = _K1 * (1 - _B + _B * lengths / np.float32(mean_length or lengths.mean()))
        weights = rarity[terms] * times * (_K1 + 1) / (times + norm[owner])
        self.terms = [t for t, _ in distinct]
        frequent = np.nonzero(known * FREQUENT >= len(pieces))[0]
        self.row = np.full(len(known), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), len(pieces)), "f4")
        full = self.row[terms] >= 0
        self.rows[self.row[terms[full]], owner[full]] = weights[full]
        order = np.argsort(terms, kind="stable")
        self.owner, self.weights = owner[order], weights[order]
        self.starts = np.append(0, np.cumsum(known))
        self.size = len(pieces)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused pieces that share a token with the seed, best first."""
        terms = self.terms[seed]
        row = self.row[terms]
        scores = self.rows[row[row >= 0]].sum(axis=0)
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms[row < 0]]
        if spans:
            owners = np.concatenate([self.owner[s] for s in spans])
            scores = scores + np.bincount(owners, np.concatenate([self.weights[s] for s in spans]), self.size)
        found = np.nonzero((scores > 0) & unused)[0]
        return found[np.argsort(-scores[found], kind="stable")]


def fill_windows(
    pieces: list[np.ndarray], window: int, rarity: np.ndarray | None = None, mean_length: float | None = None
) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of ``(piece, start in it, length)`` that use every token of ``pieces`` once."""
    index = ShardIndex(pieces, rarity, mean_length)
    left = np.array([len(p) for p in pieces])
    done = np.zeros(len(pieces), "i8")
    unused = left > 0
    seeds = iter(np.argsort(-left, kind="stable").tolist())
    seed = next(seeds, None)
    while seed is not None:
        if not unused[seed]:
            seed = next(seeds, None)
            continue
        sequence, room = [], window

        def take(piece: int, room: int) -> int:
            length = min(room, int(left[piece]))
            sequence.append((piece, int(done[piece]), length))
            done[piece] += length
            left[piece] -= length
            unused[piece] = left[piece] > 0
            return room - length

        room = take(seed, room)
        neighbours = iter(index.neighbours(seed, unused).tolist()) if room else iter(())
        while room:
            piece = next(neighbours, None)
            if piece is None:  # nothing related is left: go on with the next seed's neighbours
                seed = next((s for s in seeds if unused[s]), None)
                if seed is None:
                    break
                room = take(seed, room)
                neighbours = iter(index.neighbours(seed, unused).tolist())
            elif unused[piece]:
                room = take(piece, room)
        yield sequence


def pack_documents(
    df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 2048, end_id: int = 1,
    vocabulary: str | None = None,
) -> DataFrame:
    """Place every token of ``df``'s texts in a sequence of at most ``window`` tokens.

    Returns a row per piece: the document's id, ``start`` (tokens of its
    document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. Each document ends with ``end_id``; a NULL
    or empty text is that id alone. Repeated rows and NULL ids are packed like
    others. ``vocabulary`` is a rank file of at most 65,536 ids (default:
    ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``).
    """
    id_type = df.select(id_col).schema[0].dataType.simpleString()
    row = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder.shared(vocabulary or vocabulary_path())
        for batch in batches:
            out = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = np.append(np.frombuffer(encoder.encode(text or ""), "u2"), np.uint16(end_id))
                whole = len(ids) // window * window
                for at in range(0, whole, window):
                    out.append((doc, at, window, _crc(ids[at : at + window]), len(ids), None, None))
                if whole < len(ids):
                    rest = ids[whole:]
                    # Pieces with the same smallest hashed token tend to share rare ones.
                    meeting = int((rest.astype("u4") * np.uint32(2_654_435_761)).min())
                    out.append((doc, whole, len(rest), 0, len(ids), meeting, rest.tobytes()))
            yield pd.DataFrame(out, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "meeting", "ids"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut = written(rows.mapInPandas(tokenize, f"{row}, meeting long, ids binary"), "packing-pieces")
    rests = cut.where("ids is not null")
    count, tokens = rests.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    shards = tokens // SHARD_TOKENS + 1
    holders = rests.select("ids").mapInPandas(_holders, "token int, n long").groupBy("token").agg(F.sum("n").alias("n"))
    holders = holders.toPandas()
    known = np.zeros(1 << 16, "i8")
    known[holders["token"].to_numpy("i8")] = holders["n"]
    corpus = df.sparkSession.sparkContext.broadcast((rarities(known, count), tokens / max(count, 1)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        parts = list(batches)
        shard = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()
        if not len(shard):
            return
        first = TaskContext.get().partitionId() << 32
        pieces = [np.frombuffer(b, "u2") for b in shard.pop("ids")]
        starts = shard["start"].to_numpy()
        out = []
        for n, sequence in enumerate(fill_windows(pieces, window, *corpus.value)):
            offset = 0
            for piece, start, length in sequence:
                crc = _crc(pieces[piece][start : start + length])
                out.append((piece, starts[piece] + start, length, crc, 2 * (first + n), offset))
                offset += length
        found = pd.DataFrame(out, columns=["piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
        owner = found.pop("piece").to_numpy()
        found["id"], found["doc_tokens"] = shard["id"].to_numpy()[owner], shard["doc_tokens"].to_numpy()[owner]
        yield found[["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]

    dealt = rests.select("id", "start", "doc_tokens", "ids", "meeting").repartitionByRange(
        shards, "meeting", F.xxhash64("id", "ids")
    )
    packed = dealt.drop("meeting").mapInPandas(pack, f"{row}, sequence_id long, offset long")
    alone = cut.where("ids is null").select(
        "id", "start", "length", "ids_crc32", "doc_tokens",
        (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
    return packed.unionByName(alone).withColumnRenamed("id", id_col)
