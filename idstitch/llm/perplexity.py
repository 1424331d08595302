"""How likely texts are under an n-gram language model of the same corpus.

The model is a backoff automaton. Each n-gram that training saw is a state; its
arcs are the words seen after it, and a failure arc leads to the state without
the first word, at the price of the backoff weight. Texts are read once, all
tokens of a chunk together, and the weights of a text's arcs add up to its score.

The model of a large corpus fits no single machine, and a text needs only few of
its n-grams. So texts are dealt into chunks of bounded size. Every chunk sends
its n-grams' counts to be added up over all chunks, gets back how often the others
saw them, and builds the part of the automaton that its texts can reach. Numbers
come back in the order of the n-grams, which the chunk can tell from its texts.

Probabilities have a Dirichlet prior: the shorter context's probability counts
as ``PRIOR`` further sightings. N-grams are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idstitch.llm.common import written
from idstitch.llm.words import MEMORY

#: Words of the longest n-grams.
ORDER = 2

#: Sightings that the shorter context's probability counts for.
PRIOR = 100.0

#: Added to the count of each word, and to that of unknown words.
ADDED = 0.1

#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 8 << 20

#: Chunks whose n-grams one task adds up.
CHUNKS_A_BUCKET = 1

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Hashes of words, kept for those seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MEMORY:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_HASHES = _Hashes()

#: Ends each text, and stands before its first word; no word is empty.
_END = np.uint64(xxhash.xxh64_intdigest(b""))


class Grams:
    """The n-grams of some texts, by size: sorted distinct hashes and how often training texts hold them."""

    def __init__(self, texts: pd.Series, trained: pd.Series, order: int):
        words = [(t or "").encode().translate(_LOWER).split() for t in texts]
        self.lengths = np.array([len(w) + 1 for w in words], "i8")
        self.ends = np.cumsum(self.lengths)
        tokens = np.empty(int(self.lengths.sum()) + 1, "u8")
        tokens[0] = _END
        for end, text in zip(self.ends, words):
            tokens[end - len(text) : end] = np.fromiter(map(_HASHES.__getitem__, text), "u8", len(text))
            tokens[end] = _END
        counted = np.repeat(np.append(False, trained.to_numpy(bool)), np.append(1, self.lengths))
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        #: For each size, the n-gram that ends at a token (-1: it would reach into the text before).
        self.at: list[np.ndarray] = []
        whole, key = np.ones(len(tokens), bool), tokens
        for size in range(1, order + 1):
            if size > 1:
                key = np.append(np.uint64(0), key[:-1] * _STEP) + tokens
                # An end may be the first word of an n-gram or its last, but not stand inside.
                whole = np.append(False, whole[:-1] & ((tokens[:-1] != _END) | (size == 2)))
            keys, found = np.unique(key[whole], return_inverse=True)
            at = np.full(len(tokens), -1, "i8")
            at[whole] = found
            self.at.append(at)
            self.keys.append(keys)
            self.counts.append(np.bincount(found, counted[whole], len(keys)).astype("i8"))


class Automaton:
    """The part of the model that the texts of ``grams`` can reach, with counts of the whole corpus."""

    def __init__(self, grams: Grams, tokens: int, words: int, prior: float):
        counts = grams.counts
        self.at = grams.at
        self.base = np.log10((counts[0] + ADDED) / (tokens + ADDED * (words + 1)))
        #: For each size, whether the arc that ends in an n-gram exists, and its weight; the root has one for every word.
        self.arcs, self.weights = [np.ones(len(counts[0]), bool)], [self.base]
        #: For each size, the weight of a state's failure arc.
        self.backoff: list[np.ndarray] = []
        shorter = 10.0**self.base
        for size in range(2, len(counts) + 1):
            at = self.at[size - 1]
            place = np.zeros(len(counts[size - 1]), "i8")  # a token where the n-gram ends
            place[at[at >= 0]] = np.flatnonzero(at >= 0)
            suffix, before = self.at[size - 2][place], self.at[size - 2][place - 1]
            shorter = (counts[size - 1] + prior * shorter[suffix]) / (counts[size - 2][before] + prior)
            self.arcs.append(counts[size - 1] > 0)
            self.weights.append(np.log10(shorter))
            self.backoff.append(np.log10(prior / (counts[size - 2] + prior)))

    def read(self) -> np.ndarray:
        """Log10 probability of each token, given those before it in its text.

        The state before a token is the longest n-gram seen that ends there. It
        can be told for all tokens at once, so they take their failure arcs
        together, from the longest states down, until each has an arc to follow.
        """
        total = np.zeros(len(self.at[0]))
        waiting = np.arange(len(total))
        for size in range(len(self.at), 0, -1):
            gram = self.at[size - 1][waiting]
            found = (gram >= 0) & self.arcs[size - 1][gram]
            total[waiting[found]] += self.weights[size - 1][gram[found]]
            if size > 1:  # an n-gram that was not seen is no state, and its failure weighs nothing
                failed = waiting[~found & (gram >= 0)]
                total[failed] += self.backoff[size - 2][self.at[size - 2][failed - 1]]
            waiting = waiting[~found]
        return total


def _in_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of their chunk: a run of rows with at most ``CHUNK_BYTES`` of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            chunks = np.empty(len(sizes), "i8")
            for i, size in enumerate(sizes.tolist()):
                if held and held + size > CHUNK_BYTES:
                    chunk, held = chunk + 1, 0
                chunks[i] = chunk
                held += size + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chunks)], [*batch.schema.names, "chunk"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema)
    return written(docs.mapInArrow(run, f"{fields}, chunk long"), "perplexity-chunks", codec="zstd")


def _packed(numbers: np.ndarray) -> bytes:
    """Integers byte by byte of all: high bytes are mostly zeros, which Spark's codecs remove."""
    return numbers.view("u1").reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, "u1").reshape(8, -1).T).view("u8").ravel()


def _steps(keys: np.ndarray) -> bytes:
    """Sorted hashes, packed as the steps between them."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _keys(steps: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(steps), dtype="u8")


_COUNTS = "bucket long, size int, chunk long, keys binary, counts binary"


def _counted(chunks: DataFrame, order: int, buckets: int) -> DataFrame:
    """The n-grams of each chunk, dealt by hash into buckets."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, rows in batch.groupby("chunk"):
                grams = Grams(rows["text"], rows["trained"], order)
                out = []
                for size, (keys, counts) in enumerate(zip(grams.keys, grams.counts), 1):
                    bucket = keys // np.uint64(2**64 // buckets + 1)
                    found, starts = np.unique(bucket, return_index=True)
                    for b, part, n in zip(found, np.split(keys, starts[1:]), np.split(counts, starts[1:])):
                        out.append((int(b), size, chunk, _steps(part), _packed(n)))
                yield pd.DataFrame(out, columns=["bucket", "size", "chunk", "keys", "counts"])

    return chunks.select("chunk", "text", "trained").mapInPandas(run, _COUNTS)


def _by_chunk(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each chunk's sorted distinct hashes and their counts; a chunk that was read in pieces has several rows."""
    for chunk, parts in rows.groupby("chunk"):
        keys = np.concatenate([_keys(k) for k in parts["keys"]])
        counts = np.concatenate([_unpacked(c) for c in parts["counts"]])
        if len(parts) > 1:
            keys, at = np.unique(keys, return_inverse=True)
            counts = np.bincount(at, counts, len(keys)).astype("u8")
        yield chunk, keys, counts


def _seen_elsewhere(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, how often other chunks saw its n-grams, in the order of their hashes.

    The first row for single words also has the training texts' tokens in this
    bucket, and the distinct ones.
    """
    out = []
    for (bucket, size), same in rows.groupby(["bucket", "size"]):
        chunks, keys, counts = zip(*_by_chunk(same))
        ends, counts = np.cumsum([len(k) for k in keys])[:-1], np.concatenate(counts)
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(at, counts, len(distinct)).astype("u8")
        seen = (int(sums.sum()), int((sums > 0).sum())) if size == 1 else (0, 0)
        for chunk, others in zip(chunks, np.split(sums[at] - counts, ends)):
            out.append((bucket, size, chunk, _packed(others), *seen))
            seen = (0, 0)
    return pd.DataFrame(out, columns=["bucket", "size", "chunk", "counts", "tokens", "words"])


def score_texts(
    docs: DataFrame, trained: Column, *, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER,
    prior: float = PRIOR,
) -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``trained`` holds.

    Tokens are runs of anything but ASCII white space, A-Z in lower case, and one
    end for each text. Returns ``(id, trained, n_tokens, n_known, train_tokens,
    base_score, score)``: the tokens, those that training saw, the tokens it saw
    in all, and the text's log10 probability by word frequencies alone and by the
    automaton. A NULL text counts as empty, a NULL ``trained`` as false. Every
    row is scored, repeated ones too; without training texts all words are
    equally unknown.
    """
    chunks = _in_chunks(docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
        F.coalesce(trained, F.lit(False)).alias("trained"),
    ))
    buckets = max(32, chunks.select("chunk").distinct().count() // CHUNKS_A_BUCKET)
    elsewhere = written(
        _counted(chunks, order, buckets).groupBy("bucket").applyInPandas(
            _seen_elsewhere, "bucket long, size int, chunk long, counts binary, tokens long, words long"
        ), "perplexity-counts", codec="zstd",
    )
    tokens, words = (n or 0 for n in elsewhere.agg(F.sum("tokens"), F.sum("words")).first())
    elsewhere = elsewhere.drop("tokens", "words")

    def run(rows: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(rows["text"], rows["trained"], order)
        for size, parts in other.sort_values("bucket").groupby("size"):  # buckets ascend with the hashes
            grams.counts[size - 1] += np.concatenate([_unpacked(n) for n in parts["counts"]]).astype("i8")
        model = Automaton(grams, tokens, words, prior)
        codes, starts = grams.at[0], grams.ends - grams.lengths + 1
        return pd.DataFrame({
            "id": rows["id"], "trained": rows["trained"], "n_tokens": grams.lengths,
            "n_known": np.add.reduceat(grams.counts[0][codes] > 0, starts, dtype="i8"),
            "train_tokens": tokens, "base_score": np.add.reduceat(model.base[codes], starts),
            "score": np.add.reduceat(model.read(), starts),
        })

    kind = chunks.schema["id"].dataType.simpleString()
    scored = chunks.groupBy("chunk").cogroup(elsewhere.groupBy("chunk")).applyInPandas(
        run, f"id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_col)
