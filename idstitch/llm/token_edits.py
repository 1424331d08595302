"""Token counts that follow edits without encoding the whole text again.

Each document has a segment tree over its pre-tokens: a leaf holds the length
and token count of a piece of text that is encoded on its own, and each inner
node the sums of its two children. An edit finds its leaves by descending
along the lengths, encodes only these leaves and their neighbours again, and
updates the sums on the way up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from idstitch.llm.tokens import PieceEncoder, vocabulary_path

#: Pieces that a worker remembers; trees and edits each have workers of their own.
MEMORY = 150_000


class TokenTree:
    """Sums of characters and tokens over a text's pieces.

    ``chars`` and ``tokens`` are heaps: node i has the children 2 i and
    2 i + 1, and the leaves begin at half their length.
    """

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        """The tree over leaves given as two rows: characters and tokens."""
        size = 1 << max(0, leaves.shape[1] - 1).bit_length()
        sums = np.zeros((2, 2 * size), "i4")
        sums[:, size : size + leaves.shape[1]] = leaves
        while size > 1:
            half = size // 2
            sums[:, half:size] = sums[:, size : 2 * size].reshape(2, half, 2).sum(axis=2)
            size = half
        return cls(*sums)

    @classmethod
    def of(cls, text: str, encoder: PieceEncoder) -> TokenTree:
        parts = encoder.split(text)
        tokens = [len(ids) // 2 for ids in encoder.encode_pieces(parts)]
        return cls.over(np.array([list(map(len, parts)), tokens], "i4"))

    @classmethod
    def load(cls, data: bytes) -> TokenTree:
        return cls.over(np.frombuffer(data, "<i4").reshape(2, -1))

    def dump(self) -> bytes:
        """The leaves that hold text; the sums above them follow from these."""
        leaves = np.stack([self.chars, self.tokens])[:, self.leaves :].astype("<i4")
        filled = leaves[:, leaves[0] > 0]
        return (filled if filled.size else leaves[:, :1]).tobytes()

    def leaf_at(self, place: int) -> tuple[int, int]:
        """(leaf, its start) of the character at ``place``; the last leaf with text beyond the end."""
        place = min(place, int(self.chars[1]) - 1)
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def replace(self, first: int, last: int, chars: int, tokens: int) -> None:
        """Let leaf ``first`` stand for the leaves up to ``last``, with new sums."""
        lo, hi = first + self.leaves, last + self.leaves
        self.chars[lo : hi + 1] = self.tokens[lo : hi + 1] = 0
        self.chars[lo], self.tokens[lo] = chars, tokens
        while lo > 1:
            lo, hi = lo // 2, hi // 2
            for sums in (self.chars, self.tokens):
                sums[lo : hi + 1] = sums[2 * lo : 2 * hi + 2].reshape(-1, 2).sum(axis=1)


def apply_edit(
    text: str, tree: TokenTree, start: int, end: int, new: str, encoder: PieceEncoder
) -> tuple[str, int]:
    """Replace ``text[start:end]`` by ``new`` and bring the tree up to date.

    Returns the new text and the number of characters that were encoded
    again. Places beyond the text mean its end.
    """
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    edited = text[:start] + new + text[end:]
    if not text or encoder.is_special(edited) or encoder.is_special(text):
        fresh = TokenTree.of(edited, encoder)
        tree.chars, tree.tokens, tree.leaves = fresh.chars, fresh.tokens, fresh.leaves
        return edited, len(edited)
    # Whether a piece starts at a space depends on the characters around it, so
    # the region takes in the pieces of the two characters on either side.
    first, lo = tree.leaf_at(max(start - 2, 0))
    last, at = tree.leaf_at(end + 1)
    hi = at + int(tree.chars[last + tree.leaves])
    region = edited[lo : hi + len(edited) - len(text)]
    tokens = sum(len(ids) // 2 for ids in encoder.encode_pieces(encoder.split(region)))
    tree.replace(first, last, len(region), tokens)
    return edited, len(region)


def token_tree(text: str | Column, vocabulary: str | None = None) -> Column:
    """The text's token tree as bytes; NULL counts as an empty text."""

    def run(texts: pd.Series) -> pd.Series:
        encoder = PieceEncoder.shared(vocabulary or vocabulary_path(), MEMORY)
        return pd.Series([TokenTree.of(t or "", encoder).dump() for t in texts])

    return F.pandas_udf(run, "binary")(text)


def count_after_edits(
    text: str | Column, tree: str | Column | None, edits: str | Column, vocabulary: str | None = None,
    *, keep: bool = True,
) -> Column:
    """Struct ``(tokens_before, tokens_after, encoded_chars, text_after, tree_after)``.

    ``tree`` is the text's stored ``token_tree``; where it is None or NULL, the
    tree is built first. Without ``keep`` the last two are NULL, for when only
    the counts matter.
    ``edits`` is an array of ``(start, end, new)``, applied in order; each
    counts characters in the text that the edits before it left. A NULL array
    or edit changes nothing, and NULL in an edit counts as 0 or an empty text.
    """

    def run(texts: pd.Series, trees: pd.Series, all_edits: pd.Series) -> pd.DataFrame:
        encoder = PieceEncoder.shared(vocabulary or vocabulary_path(), MEMORY)
        out = []
        for text, data, edits in zip(texts, trees, all_edits):
            text, encoded = text or "", 0
            tree = TokenTree.of(text, encoder) if data is None else TokenTree.load(data)
            before = int(tree.tokens[1])
            for edit in edits if edits is not None else ():
                text, n = apply_edit(text, tree, edit["start"], edit["end"], edit["new"], encoder)
                encoded += n
            after = (text, tree.dump()) if keep else (None, None)
            out.append((before, int(tree.tokens[1]), encoded, *after))
        return pd.DataFrame(out, columns=["tokens_before", "tokens_after", "encoded_chars", "text_after", "tree_after"])

    tree = F.lit(None).cast("binary") if tree is None else tree
    edits = F.col(edits) if isinstance(edits, str) else edits
    whole = F.transform(F.filter(edits, lambda e: e.isNotNull()), lambda e: F.struct(
        F.coalesce(e["start"], F.lit(0)).cast("int").alias("start"),
        F.coalesce(e["end"], F.lit(0)).cast("int").alias("end"),
        F.coalesce(e["new"], F.lit("")).alias("new"),
    ))
    kind = "tokens_before long, tokens_after long, encoded_chars long, text_after string, tree_after binary"
    return F.pandas_udf(run, kind)(text, tree, whole)
