"""Byte-level BPE ids and counts, with repeated words encoded once.

The tokenizer first splits a text into pre-tokens. A single space between two
visible characters always begins a new pre-token, so the pieces between such
spaces can be encoded on their own and joined. Words repeat a lot; each
distinct piece is encoded once per Python worker and then looked up.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array

#: Single spaces with a visible character on both sides: always a pre-token's start.
PIECE_START = re.compile(r"(?<=\S)(?= \S)")

#: Distinct pieces that one worker remembers (about 200 bytes each).
MEMORY = 800_000

#: Longest piece worth remembering; longer ones hardly repeat.
LONGEST = 40


#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The string that the tokenizer reads as one special token, and its id.
END_OF_TEXT = ("<|endoftext|>", 50256)


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Split a text into pieces whose token ids don't depend on each other."""
    if (
        text.replace("\n", ".").isprintable()  # then its only white space is spaces and newlines
        and "  " not in text and " \n" not in text and "\n " not in text
        and text[:1] != " " and text[-1:] != " "
    ):
        return text.replace(" ", "\0 ").split("\0")
    return PIECE_START.split(text)


class PieceEncoder:
    """Encodes texts as the vocabulary's own tokenizer does, adding no special tokens."""

    def __init__(self, path: str, memory: int = MEMORY):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        special, number = END_OF_TEXT
        encoding = tiktoken.Encoding(
            "pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={special: number}
        )
        self._encode = functools.partial(encoding.encode, allowed_special="all")
        self._encode_piece = encoding._core_bpe.encode_ordinary
        self._known: dict[str, bytes] = {}
        self._memory = memory

    @classmethod
    @functools.cache
    def shared(cls, path: str, memory: int = MEMORY) -> PieceEncoder:
        """One encoder per file and Python worker, which keeps what it has learnt."""
        return cls(path, memory)

    @staticmethod
    def is_special(text: str) -> bool:
        """Whether the text holds a special token's string, which can't be split."""
        return END_OF_TEXT[0] in text

    def split(self, text: str) -> list[str]:
        """Pieces of the text; the whole text if it holds a special token's string."""
        return [text] if self.is_special(text) else pieces(text)

    def _learn(self, piece: str) -> bytes:
        if self.is_special(piece):
            return array("H", self._encode(piece)).tobytes()
        ids = array("H", self._encode_piece(piece)).tobytes()
        if len(piece) <= LONGEST:
            if len(self._known) >= self._memory:
                self._known.clear()
            self._known[piece] = ids
        return ids

    def encode_pieces(self, parts: list[str]) -> list[bytes]:
        """Each piece's ids, as unsigned 16-bit numbers."""
        known, learn = self._known.get, self._learn
        return [known(piece) or learn(piece) for piece in parts]

    def encode(self, text: str) -> bytes:
        """The whole text's ids, as unsigned 16-bit numbers."""
        return b"".join(self.encode_pieces(self.split(text)))
