"""Token ids of many texts by one public byte-level tokenizer."""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import tiktoken

END_OF_TEXT = "<|endoftext|>"
# The split pattern that belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split pattern puts a run of white space, all but its last character,
# into one token. A blank inside such a run is no place to cut a text.
INNER_BLANK = re.compile(r" (?<=\s )(?!\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Encodes texts through a memo of their blank-separated chunks.

    The tokenizer treats each chunk with the blank before it on its own, so
    the ids of a text are those of its chunks in order. Texts with blanks
    inside longer white space, or which spell out the end-of-text token, are
    encoded as a whole. The dictionary itself is the memo; it takes ``memo_chunks``
    chunks, which the frequent ones fill first.
    """

    def __init__(self, path: str, memo_chunks: int = 1_000_000):
        super().__init__()
        ranks = read_ranks(path)
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.memo_chunks = memo_chunks

    def whole(self, text: str) -> bytes:
        """Ids of a text that is not cut, as native unsigned 32-bit numbers."""
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(" " + chunk)).tobytes()
        if len(self) < self.memo_chunks:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as native unsigned 32-bit numbers."""
        if INNER_BLANK.search(text) or END_OF_TEXT in text:
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a rank file, kept for all tasks of a Python worker."""
    return Encoder(path)
