"""Columns that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps upper-case ASCII letters to lower case and ASCII punctuation to blanks,
# so that ``bytes.translate(...).split()`` gives normalised words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text without ASCII punctuation; none for NULL."""
    return text.translate(WORD_BYTES).split() if text else []


def stretches(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in stretches of about ``size`` bytes that end at a blank, so that
    very long texts never become one list of words."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size) if start + size < len(text) else -1
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def word_groups(texts: list[bytes | None], size: int = 1 << 21) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The words of all texts as lists of ``(position of the text, words)``, about ``size`` bytes a list."""
    group, held = [], 0
    for i, text in enumerate(texts):
        for part in stretches(text or b""):
            group.append((i, words_of(part)))
            held += len(part)
            if held >= size:
                yield group
                group, held = [], 0
    if group:
        yield group


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from.

    A NULL id counts as the empty text, which is held out.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column ``row`` beside its ``doc_id`` and ``text_hash``.

    The two identify a document even where ids are NULL or repeated; rows
    that agree in both are the same document. Keeping the original columns
    inside a struct avoids clashes with the columns of an operator.
    """
    return docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``doc_id`` and ``text_hash``; NULL ids match each other."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
