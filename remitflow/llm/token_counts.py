"""Token counts that follow edits without encoding the whole text again.

A document keeps a segment tree over its text: each leaf is a stretch of
pre-tokens with its length and its number of tokens, each inner node their
sums. An edit encodes only the leaves it touches, with a neighbour more
where it changes what the tokenizer sees at their border, and updates the
sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.tokens import encoder

TREE = "chars array<int>, tokens array<int>"
# A single blank between visible characters: no token crosses its left side.
BORDER = re.compile(r"(?<=\S) (?=\S)")
# Personal data and secrets that are masked before training.
MASKS = [
    (re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), "<email>"),
    (re.compile(r"\b[0-9a-fA-F]{32,}\b"), "<secret>"),
    (re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}\b"), "<address>"),
]


def leaves_of(text: str, leaf_chars: int) -> list[str]:
    """``text`` in stretches of at least ``leaf_chars`` characters that end at a safe border."""
    leaves, start = [], 0
    while border := BORDER.search(text, start + leaf_chars):
        leaves.append(text[start:border.start()])
        start = border.start()
    return [*leaves, text[start:]]


def build(leaves: list[int]) -> list[int]:
    """Sums of a complete binary tree as an array: node ``i`` has the children ``2 i`` and ``2 i + 1``."""
    size = 1 << max(0, len(leaves) - 1).bit_length()
    sums = [0] * size + leaves + [0] * (size - len(leaves))
    for i in range(size - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return sums


def add(sums: list[int], leaf: int, change: int) -> None:
    """Add ``change`` to a leaf and to all nodes above it."""
    node = len(sums) // 2 + leaf
    while node:
        sums[node] += change
        node //= 2


def leaf_at(chars: list[int], place: int) -> tuple[int, int]:
    """``(leaf, start)`` of the leaf that holds a character; the last leaf with text for the end."""
    node, start, place = 1, 0, min(place, chars[1] - 1)
    while node < len(chars) // 2:
        node *= 2
        if place - start >= chars[node]:
            start += chars[node]
            node += 1
    return node - len(chars) // 2, start


def apply_edit(text: str, chars: list[int], tokens: list[int], edit: tuple[int, int, str], count) -> tuple[str, int]:
    """Replace ``text[start:end]``, update the tree and return the text and how many characters were encoded.

    ``count`` gives the number of tokens of a text.
    """
    start, end, new = edit
    after = text[:start] + new + text[end:]
    shift = len(after) - len(text)
    first, begin = leaf_at(chars, start)
    last, stop = leaf_at(chars, max(start, end - 1))
    size = len(chars) // 2
    stop += chars[size + last]
    # Leaves stay apart only where a visible character meets a blank and a visible one.
    while begin and not BORDER.match(after, begin):
        first, begin = leaf_at(chars, begin - 1)
    while stop < len(text) and (stop + shift == begin or not BORDER.match(after, stop + shift)):
        last, stop = leaf_at(chars, stop)
        stop += chars[size + last]
    region = after[begin:stop + shift]
    for leaf in range(first, last + 1):
        add(chars, leaf, (len(region) if leaf == first else 0) - chars[size + leaf])
        add(tokens, leaf, (count(region) if leaf == first else 0) - tokens[size + leaf])
    return after, len(region)


def count_tokens(docs: DataFrame, ranks: str, leaf_chars: int = 400) -> DataFrame:
    """``(doc_id, text, tree)``: the segment tree of each text; ``tree.tokens[1]`` is its token count.

    NULL texts count as empty. ``ranks`` is the tokenizer's rank file.
    """
    @F.pandas_udf(TREE)
    def tree(texts: pd.Series) -> pd.DataFrame:
        encode = encoder(ranks).encode
        rows = []
        for text in texts:
            leaves = leaves_of(text or "", leaf_chars)
            rows.append((build([len(x) for x in leaves]), build([len(encode(x)) // 4 for x in leaves])))
        return pd.DataFrame(rows, columns=["chars", "tokens"])

    return docs.select("doc_id", "text", tree("text").alias("tree"))


def mask_edits(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, replacement)`` for personal data and secrets, from the end of the text on.

    Where two kinds overlap, the one that starts first stands.
    """
    found = sorted((m.start(), m.end(), mask) for pattern, mask in MASKS for m in pattern.finditer(text))
    edits: list[tuple[int, int, str]] = []
    for edit in found:
        if not edits or edit[0] >= edits[-1][1]:
            edits.append(edit)
    return edits[::-1]


def recount(counted: DataFrame, ranks: str, edits_of=mask_edits) -> DataFrame:
    """``(doc_id, edits, tokens_before, tokens_after, encoded_chars, text, tree)`` after editing each text.

    ``edits_of`` gives the edits of a text, the last place first. ``text`` and
    ``tree`` are ready for the next round of edits.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks).encode
        for batch in batches:
            rows = []
            for doc_id, text, tree in zip(batch["doc_id"], batch["text"], batch["tree"], strict=True):
                text, encoded = text or "", 0
                chars, tokens = list(map(int, tree["chars"])), list(map(int, tree["tokens"]))
                before, edits = tokens[1], edits_of(text)
                for edit in edits:
                    text, n = apply_edit(text, chars, tokens, edit, lambda t: len(encode(t)) // 4)
                    encoded += n
                rows.append((doc_id, len(edits), before, tokens[1], encoded, text, {"chars": chars, "tokens": tokens}))
            yield pd.DataFrame(rows, columns=[
                "doc_id", "edits", "tokens_before", "tokens_after", "encoded_chars", "text", "tree"
            ]).astype({"doc_id": "Int64"})

    return counted.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "tree").mapInPandas(
        run, "doc_id long, edits int, tokens_before long, tokens_after long, encoded_chars long, "
             f"text string, tree struct<{TREE.replace(' array', ': array')}>")
