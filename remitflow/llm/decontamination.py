"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

The n-grams of the benchmark are counted over all documents. Rare ones are
seeds, and so is the rarest of every few n-grams in a row: an edited copy keeps
some of them whole, while common phrases don't fetch thousands of items. The
words that a document shares with an item bound the score that an alignment
could reach, so only passages that may be copies are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.documents import stretches, words_of

MATCH, MISMATCH, GAP = 2, -1, -1
# Of this many n-grams in a row, the rarest is always a seed.
STRETCH = 3
# N-grams in up to this many documents are rare in any table.
LEAST_RARE = 20
HITS_AT_ONCE = 1_000_000
LEAKS = "array<struct<item_id: long, score: double, first_word: long>>"


@dataclass
class Items:
    """A block of benchmark items as arrays of word numbers, small enough to broadcast."""

    ids: list[int]
    texts: list[np.ndarray]
    vocabulary: dict[bytes, int]
    ngram: int

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Word numbers from 1; 0 for words that no item has."""
        get = self.vocabulary.get
        return np.fromiter((get(w, 0) for w in words), np.int64, len(words))

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        """One code per n-gram; -1 where it has a word that no item has."""
        size = len(numbers) - self.ngram + 1
        if size <= 0:
            return np.array([], np.int64)
        code, known = np.zeros(size, np.int64), np.ones(size, bool)
        for k in range(self.ngram):
            part = numbers[k:k + size]
            code, known = code * (len(self.vocabulary) + 1) + part, known & (part > 0)
        return np.where(known, code, -1)


def read_items(benchmark: DataFrame, ngram: int, items_per_block: int) -> list[Items]:
    """The items in blocks of bounded size. NULL ids or texts, and texts shorter than an n-gram, have none."""
    blocks, ids, texts = [], [], []

    def close() -> None:
        vocabulary = {w: i + 1 for i, w in enumerate(sorted({w for t in texts for w in t}))}
        if (len(vocabulary) + 1) ** ngram >= 2 ** 63:
            raise ValueError("too many words in a block of items; lower items_per_block or ngram")
        blocks.append(Items(list(ids), [np.array([vocabulary[w] for w in t]) for t in texts], vocabulary, ngram))
        ids.clear()
        texts.clear()

    for row in benchmark.select("item_id", F.col("text").cast("binary")).dropna().distinct().toLocalIterator():
        words = words_of(bytes(row[1]))
        if len(words) >= ngram:
            ids.append(row[0])
            texts.append(words)
        if len(ids) == items_per_block:
            close()
    if ids:
        close()
    return blocks


class Seeds:
    """Where each seed occurs in the items: entries ``starts[i]`` to ``starts[i + 1]`` for ``codes[i]``."""

    def __init__(self, items: Items, counts: dict[int, int], rare: float):
        found = [self._chosen(items.codes(text), counts, rare) for text in items.texts]
        codes = np.concatenate([codes for codes, _ in found])
        order = np.argsort(codes, kind="stable")
        self.codes, self.starts = np.unique(codes[order], return_index=True)
        self.starts = np.append(self.starts, len(codes))
        self.item = np.repeat(np.arange(len(found)), [len(places) for _, places in found])[order]
        self.place = np.concatenate([places for _, places in found])[order]
        self.lengths = np.array([len(text) for text in items.texts])
        self.words = np.concatenate(items.texts)
        self.first_word = np.concatenate([[0], np.cumsum(self.lengths)])

    @staticmethod
    def _chosen(codes: np.ndarray, counts: dict[int, int], rare: float) -> tuple[np.ndarray, np.ndarray]:
        n = np.array([counts.get(c, 0) for c in codes.tolist()])
        cost = np.where(n > 0, n, np.iinfo(np.int64).max)  # what no document holds can't find a copy
        windows = np.lib.stride_tricks.sliding_window_view(cost, min(STRETCH, len(cost)))
        keep = n <= rare
        keep[np.arange(len(windows)) + windows.argmin(axis=1)] = True
        places = np.nonzero(keep & (n > 0))[0]
        return codes[places], places

    def candidates(self, numbers: np.ndarray, grams: np.ndarray, min_score: float) -> set[tuple[int, int]]:
        """``(item, start)`` of the items that a seed places in a text and that share enough words with all of it."""
        if not len(self.codes):
            return set()
        at = np.minimum(np.searchsorted(self.codes, grams), len(self.codes) - 1)
        hits = np.nonzero(self.codes[at] == grams)[0]
        sizes = self.starts[at[hits] + 1] - self.starts[at[hits]]
        present = np.zeros(int(self.words.max()) + 1, bool)
        present[numbers] = True
        enough = np.full(len(self.lengths), -1)  # not known yet
        found: set[tuple[int, int]] = set()
        for part in np.split(np.arange(len(hits)), np.nonzero(np.diff(np.cumsum(sizes) // HITS_AT_ONCE))[0] + 1):
            entries = spans(self.starts[at[hits[part]]], sizes[part])
            item, start = self.item[entries], np.repeat(hits[part], sizes[part]) - self.place[entries]
            new = np.unique(item[enough[item] < 0])
            if len(new):
                shared = present[self.words[spans(self.first_word[new], self.lengths[new])]]
                first = np.concatenate([[0], np.cumsum(self.lengths[new])[:-1]])
                enough[new] = np.add.reduceat(shared.astype(int), first) >= min_score * self.lengths[new]
            good = enough[item] == 1
            found.update(zip(item[good].tolist(), start[good].tolist(), strict=True))
        return found


def spans(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``first[0], first[0] + 1, ...`` for ``sizes[0]`` numbers, then from ``first[1]`` on, and so forth."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def count_documents(docs: DataFrame, shared) -> tuple[int, dict[int, int]]:
    """The number of documents, and of those that hold each n-gram of the ``shared`` items."""
    schema = "code long, n long"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = shared.value
        known = np.unique(np.concatenate([items.codes(text) for text in items.texts]))
        counts, texts = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                held = [np.array([], np.int64)]
                for part in stretches(text or b""):
                    grams = items.codes(items.numbers(words_of(part)))
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    held.append(at[known[at] == grams])
                counts[np.unique(np.concatenate(held))] += 1
                texts += 1
        yield pd.DataFrame({"code": np.append(known[counts > 0], -1), "n": np.append(counts[counts > 0], texts)})

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(run, schema).groupBy("code").agg(
        F.sum("n").alias("n")).collect()  # at most one row for each n-gram of a block
    counts = {r["code"]: r["n"] for r in rows}
    return counts.pop(-1, 0), counts


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment (Smith-Waterman) as a share of a perfect match with the item."""
    steps = np.arange(len(passage)) * -GAP
    row, best = np.zeros(len(passage), np.int64), 0
    for word in item:
        diagonal = np.concatenate([[0], row[:-1]]) + np.where(passage == word, MATCH, MISMATCH)
        row = np.maximum(np.maximum(diagonal, row + GAP), 0)
        row = np.maximum.accumulate(row + steps) - steps  # gaps in the item
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


def leaks_in(text: bytes | None, items: Items, seeds: Seeds, min_score: float) -> list[tuple[int, float, int]]:
    """``(item_id, score, first_word)`` of the items that a text holds, at their best place."""
    best: dict[int, tuple[float, int]] = {}
    passed = 0
    overlap = b""
    for part in stretches(text or b""):
        words = words_of(overlap + part)
        numbers = items.numbers(words)
        for item, begin in sorted(seeds.candidates(numbers, items.codes(numbers), min_score)):
            length = len(items.texts[item])
            margin = length // 4 + 2
            start = max(0, begin - margin)
            passage = numbers[start:begin + length + margin]
            bound = np.isin(items.texts[item], passage).sum() / length  # no alignment scores more
            if bound < min_score or bound <= best.get(item, (0.0, 0))[0]:
                continue
            score = align(items.texts[item], passage)
            if score >= min_score and score > best.get(item, (0.0, 0))[0]:
                best[item] = score, passed + start
        # An item across the cut is found when its words come again with the next stretch.
        tail = words[-2 * max(map(len, items.texts)):]
        overlap = b" ".join(tail)
        passed += len(words) - len(tail)
    return [(items.ids[i], *found) for i, found in sorted(best.items())]


def _leak_column(shared, min_score: float) -> Column:
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("item_id", "score", "first_word"), leak, strict=True))
                           for leak in leaks_in(t, *shared.value, min_score)] for t in texts], dtype=object)

    return leaks(F.col("text").cast("binary"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.6, ngram: int = 3,
               items_per_block: int = 20_000, rare_share: float = 0.001) -> Column:
    """Column with the benchmark items that the whole ``text`` of each row of ``docs`` holds.

    ``score`` is the alignment score as a share of a perfect match;
    ``first_word`` is where the aligned passage begins. N-grams that at most
    ``rare_share`` of the documents hold are rare. The benchmark is read and
    counted in blocks of ``items_per_block`` items, which bounds each broadcast.
    NULL and empty texts hold none.
    """
    column, context = F.array().cast(LEAKS), docs.sparkSession.sparkContext
    for items in read_items(benchmark, ngram, items_per_block):
        n, counts = count_documents(docs, context.broadcast(items))
        seeds = Seeds(items, counts, max(LEAST_RARE, rare_share * n))
        column = F.concat(column, _leak_column(context.broadcast((items, seeds)), min_score))
    return column


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, first_word)``: one row per document and benchmark item that it holds."""
    return docs.select("doc_id", F.explode(find_leaks(docs, benchmark)).alias("leak")).select("doc_id", "leak.*")
