"""Repeated passages by sparse suffix arrays.

Only suffixes at minimisers are kept: of every window of word positions, the
one whose next words have the smallest hash. Passages that are long enough
have a minimiser in common wherever they stand. The suffixes are sorted by
their first words, so those that begin alike are neighbours. Neighbours are
compared over the full length of a passage from each start that the window
allows, all at once by hashes, so a passage is found however many documents
share a part of it. Matches of one document that overlap merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.llm.documents import WORD_BYTES, stretches
from remitflow.operators.graph_algorithms import checkpointed

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)
SUFFIX = "key long, doc_id long, place long, words long, around binary"
MATCH = "doc_id long, first_word long, end_word long, other_id long, passage long"


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the slices ``values[start:end]``: equal slices have equal hashes anywhere."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(INVERSE, len(values)))])
    return mix((sums[ends] - sums[starts]) * powers(BASE, len(values) + 1)[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """``values`` with their bits spread."""
    mixed = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a text."""
    found = [np.array([], np.uint64)]
    for part in stretches(text):
        letters = np.frombuffer(part.translate(WORD_BYTES), np.uint8)
        inside = np.concatenate([[False], (letters > 32) & (letters != 127), [False]])
        bounds = np.nonzero(inside[1:] != inside[:-1])[0]
        found.append(range_hashes(letters.astype(np.uint64), bounds[::2], bounds[1::2]))
    return np.concatenate(found)


def minimisers(hashes: np.ndarray, keys: np.ndarray, window: int) -> np.ndarray:
    """Positions with the smallest three-word hash of some window of ``window`` positions.

    In stretches where one word repeats, all positions look alike; of those
    only every ``window``-th is kept.
    """
    short = range_hashes(hashes, np.arange(len(keys)), np.minimum(np.arange(len(keys)) + 3, len(hashes)))
    windows = np.lib.stride_tricks.sliding_window_view(short, window)
    chosen = np.unique(np.concatenate([
        i + windows[i:i + 65_536].argmin(axis=1) + np.arange(len(windows[i:i + 65_536]))
        for i in range(0, len(windows), 65_536)]))
    same = np.concatenate([[False], (np.diff(chosen) == 1) & (keys[chosen[1:]] == keys[chosen[:-1]])])
    since = np.arange(len(chosen)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(chosen))))
    return chosen[since % window == 0]


def emit_suffixes(min_words: int, window: int) -> Callable:
    """Suffixes of each document: the hash of their first words, with ``window`` two-byte
    word hashes before them and as many after those first words."""
    head = min_words - window + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                hashes = word_hashes(text.as_buffer().to_pybytes())
                if len(hashes) < min_words:
                    continue
                starts = np.arange(len(hashes) - head + 1)
                keys = range_hashes(hashes, starts, starts + head)
                places = minimisers(hashes, keys, window)
                padded = np.concatenate([np.zeros(window, np.uint16), (hashes >> np.uint64(48)).astype(np.uint16),
                                         np.zeros(window, np.uint16)])
                slices = np.lib.stride_tricks.sliding_window_view(padded, window)
                around = np.hstack([slices[places], slices[places + window + head]])
                n = len(places)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[places].view(np.int64)), pa.array(np.full(n, doc_id)), pa.array(places),
                    pa.array(np.full(n, len(hashes))), fixed_binary(around.view(np.uint8))],
                    names=["key", "doc_id", "place", "words", "around"])
    return run


def fixed_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a byte matrix as one binary value."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def groups(values: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest ``doc_id`` among the rows with the same of the sorted ``values``, for each row."""
    starts = np.nonzero(np.concatenate([[True], values[1:] != values[:-1]]))[0]
    sizes = np.diff(np.append(starts, len(values)))
    return tuple(np.repeat(f.reduceat(doc_id, starts), sizes) for f in (np.minimum, np.maximum))


def compare_neighbours(min_words: int, window: int) -> Callable:
    """Matches of sorted suffixes with those from other documents that begin alike.

    Suffixes that begin like the first or last of a partition may go on in the
    partition before or after. For these, the hash of each ``passage`` of
    ``min_words`` words is passed on besides, once for all documents here.
    """
    side = window - 1  # words of a passage besides the first ones of the suffix
    top = np.uint64(pow(BASE, max(side - 1, 0), 2 ** 64))

    def matches(t: dict[str, np.ndarray], at_start: bool, at_end: bool) -> Iterator[pa.RecordBatch]:
        border = at_start & (t["key"] == t["key"][0]) | at_end & (t["key"] == t["key"][-1])
        low, high = groups(t["key"], t["doc_id"])
        open_rows = np.nonzero((low != high) | border)[0]
        border = border[open_rows]
        key, doc_id, place, words, around = (t[c][open_rows] for c in ("key", "doc_id", "place", "words", "around"))
        first, end, other = place.copy(), place.copy(), np.full(len(place), np.iinfo(np.int64).max)
        rolling = np.zeros(len(place), np.uint64)
        for i in reversed(range(side)):
            rolling = rolling * np.uint64(BASE) + around[:, window + i]
        for back in range(window):  # the passage begins so many words before the suffix
            if back:
                rolling = (rolling - around[:, window + side - back] * top) * np.uint64(BASE) + around[:, window - back]
            rows = np.nonzero((place >= back) & (place - back + min_words <= words))[0]
            if not len(rows):
                continue
            passage = mix(rolling[rows] + mix(key[rows].view(np.uint64) + np.uint64(back)))
            order = np.argsort(passage)
            rows, passage = rows[order], passage[order]
            low, high = groups(passage, doc_id[rows])
            is_first = doc_id[rows] == low
            found = rows[low != high]
            first[found] = place[found] - back
            end[found] = np.maximum(end[found], place[found] - back + min_words)
            other[found] = np.minimum(other[found], np.where(is_first, high, low)[low != high])
            passed = is_first & border[rows]
            if passed.any():
                at = rows[passed]
                yield batch_of(doc_id[at], place[at] - back, place[at] - back + min_words, None,
                               passage[passed].view(np.int64))
        found = end > place
        yield batch_of(doc_id[found], first[found], end[found], other[found], None)

    def batch_of(*columns: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(columns[0]), pa.int64()) if c is None else pa.array(c) for c in columns],
            names=["doc_id", "first_word", "end_word", "other_id", "passage"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        start = True
        for batch in batches:
            if not batch.num_rows:
                continue
            t = {c: batch.column(c).to_numpy() for c in ("key", "doc_id", "place", "words")}
            t["around"] = np.frombuffer(b"".join(batch.column("around").to_pylist()), np.uint16).reshape(-1, 2 * window)
            last = int(np.nonzero(t["key"] == t["key"][-1])[0][0])  # this key may go on
            if last:
                done = [*held, {c: v[:last] for c, v in t.items()}]
                yield from matches({c: np.concatenate([p[c] for p in done]) for c in t}, start, False)
                held, start = [], False
            held.append({c: v[last:] for c, v in t.items()})
        if held:
            yield from matches({c: np.concatenate([p[c] for p in held]) for c in held[0]}, start, True)
    return run


def repeated_passages(docs: DataFrame, min_words: int = 50, window: int = 24) -> DataFrame:
    """``(doc_id, first_word, end_word, other_id)``: passages of at least ``min_words``
    words that another document has too.

    ``other_id`` is another document with a part of the passage, and smaller
    than ``doc_id`` if any such document is; then the passage can go.
    Words are compared in lower case and without ASCII punctuation, and are
    counted from 0. Rows with the same id are one document. Rows without id
    or text have no passages.

    Suffixes are spread by ranges of ``(key, doc_id)``, so a passage that a
    third of all documents share is sorted by many tasks.
    """
    columns = ["key", "doc_id", "place"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = checkpointed(
        texts.dropna().mapInArrow(emit_suffixes(min_words, window), SUFFIX)
        .repartitionByRange(*columns).sortWithinPartitions(*columns)
        .mapInArrow(compare_neighbours(min_words, window), MATCH))
    # Passages whose suffixes the partitioning may have separated: a few rows per partition each.
    same = Window.partitionBy("passage")
    separated = (found.filter(F.col("passage").isNotNull())
                 .withColumn("low", F.min("doc_id").over(same)).withColumn("high", F.max("doc_id").over(same))
                 .filter(F.col("low") != F.col("high"))
                 .select("doc_id", "first_word", "end_word", F.when(F.col("doc_id") == F.col("low"), F.col("high"))
                         .otherwise(F.col("low")).alias("other_id")))
    matches = found.filter(F.col("passage").isNull()).drop("passage").unionByName(separated)
    return merge(matches).filter(F.col("end_word") - F.col("first_word") >= min_words)


def merge(spans: DataFrame) -> DataFrame:
    """Spans of a document that touch as one, with the smallest ``other_id``."""
    order = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", F.coalesce((F.col("first_word") > reached).cast("int"), F.lit(1)))
    return (begins.withColumn("passage", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(F.min("first_word").alias("first_word"),
                                              F.max("end_word").alias("end_word"), F.min("other_id").alias("other_id"))
            .drop("passage"))
