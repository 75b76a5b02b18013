"""Packing of documents into training sequences by bin completion.

Only the lengths of the pieces matter for the packing, and there are no more
lengths than tokens in a sequence. So the search runs on the table of
lengths and counts, which stays small for any corpus: the largest open
length is completed by the undominated filling that wastes least, found by
branch and bound with the best-fit filling as the incumbent, and the same filling is used as often as the counts allow. Spark then deals the
pieces of each length to their places in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.llm.tokens import encoder
from remitflow.operators.graph_algorithms import checkpointed

END_ID = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """``(piece, start, length, crc32)`` of a document's ids (32 bits each).

    Only documents longer than ``capacity`` are cut. The first piece takes
    what is left over, so all others are full.
    """
    n = len(ids) // 4
    first = n % capacity or capacity
    starts = [0, *range(first, n, capacity)]
    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
        yield piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])


def tokenize(docs: DataFrame, ranks: str, capacity: int) -> DataFrame:
    """The pieces of all documents; each document ends with the id 2."""
    end = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks).encode
        for batch in batches:
            yield pd.DataFrame(
                [(doc_id, *piece) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                 for piece in cut((encode(text) if text else b"") + end, capacity)],
                columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, PIECES)


def best_fit(room: int, counts: np.ndarray) -> list[int]:
    """Fill ``room`` with the largest length that fits, again and again."""
    chosen: list[int] = []
    left = counts[:room + 1].copy()
    while len(fits := np.nonzero(left[:room + 1])[0]):
        chosen.append(int(fits[-1]))
        left[fits[-1]] -= 1
        room -= chosen[-1]
    return chosen


def completion(room: int, counts: np.ndarray) -> list[int]:
    """The filling of ``room`` that wastes least, in falling lengths.

    The best-fit filling is the incumbent. If it wastes anything, the sums that
    shorter pieces can reach bound the waste of every branch exactly: branches
    are tried from the most pieces of the largest length on, and only one that
    still leads to the least waste is entered. So no branch is entered in vain,
    and the work is bounded by the lengths, not by a limit on steps. The result
    leaves no room for another piece, so nothing dominates it; among fillings
    that waste as little, it has the largest pieces, since small ones are easier
    to place later.
    """
    best = best_fit(room, counts)
    waste = room - sum(best)
    if not waste:
        return best
    lengths = np.nonzero(counts[:room + 1])[0].tolist()
    sums, inside = [1], (1 << room + 1) - 1  # bit s is set if some pieces so far add up to s
    for length in lengths:
        reached = sums[-1]
        for _ in range(min(int(counts[length]), room // length)):
            reached |= reached << length & inside
        sums.append(reached)
    left = sums[-1].bit_length() - 1
    if room - left == waste:
        return best
    chosen: list[int] = []
    for length, shorter in zip(reversed(lengths), reversed(sums[:-1]), strict=True):
        most = min(int(counts[length]), left // length)
        uses = next(k for k in range(most, -1, -1) if shorter >> left - k * length & 1)
        chosen += [length] * uses
        left -= uses * length
    return chosen


def plan(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """``(times, lengths)``: fillings that use up ``counts`` pieces of each length.

    The last entry of ``counts`` is for full sequences. A filling is repeated
    until one of its lengths runs out, so the plan has at most a few fillings
    for each length.
    """
    counts, fillings = counts.copy(), []
    while counts.any():
        largest = int(np.nonzero(counts)[0][-1])
        counts[largest] -= 1
        filling = [largest, *completion(len(counts) - 1 - largest, counts)]
        counts[largest] += 1
        lengths, uses = np.unique(filling, return_counts=True)
        times = int((counts[lengths] // uses).min())
        counts[lengths] -= times * uses
        fillings.append((times, filling))
    return fillings


def places(fillings: list[tuple[int, list[int]]]) -> dict[int, tuple[list[int], list[int], list[int]]]:
    """Per length: the first rank, first sequence and offset of each slot of the plan.

    Pieces ranked from ``first rank`` on go to consecutive sequences.
    """
    slots: dict[int, tuple[list[int], list[int], list[int]]] = {}
    dealt: dict[int, int] = {}
    sequence = 0
    for times, filling in fillings:
        offset = 0
        for length in filling:
            ranks, sequences, offsets = slots.setdefault(length, ([], [], []))
            ranks.append(dealt.get(length, 0))
            sequences.append(sequence)
            offsets.append(offset)
            dealt[length] = ranks[-1] + times
            offset += length
        sequence += times
    return slots


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a ``rank`` from 0 among those of the same length.

    Ranks are counted within each stored partition and shifted by the counts
    of earlier partitions, so a very common length is not one task's work.
    """
    parts = pieces.withColumn("part", F.spark_partition_id())
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (parts.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
             .select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift")))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (parts.withColumn("place", F.row_number().over(inside) - 1).join(shift, ["length", "part"])
            .withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift"))


def pack(docs: DataFrame, ranks: str, capacity: int = 1024) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one row per piece.

    ``ranks`` is the tokenizer's rank file. NULL and empty texts are documents
    of one token. ``ids_crc32`` is taken over little-endian 32-bit ids.
    Sequences are filled without gaps from offset 0.
    """
    pieces = checkpointed(tokenize(docs, ranks, capacity))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    slots = docs.sparkSession.sparkContext.broadcast(places(plan(counts)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = []
        for length, r in zip(lengths, rank, strict=True):
            first, sequences, offsets = slots.value[length]
            i = bisect_right(first, r) - 1
            found.append((sequences[i] + r - first[i], offsets[i]))
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    return ranked(pieces).withColumn("at", place("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
