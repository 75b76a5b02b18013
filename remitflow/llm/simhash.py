"""SimHash near-duplicates through Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments of 23, 23 and 18 bits. The
binary Golay code has 4,096 codewords of 23 bits, and two segments that
differ in at most two bits always have a codeword within four bits of both.
So a segment's keys are the codewords within four bits: one or six.

Of at most four differing bits, one segment takes two or fewer while two
halves of the other segments stay free of errors (pigeonhole). A key joins
the codeword of one segment with two such halves, which is selective enough
for billions of fingerprints. All pairs that meet under a key are verified
by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.documents import keyed, same_document
from remitflow.operators.graph_algorithms import checkpointed, connected_components

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_BITS = 4
# First bit and width of the three segments, and of their halves.
SEGMENTS = [(0, 23), (23, 23), (46, 18)]
HALVES = [[(0, 12), (12, 11)], [(23, 12), (35, 11)], [(46, 9), (55, 9)]]


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text as an unsigned number; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = zip(starts[i:min(n, i + (1 << 16))], starts[i + size:], strict=False)
        hashes = np.array([digest(joined[a:b - 1], 42) for a, b in part], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(shingle_words: int) -> Column:
    """Column of 64-bit fingerprints (signed) of the whole ``text``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return simhash(F.col("text").cast("binary"))


def _remainder(vectors: np.ndarray) -> np.ndarray:
    """Remainder modulo the generator polynomial: 0 for codewords."""
    out = vectors.copy()
    for bit in range(22, 10, -1):
        out ^= np.where(out >> bit & 1, GENERATOR << (bit - 11), 0)
    return out


def error_table() -> np.ndarray:
    """For each remainder, the bit patterns of weight four or less that explain it.

    There are one or six; unused places repeat the first.
    """
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    found: dict[int, list[int]] = {}
    for r, pattern in zip(_remainder(patterns).tolist(), patterns.tolist(), strict=True):
        found.setdefault(r, []).append(pattern)
    return np.array([(found[r] + found[r][:1] * 5)[:6] for r in range(2048)])


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, positions)``: every key of every fingerprint, with its position in the input."""
    errors = error_table()
    take = lambda first, width: (fingerprints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
    keys, positions, family = [], [], 0
    for i, segment in enumerate(SEGMENTS):
        value = take(*segment)
        patterns = errors[_remainder(value)]
        codewords = (value[:, None] ^ patterns) >> 11
        new = np.ones(patterns.shape, bool)
        new[:, 1:] = patterns[:, 1:] != patterns[:, :1]
        at = np.nonzero(new)
        others = [half for j in range(3) if j != i for half in HALVES[j]]
        for first, second in combinations(others, 2):
            exact = take(*first) << 12 | take(*second)
            keys.append((family << 36 | codewords << 24 | exact[:, None])[at])
            positions.append(at[0])
            family += 1
    return np.concatenate(keys), np.concatenate(positions)


def _emit_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        for i in range(0, len(values), 2_000):
            part = values[i:i + 2_000]
            keys, positions = fuzzy_keys(part.view(np.uint64))
            yield pd.DataFrame({"key": keys, "fingerprint": part[positions]})


def spanning_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect, within each run of equal keys, all fingerprints that
    verified pairs connect.

    Compares each entry with the next, the second next and so on. Only pairs
    that are not connected yet matter, and a key is done when its entries
    are one component, so dense groups of near copies end after few steps.
    """
    root = np.arange(len(keys))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    first = np.concatenate([[0], np.nonzero(keys[1:] != keys[:-1])[0] + 1]) if len(keys) else np.array([], int)
    sizes = np.diff(np.append(first, len(keys)))
    group = np.repeat(np.arange(len(first)), sizes)
    parts = sizes.copy()  # components left in each group
    active, step = np.arange(len(keys)), 1
    while True:
        active = active[(active + step < len(keys))]
        active = active[(group[np.minimum(active + step, len(keys) - 1)] == group[active]) & (parts[group[active]] > 1)]
        if not len(active):
            return
        near = np.bitwise_count(values[active] ^ values[active + step]) <= max_bits
        for x in active[near].tolist():
            a, b = find(x), find(x + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                parts[group[x]] -= 1
                yield x, x + step
        step += 1


def _verify(max_bits: int):
    """Links of rows that arrive sorted by key; a key may go on in the next batch."""
    def links(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        found = np.array(list(spanning_links(keys, values.view(np.uint64), max_bits)), int).reshape(-1, 2)
        return pd.DataFrame({"src": values[found[:, 0]], "dst": values[found[:, 1]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy()])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield links(keys[:cut], values[:cut])
                keys, values = keys[cut:], values[cut:]
        yield links(keys, values)
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id, component)``, one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` (up to four)
    bits are linked; ``component_id`` is the smallest ``doc_id`` of all that
    links reach, ``component`` the smallest fingerprint. Texts without words
    (NULL too) have fingerprint zero and are linked like any other. NULL ids
    rank last: a component has a NULL id only if all its documents have.

    Exact copies meet in one fingerprint before any key is made, so a group
    of copies costs one comparison however large it is.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find at most {MAX_BITS} differing bits")
    marked = checkpointed(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                      fingerprint(shingle_words).alias("fingerprint")))
    classes = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = (classes.select("fingerprint").mapInPandas(_emit_keys, "key long, fingerprint long")
             .repartition("key").sortWithinPartitions("key", "fingerprint")
             .mapInPandas(_verify(max_bits), "src long, dst long"))
    linked = connected_components(links).withColumnRenamed("vertex", "fingerprint")
    grouped = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = checkpointed(grouped.select("fingerprint", "component").join(smallest, "component"))
    return marked.join(named, "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", "component")


def keep_first(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, that with the smallest ``doc_id``."""
    found = near_duplicates(docs, shingle_words, max_bits)
    first = (found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*"))
    rows = keyed(docs)
    return rows.join(first, same_document(rows, first), "left_semi").dropDuplicates(
        ["doc_id", "text_hash"]).select("row.*")
