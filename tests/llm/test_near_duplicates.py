import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from remitflow.llm import simhash


def slow_fingerprint(text):
    """One shingle and one bit at a time."""
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lowered.translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, max_bits):
    """Component of each fingerprint by comparing all pairs."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_keys_meet_for_all_error_patterns():
    rng = np.random.default_rng(5)
    left = rng.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    right = left.copy()
    for i in range(len(right)):
        for bit in rng.choice(64, i % 5, replace=False):
            right[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [set() for _ in left]
    for key, i in zip(*simhash.fuzzy_keys(left), strict=True):
        keys[i].add(key)
    met = np.zeros(len(left), bool)
    for key, i in zip(*simhash.fuzzy_keys(right), strict=True):
        met[i] |= key in keys[i]
    assert met.all()


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for group in range(12):
        base = [rng.choice(words) for _ in range(150)]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 7 % 72 + 1, " ".join(copy)))
    rows += [(200, None), (201, ""), (202, "One"), (203, "one"), (202, "One"), (None, "one")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    prints = {(i, xxhash.xxh64_intdigest((t or "").encode(), 0)): slow_fingerprint(t) for i, t in rows}
    label = slow_components(set(prints.values()), 4)
    smallest = {}
    for (i, _), p in prints.items():
        if i is not None:
            smallest[label[p]] = min(i, smallest.get(label[p], i))
    expected = sorted((i or -1, f"{slow_fingerprint(t):016x}", smallest[label[slow_fingerprint(t)]]) for i, t in rows)
    assert sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in found) == expected


def test_dense_group_is_linked_by_few_edges():
    values = np.arange(256, dtype=np.uint64)  # all differ in at most 8 bits, and each has close neighbours
    links = list(simhash.spanning_links(np.zeros(256, np.int64), values, 1))
    assert len(links) == 255


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = simhash.near_duplicates(odd_docs).select("component").distinct().count()
    assert kept.count() == groups
    assert kept.filter(F.col("doc_id") == 100).count() == 0  # a copy of document 1
    assert simhash.keep_first(no_docs).count() == 0
