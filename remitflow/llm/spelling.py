"""Groups of words that differ by one letter, found through pivotal grams.

One edit changes at most one of two bigrams that don't overlap. So each word
takes two such bigrams, its pivots, out of its rarest ones, its prefix. Of two
words one edit apart, the one whose prefix ends with the rarer bigram has a
pivot in the other's prefix, moved by at most one place. Joining pivots with
prefixes on bigram, place and length finds all such pairs, and the true
distance is then checked. Most pairs fail sooner, as their words have too many
different letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.operators.graph_algorithms import checkpointed

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bigrams are numbered by a hash below this, so that their counts stay small for any script.
GRAMS = 1 << 16
GRAM_LETTERS = 2
PIVOTS = 2  # one more than the edits
PREFIX = GRAM_LETTERS + 1  # one edit changes at most GRAM_LETTERS bigrams
# How far a bigram moves and how much the length changes with one edit elsewhere in the word.
SHIFTS = [(0, -1), (0, 0), (0, 1), (1, 1), (-1, -1)]

GRAM_SCHEMA = "word string, n long, marks long, letters int, last long, gram int, place int, pivot boolean"


def words_of_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of Latin letters of every text, A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def choose_pivots(places: list[int], costs: list[int]) -> list[int]:
    """The ``PIVOTS`` of the ascending ``places`` that don't overlap and have the least total cost.

    ``best[k]`` is the cheapest choice of k places among those seen so far.
    """
    seen: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * PIVOTS]
    for i, (place, cost) in enumerate(zip(places, costs, strict=True)):
        free = next(j for j in range(i, -1, -1) if j == 0 or places[j - 1] + GRAM_LETTERS <= place)
        best = list(seen[-1])
        for k in range(1, PIVOTS + 1):
            before = seen[free][k - 1]
            if before is not None and (best[k] is None or before[0] + cost < best[k][0]):
                best[k] = (before[0] + cost, [*before[1], place])
        seen.append(best)
    return seen[-1][PIVOTS][1]


def _signatures(counts: np.ndarray):
    """Prefix bigrams of each word, with a mark on the pivots."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n, marks, grams in zip(batch["word"], batch["n"], batch["marks"], batch["grams"], strict=True):
                ranks = counts[grams] * GRAMS + grams  # rare ones first
                last = np.partition(ranks, PREFIX - 1)[PREFIX - 1]
                places = np.nonzero(ranks <= last)[0]  # with all repeats of the last one
                pivots = set(choose_pivots(places.tolist(), counts[grams[places]].tolist()))
                rows += [(word, n, marks, len(grams) + 1, last, grams[p], p, p in pivots) for p in places.tolist()]
            yield pd.DataFrame(rows, columns=["word", "n", "marks", "letters", "last", "gram", "place", "pivot"])
    return run


def letter_marks(word: str) -> Column:
    """A bit for each letter that the word has, by its code point modulo 64.

    One edit takes away at most one letter and adds at most one, so it changes two bits at most.
    """
    return F.aggregate(F.split(word, ""), F.lit(0).cast("long"), lambda marks, letter: marks.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: all ordered pairs of words one edit apart.

    ``vocabulary (word, n)`` has distinct words of four or more letters.
    """
    gram = (F.crc32(F.substring("word", F.col("place"), F.lit(GRAM_LETTERS))) % GRAMS).cast("int")
    places = F.sequence(F.lit(1), F.length("word") - 1)
    counts = np.zeros(GRAMS, np.int64)
    for row in (vocabulary.select("word", F.explode(places).alias("place")).groupBy(gram.alias("gram"))
                .count().collect()):  # at most GRAMS rows
        counts[row["gram"]] = row["count"]
    grams = F.transform(places, lambda p: (F.crc32(F.substring(F.col("word"), p, F.lit(GRAM_LETTERS))) % GRAMS).cast("int"))
    marked = checkpointed(vocabulary.select("word", "n", letter_marks("word").alias("marks"), grams.alias("grams"))
                          .mapInPandas(_signatures(counts), GRAM_SCHEMA))
    shift = F.explode(F.array(*(F.struct(F.lit(p).alias("place"), F.lit(c).alias("letters")) for p, c in SHIFTS)))
    pivots = marked.filter("pivot").withColumn("shift", shift).select(
        "word", "n", "marks", "last", "gram", (F.col("place") + F.col("shift.place")).alias("place"),
        (F.col("letters") + F.col("shift.letters")).alias("letters"))
    others = marked.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"),
                           F.col("marks").alias("near_marks"), "gram", "place", "letters")
    earlier = F.struct("last", "word") < F.struct(F.col("near_last").alias("last"), F.col("near").alias("word"))
    alike = F.bit_count(F.col("marks").bitwiseXOR(F.col("near_marks"))) <= 2
    found = pivots.join(others, ["gram", "place", "letters"]).filter(
        alike & earlier & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n").distinct()
    both = F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                 F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return found.select(both.alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``form`` from ``word`` ends, in steps that double each round."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = checkpointed(roots.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        roots = step.select("word", "root")
        if step.filter("_moved").isEmpty():
            return roots


def spelling_forms(words: DataFrame, min_letters: int = 5, min_count: int = 3, min_ratio: int = 2) -> DataFrame:
    """Each word with the more usual word that it probably misspells.

    ``words`` has one row for each occurrence of a ``word``; NULLs and other
    columns are ignored. Words with fewer than ``min_letters`` letters or
    ``min_count`` occurrences are left out.

    ``form`` is the word one edit away with most occurrences (first in
    code-point order among equals), if it has at least ``min_ratio`` times as
    many as the word; otherwise NULL. ``root`` is where following the forms
    ends. ``n``, ``form_n`` are occurrences, ``n_near`` the words one edit away.
    """
    if min_letters < 4 or min_ratio < 2:
        raise ValueError("words need four letters for two pivots, and forms at least twice the occurrences")
    vocabulary = checkpointed(words.filter(F.length("word") >= min_letters).groupBy("word")
                              .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count))
    usual = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), usual.alias("usual"))
    clear = -F.col("usual.n") >= min_ratio * F.col("n")
    near = checkpointed(near.select("word", "n_near", F.when(clear, F.col("usual.word")).alias("form"),
                                    F.when(clear, -F.col("usual.n")).alias("form_n")))
    roots = last_forms(near.filter(F.col("form").isNotNull()))
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
