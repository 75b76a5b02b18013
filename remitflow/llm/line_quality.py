"""Quality rules with cross-document line frequency, in built-in functions only.

A line that many different documents of one source share is boilerplate. A
document that consists mostly of boilerplate is depleted and rejected, as are
very short and very repetitive texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.documents import same_document
from remitflow.operators.graph_algorithms import checkpointed

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(hashes: Column, window: int) -> Column:
    """Number of words in windows of ``window`` words that a text holds twice or more.

    ``hashes`` are the hashes of the words in order. Equal windows become
    neighbours by sorting ``(window hash, position)``, so long texts cost
    n log n; texts without any repeated window skip the sort.
    """
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(ordered, lambda s: F.filter(
            s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]).eqNullSafe(True)
            | (F.get(s, i + 1)["h"] == x["h"]).eqNullSafe(True)))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return bind(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window)))),
            F.lit(0), lambda a, x: a + x))

    def count(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(h) - window),
                              lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(window))))
        return F.when(F.size(h) < window, 0).otherwise(bind(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))

    return bind(hashes, count)


def text_measures(text: Column) -> dict[str, Column]:
    """Sizes of a whole text; all zero for NULL and for texts without words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(hashes, 3).cast("long"),
    }


def frequent_lines(lines: DataFrame, texts: DataFrame, max_share: float, least: int) -> DataFrame:
    """``(source, line)`` of lines that ``least`` or more different texts of a source hold, and over ``max_share`` of them."""
    n_texts = texts.distinct().groupBy("source").agg(F.count(F.lit(1)).alias("texts"))
    return (lines.select("source", "line", "text_hash").distinct()
            .groupBy("source", "line").agg(F.count(F.lit(1)).alias("documents"))
            .filter(F.col("documents") >= least).join(n_texts, "source")
            .filter(F.col("documents") > max_share * F.col("texts")).select("source", "line"))


def judge_quality(docs: DataFrame, max_share: float = 0.05, least: int = 10, min_share: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, sizes, ``base_failed``, ``kept`` and ``removed_chars``.

    ``base_failed`` rejects texts of fewer than 50 words and texts with over
    half their words in repeated three-word windows. Lines are compared in
    lower case without outer blanks. Those that over ``max_share`` of the
    different texts of a source hold, and ``least`` of them or more, are
    removed, so the rule acts alike on tables of any size. A document that
    keeps less than ``min_share`` of its characters is rejected. Exact
    copies count as one text, so copying a document does not turn its lines
    into boilerplate. A NULL source is a source of its own.
    """
    sized = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.col("text").alias("text"),
                        F.xxhash64("text").alias("text_hash"))
    normal = F.transform(F.split("text", "\n"), lambda line: F.trim(F.lower(line)))
    lines = sized.select(
        "doc_id", "source", "text_hash",
        F.explode(F.filter(F.transform(normal, lambda x, i: F.struct(
            F.xxhash64(x).alias("line"), F.length(x).alias("chars"), i.alias("place"))),
            lambda x: x["chars"] > 0)).alias("x")
    ).select("doc_id", "source", "text_hash", "x.line", "x.chars", "x.place")
    # Written out, so that Spark can split the join where one line is very common.
    common = checkpointed(frequent_lines(lines, sized.select("source", "text_hash"), max_share, least))
    removed = (lines.join(common, ["source", "line"]).distinct()  # repeated rows count once
               .groupBy("doc_id", "source", "text_hash")
               .agg(F.sum("chars").alias("removed")).withColumnRenamed("source", "removed_source"))
    measured = sized.select("doc_id", "source", "text_hash", F.length("text").alias("chars"),
                            *(c.alias(name) for name, c in text_measures(F.col("text")).items()))
    joined = measured.join(
        removed, same_document(measured, removed) & (measured["source"] == removed["removed_source"]), "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("chars") - F.coalesce("removed", F.lit(0))
    return joined.select(
        measured["doc_id"], "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= min_share * F.col("chars"))).alias("kept"),
        (F.col("chars") - left).cast("long").alias("removed_chars"))
