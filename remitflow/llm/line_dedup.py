"""Removal of repeated runs of lines, in built-in functions only.

Runs are compared by the hashes of all windows of consecutive lines. A window
has a fixed number of lines, or fewer where those hold enough words, so a
repeated paragraph counts even if it is a single line. Windows that overlap or
touch merge into one run. Each place is compared with the first place of the
same window only, so a run that a million documents share costs a million
comparisons, not a million squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.documents import keyed, same_document
from remitflow.llm.line_quality import bind
from remitflow.operators.graph_algorithms import checkpointed


def text_lines(text: Column) -> Column:
    """Lines that hold more than blanks."""
    return F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\r", "  ")) != "")


def windows_of(lines: Column, window: int, min_words: int) -> Column:
    """``array<struct<place, size, run>>``: the windows by which repeated runs are found.

    They are those of ``window`` lines and shorter ones of ``min_words`` or
    more words, without those that two shorter ones cover. ``place`` is the
    first line, ``size`` the number of lines and ``run`` the hash of them all.
    """
    measured = F.transform(lines, lambda line: F.struct(
        F.xxhash64(F.lower(F.trim(line))).alias("hash"), F.size(F.split(F.trim(line), "[ \t\r]+")).alias("words")))

    def of(x: Column) -> Column:
        def long_enough(i: Column, size: int) -> Column:
            words = sum((F.get(x, i + k)["words"] for k in range(1, size)), F.get(x, i)["words"])
            return (words >= min_words).eqNullSafe(True)  # NULL beyond the last line

        def sized(size: int) -> Column:
            def chosen(i: Column) -> Column:
                enough = i + window <= F.size(x) if size == window else long_enough(i, size)
                return enough if size == 1 else enough & ~(long_enough(i, size - 1) & long_enough(i + 1, size - 1))

            return F.transform(F.filter(F.transform(x, lambda _, i: i), chosen), lambda i: F.struct(
                i.alias("place"), F.lit(size).alias("size"),
                F.xxhash64(*(F.get(x, i + k)["hash"] for k in range(size))).alias("run")))

        return F.concat(*(sized(size) for size in range(1, window + 1)))

    return bind(measured, of)


def merged_runs(lines: Column) -> Column:
    """``array<struct<first, last>>``: the places of lines as runs of consecutive ones."""
    def of(p: Column) -> Column:
        starts = F.filter(p, lambda x, i: ~(x - F.get(p, i - 1) <= 1).eqNullSafe(True))
        ends = F.filter(p, lambda x, i: ~(F.get(p, i + 1) - x <= 1).eqNullSafe(True))
        return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last")))
    return bind(F.array_sort(F.array_distinct(lines)), of)


def without_runs(lines: Column, runs: Column) -> Column:
    """``lines`` joined to a text, without those inside ``runs``."""
    def gaps(r: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(r, lambda x: x["last"] + 1))
        return F.transform(starts, lambda a, i: F.struct(
            a.alias("start"), (F.coalesce(F.get(r, i)["first"], F.lit(2 ** 31 - 1)) - a).alias("size")))

    return bind(lines, lambda x: F.array_join(F.flatten(F.transform(
        bind(runs, gaps), lambda gap: F.slice(x, gap["start"] + 1, gap["size"]))), "\n"))


def repeated_lines(docs: DataFrame, window: int, min_words: int) -> DataFrame:
    """``(doc_id, text_hash, runs)``: runs of lines that occur earlier, per document with any.

    Earlier means in a document with a smaller ``doc_id`` (NULL first), or
    further up in the same text.
    """
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.explode(windows_of(text_lines(F.col("text")), window, min_words)).alias("x")
                        ).select("doc_id", "text_hash", "x.*")
    place = F.struct("doc_id", "text_hash", "place")
    # Written out, so that Spark can split the join where one run is very common.
    first = checkpointed(found.groupBy("run")
                         .agg(F.min(place).alias("first"), F.max(place).alias("last"))
                         .filter(F.col("first") != F.col("last")).drop("last"))
    lines = F.flatten(F.transform("windows", lambda x: F.sequence(x["place"], x["place"] + x["size"] - 1)))
    return (found.join(first, "run").filter(place != F.col("first"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("place", "size")).alias("windows"))
            .select("doc_id", "text_hash", merged_runs(lines).alias("runs")))


def remove_repeated_lines(docs: DataFrame, window: int = 3, min_words: int = 10) -> DataFrame:
    """``docs`` with a column ``text`` that lacks later copies of runs of lines.

    A run counts from ``window`` lines or ``min_words`` words on, whichever it
    reaches first. Lines are compared in lower case without outer blanks; blank
    lines don't count. Texts without a repeated run stay as they are (NULL
    too); in others blank lines go as well, and a text may end up empty. Rows
    that agree in ``doc_id`` and ``text`` are one document. All other columns
    are kept as they are.
    """
    rows = keyed(docs)
    runs = repeated_lines(docs, window, min_words)
    joined = rows.join(runs, same_document(rows, runs), "left").select("row", "runs")
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(
        without_runs(text_lines(F.col("row.text")), F.col("runs")))
    return joined.select(*(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
