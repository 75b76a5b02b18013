"""A training order in which the mix of sources changes over time.

Each source has a schedule: its weight at some moments of the training, from 0
to 1, and straight lines between them. The area under the schedule is the
source's share of all words. Its documents, in an arbitrary but fixed order,
answer its demand one after another: the document that begins with word x
stands where the area up to that moment has asked for x words. Sorting all
documents by these positions mixes the sources as scheduled at every moment.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.documents import keyed, same_document, stretches
from remitflow.operators.graph_algorithms import checkpointed

# Running sums are made within buckets of about this many documents, so that a
# source with most of the documents is spread over many tasks.
DOCUMENTS_PER_BUCKET = 100_000


def word_count() -> Column:
    """Words of the whole ``text``, separated by ASCII white space; 0 for NULL."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([sum(len(part.split()) for part in stretches(text or b"")) for text in texts], dtype="int64")

    return count(F.col("text").cast("binary"))


def with_areas(schedule: Column) -> Column:
    """The lines of a schedule, each with the area under the lines before it."""
    lines = F.transform(F.sequence(F.lit(2), F.size(schedule)), lambda i: F.struct(
        F.get(schedule, i - 2)["time"].alias("time"), F.get(schedule, i - 2)["weight"].alias("weight"),
        (F.get(schedule, i - 1)["time"] - F.get(schedule, i - 2)["time"]).alias("length"),
        (F.get(schedule, i - 1)["weight"] - F.get(schedule, i - 2)["weight"]).alias("rise")))
    area = lambda line: line["length"] * (line["weight"] + line["rise"] / 2)
    before = lambda i: F.aggregate(F.slice(lines, 1, i), F.lit(0.0), lambda total, line: total + area(line))
    return F.transform(lines, lambda line, i: line.withField("before", before(i)).withField("area", area(line)))


def time_of(lines: Column, area: Column) -> Column:
    """The moment up to which ``lines`` cover ``area``: the inverse of their integral."""
    line = F.element_at(F.filter(lines, lambda x: (x["before"] <= area) & (x["area"] > 0)), -1)
    rest = F.greatest(area - line["before"], F.lit(0.0))
    slope = line["rise"] / line["length"]
    root = F.sqrt(F.greatest(line["weight"] * line["weight"] + 2 * slope * rest, F.lit(0.0)))
    return line["time"] + F.when(rest > 0, F.least(2 * rest / (line["weight"] + root), line["length"])).otherwise(0.0)


def share_out(sources: DataFrame, total: float, max_repeats: int) -> DataFrame:
    """``sources (source_size, weight)`` with their ``target`` words, ``total`` in all.

    Targets are in proportion to the weights. Where one exceeds ``max_repeats``
    times the source's size, it stops there and the others share the excess by
    weight, until none exceeds its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    unit, full = 0.0, -1
    while True:
        at_limit = F.lit(unit) * F.col("weight") > limit
        sums = sources.agg(F.count_if(at_limit).alias("full"), F.sum(F.when(at_limit, limit)).alias("fixed"),
                           F.sum(F.when(~at_limit, F.col("weight"))).alias("weights")).first()
        if sums["full"] == full or not sums["weights"]:
            return sources.withColumn("target", F.when(at_limit, limit).otherwise(F.lit(unit) * F.col("weight")))
        full, unit = sums["full"], (total - (sums["fixed"] or 0.0)) / sums["weights"]


def place_documents(docs: DataFrame, schedules: DataFrame, share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """The place of every document in the training order, sorted by it.

    ``schedules (source, schedule)`` has an array of ``(time, weight)`` in
    ascending order for each source, from time 0 to 1, with weights of 0 or
    more. All targets add up to ``share`` times the words of all documents,
    unless that takes more than ``max_repeats`` copies of every document.

    One row for each document: ``doc_id``, ``text_hash``, ``source``, ``size``
    (words), ``source_size``, ``target`` (of its source), ``taken`` (its words
    in the mix, repeats counted), ``position`` (of its first copy) and
    ``copies``, an array of ``(position, words)``. A source takes exactly its
    rounded target: its last copy is cut short, and has fewer ``words`` than the
    document. Documents without words, and those that no copy is needed of, have
    an empty array and come last. NULL is a source like any other; a source
    without a schedule isn't taken.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    text_hash = F.xxhash64("text")
    sized = checkpointed(docs.select("doc_id", "source", text_hash.alias("text_hash"), key.alias("key"),
                                     word_count().alias("size"),
                                     F.xxhash64("doc_id", text_hash).alias("order")))
    n, words = sized.agg(F.count(F.lit(1)), F.sum("size")).first()
    bucket = F.pmod("order", F.lit(n // DOCUMENTS_PER_BUCKET + 1))
    sized = sized.withColumn("bucket", bucket)
    buckets = checkpointed(sized.groupBy("key", "bucket").agg(F.sum("size").alias("words")))
    planned = schedules.select(key.alias("key"), with_areas(F.col("schedule")).alias("lines"))
    weight = F.aggregate("lines", F.lit(0.0), lambda total, line: total + line["area"])
    sources = checkpointed(buckets.groupBy("key").agg(F.sum("words").alias("source_size")).join(planned, "key", "left")
                           .withColumn("weight", F.coalesce(weight, F.lit(0.0))))
    sources = share_out(sources, share * (words or 0), max_repeats)
    before = F.expr("sum(words) OVER (PARTITION BY key ORDER BY bucket) - words")
    starts = buckets.join(sources, "key").select(
        "key", "bucket", "source_size", "target", "weight", "lines", before.alias("before"))
    start = F.col("before") + F.expr(
        "sum(size) OVER (PARTITION BY key, bucket ORDER BY order, doc_id ROWS UNBOUNDED PRECEDING) - size")
    begun = sized.join(starts, ["key", "bucket"]).withColumn("start", start)

    wanted = F.round("target").cast("long")
    first_word = lambda i: F.col("source_size") * i + F.col("start")
    copies = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda i: F.struct(
        F.when(first_word(i) < wanted, time_of(F.col("lines"), first_word(i) / F.col("target") * F.col("weight")))
        .alias("position"), F.least("size", wanted - first_word(i)).alias("words")))
    placed = begun.withColumn("copies", F.filter(copies, lambda copy: copy["words"] > 0))
    return placed.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"]).alias("taken"),
        F.get("copies", F.lit(0))["position"].alias("position"), "copies",
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id", "text_hash")


def training_documents(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """The documents themselves in training order, a row for each copy.

    Adds ``position`` and ``copy_words``, the number of first words to use; it
    replaces columns of these names. Rows that agree in id and text are the same document.
    """
    rows = keyed(docs.drop("position", "copy_words")).dropDuplicates(["doc_id", "text_hash"])
    copies = placed.select("doc_id", "text_hash", F.explode("copies").alias("copy"))
    return rows.join(copies, same_document(rows, copies)).select(
        "row.*", "copy.position", F.col("copy.words").alias("copy_words")).orderBy("position")
