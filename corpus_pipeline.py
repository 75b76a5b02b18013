"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before left, and the dataset folder; all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm import decontamination, language_id, line_dedup, packing, simhash
from remitflow.llm.documents import tokenizer_file
from remitflow.llm.queries import LANGUAGE_PIECES, TOKEN_RANKS, table
from remitflow.session import scratch_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that no learned language explains better than the others."""
    model = language_id.fit(docs, tokenizer_file(LANGUAGE_PIECES))
    return docs.filter(language_id.predict(docs, model)["score"] >= 0.5)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occur earlier, and documents of which nothing is left."""
    shorter = line_dedup.remove_repeated_lines(docs).filter(F.col("text") != "")
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.keep_first(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return docs.filter(F.size(decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark"))) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens to sequences of 1,024."""
    return packing.pack(docs, tokenizer_file(TOKEN_RANKS))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder.

    Each result is written to the shared working folder and read again, so a
    lost executor never costs more than one stage.
    """
    folder = scratch_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
