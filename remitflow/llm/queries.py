"""The corpus operators on the tables of a dataset folder.

Each function takes the session and a folder with ``documents``,
``benchmark``, ``labels`` and ``pages`` as Parquet, and works on whole tables
with the operators' default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.llm import (curriculum, decontamination, language_id, line_dedup, line_quality, packing, simhash,
                           suffix_dedup, token_counts, toxicity, url_filter)
from remitflow.llm.documents import tokenizer_file

LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, exact or edited."""
    return decontamination.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that several documents have."""
    return suffix_dedup.repeated_passages(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of each document and whether the quality rules keep it."""
    return line_quality.judge_quality(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 1,024 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file(TOKEN_RANKS))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    return language_id.identify(table(spark, folder, "documents"), tokenizer_file(LANGUAGE_PIECES))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of lines that occur earlier."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document before and after masking personal data and secrets."""
    ranks = tokenizer_file(TOKEN_RANKS)
    return token_counts.recount(token_counts.count_tokens(table(spark, folder, "documents"), ranks), ranks).select(
        "doc_id", "edits", "tokens_before", "tokens_after", "encoded_chars")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of each web page."""
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", F.col("url")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in a mix of one and a half times all words.

    Sources in order weigh 5, 2 and 1, again and again. Those of weight 5 are
    used most at first, those of weight 1 at the end.
    """
    docs = table(spark, folder, "documents")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3  # one row a source
    weight = F.get(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), turn)
    first = F.get(F.array(F.lit(1.5), F.lit(1.0), F.lit(0.5)), turn)
    point = lambda time, factor: F.struct(F.lit(time).alias("time"), (weight * factor).alias("weight"))
    schedules = docs.select("source").distinct().select("source", F.array(point(0.0, first), point(1.0, 2 - first)).alias("schedule"))
    return curriculum.place_documents(docs, schedules, share=1.5, max_repeats=2).drop("text_hash")
