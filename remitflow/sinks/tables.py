"""Replay-safe tables and atomic replacement.

Service tables are Parquet tables partitioned by ``batch``, the micro-batch
that wrote the rows (``-1`` for the content a table starts with). Each
micro-batch overwrites only its own partition (dynamic partition
overwrite), so a replayed batch replaces its earlier attempt instead of
adding to it, and reads of "everything before batch N" prune partitions.

Batches leave many small files, so ``merge_batches`` joins the finished ones
into segments beside the table. A reader takes the segments and the batches
after them, never the merged batches, and sees a segment only once it is
complete. Segments of a keyed table are cut into buckets by the hash of the
key, so that a lookup of a few keys opens only their buckets. Nothing is
deleted: what a segment replaces stays for readers that still use it.

A versioned table keeps each full rewrite in its own folder; the newest
folder whose write has committed is the current table, so a reader sees
either the old or the new table, never a mix.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow.sinks import files

BATCH = "batch"
BASE_BATCH = -1
BEFORE_ALL = -2
# Segments lie beside the table, in a folder of its name and this ending.
MERGED = "-merged"
BUCKET = "bucket"
KEYS_PER_BUCKET = 4_000_000
# Segments up to the size of one good file are merged whatever comes after them.
SMALL_SEGMENT_BYTES = 128 << 20


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite partition ``batch=batch_id`` of the table at ``path``."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(path))


def create_if_missing(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty batch-partitioned table with ``schema`` if none exists."""
    if not files.exists(spark, path):
        # An empty partitioned write creates no partition folder; write the
        # empty base partition directly so the table always has one.
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{path}/{BATCH}={BASE_BATCH}")


def read_one_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows that one batch wrote, merged or not."""
    folder = f"{path}/{BATCH}={batch_id}"
    return spark.read.schema(schema).parquet(folder) if files.exists(spark, folder) else spark.createDataFrame([], schema)


def last_batch(spark: SparkSession, path: str) -> int:
    """The highest number of a batch that wrote rows to the table."""
    return max(_batch_ids(spark, path), default=BASE_BATCH)


class Segment(NamedTuple):
    """A folder with the rows of all batches after ``start`` up to ``end``, in ``buckets`` buckets."""

    path: str
    start: int
    end: int
    buckets: int


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.removeprefix(f"{BATCH}=")) for name in files.list_names(spark, path)
                  if name.startswith(f"{BATCH}="))


def segments(spark: SparkSession, path: str) -> list[Segment]:
    """The current segments of a table, in order of their batches.

    Where several cover the same batches, the one with most of them counts, and the newest of those.
    """
    root, found = f"{path}{MERGED}", []
    for name in files.list_names(spark, root):
        if files.exists(spark, f"{root}/{name}/_SUCCESS"):
            end, start, made, buckets, _ = name.split("_")
            found.append((int(end), -int(start), int(made), Segment(f"{root}/{name}", int(start), int(end), int(buckets))))
    current: list[Segment] = []
    for end, _, _, segment in sorted(found, key=lambda entry: entry[:3], reverse=True):
        if not current or end == current[0].start:
            current.insert(0, segment)
    return current


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _read_segment(spark: SparkSession, segment: Segment, schema: T.StructType, keys: DataFrame | None) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
    rows = spark.read.schema(full).parquet(segment.path)
    if keys is not None and segment.buckets > 1:
        # At most one number a bucket. Their values, unlike a join, let the scan skip the other folders.
        touched = keys.select(_bucket(keys.columns[0], segment.buckets).alias("b")).distinct().collect()
        rows = rows.filter(F.col(BUCKET).isin([r["b"] for r in touched]))
    return rows.select(*schema.fieldNames())


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Rows of a batch-partitioned table, optionally only of batches before ``before``.

    Returns the table's own columns (without ``batch``). With ``keys``, a
    DataFrame of one column, rows of other keys may be left out.
    """
    merged = segments(spark, path)
    after = merged[-1].end if merged else BEFORE_ALL
    later = [b for b in _batch_ids(spark, path) if b > after and (before is None or b < before)]
    parts = [_read_segment(spark, segment, schema, keys) for segment in merged]
    if later:
        parts.append(spark.read.schema(schema).parquet(*(f"{path}/{BATCH}={b}" for b in later)))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_segment(df: DataFrame, path: str, start: int, end: int, key: str | None = None) -> None:
    """Make ``df`` the content of all batches after ``start`` up to ``end``."""
    buckets = 1 if key is None else -(-df.count() // KEYS_PER_BUCKET) or 1
    name = f"{end}_{start}_{int(time.time() * 1000)}_{buckets}_{uuid.uuid4().hex[:8]}"
    if key is None or buckets == 1:
        bucketed = df.withColumn(BUCKET, F.lit(0)).hint("rebalance")
    else:
        bucketed = df.withColumn(BUCKET, _bucket(key, buckets)).hint("rebalance", BUCKET)
    bucketed.write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{path}{MERGED}/{name}")


def merge_batches(spark: SparkSession, path: str, schema: T.StructType, last: int, key: str | None = None) -> bool:
    """Merge the batches up to ``last``, which must be finished, into a segment; False if there is nothing new.

    Earlier segments are merged too while they are small or no larger than
    what comes after them. So a row is rewritten a few times only, and the
    number of segments grows with the logarithm of the table.
    """
    kept = segments(spark, path)
    after = kept[-1].end if kept else BEFORE_ALL
    new = [b for b in _batch_ids(spark, path) if after < b <= last]
    if not new:
        return False
    rows = [spark.read.schema(schema).parquet(*(f"{path}/{BATCH}={b}" for b in new))]
    size = sum(files.total_bytes(spark, f"{path}/{BATCH}={b}") for b in new)
    start = after
    while kept and files.total_bytes(spark, kept[-1].path) <= max(size, SMALL_SEGMENT_BYTES):
        segment = kept.pop()
        rows.append(_read_segment(spark, segment, schema, None))
        size, start = size + files.total_bytes(spark, segment.path), segment.start
    write_segment(reduce(DataFrame.unionByName, rows), path, start, new[-1], key)
    return True


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Completed version folders under ``root`` (those with a ``_SUCCESS`` marker)."""
    return sorted(name for name in files.list_names(spark, root)
                  if name.startswith("v-") and files.exists(spark, f"{root}/{name}/_SUCCESS"))


def has_version(spark: SparkSession, root: str) -> bool:
    """Whether a versioned table has any completed version."""
    return bool(_versions(spark, root))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """Read the current (newest completed) version of a versioned table."""
    done = _versions(spark, root)
    if not done:
        raise FileNotFoundError(f"no completed version under {root}")
    return spark.read.parquet(f"{root}/{done[-1]}")


def replace_atomically(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root``.

    Versions are folders named by creation time. A version becomes current
    when Spark's job commit writes its ``_SUCCESS`` marker, after all its
    files are in place, so readers switch from the old table to the new one
    in a single step and never see a mix. Older versions are left for
    readers still using them. Returns the version folder.
    """
    name = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame as text files, one value per line
    (the folder must not exist yet)."""
    lines.write.mode("errorifexists").text(path)
