"""Batch and streaming readers.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers select only the columns a job needs, so Parquet scans prune columns
and push filters down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.schemas import LINE_SCHEMA, MESSAGE_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a dimension extract as ``(line_id, source_file, line)``.

    ``fmt='parquet'`` reads landed extract lines; ``fmt='text'`` reads raw
    text files, numbering lines by file and position.
    """
    if fmt == "text":
        raw = spark.read.text(path).withColumn("source_file", F.input_file_name())
        return raw.select(
            F.monotonically_increasing_id().alias("line_id"), "source_file",
            F.col("value").alias("line"))
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LINE_SCHEMA.fields])


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed broker deliveries in batch, with the fixed envelope schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def broker_delivery_id(partition: str, offset: str) -> Column:
    """One number for each broker record, in order of offset, then partition.

    Offsets repeat across partitions. A topic has fewer than 65,536 partitions.
    """
    return F.shiftleft(F.col(offset).cast("long"), 16) + F.col(partition)


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        fmt: str = "parquet", options: dict[str, str] | None = None,
                        max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """Read deliveries as a stream with the fixed envelope schema.

    Without ``max_files_per_trigger``, a micro-batch of files takes at most
    ``max_bytes_per_trigger``, so a large backlog is worked off in steps.

    ``fmt='parquet'`` watches a folder of delivery files (oldest first).
    ``fmt='kafka'`` reads a Kafka topic (needs the Kafka connector on the
    classpath) and maps its columns onto the envelope: ``offset`` and
    ``partition`` as the delivery id, ``timestamp`` as the publish time,
    ``key`` as ordering key, headers ``id``, ``origin`` and ``content_type`` as attributes.
    """
    reader = spark.readStream
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        raw = reader.format("kafka").option("includeHeaders", "true").load()

        def header(name: str):
            return F.expr(f"try_cast(try_element_at(filter(headers, h -> h.key = '{name}'), 1).value AS STRING)")

        return raw.select(
            broker_delivery_id("partition", "offset").alias("delivery_id"),
            F.col("timestamp").alias("publish_time"),
            F.col("key").cast("string").alias("ordering_key"),
            F.struct(header("id").alias("id"), header("origin").alias("origin"),
                     header("content_type").alias("content_type")).alias("attributes"),
            F.col("value").alias("payload"),
        )
    reader = reader.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.format(fmt).load(stream_source_path(spark, path))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file stream source watches folders; a single file is given as a
    one-file glob (its last character as a character class)."""
    from remitflow.sinks.files import is_file
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path
