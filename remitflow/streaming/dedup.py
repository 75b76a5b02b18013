"""Deduplication of the message stream that searches a few hours of seen ids.

Seen ids are stored by publish time, in buckets as long as the horizon. Two
deliveries within the horizon lie in the same bucket or in neighbouring ones,
so a micro-batch reads only the buckets around its own deliveries, however
long the history is. The ids are a table and Spark's offset log names the
next files, so a restart forgets nothing and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow.operators.messages import message_id
from remitflow.sinks import tables
from remitflow.sources.tables import read_message_stream
from remitflow.streaming.service import SEEN_SCHEMA

MAX_NAMED_BUCKETS = 10_000


def first_within_horizon(deliveries: DataFrame, horizon_seconds: int) -> DataFrame:
    """Rows of ``deliveries`` without an earlier delivery of their id within the horizon.

    ``deliveries`` has the columns of the seen ids and ``bucket``. All rows of
    one id and bucket are within the horizon of each other, so only the first
    of them can stay. It is then compared with the neighbouring buckets, which
    keeps the work linear even for an id that is sent over and over.
    """
    micros = F.unix_micros("publish_time")
    first = deliveries.groupBy("message_id", "bucket").agg(
        F.min(F.struct("delivery_id", "publish_time")).alias("first")).select("message_id", "bucket", "first.*")
    near = deliveries.select(
        "message_id", F.explode(F.array(F.col("bucket") - 1, F.col("bucket") + 1)).alias("bucket"),
        F.col("delivery_id").alias("near_id"), micros.alias("near_time"))
    repeats = ((first["message_id"] == near["message_id"]) & (first["bucket"] == near["bucket"])
               & (near["near_id"] < first["delivery_id"])
               & (F.abs(near["near_time"] - F.unix_micros(first["publish_time"])) <= horizon_seconds * 1_000_000))
    return first.join(near, repeats, "left_anti")


def buckets_near(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of ``stored`` in the buckets of ``deliveries`` and their neighbours.

    A micro-batch spans few buckets. They are named by value, so that the scan
    opens no others; a join would read the whole history.
    """
    near = deliveries.select(F.explode(F.array(*(F.col("bucket") + i for i in (-1, 0, 1)))).alias("bucket")).distinct()
    named = [r["bucket"] for r in near.limit(MAX_NAMED_BUCKETS + 1).collect()]
    if len(named) > MAX_NAMED_BUCKETS:
        return stored.join(near, "bucket", "left_semi")
    return stored.filter(F.col("bucket").isin(named))


def deduplicate_stream(spark: SparkSession, source_path: str, root: str, horizon_hours: float = 2,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all messages available at ``source_path``; return every kept delivery so far.

    A delivery is dropped if an earlier one has the same id and was published
    at most ``horizon_hours`` before or after it. Deliveries without an id are
    kept. The tables under ``root`` belong to one horizon; call again with the
    same ``root`` to go on where the last call stopped.
    """
    seconds = round(horizon_hours * 3600)
    seen, kept = f"{root}/seen", f"{root}/kept"
    stored_schema = T.StructType([*SEEN_SCHEMA.fields, T.StructField("bucket", T.LongType()),
                                  T.StructField(tables.BATCH, T.LongType())])
    tables.create_if_missing(spark, f"{seen}/bucket=0", SEEN_SCHEMA)
    tables.create_if_missing(spark, kept, SEEN_SCHEMA)

    def bucket_of(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / F.lit(seconds))

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(message_id().alias("message_id"), "delivery_id", "publish_time",
                           bucket_of("publish_time").alias("bucket")).persist()
        with_id = new.filter(F.col("message_id").isNotNull())
        stored = spark.read.schema(stored_schema).parquet(seen)
        history = buckets_near(stored.filter(F.col(tables.BATCH) < batch_id), with_id).select(*new.columns)
        first = first_within_horizon(history.unionByName(with_id), seconds)
        fresh = first.join(with_id.select("delivery_id"), "delivery_id", "left_semi")
        names = SEEN_SCHEMA.fieldNames()
        tables.write_batch(fresh.select(*names).unionByName(
            new.filter(F.col("message_id").isNull()).select(*names)), kept, batch_id)
        # A replay overwrites these partitions and reads only those of earlier batches.
        (with_id.withColumn(tables.BATCH, F.lit(batch_id).cast("long")).hint("rebalance", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", tables.BATCH).parquet(seen))
        new.unpersist()

    (read_message_stream(spark, source_path, max_files_per_trigger).writeStream.foreachBatch(process)
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return tables.read_batches(spark, kept, SEEN_SCHEMA).select("delivery_id", "publish_time", "message_id")
