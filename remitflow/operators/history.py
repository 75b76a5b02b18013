"""What accounts did before and after a transfer: balances by day, history
profiles and the trail of labelled fraud.

Accounts can be hot, so no step sorts all rows of one account together.
Rows are grouped by account and time bucket; a bucket is as long as the time
span that a job looks back, so that span always lies in two buckets.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.time import utc_date
from remitflow.operators.graph_algorithms import checkpointed
from remitflow.session import scratch_dir

DAY_SECONDS = 86_400


def _bucket(micros: Column, span: int) -> Column:
    """Start of the bucket of ``span`` microseconds that holds ``micros``."""
    return micros - F.pmod(micros, F.lit(span))


def daily_balances(transactions: DataFrame) -> DataFrame:
    """``(account, day, balance, transfers)`` for every account and UTC day.

    The balance is that of the account's latest transfer up to the end of the
    day, by publish time and then delivery. Days run without gaps from the
    account's first transfer to the last day of the whole input.
    """
    def entry(end: str) -> Column:
        return F.struct(F.col(f"name{end}").alias("account"), F.col(f"newbalance{end}").alias("balance"))

    entries = transactions.select("delivery_id", "publish_time", F.inline(
        F.when(F.col("nameOrig").eqNullSafe(F.col("nameDest")), F.array(entry("Orig")))
        .otherwise(F.array(entry("Orig"), entry("Dest")))))
    active = checkpointed(entries.groupBy("account", utc_date(F.col("publish_time")).alias("active_day")).agg(
        F.max_by("balance", F.struct("publish_time", "delivery_id")).alias("balance"),
        F.count(F.lit(1)).alias("transfers")))
    last_day = F.lit(active.agg(F.max("active_day")).first()[0]).cast("date")
    next_day = F.lead("active_day").over(Window.partitionBy("account").orderBy("active_day"))
    return (active.filter(F.col("account").isNotNull())
            .withColumn("until", F.coalesce(F.date_sub(next_day, 1), last_day))
            .withColumn("day", F.explode(F.sequence("active_day", "until")))
            .select("account", "day", "balance",
                    F.when(F.col("day") == F.col("active_day"), F.col("transfers")).otherwise(0).alias("transfers")))


def history_profile(transactions: DataFrame, recent_seconds: int = DAY_SECONDS) -> DataFrame:
    """What the origin account of each transfer had done strictly before it.

    ``sent_count``, ``sent_amount`` and ``received_amount`` cover the last
    ``recent_seconds``; ``seconds_since_previous`` and ``new_destination`` the
    whole past. Transfers without an origin account are left out.

    The recent past is the part of the transfer's own bucket before it, and
    the part of the bucket before from ``recent_seconds`` ago on. Both are
    running sums from one end of a bucket, so the work is linear however
    busy an account is, and nothing is subtracted from rounded sums.
    """
    span = recent_seconds * 1_000_000
    rows = checkpointed(transactions.select(
        "delivery_id", "nameOrig", "nameDest", "amount", F.unix_micros("publish_time").alias("t"))
        .withColumn("bucket", _bucket(F.col("t"), span)))
    origins = rows.filter(F.col("nameOrig").isNotNull())
    # Both are written out, so that Spark can split the joins at hot accounts.
    earlier = checkpointed(origins.groupBy("nameOrig", "bucket").agg(F.max("t").alias("last")).select(
        "nameOrig", "bucket", F.lag("last").over(Window.partitionBy("nameOrig").orderBy("bucket")).alias("earlier")))
    first = checkpointed(origins.groupBy("nameOrig", "nameDest").agg(F.min("t").alias("first_paid")))
    sent = origins.join(earlier, ["nameOrig", "bucket"]).join(first, ["nameOrig", "nameDest"], "left").select(
        F.col("nameOrig").alias("account"), "t", "delivery_id", "earlier",
        F.when(F.col("nameDest").isNotNull(), F.col("t") == F.col("first_paid")).alias("new_destination"),
        F.lit(1).alias("sent_count"), F.col("amount").alias("sent_amount"), F.lit(False).alias("looks_back"))
    received = rows.filter(F.col("nameDest").isNotNull()).select(
        F.col("nameDest").alias("account"), "t", F.col("amount").alias("received_amount"), F.lit(False).alias("looks_back"))
    span_starts = origins.select(
        F.col("nameOrig").alias("account"), (F.col("t") - span).alias("t"), "delivery_id", F.lit(True).alias("looks_back"))
    events = (sent.unionByName(received, allowMissingColumns=True).unionByName(span_starts, allowMissingColumns=True)
              .withColumn("bucket", _bucket(F.col("t"), span)))

    in_bucket = Window.partitionBy("account", "bucket")
    before = in_bucket.orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    since = in_bucket.orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ("sent_count", "sent_amount", "received_amount")
    previous = F.coalesce(F.max(F.when(F.col("sent_count") == 1, F.col("t"))).over(before), F.col("earlier"))
    parts = events.select(
        "delivery_id", "new_destination",
        F.when(~F.col("looks_back"), (F.col("t") - previous) / F.lit(1_000_000.0)).alias("seconds"),
        *(F.when(F.col("looks_back"), F.sum(c).over(since)).otherwise(F.sum(c).over(before)).alias(c) for c in totals))
    return parts.filter(F.col("delivery_id").isNotNull()).groupBy("delivery_id").agg(
        F.coalesce(F.sum("sent_count"), F.lit(0)).alias("sent_count"),
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in totals[1:]),
        F.max("seconds").alias("seconds_since_previous"), F.max("new_destination").alias("new_destination"))


def fraud_trail(transactions: DataFrame, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """Labelled fraud and every transfer that passes its money on.

    A transfer is on the trail if its origin account received one that is on
    it at most ``max_seconds`` before. ``hops`` is the least number of steps
    from labelled fraud. Each round reads only transfers of the accounts that
    the round before reached and appends what it found; the search ends when
    a round finds nothing. No pairs are formed: a transfer needs only the
    latest arrival before it.
    """
    spark, span = transactions.sparkSession, max_seconds * 1_000_000
    root = scratch_dir(spark, "fraud-trail")
    transactions.select("delivery_id", "nameOrig", "nameDest", "amount", "isFraud",
                        F.unix_micros("publish_time").alias("t")).write.parquet(f"{root}/transfers")
    rows = spark.read.parquet(f"{root}/transfers").withColumn("bucket", _bucket(F.col("t"), span))
    columns = ["delivery_id", "nameOrig", "nameDest", "amount", "t"]
    found = rows.filter(F.col("isFraud") == 1)
    for hops in count():
        found.select(*columns).write.parquet(f"{root}/trail/hops={hops}")
        latest = spark.read.parquet(f"{root}/trail/hops={hops}")
        trail = spark.read.parquet(f"{root}/trail")
        if latest.isEmpty():
            return trail.select("delivery_id", "nameOrig", "nameDest", "amount", "hops")
        bucket = _bucket(F.col("t"), span)
        arrivals = latest.filter(F.col("nameDest").isNotNull()).select(
            F.col("nameDest").alias("nameOrig"), "t", F.col("t").alias("arrival"),
            F.explode(F.array(bucket, bucket + span)).alias("bucket")).distinct()
        candidates = (rows.join(arrivals.select("nameOrig", "bucket").distinct(), ["nameOrig", "bucket"], "left_semi")
                      .join(trail.select("delivery_id"), "delivery_id", "left_anti"))
        before = Window.partitionBy("nameOrig", "bucket").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
        found = (candidates.unionByName(arrivals, allowMissingColumns=True)
                 .withColumn("latest", F.max("arrival").over(before))
                 .filter(F.col("delivery_id").isNotNull() & (F.col("t") - F.col("latest") <= span)))
