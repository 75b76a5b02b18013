"""Aggregations over transfers: volumes, totals, rankings, fraud labels and audits.

Every aggregation is a hash aggregate with map-side partial aggregation, so
hot accounts (a payroll account sends a tenth of all transfers) collapse
before the shuffle. Top-k reports sort only the k best rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.operators.graph_algorithms import checkpointed
from remitflow.functions.time import epoch_bucket_start, utc_date
from remitflow.schemas import TRANSACTION_FIELDS


def _count() -> Column:
    return F.count(F.lit(1))


def transfer_volume_by_type(rows: DataFrame) -> DataFrame:
    """Count and amount statistics per transfer type (NULL type is a group)."""
    return rows.groupBy("type").agg(
        _count().alias("transfers"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))


def daily_volume_rollup(transactions: DataFrame) -> DataFrame:
    """Per (UTC day, type), per day and overall: transfers and total amount."""
    grouped = (transactions.withColumn("day", utc_date(F.col("publish_time")))
               .rollup("day", "type")
               .agg(_count().alias("transfers"), F.sum("amount").alias("total_amount"),
                    F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("day_type"))
             .when(F.col("_g") == 1, F.lit("day")).otherwise(F.lit("all")))
    return grouped.select(level.alias("level"), "day", "type", "transfers", "total_amount")


def account_outflow_totals(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("nameOrig").isNotNull()).groupBy("nameOrig")
            .agg(_count().alias("transfers"), F.sum("amount").alias("total_amount"),
                 F.count_distinct("nameDest").alias("distinct_dests")))


def account_inflow_totals(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("nameDest").isNotNull()).groupBy("nameDest")
            .agg(_count().alias("transfers"), F.sum("amount").alias("total_amount"),
                 F.count_distinct("nameOrig").alias("distinct_origins")))


def _top(df: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The k first rows by ``order`` with their 1-based rank (a top-k sort)."""
    best = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), *columns)


def top_senders(rows: DataFrame, k: int = 100) -> DataFrame:
    """The k origin accounts with the largest total amount sent."""
    totals = (rows.filter(F.col("nameOrig").isNotNull()).groupBy("nameOrig")
              .agg(F.sum("amount").alias("total_amount"), _count().alias("transfers")))
    return _top(totals, k, [F.col("total_amount").desc(), F.col("nameOrig").asc()],
                ["nameOrig", "total_amount", "transfers"])


def top_customers_by_sent(enriched: DataFrame, k: int = 50) -> DataFrame:
    """The k customers with the largest total amount sent through matched transfers."""
    totals = (enriched.groupBy(F.col("orig_customer_id").alias("customer_id"))
              .agg(F.first("orig_name").alias("customer_name"),
                   F.sum("amount").alias("total_amount"), _count().alias("transfers")))
    return _top(totals, k, [F.col("total_amount").desc(), F.col("customer_id").asc()],
                ["customer_id", "customer_name", "total_amount", "transfers"])


def customer_transfer_matrix(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("orig_customer_id", "dest_customer_id")
            .agg(_count().alias("transfers"), F.sum("amount").alias("total_amount")))


def account_pair_totals(transactions: DataFrame) -> DataFrame:
    return (transactions.filter(F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull())
            .groupBy("nameOrig", "nameDest")
            .agg(_count().alias("transfers"), F.sum("amount").alias("total_amount"),
                 F.min("publish_time").alias("first_seen"), F.max("publish_time").alias("last_seen")))


def mutual_transfer_pairs(rows: DataFrame) -> DataFrame:
    """Unordered account pairs with transfers in both directions.

    One aggregation keyed by the ordered pair (least, greatest); no self-join.
    """
    o, d = F.col("nameOrig"), F.col("nameDest")
    a, b = F.least(o, d), F.greatest(o, d)
    forward = o == a
    return (rows.filter(o.isNotNull() & d.isNotNull() & (o != d))
            .groupBy(a.alias("account_a"), b.alias("account_b"))
            .agg(F.sum(F.when(forward, F.col("amount"))).alias("a_to_b"),
                 F.sum(F.when(~forward, F.col("amount"))).alias("b_to_a"),
                 F.count_if(forward).alias("_ab"), F.count_if(~forward).alias("_ba"))
            .filter((F.col("_ab") > 0) & (F.col("_ba") > 0))
            .drop("_ab", "_ba"))


def self_transfers(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("nameOrig") == F.col("nameDest"))
            .groupBy(F.col("nameOrig").alias("account"))
            .agg(_count().alias("transfers"), F.sum("amount").alias("total_amount")))


def latest_account_balance(rows: DataFrame) -> DataFrame:
    """Balance of each account after its latest stored transfer (greatest step, id)."""
    whole = rows.filter(F.col("step").rlike(r"^[+-]?[0-9]+$")).withColumn(
        "_step", F.col("step").try_cast("bigint")).filter(F.col("_step").isNotNull())
    sides = F.array(
        F.struct(F.col("nameOrig").alias("account"), F.col("newbalanceOrig").alias("balance")),
        F.when(F.col("nameOrig").isNull() | (F.col("nameDest") != F.col("nameOrig")),
               F.struct(F.col("nameDest").alias("account"), F.col("newbalanceDest").alias("balance"))),
    )
    entries = (whole.select("_step", "id", F.inline(sides))
               .filter(F.col("account").isNotNull()))
    latest = entries.groupBy("account").agg(
        F.max(F.struct(F.col("_step").alias("step"), "id", "balance")).alias("_l"))
    return latest.select("account", "_l.step", "_l.id", "_l.balance")


def balance_mismatches(rows: DataFrame, tolerance: float = 0.01) -> DataFrame:
    expected = F.when(F.upper("type") == "CASH_IN", F.col("oldbalanceOrg") + F.col("amount")) \
        .otherwise(F.col("oldbalanceOrg") - F.col("amount"))
    return (rows.filter(F.col("type").isNotNull())
            .withColumn("expected", expected)
            .withColumn("difference", F.col("newbalanceOrig") - F.col("expected"))
            .filter(F.abs("difference") > tolerance)
            .select("id", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "expected", "difference"))


def fraud_rate_by_type(rows: DataFrame) -> DataFrame:
    fraud = F.col("isFraud") == 1
    return (rows.groupBy("type")
            .agg(_count().alias("transfers"), F.count_if(fraud).alias("frauds"),
                 F.count_if(F.col("isFlaggedFraud") == 1).alias("flagged"),
                 F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"))
            .select("type", "transfers", "frauds", "flagged",
                    (F.col("frauds") / F.col("transfers")).alias("fraud_rate"), "fraud_amount"))


def flag_confusion_matrix(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("isFraud", "isFlaggedFraud")
            .agg(_count().alias("rows"), F.sum("amount").alias("total_amount")))


def repeated_transaction_ids(rows: DataFrame) -> DataFrame:
    """Ids stored more than once, with how many distinct rows they carry.

    Whole-row duplicates collapse in a first aggregation, so replays of a hot
    id never meet in one task unaggregated.
    """
    per_row = rows.groupBy(*TRANSACTION_FIELDS).agg(_count().alias("_n"))
    return (per_row.groupBy("id")
            .agg(F.sum("_n").cast("bigint").alias("rows"), _count().alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def compact_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct row of the transaction table, schema unchanged."""
    return rows.distinct()


def amount_outliers_per_account(transactions: DataFrame, min_rows: int = 5,
                                sigmas: float = 3.0) -> DataFrame:
    """Transfers above their origin account's mean + ``sigmas`` population stddev.

    Per-account statistics come from one partial aggregation. They are
    written out before they are joined back: AQE splits the partitions of a
    hot account only where both join sides come straight from a shuffle.
    """
    tx = transactions.filter(F.col("nameOrig").isNotNull())
    stats = checkpointed(
        tx.groupBy("nameOrig").agg(_count().alias("_n"), F.avg("amount").alias("mean"), F.stddev_pop("amount").alias("stddev"))
        .filter(F.col("_n") >= min_rows).drop("_n"))
    return (tx.select("delivery_id", "nameOrig", "amount").join(stats, "nameOrig")
            .filter(F.col("amount") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
            .select("delivery_id", "nameOrig", "amount", "mean", "stddev"))


def redelivery_stats(messages: DataFrame, kept: DataFrame) -> DataFrame:
    """Per producer origin: deliveries, distinct ids, dropped redeliveries, rows without id."""
    origin = F.col("attributes.origin")
    mid = F.col("attributes.id")
    all_rows = messages.groupBy(origin.alias("origin")).agg(
        _count().alias("deliveries"), F.count_distinct(mid).alias("distinct_ids"),
        F.count_if(mid.isNull()).alias("without_id"))
    kept_rows = kept.groupBy(origin.alias("_origin")).agg(_count().alias("_kept"))
    joined = all_rows.join(kept_rows, all_rows["origin"].eqNullSafe(kept_rows["_origin"]), "left")
    return joined.select(
        "origin", "deliveries", "distinct_ids",
        (F.col("deliveries") - F.coalesce(F.col("_kept"), F.lit(0))).alias("dropped"), "without_id")


def late_deliveries(messages: DataFrame, threshold_seconds: float = 60.0,
                    rows_per_range: int = 4_000_000) -> DataFrame:
    """Deliveries published more than ``threshold_seconds`` before the latest
    publish time among all earlier deliveries.

    A distributed prefix maximum: the deliveries are cut into ranges of ids
    with about ``rows_per_range`` rows each, however sparse the ids are. Each
    range computes its own running maximum in one sorted task; the maximum of
    all earlier ranges comes from a summary of one row per range, which is
    small enough to broadcast.
    """
    rows = messages.select("delivery_id", "publish_time")
    ranges = rows.count() // rows_per_range + 1
    # Written out, because the sampled borders may differ if Spark computes them again.
    df = checkpointed(rows.repartitionByRange(ranges, "delivery_id").withColumn("_b", F.spark_partition_id()))
    ts = F.unix_micros(F.col("publish_time"))
    before = df.groupBy("_b").agg(F.max(ts).alias("_bmax")).select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    inside = Window.partitionBy("_b").orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    joined = df.withColumn("_run", F.max(ts).over(inside)).join(F.broadcast(before), "_b")
    lateness = (F.greatest("_run", "_prev") - ts) / F.lit(1_000_000.0)
    return (joined.withColumn("lateness_seconds", lateness)
            .filter(F.col("lateness_seconds") > threshold_seconds)
            .select("delivery_id", "publish_time", "lateness_seconds"))


def per_minute_message_counts(messages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per UTC minute: deliveries, dropped redeliveries, rejected and accepted bodies."""
    minute = epoch_bucket_start(F.col("publish_time"), 60)
    all_rows = messages.groupBy(minute.alias("minute_start")).agg(_count().alias("deliveries"))
    kept_rows = parsed.groupBy(minute.alias("minute_start")).agg(
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull()).alias("accepted"))
    joined = all_rows.join(kept_rows, "minute_start", "left").na.fill(0, ["rejected", "accepted"])
    return joined.select("minute_start", "deliveries",
                         (F.col("deliveries") - F.col("rejected") - F.col("accepted")).alias("dropped"),
                         "rejected", "accepted")


def orphan_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    return accounts.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "account_number", "customer_id")


def customer_account_counts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    owned = accounts.groupBy("customer_id").agg(_count().alias("accounts"))
    return (customers.join(owned, "customer_id", "left")
            .select("customer_id", "customer_name",
                    F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts")))


def dormant_accounts(accounts: DataFrame, transactions: DataFrame, broadcast_accounts: bool) -> DataFrame:
    """Known accounts that no transfer uses at either end.

    The transfer side is first reduced to the known accounts it touches
    (a semi join against the broadcast dimension when its size allows) and
    to distinct values, so the large side is never shuffled whole.
    """
    known = accounts.select(F.col("account_number").alias("_acct"))
    known = F.broadcast(known) if broadcast_accounts else known
    used = (transactions.select(F.inline(F.array(
                F.struct(F.col("nameOrig").alias("_acct")), F.struct(F.col("nameDest").alias("_acct")))))
            .filter(F.col("_acct").isNotNull())
            .join(known, "_acct", "left_semi").distinct())
    return accounts.join(used, accounts["account_number"] == used["_acct"], "left_anti").select(
        "account_number", "customer_id")


def fan_out_accounts(transactions: DataFrame, min_partners: int = 10) -> DataFrame:
    hour = epoch_bucket_start(F.col("publish_time"), 3600)
    return (transactions.filter(F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull())
            .groupBy("nameOrig", hour.alias("hour_start"))
            .agg(F.count_distinct("nameDest").alias("distinct_dests"), _count().alias("transfers"))
            .filter(F.col("distinct_dests") >= min_partners))


def fan_in_accounts(transactions: DataFrame, min_partners: int = 10) -> DataFrame:
    hour = epoch_bucket_start(F.col("publish_time"), 3600)
    return (transactions.filter(F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull())
            .groupBy("nameDest", hour.alias("hour_start"))
            .agg(F.count_distinct("nameOrig").alias("distinct_origins"), _count().alias("transfers"))
            .filter(F.col("distinct_origins") >= min_partners))
