"""Lookups of both accounts and both owners for every transfer.

Each account is first joined with its owner. Two left joins against these
holders, one for each end of a transfer, then decide, per transfer, either the full path context (enriched) or the first reason it
cannot join the graph (unmatched): ``orig_account``, ``dest_account``,
``orig_owner``, ``dest_owner`` or ``bad_amount``. Enriched and unmatched
rows therefore partition the input exactly.

Dimensions whose checked row count allows it are broadcast, so the large
transfer side is never shuffled; otherwise the joins shuffle on the account
key and AQE splits the partitions of hot accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.money import amount6
from remitflow.functions.paths import path_id
from remitflow.operators.dimensions import Dimension
from remitflow.operators.messages import parsed_deliveries
from remitflow.schemas import PATH_VALUE_COLUMNS
from remitflow.sources.tables import broker_delivery_id

ENRICHED_COLUMNS = [
    "delivery_id", "id", "amount", "amount6",
    "orig_customer_id", "orig_name", "orig_account", "orig_card", "orig_expiration",
    "dest_account", "dest_card", "dest_expiration", "dest_customer_id", "dest_name",
]


def _accounts(dim: Dimension, end: str, *more: Column) -> DataFrame:
    return dim.lookup().select(
        F.col("account_number").alias(f"_{end}_account"),
        F.col("customer_id").alias(f"{end}_customer_id"),
        F.col("card_number").alias(f"{end}_card"),
        F.col("expiration").alias(f"{end}_expiration"),
        *more,
    )


def _owners(dim: Dimension, end: str) -> DataFrame:
    return dim.lookup().select(
        F.col("customer_id").alias(f"_{end}_owner"),
        F.col("customer_name").alias(f"{end}_name"),
    )


def account_holders(accounts: Dimension, customers: Dimension) -> Dimension:
    """Every account with ``owner`` and ``customer_name``, which are NULL if the customer is unknown."""
    owners = customers.lookup().select(F.col("customer_id").alias("owner"), "customer_name")
    df = accounts.df.join(owners, F.col("customer_id") == F.col("owner"), "left")
    return Dimension(df, accounts.key, accounts.size + customers.size,
                     min(accounts.max_broadcast_bytes, customers.max_broadcast_bytes))


def match_transfers(transactions: DataFrame, accounts: Dimension, customers: Dimension,
                    orig_col: str = "nameOrig", dest_col: str = "nameDest") -> DataFrame:
    """Attach accounts and owners; add ``amount6`` and ``reason`` (NULL when fully matched).

    Keeps every input column. Matching is exact text comparison.
    """
    return match_holders(transactions, account_holders(accounts, customers), orig_col, dest_col)


def match_holders(transactions: DataFrame, holders: Dimension,
                  orig_col: str = "nameOrig", dest_col: str = "nameDest") -> DataFrame:
    """``match_transfers`` with ``account_holders`` that were joined before."""
    df = transactions
    for end, col in (("orig", orig_col), ("dest", dest_col)):
        found = _accounts(holders, end, F.col("owner").alias(f"_{end}_owner"), F.col("customer_name").alias(f"{end}_name"))
        df = df.join(found, F.col(col) == F.col(f"_{end}_account"), "left")
    df = df.withColumn("amount6", amount6(F.col("amount")))
    reason = (F.when(F.col("_orig_account").isNull(), F.lit("orig_account"))
              .when(F.col("_dest_account").isNull(), F.lit("dest_account"))
              .when(F.col("_orig_owner").isNull(), F.lit("orig_owner"))
              .when(F.col("_dest_owner").isNull(), F.lit("dest_owner"))
              .when(F.col("amount6").isNull(), F.lit("bad_amount")))
    return (df.withColumn("reason", reason)
              .withColumn("orig_account", F.col("_orig_account"))
              .withColumn("dest_account", F.col("_dest_account"))
              .drop("_orig_account", "_dest_account", "_orig_owner", "_dest_owner"))


def enriched_rows(matched: DataFrame) -> DataFrame:
    """Fully matched transfers in the enriched layout."""
    return matched.filter(F.col("reason").isNull()).select(*ENRICHED_COLUMNS)


def unmatched_rows(matched: DataFrame) -> DataFrame:
    """Transfers that miss the graph, with the first reason that applies."""
    return matched.filter(F.col("reason").isNotNull()).select(
        "delivery_id", "id", "nameOrig", "nameDest", "reason")


def set_aside_rows(matched: DataFrame) -> DataFrame:
    """The unmatched transfers with what it takes to match them later. A first reason from an earlier attempt stays."""
    first = F.col("first_reason") if "first_reason" in matched.columns else F.col("reason")
    return matched.filter(F.col("reason").isNotNull()).select(
        "delivery_id", "id", "nameOrig", "nameDest", "reason", "amount", first.alias("first_reason"))


def refreshed_paths(paths: DataFrame, accounts: Dimension, customers: Dimension) -> DataFrame:
    """Distinct ``paths`` with the cards, owners and names that the dimensions now give for their accounts.

    An end whose account or owner the dimensions lack keeps all its values.
    Paths that become equal become one.
    """
    df = paths.select(F.struct(*PATH_VALUE_COLUMNS).alias("_stored"))
    for end in ("orig", "dest"):
        df = df.join(_accounts(accounts, end), F.col(f"_stored.{end}_account") == F.col(f"_{end}_account"), "left")
        df = df.join(_owners(customers, end), F.col(f"{end}_customer_id") == F.col(f"_{end}_owner"), "left")

    def current(column: str) -> Column:
        stored = F.col(f"_stored.{column}")
        if column in ("amount", "orig_account", "dest_account"):
            return stored
        return F.when(F.col(f"_{column[:4]}_owner").isNull(), stored).otherwise(F.col(column)).alias(column)

    values = df.select(*map(current, PATH_VALUE_COLUMNS)).distinct()
    return values.select(path_id().alias("path_id"), *PATH_VALUE_COLUMNS)


def delivery_outcomes(messages: DataFrame, accounts: Dimension, customers: Dimension) -> DataFrame:
    """``(delivery_id, outcome, reason)`` for every delivery.

    ``redelivery`` was dropped as a repeat, ``rejected`` could not be parsed,
    ``unmatched`` misses the graph and ``matched`` reaches it.
    """
    kept = parsed_deliveries(messages).select(
        "delivery_id", "nameOrig", "nameDest", "amount", F.col("reason").alias("reject_reason"))
    judged = match_transfers(kept, accounts, customers).select(
        "delivery_id", F.lit(True).alias("_kept"), "reject_reason", F.col("reason").alias("_unmatched"))
    return messages.select("delivery_id").join(judged, "delivery_id", "left").select(
        "delivery_id",
        F.when(F.col("_kept").isNull(), "redelivery").when(F.col("reject_reason").isNotNull(), "rejected")
        .when(F.col("_unmatched").isNotNull(), "unmatched").otherwise("matched").alias("outcome"),
        F.coalesce("reject_reason", "_unmatched").alias("reason"))


def broker_record_outcomes(records: DataFrame, accounts: Dimension, customers: Dimension) -> DataFrame:
    """Outcome of every broker record, named by ``partition_id`` and ``record_offset``."""
    keyed = records.withColumn("delivery_id", broker_delivery_id("partition_id", "record_offset"))
    partition = F.col("delivery_key").bitwiseAND(F.lit((1 << 16) - 1)).cast("int")
    return delivery_outcomes(keyed, accounts, customers).withColumnRenamed("delivery_id", "delivery_key").select(
        partition.alias("partition_id"), F.shiftright("delivery_key", 16).alias("record_offset"),
        "delivery_key", "outcome", "reason")
