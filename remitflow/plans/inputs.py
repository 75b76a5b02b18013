"""Shared inputs of the transfer jobs, derived lazily from a dataset folder.

A dataset folder holds ``transfer_messages``, ``customer_lines``,
``account_lines``, ``landed_transfers`` and ``graph_paths`` as Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.operators import dimensions, enrichment, messages
from remitflow.sources.tables import read_lines, read_messages, read_table, table_path


class TransferInputs:
    """Lazily built DataFrames of one dataset folder.

    Dimensions are validated (an action) the first time they are used.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, table_path(self.folder, "transfer_messages"))

    @cached_property
    def customer_lines(self) -> DataFrame:
        return read_lines(self.spark, table_path(self.folder, "customer_lines"))

    @cached_property
    def account_lines(self) -> DataFrame:
        return read_lines(self.spark, table_path(self.folder, "account_lines"))

    @cached_property
    def landed(self) -> DataFrame:
        return read_table(self.spark, self.folder, "landed_transfers")

    @cached_property
    def stored_paths(self) -> DataFrame:
        return read_table(self.spark, self.folder, "graph_paths")

    @cached_property
    def customers(self) -> dimensions.Dimension:
        return dimensions.load_customers(self.customer_lines)

    @cached_property
    def accounts(self) -> dimensions.Dimension:
        return dimensions.load_accounts(self.account_lines)

    @cached_property
    def parsed(self) -> DataFrame:
        """Kept deliveries with body, twelve fields and reject reason."""
        return messages.parsed_deliveries(self.messages)

    @cached_property
    def transactions(self) -> DataFrame:
        """Accepted transfers with ``delivery_id`` and ``publish_time``."""
        return messages.accepted_transactions(self.parsed)

    @cached_property
    def matched(self) -> DataFrame:
        return enrichment.match_transfers(self.transactions, self.accounts, self.customers)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrichment.enriched_rows(self.matched)

    @cached_property
    def unmatched(self) -> DataFrame:
        return enrichment.unmatched_rows(self.matched)

    def landed_matched(self) -> DataFrame:
        """Stored transactions matched against the dimensions (for backfills)."""
        rows = self.landed.withColumn("delivery_id", F.lit(None).cast("bigint"))
        return enrichment.match_transfers(rows, self.accounts, self.customers)
