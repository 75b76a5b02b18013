"""Core pipeline queries: dimensions, parsing, enrichment and the path graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.functions.paths import path_id
from remitflow.functions.time import utc_date
from remitflow.operators import dimensions, graph, messages
from remitflow.plans.inputs import TransferInputs
from remitflow.schemas import PATH_SCHEMA, PATH_VALUE_COLUMNS
from remitflow.session import scratch_dir
from remitflow.sinks import tables
from remitflow.sinks.tables import write_text_lines


def transfer_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Which customers sent which rounded amounts to whom, through which accounts."""
    return graph.transfer_paths(TransferInputs(spark, folder).enriched)


def enriched_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Every matched delivery with both accounts and both owners."""
    return TransferInputs(spark, folder).enriched


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def unmatched_transactions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Set aside landed transfers that cannot join the graph, with the first
    reason, in the quarantine table ``<root>/unmatched``."""
    return _stored(TransferInputs(spark, folder).unmatched, f"{root or scratch_dir(spark, 'quarantine')}/unmatched")


def land_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The typed transaction rows the message stream appends (batch form)."""
    return messages.transaction_rows(TransferInputs(spark, folder).transactions)


def _load_dimension(spark: SparkSession, dimension: dimensions.Dimension, inp: TransferInputs, name: str,
                    root: str | None) -> DataFrame:
    """Write a validated dimension and its rejected lines. Validation comes
    first, so a repeated key leaves neither table behind."""
    root = root or scratch_dir(spark, "dimensions")
    rejects = dimensions.dimension_rejects(inp.customer_lines, inp.account_lines)
    _stored(rejects.filter(F.col("source") == f"{name}_lines"), f"{root}/{name}_rejected")
    return _stored(dimension.df, f"{root}/{name}")


def load_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the customer dimension into ``<root>/customer`` and its short lines
    into ``<root>/customer_rejected``; a repeated id fails the job first."""
    inp = TransferInputs(spark, folder)
    return _load_dimension(spark, inp.customers, inp, "customer", root)


def load_accounts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the account dimension into ``<root>/account`` and its short lines
    into ``<root>/account_rejected``; a repeated number fails the job first."""
    inp = TransferInputs(spark, folder)
    return _load_dimension(spark, inp.accounts, inp, "account", root)


def rejected_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Set aside every rejected extract line and kept message body, with its
    reason, in the quarantine table ``<root>/rejected``."""
    inp = TransferInputs(spark, folder)
    rejects = dimensions.dimension_rejects(inp.customer_lines, inp.account_lines).unionByName(
        messages.rejected_messages(inp.parsed))
    return _stored(rejects, f"{root or scratch_dir(spark, 'quarantine')}/rejected")


def account_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Account-only transfer graph over the landed messages."""
    return graph.account_transfers(TransferInputs(spark, folder).transactions)


def graph_nodes_path(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_nodes_path(transfer_paths(spark, folder))


def graph_edges_path(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_edges_path(transfer_paths(spark, folder))


def graph_nodes_entity(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_nodes_entity(transfer_paths(spark, folder))


def graph_edges_entity(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_edges_entity(transfer_paths(spark, folder))


def _export(spark: SparkSession, statements: DataFrame, path: str | None, name: str) -> DataFrame:
    """Compute the statements once into a table, write the text file from it,
    and return the table."""
    base = path or scratch_dir(spark, name)
    statements.write.mode("errorifexists").parquet(f"{base}/table")
    table = spark.read.parquet(f"{base}/table")
    write_text_lines(table.select("statement"), f"{base}/statements")
    return table


def export_path_statements(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Whole-path merge statements, also written as a text file (one per line)
    under ``<path>/statements``."""
    return _export(spark, graph.path_statements(transfer_paths(spark, folder)), path, "path-statements")


def export_account_statements(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Account-only merge statements, also written as a text file (one per line)
    under ``<path>/statements``."""
    return _export(spark, graph.account_statements(account_transfers(spark, folder)), path,
                   "account-statements")


def build_transfer_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The path table after merging the new paths of the messages, computed in
    one batch and not stored; ``streams.build_transfer_graph`` stores it."""
    inp = TransferInputs(spark, folder)
    return graph.merged_paths(graph.transfer_paths(inp.enriched), inp.stored_paths)


def backfill_graph_from_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the paths rebuilt from the transaction table into the path store.

    The store is the folder's ``graph_paths``, read in place, with additions
    under ``<root>/paths``. Only paths that neither holds are written, so
    running again adds nothing.
    """
    inp = TransferInputs(spark, folder)
    matched = inp.landed_matched()
    paths = graph.transfer_paths(matched.filter(F.col("reason").isNull()))
    added = f"{root or scratch_dir(spark, 'backfill')}/paths"
    tables.create_if_missing(spark, added, PATH_SCHEMA)
    stored = inp.stored_paths.unionByName(tables.read_batches(spark, added, PATH_SCHEMA))
    last = spark.read.parquet(added).agg(F.max(tables.BATCH)).first()[0]
    fresh = graph.new_paths(paths, stored).select(*PATH_SCHEMA.fieldNames())
    tables.write_batch(fresh, added, 0 if last is None else last + 1)
    return inp.stored_paths.unionByName(tables.read_batches(spark, added, PATH_SCHEMA))


def reconcile_graph_with_table(spark: SparkSession, folder: str) -> DataFrame:
    """Matched deliveries whose path the stored graph does not hold."""
    inp = TransferInputs(spark, folder)
    with_ids = inp.enriched.select(
        "delivery_id", "id", path_id(amount_column="amount6").alias("path_id"))
    return with_ids.join(inp.stored_paths.select("path_id"), "path_id", "left_anti").select(
        "delivery_id", "id", "path_id")



# Reference SQL (DuckDB dialect) for the dimension loads: strip trailing
# commas, split on every comma, keep lines with enough cells.

LOAD_CUSTOMERS_SQL = """
SELECT c[1] AS customer_id, c[2] AS customer_name
FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS c FROM customer_lines)
WHERE len(c) >= 2
"""

LOAD_ACCOUNTS_SQL = """
SELECT c[1] AS account_number, c[2] AS customer_id, c[3] AS card_number, c[4] AS expiration
FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS c FROM account_lines)
WHERE len(c) >= 4
"""

ORPHAN_ACCOUNTS_SQL = f"""
WITH a AS ({LOAD_ACCOUNTS_SQL}), c AS ({LOAD_CUSTOMERS_SQL})
SELECT account_number, customer_id FROM a WHERE customer_id NOT IN (SELECT customer_id FROM c)
"""

CUSTOMER_ACCOUNT_COUNTS_SQL = f"""
WITH a AS ({LOAD_ACCOUNTS_SQL}), c AS ({LOAD_CUSTOMERS_SQL})
SELECT c.customer_id, c.customer_name, count(a.account_number) AS accounts
FROM c LEFT JOIN a ON a.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name
"""


def new_paths_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many paths the store lacks first appear on each UTC day of publish time.

    The earliest publish time per path is a partial + final aggregate over
    the eleven path values, so the hash is computed once per distinct path.
    """
    inp = TransferInputs(spark, folder)
    matched = inp.matched.filter(F.col("reason").isNull())
    values = [F.col("amount6").alias("amount") if c == "amount" else F.col(c) for c in PATH_VALUE_COLUMNS]
    first = (matched.groupBy(*values).agg(F.min("publish_time").alias("_first"))
             .withColumn("path_id", path_id()))
    fresh = first.join(inp.stored_paths.select("path_id"), "path_id", "left_anti")
    return fresh.groupBy(utc_date(F.col("_first")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_paths"))
