"""Monitoring, analytics and audit queries over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.operators import analytics, dimensions, history, messages, windows
from remitflow.plans.inputs import TransferInputs


def _inputs(spark: SparkSession, folder: str) -> TransferInputs:
    return TransferInputs(spark, folder)


# Stored transaction table.

def transfer_volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.transfer_volume_by_type(_inputs(spark, folder).landed)


def account_outflow_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.account_outflow_totals(_inputs(spark, folder).landed)


def account_inflow_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.account_inflow_totals(_inputs(spark, folder).landed)


def top_senders(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_senders(_inputs(spark, folder).landed, 100)


def mutual_transfer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.mutual_transfer_pairs(_inputs(spark, folder).landed)


def self_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.self_transfers(_inputs(spark, folder).landed)


def latest_account_balance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_account_balance(_inputs(spark, folder).landed)


def balance_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.balance_mismatches(_inputs(spark, folder).landed)


def fraud_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fraud_rate_by_type(_inputs(spark, folder).landed)


def flag_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.flag_confusion_matrix(_inputs(spark, folder).landed)


def repeated_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeated_transaction_ids(_inputs(spark, folder).landed)


# Message stream, read in batch.

def daily_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_volume_rollup(_inputs(spark, folder).transactions)


def account_pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.account_pair_totals(_inputs(spark, folder).transactions)


def amount_outliers_per_account(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.amount_outliers_per_account(_inputs(spark, folder).transactions)


def redelivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return analytics.redelivery_stats(inp.messages, messages.kept_deliveries(inp.messages))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_deliveries(_inputs(spark, folder).messages)


def per_minute_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return analytics.per_minute_message_counts(inp.messages, inp.parsed)


def fan_out_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fan_out_accounts(_inputs(spark, folder).transactions)


def fan_in_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fan_in_accounts(_inputs(spark, folder).transactions)


def assign_windows(spark: SparkSession, folder: str) -> DataFrame:
    return windows.assign_windows(messages.kept_deliveries(_inputs(spark, folder).messages))


def window_panes(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_panes(_inputs(spark, folder).transactions)


def hourly_volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return windows.hourly_volume_by_type(_inputs(spark, folder).transactions)


def transfer_velocity_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return windows.transfer_velocity_sliding(_inputs(spark, folder).transactions)


def account_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return windows.account_sessions(_inputs(spark, folder).transactions)


def cash_out_after_transfer(spark: SparkSession, folder: str) -> DataFrame:
    return windows.cash_out_after_transfer(_inputs(spark, folder).transactions)


def two_hop_flows(spark: SparkSession, folder: str) -> DataFrame:
    return windows.two_hop_flows(_inputs(spark, folder).transactions)


# Enriched transfers and dimensions.

def top_customers_by_sent(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_customers_by_sent(_inputs(spark, folder).enriched, 50)


def customer_transfer_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_transfer_matrix(_inputs(spark, folder).enriched)


def orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return analytics.orphan_accounts(inp.accounts.df, inp.customers.df)


def customer_account_counts(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return analytics.customer_account_counts(inp.customers.df, inp.accounts.df)


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return analytics.dormant_accounts(inp.accounts.df, inp.transactions, inp.accounts.broadcastable)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected inputs per source and reason, with their share of that source's parse input."""
    inp = _inputs(spark, folder)
    totals = (inp.customer_lines.select(F.lit("customer_lines").alias("source"))
              .unionByName(inp.account_lines.select(F.lit("account_lines").alias("source")))
              .unionByName(inp.parsed.select(F.lit("transfer_messages").alias("source")))
              .groupBy("source").agg(F.count(F.lit(1)).alias("_inputs")))
    rejected = dimensions.dimension_rejects(inp.customer_lines, inp.account_lines).unionByName(
        messages.rejected_messages(inp.parsed))
    counts = rejected.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    return counts.join(totals, "source").select(
        "source", "reason", "rejected", (F.col("rejected") / F.col("_inputs")).alias("share"))


def unmatched_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched transfers per reason, with the distinct accounts at fault."""
    unmatched = _inputs(spark, folder).unmatched
    at_fault = (F.when(F.col("reason").isin("dest_account", "dest_owner"), F.col("nameDest"))
                .otherwise(F.col("nameOrig")))
    return unmatched.groupBy("reason").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct(at_fault).alias("accounts"))


def daily_account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Closing balance of every account on every day, for daily reporting."""
    return history.daily_balances(_inputs(spark, folder).transactions)


def transfer_history_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What each transfer's origin account had done before it, for fraud review."""
    return history.history_profile(_inputs(spark, folder).transactions)


def trace_fraud_money(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled fraud and all transfers that pass its money on within a day."""
    return history.fraud_trail(_inputs(spark, folder).transactions)


# Reference SQL (DuckDB dialect) over the stored transaction table, used by
# the tests to check the Spark plans above on real tables.

TRANSFER_VOLUME_BY_TYPE_SQL = """
SELECT type, count(*) AS transfers, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM landed_transfers GROUP BY type
"""

ACCOUNT_OUTFLOW_TOTALS_SQL = """
SELECT nameOrig, count(*) AS transfers, sum(amount) AS total_amount,
       count(DISTINCT nameDest) AS distinct_dests
FROM landed_transfers WHERE nameOrig IS NOT NULL GROUP BY nameOrig
"""

ACCOUNT_INFLOW_TOTALS_SQL = """
SELECT nameDest, count(*) AS transfers, sum(amount) AS total_amount,
       count(DISTINCT nameOrig) AS distinct_origins
FROM landed_transfers WHERE nameDest IS NOT NULL GROUP BY nameDest
"""

TOP_SENDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, nameOrig ASC) AS INTEGER) AS rank,
       nameOrig, total_amount, transfers
FROM (SELECT nameOrig, sum(amount) AS total_amount, count(*) AS transfers
      FROM landed_transfers WHERE nameOrig IS NOT NULL GROUP BY nameOrig)
QUALIFY rank <= 100
"""

MUTUAL_TRANSFER_PAIRS_SQL = """
SELECT least(nameOrig, nameDest) AS account_a, greatest(nameOrig, nameDest) AS account_b,
       sum(amount) FILTER (WHERE nameOrig < nameDest) AS a_to_b,
       sum(amount) FILTER (WHERE nameOrig > nameDest) AS b_to_a
FROM landed_transfers
WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND nameOrig <> nameDest
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE nameOrig < nameDest) > 0 AND count(*) FILTER (WHERE nameOrig > nameDest) > 0
"""

SELF_TRANSFERS_SQL = """
SELECT nameOrig AS account, count(*) AS transfers, sum(amount) AS total_amount
FROM landed_transfers WHERE nameOrig = nameDest GROUP BY nameOrig
"""

BALANCE_MISMATCHES_SQL = """
SELECT id, type, amount, oldbalanceOrg, newbalanceOrig, expected, newbalanceOrig - expected AS difference
FROM (SELECT *, CASE WHEN upper(type) = 'CASH_IN' THEN oldbalanceOrg + amount
                     ELSE oldbalanceOrg - amount END AS expected
      FROM landed_transfers WHERE type IS NOT NULL)
WHERE abs(newbalanceOrig - expected) > 0.01
"""

FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, count(*) AS transfers, count(*) FILTER (WHERE isFraud = 1) AS frauds,
       count(*) FILTER (WHERE isFlaggedFraud = 1) AS flagged,
       (count(*) FILTER (WHERE isFraud = 1)) / count(*) AS fraud_rate,
       coalesce(sum(amount) FILTER (WHERE isFraud = 1), 0.0) AS fraud_amount
FROM landed_transfers GROUP BY type
"""

FLAG_CONFUSION_MATRIX_SQL = """
SELECT isFraud, isFlaggedFraud, count(*) AS rows, sum(amount) AS total_amount
FROM landed_transfers GROUP BY isFraud, isFlaggedFraud
"""

REPEATED_TRANSACTION_IDS_SQL = """
SELECT id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
             oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, count(*) AS n
      FROM landed_transfers GROUP BY ALL)
GROUP BY id HAVING sum(n) > 1
"""

COMPACTED_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM landed_transfers"

LATEST_ACCOUNT_BALANCE_SQL = """
WITH rows AS (
  SELECT CAST(step AS BIGINT) AS step, id, nameOrig, nameDest, newbalanceOrig, newbalanceDest
  FROM landed_transfers WHERE regexp_full_match(step, '[+-]?[0-9]+')),
entries AS (
  SELECT nameOrig AS account, step, id, newbalanceOrig AS balance FROM rows WHERE nameOrig IS NOT NULL
  UNION ALL
  SELECT nameDest, step, id, newbalanceDest FROM rows
  WHERE nameDest IS NOT NULL AND (nameOrig IS NULL OR nameDest <> nameOrig))
SELECT account, step, id, balance FROM entries
QUALIFY row_number() OVER (PARTITION BY account ORDER BY step DESC, id DESC, balance DESC) = 1
"""
