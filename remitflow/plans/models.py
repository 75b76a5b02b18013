"""Approximate summaries, samples and machine-learning queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.operators import fraud, sketches
from remitflow.plans.inputs import TransferInputs
from remitflow.session import scratch_dir


def approx_distinct_senders_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_senders_per_day(TransferInputs(spark, folder).transactions)


def approx_amount_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_amount_quantiles_by_type(TransferInputs(spark, folder).landed)


def approx_top_senders(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_senders(TransferInputs(spark, folder).landed)


def sampled_transfers_by_type(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return sketches.sample_by_type(TransferInputs(spark, folder).landed, 0.01, seed)


def approx_distinct_paths(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_paths(TransferInputs(spark, folder).enriched)


def train_fraud_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on stored transfers whose id is not divisible by 5; score the rest.

    The fitted model is saved (by default under the shared checkpoint folder)
    and reloaded for scoring.
    """
    landed = TransferInputs(spark, folder).landed
    holdout = (F.col("id") % 5) == 0
    model = fraud.train_fraud_model(landed.filter(~holdout))
    model = fraud.save_model(model, model_path or scratch_dir(spark, "fraud-model"))
    return fraud.score(model, landed.filter(holdout), ["id", "isFraud"])


def score_transfer_fraud(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on all stored transfers, then score every transfer of the message stream."""
    inp = TransferInputs(spark, folder)
    model = fraud.save_model(fraud.train_fraud_model(inp.landed),
                             model_path or scratch_dir(spark, "fraud-model"))
    return fraud.score(model, inp.transactions, ["delivery_id", "isFraud"])


def account_behavior_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.behaviour_clusters(TransferInputs(spark, folder).landed)
