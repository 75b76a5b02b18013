"""Sketch error bounds, sampling and the fraud model's quality."""

import math
from collections import Counter

from remitflow.operators import fraud
from remitflow.plans import models
from remitflow.plans.inputs import TransferInputs


def test_distinct_senders_within_bound(spark, sf001):
    from remitflow.functions.time import utc_date
    tx = TransferInputs(spark, sf001).transactions.filter("nameOrig IS NOT NULL")
    from pyspark.sql import functions as F
    exact = {r.day: r.n for r in tx.groupBy(utc_date(tx.publish_time).alias("day"))
             .agg(F.count_distinct("nameOrig").alias("n")).collect()}
    got = {r.day: r.senders for r in models.approx_distinct_senders_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/landed_transfers.parquet").select("type", "amount").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.type, []).append(r.amount)
    for r in models.approx_amount_quantiles_by_type(spark, sf001).collect():
        values = sorted(groups[r.type])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i for i, x in enumerate(values) if x == v]
            assert any(abs(i - q * n) <= 0.01 * n + 1 for i in positions)


def test_heavy_senders(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/landed_transfers.parquet").collect()
    counts = Counter(r.nameOrig for r in rows if r.nameOrig is not None)
    n = sum(counts.values())
    got = {r.nameOrig: r.est_transfers for r in models.approx_top_senders(spark, sf001).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[a] >= 0.005 * n and abs(got[a] - counts[a]) <= 0.001 * n for a in got)


def test_sample_keeps_fraud_and_is_reproducible(spark, sf001):
    a = models.sampled_transfers_by_type(spark, sf001, seed=3)
    b = models.sampled_transfers_by_type(spark, sf001, seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    landed = spark.read.parquet(f"{sf001}/landed_transfers.parquet")
    assert a.filter("isFraud = 1").count() == landed.filter("isFraud = 1").count()
    per_type = Counter(r.type for r in landed.filter("isFraud != 1").collect())
    got = Counter(r.type for r in a.filter("isFraud != 1").collect())
    for t, m in per_type.items():
        assert abs(got[t] - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 2


def test_distinct_paths_within_bound(spark, sf001):
    from remitflow.plans import pipeline
    row = models.approx_distinct_paths(spark, sf001).first()
    exact = pipeline.transfer_paths(spark, sf001).count()
    assert abs(row.paths - exact) <= 0.03 * exact
    assert row.transfers == TransferInputs(spark, sf001).enriched.count()


def test_fraud_classifier_quality(spark, sf001):
    scored = models.train_fraud_classifier(spark, sf001)
    landed = spark.read.parquet(f"{sf001}/landed_transfers.parquet")
    assert scored.count() == landed.filter("id % 5 = 0").count()
    assert fraud.area_under_roc(scored) >= 0.95
    assert scored.filter("score < 0 OR score > 1").count() == 0
