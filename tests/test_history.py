"""Balances, history profiles and fraud trails against plain-Python versions on whole tables."""

import os
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pytest
from pyspark.sql import functions as F

from remitflow.operators import enrichment, history
from remitflow.plans import pipeline, reports
from remitflow.plans.inputs import TransferInputs
from tests.helpers import messages_df

DAY = timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _transactions(spark, folder):
    rows = [r.asDict() for r in TransferInputs(spark, folder).transactions.collect()]
    for r in rows:
        r["publish_time"] = r["publish_time"].astimezone(timezone.utc)
    return rows


def _same(a, b):
    return a == b or (a != a and b != b) or a == pytest.approx(b, rel=1e-9, abs=1e-6)


def test_daily_balances(spark, folder):
    latest, counts = {}, Counter()
    rows = sorted(_transactions(spark, folder), key=lambda r: (r["publish_time"], r["delivery_id"]))
    for r in rows:
        ends = {r["nameDest"]: r["newbalanceDest"]} | {r["nameOrig"]: r["newbalanceOrig"]}
        for account, balance in ends.items():
            if account is not None:
                latest[account, r["publish_time"].date()] = balance
                counts[account, r["publish_time"].date()] += 1
    last = max(r["publish_time"].date() for r in rows)
    expected = {}
    for (account, day), balance in latest.items():
        n = counts[account, day]
        while day <= last and (n or (account, day) not in latest):
            expected[account, day] = (balance, n)
            day, n = day + DAY, 0
    got = {(r.account, r.day): (r.balance, r.transfers) for r in reports.daily_account_balances(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(_same(got[k][0], expected[k][0]) and got[k][1] == expected[k][1] for k in got)


def test_history_profile(spark, folder):
    rows = _transactions(spark, folder)
    sent, received = defaultdict(list), defaultdict(list)
    for r in rows:
        sent[r["nameOrig"]].append(r)
        received[r["nameDest"]].append(r)
    got = {r.delivery_id: r for r in reports.transfer_history_profile(spark, folder).collect()}
    assert got.keys() == {r["delivery_id"] for r in rows if r["nameOrig"] is not None}
    for r in rows:
        account, t = r["nameOrig"], r["publish_time"]
        if account is None:
            continue
        earlier = [x for x in sent[account] if x["publish_time"] < t]
        recent = [x["amount"] for x in earlier if t - x["publish_time"] <= DAY]
        came = [x["amount"] for x in received[account] if timedelta(0) < t - x["publish_time"] <= DAY]
        out = got[r["delivery_id"]]
        assert out.sent_count == len(recent)
        assert _same(out.sent_amount, sum(recent)) and _same(out.received_amount, sum(came))
        previous = min(((t - x["publish_time"]).total_seconds() for x in earlier), default=None)
        assert out.seconds_since_previous == (None if previous is None else pytest.approx(previous, abs=1e-6))
        new = None if r["nameDest"] is None else r["nameDest"] not in {x["nameDest"] for x in earlier}
        assert out.new_destination is new


def test_fraud_trail(spark, folder):
    rows = _transactions(spark, folder)
    by_origin = defaultdict(list)
    for r in rows:
        by_origin[r["nameOrig"]].append(r)
    expected = {r["delivery_id"]: 0 for r in rows if r["isFraud"] == 1}
    level, hops = [r for r in rows if r["isFraud"] == 1], 0
    while level:
        hops += 1
        reached = [y for x in level if x["nameDest"] is not None for y in by_origin[x["nameDest"]]
                   if timedelta(0) < y["publish_time"] - x["publish_time"] <= DAY and y["delivery_id"] not in expected]
        level = list({y["delivery_id"]: y for y in reached}.values())
        expected |= {y["delivery_id"]: hops for y in level}
    found = reports.trace_fraud_money(spark, folder).collect()
    assert Counter((r.delivery_id, r.hops) for r in found) == Counter(expected.items())


def test_fraud_trail_ends_after_the_last_link(spark):
    # Transfers made up for the test: exactly a day apart, a microsecond-free tie, and just over a day.
    day = 86_400
    data = [(1, 0, "A", "B", 1), (2, day, "B", "C", 0), (3, day, "C", "D", 0), (4, 2 * day, "C", "A", 0),
            (5, 3 * day + 1, "A", "B", 0), (6, 5, None, "B", 0), (7, 6, "B", None, 0)]
    df = spark.createDataFrame(data, "delivery_id long, s long, nameOrig string, nameDest string, isFraud int")
    tx = df.withColumn("publish_time", F.timestamp_seconds("s")).withColumn("amount", F.lit(1.0))
    assert {r.delivery_id: r.hops for r in history.fraud_trail(tx).collect()} == {1: 0, 2: 1, 7: 1, 4: 2}
    assert history.fraud_trail(tx.filter("isFraud = 0")).count() == 0


def test_every_broker_record_has_one_outcome(spark, folder):
    inp = TransferInputs(spark, folder)
    records = inp.messages.select(
        F.pmod("delivery_id", F.lit(3)).cast("int").alias("partition_id"),
        F.floor(F.col("delivery_id") / 3).alias("record_offset"), "publish_time", "attributes", "payload")
    out = enrichment.broker_record_outcomes(records, inp.accounts, inp.customers).collect()
    assert len({r.delivery_key for r in out}) == len(out) == records.count()
    assert {(r.partition_id, r.record_offset) for r in out} == {
        (r.partition_id, r.record_offset) for r in records.select("partition_id", "record_offset").collect()}
    reasons = Counter((r.outcome, r.reason) for r in out)
    unmatched = Counter(("unmatched", r.reason) for r in pipeline.unmatched_transactions(spark, folder).collect())
    rejected = Counter(("rejected", r.reason) for r in pipeline.rejected_records(spark, folder).collect()
                       if r.source == "transfer_messages")
    assert Counter({k: n for k, n in reasons.items() if k[0] in ("unmatched", "rejected")}) == unmatched + rejected
    assert reasons["matched", None] == inp.enriched.count()


def test_empty_history(spark):
    from remitflow.operators import messages
    tx = messages.accepted_transactions(messages.parsed_deliveries(messages_df(spark, [])))
    assert history.daily_balances(tx).count() == history.history_profile(tx).count() == 0
