"""Time-based queries against brute-force Python versions over the whole message table."""

from collections import Counter, defaultdict
from datetime import timezone

import pytest

from remitflow.operators import analytics
from remitflow.plans import reports
from remitflow.plans.inputs import TransferInputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    import os
    return os.path.join(data_dir, request.param)


def _tx(spark, folder):
    rows = TransferInputs(spark, folder).transactions.collect()
    return [(r.delivery_id, r.publish_time.astimezone(timezone.utc), r.type, r.amount, r.nameOrig, r.nameDest)
            for r in rows]


def _us(t):
    return int(round(t.timestamp() * 1_000_000))


def test_sessions(spark, folder):
    rows = _tx(spark, folder)
    by = defaultdict(list)
    for d, t, ty, a, o, de in rows:
        if o is not None:
            by[o].append((_us(t), a))
    expected = Counter()
    gap = 1800 * 1_000_000
    for o, items in by.items():
        items.sort()
        start = last = items[0][0]
        n, amt = 0, 0.0
        for t, a in items:
            if t - last >= gap:
                expected[(o, start, last + gap, n)] += 1
                start, n = t, 0
            last = t
            n += 1
        expected[(o, start, last + gap, n)] += 1
    got = Counter((r.nameOrig, _us(r.session_start), _us(r.session_end), r.transfers)
                  for r in reports.account_sessions(spark, folder).collect())
    assert got == expected


def test_late_deliveries(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/transfer_messages.parquet").select(
        "delivery_id", "publish_time").orderBy("delivery_id").collect()
    expected, best = {}, None
    for r in rows:
        t = _us(r.publish_time)
        if best is not None and best - t > 60_000_000:
            expected[r.delivery_id] = (best - t) / 1e6
        best = t if best is None else max(best, t)
    got = {r.delivery_id: r.lateness_seconds for r in
           analytics.late_deliveries(spark.read.parquet(f"{sf001}/transfer_messages.parquet"), rows_per_range=997).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_interval_joins(spark, folder):
    rows = _tx(spark, folder)
    transfers = [r for r in rows if r[2] == "TRANSFER" and r[5] is not None]
    cashouts = [r for r in rows if r[2] == "CASH_OUT" and r[4] is not None]
    expected = {(t[0], c[0]) for t in transfers for c in cashouts
                if c[4] == t[5] and 0 < _us(c[1]) - _us(t[1]) <= 3600 * 1_000_000}
    got = {(r.transfer_delivery_id, r.cashout_delivery_id) for r in reports.cash_out_after_transfer(spark, folder).collect()}
    assert got == expected
    valid = [r for r in rows if r[4] is not None and r[5] is not None]
    by_orig = defaultdict(list)
    for y in valid:
        by_orig[y[4]].append(y)
    expected2 = {(x[0], y[0]) for x in valid if x[3] > 0 for y in by_orig[x[5]]
                 if y[5] != x[4] and 0 < _us(y[1]) - _us(x[1]) <= 86400 * 1_000_000 and y[3] >= 0.9 * x[3]}
    got2 = {(r.first_delivery_id, r.second_delivery_id) for r in reports.two_hop_flows(spark, folder).collect()}
    assert got2 == expected2


def test_windows_and_hours(spark, folder):
    rows = _tx(spark, folder)
    expected = Counter()
    for d, t, ty, a, o, de in rows:
        expected[(_us(t) // 500_000 * 500_000)] += 1
    got = {_us(r.window_start): r.n for r in reports.window_panes(spark, folder).collect()}
    assert got == dict(expected)
    hours = Counter((_us(t) // 3_600_000_000, ty) for d, t, ty, a, o, de in rows)
    got_h = {(_us(r.hour_start) // 3_600_000_000, r.type): r.transfers for r in reports.hourly_volume_by_type(spark, folder).collect()}
    assert got_h == dict(hours)
    sliding = Counter()
    for d, t, ty, a, o, de in rows:
        if o is None:
            continue
        q = _us(t) // 900_000_000
        for k in range(4):
            sliding[(o, q - k)] += 1
    got_s = {(r.nameOrig, _us(r.window_start) // 900_000_000): r.transfers
             for r in reports.transfer_velocity_sliding(spark, folder).collect()}
    assert got_s == dict(sliding)


def test_per_minute_law(spark, folder):
    out = reports.per_minute_message_counts(spark, folder).collect()
    assert all(r.deliveries == r.dropped + r.rejected + r.accepted for r in out)
    total = spark.read.parquet(f"{folder}/transfer_messages.parquet").count()
    assert sum(r.deliveries for r in out) == total


def test_daily_rollup_levels(spark, folder):
    out = reports.daily_volume_rollup(spark, folder).collect()
    total = [r for r in out if r.level == "all"]
    assert len(total) == 1
    assert total[0].transfers == sum(r.transfers for r in out if r.level == "day")
    assert total[0].transfers == sum(r.transfers for r in out if r.level == "day_type")
