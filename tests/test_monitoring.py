"""Monitoring and per-account queries against plain-Python versions over
whole tables (sf0.01 and the odd-row copy)."""

import math
import os
import statistics
from collections import Counter, defaultdict
from datetime import timezone

import duckdb
import pytest

from remitflow.plans import reports
from tests import model


def _load(folder):
    con = duckdb.connect()
    msgs = [dict(delivery_id=r[0], publish_time=r[1], attributes=r[2], payload=r[3]) for r in con.sql(
        f"SELECT delivery_id, publish_time, attributes, payload FROM '{folder}/transfer_messages.parquet'").fetchall()]
    kept = model.keep(msgs)
    parsed = []
    for r in kept:
        reason, rec = model.parse(model.decode(r["payload"]))
        parsed.append((r, reason, rec))
    cust, acct = {}, {}
    lines = {}
    for table, need in (("customer_lines", 2), ("account_lines", 4)):
        rows = con.sql(f"SELECT line FROM '{folder}/{table}.parquet'").fetchall()
        lines[table] = (len(rows), sum(1 for (line,) in rows if len(model.split_line(line)) < need))
        for (line,) in rows:
            c = model.split_line(line)
            if len(c) >= need:
                if table == "customer_lines":
                    cust[c[0]] = c[1]
                else:
                    acct[c[0]] = c[1]
    return msgs, kept, parsed, cust, acct, lines


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, _load(folder)


def test_redelivery_stats(spark, case):
    folder, (msgs, kept, *_rest) = case
    def origin(r):
        return r["attributes"]["origin"] if r["attributes"] else None
    expected = defaultdict(lambda: [0, set(), 0, 0])
    for r in msgs:
        e = expected[origin(r)]
        e[0] += 1
        mid = r["attributes"]["id"] if r["attributes"] else None
        if mid is None:
            e[3] += 1
        else:
            e[1].add(mid)
    kept_per = Counter(origin(r) for r in kept)
    got = {r.origin: (r.deliveries, r.distinct_ids, r.dropped, r.without_id)
           for r in reports.redelivery_stats(spark, folder).collect()}
    assert got == {o: (e[0], len(e[1]), e[0] - kept_per[o], e[3]) for o, e in expected.items()}


def test_reason_counts(spark, case):
    folder, (msgs, kept, parsed, cust, acct, lines) = case
    expected = {}
    for table in ("customer_lines", "account_lines"):
        total, bad = lines[table]
        if bad:
            expected[(table, "too_few_fields")] = (bad, bad / total)
    reasons = Counter(reason for _, reason, _ in parsed if reason)
    for reason, n in reasons.items():
        expected[("transfer_messages", reason)] = (n, n / len(kept))
    got = {(r.source, r.reason): (r.rejected, r.share) for r in reports.reject_reason_counts(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, (n, share) in expected.items():
        assert got[k][0] == n and math.isclose(got[k][1], share)

    unmatched = defaultdict(lambda: [0, set()])
    for _, reason, rec in parsed:
        if reason:
            continue
        o, d = rec["nameOrig"], rec["nameDest"]
        why = ("orig_account" if o not in acct else "dest_account" if d not in acct
               else "orig_owner" if acct[o] not in cust else "dest_owner" if acct[d] not in cust
               else "bad_amount" if model.amount6(rec["amount"]) is None else None)
        if why:
            unmatched[why][0] += 1
            fault = d if why in ("dest_account", "dest_owner") else o
            if fault is not None:
                unmatched[why][1].add(fault)
    got_u = {r.reason: (r.transfers, r.accounts) for r in reports.unmatched_reason_counts(spark, folder).collect()}
    assert got_u == {k: (v[0], len(v[1])) for k, v in unmatched.items()}


def test_dormant_accounts(spark, case):
    folder, (msgs, kept, parsed, cust, acct, lines) = case
    used = set()
    for _, reason, rec in parsed:
        if not reason:
            used.update(x for x in (rec["nameOrig"], rec["nameDest"]) if x is not None)
    got = {r.account_number for r in reports.dormant_accounts(spark, folder).collect()}
    assert got == {a for a in acct if a not in used}


def _accepted(parsed):
    return [(r["delivery_id"], r["publish_time"].astimezone(timezone.utc), rec)
            for r, reason, rec in parsed if not reason]


def test_fan_out_and_in(spark, case):
    folder, (msgs, kept, parsed, *_rest) = case
    outs, ins = defaultdict(lambda: [set(), 0]), defaultdict(lambda: [set(), 0])
    for _, t, rec in _accepted(parsed):
        o, d = rec["nameOrig"], rec["nameDest"]
        if o is None or d is None:
            continue
        hour = int(t.timestamp()) // 3600
        outs[(o, hour)][0].add(d)
        outs[(o, hour)][1] += 1
        ins[(d, hour)][0].add(o)
        ins[(d, hour)][1] += 1
    got_out = {(r.nameOrig, int(r.hour_start.timestamp()) // 3600): (r.distinct_dests, r.transfers)
               for r in reports.fan_out_accounts(spark, folder).collect()}
    assert got_out == {k: (len(v[0]), v[1]) for k, v in outs.items() if len(v[0]) >= 10}
    got_in = {(r.nameDest, int(r.hour_start.timestamp()) // 3600): (r.distinct_origins, r.transfers)
              for r in reports.fan_in_accounts(spark, folder).collect()}
    assert got_in == {k: (len(v[0]), v[1]) for k, v in ins.items() if len(v[0]) >= 10}


def test_amount_outliers(spark, case):
    folder, (msgs, kept, parsed, *_rest) = case
    per = defaultdict(list)
    for d, _, rec in _accepted(parsed):
        if rec["nameOrig"] is not None:
            per[rec["nameOrig"]].append((d, rec["amount"]))
    expected = set()
    for acct, rows in per.items():
        if len(rows) < 5:
            continue
        amounts = [a for _, a in rows]
        if any(math.isinf(a) or math.isnan(a) or abs(a) > 1e100 for a in amounts):
            continue
        mean = statistics.fmean(amounts)
        sd = statistics.pstdev(amounts)
        expected.update(d for d, a in rows if a > mean + 3 * sd and not math.isclose(a, mean + 3 * sd))
    got = {r.delivery_id for r in reports.amount_outliers_per_account(spark, folder).collect()
           if all(abs(a) <= 1e100 for a in [r.amount, r.mean])}
    assert expected <= got
    assert len(got - expected) <= 2


def test_pair_totals_and_top_customers(spark, case):
    folder, (msgs, kept, parsed, cust, acct, lines) = case
    pairs = defaultdict(lambda: [0, 0.0, None, None])
    sent = defaultdict(lambda: [0, 0.0])
    for _, t, rec in _accepted(parsed):
        o, d = rec["nameOrig"], rec["nameDest"]
        if o is not None and d is not None:
            p = pairs[(o, d)]
            p[0] += 1
            p[1] += rec["amount"]
            p[2] = t if p[2] is None else min(p[2], t)
            p[3] = t if p[3] is None else max(p[3], t)
        if (o in acct and d in acct and acct[o] in cust and acct[d] in cust
                and model.amount6(rec["amount"]) is not None):
            sent[acct[o]][0] += 1
            sent[acct[o]][1] += rec["amount"]
    def utc(t):
        return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)

    got = {(r.nameOrig, r.nameDest): (r.transfers, utc(r.first_seen), utc(r.last_seen))
           for r in reports.account_pair_totals(spark, folder).collect()}
    assert got == {k: (v[0], v[2], v[3]) for k, v in pairs.items()}
    ranked = sorted(sent.items(), key=lambda kv: (-kv[1][1], kv[0].encode()))[:50]
    top = reports.top_customers_by_sent(spark, folder).orderBy("rank").collect()
    assert [r.customer_id for r in top] == [k for k, _ in ranked]
    assert [r.customer_name for r in top] == [cust[k] for k, _ in ranked]
