"""Enrichment, unmatched reasons and paths against a plain-Python model."""

import hashlib
import json
import os
from collections import Counter

import duckdb
import pytest

from remitflow.plans import pipeline
from remitflow.plans.inputs import TransferInputs
from tests import model


def _model(folder):
    con = duckdb.connect()
    cust, acct = {}, {}
    for (line,) in con.sql(f"SELECT line FROM '{folder}/customer_lines.parquet'").fetchall():
        c = model.split_line(line)
        if len(c) >= 2:
            cust[c[0]] = c[1]
    for (line,) in con.sql(f"SELECT line FROM '{folder}/account_lines.parquet'").fetchall():
        c = model.split_line(line)
        if len(c) >= 4:
            acct[c[0]] = c[1:4]
    rows = [dict(delivery_id=r[0], attributes=r[1], payload=r[2]) for r in con.sql(
        f"SELECT delivery_id, attributes, payload FROM '{folder}/transfer_messages.parquet'").fetchall()]
    enriched, unmatched, paths = {}, {}, {}
    for r in model.keep(rows):
        reason, rec = model.parse(model.decode(r["payload"]))
        if reason:
            continue
        o, d = rec["nameOrig"], rec["nameDest"]
        a6 = model.amount6(rec["amount"])
        why = ("orig_account" if o not in acct else "dest_account" if d not in acct
               else "orig_owner" if acct[o][0] not in cust else "dest_owner" if acct[d][0] not in cust
               else "bad_amount" if a6 is None else None)
        if why:
            unmatched[r["delivery_id"]] = why
            continue
        values = [acct[o][0], cust[acct[o][0]], o, acct[o][1], acct[o][2], format(a6, "f"),
                  d, acct[d][1], acct[d][2], acct[d][0], cust[acct[d][0]]]
        pid = hashlib.sha256(json.dumps(values, ensure_ascii=False, separators=(",", ":")).encode()).hexdigest()
        enriched[r["delivery_id"]] = pid
        paths[pid] = values
    return enriched, unmatched, paths


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_model(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    enriched, unmatched, paths = _model(folder)
    inp = TransferInputs(spark, folder)
    got_unmatched = {r.delivery_id: r.reason for r in inp.unmatched.collect()}
    assert got_unmatched == unmatched
    assert {r.delivery_id for r in inp.enriched.collect()} == set(enriched)
    got_paths = {r.path_id: r for r in pipeline.transfer_paths(spark, folder).collect()}
    assert set(got_paths) == set(paths)
    recon = pipeline.reconcile_graph_with_table(spark, folder)
    stored = {r.path_id for r in spark.read.parquet(f"{folder}/graph_paths.parquet").collect()}
    expected = Counter((d, p) for d, p in enriched.items() if p not in stored)
    assert Counter((r.delivery_id, r.path_id) for r in recon.collect()) == expected
    built = pipeline.build_transfer_graph(spark, folder)
    assert built.count() == len(stored | set(paths))


def _quote(text):
    return text.replace("\\", "\\\\").replace("'", "\\'")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_layouts_and_statements_against_model(spark, data_dir, which):
    from remitflow.plans import pipeline as P
    folder = os.path.join(data_dir, which)
    _, _, paths = _model(folder)
    nodes, edges = set(), set()
    for v in paths.values():
        oc, on, oa, ocd, oe, amt, da, dcd, de, dc, dn = v
        nodes |= {("Customer", oc, on, None, None, None), ("Customer", dc, dn, None, None, None),
                  ("Account", None, None, oa, ocd, oe), ("Account", None, None, da, dcd, de)}
        a = float(amt)
        edges |= {("OWNS", oc, on, None, None, None, oa, ocd, oe, None),
                  ("OWNS", dc, dn, None, None, None, da, dcd, de, None),
                  ("TRANSFER_TO", None, None, oa, ocd, oe, da, dcd, de, a)}
    got_nodes = {tuple(r) for r in P.graph_nodes_entity(spark, folder).collect()}
    assert got_nodes == nodes
    got_edges = {tuple(r) for r in P.graph_edges_entity(spark, folder).collect()}
    assert got_edges == edges
    expected = {}
    for pid, v in paths.items():
        q = [_quote(x) for x in v]
        expected[pid] = (
            f"MERGE (custA:Customer {{custId:'{q[0]}',name:'{q[1]}'}})-[:OWNS]->(acctA:Account "
            f"{{accountNumber:'{q[2]}', cardNumber:'{q[3]}' , expiration:'{q[4]}'}})-[r:TRANSFER_TO "
            f"{{amount:{v[5]}}}]->(acctB:Account {{accountNumber:'{q[6]}', cardNumber:'{q[7]}' , "
            f"expiration:'{q[8]}'}})<-[:OWNS]-(custB:Customer {{custId:'{q[9]}',name:'{q[10]}'}})")
    got = {r.path_id: r.statement for r in P.export_path_statements(spark, folder).collect()}
    assert got == expected
    assert P.graph_nodes_path(spark, folder).count() == 4 * len(paths)
    assert P.graph_edges_path(spark, folder).count() == 3 * len(paths)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_account_transfers_and_backfill_against_model(spark, data_dir, which):
    from remitflow.plans import pipeline as P
    folder = os.path.join(data_dir, which)
    con = duckdb.connect()
    rows = [dict(delivery_id=r[0], attributes=r[1], payload=r[2]) for r in con.sql(
        f"SELECT delivery_id, attributes, payload FROM '{folder}/transfer_messages.parquet'").fetchall()]
    expected = set()
    for r in model.keep(rows):
        reason, rec = model.parse(model.decode(r["payload"]))
        if reason or rec["nameOrig"] is None or rec["nameDest"] is None:
            continue
        a6 = model.amount6(rec["amount"])
        if a6 is not None:
            expected.add((rec["nameOrig"], rec["nameDest"], float(a6)))
    got = {(r.src, r.dst, r.amount) for r in P.account_transfers(spark, folder).collect()}
    assert got == expected

    cust, acct = {}, {}
    for (line,) in con.sql(f"SELECT line FROM '{folder}/customer_lines.parquet'").fetchall():
        c = model.split_line(line)
        if len(c) >= 2:
            cust[c[0]] = c[1]
    for (line,) in con.sql(f"SELECT line FROM '{folder}/account_lines.parquet'").fetchall():
        c = model.split_line(line)
        if len(c) >= 4:
            acct[c[0]] = c[1:4]
    stored = {r[0] for r in con.sql(f"SELECT path_id FROM '{folder}/graph_paths.parquet'").fetchall()}
    new = set()
    for o, d, amount in con.sql(f"SELECT nameOrig, nameDest, amount FROM '{folder}/landed_transfers.parquet'").fetchall():
        a6 = model.amount6(amount)
        if o in acct and d in acct and acct[o][0] in cust and acct[d][0] in cust and a6 is not None:
            values = [acct[o][0], cust[acct[o][0]], o, acct[o][1], acct[o][2], format(a6, "f"),
                      d, acct[d][1], acct[d][2], acct[d][0], cust[acct[d][0]]]
            new.add(hashlib.sha256(json.dumps(values, ensure_ascii=False, separators=(",", ":")).encode()).hexdigest())
    got_ids = [r.path_id for r in P.backfill_graph_from_history(spark, folder).collect()]
    assert len(got_ids) == len(set(got_ids))
    assert set(got_ids) == stored | new
