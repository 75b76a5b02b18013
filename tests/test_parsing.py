"""Message decoding, deduplication and JSON binding."""

import json

import duckdb

from remitflow.operators import messages
from tests import model
from tests.helpers import messages_df


def _parse_one(spark, body):
    df = messages.parse_transactions(messages.decode_payload(messages_df(spark, [("m", 0, body)])))
    return df.collect()[0]


def test_edge_bodies(spark):
    # Bodies made up for the test, one per rule of the transfer format.
    cases = {
        "{}": (None, {"id": 0, "amount": 0.0, "type": None}),
        '{"id":null}': (None, {"id": 0}),
        '{"id":"7","amount":"2.5"}': (None, {"id": 7, "amount": 2.5}),
        '{"id":1.9}': (None, {"id": 1}),
        '{"id":-1.9}': (None, {"id": -1}),
        '{"id":1} junk': (None, {"id": 1}),
        '{"id":1,"id":2}': (None, {"id": 2}),
        '{"step":" "}': (None, {"step": "0"}),
        '{"id":3000000000}': ("bad_value", {}),
        '{"id":true}': ("bad_value", {}),
        '{"amount":"abc"}': ("bad_value", {}),
        '{"amount":"12f"}': ("bad_value", {}),
        '{"amount":"3d"}': ("bad_value", {}),
        '{"amount":"0x1p3"}': ("bad_value", {}),
        '{"amount":"-.5e1"}': (None, {"amount": -5.0}),
        '{"ID":1}': ("unknown_field", {}),
        '{"id":1,"x":2}': ("unknown_field", {}),
        "null": ("malformed_json", {}),
        '[{"id":1}]': ("malformed_json", {}),
        '{"id":1': ("malformed_json", {}),
        "{'id':1}": ("malformed_json", {}),
        "": ("malformed_json", {}),
    }
    for body, (reason, fields) in cases.items():
        row = _parse_one(spark, body)
        assert row.reason == reason, body
        for name, value in fields.items():
            assert row[name] == value, (body, name)


def test_invalid_utf8_replaced(spark):
    row = messages.decode_payload(messages_df(spark, [("m", 0, bytes([0x41, 0xFF, 0x42]))])).collect()[0]
    assert row.body == "A�B"


def test_dedup_keeps_smallest_delivery_and_all_without_id(spark):
    df = messages_df(spark, [("a", 0, "{}"), ("a", 5, "{}"), (None, 1, "{}"), (None, 2, "{}"), (False, 3, "{}")])
    kept = sorted(r.delivery_id for r in messages.kept_deliveries(df).collect())
    assert kept == [1, 3, 4, 5]


def _compare_with_model(spark, folder):
    from remitflow.plans.inputs import TransferInputs
    rows = [dict(delivery_id=r[0], attributes=r[1], payload=r[2]) for r in duckdb.sql(
        f"SELECT delivery_id, attributes, payload FROM '{folder}/transfer_messages.parquet'").fetchall()]
    expected = {r["delivery_id"]: model.parse(model.decode(r["payload"])) for r in model.keep(rows)}
    got = {r.delivery_id: r for r in TransferInputs(spark, folder).parsed.collect()}
    assert set(expected) == set(got)
    for key, (reason, rec) in expected.items():
        row = got[key]
        assert row.reason == reason, (key, row.body)
        if rec is not None:
            for name in model.FIELDS:
                a, b = rec[name], row[name]
                if isinstance(a, float) and a != a:
                    assert b != b
                else:
                    assert a == b, (key, name, a, b)


def test_parse_matches_model_on_whole_tables(spark, sf001):
    _compare_with_model(spark, sf001)


def test_parse_matches_model_on_odd_rows(spark, odd_dir):
    _compare_with_model(spark, odd_dir)


def test_json_model_sanity():
    assert model.parse(json.dumps({"id": 5}))[1]["id"] == 5
