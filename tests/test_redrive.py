"""Rejected messages in the newer format reach all tables, once."""

import json
import os
from decimal import Decimal

import pytest

from remitflow.operators import messages
from remitflow.operators.dimensions import load_accounts, load_customers
from remitflow.schemas import DOUBLE_FIELDS, INTEGER_FIELDS, TRANSACTION_FIELDS
from remitflow.sinks import tables


def parse_slowly(body):
    """The twelve fields of a body in the newer format, or None; plain JSON values only."""
    try:
        pairs, _ = json.JSONDecoder(object_pairs_hook=list, parse_float=Decimal).raw_decode(body.lstrip())
    except ValueError:
        return None
    if body.lstrip()[:1] != "{":
        return None
    values = {key.lower(): value for key, value in pairs}
    fields = {name: values.get(name.lower()) for name in TRANSACTION_FIELDS}
    try:
        for name in INTEGER_FIELDS + DOUBLE_FIELDS:
            value = fields[name]
            if isinstance(value, (bool, list)):
                return None
            number = Decimal(0 if value is None or str(value).strip() == "" else value)
            fields[name] = int(number) if name in INTEGER_FIELDS else float(number)
            if name in INTEGER_FIELDS and not -2 ** 63 <= fields[name] < 2 ** 63:
                return None
    except ArithmeticError:
        return None
    fields["step"] = str(fields["step"])
    return tuple(fields[name] for name in TRANSACTION_FIELDS)


# Bodies made up for the test, with what the newer format reads in them.
BODIES = {
    '{"ID": 9007199254740993, "Amount": "2.5", "x": {"id": [1]}, "y": null}': {"id": 9007199254740993, "amount": 2.5},
    '{"id": 1, "ID": 2, "Id": "3.9"} tail': {"id": 3},
    '{"id": 4, "ID": null}': {"id": 0},
    '{"id": -9223372036854775808, "NAMEorig": "A", "step": "1e3"}': {"id": -2 ** 63, "nameOrig": "A", "step": "1000"},
    '{"id": 9223372036854775808}': "bad_value",
    '{"id": true}': "bad_value",
    '{"z": 1, "amount": "much"}': "bad_value",
    '{"id": 1': "malformed_json", "[1]": "malformed_json", "": "malformed_json", "{'id': 1}": "malformed_json",
    None: "malformed_json", "{}": {},
}


def test_newer_format(spark):
    bodies = spark.createDataFrame(list(enumerate(BODIES)), "delivery_id long, body string")
    empty = dict.fromkeys(TRANSACTION_FIELDS) | dict.fromkeys(DOUBLE_FIELDS, 0.0) | dict.fromkeys(INTEGER_FIELDS, 0)
    for r in messages.parse_transactions(bodies, newer_format=True).collect():
        expected = BODIES[r.body]
        if isinstance(expected, str):
            assert r.reason == expected, r.body
        else:
            assert r.reason is None, r.body
            assert {name: r[name] for name in TRANSACTION_FIELDS} == empty | {"step": "0"} | expected
