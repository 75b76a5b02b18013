"""Dimension extracts: splitting, rejects and the unique-key check."""

import pytest

from remitflow.operators import dimensions
from tests.helpers import lines_df


def test_customer_lines(spark):
    # Extract lines made up for the test.
    lines = ["C4,Cy", "C5,,x", "C6,", "", 'C7,"Doe, Jo",x', "customer_id,customer_name", "C8,Bo\r"]
    parsed = {r.line_id: r for r in dimensions.parse_customer_lines(lines_df(spark, lines)).collect()}
    assert parsed[1].customer_name == "Cy" and parsed[1].reason is None
    assert parsed[2].customer_name == ""
    assert parsed[3].reason == "too_few_fields"
    assert parsed[4].reason == "too_few_fields"
    assert parsed[5].customer_name == '"Doe'
    assert parsed[6].customer_id == "customer_id"
    assert parsed[7].customer_name == "Bo\r"


def test_account_lines(spark):
    lines = ["A6,C1,0006,", "A1, C1,0000 0001,13/29,extra", "﻿account_number,customer_id,a,b"]
    parsed = {r.line_id: r for r in dimensions.parse_account_lines(lines_df(spark, lines)).collect()}
    assert parsed[1].reason == "too_few_fields"
    assert parsed[2].customer_id == " C1" and parsed[2].card_number == "0000 0001"
    assert parsed[3].account_number == "﻿account_number"


def test_repeated_key_fails_before_output(spark):
    with pytest.raises(dimensions.DuplicateKeyError):
        dimensions.load_customers(lines_df(spark, ["C1,Ada", "C1,Other"]))


def test_accepted_plus_rejected_is_input(spark, sf001):
    from remitflow.plans.inputs import TransferInputs
    inp = TransferInputs(spark, sf001)
    for lines, parse in ((inp.customer_lines, dimensions.parse_customer_lines),
                         (inp.account_lines, dimensions.parse_account_lines)):
        parsed = parse(lines)
        assert parsed.count() == lines.count()
        ok = parsed.filter("reason IS NULL").count()
        bad = dimensions.rejected_lines(parsed, "x").count()
        assert ok + bad == lines.count()
