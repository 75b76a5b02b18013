"""Merged batches read like the batches they replace, and retries empty the set-aside table."""

import json
import os
import re

import pytest

from remitflow.operators.dimensions import load_accounts, load_customers
from remitflow.schemas import RECOVERED_SCHEMA as ROWS
from remitflow.session import scratch_dir
from remitflow.sinks import tables


def write(spark, path, batch, ids):
    tables.write_batch(spark.createDataFrame([(i, i, "r", f"p{i}") for i in ids], ROWS), path, batch)


def ids(df):
    return sorted(r.id for r in df.collect())


@pytest.mark.parametrize("small", [0, 128 << 20])
def test_merged_batches_keep_their_rows(spark, monkeypatch, small):
    monkeypatch.setattr(tables, "SMALL_SEGMENT_BYTES", small)
    path, expected = f"{scratch_dir(spark, 'merge')}/rows", []
    tables.create_if_missing(spark, path, ROWS)
    for batch in range(8):
        new = [batch] * 2 + list(range(100 * batch, 100 * batch + 40 - 5 * batch))  # repeats stay
        write(spark, path, batch, new)
        assert tables.merge_batches(spark, path, ROWS, batch - 1) is True  # the last one isn't finished
        expected += new
        assert ids(tables.read_batches(spark, path, ROWS)) == sorted(expected)
        assert len(tables.segments(spark, path)) <= (4 if small == 0 else 1)
    write(spark, path, 7, [1])  # the unfinished batch runs again
    assert tables.merge_batches(spark, path, ROWS, 7)
    assert not tables.merge_batches(spark, path, ROWS, 7)
    assert len(ids(tables.read_batches(spark, path, ROWS))) == len(expected) - len(new) + 1


def test_lookup_opens_only_the_buckets_of_its_keys(spark, monkeypatch):
    monkeypatch.setattr(tables, "KEYS_PER_BUCKET", 10)
    path = f"{scratch_dir(spark, 'buckets')}/rows"
    write(spark, path, 0, range(300))
    tables.merge_batches(spark, path, ROWS, 0, key="path_id")
    wanted = spark.createDataFrame([("p5",), ("p77",), ("absent",)], "path_id string")
    found = tables.read_batches(spark, path, ROWS, keys=wanted)
    assert {5, 77} <= set(ids(found)) and found.count() < 60
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "bucket" in filters and 1 <= len(found.inputFiles()) <= 30


def transfer(number, orig, dest, amount=5):
    """A made-up transfer."""
    return f"m{number}", number, json.dumps({"id": number, "amount": amount, "nameOrig": orig, "nameDest": dest})
