"""Deduplication within a horizon against a plain-Python version, however the stream is batched."""

from collections import defaultdict

import pytest

from remitflow.operators.messages import kept_deliveries
from remitflow.session import scratch_dir
from remitflow.streaming import dedup
from remitflow.streaming.dedup import deduplicate_stream
from tests.helpers import messages_df

HOUR = 3_600_000


def _expected(rows, hours):
    earlier, kept = defaultdict(list), set()
    for delivery, (mid, ms, _) in enumerate(rows, 1):
        if mid in (None, False) or all(abs(ms - t) > hours * HOUR for t in earlier[mid]):
            kept.add(delivery)
        earlier[mid].append(ms)
    return kept


@pytest.mark.parametrize("steps", [1, 3])
def test_horizon(spark, steps):
    # Deliveries made up for the test: exactly at the horizon, just beyond it, late, chained, without id.
    times = [0, 2 * HOUR, 4 * HOUR, 4 * HOUR + 1, 9 * HOUR, 7 * HOUR - 1, 5 * HOUR, 20 * HOUR, 18 * HOUR]
    rows = [(mid, t + shift, "{}") for t in times for mid, shift in (("a", 0), ("b", HOUR // 2), (None, 0), (False, 0))]
    messages, root = messages_df(spark, rows), scratch_dir(spark, "dedup-test")
    size = -(-len(rows) // steps)
    for i in range(steps):  # every call goes on where the last one stopped
        part = messages.filter(f"delivery_id > {i * size} AND delivery_id <= {(i + 1) * size}")
        part.coalesce(1).write.mode("append").parquet(f"{root}/incoming")
        out = deduplicate_stream(spark, f"{root}/incoming", root, 2)
    got = [r.delivery_id for r in out.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, 2)


@pytest.mark.parametrize("limit", [2, 10_000])
def test_only_the_buckets_nearby_are_read(spark, monkeypatch, limit):
    monkeypatch.setattr(dedup, "MAX_NAMED_BUCKETS", limit)
    path = f"{scratch_dir(spark, 'buckets')}/seen"
    spark.range(50).selectExpr("id AS delivery_id", "id AS bucket").write.partitionBy("bucket").parquet(path)
    stored = spark.read.schema("delivery_id long, bucket long").parquet(path)
    found = dedup.buckets_near(stored, spark.createDataFrame([(7,), (7,), (20,)], "bucket long"))
    assert sorted(r.delivery_id for r in found.collect()) == [6, 7, 8, 19, 20, 21]
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert ("bucket" in scan.split("PartitionFilters: [")[1].split("]")[0] and " IN " in scan) == (limit > 6)
