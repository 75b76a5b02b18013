"""Jobs that write tables: what they leave behind, and what a rerun adds."""

import tempfile

import pytest

from remitflow.plans import models, pipeline
from remitflow.plans.inputs import TransferInputs
from remitflow.sinks import tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def write_lines(spark, folder, lines):
    rows = [(i, "extract", line) for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "line_id long, source_file string, line string")
    frame.write.parquet(f"{folder}/customer_lines.parquet")
    frame.limit(0).write.parquet(f"{folder}/account_lines.parquet")


def test_dimension_and_rejects_are_written(spark):
    folder, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    write_lines(spark, folder, ["C1,Ann,Road 1", "C2,\r", "C3,Bo,,\r", "C4,Bo,,", "C5,,", ""])
    pipeline.load_customers(spark, folder, root)
    found = {tuple(r) for r in spark.read.parquet(f"{root}/customer").collect()}
    assert found == {("C1", "Ann"), ("C2", "\r"), ("C3", "Bo"), ("C4", "Bo")}
    rejected = spark.read.parquet(f"{root}/customer_rejected").collect()
    assert {(r.record_id, r.reason) for r in rejected} == {(4, "too_few_fields"), (5, "too_few_fields")}


def test_repeated_key_leaves_no_dimension(spark):
    folder, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    write_lines(spark, folder, ["C1,Ann", "C1,Bo"])
    with pytest.raises(Exception, match="C1|repeated|more than once"):
        pipeline.load_customers(spark, folder, root)
    assert not tables.files.exists(spark, f"{root}/customer")


def test_quarantine_tables_hold_what_the_jobs_return(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    pipeline.rejected_records(spark, sf001, root)
    pipeline.unmatched_transactions(spark, sf001, root)
    inp = TransferInputs(spark, sf001)
    assert same(spark.read.parquet(f"{root}/unmatched"), inp.unmatched)
    assert spark.read.parquet(f"{root}/rejected").count() > 0


def test_backfill_again_adds_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    first = pipeline.backfill_graph_from_history(spark, sf001, root).count()
    again = pipeline.backfill_graph_from_history(spark, sf001, root)
    assert again.count() == first == again.select("path_id").distinct().count()
    assert first > TransferInputs(spark, sf001).stored_paths.count()


def test_sample_does_not_depend_on_splits(spark, sf001):
    rows = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in "64k", "128m":
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows.append(sorted(map(str, models.sampled_transfers_by_type(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows[0] == rows[1] and rows[0]
