"""Versioned-table replacement and batch-partitioned writes."""

import os
import tempfile

from remitflow.sinks import tables
from remitflow.schemas import REJECTED_SCHEMA


def test_newest_committed_version_is_current(spark):
    root = tempfile.mkdtemp(prefix="run-")
    tables.replace_atomically(spark.createDataFrame([(1,)], "x int"), root)
    tables.replace_atomically(spark.createDataFrame([(2,), (3,)], "x int"), root)
    # A version still being written (no commit marker yet) is not visible.
    os.makedirs(os.path.join(root, "v-999999999999999-unfinished"))
    assert sorted(r.x for r in tables.read_current(spark, root).collect()) == [2, 3]


def test_batch_rewrite_replaces_only_its_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    tables.create_if_missing(spark, path, REJECTED_SCHEMA)
    row = [("s", 1, "raw", "r")]
    tables.write_batch(spark.createDataFrame(row, REJECTED_SCHEMA), path, 0)
    tables.write_batch(spark.createDataFrame(row * 2, REJECTED_SCHEMA), path, 1)
    tables.write_batch(spark.createDataFrame(row * 2, REJECTED_SCHEMA), path, 1)
    assert tables.read_batches(spark, path, REJECTED_SCHEMA).count() == 3
    assert tables.read_batches(spark, path, REJECTED_SCHEMA, before=1).count() == 1


def test_command_line_runs_a_query(spark, data_dir):
    from remitflow.__main__ import find_query, main
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "result")
    main(["top_senders", os.path.join(data_dir, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
    assert find_query("transfer_paths").__name__ == "transfer_paths"
