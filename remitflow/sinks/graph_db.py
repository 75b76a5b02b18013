"""Batched, transactional writes of new paths to an external graph database.

``write_paths`` runs on the executors with ``mapInPandas``: each partition
opens one connection from a caller-supplied factory, sends its paths in
batches of ``batch_size`` as one parameterised whole-path merge per batch
(``UNWIND $rows AS row MERGE ...``), and yields one outcome row per batch.
Paths are distinct, so partitions never race on the same path. Statement
text and card numbers are never logged.

``deliver_paths`` keeps a ledger of what the database has confirmed and sends
the rest again, so that refused and unanswered writes are made up for.

A connection is any object with ``run(statement, rows)`` that commits the
batch in one transaction (raising on failure) and ``close()``.
"""

from __future__ import annotations

import json
import os
import sys
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow.schemas import PATH_VALUE_COLUMNS
from remitflow.sinks import tables

# Parameterised whole-path merge for a batch of rows.
UNWIND_PATH_MERGE = (
    "UNWIND $rows AS row "
    "MERGE (custA:Customer {custId: row.orig_customer_id, name: row.orig_name})"
    "-[:OWNS]->(acctA:Account {accountNumber: row.orig_account, cardNumber: row.orig_card, "
    "expiration: row.orig_expiration})-[r:TRANSFER_TO {amount: row.amount}]->"
    "(acctB:Account {accountNumber: row.dest_account, cardNumber: row.dest_card, "
    "expiration: row.dest_expiration})<-[:OWNS]-"
    "(custB:Customer {custId: row.dest_customer_id, name: row.dest_name})"
)

LEDGER_SCHEMA = T.StructType([
    T.StructField("path_id", T.StringType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("error", T.StringType()),
])
OUTCOME_SCHEMA = "partition_id int, batch_no int, rows long, status string, error string"

# Ship this module's classes to executors by value, so the writer runs
# where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingConnection:
    """A stand-in connection that appends each committed batch as JSON lines
    to a file in ``folder`` (one file per connection). For tests and dry
    runs where no graph database is reachable."""

    def __init__(self, folder: str):
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"batches-{uuid.uuid4().hex}.jsonl")

    def run(self, statement: str, rows: list[dict]) -> None:
        with open(self.path, "a", encoding="utf-8") as out:
            out.write(json.dumps({"statement": statement, "rows": rows}, ensure_ascii=False) + "\n")

    def close(self) -> None:
        pass


class RecordingConnectionFactory:
    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self) -> RecordingConnection:
        return RecordingConnection(self.folder)


def _send(batches: Iterator[pd.DataFrame], connect: Callable[[], object], statement: str,
          batch_size: int) -> Iterator[tuple[pd.DataFrame, str | None]]:
    """Send rows in transactions of up to ``batch_size``; yield the rows of each with its error, if any.

    After an error the next transaction gets a new connection.
    """
    conn = None
    try:
        for pdf in batches:
            for i in range(0, len(pdf), batch_size):
                rows = pdf.iloc[i:i + batch_size]
                try:
                    conn = conn or connect()
                    conn.run(statement, rows[PATH_VALUE_COLUMNS].to_dict("records"))
                    yield rows, None
                except Exception as exc:
                    if conn is not None:
                        conn.close()
                        conn = None
                    yield rows, type(exc).__name__
    finally:
        if conn is not None:
            conn.close()


def write_paths(paths: DataFrame, connect: Callable[[], object], batch_size: int = 500,
                statement: str = UNWIND_PATH_MERGE) -> DataFrame:
    """Send ``paths`` in batched transactions; return one outcome row per batch.

    The returned DataFrame is lazy: the writes happen each time it is
    evaluated, so evaluate it once, with ``run_writes``. A failed batch is
    reported with ``status='failed'``; ``run_writes`` fails the job then.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        outcomes = [(pid, n, len(rows), "failed" if error else "committed", error)
                    for n, (rows, error) in enumerate(_send(batches, connect, statement, batch_size))]
        yield pd.DataFrame(outcomes, columns=["partition_id", "batch_no", "rows", "status", "error"])

    return paths.select(*PATH_VALUE_COLUMNS).mapInPandas(send, OUTCOME_SCHEMA)


def deliver_paths(paths: DataFrame, connect: Callable[[], object], ledger: str, batch_size: int = 500,
                  max_failures: int = 3, statement: str = UNWIND_PATH_MERGE,
                  writers: int | None = None) -> DataFrame:
    """Send those of ``paths (path_id, ...)`` that the database isn't known to hold, until it holds all.

    The table at ``ledger`` records every transaction that was answered: a row
    for each path in it, with the ``attempt`` and the ``error`` (NULL if it was
    stored). Paths without a stored row are sent again. The database may hold
    some of them after all; a merge of a whole path that exists changes nothing.
    An attempt is recorded as a whole or, if the job stops, not at all.

    Paths are dealt to ``writers`` tasks by their ids, in every attempt alike, so
    one path is always sent by the task of one number (``spark.sql.shuffle.partitions``
    tasks if not given).

    Fails after ``max_failures`` attempts in a row that stored nothing; the next
    call goes on where this one stopped. Returns the ledger.
    """
    spark, failures = paths.sparkSession, 0
    writers = writers or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables.create_if_missing(spark, ledger, LEDGER_SCHEMA)

    def send(attempt: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows, error in _send(batches, connect, statement, batch_size):
                yield pd.DataFrame({"path_id": rows["path_id"], "attempt": attempt, "error": error})
        return run

    while True:
        stored = tables.read_batches(spark, ledger, LEDGER_SCHEMA).filter(F.col("error").isNull())
        missing = paths.select("path_id", *PATH_VALUE_COLUMNS).join(stored.select("path_id"), "path_id", "left_anti")
        if missing.isEmpty():
            return tables.read_batches(spark, ledger, LEDGER_SCHEMA)
        if failures == max_failures:
            raise ConnectionError(f"the graph database stored nothing in {failures} attempts")
        attempt = tables.last_batch(spark, ledger) + 1
        tables.write_batch(missing.repartition(writers, "path_id").mapInPandas(send(attempt), LEDGER_SCHEMA), ledger, attempt)
        done = tables.read_one_batch(spark, ledger, LEDGER_SCHEMA, attempt).filter(F.col("error").isNull())
        failures = failures + 1 if done.isEmpty() else 0


def run_writes(outcomes: DataFrame, outcome_path: str) -> DataFrame:
    """Perform the writes once, keeping their outcomes as a table at
    ``outcome_path``; raise if any batch failed. Returns the outcome table."""
    outcomes.write.mode("errorifexists").parquet(outcome_path)
    rows = outcomes.sparkSession.read.parquet(outcome_path)
    if rows.filter("status != 'committed'").limit(1).count():
        raise RuntimeError("graph database write failed for at least one batch")
    return rows
