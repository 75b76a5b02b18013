"""Customer and account dimensions from raw extract lines.

The extracts are not real CSV: a line is split on every comma after its
trailing commas are removed, with no quoting or trimming, and a header is
an ordinary row. Short lines are quarantined; a repeated key fails the load
before anything is written, because a join against it would silently
multiply transfers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.text import extract_cells
from remitflow.schemas import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS

TOO_FEW_FIELDS = "too_few_fields"

# Dimensions with at most this many bytes of text are broadcast to every task;
# larger ones are joined by shuffle, where AQE splits the hot keys.
DEFAULT_MAX_BROADCAST_BYTES = 128 << 20


class DuplicateKeyError(ValueError):
    """A dimension key occurs on more than one accepted line."""


def _parse(lines: DataFrame, columns: list[str]) -> DataFrame:
    cells, n = extract_cells(F.col("line"), len(columns))
    return lines.select(
        "line_id", "source_file", "line",
        *[c.alias(name) for c, name in zip(cells, columns)],
        F.when(n < len(columns), F.lit(TOO_FEW_FIELDS)).alias("reason"),
    )


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``customer_id``, ``customer_name`` and a reject ``reason`` (NULL if accepted)."""
    return _parse(lines, CUSTOMER_COLUMNS)


def parse_account_lines(lines: DataFrame) -> DataFrame:
    """Every line with the four account cells and a reject ``reason`` (NULL if accepted)."""
    return _parse(lines, ACCOUNT_COLUMNS)


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*columns)


def rejected_lines(parsed: DataFrame, source: str) -> DataFrame:
    """Quarantine rows ``(source, record_id, raw, reason)`` for short lines."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), F.col("line_id").alias("record_id"),
        F.col("line").alias("raw"), "reason")


def dimension_rejects(customer_lines: DataFrame, account_lines: DataFrame) -> DataFrame:
    """Quarantine rows for the short lines of both extracts."""
    return rejected_lines(parse_customer_lines(customer_lines), "customer_lines").unionByName(
        rejected_lines(parse_account_lines(account_lines), "account_lines"))


@dataclass
class Dimension:
    """A validated dimension: unique on ``key``, with the size of its cells."""

    df: DataFrame
    key: str
    size: int
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES

    @property
    def broadcastable(self) -> bool:
        return self.size <= self.max_broadcast_bytes

    def lookup(self) -> DataFrame:
        """The dimension as the build side of a lookup join: broadcast when
        its checked size allows, otherwise left to a shuffle join."""
        return F.broadcast(self.df) if self.broadcastable else self.df

    def prepared(self) -> "Dimension":
        """A cached copy for repeated use (one per micro-batch of a stream).

        It keeps no partitioning by its key: AQE splits hot accounts only
        where both sides of the join are shuffled.
        """
        return Dimension(self.df.persist(), self.key, self.size, self.max_broadcast_bytes)


def validate_unique(df: DataFrame, key: str, name: str) -> int:
    """Bytes of all cells; fails if any ``key`` repeats. One aggregation job."""
    cells = sum((F.coalesce(F.octet_length(c), F.lit(0)) + 16 for c in df.columns), F.lit(0).cast("long"))
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(cells).alias("size"))
    stats = per_key.agg(F.sum("size").alias("size"), F.max("n").alias("most")).first()
    if (stats["most"] or 0) > 1:
        example = per_key.filter(F.col("n") > 1).select(key).first()[0]
        raise DuplicateKeyError(f"{name}: {key} {example!r} occurs on {stats['most']} accepted lines")
    return stats["size"] or 0


def load_customers(lines: DataFrame, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> Dimension:
    """Parse, check and return the customer dimension ``(customer_id, customer_name)``."""
    df = accepted(parse_customer_lines(lines), CUSTOMER_COLUMNS)
    size = validate_unique(df, "customer_id", "customer dimension")
    return Dimension(df, "customer_id", size, max_broadcast_bytes)


def load_accounts(lines: DataFrame, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> Dimension:
    """Parse, check and return the account dimension
    ``(account_number, customer_id, card_number, expiration)``."""
    df = accepted(parse_account_lines(lines), ACCOUNT_COLUMNS)
    size = validate_unique(df, "account_number", "account dimension")
    return Dimension(df, "account_number", size, max_broadcast_bytes)
