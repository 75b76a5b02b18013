"""Approximate and sampled summaries with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and
quantiles the Greenwald-Khanna sketch (``percentile_approx``); both merge
partial sketches map-side, so a hot key costs one sketch, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.time import utc_date
from remitflow.schemas import PATH_VALUE_COLUMNS


def approx_distinct_senders_per_day(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct origin accounts per UTC day (relative std. error ``rsd``)."""
    return (transactions.filter(F.col("nameOrig").isNotNull())
            .groupBy(utc_date(F.col("publish_time")).alias("day"))
            .agg(F.approx_count_distinct("nameOrig", rsd).alias("senders")))


def approx_amount_quantiles_by_type(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile amount per type; rank error at most n / accuracy."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("type").agg(q.alias("_q")).select(
        "type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_senders(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Origin accounts sending at least ``share`` of all rows with an origin.

    Counts are exact: a partial + final count per account, filtered against
    the total number of rows (a column-pruned count). Exact counts meet every
    heavy-hitter error bound and stay a map-side-combined aggregate.
    """
    senders = rows.filter(F.col("nameOrig").isNotNull())
    total = senders.count()
    counts = senders.groupBy("nameOrig").agg(F.count(F.lit(1)).alias("est_transfers"))
    return counts.filter(F.col("est_transfers") >= F.lit(share * total))


def sample_by_type(rows: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every fraud row plus each other row independently with probability ``fraction``.

    ``rows`` must be a table as read from Parquet files: the draw is a hash of
    the seed, the file and the row's number in it, so it is the same however
    the files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    draw = F.shiftrightunsigned(place, 11) / F.lit(2.0 ** 53)
    return rows.filter((F.col("isFraud") == 1) | (draw < F.lit(fraction)))


def approx_distinct_paths(enriched: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``(paths, transfers)``: estimated distinct paths (without building them)
    and the exact number of enriched transfers."""
    key = F.xxhash64(*[F.col("amount6") if c == "amount" else F.col(c) for c in PATH_VALUE_COLUMNS])
    return enriched.agg(F.approx_count_distinct(key, rsd).alias("paths"),
                        F.count(F.lit(1)).alias("transfers"))
