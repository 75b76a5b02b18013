"""Epoch-aligned time buckets that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def epoch_bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned, half-open bucket of ``seconds`` holding ``ts``."""
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
