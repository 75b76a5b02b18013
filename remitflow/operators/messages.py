"""Broker deliveries to typed transfers.

Three steps, all built-in expressions:

* ``kept_deliveries`` drops redeliveries: among deliveries sharing a
  producer id (``attributes.id``) only the smallest ``delivery_id`` stays;
  deliveries without an id are all kept.
* ``decode_payload`` turns the bytes into UTF-8 text, replacing invalid
  bytes with U+FFFD.
* ``parse_transactions`` binds the JSON body to the twelve fields with the
  coercions of the transfer format (numeric strings accepted, integers
  truncated, missing numbers 0) and gives every rejected body a reason:
  ``malformed_json``, ``unknown_field`` or ``bad_value``. It also reads a
  newer format that is less strict about keys and has 64-bit integers.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow.schemas import (
    DOUBLE_FIELDS, INTEGER_FIELDS, STRING_FIELDS, TRANSACTION_FIELDS, TRANSACTION_TABLE_SCHEMA,
)

MALFORMED_JSON = "malformed_json"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"

_CORRUPT = "_corrupt_record"
_RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TRANSACTION_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}
_INT_LOW, _INT_HIGH = -2147483649.0, 2147483648.0
_LOWER_CASE = (string.ascii_uppercase, string.ascii_lowercase)


def message_id() -> Column:
    return F.col("attributes.id")


def kept_deliveries(messages: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Drop redeliveries: keep the smallest ``delivery_id`` per non-NULL producer id.

    ``seen`` holds ids in ``message_id`` whose deliveries are all dropped.
    Deliveries without an id bypass the shuffle entirely (they would all
    hash to one partition), and the ``row_number() = 1`` filter lets Spark
    keep only the first row per id before the exchange as well as after it.
    """
    with_id = messages.filter(message_id().isNotNull())
    without_id = messages.filter(message_id().isNull())
    if seen is not None:
        # Before the window, which needs the same partitions: the payloads are shuffled once.
        with_id = with_id.join(seen, message_id() == seen["message_id"], "left_anti")
    first = Window.partitionBy(message_id()).orderBy(F.col("delivery_id"))
    deduped = (with_id.withColumn("_n", F.row_number().over(first))
               .filter(F.col("_n") == 1).drop("_n"))
    return deduped.unionByName(without_id)


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator.

    Filters cannot be pushed below a generator, so the optimizer never
    inlines these expressions into later predicates; an expensive
    expression (decoding, JSON parsing) is then evaluated once per row,
    however many later expressions refer to it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def decode_payload(messages: DataFrame) -> DataFrame:
    """Add ``body``: the payload as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return _computed_once(messages, body=F.expr("make_valid_utf8(cast(payload AS STRING))"))


# JSON texts that count as numbers: decimal notation, and the two special values.
NUMBER = r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"


def _blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


def _newer_format_values(entries: Column) -> Column:
    """The texts of the twelve fields from the ``entries`` of a body, in its order.

    Keys match in any ASCII case. Where several stand for one field, the last counts.
    """
    def last(name: str) -> Column:
        same = F.filter(entries, lambda e: F.translate(e["key"], *_LOWER_CASE) == name.lower())
        return F.try_element_at(same, F.lit(-1))["value"].alias(name)

    fields = [last(name) for name in TRANSACTION_FIELDS]
    return F.when(entries.isNotNull(), F.struct(*fields, F.lit(None).cast("string").alias(_CORRUPT)))


def parse_transactions(decoded: DataFrame, newer_format: bool = False) -> DataFrame:
    """Bind each ``body`` to the twelve typed fields and a reject ``reason``.

    Adds the twelve fields with their table types (``step`` as text, other
    integers BIGINT) and ``reason`` (NULL when the body is accepted). The
    typed fields are meaningful only where ``reason`` is NULL.

    In the ``newer_format`` keys match in any ASCII case, other keys are
    ignored and integers have 64 bits.
    """
    if newer_format:
        entries = F.map_entries(F.from_json("body", "map<string,string>", {"allowSingleQuotes": "false"}))
        listed = _computed_once(decoded, _entries=entries, _keys=F.json_object_keys("body"))
        staged = _computed_once(listed, _raw=_newer_format_values(F.col("_entries")))
    else:
        raw = F.from_json(F.col("body"), _RAW_SCHEMA, _JSON_OPTIONS)
        staged = _computed_once(decoded, _raw=raw, _keys=F.json_object_keys("body"))
    malformed = (F.col("body").isNull() | F.col("_raw").isNull()
                 | F.col(f"_raw.{_CORRUPT}").isNotNull() | F.col("_keys").isNull())
    unknown = F.lit(False) if newer_format else F.exists("_keys", lambda k: ~k.isin(*TRANSACTION_FIELDS))

    numbers = []
    for name in INTEGER_FIELDS + DOUBLE_FIELDS:
        text = F.col(f"_raw.{name}")
        if name in INTEGER_FIELDS and newer_format:
            # Not by way of a double, which holds 53 bits.
            number = text.try_cast("decimal(38,18)").try_cast("bigint")
        else:
            number = text.try_cast("double")
        numbers.append(F.when(text.rlike(NUMBER), number).alias(name))
    staged = _computed_once(staged, _numbers=F.struct(*numbers))

    bad_checks, typed = [], {}
    for name in INTEGER_FIELDS + DOUBLE_FIELDS:
        text, number = F.col(f"_raw.{name}"), F.col(f"_numbers.{name}")
        if name in INTEGER_FIELDS and not newer_format:
            ok = F.coalesce((number > F.lit(_INT_LOW)) & (number < F.lit(_INT_HIGH)), F.lit(False))
            number = number.try_cast("bigint")
        else:
            ok = number.isNotNull()
        # Few texts are no numbers, so only those are searched for blanks.
        bad_checks.append(~ok & ~_blank(text))
        typed[name] = F.coalesce(number, F.when(_blank(text), F.lit(0)))
    for name in STRING_FIELDS:
        typed[name] = F.col(f"_raw.{name}")
    bad = F.lit(False)
    for check in bad_checks:
        bad = bad | check

    reason = (F.when(malformed, F.lit(MALFORMED_JSON))
              .when(unknown, F.lit(UNKNOWN_FIELD))
              .when(bad, F.lit(BAD_VALUE)))
    columns = []
    for field in TRANSACTION_TABLE_SCHEMA.fields:
        columns.append(typed[field.name].cast(field.dataType).alias(field.name))
    return staged.select(*[c for c in decoded.columns], *columns, reason.alias("reason"))


def parsed_deliveries(messages: DataFrame) -> DataFrame:
    """Kept deliveries, decoded and parsed: every envelope column, ``body``,
    the twelve fields and ``reason``."""
    return parse_transactions(decode_payload(kept_deliveries(messages)))


def accepted_transactions(parsed: DataFrame) -> DataFrame:
    """Accepted transfers with ``delivery_id``, ``publish_time`` and the twelve fields."""
    return parsed.filter(F.col("reason").isNull()).select(
        "delivery_id", "publish_time", *TRANSACTION_FIELDS)


def transaction_rows(transactions: DataFrame) -> DataFrame:
    """Project to the transaction table's twelve columns and types."""
    return transactions.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRANSACTION_TABLE_SCHEMA.fields])


def rejected_messages(parsed: DataFrame, source: str = "transfer_messages") -> DataFrame:
    """Quarantine rows ``(source, record_id, raw, reason)`` for rejected bodies."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), F.col("delivery_id").alias("record_id"),
        F.col("body").alias("raw"), "reason")
