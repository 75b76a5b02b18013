"""A plain-Python model of the transfer format, used as a brute-force check.

It decodes, deduplicates and parses deliveries one row at a time with the
standard ``json`` module, independently of the Spark expressions.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ["id", "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
          "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"]
INTS = {"id", "step", "isFraud", "isFlaggedFraud"}
DOUBLES = {"amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"}


def keep(rows):
    """Rows are dicts with delivery_id and attributes; keep the first per id."""
    best = {}
    out = []
    for r in rows:
        attr = r["attributes"]
        mid = attr["id"] if attr is not None else None
        if mid is None:
            out.append(r)
        elif mid not in best or r["delivery_id"] < best[mid]["delivery_id"]:
            best[mid] = r
    return out + list(best.values())


def decode(payload: bytes | None) -> str | None:
    return None if payload is None else payload.decode("utf-8", "replace")


def _number(value):
    if value is None:
        return 0.0, True
    if isinstance(value, bool):
        return None, False
    if isinstance(value, (int, float)):
        return float(value), True
    if isinstance(value, str):
        if value.strip() == "":
            return 0.0, True
        try:
            return float(value), True
        except ValueError:
            return None, False
    return None, False


def parse(body: str | None):
    """Return (reason, record) for a decoded body."""
    if body is None:
        return "malformed_json", None
    text = body.lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
    except (ValueError, RecursionError):
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    if any(k not in FIELDS for k in obj):
        return "unknown_field", None
    rec = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in INTS or f in DOUBLES:
            num, ok = _number(v)
            if not ok:
                return "bad_value", None
            if f in INTS:
                if math.isnan(num) or not (-2147483649.0 < num < 2147483648.0):
                    return "bad_value", None
                num = int(num)
            rec[f] = num
        else:
            if v is None:
                rec[f] = None
            elif isinstance(v, str):
                rec[f] = v
            else:
                rec[f] = json.dumps(v, separators=(",", ":"))
    rec["step"] = str(rec["step"])
    return None, rec


def amount6(x: float | None):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    try:
        d = Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 32:
        return None
    return d


def split_line(line: str) -> list[str]:
    return line.rstrip(",").split(",")
