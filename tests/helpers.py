"""Test helpers: small hand-built inputs and multiset comparison."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta, timezone

from remitflow.schemas import LINE_SCHEMA, MESSAGE_SCHEMA

EPOCH = datetime(2024, 1, 1, tzinfo=timezone.utc)


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _split(row):
    exact = tuple(None if isinstance(v, float) and v == v else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float) and v == v)
    return exact, floats


def same_rows(left, right, rel=1e-9, abs_tol=1e-6) -> bool:
    """Multiset equality of row tuples, comparing finite floats with a tolerance."""
    if sum(left.values()) != sum(right.values()):
        return False
    groups = {}
    for side, rows in ((0, left), (1, right)):
        for row, n in rows.items():
            exact, floats = _split(row)
            groups.setdefault(exact, ([], []))[side].extend([floats] * n)
    for a, b in groups.values():
        if len(a) != len(b):
            return False
        for x, y in zip(sorted(a), sorted(b)):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol) for p, q in zip(x, y)):
                return False
    return True


def rows_of(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out[tuple(norm(d[c]) for c in columns)] += 1
    return out


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, "test.csv", s) for i, s in enumerate(lines)], LINE_SCHEMA)


def messages_df(spark, rows):
    """rows: (attribute id or None, millis after 2024-01-01, payload bytes or str)."""
    data = []
    for i, (mid, ms, body) in enumerate(rows):
        payload = body.encode("utf-8") if isinstance(body, str) else body
        attrs = None if mid is False else (mid, "test", "application/json")
        data.append((i + 1, EPOCH + timedelta(milliseconds=ms), None, attrs, payload))
    return spark.createDataFrame(data, MESSAGE_SCHEMA)
