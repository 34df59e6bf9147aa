"""Plain-Python statements of the delivery parsing rules, used as brute-force references.

They walk each line character by character and each JSON document with the
standard ``json`` module, independently of the Spark expressions under test.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

NULL = object()


def _field_end(line: str, i: int) -> int:
    """Where the field at ``i`` ends: the next comma outside closed quotes."""
    while i < len(line) and line[i] != ",":
        close = line.find('"', i + 1) if line[i] == '"' else -1
        i = close + 1 if close >= 0 else i + 1
    return i


def split_line(line: str) -> list:
    """Fields of one CSV line; quoted fields lose their quotes, unquoted \\N is NULL."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed and (j == n or line[j] == ","):
                fields.append("".join(buf))
                i = j
            else:
                k = _field_end(line, i)
                fields.append(line[i:k])
                i = k
        else:
            k = _field_end(line, i)
            raw = line[i:k]
            fields.append(None if raw == "\\N" else raw)
            i = k
        if i >= n:
            return fields
        i += 1  # skip the comma
        if i == n:
            fields.append("")
            return fields


def _int(v, bits):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return NULL
    x = int(v)
    return x if -(2 ** (bits - 1)) <= x < 2 ** (bits - 1) else NULL


def _date(v):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", v or "")
    if not m:
        return NULL
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return NULL


def _money(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", v):
        return NULL
    try:
        d = Decimal(v).quantize(Decimal("0.01"))
    except InvalidOperation:
        return NULL
    return d if abs(d) < Decimal("100000000") else NULL


TRANSACTION_RULES = [
    ("transaction_id", lambda v: _int(v, 64), True, None),
    ("product_id", None, True, 10),
    ("customer_id", None, True, 10),
    ("sale_date", _date, True, None),
    ("quantity", lambda v: _int(v, 32), True, None),
    ("unit_price", _money, True, None),
    ("region", None, False, 50),
    ("sales_channel", None, False, 50),
]

PRODUCT_RULES = [
    ("product_id", None, True, 10),
    ("product_name", None, False, 100),
    ("product_category", None, False, 50),
    ("product_subcategory", None, False, 50),
    ("cost_price", _money, False, None),
]


def check_line(line: str, rules) -> tuple[list[str], dict]:
    """(sorted violations, typed values) of one data line."""
    fields = split_line(line)
    if len(fields) != len(rules):
        return ["field_count"], {}
    bad, typed = [], {}
    for (name, conv, not_null, limit), v in zip(rules, fields):
        if v is None:
            if not_null:
                bad.append(name)
            typed[name] = None
            continue
        if conv is not None:
            t = conv(v)
            if t is NULL:
                bad.append(name)
                t = None
            typed[name] = t
        else:
            if limit is not None and len(v) > limit:
                bad.append(name)
            typed[name] = v
    return sorted(bad), typed


def is_data_line(line_no: int, line: str) -> bool:
    return line_no > 1 and line.removesuffix("\r") != ""


def json_customers(body: str):
    """Kept customer rows and key errors of one JSON delivery body."""
    try:
        doc = json.loads(body)
    except ValueError:
        return [], []
    if not isinstance(doc, list):
        return [], []
    kept, errors = [], []
    limits = {"CustomerName": 100, "CustomerSegment": 50, "City": 100, "Country": 100}

    def text(v):
        if v is None or isinstance(v, (dict, list)):
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v)

    for i, e in enumerate(doc):
        if not isinstance(e, dict):
            continue
        key = e.get("CustomerID")
        if isinstance(key, list):
            errors.append((i, "array", json.dumps(key, separators=(",", ":"))))
            continue
        if isinstance(key, dict):
            errors.append((i, "object", json.dumps(key, separators=(",", ":"))))
            continue
        if isinstance(key, str) and len(key) > 10:
            errors.append((i, "too_long", json.dumps(key, separators=(",", ":"), ensure_ascii=False)))
            continue
        if key is None:
            continue
        row = [text(key)]
        for k in ("CustomerName", "CustomerSegment", "City", "Country"):
            v = text(e.get(k))
            row.append(v if v is None or len(v) <= limits[k] else None)
        kept.append((i, *row))
    return kept, errors
