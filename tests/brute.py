"""Brute-force expectations: the same record rules, written row by row in plain
Python with the standard ``json`` module, to check the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
TEXT_DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")

CORE = {
    "waybill_no": ("waybillNo", "str"),
    "send_time": ("sendTime", "ts"),
    "sign_time": ("signTime", "ts"),
    "total_piece": ("totalPiece", "long"),
    "goods_name": ("goodsName", "str"),
    "product_type_name": ("productTypeName", "str"),
    "calc_weight": ("calcWeight", "dec"),
    "sign_type": ("signType", "int"),
}


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def _as_str(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def _as_int(v, bits):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, Decimal):
        n = int(v)
    elif isinstance(v, str) and INT_TEXT.match(v):
        n = int(v.strip())
    else:
        return None
    lim = 1 << (bits - 1)
    return n if -lim <= n < lim else None


def _as_dec(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = Decimal(v.strip()) if isinstance(v, str) else Decimal(v)
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 22 else None


def _as_ts(v):
    if isinstance(v, bool) or v is None:
        return None
    ms = None
    if isinstance(v, int):
        ms = v
    elif isinstance(v, Decimal):
        ms = int(v)
    elif isinstance(v, str):
        if INT_TEXT.match(v):
            ms = int(v.strip())
        else:
            m = TEXT_DATE.match(v)
            if not m:
                return None
            try:
                return dt.datetime(*map(int, m.groups()), tzinfo=UTC)
            except ValueError:
                return None
    if ms is None or not (-62135596800000 <= ms <= 253402300799999):
        return None
    return EPOCH + dt.timedelta(milliseconds=ms)


def decode(obj: dict) -> dict:
    out = {}
    for col, (wire, kind) in CORE.items():
        conv = {"str": _as_str, "ts": _as_ts, "long": lambda v: _as_int(v, 64), "int": lambda v: _as_int(v, 32),
                "dec": _as_dec}[kind]
        out[col] = conv(obj[wire] if wire in obj else obj.get(col))
    return out


def parse_object(text):
    if text is None:
        return None
    try:
        o = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def envelope_reason(body):
    if body is None:
        return "null_body"
    o = parse_object(body)
    if o is None:
        return "bad_json"
    data = o.get("data")
    if not isinstance(data, list):
        return "no_data_array"
    if any(not isinstance(e, dict) for e in data):
        return "bad_element"
    return None


def archive_records(rows: list[dict]) -> list[dict]:
    """Records of an archive in archive order, with ordinal."""
    out = []
    for r in sorted(rows, key=lambda r: (r["dt"], r["hour"], r["file_name"], r["row_index"])):
        if envelope_reason(r["message_body"]) is not None:
            continue
        for i, e in enumerate(parse_object(r["message_body"])["data"]):
            rec = {k: r[k] for k in ("dt", "hour", "file_name", "row_index", "source_time")}
            rec["element_index"] = i
            rec.update(decode(e))
            out.append(rec)
    for n, rec in enumerate(out, 1):
        rec["ordinal"] = n
    return out


def topic_messages(rows: list[dict]) -> list[dict]:
    """Distinct (topic, partition, offset) messages in arrival order."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return sorted(seen.values(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))


def message_text(value):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def topic_records(rows: list[dict]) -> list[dict]:
    out = []
    for r in topic_messages(rows):
        o = parse_object(message_text(r["value"]))
        if o is None:
            continue
        rec = {"partition": r["partition"], "offset": r["offset"], "timestamp": r["timestamp"]}
        rec.update(decode(o))
        out.append(rec)
    return out


def running(records, key, value=None, keep=lambda r: True):
    """Per kept record in order: running sum of ``value`` (None while all None) or count."""
    acc = {}
    out = []
    for r in records:
        if not keep(r):
            continue
        k = r[key]
        if value is None:
            acc[k] = acc.get(k, 0) + 1
        else:
            v = r[value]
            if v is not None:
                acc[k] = v if acc.get(k) is None else acc[k] + v
            else:
                acc.setdefault(k, None)
        out.append((r, acc[k]))
    return out


def window_start_ms(t_ms: int, size: int, offset: int) -> int:
    return (t_ms - offset) // size * size + offset


def to_ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return (ts - EPOCH) // dt.timedelta(milliseconds=1)


def watermark_replay(records, order_key, event_key):
    """(record, watermark_ms or None) in replay order; watermark = max of earlier event times."""
    wm = None
    out = []
    for r in sorted(records, key=order_key):
        out.append((r, wm))
        e = event_key(r)
        if e is not None:
            wm = e if wm is None else max(wm, e)
    return out
