"""JSON codec of waybill change envelopes and flat waybill records.

Decoding runs entirely in the JVM on Spark's VARIANT type: a body is parsed once and
each field is pulled out by path, so no Python runs per row.  Numbers are quoted before
they are parsed, which keeps every digit and the way they are written.

Rules (lenient binding of a JSON object to the 61 waybill fields):

* each column takes the member named by its camelCase wire name if there is one, else
  the member named by the column itself (snake_case), exact case; unknown members are ignored;
* text keeps strings verbatim and numbers as written;
* integers and decimals accept JSON numbers or numeric strings; decimals are exact, and integers
  drop a fraction;
* timestamps accept epoch milliseconds (number or digits) or ``yyyy-MM-dd HH:mm:ss``
  read as UTC;
* null, empty, unreadable or out-of-range values give null.

An envelope is *usable* when the body is a JSON object whose ``data`` member is an
array of JSON objects.  Otherwise :func:`envelope_reason` names the first failed
check: ``null_body``, ``bad_json``, ``no_data_array`` or ``bad_element``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.functions.timefmt import MAX_EPOCH_MS, MIN_EPOCH_MS
from parcelflow.schema import FIELD_BY_COLUMN, WAYBILL_FIELDS, Field

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# What stands before a number (strings, and anything else), the number, and what must follow it.
# A malformed number ends the search, so that it stays as it is and the parser rejects it.
_UP_TO_NUMBER = rf"""\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)({_NUMBER})(?=[ \t\r\n,}}\]])"""
#: Marks a string that stands for a number, where numbers are written out again (escaped as in a pattern).
_WAS_NUMBER = r"\\u0001"


def with_object(df: DataFrame, text: Column, name: str, marked: bool = False) -> DataFrame:
    """Add ``name``: the VARIANT of ``text`` when it is one JSON object, else null.

    Numbers become strings, which :func:`json_text` turns back if they are ``marked``.  The parser
    ignores what follows the first value, so a hash of the text is put behind it and must be found there."""
    mark = F.xxhash64(text)
    quoted = F.regexp_replace(text, _UP_TO_NUMBER, f'$1"{_WAS_NUMBER if marked else ""}$2"')
    raw = F.try_parse_json(F.concat(F.lit("["), quoted, F.lit(","), mark.cast("string"), F.lit("]")))
    found = F.try_variant_get("__raw", "$[1]", "bigint") == mark
    found &= F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    # A projection of its own, so that each text is parsed once.
    parsed = df.withColumn("__raw", raw)
    return parsed.withColumn(name, F.when(found, F.try_variant_get("__raw", "$[0]", "variant"))).drop("__raw")


def rows_with(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` is not null, with ``name`` for it.

    A filter would be moved to where ``value`` is worked out, and have that done twice."""
    return df.select("*", F.explode(F.when(value.isNotNull(), F.array(value))).alias(name))


def json_text(v: Column) -> Column:
    """JSON of a VARIANT whose numbers are marked, with the numbers as they were written."""
    return F.regexp_replace(F.to_json(v), f'"{_WAS_NUMBER}({_NUMBER})"', "$1")


def data_array(envelope: Column) -> Column:
    """``data`` member of a parsed envelope as ARRAY<VARIANT>; null when missing,
    null or not an array."""
    return F.try_variant_get(envelope, "$.data", "array<variant>")


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.try_variant_get(v, "$", "struct<`__probe`:variant>").isNotNull()


def envelope_reason(body: Column, envelope: Column) -> Column:
    """Why an envelope is unusable, or null when it is usable; ``envelope`` is the object found in ``body``."""
    arr = data_array(envelope)
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(envelope.isNull(), F.lit("bad_json"))
        .when(arr.isNull(), F.lit("no_data_array"))
        .when(F.exists(arr, lambda e: ~is_object(e)), F.lit("bad_element"))
    )


def usable_elements(arr: Column) -> Column:
    """The elements of an envelope's ``data_array`` if all are objects, null otherwise."""
    return F.when(F.forall(arr, is_object), arr)


# Field expressions are generated as SQL text: one expression per field keeps
# driver-side plan building cheap, and the JVM evaluates the same functions.


def _text_sql(v: str, f: Field) -> str:
    """The field's member as text."""
    wire = f"try_variant_get({v}, '$.{f.wire}', 'string')"
    if f.column == f.wire:
        return wire
    column = f"try_variant_get({v}, '$.{f.column}', 'string')"
    absent = f"try_variant_get({v}, '$.{f.wire}', 'variant') IS NULL"
    # Most messages have neither member if the first is null, so the second is looked up before ``absent``.
    return f"coalesce({wire}, CASE WHEN {column} IS NOT NULL AND {absent} THEN {column} END)"


def _whole_sql(text: str) -> str:
    return f"try_cast(try_cast({text} AS decimal(38,6)) AS bigint)"


def _timestamp_sql(text: str) -> str:
    ms = f"nullif(greatest(least({_whole_sql(text)}, {MAX_EPOCH_MS + 1}), {MIN_EPOCH_MS - 1}), {MAX_EPOCH_MS + 1})"
    instant = f"timestamp_millis(nullif({ms}, {MIN_EPOCH_MS - 1}))"
    return f"coalesce({instant}, try_to_timestamp(concat({text}, 'Z'), 'yyyy-MM-dd HH:mm:ssX'))"


def _field_sql(v: str, f: Field) -> str:
    text = _text_sql(v, f)
    if isinstance(f.dtype, T.TimestampType):
        return _timestamp_sql(text)
    if isinstance(f.dtype, (T.LongType, T.IntegerType)):
        return f"try_cast({_whole_sql(text)} AS {f.dtype.simpleString()})"
    return f"try_cast({text} AS {f.dtype.simpleString()})"


@functools.lru_cache(maxsize=1024)
def _parsed(sql: str) -> Column:
    """Parse a SQL expression once per process; expressions hold no session state."""
    return F.expr(sql)


def decode_field(v: str, f: Field) -> Column:
    """Decode one waybill field from the VARIANT column ``v``, by the rules of this module."""
    return _parsed(f"CAST({_field_sql(f'`{v}`', f)} AS {f.dtype.simpleString()}) AS `{f.column}`")


def member_text(v: str, name: str) -> Column:
    """The member ``name`` of the object in the VARIANT column ``v``, as text."""
    return F.try_variant_get(v, f"$.{name}", "string")


def timestamp_of(column: str) -> Column:
    """The timestamp that the text ``column`` holds, by the rules of this module."""
    return _parsed(_timestamp_sql(f"`{column}`"))


def decode_record(v: str, columns: Iterable[str] | None = None) -> list[Column]:
    """Columns of a waybill decoded from the VARIANT column ``v`` (all 61 by default)."""
    fields = WAYBILL_FIELDS if columns is None else [FIELD_BY_COLUMN[c] for c in columns]
    return [decode_field(v, f) for f in fields]


def encode_record(columns: Iterable[str] | None = None) -> Column:
    """Canonical flat JSON text of a waybill row: camelCase members in sorted order,
    null fields left out, timestamps as epoch milliseconds, numbers as JSON numbers
    with every digit kept."""
    fields = WAYBILL_FIELDS if columns is None else [FIELD_BY_COLUMN[c] for c in columns]
    members = []
    for f in sorted(fields, key=lambda f: f.wire):
        value = f"unix_millis(`{f.column}`)" if isinstance(f.dtype, T.TimestampType) else f"`{f.column}`"
        members.append(f"'{f.wire}', {value}")
    return _parsed(f"to_json(named_struct({', '.join(members)}))")


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text; null when the bytes are not valid UTF-8."""
    s = value.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def message_reason(value: Column, record: Column) -> Column:
    """Why a topic message value cannot be decoded, or null when it can; ``record`` is the object found in it."""
    return F.when(value.isNull(), F.lit("null_value")).when(record.isNull(), F.lit("not_json"))
