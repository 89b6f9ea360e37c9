"""Encoding a record and decoding the text returns the record."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelflow.functions.codec import decode_record, encode_record, with_object
from parcelflow.schema import WAYBILL_SCHEMA

UTC = dt.timezone.utc
COLUMNS = ["waybill_no", "send_time", "total_piece", "goods_name", "calc_weight", "sign_type", "receive_address"]

record = st.fixed_dictionaries({
    "waybill_no": st.one_of(st.none(), st.text(max_size=12)),
    "send_time": st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 1, 1))
                           .map(lambda d: d.replace(microsecond=d.microsecond // 1000 * 1000, tzinfo=UTC))),
    "total_piece": st.one_of(st.none(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)),
    "goods_name": st.one_of(st.none(), st.sampled_from(["books", " Books", "ＢＯＯＫＳ", "日用品", ""])),
    "calc_weight": st.one_of(st.none(), st.decimals(min_value=Decimal("-1e21"), max_value=Decimal("1e21"), places=6,
                                                   allow_nan=False, allow_infinity=False)),
    "sign_type": st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)),
    "receive_address": st.one_of(st.none(), st.text(max_size=40)),
})


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(record, min_size=1, max_size=30))
def test_encode_then_decode_returns_the_record(spark, rows):
    schema = ", ".join(f"{c} {WAYBILL_SCHEMA[c].dataType.simpleString()}" for c in COLUMNS)
    data = [(i, *[r[c] for c in COLUMNS]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, f"rid long, {schema}")
    text = df.select("rid", encode_record(COLUMNS).alias("value"))
    back = with_object(text, F.col("value"), "v").select("rid", *decode_record("v", COLUMNS))
    got = {r["rid"]: r for r in back.collect()}
    for i, r in enumerate(rows):
        for c in COLUMNS:
            exp, val = r[c], got[i][c]
            if isinstance(exp, dt.datetime) and val is not None:
                val = val.astimezone(UTC)
            assert val == exp, (c, exp, val)
