"""Hand-worked cases: envelopes, window edges, lateness."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelflow.functions.timefmt import tumbling_start_ms
from parcelflow.operators.ordered import CHUNKS, COARSE, MAX_BEFORE, Running, running_aggregates, with_integer_chunks
from parcelflow.sources.waybills import envelope_quarantine, waybill_records

UTC = dt.timezone.utc


def _archive(spark, bodies):
    rows = [(b, 0, i, dt.datetime(2023, 5, 6, 3, tzinfo=UTC), "f.parquet", i, dt.date(2023, 5, 6), 3)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "message_body string, source_partition int, source_offset long, source_time timestamp, "
              "file_name string, row_index long, dt date, hour int")


def test_both_key_styles_decode_alike(spark):
    # made-up envelope holding both key styles
    body = ('{"data": [{"waybill_no": "WB1", "goods_name": "books", "calc_weight": "1.50", "sign_type": "20",'
            ' "send_time": "2023-05-06 03:00:00"}, {"waybillNo": "WB2", "goodsName": "books", "calcWeight": 2.25,'
            ' "signType": 10, "sendTime": 1683342000000}]}')
    got = waybill_records(_archive(spark, [body])).orderBy("element_index").collect()
    assert [r["waybill_no"] for r in got] == ["WB1", "WB2"]
    assert got[0]["send_time"] == got[1]["send_time"]
    assert got[0]["calc_weight"] == Decimal("1.5") and got[1]["calc_weight"] == Decimal("2.25")
    assert (got[0]["sign_type"], got[1]["sign_type"]) == (20, 10)


@pytest.mark.parametrize(
    "body,n",
    [('{"data": []}', 0), ('{"data": [{"other": 1}]}', 1), ('{"data": [{"sign_type": ""}]}', 1)],
)
def test_usable_envelopes(spark, body, n):
    got = waybill_records(_archive(spark, [body])).collect()
    assert len(got) == n
    assert all(r["sign_type"] is None and r["waybill_no"] is None for r in got)


def test_every_digit_is_kept(spark):
    body = '{"data": [{"calcWeight": 12345678901234567.123456}]}'
    got = waybill_records(_archive(spark, [body])).first()
    assert got["calc_weight"] == Decimal("12345678901234567.123456")


def test_unusable_envelopes(spark):
    # made-up broken bodies, one per failure reason
    bodies = [None, "{bad", "{}", '{"data": null}', '{"data": [null]}', "[1]", '{"data": [1, {}]}']
    reasons = [r["reason"] for r in envelope_quarantine(_archive(spark, bodies)).orderBy("row_index").collect()]
    assert reasons == ["null_body", "bad_json", "no_data_array", "no_data_array", "bad_element", "bad_json",
                       "bad_element"]
    assert waybill_records(_archive(spark, bodies)).count() == 0
    with pytest.raises(Exception):
        waybill_records(_archive(spark, bodies), mode="strict").collect()


def test_out_of_range_and_bad_values_give_null(spark):
    # made-up values that are out of range or unreadable
    body = ('{"data": [{"sendTime": 99999999999999999, "signType": "x", "totalPiece": 1e40,'
            ' "calcWeight": "abc", "signTime": "2023-02-30 00:00:00"}]}')
    r = waybill_records(_archive(spark, [body])).first()
    assert r["send_time"] is None and r["sign_type"] is None and r["calc_weight"] is None
    assert r["total_piece"] is None and r["sign_time"] is None


def test_window_edges(spark):
    df = spark.createDataFrame([(2000,), (6999,), (7000,), (17000,)], "ms long")
    starts = sorted(r["s"] for r in df.select(tumbling_start_ms(F.col("ms"), 5000, 2000).alias("s")).collect())
    assert starts == [2000, 2000, 7000, 17000]
    df = spark.createDataFrame([(4999,), (5000,), (34999,), (35000,)], "ms long")
    starts = sorted(r["s"] for r in df.select(tumbling_start_ms(F.col("ms"), 30000, 5000).alias("s")).collect())
    assert starts == [-25000, 5000, 5000, 35000]


def test_strict_lateness_rule(spark):
    # one key; event times in arrival order
    times = [5, 34, 20, 35, 10, 11, 64, 40, 65]
    df = spark.createDataFrame([(i, t * 1000) for i, t in enumerate(times)], "seq long, e long")
    df = with_integer_chunks(df, "seq", 3, 2)
    out = running_aggregates(df, CHUNKS, ["seq"], [Running("wm", MAX_BEFORE, "e")], coarse=COARSE)
    out = out.withColumn("start", tumbling_start_ms(F.col("e"), 30000, 5000))
    kept = out.where(F.col("wm").isNull() | (F.col("start") + 30000 > F.col("wm")))
    counts = dict((r["start"], r["count"]) for r in kept.groupBy("start").count().collect())
    assert counts == {5000: 3, 35000: 3, 65000: 1}
    late = sorted(r["e"] // 1000 for r in out.join(kept, "seq", "left_anti").collect())
    assert late == [10, 11]


def test_topic_strict_mode_fails_on_undecodable(spark):
    from parcelflow.sources.topic import topic_records

    # made-up messages: one decodable, one not JSON
    rows = [(None, b'{"goodsName": "x"}', "t", 0, 1, dt.datetime(2023, 5, 6, tzinfo=UTC), 0, None),
            (None, b"not json", "t", 0, 2, dt.datetime(2023, 5, 6, tzinfo=UTC), 0, None)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int, "
                                     "headers array<struct<key:string,value:binary>>")
    assert [r["goods_name"] for r in topic_records(df).collect()] == ["x"]
    with pytest.raises(Exception):
        topic_records(df, strict=True).collect()


def test_invalid_utf8_is_not_json(spark):
    from parcelflow.sources.topic import topic_quarantine

    # made-up values: invalid UTF-8 bytes, a tombstone, a valid object
    rows = [(b'{"a": "\\xff"}'.replace(b"\\xff", b"\xff"), 1), (None, 2), (b'{"a": 1}', 3)]
    df = spark.createDataFrame(rows, "value binary, offset long")
    got = {r["offset"]: r["reason"] for r in topic_quarantine(df).collect()}
    assert got == {1: "not_json", 2: "null_value"}
