"""Schemas of the waybill record, the message archives and the topic rows.

A waybill has 61 nullable fields.  On the wire (JSON) each field is named in
camelCase; as a column it is named in snake_case.  The decimal bounds
DECIMAL(28,6) are this library's choice: they keep 22 integer digits and six
decimals exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

WEIGHT_TYPE = T.DecimalType(28, 6)
TOTAL_TYPE = T.DecimalType(38, 6)

# Wire names and types of the waybill record's 61 fields, in record order.
WAYBILL_WIRE_FIELDS: list[tuple[str, T.DataType]] = [
    ("waybillNo", T.StringType()),
    ("destSendCenterCode", T.StringType()),
    ("sendTime", T.TimestampType()),
    ("lastSignTime", T.TimestampType()),
    ("alone", T.StringType()),
    ("transferSiteCode", T.StringType()),
    ("signSiteCode", T.StringType()),
    ("timeLimitCode", T.StringType()),
    ("signTime", T.TimestampType()),
    ("singDelay", T.StringType()),
    ("problemNum", T.StringType()),
    ("effectiveProblemNum", T.StringType()),
    ("invalidProblemNum", T.StringType()),
    ("sendSiteCode", T.StringType()),
    ("sendFirstSiteCode", T.StringType()),
    ("sendCenterCode", T.StringType()),
    ("sendDate", T.TimestampType()),
    ("destSiteCode", T.StringType()),
    ("destFirstSiteCode", T.StringType()),
    ("destCenterCode", T.StringType()),
    ("destProvinceName", T.StringType()),
    ("totalPiece", T.LongType()),
    ("specialNum", T.StringType()),
    ("goodsName", T.StringType()),
    ("packageType", T.StringType()),
    ("productLineCode", T.StringType()),
    ("productLineName", T.StringType()),
    ("productTypeCode", T.StringType()),
    ("productTypeName", T.StringType()),
    ("siteFeeContent", T.StringType()),
    ("deliveryTypeCode", T.StringType()),
    ("goodsType", T.StringType()),
    ("goodsCategory", T.StringType()),
    ("dataValid", T.StringType()),
    ("createTime", T.TimestampType()),
    ("updateTime", T.TimestampType()),
    ("nextSiteCode", T.StringType()),
    ("scanCode", T.StringType()),
    ("scanName", T.StringType()),
    ("calcWeight", WEIGHT_TYPE),
    ("goodsVolume", WEIGHT_TYPE),
    ("volumeWeight", WEIGHT_TYPE),
    ("advantageWaybill", T.StringType()),
    ("paymentType", T.StringType()),
    ("arriveFee", T.StringType()),
    ("codFee", T.StringType()),
    ("signType", T.IntegerType()),
    ("abnormalSignDesc", T.StringType()),
    ("abnormalSignCode", T.StringType()),
    ("nextSiteTimeLimitCode", T.StringType()),
    ("nextSiteLastSignTime", T.TimestampType()),
    ("secondSiteCode", T.StringType()),
    ("secondSiteScanCode", T.StringType()),
    ("secondSiteScanName", T.StringType()),
    ("secondSiteTimeLimitCode", T.StringType()),
    ("secondSiteLastSignTime", T.TimestampType()),
    ("deliveryCode", T.StringType()),
    ("deliveryName", T.StringType()),
    ("deliveryTime", T.TimestampType()),
    ("receiptWaybillNo", T.StringType()),
    ("receiveAddress", T.StringType()),
]


def snake_case(wire_name: str) -> str:
    """Column name of a camelCase wire name: ``goodsName`` -> ``goods_name``."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", wire_name).lower()


class Field:
    """One waybill field: its column name, wire name and Spark type."""

    __slots__ = ("column", "wire", "dtype")

    def __init__(self, wire: str, dtype: T.DataType):
        self.wire = wire
        self.column = snake_case(wire)
        self.dtype = dtype

    def __repr__(self) -> str:
        return f"Field({self.column}, {self.wire}, {self.dtype.simpleString()})"


WAYBILL_FIELDS: list[Field] = [Field(w, t) for w, t in WAYBILL_WIRE_FIELDS]
FIELD_BY_COLUMN: dict[str, Field] = {f.column: f for f in WAYBILL_FIELDS}

WAYBILL_SCHEMA = T.StructType([T.StructField(f.column, f.dtype, True) for f in WAYBILL_FIELDS])

# The fields that the counting and summing jobs read, in the order the
# narrow record views list them.
CORE_COLUMNS: list[str] = [
    "waybill_no",
    "send_time",
    "sign_time",
    "total_piece",
    "goods_name",
    "product_type_name",
    "calc_weight",
    "sign_type",
]

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("message_body", T.StringType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("source_time", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("dt", T.DateType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

# Position of an archive row: partition day, numeric hour, file, row in file.
ARCHIVE_CHUNK = ["dt", "hour", "file_name"]
ARCHIVE_ROW_ORDER = ["row_index"]

# The columns of Spark's Kafka source, as a landed topic stores them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
            ),
        ),
    ]
)

# Arrival order of topic messages.
TOPIC_ORDER = ["timestamp", "partition", "offset"]
