"""State that streams carry from batch to batch: seen offsets, and totals of a dominant key.

All messages and records here are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from parcelflow.streaming.running import ARCHIVE_ORDER, carry_totals, running_values, totals_table


def test_totals_of_a_dominant_key(spark, tmp_path):
    """One goods name has nearly all records; they must not meet in one task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n, files = 3000, 12
    day, expected, total = dt.date(2023, 5, 6), {}, {}
    rows = []
    for i in range(n):
        goods = None if i % 50 == 7 else "rare" if i % 50 == 9 else "common"
        weight = None if i % 11 == 0 else Decimal(i) / 100
        if weight is not None:
            total[goods] = total.get(goods, 0) + weight
        rows.append((day, i * 3 // n, f"f{i * files // n:02}", i, 0, goods, weight))
        expected[i] = total.get(goods)
    schema = "dt date, hour int, file_name string, row_index long, element_index int, goods_name string, calc_weight decimal(28,6)"
    got, tasks = {}, set()
    for batch_id, part in enumerate((rows[:1000], rows[1000:1250], [], rows[1250:])):
        totals = totals_table(f"{tmp_path}/totals", "goods_name")
        batch = spark.createDataFrame(part, schema)
        for _ in range(2):  # the batch is retried
            found = running_values(batch, batch_id, totals, "goods_name", ARCHIVE_ORDER, "calc_weight")
            for r in found.withColumn("task", F.spark_partition_id()).collect():
                got[r.row_index] = r.running
                tasks |= {(batch_id, r.task)} if r.goods_name == "common" else set()
            carry_totals(batch, batch_id, totals, "goods_name", "calc_weight")
    assert got == expected
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([t for b, t in tasks if b == 3]) > 1
    assert {r.goods_name: r.n for r in totals.latest(spark).collect()} == {None: 60, "rare": 60, "common": 2880}
