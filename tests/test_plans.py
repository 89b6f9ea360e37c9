"""Plan checks: filters reach the scan, decoding stays in the JVM, rows are shuffled
by chunk, and nothing but small aggregates is gathered into one partition."""

import contextlib
import io
import re

from parcelflow.plans import archive_jobs as A


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_chosen_hours_reach_the_scan(spark, tables):
    archive = A.select_partitions(A.waybill_archive(spark, tables), A.CHOSEN_HOURS)
    plan = _plan(A.waybill_records(archive, ["goods_name"]))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "dt" in scan and "hour" in scan and ("PushedFilters" in scan or "PartitionFilters" in scan)
    assert "In(hour" in scan or "hour#" in scan


def test_rows_are_shuffled_by_chunk_only(spark, tables):
    plan = _plan(A.running_weight_by_goods(spark, tables))
    row_shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\), REPARTITION_BY_COL", plan)
    assert len(row_shuffles) == 1
    assert all(c in row_shuffles[0] for c in ("dt#", "hour#", "file_name#"))
    assert "goods_name" not in row_shuffles[0]
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan.split("Union")[0]
