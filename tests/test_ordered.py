"""The chunked running aggregates against a row-by-row brute force, on small
generated tables that include null keys, null values, ties and empty chunks."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parcelflow.operators.ordered import (
    CHUNKS,
    COARSE,
    COUNT,
    MAX_BEFORE,
    SUM,
    Running,
    running_aggregates,
    with_integer_chunks,
)

rows_strategy = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=60),                        # position
        st.sampled_from(["a", "b", "日用品", None]),                     # key
        st.one_of(st.none(), st.decimals(min_value=-100, max_value=100, places=2)),  # value
    ),
    min_size=1,
    max_size=40,
)


def _brute(rows, peers):
    out = []
    for i, (pos, key, _) in enumerate(rows):
        if peers:
            earlier_or_same = [r for r in rows if r[0] <= pos]
            before = [r for r in rows if r[0] < pos]
        else:
            earlier_or_same = [r for j, r in enumerate(rows) if (r[0], j) <= (pos, i)]
            before = [r for j, r in enumerate(rows) if (r[0], j) < (pos, i)]
        same = [r for r in earlier_or_same if r[1] == key]
        vals = [r[2] for r in same if r[2] is not None]
        total = sum(vals, Decimal(0)) if vals else None
        wm = max((r[0] for r in before), default=None)
        out.append((i, total, len(same), wm))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.sampled_from([1, 3, 8, 1000]), peers=st.booleans())
def test_matches_brute_force(spark, rows, width, peers):
    data = [(i, p, k, v) for i, (p, k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "rid long, pos long, key string, v decimal(28,6)")
    order = ["pos"] if peers else ["pos", "rid"]
    df = with_integer_chunks(df, "pos", width, 2)
    specs = [
        Running("total", SUM, "v", ("key",)),
        Running("n", COUNT, key=("key",)),
        Running("wm", MAX_BEFORE, "pos"),
    ]
    got = {r["rid"]: (r["total"], r["n"], r["wm"])
           for r in running_aggregates(df, CHUNKS, order, specs, coarse=COARSE, peers=peers).collect()}
    for i, total, n, wm in _brute(rows, peers):
        g_total, g_n, g_wm = got[i]
        assert (g_total is None) == (total is None)
        if total is not None:
            assert g_total == total
        assert g_n == n
        assert g_wm == wm


def test_where_excludes_rows_from_the_totals(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "x", 5), (2, "x", 7), (3, "x", 11)], "pos long, key string, v long")
    df = with_integer_chunks(df, "pos", 2, 2)
    spec = Running("t", SUM, "v", ("key",), where=F.col("pos") != 2)
    got = {r["pos"]: r["t"] for r in running_aggregates(df, CHUNKS, ["pos"], [spec], coarse=COARSE).collect()}
    assert got[1] == 5 and got[3] == 16


def test_peers_need_one_order_column(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    with pytest.raises(ValueError):
        running_aggregates(df, ["a"], ["a", "b"], [Running("n", COUNT)], peers=True)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.sampled_from([3, 1000]), peers=st.booleans())
def test_chunks_spread_by_key(spark, rows, width, peers):
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "rid long, pos long, key string, v decimal(28,6)")
    specs = [Running("total", SUM, "v", ("key",)), Running("n", COUNT, key=("key",))]
    order = ["pos"] if peers else ["pos", "rid"]
    out = running_aggregates(with_integer_chunks(df, "pos", width), CHUNKS, order, specs, peers=peers, spread=["key"])
    assert sorted((r["rid"], r["total"], r["n"]) for r in out.collect()) == [x[:3] for x in _brute(rows, peers)]


def test_rows_spread_only_by_common_key_columns(spark):
    df = spark.createDataFrame([(1, "x")], "pos long, key string")
    with pytest.raises(ValueError):
        running_aggregates(df, ["pos"], ["pos"], [Running("n", COUNT, key=("key",)), Running("m", COUNT)], spread=["key"])
