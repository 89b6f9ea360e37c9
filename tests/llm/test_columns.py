"""Operators that return the columns of their documents leave all of them as they are."""

import pytest

from parcelflow.llm.benchmark_filter import drop_contaminated
from parcelflow.llm.line_dedup import drop_repeated_lines
from parcelflow.llm.near_dedup import drop_near_duplicates
from parcelflow.llm.passage_dedup import drop_repeated_passages
from parcelflow.llm.quality_rules import drop_low_quality

NAMES = ["_doc", "_row_key", "_text", "_lines", "_runs", "_kept", "row_key", "doc", "others", "quality", "features", "a.b", "task"]


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_repeated_passages, drop_near_duplicates, drop_contaminated, drop_low_quality])
def test_clashing_names(spark, operator):
    text = "these are {} words that stand only in document {} , and there are enough of them to pass"
    rows = [(f"x{i}", i, text.format(i * 7, i), *[f"{n}{i}" for n in NAMES]) for i in range(12)]
    docs = spark.createDataFrame(rows, ["first", "doc_id", "text", *NAMES])
    others = {drop_contaminated: [spark.createDataFrame([], "item_id string, text string")], drop_low_quality: [spark.createDataFrame([], "doc_id long, quality int")]}
    got = operator(docs, *others.get(operator, []))
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == sorted(rows)
