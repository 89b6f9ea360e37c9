"""WARC files: exact round trip, revisits, and damaged files."""

import gzip
import io

import pytest

from parcelflow.llm import warc
from parcelflow.llm.warc import archive_round_trip, digest, read_archives, record, records, write_archives


def expected(pages):
    first = {}
    for page, html in pages:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, html in pages:
        data, one = (html or "").encode(), first.get(html or "")
        revisit = one is not None and one != page
        out.append((page, len(data), digest(data), "revisit" if revisit else "response", one if revisit else None))
    return sorted(out, key=str)


def test_round_trip(spark, tmp_path):
    rows = [(5, "http://a/\r\nx", "<p>é</p>"), (3, None, "<p>é</p>"), (4, "u", None), (9, "u", ""), (None, "u", "<p>é</p>")]
    rows += [(7, "v", "x\r\n\r\nWARC/1.1\r\n" * 200_000), (3, None, "<p>é</p>"), (None, None, "only"), (None, None, "only")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, sha string")
    files = write_archives(pages, str(tmp_path / "archive"))
    assert sum(r.n_records for r in files.collect()) == len(rows)
    got = read_archives(files).collect()
    stored = {(r.record_id, bytes(r.payload)) for r in got if r.record_type == "response"}
    assert stored == {
        ("<urn:page:3>", "<p>é</p>".encode()),
        ("<urn:page:4>", b""),
        ("<urn:page:7>", rows[5][2].encode()),
        ("<urn:page:>", b"only"),
    }
    assert read_archives(write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_report_over_tables(spark, tables):
    pages = [tuple(r) for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html").collect()]
    assert sorted((tuple(r) for r in archive_round_trip(spark, tables).collect()), key=str) == expected(pages)


def test_damaged_files(monkeypatch):
    monkeypatch.setattr(warc, "_READ_BYTES", 7)
    one = record(1, "u", b"some payload", None, False, "2024-01-01T00:00:00Z")
    packed = gzip.compress(one) + gzip.compress(record(2, "u", b"", 1, True, "2024-01-01T00:00:00Z"))
    assert [r["record_type"] for r in records(io.BytesIO(packed))] == ["response", "revisit"]
    assert [r["payload"] for r in records(io.BytesIO(gzip.compress(one + one)))] == [b"some payload"] * 2
    for damaged in (packed[:-20], gzip.compress(one.replace(b"some", b"same")), gzip.compress(one[:-9]), gzip.compress(b"x" + one)):
        with pytest.raises(ValueError):
            list(records(io.BytesIO(damaged)))
