"""Archive jobs against the brute-force expectations, on sf0.01 and the odd tables."""

from collections import Counter

import pytest

import brute
from helpers import as_tuples, norm, rows_of, same_bag
from parcelflow.plans import archive_jobs as A

CORE = list(brute.CORE)


@pytest.fixture(scope="module")
def archive_rows(tables):
    return brute.read_rows(f"{tables}/waybill_archive.parquet")


@pytest.fixture(scope="module")
def records(archive_rows):
    return brute.archive_records(archive_rows)


def test_waybill_source(spark, tables, records):
    cols = ["ordinal", "dt", "hour", "file_name", "row_index", "element_index", *CORE]
    got = rows_of(A.waybill_source(spark, tables), cols)
    assert got and same_bag(got, as_tuples(records, cols))


def test_envelope_quarantine(spark, tables, archive_rows):
    exp = [(r["file_name"], r["row_index"], brute.envelope_reason(r["message_body"])) for r in archive_rows
           if brute.envelope_reason(r["message_body"])]
    got = rows_of(A.envelope_quarantine(spark, tables), ["file_name", "row_index", "reason"])
    assert same_bag(got, exp)


def test_explode_envelope_keeps_every_digit(spark, tables, records):
    import json
    from decimal import Decimal

    got = A.explode_envelope(spark, tables).collect()
    assert len(got) == len(records)
    by_pos = {(r["file_name"], r["row_index"], r["element_index"]): r for r in records}
    for row in got:
        obj = json.loads(row["element"], parse_float=Decimal)
        rec = by_pos[(row["file_name"], row["row_index"], row["element_index"])]
        assert norm(brute.decode(obj)["calc_weight"]) == norm(rec["calc_weight"])


def _running_expect(records, key, value=None, keep=lambda r: True):
    return [(r["ordinal"], r[key], norm(v)) for r, v in brute.running(records, key, value, keep)]


def _signed(r):
    return r["sign_type"] is not None and r["sign_type"] != 10


def test_running_weight_by_goods(spark, tables, records):
    got = rows_of(A.running_weight_by_goods(spark, tables), ["ordinal", "goods_name", "running_weight"])
    assert same_bag(got, _running_expect(records, "goods_name", "calc_weight"))


def test_running_weight_by_product(spark, tables, records):
    got = rows_of(A.running_weight_by_product(spark, tables), ["ordinal", "product_type_name", "running_weight"])
    assert same_bag(got, _running_expect(records, "product_type_name", "calc_weight", _signed))


def test_running_count_by_product(spark, tables, records):
    got = rows_of(A.running_count_by_product(spark, tables), ["ordinal", "product_type_name", "running_count"])
    assert same_bag(got, _running_expect(records, "product_type_name"))


def _chosen(archive_rows):
    import datetime as dt

    day = dt.date(2023, 5, 6)
    return brute.archive_records([r for r in archive_rows if r["dt"] == day and r["hour"] in (3, 6, 8, 18, 20)])


def test_goods_weight_running_totals(spark, tables, archive_rows):
    recs = _chosen(archive_rows)
    got = rows_of(A.goods_weight_running_totals(spark, tables), ["ordinal", "goods_name", "running_weight"])
    assert same_bag(got, _running_expect(recs, "goods_name", "calc_weight"))


def test_signed_product_weight_running_totals(spark, tables, archive_rows):
    recs = _chosen(archive_rows)
    got = rows_of(A.signed_product_weight_running_totals(spark, tables),
                  ["ordinal", "product_type_name", "running_weight"])
    assert same_bag(got, _running_expect(recs, "product_type_name", "calc_weight", _signed))


def test_goods_weight_totals_match_last_running(spark, tables, records):
    tot = {}
    cnt = Counter()
    for r, v in brute.running(records, "goods_name", "calc_weight"):
        tot[r["goods_name"]] = v
        cnt[r["goods_name"]] += 1
    exp = [(k, norm(v), cnt[k]) for k, v in tot.items()]
    got = rows_of(A.goods_weight_totals(spark, tables), ["goods_name", "total_weight", "n_records"])
    assert same_bag(got, exp)


def test_archive_to_topic_round_trips(spark, tables, archive_rows):
    import json
    from decimal import Decimal

    recs = _chosen(archive_rows)
    got = A.waybill_archive_to_topic(spark, tables).collect()
    assert sorted(r["ordinal"] for r in got) == [r["ordinal"] for r in recs]
    by_ord = {r["ordinal"]: r for r in recs}
    for row in got:
        back = brute.decode(json.loads(row["value"], parse_float=Decimal))
        exp = by_ord[row["ordinal"]]
        assert {k: norm(v) for k, v in back.items()} == {k: norm(exp[k]) for k in CORE}


def test_arrival_window_count(spark, tables, records):
    c = Counter()
    for r in records:
        s = brute.window_start_ms(brute.to_ms(r["source_time"]), 5000, 2000)
        c[(s, r["product_type_name"])] += 1
    got = A.arrival_window_count(spark, tables).collect()
    got = [(brute.to_ms(r["window_start"]), r["product_type_name"], r["n"]) for r in got]
    assert same_bag(got, [(s, p, n) for (s, p), n in c.items()])


def _late_replay(records):
    def ev(r):
        return brute.to_ms(r["send_time"] or r["source_time"])

    out = []
    for r, wm in brute.watermark_replay(records, lambda r: (r["source_time"], r["ordinal"]), ev):
        start = brute.window_start_ms(ev(r), 30000, 5000)
        out.append((r, start, wm is not None and start + 30000 <= wm))
    return out


def test_drop_late_rows_and_event_window_count(spark, tables, records):
    replay = _late_replay(records)
    kept = [(r["ordinal"], r["product_type_name"], s) for r, s, late in replay if not late]
    got = [(r["ordinal"], r["product_type_name"], brute.to_ms(r["window_start"]))
           for r in A.drop_late_rows(spark, tables).collect()]
    assert same_bag(got, kept)
    c = Counter((s, p) for _, p, s in kept)
    got = [(brute.to_ms(r["window_start"]), r["product_type_name"], r["n"])
           for r in A.event_window_count(spark, tables).collect()]
    assert same_bag(got, [(s, p, n) for (s, p), n in c.items()])


def test_waybill_latest_image(spark, tables, records):
    latest = {}
    n = Counter()
    for r in records:
        if r["waybill_no"] is None:
            continue
        latest[r["waybill_no"]] = r
        n[r["waybill_no"]] += 1
    cols = ["last_ordinal", "n_images", "waybill_no", *[c for c in CORE if c != "waybill_no"]]
    exp = [tuple(norm(v) for v in (r["ordinal"], n[k], k, *[r[c] for c in cols[3:]])) for k, r in latest.items()]
    assert same_bag(rows_of(A.waybill_latest_image(spark, tables), cols), exp)


def test_site_sign_deadline_report(spark, tables, archive_rows, records):
    images = {}
    elements = (e for r in sorted(archive_rows, key=lambda r: (r["dt"], r["hour"], r["file_name"], r["row_index"]))
                if brute.envelope_reason(r["message_body"]) is None
                for e in brute.parse_object(r["message_body"])["data"])
    for element, r in zip(elements, records, strict=True):
        due = brute._as_ts(element.get("lastSignTime", element.get("last_sign_time")))
        site = element.get("signSiteCode", element.get("sign_site_code"))
        images[r["waybill_no"]] = (due, site, r["sign_time"], r["sign_type"])
    images.pop(None, None)
    groups = {}
    for due, site, signed_at, sign_type in images.values():
        if due is None:
            continue
        fate = ("unsigned" if sign_type in (None, 10) else "undated" if signed_at is None
                else "on_time" if signed_at <= due else "late")
        groups.setdefault((due.date(), site or None), Counter()).update(["due", fate])
    counts = ["due", "on_time", "late", "undated", "unsigned"]
    exp = [(*k, *[c[n] for n in counts]) for k, c in groups.items()]
    got = rows_of(A.site_sign_deadline_report(spark, tables), ["due_day", "sign_site_code", *counts])
    assert got and same_bag(got, exp)


def test_approx_distinct_waybills_within_bounds(spark, tables, records):
    import datetime as dt

    groups = {}
    for r in records:
        if r["waybill_no"] is None:
            continue
        e = r["send_time"] or r["source_time"]
        e = e.astimezone(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0)
        groups.setdefault((e, r["product_type_name"]), set()).add(r["waybill_no"])
    got = {(norm(r["event_hour"]), r["product_type_name"]): r["approx_waybills"]
           for r in A.approx_distinct_waybills(spark, tables).collect()}
    assert set(got) == set(groups)
    for k, s in groups.items():
        exact = len(s)
        assert abs(got[k] - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_all_fields_carry_the_core_values(spark, tables, records):
    df = A.waybill_records_all_fields(spark, tables)
    assert len(df.columns) == 6 + 61
    cols = ["ordinal", *CORE]
    assert same_bag(rows_of(df, cols), as_tuples(records, cols))


def test_goods_running_lines(spark, tables, archive_rows):
    recs = _chosen(archive_rows)

    def text(v):
        return "null" if v is None else str(v)

    exp = [(r["ordinal"], f"({text(r['goods_name'])},{'null' if v is None else format(v, '.6f')})")
           for r, v in brute.running(recs, "goods_name", "calc_weight")]
    assert same_bag(rows_of(A.goods_weight_running_lines(spark, tables), ["ordinal", "line"]), exp)
