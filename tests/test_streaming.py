"""Streaming jobs: a stop and restart part-way gives the same final tables.

The feeds here are made up for the test: receipts and reservations with
repeated rows, late arrivals and several versions of one booking.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.session import new_run_dir
from tessera.sources.tables import SCHEMAS
from tessera.streaming import receipts as sr
from tessera.streaming import reservations as rr

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def _receipt(rid, shop, price, issued_h, loaded_h):
    return (rid, rid % 7, shop, rid, price, "cash",
            T0 + dt.timedelta(hours=issued_h), T0 + dt.timedelta(hours=loaded_h))


def _receipt_files():
    """Four arrival files in loaded_at order; ids 2 and 5 arrive twice."""
    return [
        [_receipt(1, "s1", 100, 0, 1), _receipt(2, "s1", -50, 0, 1)],
        [_receipt(3, "s2", 70, 5, 6), _receipt(2, "s1", -50, 0, 1)],
        # id 4 issued 20 days before it arrives
        [_receipt(4, "s1", 30, 10, 20 * 24 + 10), _receipt(5, "s2", 10, 30, 20 * 24 + 11)],
        [_receipt(5, "s2", 10, 30, 20 * 24 + 11), _receipt(6, "s3", 1, 21 * 24, 21 * 24)],
    ]


def _write_files(spark, landing, files, schema, start=0):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{landing}/{start + i:04d}")


def _run_receipts(spark, landing, out_dir):
    sr.start_ingest(sr.receipts_stream(spark, landing + "/*/*.parquet", 1),
                    f"{out_dir}/receipts", f"{out_dir}/_ck_ingest").awaitTermination()
    sr.start_shop_totals(sr.receipts_stream(spark, landing + "/*/*.parquet", 1),
                         f"{out_dir}/totals", f"{out_dir}/_ck_totals").awaitTermination()


def test_receipt_streams_survive_restart(spark, session_zone):
    schema = SCHEMAS["receipts"]
    files = _receipt_files()
    base = new_run_dir(spark, "stream-test")
    # One run over all files.
    _write_files(spark, f"{base}/all", files, schema)
    _run_receipts(spark, f"{base}/all", f"{base}/once")
    # Two runs sharing checkpoints: stop after two files, restart after four.
    _write_files(spark, f"{base}/part", files[:2], schema)
    _run_receipts(spark, f"{base}/part", f"{base}/twice")
    _write_files(spark, f"{base}/part", files[2:], schema, start=2)
    _run_receipts(spark, f"{base}/part", f"{base}/twice")

    want_ids = sorted({r[0] for f in files for r in f})
    for out in ("once", "twice"):
        table = sr.read_ingested(spark, f"{base}/{out}/receipts")
        assert sorted(r["receipt_id"] for r in table.collect()) == want_ids
        totals = {(r["shop_id"], r["day"]): (r["receipts"], r["total_price"])
                  for r in sr.read_shop_totals(spark, f"{base}/{out}/totals").collect()}
        day0, day1 = T0.date(), (T0 + dt.timedelta(hours=30)).date()
        assert totals == {("s1", day0): (3, 80), ("s2", day0): (1, 70),
                          ("s2", day1): (1, 10),
                          ("s3", (T0 + dt.timedelta(days=21)).date()): (1, 1)}


def test_late_and_future_receipts_are_kept(spark):
    """One receipt 42 days late, and one dated years ahead before ordinary ones."""
    files = [[_receipt(1, "s1", 5, 60 * 24, 60 * 24)],
             [_receipt(2, "s1", 7, 18 * 24, 60 * 24), _receipt(3, "s2", 1, 9000 * 24, 60 * 24)],
             [_receipt(4, "s1", 9, 61 * 24, 61 * 24), _receipt(3, "s2", 1, 9000 * 24, 60 * 24)]]
    base = new_run_dir(spark, "stream-late")
    for i, rows in enumerate(files):  # a restart before every file
        _write_files(spark, f"{base}/in", [rows], SCHEMAS["receipts"], start=i)
        _run_receipts(spark, f"{base}/in", f"{base}/out")
    kept = sr.read_ingested(spark, f"{base}/out/receipts").collect()
    assert sorted(r["receipt_id"] for r in kept) == [1, 2, 3, 4]
    totals = sr.read_shop_totals(spark, f"{base}/out/totals").collect()
    assert sum(r["receipts"] for r in totals) == 4
    assert sum(r["total_price"] for r in totals) == 22


def test_a_replayed_batch_adds_nothing(spark, tmp_path):
    """Any reader of the folder sees each receipt once, in few files."""
    table, schema = f"{tmp_path}/receipts", SCHEMAS["receipts"]
    first = spark.createDataFrame([_receipt(i, "s1", 1, i, i) for i in range(200)], schema)
    second = spark.createDataFrame([_receipt(i, "s1", 1, i, i) for i in range(190, 210)], schema)
    sr._prepare(spark, table)
    for number, batch in ((0, first), (1, second), (1, second)):
        sr._add_new(batch, number, table)
    stored = spark.read.schema(schema).parquet(table)
    assert sorted(r["receipt_id"] for r in stored.collect()) == list(range(210))
    assert len(stored.where("receipt_id is not null").inputFiles()) <= 12


def _booking(rid, shop, booked_h, loaded_h, status="booked"):
    return (rid, shop, "n", 2, T0.date(), status, None,
            T0 + dt.timedelta(hours=booked_h), T0 + dt.timedelta(hours=loaded_h))


@pytest.fixture(params=["UTC", "Asia/Tokyo", "America/St_Johns"])
def session_zone(spark, request):
    """Run under several session time zones; results must not change."""
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield request.param
    spark.conf.set(key, before)


def test_reservation_counts_drop_late_rows_and_survive_restart(spark, session_zone):
    schema = SCHEMAS["reservations"]
    files = [
        [_booking(1, "s1", 0.2, 1), _booking(2, "s1", 0.5, 2)],
        # a later version of 1 and a repeat of 2: neither counts twice
        [_booking(1, "s1", 0.2, 5, "cancelled"), _booking(2, "s1", 0.5, 2)],
        # 3 arrives 30 hours after booking: late, goes to the side table
        [_booking(3, "s2", 1.5, 31.5), _booking(4, None, 40, 41)],
    ]
    base = new_run_dir(spark, "stream-counts")
    _write_files(spark, f"{base}/land", files[:2], schema)
    out = f"{base}/out"
    landing = f"{base}/land/*/*.parquet"
    for q in rr.start_counts(rr.reservations_stream(spark, landing, 1), out):
        q.awaitTermination()
    _write_files(spark, f"{base}/land", files[2:], schema, start=2)
    for q in rr.start_counts(rr.reservations_stream(spark, landing, 1), out):
        q.awaitTermination()
    got = {(r["shop_id"], r["hour_start"]): r["reservations"]
           for r in rr.read_counts(spark, out).collect()}
    assert got == {("s1", T0): 2, (None, T0 + dt.timedelta(hours=40)): 1}
    late = spark.read.parquet(f"{out}/late_rows").collect()
    assert [r["reserve_id"] for r in late] == [3]
