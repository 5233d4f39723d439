"""Jobs without a SQL statement of their result, checked by brute force, error bounds and laws."""

from __future__ import annotations

import math
import unicodedata
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.plans import loading, moves, receipts, residents, shops
from tessera.session import new_run_dir
from tessera.sources.tables import SCHEMAS, load
from tessera.sources.buckets import read_buckets
from tessera.sources.versions import (committed_versions, read_latest, subfolders, version_path,
                                      write_version)
from tests.conftest import data_dir

SMALL = "sf0.01"


def _fetch(table: str, scale: str = SMALL, cols: str = "*"):
    path = f"{data_dir(scale)}/{table}.parquet"
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{path}')").fetchall()


def _match_form(s):
    return None if s is None else unicodedata.normalize("NFKC", s).strip().lower()


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_area_name_match_brute_force(spark, scale):
    want: dict = {}
    for (address,) in _fetch("residents", scale, "address"):
        key = _match_form(address)
        want[key] = want.get(key, 0) + 1
    got = {r["area"]: r["residents"] for r in
           residents.area_name_match(spark, data_dir(scale)).collect()}
    assert got == want


def test_table_profile_brute_force(spark):
    df = load(spark, data_dir("odd"), "residents")
    rows = df.collect()
    got = {r["column_name"]: r for r in residents.table_profile(
        spark, data_dir("odd")).collect()}
    assert list(got) == df.columns
    for c in df.columns:
        values = [r[c] for r in rows if r[c] is not None]
        p = got[c]
        assert (p["row_count"], p["null_count"], p["distinct_count"]) == \
            (len(rows), len(rows) - len(values), len(set(values)))
        if c in ("resident_id", "age"):
            assert p["min_value"] == str(min(values))
        if c == "height":
            assert float(p["max_value"]) == max(values)
            assert "." in p["max_value"]
        if c == "registered_at":
            lo = min(values)
            text = lo.strftime("%Y-%m-%d %H:%M:%S")
            if lo.microsecond:
                text += ("%.6f" % (lo.microsecond / 1e6))[1:].rstrip("0")
            assert p["min_value"] == text
        if c == "name":
            assert p["max_value"] == max(values)


def _walk(rows):
    """Brute-force simple-path walk: {(resident, pcode, new): set(depths)}."""
    rows = set(rows)
    children: dict = {}
    for r in rows:
        children.setdefault((r[0], r[2]), []).append(r)
    depths: dict = {}

    def go(row, depth, path):
        depths.setdefault(row, set()).add(depth)
        for c in children.get((row[0], row[1]), []):
            if c not in path:
                go(c, depth + 1, path | {c})

    for r in rows:
        if r[2] is None:
            go(r, 1, {r})
    return depths


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_oldest_address_brute_force(spark, scale):
    depths = _walk(_fetch("address_moves", scale, "resident_id, pcode, new_pcode"))
    deepest: dict = {}
    for row, ds in depths.items():
        deepest[row[0]] = max(max(ds), deepest.get(row[0], 0))
    want = {(*row, deepest[row[0]]) for row, ds in depths.items()
            if deepest[row[0]] in ds}
    got = {tuple(r) for r in moves.oldest_address(spark, data_dir(scale)).collect()}
    assert got == want


def test_resident_address_history_brute_force(spark):
    depths = _walk(_fetch("address_moves", "odd", "resident_id, pcode, new_pcode"))
    level = {row: max(ds) for row, ds in depths.items()}
    districts = dict(_fetch("postal_codes", "odd", "pcode, district_name"))
    want = {}
    for rid in {row[0] for row in level}:
        mine = {row: lv for row, lv in level.items() if row[0] == rid}
        top = max(mine.values())
        current = min(row[1] for row in mine if row[2] is None)
        oldest = min(row[1] for row, lv in mine.items() if lv == top)
        want[rid] = (current, oldest, top - 1, districts.get(current))
    got = {r["resident_id"]: (r["current_pcode"], r["oldest_pcode"], r["moves"],
                              r["current_district"])
           for r in moves.resident_address_history(spark, data_dir("odd")).collect()}
    assert got == want


def test_distinct_customers_within_five_percent(spark):
    exact: dict = {}
    for shop, cust in set(_fetch("receipts", SMALL, "shop_id, cust_id")):
        exact[shop] = exact.get(shop, 0) + 1
    got = receipts.shop_distinct_customers_approx(spark, data_dir(SMALL)).collect()
    assert {r["shop_id"] for r in got} == set(exact)
    for r in got:
        assert abs(r["customers_est"] - exact[r["shop_id"]]) <= 0.05 * exact[r["shop_id"]]


def test_price_quantiles_within_rank_error(spark):
    path = f"{data_dir('odd')}/receipts.parquet"
    prices: dict = {}
    for shop, price in duckdb.sql(
            f"SELECT shop_id, price FROM (SELECT DISTINCT * FROM read_parquet('{path}'))"
    ).fetchall():
        prices.setdefault(shop, []).append(price)
    for r in receipts.receipt_price_quantiles_approx(spark, data_dir("odd")).collect():
        values = sorted(prices[r["shop_id"]])
        n = len(values)
        assert r["receipts"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [k + 1 for k, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_upsert_any_batches_any_order_same_table(spark):
    feed = load(spark, data_dir(SMALL), "reservations")
    whole = shops.reservations_upsert(spark, data_dir(SMALL))
    table_dir = f"{new_run_dir(spark, 'upsert-law')}/current"
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=11)
    for part in (parts[2], parts[0], parts[1]):
        shops.upsert_reservations(part, table_dir)
    shops.upsert_reservations(parts[0], table_dir)  # applied twice
    batched = read_buckets(spark, table_dir, SCHEMAS["reservations"])
    assert batched.count() == whole.count()
    assert batched.exceptAll(whole).count() == 0
    assert len(committed_versions(spark, table_dir)) == 4
    # One reservation rewrites the one bucket that holds it.
    shops.upsert_reservations(feed.where(F.col("reserve_id") == feed.first()["reserve_id"]), table_dir)
    latest = version_path(table_dir, 5)
    assert len(subfolders(spark, latest)) == 1
    assert read_buckets(spark, table_dir, SCHEMAS["reservations"]).exceptAll(whole).count() == 0


def test_load_typed_tables_counts_and_rerun(spark):
    out_dir = new_run_dir(spark, "load-law")
    first = {r["table_name"]: r for r in
             loading.load_typed_tables(spark, data_dir("odd"), out_dir).collect()}
    assert set(first) == set(SCHEMAS)
    for name, r in first.items():
        assert r["rows_read"] == r["rows_loaded"] + r["rows_rejected"]
        table = read_latest(spark, f"{out_dir}/tables/{name}")
        assert table.count() == r["rows_loaded"]
        assert table.distinct().count() == r["rows_loaded"]
    second = {r["table_name"]: tuple(r) for r in
              loading.load_typed_tables(spark, data_dir("odd"), out_dir).collect()}
    assert second == {k: tuple(v) for k, v in first.items()}


def test_constraint_load_refuses_duplicate_keys(spark, tmp_path):
    # Made-up residents: id 1 twice, one bad sex value, one long name.
    rows = [(1, "佐藤", None, "川谷県", None, "男", 30, None, None, None),
            (1, "佐藤", None, "川谷県", None, "男", 30, None, None, None),
            (2, "x" * 40, None, "森岡府", None, "女 ", 150, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["residents"])
    root = str(tmp_path)
    df.write.parquet(f"{root}/residents.parquet")
    with pytest.raises(ValueError):
        residents.constraint_violations(spark, root)
    report = residents.residents_violations(df)
    got = sorted((r["resident_id"], r["rule"], r["detail"]) for r in report.collect())
    assert got == [(1, "duplicate_key", "2"), (2, "check:age", "150"),
                   (2, "check:sex", "女 "), (2, "length:name", "x" * 40)]


def test_versions_never_overwrite(spark):
    table_dir = f"{new_run_dir(spark, 'versions')}/t"
    write_version(spark.range(3), table_dir)
    write_version(spark.range(5), table_dir)
    assert committed_versions(spark, table_dir) == [1, 2]
    assert read_latest(spark, table_dir).count() == 5


def test_clustered_copy_is_range_laid_out(spark):
    # Adaptive execution sizes the range partitions; small ones force files.
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        copy = receipts.receipts_clustered_copy(spark, data_dir(SMALL))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    spans = (copy.groupBy(F.input_file_name().alias("f"))
             .agg(F.min("issued_at").alias("lo"), F.max("issued_at").alias("hi"))
             .orderBy("lo").collect())
    assert len(spans) > 1
    for a, b in zip(spans, spans[1:]):
        assert a["hi"] <= b["lo"]


def test_residents_without_phone_is_null_only(spark, tmp_path):
    # Made-up rows: an empty and a blank phone are values, not missing.
    rows = [(1, "a", None, "x", None, "男", 1, None, None, None),
            (2, "b", "", "x", None, "男", 1, None, None, None),
            (3, "c", " ", "x", None, "男", 1, None, None, None)]
    root = str(tmp_path / uuid.uuid4().hex)
    spark.createDataFrame(rows, SCHEMAS["residents"]).write.parquet(
        f"{root}/residents.parquet")
    got = residents.residents_without_phone(spark, root).collect()
    assert [r["resident_id"] for r in got] == [1]


def test_load_fails_on_schema_mismatch(spark, tmp_path):
    # Made-up companies table whose code column is a number, not text.
    root = str(tmp_path)
    spark.createDataFrame([(1, "a", "A")], "co_cd int, co_name string, district string") \
        .write.parquet(f"{root}/companies.parquet")
    with pytest.raises(ValueError, match="schema mismatch"):
        loading.load_one(spark, root, "companies", f"{root}/out")


def test_receipts_page_larger_than_a_day(spark):
    root = data_dir("sf0.01")
    rows = {(r["issued_at"], r["receipt_id"]) for r in load(spark, root, "receipts").collect()}
    latest = sorted(rows, reverse=True)
    for size in (5_000, len(rows) + 10):
        page = receipts.receipts_keyset_page(spark, root, before_time="2999-01-01 00:00:00", page_size=size)
        got = sorted(page.collect(), key=lambda r: r["pos"])
        assert [(r["issued_at"], r["receipt_id"]) for r in got] == latest[:size]
        assert [r["pos"] for r in got] == list(range(1, len(got) + 1))
