"""Laws of histories, cohorts and link checks, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from tessera.plans import customers, history, moves, references
from tessera.sources.versions import read_latest
from tests.conftest import data_dir

DAY = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]


def test_periods_follow_each_other_whatever_the_order(spark):
    rng = random.Random(1)
    feed = [(key, day, rng.choice(["a", "b", None]), rng.choice([1, None]))
            for key in range(30) for day in rng.sample(DAY, rng.randint(1, 9))]
    schema = "id int, told timestamp_ntz, name string, size int"
    results = []
    for _ in range(2):
        rng.shuffle(feed)
        rows = spark.createDataFrame(feed + feed[:20], schema).repartition(5)
        results.append(sorted(map(tuple, history.versions_to_periods(rows, "id", "told").collect()),
                              key=lambda r: (r[0], r[3])))
    assert results[0] == results[1]
    stands = {key: {} for key in range(30)}
    for key, day, *content in feed:
        stands[key][day] = tuple(content)
    for key, versions in stands.items():
        mine = [r for r in results[0] if r[0] == key]
        assert mine[0][3] == min(versions) and mine[-1][4] is None
        assert [r[4] for r in mine[:-1]] == [r[3] for r in mine[1:]]
        assert [r[5] for r in mine] == [False] * (len(mine) - 1) + [True]
        for day, content in versions.items():
            (held,) = [r[1:3] for r in mine if r[3] <= day and (r[4] is None or day < r[4])]
            assert held == content


def test_history_is_a_table(spark, tmp_path):
    rows = history.reservation_history(spark, data_dir("odd"), str(tmp_path))
    assert read_latest(spark, f"{tmp_path}/history").count() == rows.count() > 0


def test_cohorts_begin_whole_and_hold_every_customer(spark):
    rows = customers.customer_retention(spark, data_dir("sf0.01")).collect()
    begun = [r for r in rows if r["months_since"] == 0]
    assert {r["cohort"] for r in begun} == {r["cohort"] for r in rows}
    assert all(r["share"] == 1 for r in begun)
    receipts = spark.read.parquet(f"{data_dir('sf0.01')}/receipts.parquet")
    assert sum(r["cohort_size"] for r in begun) == receipts.select("cust_id").distinct().count()


def test_broken_keys_are_written_with_their_links(spark, tmp_path):
    report = references.broken_references(spark, data_dir("odd"), str(tmp_path)).collect()
    stored = read_latest(spark, f"{tmp_path}/broken_keys").collect()
    assert len(report) == 12 and any(r["broken_keys"] for r in report)
    for link in report:
        keys = [r for r in stored if r["child"] == link["child"]]
        assert len({r["key"] for r in keys}) == len(keys) == link["broken_keys"]
        assert sum(r["rows"] for r in keys) == link["broken_rows"]


def test_links_without_rows_and_null_keys(spark):
    tables = {"a": spark.createDataFrame([(1,), (None,)], "id int"),
              "b": spark.createDataFrame([("1",), ("1",), ("01",), (None,)], "a_id string")}
    got = {(r["key"], r["rows"], r["known"]) for r in
           references.check_links(tables, {"b": {"a_id": "a"}}).collect()}
    assert got == {("1", 2, True), ("01", 1, False), (None, 1, None)}


def test_home_address_on_the_days_around_moves(spark, tmp_path):
    """A customer with many receipts, moves on one day, and every way to fall back."""
    day = dt.date(2024, 1, 10)
    tables = {
        "address_moves": ([(1, "9", "8", day), (1, "7", "6", day), (1, "8", "5", day + dt.timedelta(9)),
                           (1, "5", None, None), (1, "5", None, None), (2, "3", "2", day), (4, "x", "y", None)],
                          "resident_id long, pcode string, new_pcode string, moved_on date"),
        "residents": ([(1, "000-0001"), (2, "12 3-4"), (3, "5-5"), (4, None)], "resident_id long, pcode string"),
        "postal_codes": ([("7", "seven"), ("1234", None), ("55", "five")], "pcode string, district_name string"),
    }
    receipts = [(i, 1, DAY[i % 40], "s", i, 1, None, DAY[0]) for i in range(400)]
    receipts += [(500 + c, c, DAY[20], "s", 1, 1, None, DAY[0]) for c in (2, 3, 4, 5)]
    tables["receipts"] = (receipts + receipts[:50], "receipt_id long, cust_id long, issued_at timestamp_ntz, "
                          "shop_id string, seq long, price int, payment string, loaded_at timestamp_ntz")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = moves.receipt_home_address(spark, str(tmp_path)).collect()
    assert sorted(r["receipt_id"] for r in got) == sorted(r[0] for r in receipts)
    homes = {r["receipt_id"]: (r["home_pcode"], r["district_name"]) for r in got}
    for receipt, customer, time, *_ in receipts[:400]:
        left = time.date() < day, time.date() < day + dt.timedelta(9)
        assert homes[receipt] == (("7", "seven") if left[0] else ("8", None) if left[1] else ("5", None))
    assert [homes[500 + c] for c in (2, 3, 4, 5)] == [("1234", None), ("55", "five"), (None, None), (None, None)]
