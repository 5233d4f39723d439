"""Coverage of areas, booking curves, companion shops and visitor forecasts."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from tessera.plans import areas, companions, forecasts
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_areas_hold_every_resident_and_shop(spark, scale):
    form = lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().lower()
    counts = {}
    for table, column in (("residents", "address"), ("shops", "area")):
        rows = spark.read.parquet(f"{data_dir(scale)}/{table}.parquet").select(column).collect()
        counts[table] = Counter(form(r[0]) for r in rows)
    names = set(counts["residents"] + counts["shops"])
    longer = defaultdict(list)
    for name in names - {None, ""}:
        longer[name[:-1]].append(name)
    stands_for = {}
    for name in names:
        whole = [n for n in longer.get(name, []) if n not in longer]
        stands_for[name] = whole[0] if len(whole) == 1 else name
    want = {area: [0, 0] for area in stands_for.values()}
    for i, table in enumerate(("residents", "shops")):
        for name, n in counts[table].items():
            want[stands_for[name]][i] += n
    got = areas.area_shop_coverage(spark, data_dir(scale)).collect()
    assert len(got) == len(want)
    for r in got:
        residents, shops = want[r["area"]]
        assert (r["residents"], r["shops"]) == (residents, shops)
        assert r["residents_per_shop"] == (residents / shops if shops else None)


def test_names_that_lost_a_character(spark):
    names = ["abcd", "abc", "ab", "x", "xy", "xz", "", None, "q"]
    got = areas.mend_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    # "ab" only begins "abc", which is damaged itself; "x" and "" begin several whole names or none alone.
    assert {r["name"]: r["area"] for r in got} == {
        "abcd": "abcd", "abc": "abcd", "ab": "ab", "x": "x", "xy": "xy", "xz": "xz", "": "q", None: None, "q": "q"}


@pytest.mark.parametrize("widest", [0, 2, 8])
def test_companions_count_customers_who_buy_everywhere(spark, widest):
    rng = random.Random(widest)
    shops = [f"s{i}" for i in range(40)]
    bought = {(c, s) for c in range(6) for s in shops if rng.random() < 0.7}
    bought |= {(c, rng.choice(shops)) for c in range(6, 90) for _ in range(3)}
    of = defaultdict(set)
    for customer, shop in bought:
        of[shop].add(customer)
    want = set()
    for a in of:
        found = [(-len(of[a] & of[b]) / len(of[a] | of[b]), b) for b in of if b != a and len(of[a] & of[b]) >= 2]
        want |= {(a, i + 1, b, len(of[a] & of[b]), -o) for i, (o, b) in enumerate(sorted(found)[:5])}
    visits = spark.createDataFrame(sorted(bought), "cust_id long, shop_id string")
    assert {tuple(r) for r in companions.companions(visits, widest=widest).collect()} == want


def test_tasks_that_compare_shops_grow_with_their_pairs(spark):
    """50 customers with 20 shops each make 9500 pairs, however few rows they have."""
    visits = spark.createDataFrame([(c, f"s{c % 5 * 20 + i}") for c in range(50) for i in range(20)],
                                   "cust_id long, shop_id string")
    few = companions.companions(visits, widest=0)
    many = companions.companions(visits, widest=0, pairs_per_task=500)
    assert many.rdd.getNumPartitions() == 21  # 50 * 20 * 21 / 2 rows and pairs by 500
    assert few.rdd.getNumPartitions() < 21
    assert sorted(many.collect()) == sorted(few.collect()) and many.count() == 500


def _errors(rows, counts):
    """Sum of the forecasts' errors and of those of each shop's earlier mean."""
    own = plain = 0
    for r in rows:
        early = [n for _, n in sorted(counts[r["shop_id"]].items())][:-7]
        if r["customers"] is not None and early:
            own += abs(r["expected"] - r["customers"])
            plain += abs(sum(early) / len(early) - r["customers"])
    return own, plain


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecasts_cover_their_days_and_beat_the_mean(spark, scale):
    counts = defaultdict(dict)
    for r in spark.read.parquet(f"{data_dir(scale)}/daily_visits.parquet").where("customers is not null").collect():
        counts[r["shop_id"]][r["record_date"]] = r["customers"]
    rows = forecasts.visit_forecast(spark, data_dir(scale)).collect()
    assert len({(r["shop_id"], r["record_date"]) for r in rows}) == len(rows)
    assert all(r["expected"] >= 0 for r in rows)
    for shop, days in counts.items():
        mine = sorted((r["record_date"], r["customers"]) for r in rows if r["shop_id"] == shop
                      and r["customers"] is not None)
        assert mine == sorted(days.items())[-7:]
        ahead = [(r["record_date"] - max(days)).days for r in rows if r["shop_id"] == shop and r["customers"] is None]
        assert sorted(ahead) == list(range(1, 8))
    own, plain = _errors(rows, counts)
    assert own <= plain / 2


def test_forecasts_do_not_know_the_days_they_are_checked_on(spark, tmp_path):
    """The last counts are replaced by made-up ones; their forecasts stay."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    visits = spark.read.parquet(f"{data_dir('odd')}/daily_visits.parquet").where("customers is not null").distinct()
    back = F.row_number().over(Window.partitionBy("shop_id").orderBy(F.desc("record_date")))
    changed = visits.withColumn("customers", F.when(back <= 7, 9999).otherwise(F.col("customers")).cast("int"))
    changed.write.parquet(f"{tmp_path}/daily_visits.parquet")
    told = lambda root: {(r["shop_id"], r["record_date"]): round(r["expected"], 6) for r in
                         forecasts.visit_forecast(spark, root).collect() if r["customers"] is not None}
    assert told(str(tmp_path)) == told(data_dir("odd"))
