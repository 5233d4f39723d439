"""Operators on small tables built here, checked against brute force or the
hand-derived results of the classic examples. All rows (names, codes,
prices, scores) are made up for the tests."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tessera.operators.aggregates import exact_median, label_by_count, pivot_sum
from tessera.operators.hierarchy import chain_levels, chain_paths
from tessera.operators.mutate import (delete_where, merge_update, update_long,
                                      update_where, update_wide)
from tessera.operators.ordered import (_SLICE, _as_number, _slice_hot_groups,
                                       _slice_whole_table, sequence_window)
from tessera.operators.ranking import value_ranks
from tessera.operators.rows import first_row, rows_at_min
from tessera.operators.sequences import (cycle_value, find_gaps, find_islands,
                                         prefix_rank)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _seq_rows(n_hot=400, seed=7):
    """One hot key, several small ones, repeated rows and tied times."""
    rnd = random.Random(seed)
    rows, rid = [], 0
    for key, n in [(1, n_hot), (2, 5), (3, 1), (4, 30)]:
        for _ in range(n):
            rid += 1
            rows.append((rid, key, rnd.randint(0, 50), rnd.randint(-5, 100)))
    rows += rows[:20]  # exact repeats
    rnd.shuffle(rows)
    return rows


def _expected_sequence(rows, by_key=True):
    distinct = sorted(set(rows), key=lambda r: (r[2], r[0]))
    groups: dict = {}
    for r in distinct:
        groups.setdefault(r[1] if by_key else 0, []).append(r)
    out = {}
    for grp in groups.values():
        for i, r in enumerate(grp):
            out[r[0]] = (i + 1, len(grp) - i, len(grp),
                         grp[i - 1][3] if i else None,
                         grp[i + 1][2] if i + 1 < len(grp) else None)
    return out


@pytest.mark.parametrize("rows_per_slice", [10, 1_000_000])
@pytest.mark.parametrize("by_key", [True, False])
def test_sequence_window_matches_brute_force(spark, rows_per_slice, by_key):
    rows = _seq_rows()
    df = spark.createDataFrame(rows, "id long, k long, t long, v int")
    out = sequence_window(
        df, ["k"] if by_key else [], ["t", "id"], number="rn",
        number_from_end="back", group_size="n", previous={"pv": "v"},
        following={"nt": "t"}, split_on="t", drop_copies_by=["id"],
        rows_per_slice=rows_per_slice)
    got = {r["id"]: (r["rn"], r["back"], r["n"], r["pv"], r["nt"])
           for r in out.collect()}
    assert got == _expected_sequence(rows, by_key)
    assert out.columns[:4] == ["id", "k", "t", "v"]


@pytest.mark.parametrize("by_key", [True, False])
def test_slices_stay_small_beside_an_outlier(spark, by_key):
    df = spark.range(5_000).select(
        F.lit("k").alias("k"), "id",
        F.when(F.col("id") == 0, F.lit("0001-01-01")).otherwise(F.lit("2024-03-31"))
         .cast("timestamp_ntz").alias("day")).select(
        "k", "id", (F.col("day") + F.make_dt_interval(secs=F.col("id"))).alias("t"))
    pos = _as_number(df, "t")
    sliced = (_slice_hot_groups(df, ["k"], pos, 500) if by_key
              else _slice_whole_table(df, pos, 5_000, 500))
    sizes = [r["count"] for r in sliced.groupBy(_SLICE).count().collect()]
    assert sum(sizes) == 5_000 and max(sizes) <= 600
    out = sequence_window(df, ["k"] if by_key else [], ["t", "id"], number="n",
                          split_on="t", rows_per_slice=500)
    assert out.where("n <> id + 1").count() == 0 and out.count() == 5_000


def test_slicing_does_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("SELECT timestamp_ntz'2024-03-31 02:30:00' AS t")  # skipped in Berlin
    try:
        found = set()
        for name in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.add(df.select(_as_number(df, "t")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(found) == 1


def test_sequence_window_plain_path(spark):
    rows = list(set(_seq_rows()))
    df = spark.createDataFrame(rows, "id long, k long, t long, v int")
    out = sequence_window(df, ["k"], ["t", "id"], number="rn",
                          number_from_end="back", group_size="n",
                          previous={"pv": "v"}, following={"nt": "t"})
    got = {r["id"]: (r["rn"], r["back"], r["n"], r["pv"], r["nt"])
           for r in out.collect()}
    assert got == _expected_sequence(rows)


@pytest.mark.parametrize("rows_per_slice", [3, 4_000_000])
def test_exact_median_odd_even_and_nulls(spark, rows_per_slice):
    rnd = random.Random(3)
    rows = [(g, rnd.choice([None, *range(-3, 40)])) for g in "abcde"
            for _ in range(rnd.randint(1, 60))]
    rows += [("z", None)]
    df = spark.createDataFrame(rows, "g string, x int")
    got = {r["g"]: (r["n"], r["median"]) for r in
           exact_median(df, ["g"], "x", rows_per_slice=rows_per_slice).collect()}
    for g in "abcde":
        values = [x for k, x in rows if k == g and x is not None]
        assert got[g] == (len(values), float(statistics.median(values)))
    overall = exact_median(df, [], "x", rows_per_slice=rows_per_slice).first()
    values = [x for _, x in rows if x is not None]
    assert overall["median"] == float(statistics.median(values))


def test_median_examples(spark):
    odd = spark.createDataFrame([(w,) for w in [50, 60, 55, 60, 70, 75, 80]], "w int")
    assert exact_median(odd, [], "w").first()["median"] == 60.0
    even = spark.createDataFrame([(w,) for w in [50, 60, 55, 60, 70, 75, 80, 90]],
                                 "w int")
    assert exact_median(even, [], "w").first()["median"] == 65.0


def test_gaps_and_islands_tile_the_range(spark):
    df = spark.createDataFrame([(n,) for n in [1, 3, 4, 7, 8, 9, 12, 12, None]],
                               "num int")
    gaps = _rows(find_gaps(df, [], "num"), "gap_start", "gap_end")
    islands = _rows(find_islands(df, [], "num"), "run_start", "run_end", "days")
    assert gaps == [(2, 2), (5, 6), (10, 11)]
    assert islands == [(1, 1, 1), (3, 4, 2), (7, 9, 3), (12, 12, 1)]
    covered = sorted([x for a, b in gaps for x in range(a, b + 1)]
                     + [x for a, b, _ in islands for x in range(a, b + 1)])
    assert covered == list(range(1, 13))


def test_prefix_rank_and_nearest(spark):
    codes = ["4130001", "4130002", "4130103", "4130041", "4103213", "4380824"]
    df = spark.createDataFrame([(c,) for c in codes], "pcode string")
    got = dict(_rows(df.select("pcode", prefix_rank("pcode", "4130033").alias("r")),
                     "pcode", "r"))
    assert [got[c] for c in codes] == [2, 2, 3, 2, 5, 6]
    unmatched = spark.createDataFrame([("9999999",)], "pcode string")
    assert unmatched.select(prefix_rank("pcode", "4130033")).first()[0] is None


def _walk_brute(rows):
    """Depths of every simple path from a root, by depth-first search."""
    found = set()
    by_parent: dict = {}
    for r in rows:
        by_parent.setdefault((r[0], r[2]), []).append(r)

    def go(row, depth, path):
        found.add((*row, depth))
        for child in by_parent.get((row[0], row[1]), []):
            if child not in path:
                go(child, depth + 1, path | {child})

    for r in set(rows):
        if r[2] is None:
            go(r, 1, {r})
    return found


def test_chain_walks_match_brute_force(spark):
    rows = [("A", "4130001", "4130002"), ("A", "4130002", "4130103"),
            ("A", "4130103", None), ("B", "4130041", None),
            ("C", "4103213", "4380824"), ("C", "4380824", None),
            # a loop back to the start, without any current row
            ("D", "1", "2"), ("D", "2", "1"),
            # a code repeated in the chain (two rows point at 3)
            ("E", "3", None), ("E", "4", "3"), ("E", "3", "4"), ("E", "5", "3"),
            ("A", "4130001", "4130002")]
    df = spark.createDataFrame(rows, "who string, pcode string, new_pcode string")
    brute = _walk_brute(rows)
    paths = set(tuple(r) for r in chain_paths(df, "who", "pcode", "new_pcode")
                .select("who", "pcode", "new_pcode", "depth").collect())
    assert paths == brute
    levels = {(r[0], r[1], r[2]): r[3] for r in chain_levels(
        df, "who", "pcode", "new_pcode")
        .select("who", "pcode", "new_pcode", "level").collect()}
    want: dict = {}
    for who, p, n, d in brute:
        want[(who, p, n)] = min(d, want.get((who, p, n), d))
    assert levels == want
    assert levels[("A", "4130001", "4130002")] == 3


@pytest.mark.parametrize("rows_per_slice", [2, 1_000_000])
def test_fills_and_blanking(spark, rows_per_slice):
    rows = [("A", 1, 50), ("A", 2, None), ("A", 3, None), ("A", 4, 70),
            ("A", 5, None), ("A", 6, 900), ("B", 1, 10), ("B", 2, 20),
            ("B", 3, None), ("B", 4, 3), ("B", 5, None), ("B", 6, None)]
    df = spark.createDataFrame(rows, "k string, seq int, val int")
    filled = sequence_window(df, ["k"], ["seq"], latest_non_null={"fwd": "val"},
                             first_non_null={"first": "val"}, latest_before={"prev": "val"},
                             split_on="seq", rows_per_slice=rows_per_slice)
    assert [v for _, _, v in _rows(filled, "k", "seq", "fwd")] == \
        [50, 50, 50, 70, 70, 900, 10, 20, 20, 3, 3, 3]
    first = filled.withColumn("val", F.coalesce("val", "first"))
    assert [v for _, _, v in _rows(first, "k", "seq", "val")] == \
        [50, 50, 50, 70, 50, 900, 10, 20, 10, 3, 10, 10]
    blanked = filled.select("k", "seq", F.nullif("fwd", "prev").alias("val"))
    assert _rows(blanked, "k", "seq", "val") == sorted(
        rows, key=lambda r: (r[0], r[1]))
    again = sequence_window(blanked, ["k"], ["seq"], latest_non_null={"fwd": "val"})
    assert _rows(again, "k", "seq", "fwd") == _rows(filled, "k", "seq", "fwd")


@pytest.mark.parametrize("rows_per_slice", [2, 4_000_000])
def test_ranks_match_sql_semantics(spark, rows_per_slice):
    ages = [30, 21, 45, 45, 70, 19, 30, 30, 88, None]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "id int, age int")
    got = {r["id"]: (r["rk"], r["dr"]) for r in
           value_ranks(df, [], "age", descending=True, rank="rk",
                       dense_rank="dr", rows_per_slice=rows_per_slice).collect()}
    present = [a for a in ages if a is not None]
    for i, a in enumerate(ages):
        if a is None:
            assert i not in got
            continue
        assert got[i] == (1 + sum(x > a for x in present),
                          1 + len({x for x in present if x > a}))


def test_cycle_value_matches_a_counter():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    for start, step, lo, hi in [(1, 1, 1, 5), (3, 2, 1, 10), (1, 3, 1, 10)]:
        expect, v = [], start
        for _ in range(25):
            expect.append(v)
            v = v + step if v + step <= hi else lo
        df = spark.range(1, 26).select(
            cycle_value(F.col("id"), start, step, lo, hi).alias("v"))
        assert [r["v"] for r in df.orderBy(F.monotonically_increasing_id())
                .collect()] == expect


def test_first_row_and_min_ties(spark):
    rows = [("A", 1, 500), ("A", 2, 1000), ("A", 3, 700), ("B", 5, 100),
            ("B", 6, 5000), ("B", 7, 300), ("B", 9, 200), ("B", 12, 1000),
            ("C", 10, 600), ("C", 15, 100), ("C", 17, 500), ("D", 3, 2000),
            ("D", 3, 2000)]
    df = spark.createDataFrame(rows, "cust string, seq int, price int")
    assert _rows(first_row(df, ["cust"], ["seq"]), "cust", "seq", "price") == \
        [("A", 1, 500), ("B", 5, 100), ("C", 10, 600), ("D", 3, 2000)]
    ties = spark.createDataFrame([("A", 1, 5), ("A", 2, 5), ("A", 3, 7)],
                                 "k string, s int, v int")
    assert _rows(rows_at_min(ties, ["k"], "v"), "s") == [(1,), (2,)]


def test_pivot_and_labels(spark):
    pop = [("徳島", "1", 60), ("徳島", "2", 40), ("香川", "1", 90),
           ("香川", "2", 100), ("愛媛", "1", 100), ("愛媛", "2", 50),
           ("高知", "1", 100), ("高知", "2", 100), ("福岡", "1", 20),
           ("福岡", "2", 200), ("佐賀", "1", 0)]
    df = spark.createDataFrame(pop, "pref string, sex string, pop int")
    got = _rows(pivot_sum(df, ["pref"], "sex", {"m": "1", "f": "2"}, "pop"),
                "pref", "m", "f")
    assert ("佐賀", 0, 0) in got and ("福岡", 20, 200) in got
    emp = [("Jim", "開発"), ("Carl", "営業"), ("Kim", "開発"), ("Kim", "営業"),
           ("Joe", "a"), ("Joe", "b"), ("Joe", "c")]
    df = spark.createDataFrame(emp, "name string, team string")
    got = dict(_rows(label_by_count(df, "name", "team", "label", "2つを兼務",
                                    "3つ以上を兼務"), "name", "label"))
    assert got == {"Jim": "開発", "Carl": "営業", "Kim": "2つを兼務",
                   "Joe": "3つ以上を兼務"}


def test_updates_read_pre_update_rows(spark):
    df = spark.createDataFrame([(1, 10, 100), (2, 20, None), (3, 30, 300)],
                               "id int, a int, b int")
    swapped = update_where(df, F.col("id") >= 2, {"a": F.col("b"), "b": F.col("a")})
    assert _rows(swapped, "id", "a", "b") == [(1, 10, 100), (2, None, 20),
                                              (3, 300, 30)]
    kept = delete_where(df, F.col("b") > 150)
    assert _rows(kept, "id") == [(1,), (2,)]


def test_wide_and_long_refresh(spark):
    # Scores by subject, as long rows, refresh a wide per-student table.
    long = spark.createDataFrame(
        [("A001", "英語", 100), ("A001", "国語", 58), ("A001", "数学", 90),
         ("B002", "英語", 77), ("B002", "国語", 60), ("C001", "英語", 52),
         ("C003", "英語", 52), ("C003", "国語", 49), ("C003", "社会", 100)],
        "sid string, subject string, score int")
    src = pivot_sum(long, ["sid"], "subject",
                    {"en": "英語", "nl": "国語", "mt": "数学"}, "score", fill=None)
    target = spark.createDataFrame([(s, -1, -1, -1) for s in
                                    ["A001", "B002", "C003", "D004"]],
                                   "sid string, en int, nl int, mt int")
    blank = _rows(update_wide(target, src, "sid", ["en", "nl", "mt"]),
                  "sid", "en", "nl", "mt")
    assert blank == [("A001", 100, 58, 90), ("B002", 77, 60, None),
                     ("C003", 52, 49, None), ("D004", None, None, None)]
    zero = _rows(update_wide(target, src, "sid", ["en", "nl", "mt"], default=0,
                             matched_only=True), "sid", "en", "nl", "mt")
    assert zero == [("A001", 100, 58, 90), ("B002", 77, 60, 0),
                    ("C003", 52, 49, 0), ("D004", -1, -1, -1)]
    tgt_long = spark.createDataFrame(
        [("A001", "en", 0), ("A001", "xx", 0), ("D004", "en", 0)],
        "sid string, name string, value int")
    wide = spark.createDataFrame([("A001", 100, 58, 90)],
                                 "sid string, en int, nl int, mt int")
    assert _rows(update_long(tgt_long, wide, "sid", "name", "value",
                             ["en", "nl", "mt"]), "sid", "name", "value") == \
        [("A001", "en", 100), ("A001", "xx", None), ("D004", "en", None)]
    assert _rows(update_long(tgt_long, wide, "sid", "name", "value",
                             ["en", "nl", "mt"], default=0),
                 "sid", "name", "value") == \
        [("A001", "en", 100), ("A001", "xx", 0), ("D004", "en", 0)]


def test_merge_update_flags_changes(spark):
    target = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    source = spark.createDataFrame([(1, "a"), (2, "b"), (9, "z")], "k int, v string")
    out = _rows(merge_update(target, source, "k", {"v": "v"}, changed="changed"),
                "k", "v", "changed")
    assert out == [(1, "a", False), (2, "b", True), (3, "c", False)]


@pytest.mark.parametrize("rows_per_slice", [7, 1_000_000])
def test_sequence_window_fills_match_brute_force(spark, rows_per_slice):
    rnd = random.Random(5)
    rows = []
    for key, n in [("hot", 120), ("a", 9), ("b", 1), ("c", 4)]:
        for seq in range(1, n + 1):
            val = None if rnd.random() < 0.5 else rnd.randint(0, 9)
            rows.append((key, seq, val))
    rows += rows[:10]  # exact repeats
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, seq int, val int")
    out = sequence_window(df, ["k"], ["seq"], latest_non_null={"fwd": "val"},
                          first_non_null={"first": "val"}, previous={"pv": "val"},
                          split_on="seq", drop_copies_by=["k", "seq"],
                          rows_per_slice=rows_per_slice)
    got = {(r["k"], r["seq"]): (r["fwd"], r["first"], r["pv"]) for r in out.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        series = sorted({r for r in rows if r[0] == key}, key=lambda r: r[1])
        last = first = prev = None
        for _, seq, val in series:
            if val is not None:
                last = val
                first = val if first is None else first
            want[(key, seq)] = (last, first, prev)
            prev = val
    assert got == want


def test_chain_walk_follows_a_chain_to_its_end(spark):
    rows = [("A", str(i), str(i - 1) if i else None) for i in range(6)]
    df = spark.createDataFrame(rows, "who string, pcode string, new_pcode string")
    assert sorted(r["level"] for r in chain_levels(df, "who", "pcode", "new_pcode").collect()) \
        == [1, 2, 3, 4, 5, 6]
