"""Typed loading: counts, tables and quarantine agree, also without rows."""

from __future__ import annotations

from tessera.plans.loading import load_one
from tessera.sources.tables import SCHEMAS
from tessera.sources.versions import read_latest


def test_counts_match_what_is_written(spark, tmp_path):
    rows = [("1", "a", "A"), ("1", "a", "A"), ("1", "a", "A"), ("2", None, "B"), ("2", None, "B"), ("3", "c", "C")]
    for case, given, want in (("some", rows, (6, 2, 4)), ("none", [], (0, 0, 0))):
        spark.createDataFrame(given, SCHEMAS["companies"]).write.parquet(f"{tmp_path}/{case}/companies.parquet")
        out = f"{tmp_path}/{case}/out"
        assert load_one(spark, f"{tmp_path}/{case}", "companies", out) == ("companies", *want)
        assert read_latest(spark, f"{out}/tables/companies").count() == want[1]
        rejected = read_latest(spark, f"{out}/quarantine/companies").collect()
        assert sum(r["rejected_rows"] for r in rejected) == want[2]
        assert {r["reason"] for r in rejected} == ({"copy", "null:co_name"} if given else set())
