"""Tables that jobs write beside their result hold all their columns and rows."""

from __future__ import annotations

from tessera.plans import residents, shops
from tessera.session import new_run_dir
from tessera.sources.tables import SCHEMAS
from tessera.sources.versions import read_latest
from tests.conftest import data_dir


def test_written_versions_are_complete(spark):
    root = data_dir("sf0.001")
    out = new_run_dir(spark, "written")
    left = shops.delete_cancelled(spark, root, out).count()
    stored = read_latest(spark, f"{out}/reservations", None)
    assert stored.columns == SCHEMAS["reservations"].fieldNames() and stored.count() == left
    merged = residents.resident_pcode_merge(spark, root, out)
    stored = read_latest(spark, f"{out}/residents", None)
    assert stored.columns == SCHEMAS["residents"].fieldNames()
    assert stored.exceptAll(merged.drop("changed")).isEmpty()


def test_quarantine_names_the_broken_rules(spark):
    root = data_dir("sf0.001")
    out = new_run_dir(spark, "quarantine")
    report = residents.constraint_violations(spark, root, out)
    held = read_latest(spark, f"{out}/quarantine_residents", None)
    assert held.columns == [*SCHEMAS["residents"].fieldNames(), "rules"]
    assert held.count() == report.select("resident_id").distinct().count()
