"""Plan checks: the physical plans the jobs get are the ones intended."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import tessera.plans
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    found = []
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        module = importlib.import_module(f"tessera.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn).parameters
            params = list(sig)
            optional = all(p.default is not p.empty for p in list(sig.values())[2:])
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] \
                    and optional and not name.startswith("_"):
                found.append(pytest.param(fn, id=name))
    return found


@pytest.mark.parametrize("job", _jobs())
def test_no_row_udfs_or_pairwise_joins(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job.__name__ not in ("area_name_match", "area_shop_coverage"):
        assert "ArrowEvalPython" not in plan


def test_first_rows_are_reduced_before_the_shuffle(spark):
    from tessera.plans import receipts

    plan = _plan(receipts.first_receipt_per_customer(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # The lowest price of each customer is aggregated and joined back.
    plan = _plan(receipts.lowest_receipt_per_customer(spark, data_dir("sf0.01")))
    assert "partial_min(price" in plan and "Window" not in plan


def test_address_walks_shuffle_once_per_resident(spark):
    from tessera.plans import moves

    assert _plan(moves.oldest_address(spark, data_dir("sf0.01"))).count("Exchange") <= 2


def test_point_filters_reach_the_scan(spark):
    from tessera.plans import receipts

    plan = _plan(receipts.receipt_point_lookup(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(cust_id), IsNotNull(seq), EqualTo(cust_id," in plan
    plan = _plan(receipts.receipts_in_period(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(issued_at" in plan and "LessThan(issued_at" in plan


def test_only_needed_columns_are_read(spark):
    from tessera.plans import receipts

    plan = _plan(receipts.receipt_global_number(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<receipt_id:bigint,issued_at:timestamp_ntz>" in plan


def test_whole_table_numbering_is_sliced(spark):
    from pyspark.sql import functions as F

    from tessera.operators.ordered import sequence_window
    from tessera.sources.tables import load

    receipts = load(spark, data_dir("sf0.01"), "receipts").select(
        "receipt_id", "issued_at")
    numbered = sequence_window(receipts, [], ["issued_at", "receipt_id"],
                               number="n", split_on="issued_at",
                               drop_copies_by=["receipt_id"], rows_per_slice=1_000)
    plan = _plan(numbered)
    assert "Exchange hashpartitioning(_seq_slice" in plan
    assert "BroadcastNestedLoopJoin" not in plan
    got = [r["n"] for r in numbered.orderBy("issued_at", "receipt_id").collect()]
    assert got == list(range(1, len(got) + 1))
    assert numbered.agg(F.countDistinct("receipt_id")).first()[0] == len(got)
