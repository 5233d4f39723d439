"""Every job with a SQL statement of its result must return exactly its rows.

Jobs and their SQL are found by name: ``job`` in a ``tessera.plans`` module
is checked against ``JOB_SQL`` in the same module, run by DuckDB over the
same Parquet files.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tessera.plans
from tests.conftest import assert_same_rows, data_dir, duck_for


def _pairs():
    found = []
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        module = importlib.import_module(f"tessera.plans.{info.name}")
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[:-4].lower(), None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, name),
                                              id=job.__name__))
    return found


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_its_sql(spark, duck_small, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), duck_small, sql)


@pytest.fixture(scope="module")
def duck_odd():
    return duck_for(data_dir("odd"))


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_on_odd_rows(spark, duck_odd, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    assert_same_rows(job(spark, data_dir("odd")), duck_odd, sql)


@pytest.mark.parametrize("module,name", [
    ("receipts", "previous_receipt_price"), ("receipts", "next_receipt_time"),
    ("receipts", "receipt_renumber"), ("receipts", "receipt_both_ends"),
    ("receipts", "receipt_global_number"), ("meters", "meter_fill_forward"),
    ("meters", "meter_fill_from_first"), ("meters", "meter_first_non_null"),
    ("meters", "meter_blank_repeats"), ("meters", "meter_clean_series"),
    ("meters", "meter_missing_readings")])
def test_sequences_split_large_groups(spark, duck_small, module, name):
    """With small slices large customers and meters (and whole tables) split."""
    mod = importlib.import_module(f"tessera.plans.{module}")
    job = getattr(mod, name)
    sql = getattr(mod, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, data_dir("sf0.01"), rows_per_slice=12),
                     duck_small, sql)
