"""Every report that has an SQL statement of its result returns the same rows in Spark and DuckDB."""

from __future__ import annotations

import importlib

import pytest

import duckdb

from helpers import TABLES, assert_same_rows, data_dir
from curbstats import catalog

MODULES = ["hourly", "monthly", "makes", "codes", "profiling", "plates", "duplicates",
           "places", "enforcement", "lines", "census", "typed", "nearby", "streets", "shifts"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"curbstats.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield pytest.param(mod, name, id=name[:-4].lower())


@pytest.mark.parametrize("module,const", list(_cases()))
def test_matches_sql_statement(spark, duck, sf001, module, const):
    report = getattr(catalog, const[:-4].lower())
    got = report(spark, sf001).collect()
    want = duck.execute(getattr(module, const)).fetchall()
    assert_same_rows(got, want)


@pytest.fixture(scope="module")
def odd_duck():
    odd = data_dir("odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    return con


@pytest.mark.parametrize("module,const", list(_cases()))
def test_matches_sql_statement_on_odd_rows(spark, odd_duck, module, const):
    report = getattr(catalog, const[:-4].lower())
    got = report(spark, data_dir("odd")).collect()
    want = odd_duck.execute(getattr(module, const)).fetchall()
    assert_same_rows(got, want)


def test_ordered_outputs_keep_their_order(spark, duck, sf001):
    from curbstats.plans import codes
    got = [tuple(r) for r in catalog.violation_codes_by_year(spark, sf001).collect()]
    want = duck.execute(codes.VIOLATION_CODES_BY_YEAR_SQL).fetchall()
    assert got == [tuple(r) for r in want]
    unknown = [tuple(r) for r in catalog.unknown_violation_codes(spark, sf001).collect()]
    assert unknown == [tuple(r) for r in duck.execute(codes.UNKNOWN_VIOLATION_CODES_SQL).fetchall()]
