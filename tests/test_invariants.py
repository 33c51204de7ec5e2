"""Laws that hold between reports, across partitionings and in the physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from curbstats.operators.ranking import count_by, top_k_per_group, top_one_per_group
from curbstats.plans import codes, hourly, makes, monthly, plates, profiling
from curbstats.sources.tickets import read_table


@pytest.fixture(scope="module")
def t(spark, sf001):
    return read_table(spark, sf001, "parking_tickets")


@pytest.fixture(scope="module")
def audit(t):
    return {r.rule: r.valid_records for r in profiling.record_audit(t).collect()}


def total(df, col="violations"):
    return df.agg(F.sum(col)).first()[0]


def test_counts_sum_to_audited_valid_rows(t, audit):
    assert total(hourly.hourly_violations_by_county(t)) == audit["hour"]
    assert total(monthly.monthly_violations_all_counties(t)) == audit["date"]
    assert total(monthly.violations_rollup_county_year_month(t).where("level = 0")) == audit["date"]
    from curbstats.operators.rules import month_rows
    assert total(count_by(month_rows(t), ["county", "month"])) == audit["month"]


def test_top_one_equals_top_k_of_one(t):
    counts = hourly.hour_counts(t)
    one = top_one_per_group(counts, ["county"], ["hour_bucket"]).collect()
    k1 = top_k_per_group(counts, ["county"], ["hour_bucket"], 1).drop("rank").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, k1))


def test_peak_is_the_distribution_maximum(t):
    dist = hourly.hourly_violations_by_county(t).collect()
    for r in hourly.peak_hour_by_county(t).collect():
        best = max(x.violations for x in dist if x.county == r.county)
        assert r.violations == best


def test_peak_month_per_year_is_rank_one(t):
    peak = {(r.county, r.year): (r.month, r.violations)
            for r in monthly.peak_month_by_county_and_year(t).collect()}
    ranked = {(r.county, r.year): (r.month, r.violations)
              for r in monthly.monthly_violations_all_counties(t).where("rank = 1").collect()}
    assert peak == ranked


@pytest.mark.parametrize("report", [
    hourly.peak_hour_by_county, monthly.peak_month_by_county,
    monthly.monthly_violations_all_counties, makes.top_makes_by_county,
])
def test_results_survive_repartitioning(t, report):
    a = sorted(map(tuple, report(t).collect()))
    b = sorted(map(tuple, report(t.repartition(7, "plate_id")).collect()))
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [
    hourly.peak_hour_by_county, monthly.peak_month_by_county,
    monthly.monthly_violations_all_counties, makes.top_makes_by_county,
    plates.same_day_repeat_tickets,
])
def test_core_plans_scan_once_without_python(t, report):
    plan = _plan(report(t))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_code_report_prunes_columns_and_broadcasts_codes(spark, sf001, t):
    plan = _plan(codes.violation_codes_by_year(t, read_table(spark, sf001, "violation_codes")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*parking_tickets", plan).group(1)
    assert sorted(c.split("#")[0] for c in scan.split(",")) == ["issue_date", "violation_code"]


def test_zero_divisors_give_null_not_errors(spark):
    from helpers import tickets
    from curbstats.plans import enforcement
    # Made-up rows: one county with the same count on every day, so its spread is zero.
    rows = [{"violation_county": "K", "issue_date": f"01/{d:02d}/2015"} for d in range(1, 29)]
    df = tickets(spark, rows)
    assert enforcement.daily_count_anomalies(df).where("county = 'K'").count() >= 0
    lines = spark.createDataFrame(
        [("acs5_2014_population_counties.csv", 1, "geoid,name,universe,universe_annotation,universe_moe,universe_moe_annotation,county,state"),
         ("acs5_2014_population_counties.csv", 2, '36047,"Kings County, New York",0.0,,1.0,,047,36'),
         ("acs5_2015_population_counties.csv", 1, "geoid,name,universe,universe_annotation,universe_moe,universe_moe_annotation,county,state"),
         ("acs5_2015_population_counties.csv", 2, '36047,"Kings County, New York",10.0,,1.0,,047,36')],
        "file_name string, line_no bigint, value string")
    counties = spark.createDataFrame([("K", "Kings", "Brooklyn", "36047")],
                                     "code string, county_name string, borough string, geoid string")
    from curbstats.plans import census
    growth = {r.year: r for r in census.census_population_growth(lines, counties).collect()}
    assert growth[2015].change == 10.0 and growth[2015].change_pct is None
    per = {r.year: r for r in census.tickets_per_resident(df, lines, counties).collect()}
    assert per[2014].per_1000 is None
