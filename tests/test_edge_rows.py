"""Hand-worked rows pin down each job's validity rule, county reading and keys.

Every row below is made up for the test. Columns: issue_date, violation_code, vehicle_make,
violation_time, violation_county.
"""

from __future__ import annotations

import pytest

from helpers import tickets
from curbstats.plans import codes, hourly, makes, monthly

EDGE = [
    ("E1", "06/14/2016", "21", "TOYOT", "0841A", "K"),
    ("E2", "06/15/2016", "21", "HONDA", "0859A", "KINGS"),
    ("E3", "01/02/2015", "38", "FORD", "1215P", "NY"),
    ("E4", "01/03/2015", "38", "FORD", "0015A", "Queens"),
    ("E5", "03/09/2012", "7", "NISSA", "0130P", "RC"),
    ("E6", "1/5/2015", "14", "FORD", "0900A", "BRONX"),
    ("E7", "02/29/2013", "94", "", "0841", "QUEEN"),
    ("E8", "XX/01/2015", "46", "BMW", " 841A", "ZZ"),
    ("E9", "07/04/2014", "07", "FORD", "+841A", "R"),
    ("E10", "07/04/2014", "40", "FORD", "0900A", ""),
    ("E11", "13/01/2015", "40", "FORD", "09XXZ", "BX"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return tickets(spark, [
        {"summons_number": s, "issue_date": d, "violation_code": c, "vehicle_make": m,
         "violation_time": t, "violation_county": k}
        for s, d, c, m, t, k in EDGE])


def counts(df, keys):
    return sorted(tuple(r) for r in df.groupBy(*keys).count().collect())


def test_hour_keys(edge):
    from curbstats.operators.rules import hour_rows
    got = counts(hour_rows(edge), ["county", "hour_bucket"])
    assert got == [("BX", "0900A", 1), ("BX", "0900Z", 1), ("K", "0800A", 2),
                   ("NY", "0000A", 1), ("R", "+800A", 1), ("R", "0100P", 1)]


def test_month_keys(edge):
    from curbstats.operators.rules import month_rows
    got = counts(month_rows(edge), ["county", "month"])
    assert got == [("K", 6, 2), ("NY", 1, 1), ("Q", 2, 1), ("R", 3, 1), ("R", 7, 1)]


def test_date_keys(edge):
    from curbstats.operators.rules import date_rows
    got = counts(date_rows(edge), ["county", "year", "month"])
    assert got == [("K", 2016, 6, 2), ("NY", 2015, 1, 2), ("Q", 2013, 2, 1), ("R", 2014, 7, 1)]


def test_make_keys(edge):
    got = sorted((r.county, r.vehicle_make, r.violations)
                 for r in makes.top_makes_by_county(edge, k=5).collect())
    assert got == [("BX", "FORD", 2), ("K", "HONDA", 1), ("K", "TOYOT", 1), ("NY", "BMW", 1),
                   ("NY", "FORD", 1), ("Q", "FORD", 1), ("R", "FORD", 1), ("R", "NISSA", 1)]


def test_code_year_keys(spark, edge):
    code_list = spark.createDataFrame([(str(i), "X") for i in range(1, 100) if i not in (94, 95)],
                                      "code string, definition string")
    got = [tuple(r) for r in codes.violation_codes_by_year(edge, code_list).collect()]
    assert got == [("2014", "40", 1), ("2015", "38", 2), ("2015", "40", 1), ("2015", "46", 1),
                   ("2016", "21", 2)]


def test_peak_hour_ties_go_to_smallest_bucket(spark):
    # Made-up tickets for the test.
    rows = [
        {"violation_county": "Q", "violation_time": "0915A"},
        {"violation_county": "Q", "violation_time": "0815A"},
        {"violation_county": "Q", "violation_time": "0100P"},
        {"violation_county": "Q", "violation_time": "1100A"},
        {"violation_county": "Q", "violation_time": "1130A"},
    ]
    df = tickets(spark, rows)
    assert [tuple(r) for r in hourly.peak_hour_by_county(df).collect()] == [("Q", "1100A", 2)]
    single = [tuple(r) for r in hourly.peak_hour_by_county(tickets(spark, rows[:3])).collect()]
    assert single == [("Q", "0100P", 1)]


def test_monthly_job_refuses_unknown_county(spark, edge):
    with pytest.raises(ValueError):
        monthly.monthly_violations_for_county(edge, "ZZ")


def test_month_out_of_range_never_ranked(spark):
    df = tickets(spark, [{"violation_county": "K", "issue_date": "13/01/2015",
                          "violation_time": "0100A"}])
    assert monthly.peak_month_by_county(df).count() == 0


def test_county_without_rows_has_no_line(spark):
    df = tickets(spark, [{"violation_county": "K", "violation_time": "0100A"}])
    assert [r.county for r in hourly.peak_hour_by_county(df).collect()] == ["K"]
