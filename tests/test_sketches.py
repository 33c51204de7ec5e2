"""Approximate and sampled reports checked against exact answers over the same table."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from helpers import tickets
from curbstats.operators.sketches import heavy_hitters
from curbstats.plans import makes, plates
from curbstats.sources.tickets import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return read_table(spark, data_dir(request.param), "parking_tickets")


def test_heavy_hitters_bounds(t):
    rows = [r for r in t.select("registration_state", "plate_id").collect() if r.plate_id]
    exact = Counter((r.registration_state, r.plate_id) for r in rows)
    n = len(rows)
    got = {(r.registration_state, r.plate_id): r.tickets
           for r in plates.approx_heavy_hitter_plates(t).collect()}
    for plate, c in exact.items():
        if c >= 0.001 * n:
            assert plate in got
    for plate, est in got.items():
        assert exact[plate] >= 0.0005 * n
        assert exact[plate] - 0.0005 * n <= est <= exact[plate]


def test_heavy_hitters_on_many_small_partitions(spark):
    # Made-up keys: one hot key, a warm one and a long tail spread over many partitions.
    data = [("hot",)] * 3000 + [("warm",)] * 40 + [(f"k{i}",) for i in range(5000)]
    df = spark.createDataFrame(data, "k string").repartition(17)
    got = {r.k: r.n for r in heavy_hitters(df, ["k"], 0.005, 0.002, "n").collect()}
    assert "hot" in got and got["hot"] <= 3000 and got["hot"] >= 3000 - 0.002 * len(data)
    assert all(k in ("hot", "warm") for k in got)


def test_approx_distinct_plates_within_five_percent(t):
    got = plates.approx_distinct_plates_by_county_year(t).collect()
    exact = (t.where(F.col("plate_id") != "")
             .select(F.col("registration_state"), "plate_id", "violation_county", "issue_date"))
    assert got
    from curbstats.functions.county import county_code
    from curbstats.functions.parsing import date_year
    from curbstats.operators.rules import valid_year
    truth = {(r.county, r.year): r.n for r in
             t.where((F.col("violation_county") != "") & (F.col("plate_id") != "") & valid_year())
             .groupBy(county_code("violation_county").alias("county"),
                      date_year("issue_date").alias("year"))
             .agg(F.count_distinct(F.coalesce("registration_state", F.lit("\u0000")), "plate_id")
                  .alias("n")).collect()}
    close = sum(1 for r in got if abs(r.distinct_plates - truth[(r.county, r.year)])
                <= 0.05 * truth[(r.county, r.year)])
    assert close >= 0.95 * len(got)
    assert exact.count() > 0


def test_quartiles_are_present_values_near_exact_rank(t):
    got = makes.approx_vehicle_year_quartiles_by_make(t).collect()
    rows = t.where((F.col("vehicle_make") != "") & F.col("vehicle_year").rlike("^[0-9]{4}$")) \
        .select("vehicle_make", F.col("vehicle_year").cast("int").alias("y")) \
        .where(F.col("y").between(1950, 2018)).collect()
    by_make = {}
    for r in rows:
        by_make.setdefault(r.vehicle_make, []).append(r.y)
    for r in got:
        ys = sorted(by_make[r.vehicle_make])
        assert r.tickets == len(ys)
        for q, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            assert v in ys
            lo, hi = ys.index(v), len(ys) - ys[::-1].index(v)
            target = q * len(ys)
            assert lo - 0.01 * len(ys) - 1 <= target <= hi + 0.01 * len(ys) + 1


def test_sample_rate_per_county_and_repeatable(t):
    s1 = plates.stratified_ticket_sample(t)
    got = Counter(r.county for r in s1.select("county").collect())
    sizes = Counter(r.county for r in plates.stratified_ticket_sample(t).select("county").collect())
    assert got == sizes
    from curbstats.functions.county import county_code
    n = Counter(r.c for r in t.select(county_code("violation_county").alias("c")).collect())
    for county, count in n.items():
        expected = 0.01 * count
        assert abs(got.get(county, 0) - expected) <= 4 * math.sqrt(expected) + 1


def test_sample_keeps_input_columns(spark):
    df = tickets(spark, [{"summons_number": str(i), "violation_county": "K"} for i in range(10)])
    out = plates.stratified_ticket_sample(df, fraction=1.0)
    assert out.count() == 10 and out.columns[0] == "county"


def test_profile_is_describe_unpivoted_plus_spellings(spark, t):
    from curbstats.plans import profiling
    rows = profiling.profile_tickets(t).collect()
    spellings = sorted((r.value for r in rows if r.statistic == "distinct_value"), key=str)
    assert spellings == sorted((r.violation_county for r in t.select("violation_county").distinct().collect()), key=str)
    desc = {r.column_name: r for r in profiling.describe_ticket_columns(t).collect()}
    stats = {(r.column_name, r.statistic): r.value for r in rows if r.statistic != "distinct_value"}
    assert len(stats) == 51 * 5
    for name, d in desc.items():
        assert int(stats[(name, "count")]) == d.value_count
        assert stats[(name, "min")] == d.min_value and stats[(name, "max")] == d.max_value
        for stat, value in (("mean", d.mean), ("stddev", d.stddev)):
            text = stats[(name, stat)]
            assert (text is None and value is None) or math.isclose(float(text), value, rel_tol=1e-9)


def test_all_year_distinct_plates_from_merged_sketches(t):
    from curbstats.functions.county import county_code
    from curbstats.operators.rules import valid_year
    truth = {r.county: (r.tickets, r.n) for r in
             t.where((F.col("violation_county") != "") & (F.col("plate_id") != "") & valid_year())
             .groupBy(county_code("violation_county").alias("county"))
             .agg(F.count(F.lit(1)).alias("tickets"),
                  F.count_distinct(F.coalesce("registration_state", F.lit("\u0000")), "plate_id")
                  .alias("n")).collect()}
    got = {r.county: (r.tickets, r.distinct_plates)
           for r in plates.approx_distinct_plates_by_county(t).collect()}
    assert set(got) == set(truth)
    for county, (tickets_n, est) in got.items():
        assert tickets_n == truth[county][0]
        assert abs(est - truth[county][1]) <= 0.05 * truth[county][1]
