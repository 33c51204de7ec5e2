"""Writers: text reports keep their order, partitioned outputs round-trip, CSV order holds."""

from __future__ import annotations

import glob
from pathlib import Path

from pyspark.sql import functions as F

from curbstats import catalog
from curbstats.functions.county import report_position
from curbstats.plans import census, codes, hourly, makes, monthly
from curbstats.sinks.reports import (
    write_county_report,
    write_partitioned_report,
    write_single_csv,
    write_text_report,
)
from curbstats.sources.tickets import read_table


def _lines(path):
    out = []
    for f in sorted(glob.glob(f"{path}/part-*")):
        out += Path(f).read_text().splitlines()
    return out


def test_county_report_order(spark, sf001, tmp_path):
    peak = hourly.peak_hour_by_county(read_table(spark, sf001, "parking_tickets"))
    write_county_report(peak, str(tmp_path / "r"), hourly.peak_hour_line(peak))
    lines = _lines(tmp_path / "r")
    assert [x.split(":")[0] for x in lines] == ["R", "Q", "K", "NY", "BX"]
    want = {f"{r.county}:{r.hour_bucket}" for r in peak.collect()}
    assert set(lines) == want


def test_make_report_lines(spark, sf001, tmp_path):
    t = read_table(spark, sf001, "parking_tickets")
    lines = makes.top_makes_report_lines(t)
    write_text_report(lines, str(tmp_path / "m"), "line", ["position"])
    text = _lines(tmp_path / "m")
    top = makes.top_makes_by_county(t).orderBy("rank").collect()
    for county, line in zip(["R", "Q", "K", "NY", "BX"], text):
        pieces = "".join(f"({r.county}:{r.vehicle_make},{r.violations})" for r in top if r.county == county)
        assert line == pieces


def test_monthly_partitions_round_trip(spark, sf001, tmp_path):
    ranked = monthly.monthly_violations_all_counties(read_table(spark, sf001, "parking_tickets"))
    line = F.format_string("(%s,%d)", "month_name", "violations")
    write_partitioned_report(ranked, str(tmp_path / "m"), ["year", "county"], ["rank"], line)
    for r in ranked.select("year", "county").distinct().collect():
        got = _lines(tmp_path / "m" / f"year={r.year}" / f"county={r.county}")
        want = [f"({x.month_name},{x.violations})" for x in
                ranked.where((F.col("year") == r.year) & (F.col("county") == r.county))
                .orderBy("rank").collect()]
        assert got == want


def test_single_csv_in_text_order(spark, sf001, tmp_path):
    t = read_table(spark, sf001, "parking_tickets")
    code_list = read_table(spark, sf001, "violation_codes")
    out = codes.violation_codes_by_year(t, code_list)
    write_single_csv(out, str(tmp_path / "c"), ["year", "violation_code"])
    files = glob.glob(str(tmp_path / "c" / "part-*.csv"))
    assert len(files) == 1
    rows = [x.split(",") for x in Path(files[0]).read_text().splitlines()]
    assert rows == sorted(rows, key=lambda x: (x[0], x[1]))
    assert len(rows) == out.count()


def test_written_census_extracts_give_back_every_line(spark, sf001):
    want = {}
    extract = census.census_extract_all_aspects(read_table(spark, sf001, "census_lines"))
    for r in extract.orderBy("line_no").collect():
        want.setdefault(f"{r.year}_ny_{r.aspect}_counties.csv", []).append(r.value)
    got = {(r.file_name, r.line_no): r.value for r in catalog.census_extract_lines_written(spark, sf001).collect()}
    assert len(want) == 16 and all(lines[0].startswith("geoid,name") for lines in want.values())
    assert got == {(name, i): v for name, lines in want.items() for i, v in enumerate(lines, 1)}


def test_report_position_order(spark):
    df = spark.createDataFrame([(c,) for c in ["BX", "NY", "K", "Q", "R"]], "county string")
    got = [r.county for r in df.orderBy(report_position("county")).collect()]
    assert got == ["R", "Q", "K", "NY", "BX"]
