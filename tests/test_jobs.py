"""Command-line jobs over a folder of raw ticket files written from the ticket_lines table."""

from __future__ import annotations

import glob
from pathlib import Path

import pytest

from curbstats import jobs
from curbstats.plans import hourly, makes, monthly
from curbstats.schema import TICKET_HEADER_LINE
from curbstats.sources.tickets import read_table, read_tickets_csv
from helpers import line


@pytest.fixture(scope="module")
def raw_folder(spark, tmp_path_factory):
    import os
    folder = tmp_path_factory.mktemp("raw")
    lines = read_table(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"), "ticket_lines")
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.value)
    for name, values in by_file.items():
        (folder / name).write_text("\n".join(values) + "\n")
    return str(folder), lines


def _text(path):
    out = []
    for f in sorted(glob.glob(f"{path}/part-*")):
        out += Path(f).read_text().splitlines()
    return out


def test_wrong_argument_counts_are_refused(capsys):
    assert jobs.main(["peak-hour", "only-one"]) == 2
    assert jobs.main(["monthly", "a", "b"]) == 2
    assert jobs.main(["monthly", "a", "b", "ZZ"]) == 2
    assert jobs.main([]) == 2
    assert "arguments" in capsys.readouterr().err


def test_peak_hour_job(spark, raw_folder, tmp_path):
    folder, _ = raw_folder
    audit = jobs.peak_hour(spark, folder, str(tmp_path / "out"))
    peak = hourly.peak_hour_by_county(read_tickets_csv(spark, folder))
    want = {f"{r.county}:{r.hour_bucket}" for r in peak.collect()}
    got = _text(tmp_path / "out")
    assert set(got) == want and len(got) == len(want)
    assert audit["total_records"] >= audit["valid_records"] > 0


def test_peak_hour_lines_job_matches_line_report(spark, raw_folder, tmp_path):
    folder, lines = raw_folder
    jobs.peak_hour_lines(spark, folder, str(tmp_path / "out"))
    want = [f"{r.county}:{r.hour_bucket}" for r in
            sorted(hourly.peak_hour_by_county_from_lines(lines).collect(),
                   key=lambda r: ["R", "Q", "K", "NY", "BX"].index(r.county))]
    assert _text(tmp_path / "out") == want


def test_monthly_and_makes_jobs(spark, raw_folder, tmp_path):
    folder, _ = raw_folder
    jobs.monthly_one_county(spark, folder, str(tmp_path / "m"), "K")
    ranked = monthly.monthly_violations_for_county(read_tickets_csv(spark, folder), "K").collect()
    for year in {r.year for r in ranked}:
        got = _text(tmp_path / "m" / f"year={year}" / "county=K")
        want = [f"({r.month_name},{r.violations})" for r in sorted(ranked, key=lambda r: r.rank)
                if r.year == year]
        assert got == want
    jobs.top_makes(spark, folder, str(tmp_path / "t"))
    lines = makes.top_makes_report_lines(read_tickets_csv(spark, folder)).orderBy("position").collect()
    assert _text(tmp_path / "t") == [r.line for r in lines]


def test_codes_by_year_job_sorted_as_text(spark, raw_folder, tmp_path):
    folder, _ = raw_folder
    jobs.codes_by_year(spark, folder, str(tmp_path / "c"))
    rows = [x.split(",") for x in _text(tmp_path / "c")]
    assert rows and rows == sorted(rows, key=lambda x: (x[0], x[1]))


def test_census_extract_job(spark, tmp_path):
    import os
    from curbstats.plans import census
    d = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    table = read_table(spark, d, "census_lines")
    folder = tmp_path / "census"
    folder.mkdir()
    by_file = {}
    for r in table.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.value)
    for name, values in by_file.items():
        (folder / name).write_text("\n".join(values) + "\n")
    assert jobs.main(["census-extract", str(folder), str(tmp_path / "out"), "population", "2016,2017"]) == 0
    assert jobs.main(["census-extract", str(folder), str(tmp_path / "all"), "all", "2016"]) == 0
    for out, aspects, years in [("out", ["population"], [2016, 2017]), ("all", None, [2016])]:
        want = {}
        for r in census.census_extract_all_aspects(table, aspects, years).orderBy("line_no").collect():
            want.setdefault(f"{r.year}_ny_{r.aspect}_counties.csv", []).append(r.value)
        assert {f.name: _text(f) for f in (tmp_path / out).iterdir()} == want


def test_typed_table_job_writes_a_folder_for_each_year_and_county(spark, tmp_path):
    # Made-up tickets: one repeated row, one unreadable date.
    fields = [{"summons_number": "1", "issue_date": "01/02/2015", "violation_county": "KINGS"}] * 2 + [
        {"summons_number": "2", "issue_date": "13/02/2015", "violation_county": "Q"}]
    (tmp_path / "in.csv").write_text("\n".join([TICKET_HEADER_LINE, *map(line, fields)]) + "\n")
    assert jobs.main(["typed-table", str(tmp_path / "in.csv"), str(tmp_path / "out")]) == 0
    one = spark.read.parquet(str(tmp_path / "out" / "issue_year=2015" / "county=K")).collect()
    assert [(r.summons_number, str(r.issue_date), r.unreadable) for r in one] == [("1", "2015-01-02", [])]
    rest = spark.read.parquet(str(tmp_path / "out")).where("county = 'Q'").collect()
    assert [(r.summons_number, r.issue_date, r.unreadable) for r in rest] == [("2", None, ["issue_date"])]


def test_split_lines_job_counts_and_outputs(spark, tmp_path):
    import os
    from curbstats.sources.tickets import parse_ticket_lines_csv, quarantine_ticket_lines
    src = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01" / "ticket_lines.parquet")
    counts = jobs.split_lines(spark, src, str(tmp_path / "t"), str(tmp_path / "q"))
    lines = spark.read.parquet(src)
    assert counts["good_lines"] == parse_ticket_lines_csv(lines).count()
    assert spark.read.parquet(str(tmp_path / "t")).count() == counts["good_lines"]
    assert spark.read.parquet(str(tmp_path / "q")).count() == quarantine_ticket_lines(lines).count()
    assert sum(counts[k] for k in ("header_lines", "empty_lines", "malformed_lines", "good_lines")) \
        == counts["total_lines"] == lines.count()


def test_profile_job_prints_without_output(spark, raw_folder, capsys):
    folder, _ = raw_folder
    jobs.profile(spark, folder)
    out = capsys.readouterr().out.splitlines()
    assert any(line.startswith("violation_county\tdistinct_value\t") for line in out)
    assert sum(1 for line in out if "\tcount\t" in line) == 51


def test_peak_month_and_monthly_all_jobs(spark, raw_folder, tmp_path):
    folder, _ = raw_folder
    audit = jobs.peak_month(spark, folder, str(tmp_path / "pm"))
    peak = monthly.peak_month_by_county(read_tickets_csv(spark, folder)).collect()
    order = ["R", "Q", "K", "NY", "BX"]
    want = [f"({r.county},{r.month_name})" for r in sorted(peak, key=lambda r: order.index(r.county))]
    assert _text(tmp_path / "pm") == want and audit["valid_records"] > 0
    jobs.monthly_all(spark, folder, str(tmp_path / "ma"))
    ranked = monthly.monthly_violations_all_counties(read_tickets_csv(spark, folder)).collect()
    for county, year in {(r.county, r.year) for r in ranked}:
        got = _text(tmp_path / "ma" / f"year={year}" / f"county={county}")
        assert got == [f"({r.month_name},{r.violations})" for r in
                       sorted((r for r in ranked if (r.county, r.year) == (county, year)),
                              key=lambda r: r.rank)]


def test_ingest_job_loads_landing_once(spark, tmp_path):
    import os
    src = spark.read.parquet(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / "ticket_lines.parquet"))
    landing = str(tmp_path / "landing")
    src.write.partitionBy("file_name").parquet(landing)
    args = ["ingest", landing, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "c")]
    assert jobs.main(args) == 0
    assert jobs.main(args) == 0
    from curbstats.sources.tickets import parse_ticket_lines_csv
    assert spark.read.parquet(str(tmp_path / "t")).count() == parse_ticket_lines_csv(src).count()


def test_codes_by_year_job_with_code_list_file(spark, raw_folder, tmp_path):
    import os
    from curbstats.plans import codes
    d = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    code_rows = read_table(spark, d, "violation_codes").collect()
    (tmp_path / "codes.csv").write_text(
        "CODE,DEFINITION\n" + "\n".join(f'{r.code},"{r.definition}"' for r in code_rows) + "\n")
    folder, _ = raw_folder
    jobs.codes_by_year(spark, folder, str(tmp_path / "c"), str(tmp_path / "codes.csv"))
    got = [tuple(x.split(",")) for x in _text(tmp_path / "c")]
    want = [(r.year, r.violation_code, str(r.violations)) for r in codes.violation_codes_by_year(
        read_tickets_csv(spark, folder), read_table(spark, d, "violation_codes")).collect()]
    assert got == want
