"""Census reports against a plain-Python reading of the same lines with the csv module."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict

import pytest

from helpers import data_dir
from curbstats.plans import census
from curbstats.sources.tickets import read_table

NAME = re.compile(r"acs5_(\d{4})_([a-z]+)_counties\.csv")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def cdir(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def files(spark, cdir):
    """file_name -> (year, aspect, header, [(line_no, fields, raw)])."""
    rows = read_table(spark, cdir, "census_lines").collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        m = NAME.fullmatch(r.file_name)
        year, aspect = int(m.group(1)), m.group(2)
        fields = next(csv.reader([r.value]))
        if r.line_no == 1:
            out[r.file_name] = (year, aspect, fields, [])
        else:
            out[r.file_name][3].append((r.line_no, fields, r.value))
    return out


def _num(text):
    return float(text) if text not in (None, "") else None


def test_measures_match_python(spark, cdir, files):
    got = census.read_census_measures(read_table(spark, cdir, "census_lines")).collect()
    want = []
    for year, aspect, header, data in files.values():
        measures = [h for h in header if not (h.endswith("_annotation") or h.endswith("_moe")
                                              or h in ("geoid", "name", "state", "county"))]
        for line_no, fields, _ in data:
            row = dict(zip(header, fields))
            for m in measures:
                moe = _num(row.get(f"{m}_moe"))
                want.append((year, aspect, row["geoid"], row["name"], row["state"], row["county"],
                             line_no, m, _num(row[m]), row.get(f"{m}_annotation") or None,
                             moe if moe is not None and moe >= 0 else None,
                             row.get(f"{m}_moe_annotation") or None))
    key = lambda t: (t[0], t[1], t[6], t[7])
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)


def _county_values(files, counties):
    vals = defaultdict(dict)
    for year, aspect, header, data in files.values():
        for _, fields, _ in data:
            row = dict(zip(header, fields))
            if row["geoid"] in counties:
                vals[(counties[row["geoid"]], year)][aspect] = row
    return vals


def test_profile_and_growth_match_python(spark, cdir, files):
    sf001 = cdir
    counties = {r.geoid: r.code for r in read_table(spark, sf001, "county_codes").collect()}
    vals = _county_values(files, counties)
    got = {(r.county, r.year): r for r in census.census_county_profile(
        read_table(spark, sf001, "census_lines"), read_table(spark, sf001, "county_codes")).collect()}
    assert len(got) == 20

    def ratio(a, b):
        return None if a is None or b is None else a / b

    for (county, year), r in got.items():
        v = vals[(county, year)]
        pop = _num(v["population"]["universe"])
        inc = _num(v["medianhouseholdincome"]["median"])
        pov = ratio(_num(v["poverty"]["income_past12months_below_poverty_level"]),
                    _num(v["poverty"]["universe"]))
        une = ratio(_num(v["employmentstatus"]["civilian_unemployed"]),
                    _num(v["employmentstatus"]["in_labor_force"]))
        for a, b in [(r.population, pop), (r.median_income, inc), (r.poverty_rate, pov),
                     (r.unemployment_rate, une)]:
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)
    growth = census.census_population_growth(read_table(spark, sf001, "census_lines"),
                                             read_table(spark, sf001, "county_codes")).collect()
    assert len(growth) == 15
    for r in growth:
        assert r.prev_population == got[(r.county, r.year - 1)].population
        if r.change is not None:
            assert math.isclose(r.change_pct, r.change / r.prev_population * 100)


def test_file_validation_matches_python(spark, cdir, files):
    got = {r.file_name: r for r in census.census_file_validation(
        read_table(spark, cdir, "census_lines")).collect()}
    assert set(got) == set(files)
    for name, (year, aspect, header, data) in files.items():
        r = got[name]
        raws = [header and ",".join(header)] + [raw for _, _, raw in data]
        repeated = sum(1 for (_, _, a), (_, _, b) in zip(data, data[1:]) if a == b)
        empty = sum(1 for _, f, _ in data for h, x in zip(header, f)
                    if x == "" and not (h.endswith("_annotation") or h.endswith("_moe")
                                        or h in ("geoid", "name", "state", "county")))
        sentinel = sum(1 for _, f, _ in data for h, x in zip(header, f)
                       if h.endswith("_moe") and x == "-555555555.0")
        assert (r.year, r.aspect, r.columns, r.state_pos, r.county_pos) == \
            (year, aspect, len(header), header.index("state"), header.index("county"))
        assert (r.data_lines, r.repeated_lines, r.empty_estimates, r.sentinel_moes) == \
            (len(data), repeated, empty, sentinel), raws[:1]


def test_extract_keeps_header_and_city_lines(spark, cdir, files):
    got = census.census_county_extract(read_table(spark, cdir, "census_lines")).collect()
    years = {r.year for r in got}
    assert years == {2014, 2015, 2016, 2017}
    assert all(r.line_no == 1 or ", new york" in r.value.lower() for r in got)
    assert sum(1 for r in got if r.line_no == 1) == 4


def test_census_files_round_trip_and_align_by_name(spark, cdir, files, tmp_path):
    sf001 = cdir
    from curbstats.sources.census import read_census, read_census_lines
    folder = tmp_path / "census"
    folder.mkdir()
    for name, (year, aspect, header, data) in files.items():
        text = [",".join(header)] + [raw for _, _, raw in data]
        (folder / name).write_text("\n".join(text) + "\n")
    lines = read_census_lines(spark, str(folder))
    table = read_table(spark, sf001, "census_lines")
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, table.collect()))
    pop = read_census(spark, str(folder), "population", [2014, 2015, 2016, 2017])
    assert {"year", "geoid", "state", "county", "universe"} <= set(pop.columns)
    for r in pop.where("geoid = '36047'").collect():
        assert (r.state, r.county) == ("36", "047")
