"""Census reports: the five-county extract, file checks, county profiles and ticket ratios.

Census inputs are small and fixed (16 files of county lines); the county tables they feed have
one row per county and year. Ticket-side work is one aggregation to (county, year) before any
join, so the fact table never meets the census rows un-aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstats.operators.joins import join_dimension
from curbstats.operators.rules import date_rows
from curbstats.operators.ranking import count_by
from curbstats.schema import CENSUS_ASPECTS, CENSUS_CITY_COUNTY_NAMES, CENSUS_MARGIN_SENTINEL, CENSUS_YEARS
from curbstats.sources.census import (
    census_fields,
    csv_split,
    is_measure,
    read_census_measures,
    with_file_parts,
)

__all__ = [
    "census_county_extract", "census_extract_all_aspects", "census_file_validation",
    "read_census_measures", "census_county_profile", "census_population_growth",
    "tickets_per_resident", "tickets_vs_income_poverty_employment",
]


def _city_line(value: str = "value") -> Column:
    low = F.lower(F.col(value))
    out = F.lit(False)
    for name in CENSUS_CITY_COUNTY_NAMES:
        out = out | low.contains(name)
    return out


def census_extract_all_aspects(lines: DataFrame, aspects: list[str] | None = None,
                               years: list[int] | None = None) -> DataFrame:
    """For each file: the header plus every line naming one of the city's five counties.

    Matching ignores case and needs ', new york', so same-named counties elsewhere drop out.
    Repeated lines are kept each time. Columns: aspect, year, line_no, value.
    """
    aspects = CENSUS_ASPECTS if aspects is None else aspects
    years = CENSUS_YEARS if years is None else years
    parts = with_file_parts(lines).where(F.col("aspect").isin(*aspects) & F.col("year").isin(*years))
    kept = parts.where((F.col("line_no") == 1) | _city_line())
    return kept.select("aspect", "year", "line_no", "value")


def census_county_extract(lines: DataFrame, aspect: str = "poverty",
                          years: list[int] | None = None) -> DataFrame:
    """The five-county cut of one aspect's files, one row per kept line: year, line_no, value."""
    return census_extract_all_aspects(lines, [aspect], years).drop("aspect")


def census_file_validation(lines: DataFrame) -> DataFrame:
    """Per census file: layout of its header, repeated lines, empty estimates, sentinel margins.

    A line repeats when it equals the line just before it; each line is joined to its
    predecessor by (file_name, line_no - 1), so no file has to sit in one task.
    """
    parts = with_file_parts(lines).where(F.col("year").isNotNull())
    previous = parts.select("file_name", (F.col("line_no") + 1).alias("line_no"),
                            F.col("value").alias("previous"))
    flagged = (parts.join(previous, ["file_name", "line_no"], "left")
               .withColumn("repeat", F.col("value") == F.col("previous")))
    header = flagged.where(F.col("line_no") == 1).select(
        "file_name", "year", "aspect", csv_split("value").alias("header"))
    fields = census_fields(lines).select("file_name", "header", "fields")
    cells = fields.select("file_name", F.posexplode("fields").alias("pos", "cell"),
                          F.col("header"))
    cells = cells.withColumn("col", F.get(F.col("header"), F.col("pos")))
    cell_counts = cells.groupBy("file_name").agg(
        F.count_if(is_measure(F.col("col")) & (F.col("cell") == "")).alias("empty_estimates"),
        F.count_if(F.col("col").endswith("_moe")
                   & (F.col("cell") == CENSUS_MARGIN_SENTINEL)).alias("sentinel_moes"))
    line_counts = flagged.where(F.col("line_no") > 1).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.coalesce("repeat", F.lit(False))).alias("repeated_lines"))
    out = (header.join(line_counts, "file_name", "left").join(cell_counts, "file_name", "left"))
    return out.select(
        "file_name", "year", "aspect", F.size("header").alias("columns"),
        (F.array_position("header", "state") - 1).cast("int").alias("state_pos"),
        (F.array_position("header", "county") - 1).cast("int").alias("county_pos"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("repeated_lines", F.lit(0)).alias("repeated_lines"),
        F.coalesce("empty_estimates", F.lit(0)).alias("empty_estimates"),
        F.coalesce("sentinel_moes", F.lit(0)).alias("sentinel_moes"))


# (aspect, measure) of each census value the county profile uses, with its output name.
PROFILE_MEASURES = {
    "population": ("population", "universe"),
    "median_income": ("medianhouseholdincome", "median"),
    "poverty_universe": ("poverty", "universe"),
    "below_poverty": ("poverty", "income_past12months_below_poverty_level"),
    "in_labor_force": ("employmentstatus", "in_labor_force"),
    "unemployed": ("employmentstatus", "civilian_unemployed"),
}


def county_years(counties: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Every county code with every census year: (county, geoid, year)."""
    years = CENSUS_YEARS if years is None else years
    return counties.select(F.col("code").alias("county"), "geoid",
                           F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))


def county_measures(lines: DataFrame, counties: DataFrame,
                    years: list[int] | None = None) -> DataFrame:
    """The profile's census values per county and year, one column each (NULL when missing).

    A file may repeat a county line; repeats are identical, so any one of them is taken.
    """
    m = read_census_measures(lines)
    wanted = F.lit(False)
    for aspect, measure in PROFILE_MEASURES.values():
        wanted = wanted | ((F.col("aspect") == aspect) & (F.col("measure") == measure))
    picked = m.where(wanted).select("geoid", "year", "aspect", "measure", "estimate")
    aggs = [F.max(F.when((F.col("aspect") == a) & (F.col("measure") == me), F.col("estimate"))).alias(name)
            for name, (a, me) in PROFILE_MEASURES.items()]
    wide = picked.groupBy("geoid", "year").agg(*aggs)
    grid = county_years(counties, years)
    return join_dimension(grid, wide, ["geoid", "year"], "left")


def census_county_profile(lines: DataFrame, counties: DataFrame) -> DataFrame:
    """One typed row per city county and year: population, median income, poverty and
    unemployment rates."""
    c = county_measures(lines, counties)
    return c.select(
        "county", "year", "population", "median_income",
        F.try_divide("below_poverty", "poverty_universe").alias("poverty_rate"),
        F.try_divide("unemployed", "in_labor_force").alias("unemployment_rate"))


def census_population_growth(lines: DataFrame, counties: DataFrame) -> DataFrame:
    """Year-over-year population change of each city county, from the second year on."""
    c = county_measures(lines, counties).select("county", "year", "population")
    w = Window.partitionBy("county").orderBy("year")
    out = c.withColumn("prev_population", F.lag("population").over(w)).where(
        F.col("year") > min(CENSUS_YEARS))
    change = F.col("population") - F.col("prev_population")
    return out.select("county", "year", "population", "prev_population", change.alias("change"),
                      (F.try_divide(change, F.col("prev_population")) * 100).alias("change_pct"))


def county_year_tickets(tickets: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Tickets valid under the monthly rule counted per (county, year)."""
    years = CENSUS_YEARS if years is None else years
    return count_by(date_rows(tickets, years), ["county", "year"], "tickets")


def tickets_per_resident(tickets: DataFrame, lines: DataFrame, counties: DataFrame) -> DataFrame:
    """Tickets per thousand residents for each city county and census year."""
    census = county_measures(lines, counties).select("county", "year", "population")
    counts = county_year_tickets(tickets)
    joined = census.join(counts, ["county", "year"], "left")
    tickets_col = F.coalesce("tickets", F.lit(0)).cast("bigint")
    return joined.select("county", "year", tickets_col.alias("tickets"), "population",
                         (F.try_divide(tickets_col, F.col("population")) * 1000).alias("per_1000"))


def tickets_vs_income_poverty_employment(tickets: DataFrame, lines: DataFrame,
                                         counties: DataFrame) -> DataFrame:
    """County-year tickets beside income, poverty and unemployment, with the Pearson
    correlation of tickets with each measure across all county-years on every row."""
    profile = census_county_profile(lines, counties)
    counts = county_year_tickets(tickets)
    joined = profile.join(counts, ["county", "year"], "left").withColumn(
        "tickets", F.coalesce("tickets", F.lit(0)).cast("bigint"))
    everything = Window.partitionBy()
    return joined.select(
        "county", "year", "tickets", "median_income", "poverty_rate", "unemployment_rate",
        F.corr("tickets", "median_income").over(everything).alias("corr_income"),
        F.corr("tickets", "poverty_rate").over(everything).alias("corr_poverty"),
        F.corr("tickets", "unemployment_rate").over(everything).alias("corr_unemployment"))


_CITY = " OR ".join(f"contains(lower(value), '{n}')" for n in CENSUS_CITY_COUNTY_NAMES)

CENSUS_EXTRACT_ALL_ASPECTS_SQL = f"""
SELECT regexp_extract(file_name, 'acs5_([0-9]{{4}})_([a-z]+)_counties', 2) AS aspect,
       CAST(regexp_extract(file_name, 'acs5_([0-9]{{4}})_([a-z]+)_counties', 1) AS INTEGER) AS year,
       line_no, value
FROM census_lines
WHERE regexp_matches(file_name, 'acs5_[0-9]{{4}}_[a-z]+_counties\\.csv')
  AND (line_no = 1 OR {_CITY})
"""

CENSUS_COUNTY_EXTRACT_SQL = f"""
SELECT year, line_no, value FROM ({CENSUS_EXTRACT_ALL_ASPECTS_SQL}) e WHERE aspect = 'poverty'
"""
