"""Calendar reports: busiest months, monthly series, subtotals, fiscal years and a forecast.

Months and years are read from the issue date's text (characters 1-2 and 7-10); the date is
never parsed, so an impossible date such as 02/29/2013 still counts in February.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbstats.functions.county import county_code, known_spelling, report_position
from curbstats.functions.parsing import date_month, date_year, month_name, non_empty
from curbstats.operators.ranking import count_by, rank_within_group, top_one_per_group
from curbstats.operators.rules import date_rows, month_rows, valid_date
from curbstats.plans import sql_text as q
from curbstats.schema import COUNTY_CODES, TICKET_YEARS


def check_county(county: str) -> str:
    """Refuses anything but one of the five county codes."""
    if county not in COUNTY_CODES:
        raise ValueError(f"county must be one of {', '.join(COUNTY_CODES)}, not {county!r}")
    return county


def month_counts(tickets: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Tickets valid under the monthly rule counted per (county, year, month)."""
    return count_by(date_rows(tickets, years), ["county", "year", "month"])


def peak_month_by_county(tickets: DataFrame) -> DataFrame:
    """The busiest calendar month of each county, pooled over every year present.

    The hour test applies too; there is no year filter. Ties go to the smaller month.
    """
    counts = count_by(month_rows(tickets), ["county", "month"])
    peak = top_one_per_group(counts, ["county"], ["month"])
    return peak.select("county", "month", month_name("month").alias("month_name"), "violations")


def monthly_violations_all_counties(tickets: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Monthly counts of every county and year, ranked busiest first within (county, year)."""
    ranked = rank_within_group(month_counts(tickets, years), ["county", "year"], ["month"])
    return ranked.select("county", "year", "month", month_name("month").alias("month_name"),
                         "violations", F.col("rank").cast("int"))


def monthly_violations_for_county(tickets: DataFrame, county: str = "NY",
                                  years: list[int] | None = None) -> DataFrame:
    """One county's monthly counts per year, ranked within each year; empty months are absent.

    The county filter sits on the derived code; Catalyst places it before the aggregation.
    """
    check_county(county)
    one = date_rows(tickets, years).where(F.col("county") == county)
    ranked = rank_within_group(count_by(one, ["county", "year", "month"]), ["year"], ["month"])
    return ranked.select("county", "year", "month", month_name("month").alias("month_name"),
                         "violations", F.col("rank").cast("int"))


def peak_month_report_lines(tickets: DataFrame) -> DataFrame:
    """The busiest-month report as printed: one '(COUNTY,Mon)' line per county, with its
    position in the report order R, Q, K, NY, BX."""
    peak = peak_month_by_county(tickets)
    return peak.select("county", report_position("county").alias("position"),
                       F.format_string("(%s,%s)", "county", "month_name").alias("line"))


def monthly_report_lines(tickets: DataFrame, years: list[int] | None = None) -> DataFrame:
    """The monthly report as printed: per county, year and rank, the line '(Mon,count)'."""
    ranked = monthly_violations_all_counties(tickets, years)
    return ranked.select("county", "year", "rank",
                         F.format_string("(%s,%d)", "month_name", "violations").alias("line"))


def peak_month_by_county_and_year(tickets: DataFrame, years: list[int] | None = None) -> DataFrame:
    """The busiest month of each county within each year."""
    peak = top_one_per_group(month_counts(tickets, years), ["county", "year"], ["month"])
    return peak.select("county", "year", "month", month_name("month").alias("month_name"),
                       "violations")


def month_grid(spark: SparkSession, years: list[int] | None = None) -> DataFrame:
    """Every county and calendar month of the year range: (county, year, month)."""
    years = TICKET_YEARS if years is None else years
    counties = spark.createDataFrame([(c,) for c in COUNTY_CODES], "county string")
    return (counties
            .withColumn("year", F.explode(F.sequence(F.lit(min(years)), F.lit(max(years)))))
            .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))


def dense_month_counts(tickets: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Monthly counts with a row, possibly 0, for every county and month of the range."""
    counts = month_counts(tickets, years)
    grid = month_grid(tickets.sparkSession, years)
    return (grid.join(counts, ["county", "year", "month"], "left")
            .withColumn("violations", F.coalesce("violations", F.lit(0)).cast("bigint")))


def monthly_trend_moving_average(tickets: DataFrame) -> DataFrame:
    """Each county's 60-month series with the mean of the month and the two before it."""
    series = dense_month_counts(tickets)
    w = Window.partitionBy("county").orderBy("year", "month").rowsBetween(-2, 0)
    return series.select("county", "year", "month", "violations",
                         F.avg("violations").over(w).alias("avg_3m"))


def year_over_year_monthly_change(tickets: DataFrame) -> DataFrame:
    """Each county's monthly count against the same month a year earlier, from 2014 on."""
    series = dense_month_counts(tickets)
    w = Window.partitionBy("county", "month").orderBy("year")
    prev = F.lag("violations").over(w)
    out = (series.withColumn("prev_violations", prev)
           .where(F.col("year") > min(TICKET_YEARS))
           .withColumn("change", F.col("violations") - F.col("prev_violations")))
    pct = F.try_divide(F.col("change"), F.col("prev_violations")) * 100
    return out.select("county", "year", "month", "violations", "prev_violations", "change",
                      pct.alias("change_pct"))


def violations_rollup_county_year_month(tickets: DataFrame) -> DataFrame:
    """Counts per county-year-month with subtotals per county-year, county and overall.

    The fine counts are aggregated first; the rollup then runs over those few rows, so the
    fact table is never expanded fourfold.
    """
    counts = month_counts(tickets)
    level = sum((1 - F.grouping(c) for c in ["county", "year", "month"]), F.lit(0))
    return (counts.rollup("county", "year", "month")
            .agg(F.sum("violations").cast("bigint").alias("violations"), level.alias("level"))
            .select("county", "year", "month", F.col("level").cast("int"), "violations"))


def fiscal_year_county_counts(tickets: DataFrame, first: int = 2013, last: int = 2018) -> DataFrame:
    """Counts per county and fiscal year (July to June; 07/01/2014 is fiscal 2015)."""
    month, year = date_month("issue_date"), date_year("issue_date")
    fiscal = year + F.when(month >= 7, 1).otherwise(0)
    rows = (tickets
            .where(non_empty("violation_county")
                   & F.col("issue_date").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
                   & month.between(1, 12))
            .select(county_code("violation_county").alias("county"), fiscal.alias("fiscal_year"))
            .where(F.col("fiscal_year").between(first, last)))
    return count_by(rows, ["county", "fiscal_year"])


def county_share_by_year(tickets: DataFrame) -> DataFrame:
    """Each county's share of the year's valid tickets, and how many fell to NY by default."""
    rows = (tickets.where(valid_date())
            .select(county_code("violation_county").alias("county"),
                    date_year("issue_date").alias("year"),
                    (~known_spelling("violation_county")).cast("int").alias("unmapped")))
    counts = rows.groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("violations"), F.sum("unmapped").cast("bigint").alias("unmapped"))
    w = Window.partitionBy("year")
    return counts.select("county", "year", "violations",
                         F.try_divide(F.col("violations"), F.sum("violations").over(w)).alias("share"),
                         "unmapped")


def monthly_volume_forecast(tickets: DataFrame, horizon_year: int | None = None) -> DataFrame:
    """Next year's monthly counts per county from the 2013-2017 series.

    For each county and calendar month, a least-squares line through that month's five yearly
    counts (zeros included) is extended one year ahead; the forecast is never below zero.
    The residual standard error gives a rough band. All of it is aggregate arithmetic.
    """
    years = TICKET_YEARS
    target = horizon_year or max(years) + 1
    series = dense_month_counts(tickets, years).withColumn("y", F.col("violations").cast("double"))
    fit = series.groupBy("county", "month").agg(
        F.avg("y").alias("mean_y"), F.avg("year").alias("mean_x"),
        F.covar_pop("year", "y").alias("cov_xy"), F.var_pop("year").alias("var_x"),
        F.count(F.lit(1)).alias("n"), F.collect_list(F.struct("year", "y")).alias("points"))
    slope = F.try_divide(F.col("cov_xy"), F.col("var_x"))
    intercept = F.col("mean_y") - slope * F.col("mean_x")
    resid = F.aggregate(
        "points", F.lit(0.0),
        lambda acc, p: acc + F.pow(p["y"] - (intercept + slope * p["year"]), 2))
    stderr = F.sqrt(F.try_divide(resid, F.col("n") - 2))
    point = F.greatest(F.lit(0.0), intercept + slope * F.lit(target))
    return fit.select(
        "county", F.lit(target).alias("year"), F.col("month").cast("int"),
        point.alias("forecast"), slope.alias("trend_per_year"),
        F.greatest(F.lit(0.0), point - 2 * stderr).alias("low"), (point + 2 * stderr).alias("high"))


_MONTH_COUNTS_SQL = f"""
  SELECT {q.county()} AS county, {q.strict_int('substr(issue_date, 7, 4)')} AS year,
         {q.strict_int('substr(issue_date, 1, 2)')} AS month, count(*) AS violations
  FROM parking_tickets WHERE {q.valid_date()} GROUP BY ALL"""

PEAK_MONTH_BY_COUNTY_SQL = f"""
WITH c AS (
  SELECT {q.county()} AS county, {q.strict_int('substr(issue_date, 1, 2)')} AS month,
         count(*) AS violations
  FROM parking_tickets WHERE {q.valid_month()} GROUP BY ALL)
SELECT county, month, {q.month_name('month')} AS month_name, violations FROM c
QUALIFY row_number() OVER (PARTITION BY county ORDER BY violations DESC, month) = 1
"""

MONTHLY_VIOLATIONS_ALL_COUNTIES_SQL = f"""
SELECT county, year, month, {q.month_name('month')} AS month_name, violations,
       CAST(row_number() OVER (PARTITION BY county, year ORDER BY violations DESC, month) AS INTEGER) AS rank
FROM ({_MONTH_COUNTS_SQL}) c
"""

MONTHLY_VIOLATIONS_FOR_COUNTY_SQL = f"""
SELECT * FROM ({MONTHLY_VIOLATIONS_ALL_COUNTIES_SQL}) a WHERE county = 'NY'
"""

PEAK_MONTH_BY_COUNTY_AND_YEAR_SQL = f"""
SELECT county, year, month, {q.month_name('month')} AS month_name, violations
FROM ({_MONTH_COUNTS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY county, year ORDER BY violations DESC, month) = 1
"""

_DENSE_SQL = f"""
  SELECT g.county, g.year, g.month, coalesce(c.violations, 0)::BIGINT AS violations
  FROM (SELECT county, year, month FROM (VALUES ('BX'), ('K'), ('NY'), ('Q'), ('R')) t(county),
        range(2013, 2018) y(year), range(1, 13) m(month)) g
  LEFT JOIN ({_MONTH_COUNTS_SQL}) c USING (county, year, month)"""

MONTHLY_TREND_MOVING_AVERAGE_SQL = f"""
SELECT county, year::INTEGER AS year, month::INTEGER AS month, violations,
       avg(violations) OVER (PARTITION BY county ORDER BY year, month
                             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3m
FROM ({_DENSE_SQL}) d
"""

YEAR_OVER_YEAR_MONTHLY_CHANGE_SQL = f"""
SELECT * FROM (
  SELECT county, year::INTEGER AS year, month::INTEGER AS month, violations,
         lag(violations) OVER (PARTITION BY county, month ORDER BY year) AS prev_violations,
         violations - prev_violations AS change,
         CASE WHEN prev_violations <> 0 THEN change / prev_violations * 100 END AS change_pct
  FROM ({_DENSE_SQL}) d) x
WHERE year >= 2014
"""

VIOLATIONS_ROLLUP_COUNTY_YEAR_MONTH_SQL = f"""
SELECT county, year, month,
       (CASE WHEN county IS NULL THEN 0 WHEN year IS NULL THEN 1 WHEN month IS NULL THEN 2 ELSE 3 END)::INTEGER AS level,
       sum(violations)::BIGINT AS violations
FROM ({_MONTH_COUNTS_SQL}) c
GROUP BY ROLLUP (county, year, month)
"""

FISCAL_YEAR_COUNTY_COUNTS_SQL = f"""
SELECT * FROM (
  SELECT {q.county()} AS county,
         {q.strict_int('substr(issue_date, 7, 4)')}
           + CASE WHEN {q.strict_int('substr(issue_date, 1, 2)')} >= 7 THEN 1 ELSE 0 END AS fiscal_year,
         count(*) AS violations
  FROM parking_tickets
  WHERE {q.non_empty('violation_county')}
    AND regexp_full_match(issue_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    AND {q.strict_int('substr(issue_date, 1, 2)')} BETWEEN 1 AND 12
  GROUP BY ALL) x
WHERE fiscal_year BETWEEN 2013 AND 2018
"""

COUNTY_SHARE_BY_YEAR_SQL = f"""
WITH c AS (
  SELECT {q.county()} AS county, {q.strict_int('substr(issue_date, 7, 4)')} AS year,
         count(*) AS violations,
         count(*) FILTER (WHERE violation_county NOT IN
           ('BX', 'NY', 'K', 'Q', 'R', 'RICH', 'RC', 'QUEEN', 'BRONX', 'KINGS', 'KI')) AS unmapped
  FROM parking_tickets WHERE {q.valid_date()} GROUP BY ALL)
SELECT county, year, violations, violations / sum(violations) OVER (PARTITION BY year) AS share,
       unmapped
FROM c
"""

PEAK_MONTH_REPORT_LINES_SQL = f"""
SELECT county,
       (CASE county WHEN 'R' THEN 1 WHEN 'Q' THEN 2 WHEN 'K' THEN 3 WHEN 'NY' THEN 4 WHEN 'BX' THEN 5 END)::INTEGER AS position,
       '(' || county || ',' || month_name || ')' AS line
FROM ({PEAK_MONTH_BY_COUNTY_SQL}) p
"""

MONTHLY_REPORT_LINES_SQL = f"""
SELECT county, year, rank, '(' || month_name || ',' || violations || ')' AS line
FROM ({MONTHLY_VIOLATIONS_ALL_COUNTIES_SQL}) m
"""
