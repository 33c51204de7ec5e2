"""Hour-of-day reports: the busiest hour bucket per county and the full hourly distribution.

An hour bucket is the violation time truncated to its hour, suffix kept ('0841A' -> '0800A').
The hour test keeps hours below 12, so every '12xx' ticket is left out while '00xx' stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstats.functions.county import county_code, report_position
from curbstats.functions.csvline import positional_fields
from curbstats.functions.parsing import date_year, hour_bucket
from curbstats.operators.ranking import count_by, share_of, top_one_per_group
from curbstats.operators.rules import hour_rows, valid_hour, valid_year
from curbstats.plans import sql_text as q
from curbstats.schema import COUNTY_CODES, POS_VIOLATION_COUNTY, POS_VIOLATION_TIME
from curbstats.sources.tickets import drop_header_lines


def hour_counts(tickets: DataFrame) -> DataFrame:
    """Valid tickets counted per (county, hour_bucket)."""
    return count_by(hour_rows(tickets), ["county", "hour_bucket"])


def peak_hour_by_county(tickets: DataFrame) -> DataFrame:
    """The busiest hour bucket of each county: county, hour_bucket, violations.

    Ties go to the smallest bucket text. Counties without a valid ticket have no row.
    """
    peak = top_one_per_group(hour_counts(tickets), ["county"], ["hour_bucket"])
    return peak.select("county", "hour_bucket", "violations")


def peak_hour_by_county_from_lines(lines: DataFrame) -> DataFrame:
    """The busiest-hour report over raw file lines split by position on every comma.

    Header lines are dropped wherever they sit. Field 19 is the time and field 21 the county;
    a line too short to hold field 21 is invalid. A quoted comma shifts the later fields.
    """
    parts = positional_fields("value", last=POS_VIOLATION_COUNTY)
    fields = drop_header_lines(lines).select(
        F.get(parts, POS_VIOLATION_TIME).alias("violation_time"),
        F.get(parts, POS_VIOLATION_COUNTY).alias("violation_county"))
    return peak_hour_by_county(fields)


def hourly_violations_by_county(tickets: DataFrame) -> DataFrame:
    """Every (county, hour_bucket) with valid tickets, its count and its share of the county."""
    counts = share_of(hour_counts(tickets), ["county"])
    return counts.select("county", "hour_bucket", "violations", "share")


def hour_share_by_county(tickets: DataFrame) -> DataFrame:
    """Per hour bucket: all valid tickets, and the share of each county as its own column."""
    counts = hour_counts(tickets)
    wide = counts.groupBy("hour_bucket").pivot("county", COUNTY_CODES).agg(F.sum("violations"))
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in COUNTY_CODES), F.lit(0))
    return wide.select(
        "hour_bucket", total.cast("bigint").alias("total"),
        *[F.try_divide(F.coalesce(F.col(c), F.lit(0)), total).alias(c.lower()) for c in COUNTY_CODES])


def peak_hour_by_county_and_year(tickets: DataFrame, years: list[int] | None = None) -> DataFrame:
    """The busiest hour bucket per county within each issue year."""
    rows = tickets.where(valid_hour() & valid_year(years=years)).select(
        county_code("violation_county").alias("county"),
        date_year("issue_date").alias("year"),
        hour_bucket("violation_time").alias("hour_bucket"))
    peak = top_one_per_group(count_by(rows, ["county", "year", "hour_bucket"]),
                             ["county", "year"], ["hour_bucket"])
    return peak.select("county", "year", "hour_bucket", "violations")


def peak_hour_line(df: DataFrame):
    """Report line 'COUNTY:BUCKET'."""
    return F.concat_ws(":", "county", "hour_bucket")


def peak_hour_report_lines(tickets: DataFrame) -> DataFrame:
    """The busiest-hour report as printed: one 'COUNTY:BUCKET' line per county, with its
    position in the report order R, Q, K, NY, BX."""
    peak = peak_hour_by_county(tickets)
    return peak.select("county", report_position("county").alias("position"),
                       peak_hour_line(peak).alias("line"))


_HOUR_COUNTS_SQL = f"""
  SELECT {q.county()} AS county, {q.hour_bucket()} AS hour_bucket, count(*) AS violations
  FROM parking_tickets WHERE {q.valid_hour()} GROUP BY ALL"""

PEAK_HOUR_BY_COUNTY_SQL = f"""
SELECT county, hour_bucket, violations FROM ({_HOUR_COUNTS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY county ORDER BY violations DESC, hour_bucket) = 1
"""

_LINE_FIELDS_SQL = """
  SELECT string_split(value, ',') AS p FROM ticket_lines WHERE NOT starts_with(value, 'Summons')"""

PEAK_HOUR_BY_COUNTY_FROM_LINES_SQL = f"""
WITH f AS (SELECT p[20] AS violation_time, p[22] AS violation_county FROM ({_LINE_FIELDS_SQL}) s),
c AS (SELECT {q.county()} AS county, {q.hour_bucket()} AS hour_bucket, count(*) AS violations
      FROM f WHERE {q.valid_hour()} GROUP BY ALL)
SELECT county, hour_bucket, violations FROM c
QUALIFY row_number() OVER (PARTITION BY county ORDER BY violations DESC, hour_bucket) = 1
"""

HOURLY_VIOLATIONS_BY_COUNTY_SQL = f"""
SELECT county, hour_bucket, violations,
       violations / sum(violations) OVER (PARTITION BY county) AS share
FROM ({_HOUR_COUNTS_SQL}) c
"""

HOUR_SHARE_BY_COUNTY_SQL = f"""
SELECT hour_bucket, sum(violations)::BIGINT AS total,
  coalesce(sum(violations) FILTER (WHERE county = 'BX'), 0) / sum(violations) AS bx,
  coalesce(sum(violations) FILTER (WHERE county = 'K'), 0) / sum(violations) AS k,
  coalesce(sum(violations) FILTER (WHERE county = 'NY'), 0) / sum(violations) AS ny,
  coalesce(sum(violations) FILTER (WHERE county = 'Q'), 0) / sum(violations) AS q,
  coalesce(sum(violations) FILTER (WHERE county = 'R'), 0) / sum(violations) AS r
FROM ({_HOUR_COUNTS_SQL}) c GROUP BY hour_bucket
"""

PEAK_HOUR_BY_COUNTY_AND_YEAR_SQL = f"""
WITH c AS (
  SELECT {q.county()} AS county, {q.strict_int('substr(issue_date, 7, 4)')} AS year,
         {q.hour_bucket()} AS hour_bucket, count(*) AS violations
  FROM parking_tickets
  WHERE {q.valid_hour()} AND coalesce(length(issue_date) = 10, false)
    AND coalesce({q.strict_int('substr(issue_date, 7, 4)')} BETWEEN 2013 AND 2017, false)
  GROUP BY ALL)
SELECT county, year, hour_bucket, violations FROM c
QUALIFY row_number() OVER (PARTITION BY county, year ORDER BY violations DESC, hour_bucket) = 1
"""

PEAK_HOUR_REPORT_LINES_SQL = f"""
SELECT county,
       (CASE county WHEN 'R' THEN 1 WHEN 'Q' THEN 2 WHEN 'K' THEN 3 WHEN 'NY' THEN 4 WHEN 'BX' THEN 5 END)::INTEGER AS position,
       county || ':' || hour_bucket AS line
FROM ({PEAK_HOUR_BY_COUNTY_SQL}) p
"""
