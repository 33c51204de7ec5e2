"""Validity rules of the ticket jobs and the derived columns they group by.

Each job family has its own rule, and the rules differ on purpose: the busiest-month job also
applies the hour test, the monthly job ignores time, and so on. Merging them changes answers,
so every rule is a separate predicate. All are plain Column expressions: they fuse into the
scan's codegen stage, and Catalyst pushes the IS NOT NULL parts into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstats.functions.county import county_code
from curbstats.functions.parsing import (
    date_month,
    date_year,
    hour_bucket,
    non_empty,
    time_hour,
)
from curbstats.schema import TICKET_YEARS

# The hour test keeps hours below this bound, so '12xx' times drop out and '00xx' stay.
MAX_HOUR_EXCLUSIVE = 12


def valid_time_hour(time: str = "violation_time") -> Column:
    """Time of exactly 5 characters whose first two are an integer below 12."""
    return ((F.length(time) == 5)
            & F.coalesce(time_hour(time) < MAX_HOUR_EXCLUSIVE, F.lit(False)))


def valid_hour(county: str = "violation_county", time: str = "violation_time") -> Column:
    """County present, and the time passes `valid_time_hour`."""
    return non_empty(county) & valid_time_hour(time)


def valid_month(county: str = "violation_county", date: str = "issue_date",
                time: str = "violation_time") -> Column:
    """County present; 10-character date with month 1-12; time of 2+ characters, hour below 12."""
    m = date_month(date)
    return (non_empty(county) & (F.length(date) == 10)
            & F.coalesce(m.between(1, 12), F.lit(False))
            & (F.length(time) >= 2)
            & F.coalesce(time_hour(time) < MAX_HOUR_EXCLUSIVE, F.lit(False)))


def valid_date(county: str = "violation_county", date: str = "issue_date",
               years: list[int] | None = None) -> Column:
    """County present; 10-character date with month 1-12 and year in `years`; time ignored."""
    years = TICKET_YEARS if years is None else years
    m, y = date_month(date), date_year(date)
    return (non_empty(county) & (F.length(date) == 10)
            & F.coalesce(m.between(1, 12), F.lit(False))
            & F.coalesce(y.isin(*years), F.lit(False)))


def valid_year(date: str = "issue_date", years: list[int] | None = None) -> Column:
    """10-character date whose characters 7-10 are an integer in `years`."""
    years = TICKET_YEARS if years is None else years
    return (F.length(date) == 10) & F.coalesce(date_year(date).isin(*years), F.lit(False))


def valid_make(county: str = "violation_county", make: str = "vehicle_make") -> Column:
    """County and vehicle make both present."""
    return non_empty(county) & non_empty(make)


RULES = {
    "hour": valid_hour,
    "month": valid_month,
    "date": valid_date,
    "make": valid_make,
}


def hour_rows(tickets: DataFrame) -> DataFrame:
    """Tickets valid for the hour jobs, as (county, hour_bucket)."""
    return (tickets.where(valid_hour())
            .select(county_code("violation_county").alias("county"),
                    hour_bucket("violation_time").alias("hour_bucket")))


def month_rows(tickets: DataFrame) -> DataFrame:
    """Tickets valid for the busiest-month job, as (county, month)."""
    return (tickets.where(valid_month())
            .select(county_code("violation_county").alias("county"),
                    date_month("issue_date").alias("month")))


def date_rows(tickets: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Tickets valid for the monthly jobs, as (county, year, month)."""
    return (tickets.where(valid_date(years=years))
            .select(county_code("violation_county").alias("county"),
                    date_year("issue_date").alias("year"),
                    date_month("issue_date").alias("month")))
