"""Enforcement reports: issuers, agencies, expired registrations, weekly rhythm, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstats.functions.county import county_code
from curbstats.functions.parsing import compact_date, date_year, non_empty, real_date
from curbstats.operators.ranking import count_by, share_of, top_k_overall
from curbstats.operators.rules import valid_year
from curbstats.plans import sql_text as q
from curbstats.schema import COUNTY_CODES, TICKET_YEARS


def _real_day_in_range(date: str = "issue_date"):
    d = real_date(date)
    return F.when(F.year(d).between(min(TICKET_YEARS), max(TICKET_YEARS)), d)


def issuer_productivity(tickets: DataFrame, k: int = 100) -> DataFrame:
    """The k issuers with most tickets, their active days and busiest day (earliest on ties)."""
    rows = (tickets.where(non_empty("issuer_code") & (F.col("issuer_code") != "0"))
            .select("issuer_code", _real_day_in_range().alias("day"))
            .where(F.col("day").isNotNull()))
    per_day = count_by(rows, ["issuer_code", "day"], "n")
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("day").alias("day")))
    per_issuer = per_day.groupBy("issuer_code").agg(
        F.sum("n").cast("bigint").alias("tickets"), F.count(F.lit(1)).alias("active_days"),
        best.alias("best"))
    top = top_k_overall(per_issuer, ["issuer_code"], k, "tickets")
    return top.select(F.col("rank").cast("int"), "issuer_code", "tickets", "active_days",
                      (-F.col("best.neg")).cast("bigint").alias("max_day_tickets"),
                      F.col("best.day").alias("busiest_day"))


def agency_yearly_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per issuing agency and year, with the agency's share of the year."""
    rows = tickets.where(valid_year()).select(
        date_year("issue_date").alias("year"), F.col("issuing_agency").alias("agency"))
    counts = share_of(count_by(rows, ["year", "agency"]), ["year"])
    return counts.select("year", "agency", "violations", "share")


def expired_registration_share(tickets: DataFrame) -> DataFrame:
    """Per issue year, tickets to vehicles whose registration expired before the ticket date."""
    rows = (tickets.select(_real_day_in_range().alias("day"),
                           compact_date("vehicle_expiration_date").alias("expires"))
            .where(F.col("day").isNotNull() & F.col("expires").isNotNull()))
    agg = rows.groupBy(F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("expires") < F.col("day")).alias("expired"))
    return agg.withColumn("share", F.try_divide("expired", "tickets"))


def hour_of_day(time: str = "violation_time"):
    """An hhmmA/hhmmP time with hour 0-12 and minute 0-59 as the hour 0-23; else NULL.

    Hours 12 and 00 both open their half of the day.
    """
    t = F.col(time)
    hour = F.substring(t, 1, 2).try_cast("int")
    minute = F.substring(t, 3, 2).try_cast("int")
    ok = t.rlike(r"^[0-9]{4}[AP]\z") & (hour <= 12) & (minute <= 59)
    return F.when(ok, (hour % 12) + F.when(F.substring(t, 5, 1) == "P", 12).otherwise(0))


def violations_by_weekday_and_hour(tickets: DataFrame) -> DataFrame:
    """Counts per county, weekday (1 Monday .. 7 Sunday) and clock hour 0-23."""
    day = _real_day_in_range()
    rows = (tickets.where(non_empty("violation_county"))
            .select(county_code("violation_county").alias("county"), day.alias("day"),
                    hour_of_day().alias("hour24"))
            .where(F.col("day").isNotNull() & F.col("hour24").isNotNull()))
    weekday = ((F.dayofweek("day") + 5) % 7) + 1
    return count_by(rows.select("county", weekday.alias("weekday"), "hour24"),
                    ["county", "weekday", "hour24"])


def daily_violations_by_county(tickets: DataFrame) -> DataFrame:
    """Tickets per county and real issue day of the year range; days without tickets have no
    row. The batch counterpart of the streaming daily counts."""
    rows = (tickets.where(non_empty("violation_county"))
            .select(county_code("violation_county").alias("county"),
                    _real_day_in_range().alias("issue_day"))
            .where(F.col("issue_day").isNotNull()))
    return count_by(rows, ["county", "issue_day"])


def daily_count_anomalies(tickets: DataFrame, threshold: float = 3.0) -> DataFrame:
    """County-days whose count is more than `threshold` standard deviations from the county's
    usual count for that weekday. Every day of the range counts, with 0 where none."""
    counts = daily_violations_by_county(tickets)
    spark = tickets.sparkSession
    start, end = f"{min(TICKET_YEARS)}-01-01", f"{max(TICKET_YEARS)}-12-31"
    grid = (spark.createDataFrame([(c,) for c in COUNTY_CODES], "county string")
            .withColumn("issue_day", F.explode(F.sequence(F.to_date(F.lit(start)),
                                                          F.to_date(F.lit(end))))))
    daily = (grid.join(counts, ["county", "issue_day"], "left")
             .withColumn("violations", F.coalesce("violations", F.lit(0)).cast("bigint"))
             .withColumn("weekday", F.dayofweek("issue_day")))
    w = Window.partitionBy("county", "weekday")
    stats = (daily.withColumn("mean", F.avg("violations").over(w))
             .withColumn("stddev", F.stddev_samp("violations").over(w))
             .withColumn("z", F.try_divide(F.col("violations") - F.col("mean"), F.col("stddev"))))
    return (stats.where((F.col("stddev") > 0) & (F.abs("z") > threshold))
            .select("county", "issue_day", "violations", "mean", "stddev", "z"))


_REAL_DAY = f"(CASE WHEN year({q.real_date()}) BETWEEN 2013 AND 2017 THEN {q.real_date()} END)"

ISSUER_PRODUCTIVITY_SQL = f"""
WITH d AS (SELECT issuer_code, {_REAL_DAY} AS day, count(*) AS n FROM parking_tickets
           WHERE coalesce(issuer_code <> '', false) AND issuer_code <> '0' GROUP BY ALL),
i AS (SELECT issuer_code, sum(n)::BIGINT AS tickets, count(*) AS active_days,
             max(n)::BIGINT AS max_day_tickets, arg_min(day, (-n, day)) AS busiest_day
      FROM d WHERE day IS NOT NULL GROUP BY issuer_code)
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, issuer_code) AS INTEGER) AS rank,
       issuer_code, tickets, active_days, max_day_tickets, busiest_day
FROM i QUALIFY rank <= 100
"""

AGENCY_YEARLY_COUNTS_SQL = f"""
SELECT year, agency, violations, violations / sum(violations) OVER (PARTITION BY year) AS share
FROM (SELECT {q.strict_int('substr(issue_date, 7, 4)')} AS year, issuing_agency AS agency,
             count(*) AS violations
      FROM parking_tickets
      WHERE coalesce(length(issue_date) = 10, false)
        AND coalesce({q.strict_int('substr(issue_date, 7, 4)')} BETWEEN 2013 AND 2017, false)
      GROUP BY ALL) c
"""

EXPIRED_REGISTRATION_SHARE_SQL = f"""
WITH r AS (
  SELECT {_REAL_DAY} AS day,
         CASE WHEN regexp_full_match(vehicle_expiration_date, '[0-9]{{8}}')
              THEN TRY_CAST(try_strptime(vehicle_expiration_date, '%Y%m%d') AS DATE) END AS expires
  FROM parking_tickets)
SELECT year(day)::INTEGER AS year, count(*) AS tickets, count(*) FILTER (WHERE expires < day) AS expired,
       count(*) FILTER (WHERE expires < day) / count(*) AS share
FROM r WHERE day IS NOT NULL AND expires IS NOT NULL GROUP BY ALL
"""

VIOLATIONS_BY_WEEKDAY_AND_HOUR_SQL = f"""
WITH r AS (
  SELECT {q.county()} AS county, {_REAL_DAY} AS day,
         CASE WHEN regexp_full_match(violation_time, '[0-9]{{4}}[AP]')
                   AND CAST(substr(violation_time, 1, 2) AS INTEGER) <= 12
                   AND CAST(substr(violation_time, 3, 2) AS INTEGER) <= 59
              THEN CAST(substr(violation_time, 1, 2) AS INTEGER) % 12
                   + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END END AS hour24
  FROM parking_tickets WHERE {q.non_empty('violation_county')})
SELECT county, isodow(day)::INTEGER AS weekday, hour24::INTEGER AS hour24, count(*) AS violations
FROM r WHERE day IS NOT NULL AND hour24 IS NOT NULL GROUP BY ALL
"""

DAILY_COUNT_ANOMALIES_SQL = f"""
WITH c AS (SELECT {q.county()} AS county, {_REAL_DAY} AS issue_day, count(*) AS n
           FROM parking_tickets WHERE {q.non_empty('violation_county')} GROUP BY ALL),
g AS (SELECT county, CAST(d AS DATE) AS issue_day
      FROM (VALUES ('BX'), ('K'), ('NY'), ('Q'), ('R')) t(county),
           range(DATE '2013-01-01', DATE '2018-01-01', INTERVAL 1 DAY) r(d)),
daily AS (SELECT g.county, g.issue_day, coalesce(c.n, 0)::BIGINT AS violations
          FROM g LEFT JOIN c USING (county, issue_day)),
s AS (SELECT *, avg(violations) OVER w AS mean, stddev_samp(violations) OVER w AS stddev
      FROM daily WINDOW w AS (PARTITION BY county, dayofweek(issue_day)))
SELECT county, issue_day, violations, mean, stddev, (violations - mean) / stddev AS z
FROM s WHERE stddev > 0 AND abs((violations - mean) / stddev) > 3
"""

DAILY_VIOLATIONS_BY_COUNTY_SQL = f"""
SELECT {q.county()} AS county, {_REAL_DAY} AS issue_day, count(*) AS violations
FROM parking_tickets
WHERE {q.non_empty('violation_county')} AND {_REAL_DAY} IS NOT NULL
GROUP BY ALL
"""
