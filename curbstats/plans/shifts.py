"""Working shifts of issuers, rebuilt from the times of their tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstats.functions.parsing import issue_minute, non_empty
from curbstats.plans import sql_text as q
from curbstats.schema import TICKET_YEARS


def issuer_shifts(tickets: DataFrame, pause: int = 240) -> DataFrame:
    """One row per shift: a ticket over `pause` minutes after the issuer's previous one begins a new shift.

    Rows without an issuer or a readable time in the ticket years are left out. Shifts are cut
    over the different minutes of each issuer, of which five years hold 2.6 million at most, so an
    issuer code with a third of all tickets burdens no task. Tickets and precincts are counted by
    their different texts; unknown precincts (null, '' and '0') don't count.
    """
    minute = issue_minute("issue_date", "violation_time")
    year = F.year(F.date_from_unix_date((minute / 1440).cast("int")))
    rows = (tickets.where(non_empty("issuer_code") & (F.col("issuer_code") != "0") & year.between(min(TICKET_YEARS), max(TICKET_YEARS)))
            .select("issuer_code", minute.alias("minute"), "summons_number", F.when(
                non_empty("violation_precinct") & (F.col("violation_precinct") != "0"), F.col("violation_precinct")).alias("precinct")))
    order = Window.partitionBy("issuer_code").orderBy("minute")
    begins = F.coalesce(F.col("minute") - F.lag("minute").over(order) > pause, F.lit(True))
    shifts = (rows.select("issuer_code", "minute").distinct().withColumn("began", F.when(begins, F.col("minute")))
              .withColumn("began", F.last("began", ignorenulls=True).over(order)))
    moment = lambda minutes: F.timestamp_seconds(minutes * 60)
    return rows.join(shifts, ["issuer_code", "minute"]).groupBy("issuer_code", "began").agg(
        F.max("minute").alias("ended"), F.count_distinct("summons_number").alias("tickets"),
        F.count_distinct("precinct").alias("precincts")).select(
        "issuer_code", moment(F.col("began")).alias("shift_start"), moment(F.col("ended")).alias("shift_end"), "tickets", "precincts")


ISSUER_SHIFTS_SQL = f"""
WITH timed AS (
    SELECT issuer_code, summons_number, violation_precinct,
           CAST({q.real_date()} AS TIMESTAMP) + to_minutes(CAST(
               (CAST(substr(violation_time, 1, 2) AS INTEGER) % 12 + CASE WHEN violation_time LIKE '%P' THEN 12 ELSE 0 END) * 60
               + CAST(substr(violation_time, 3, 2) AS INTEGER) AS BIGINT)) AS moment
    FROM parking_tickets
    WHERE issuer_code <> '' AND issuer_code <> '0' AND regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]')
      AND year({q.real_date()}) BETWEEN {min(TICKET_YEARS)} AND {max(TICKET_YEARS)}),
marked AS (
    SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY issuer_code ORDER BY moment) <= INTERVAL 4 HOUR
                   THEN 0 ELSE 1 END AS begins
    FROM timed),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY issuer_code ORDER BY moment ROWS UNBOUNDED PRECEDING) AS shift FROM marked)
SELECT issuer_code, timezone('UTC', min(moment)) AS shift_start, timezone('UTC', max(moment)) AS shift_end,
       count(DISTINCT summons_number) AS tickets,
       count(DISTINCT CASE WHEN violation_precinct NOT IN ('', '0') THEN violation_precinct END) AS precincts
FROM numbered GROUP BY issuer_code, shift
"""
