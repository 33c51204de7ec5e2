"""Violation-code reports.

A code is known when its text equals one of the code list's entries exactly: '07', ' 21', '0'
and '94' are not known. Membership is a semi-join against the code list, broadcast after a
size check, so the ticket table is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstats.functions.county import county_code
from curbstats.functions.parsing import date_year_text, hour_bucket, non_empty, strict_int
from curbstats.operators.joins import join_dimension
from curbstats.operators.ranking import count_by, share_of, top_k_per_group, top_one_per_group
from curbstats.operators.rules import valid_time_hour
from curbstats.plans import sql_text as q
from curbstats.schema import TICKET_YEARS


def known_codes(tickets: DataFrame, codes: DataFrame) -> DataFrame:
    """Tickets whose violation_code is on the code list, exactly as written."""
    code_list = codes.select(F.col("code").alias("violation_code"))
    return join_dimension(tickets, code_list, "violation_code", "left_semi")


def code_year_counts(tickets: DataFrame, codes: DataFrame,
                     years: list[int] | None = None) -> DataFrame:
    """Counts per (year text, known code); the year is characters 7-10 of the date, unchecked."""
    years = [str(y) for y in (TICKET_YEARS if years is None else years)]
    rows = (tickets.select(date_year_text("issue_date").alias("year"), "violation_code")
            .where(F.col("year").isin(*years)))
    return count_by(known_codes(rows, codes), ["year", "violation_code"])


def violation_codes_by_year(tickets: DataFrame, codes: DataFrame,
                            years: list[int] | None = None) -> DataFrame:
    """Every known code's count in every listed year, sorted by year then code as text."""
    return code_year_counts(tickets, codes, years).orderBy("year", "violation_code")


def top_violation_codes_by_year(tickets: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent known codes of each year, with their definitions."""
    top = top_k_per_group(code_year_counts(tickets, codes), ["year"], ["violation_code"], k)
    defs = codes.select(F.col("code").alias("violation_code"),
                        F.trim("definition").alias("definition"))
    return (join_dimension(top, defs, "violation_code", "left")
            .select("year", F.col("rank").cast("int"), "violation_code", "definition", "violations"))


def violation_code_trend_by_year(tickets: DataFrame, codes: DataFrame,
                                 years: list[int] | None = None) -> DataFrame:
    """Each known code's count per listed year, with the previous year's count and the change.

    Years without tickets for a code count 0, so every code present has one row per year.
    The per-code window runs over at most one row per year.
    """
    years = TICKET_YEARS if years is None else years
    counts = code_year_counts(tickets, codes, years).withColumn("year", F.col("year").cast("int"))
    present = counts.select("violation_code").distinct()
    grid = present.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
    dense = (grid.join(counts, ["violation_code", "year"], "left")
             .withColumn("violations", F.coalesce("violations", F.lit(0)).cast("bigint")))
    prev = F.lag("violations").over(Window.partitionBy("violation_code").orderBy("year"))
    out = dense.withColumn("prev_violations", prev)
    return out.select("violation_code", "year", "violations", "prev_violations",
                      (F.col("violations") - F.col("prev_violations")).alias("change"))


def _county_code_counts(tickets: DataFrame, codes: DataFrame) -> DataFrame:
    rows = tickets.where(non_empty("violation_county")).select(
        county_code("violation_county").alias("county"), "violation_code")
    return count_by(known_codes(rows, codes), ["county", "violation_code"])


def top_codes_by_county(tickets: DataFrame, codes: DataFrame, k: int = 5) -> DataFrame:
    """The k most common known codes of each county, with their share of the county's rows."""
    counts = share_of(_county_code_counts(tickets, codes), ["county"])
    top = top_k_per_group(counts, ["county"], ["violation_code"], k)
    return top.select("county", F.col("rank").cast("int"), "violation_code", "violations", "share")


def code_share_by_county(tickets: DataFrame, codes: DataFrame) -> DataFrame:
    """How each known code's tickets divide among the counties."""
    counts = share_of(_county_code_counts(tickets, codes), ["violation_code"])
    return counts.select("violation_code", "county", "violations", "share")


def top_code_by_hour(tickets: DataFrame, codes: DataFrame) -> DataFrame:
    """The most common known code of each hour bucket, and the bucket's counted rows."""
    rows = tickets.where(valid_time_hour()).select(
        hour_bucket("violation_time").alias("hour_bucket"), "violation_code")
    counts = count_by(known_codes(rows, codes), ["hour_bucket", "violation_code"])
    counts = counts.withColumn("bucket_total",
                               F.sum("violations").over(Window.partitionBy("hour_bucket")))
    top = top_one_per_group(counts, ["hour_bucket"], ["violation_code"])
    return top.select("hour_bucket", "violation_code", "violations",
                      F.col("bucket_total").cast("bigint"))


def violation_codes_on_same_vehicle(tickets: DataFrame, codes: DataFrame) -> DataFrame:
    """For each pair of known codes, the vehicles that got both, and the lift over chance.

    A vehicle is (registration_state, plate_id) as written. Vehicles with the same set of codes
    are counted together before sets are taken apart into pairs, and a set holds no more than the
    code list does, however many tickets a plate has.
    """
    rows = known_codes(tickets.where(non_empty("plate_id")), codes)
    sets = (rows.groupBy("registration_state", "plate_id")
            .agg(F.array_sort(F.collect_set("violation_code")).alias("codes"))
            .groupBy("codes").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select("codes", "n", F.explode("codes").alias("code_a"))
             .select("n", "code_a", F.explode("codes").alias("code_b")).where("code_a <= code_b")
             .groupBy("code_a", "code_b").agg(F.sum("n").alias("vehicles_both")))
    single = pairs.where("code_a = code_b").join(codes, F.col("code") == F.col("code_a"))
    of = lambda side: single.select(F.col("code").alias(f"code_{side}"), F.col("definition").alias(f"definition_{side}"),
                                    F.col("vehicles_both").alias(f"vehicles_{side}"))
    chance = F.col("vehicles_a").cast("double") * F.col("vehicles_b") / sets.agg(F.sum("n")).scalar()
    return (pairs.where("code_a < code_b").join(of("a"), "code_a").join(of("b"), "code_b")
            .select("code_a", "code_b", "definition_a", "definition_b", "vehicles_a", "vehicles_b",
                    "vehicles_both", (F.col("vehicles_both") / chance).alias("lift")))


def unknown_violation_codes(tickets: DataFrame, codes: DataFrame) -> DataFrame:
    """Code texts not on the list (NULL included), by number of tickets, most first."""
    code_list = codes.select(F.col("code").alias("violation_code"))
    unknown = join_dimension(tickets.select("violation_code"), code_list, "violation_code",
                             "left_anti")
    return (count_by(unknown, ["violation_code"], "rows")
            .orderBy(F.desc("rows"), F.asc_nulls_first("violation_code")))


def description_code_mismatch(tickets: DataFrame) -> DataFrame:
    """(code, description code) pairs where the description's leading number disagrees."""
    desc_digits = F.regexp_extract("violation_description", r"^([0-9]+)-", 1)
    code = strict_int(F.regexp_extract("violation_code", r"^\s*([0-9]+)\s*\z", 1))
    rows = (tickets.where(F.col("violation_description").rlike(r"^[0-9]+-"))
            .select("violation_code", desc_digits.try_cast("int").alias("desc_code"),
                    code.alias("code")))
    mismatched = rows.where(F.col("code").isNull() | (F.col("code") != F.col("desc_code")))
    return count_by(mismatched, ["violation_code", "desc_code"], "rows")


_CODE_YEAR_SQL = """
  SELECT substr(issue_date, 7, 4) AS year, violation_code, count(*) AS violations
  FROM parking_tickets
  WHERE substr(issue_date, 7, 4) IN ('2013', '2014', '2015', '2016', '2017')
    AND violation_code IN (SELECT code FROM violation_codes)
  GROUP BY ALL"""

VIOLATION_CODES_BY_YEAR_SQL = _CODE_YEAR_SQL + "\nORDER BY year, violation_code\n"

TOP_VIOLATION_CODES_BY_YEAR_SQL = f"""
SELECT c.year, CAST(row_number() OVER (PARTITION BY c.year ORDER BY violations DESC, c.violation_code) AS INTEGER) AS rank,
       c.violation_code, trim(v.definition) AS definition, violations
FROM ({_CODE_YEAR_SQL}) c LEFT JOIN violation_codes v ON v.code = c.violation_code
QUALIFY rank <= 10
"""

_COUNTY_CODE_SQL = f"""
  SELECT {q.county()} AS county, violation_code, count(*) AS violations
  FROM parking_tickets
  WHERE {q.non_empty('violation_county')} AND violation_code IN (SELECT code FROM violation_codes)
  GROUP BY ALL"""

TOP_CODES_BY_COUNTY_SQL = f"""
SELECT county, CAST(row_number() OVER (PARTITION BY county ORDER BY violations DESC, violation_code) AS INTEGER) AS rank,
       violation_code, violations, violations / sum(violations) OVER (PARTITION BY county) AS share
FROM ({_COUNTY_CODE_SQL}) c
QUALIFY rank <= 5
"""

CODE_SHARE_BY_COUNTY_SQL = f"""
SELECT violation_code, county, violations,
       violations / sum(violations) OVER (PARTITION BY violation_code) AS share
FROM ({_COUNTY_CODE_SQL}) c
"""

TOP_CODE_BY_HOUR_SQL = f"""
WITH c AS (
  SELECT {q.hour_bucket()} AS hour_bucket, violation_code, count(*) AS violations
  FROM parking_tickets
  WHERE coalesce(length(violation_time) = 5, false)
    AND coalesce({q.strict_int('substr(violation_time, 1, 2)')} < 12, false)
    AND violation_code IN (SELECT code FROM violation_codes)
  GROUP BY ALL)
SELECT hour_bucket, violation_code, violations,
       (sum(violations) OVER (PARTITION BY hour_bucket))::BIGINT AS bucket_total
FROM c
QUALIFY row_number() OVER (PARTITION BY hour_bucket ORDER BY violations DESC, violation_code) = 1
"""

UNKNOWN_VIOLATION_CODES_SQL = """
SELECT violation_code, count(*) AS rows FROM parking_tickets
WHERE violation_code IS NULL OR violation_code NOT IN (SELECT code FROM violation_codes)
GROUP BY violation_code
ORDER BY rows DESC, violation_code NULLS FIRST
"""

DESCRIPTION_CODE_MISMATCH_SQL = """
WITH r AS (
  SELECT violation_code,
         CAST(regexp_extract(violation_description, '^([0-9]+)-', 1) AS INTEGER) AS desc_code,
         CASE WHEN regexp_full_match(violation_code, '\\s*[0-9]+\\s*')
              THEN TRY_CAST(trim(violation_code) AS INTEGER) END AS code
  FROM parking_tickets WHERE regexp_matches(violation_description, '^[0-9]+-'))
SELECT violation_code, desc_code, count(*) AS rows FROM r
WHERE code IS NULL OR code <> desc_code
GROUP BY ALL
"""

VIOLATION_CODE_TREND_BY_YEAR_SQL = f"""
WITH c AS (SELECT CAST(year AS INTEGER) AS year, violation_code, violations FROM ({_CODE_YEAR_SQL}) x),
g AS (SELECT DISTINCT violation_code, y.year FROM c, (VALUES (2013), (2014), (2015), (2016), (2017)) y(year)),
d AS (SELECT g.violation_code, g.year, coalesce(c.violations, 0)::BIGINT AS violations
      FROM g LEFT JOIN c USING (violation_code, year))
SELECT violation_code, year, violations,
       lag(violations) OVER (PARTITION BY violation_code ORDER BY year) AS prev_violations,
       violations - lag(violations) OVER (PARTITION BY violation_code ORDER BY year) AS change
FROM d
"""

VIOLATION_CODES_ON_SAME_VEHICLE_SQL = """
WITH has AS (SELECT DISTINCT registration_state, plate_id, violation_code AS code FROM parking_tickets
             WHERE plate_id <> '' AND violation_code IN (SELECT code FROM violation_codes)),
     single AS (SELECT code, definition, count(*) AS vehicles FROM has JOIN violation_codes USING (code) GROUP BY ALL),
     pairs AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS vehicles_both
               FROM has a JOIN has b ON a.plate_id = b.plate_id AND a.code < b.code
                    AND a.registration_state IS NOT DISTINCT FROM b.registration_state GROUP BY ALL)
SELECT code_a, code_b, a.definition AS definition_a, b.definition AS definition_b, a.vehicles AS vehicles_a,
       b.vehicles AS vehicles_b, vehicles_both,
       vehicles_both * (SELECT count(*) FROM (SELECT DISTINCT registration_state, plate_id FROM has))
       / (a.vehicles * b.vehicles) AS lift
FROM pairs JOIN single a ON a.code = code_a JOIN single b ON b.code = code_b
"""
