"""Vehicle reports: most-ticketed makes and body types, make spellings, vehicle ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstats.functions.county import county_code, report_position
from curbstats.functions.parsing import canonical_make, date_year, non_empty
from curbstats.operators.ranking import count_by, top_k_per_group
from curbstats.operators.rules import valid_make
from curbstats.plans import sql_text as q

TOP_MAKES = 5


def top_makes_by_county(tickets: DataFrame, k: int = TOP_MAKES) -> DataFrame:
    """The k most-ticketed makes of each county, ranked; ties by make text, never extending k.

    This report reads counties with the full-name rule ('Queens' is Q here), and takes the
    make exactly as written ('FORD' and 'FORD ' are different makes).
    """
    rows = tickets.where(valid_make()).select(
        county_code("violation_county", full_names=True).alias("county"), "vehicle_make")
    top = top_k_per_group(count_by(rows, ["county", "vehicle_make"]), ["county"], ["vehicle_make"], k)
    return top.select("county", "vehicle_make", "violations", F.col("rank").cast("int"))


def ranked_pieces_line(pieces: DataFrame, group: str, rank: str, piece: Column) -> DataFrame:
    """Joins each group's pieces in rank order with no separator: one line per group.

    The pieces per group are bounded by the top-k before them, so the collected list is small.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), piece.alias("p"))))
    return pieces.groupBy(group).agg(
        F.array_join(F.transform(ordered, lambda x: x["p"]), "").alias("line"))


def top_makes_report_lines(tickets: DataFrame, k: int = TOP_MAKES) -> DataFrame:
    """One line per county, '(R:FORD,120)(R:NISSA,98)...', with its report position."""
    top = top_makes_by_county(tickets, k)
    piece = F.format_string("(%s:%s,%d)", "county", "vehicle_make", "violations")
    lines = ranked_pieces_line(top, "county", "rank", piece)
    return lines.select("county", report_position("county").alias("position"), "line")


def top_body_types_by_county(tickets: DataFrame, k: int = 5) -> DataFrame:
    """The k most-ticketed body types of each county, taken exactly as written."""
    rows = tickets.where(non_empty("violation_county") & non_empty("vehicle_body_type")).select(
        county_code("violation_county").alias("county"), "vehicle_body_type")
    top = top_k_per_group(count_by(rows, ["county", "vehicle_body_type"]),
                          ["county"], ["vehicle_body_type"], k)
    return top.select("county", F.col("rank").cast("int"), "vehicle_body_type", "violations")


def make_spelling_variants(tickets: DataFrame) -> DataFrame:
    """Makes whose spellings differ only in case and spacing, with how the counts split.

    Spellings are counted first (one shuffle keyed by the raw text, pre-summed map-side), then
    grouped by canonical form over those few distinct spellings.
    """
    per_spelling = count_by(tickets.where(non_empty("vehicle_make")), ["vehicle_make"], "n")
    grouped = per_spelling.groupBy(canonical_make("vehicle_make").alias("canonical")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min(F.struct(-F.col("n"), F.col("vehicle_make"))).alias("top"))
    return (grouped.where(F.col("spellings") >= 2)
            .select("canonical", "spellings", "rows", F.col("top.vehicle_make").alias("top_spelling")))


def vehicle_age_by_make(tickets: DataFrame, max_age: int = 50) -> DataFrame:
    """Average, smallest and largest vehicle age per make: issue year minus model year."""
    age = date_year("issue_date") - F.col("vehicle_year").try_cast("int")
    rows = (tickets
            .where(non_empty("vehicle_make") & F.col("vehicle_year").rlike(r"^[0-9]{4}\z")
                   & (F.length("issue_date") == 10)
                   & F.substring("issue_date", 7, 4).rlike(r"^[0-9]{4}\z"))
            .select("vehicle_make", age.alias("age"))
            .where(F.col("age").between(0, max_age)))
    return rows.groupBy("vehicle_make").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("age").alias("avg_age"),
        F.min("age").cast("int").alias("min_age"), F.max("age").cast("int").alias("max_age"))


def approx_vehicle_year_quartiles_by_make(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of model year per make, with the exact ticket count.

    `percentile_approx` keeps a mergeable quantile sketch per make, so the per-make state is
    bounded by `accuracy` however many tickets a make has; rank error is at most 1/accuracy.
    Each reported value is a model year present among the make's rows.
    """
    year = F.col("vehicle_year").try_cast("int")
    rows = (tickets.where(non_empty("vehicle_make") & F.col("vehicle_year").rlike(r"^[0-9]{4}\z"))
            .select("vehicle_make", year.alias("y"))
            .where(F.col("y").between(1950, 2018)))
    qs = F.percentile_approx("y", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("vehicle_make").agg(F.count(F.lit(1)).alias("tickets"), qs.alias("qs"))
    return agg.select("vehicle_make", "tickets", F.col("qs")[0].cast("int").alias("q1"),
                      F.col("qs")[1].cast("int").alias("median"),
                      F.col("qs")[2].cast("int").alias("q3"))


_MAKE_COUNTS_SQL = f"""
  SELECT {q.county(full_names=True)} AS county, vehicle_make, count(*) AS violations
  FROM parking_tickets
  WHERE {q.non_empty('violation_county')} AND {q.non_empty('vehicle_make')}
  GROUP BY ALL"""

TOP_MAKES_BY_COUNTY_SQL = f"""
SELECT county, vehicle_make, violations,
       CAST(row_number() OVER (PARTITION BY county ORDER BY violations DESC, vehicle_make) AS INTEGER) AS rank
FROM ({_MAKE_COUNTS_SQL}) c
QUALIFY rank <= 5
"""

TOP_MAKES_REPORT_LINES_SQL = f"""
SELECT county,
       (CASE county WHEN 'R' THEN 1 WHEN 'Q' THEN 2 WHEN 'K' THEN 3 WHEN 'NY' THEN 4 WHEN 'BX' THEN 5 END)::INTEGER AS position,
       string_agg('(' || county || ':' || vehicle_make || ',' || violations || ')', '' ORDER BY rank) AS line
FROM ({TOP_MAKES_BY_COUNTY_SQL}) t
GROUP BY county
"""

TOP_BODY_TYPES_BY_COUNTY_SQL = f"""
SELECT county,
       CAST(row_number() OVER (PARTITION BY county ORDER BY violations DESC, vehicle_body_type) AS INTEGER) AS rank,
       vehicle_body_type, violations
FROM (SELECT {q.county()} AS county, vehicle_body_type, count(*) AS violations
      FROM parking_tickets
      WHERE {q.non_empty('violation_county')} AND {q.non_empty('vehicle_body_type')}
      GROUP BY ALL) c
QUALIFY rank <= 5
"""

MAKE_SPELLING_VARIANTS_SQL = """
WITH s AS (SELECT vehicle_make, count(*) AS n FROM parking_tickets
           WHERE coalesce(vehicle_make <> '', false) GROUP BY vehicle_make)
SELECT upper(regexp_replace(vehicle_make, '\\s+', '', 'g')) AS canonical,
       count(*) AS spellings, sum(n)::BIGINT AS rows,
       arg_min(vehicle_make, (-n, vehicle_make)) AS top_spelling
FROM s GROUP BY canonical HAVING count(*) >= 2
"""

VEHICLE_AGE_BY_MAKE_SQL = """
SELECT vehicle_make, count(*) AS tickets, avg(age) AS avg_age,
       min(age)::INTEGER AS min_age, max(age)::INTEGER AS max_age
FROM (SELECT vehicle_make, CAST(substr(issue_date, 7, 4) AS INTEGER) - CAST(vehicle_year AS INTEGER) AS age
      FROM parking_tickets
      WHERE coalesce(vehicle_make <> '', false) AND regexp_full_match(vehicle_year, '[0-9]{4}')
        AND length(issue_date) = 10 AND regexp_full_match(substr(issue_date, 7, 4), '[0-9]{4}')) a
WHERE age BETWEEN 0 AND 50
GROUP BY vehicle_make
"""
