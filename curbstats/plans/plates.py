"""Plate reports: repeat offenders, ticket histograms, same-day repeats, heavy hitters.

A plate is (registration_state, plate_id) exactly as written; a NULL state is a value of its
own. Placeholder plates such as 'BLANKPLATE' can hold a large share of all tickets, so every
per-plate count is a hash aggregate with a map-side partial step: a hot plate is pre-summed in
each task and reaches the shuffle as one row per task, never as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstats.functions.county import county_code
from curbstats.functions.parsing import date_year, non_empty, normalize_street, real_date
from curbstats.operators.ranking import count_by, share_of, top_k_overall, top_k_per_group
from curbstats.operators.rules import valid_year
from curbstats.operators.sketches import heavy_hitters
from curbstats.plans import sql_text as q

PLATE = ["registration_state", "plate_id"]


def plate_rows(tickets: DataFrame) -> DataFrame:
    return tickets.where(non_empty("plate_id"))


def repeat_offender_plates(tickets: DataFrame, k: int = 100) -> DataFrame:
    """The k plates with most tickets, with distinct counties and issue days they span.

    Ties go to plate_id, then registration_state (NULL first).
    """
    top = top_k_overall(count_by(plate_rows(tickets), PLATE, "tickets"),
                        ["plate_id", F.col("registration_state").asc_nulls_first()], k, "tickets")
    # Counties and days are counted for the k plates only; k rows are safe to broadcast.
    named = F.broadcast(top.withColumnsRenamed({"registration_state": "state", "plate_id": "plate"}))
    same = (F.col("plate_id") == F.col("plate")) & F.col("registration_state").eqNullSafe(F.col("state"))
    return plate_rows(tickets).join(named, same).groupBy(
        F.col("rank").cast("int").alias("rank"), *PLATE, "tickets").agg(
        F.count_distinct(F.when(non_empty("violation_county"), F.col("violation_county"))).alias("counties"),
        F.count_distinct("issue_date").alias("days"))


# Ticket-count buckets of the plate histogram, as (label, lowest count, highest count).
HISTOGRAM_BUCKETS = [("1", 1, 1), ("2", 2, 2), ("3-5", 3, 5), ("6-10", 6, 10),
                     ("11-100", 11, 100), ("101+", 101, None)]


def plate_ticket_histogram(tickets: DataFrame) -> DataFrame:
    """How many plates got 1, 2, 3-5, 6-10, 11-100 and 101+ tickets, and their tickets."""
    per_plate = count_by(plate_rows(tickets), PLATE, "n")
    n = F.col("n")
    bucket = None
    for label, lo, hi in HISTOGRAM_BUCKETS:
        cond = n >= lo if hi is None else n.between(lo, hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    return per_plate.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("plates"), F.sum("n").cast("bigint").alias("tickets"))


def same_day_repeat_tickets(tickets: DataFrame) -> DataFrame:
    """Plates ticketed two or more times on one day on one (normalised) street.

    The tickets of a plate on one day on one street are brought together once. So even those of a
    placeholder plate are spread over its days and streets.
    """
    group = [*PLATE, "issue_day", "street"]
    rows = (plate_rows(tickets)
            .select(*PLATE, real_date("issue_date").alias("issue_day"),
                    normalize_street("street_name").alias("street"),
                    "summons_number", "violation_code")
            .where(F.col("issue_day").isNotNull() & non_empty("street")))
    # Most groups hold one ticket. Only the others' rows are taken apart for the distinct counts.
    several = rows.withColumn("tickets", F.count(F.lit(1)).over(Window.partitionBy(*group))).where("tickets >= 2")
    return several.groupBy(*group, "tickets").agg(
        F.count_distinct("summons_number").alias("distinct_summons"),
        F.count_distinct("violation_code").alias("codes"))


def plate_sketches(tickets: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per county and year: exact tickets and a mergeable HyperLogLog sketch of the plates.

    Sketches have a fixed size (2^lg_k registers) whatever the number of plates, can be stored,
    and combine with `hll_union_agg`, so wider periods or regions are answered from stored
    sketches without reading tickets again. lg_k = 14 gives about 0.8% relative error.
    """
    plate = F.concat_ws("\u0001", F.coalesce("registration_state", F.lit("\u0000")), "plate_id")
    rows = (tickets.where(non_empty("violation_county") & non_empty("plate_id") & valid_year())
            .select(county_code("violation_county").alias("county"),
                    date_year("issue_date").alias("year"), plate.alias("plate")))
    return rows.groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("tickets"), F.hll_sketch_agg("plate", lg_k).alias("sketch"))


def approx_distinct_plates_by_county_year(tickets: DataFrame) -> DataFrame:
    """Exact tickets and approximate distinct plates per county and year."""
    return plate_sketches(tickets).select(
        "county", "year", "tickets", F.hll_sketch_estimate("sketch").alias("distinct_plates"))


def approx_distinct_plates_by_county(tickets: DataFrame) -> DataFrame:
    """Exact tickets and approximate distinct plates per county over all years, from the
    yearly sketches merged (a plate seen in several years counts once)."""
    return plate_sketches(tickets).groupBy("county").agg(
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_plates"))


def approx_heavy_hitter_plates(tickets: DataFrame, support: float = 0.001,
                               error: float = 0.0005) -> DataFrame:
    """Plates holding at least `support` of all tickets, with counts that never overstate."""
    return heavy_hitters(plate_rows(tickets), PLATE, support, error, "tickets")


def out_of_state_share_by_county(tickets: DataFrame, home_state: str = "NY") -> DataFrame:
    """Per county and year, the share of tickets given to plates not registered in NY."""
    rows = (tickets.where(non_empty("violation_county") & valid_year()
                          & non_empty("registration_state"))
            .select(county_code("violation_county").alias("county"),
                    date_year("issue_date").alias("year"),
                    (F.col("registration_state") != home_state).cast("int").alias("out")))
    agg = rows.groupBy("county", "year").agg(F.count(F.lit(1)).alias("tickets"),
                                              F.sum("out").cast("bigint").alias("out_of_state"))
    return agg.withColumn("share", F.try_divide("out_of_state", "tickets"))


def top_registration_states_by_county(tickets: DataFrame, k: int = 5) -> DataFrame:
    """The k registration states with most tickets in each county, with their share."""
    rows = (tickets.where(non_empty("violation_county") & non_empty("registration_state"))
            .select(county_code("violation_county").alias("county"), "registration_state"))
    counts = share_of(count_by(rows, ["county", "registration_state"]), ["county"])
    top = top_k_per_group(counts, ["county"], ["registration_state"], k)
    return top.select("county", F.col("rank").cast("int"), "registration_state", "violations",
                      "share")


def plate_type_share_by_county(tickets: DataFrame) -> DataFrame:
    """Per county, tickets by plate type as written (NULL kept as its own type) and each
    type's share of the county's tickets."""
    rows = tickets.where(non_empty("violation_county")).select(
        county_code("violation_county").alias("county"), "plate_type")
    counts = share_of(count_by(rows, ["county", "plate_type"]), ["county"])
    return counts.select("county", "plate_type", "violations", "share")


def stratified_ticket_sample(tickets: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About `fraction` of every county's tickets, each row kept independently.

    Bernoulli sampling per row keeps every stratum at the same rate in expectation without
    any per-county shuffle. The same seed over the same input gives the same sample.
    """
    with_county = tickets.select(county_code("violation_county").alias("county"), *tickets.columns)
    return with_county.sample(withReplacement=False, fraction=fraction, seed=seed)


REPEAT_OFFENDER_PLATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, plate_id, registration_state NULLS FIRST) AS INTEGER) AS rank,
       registration_state, plate_id, tickets, counties, days
FROM (SELECT registration_state, plate_id, count(*) AS tickets,
             count(DISTINCT CASE WHEN violation_county <> '' THEN violation_county END) AS counties,
             count(DISTINCT issue_date) AS days
      FROM parking_tickets WHERE coalesce(plate_id <> '', false)
      GROUP BY registration_state, plate_id) p
QUALIFY rank <= 100
"""

PLATE_TICKET_HISTOGRAM_SQL = """
SELECT CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 5 THEN '3-5' WHEN n <= 10 THEN '6-10'
            WHEN n <= 100 THEN '11-100' ELSE '101+' END AS bucket,
       count(*) AS plates, sum(n)::BIGINT AS tickets
FROM (SELECT registration_state, plate_id, count(*) AS n FROM parking_tickets
      WHERE coalesce(plate_id <> '', false) GROUP BY ALL) p
GROUP BY bucket
"""

SAME_DAY_REPEAT_TICKETS_SQL = f"""
SELECT registration_state, plate_id, issue_day, street, count(*) AS tickets,
       count(DISTINCT summons_number) AS distinct_summons, count(DISTINCT violation_code) AS codes
FROM (SELECT registration_state, plate_id, {q.real_date()} AS issue_day,
             upper(regexp_replace(regexp_replace(street_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS street,
             summons_number, violation_code
      FROM parking_tickets WHERE coalesce(plate_id <> '', false)) r
WHERE issue_day IS NOT NULL AND coalesce(street <> '', false)
GROUP BY ALL HAVING count(*) >= 2
"""

OUT_OF_STATE_SHARE_BY_COUNTY_SQL = f"""
SELECT county, year, tickets, out_of_state, out_of_state / tickets AS share FROM (
  SELECT {q.county()} AS county, {q.strict_int('substr(issue_date, 7, 4)')} AS year,
         count(*) AS tickets, count(*) FILTER (WHERE registration_state <> 'NY') AS out_of_state
  FROM parking_tickets
  WHERE {q.non_empty('violation_county')} AND {q.non_empty('registration_state')}
    AND coalesce(length(issue_date) = 10, false)
    AND coalesce({q.strict_int('substr(issue_date, 7, 4)')} BETWEEN 2013 AND 2017, false)
  GROUP BY ALL) c
"""

TOP_REGISTRATION_STATES_BY_COUNTY_SQL = f"""
SELECT county, CAST(row_number() OVER (PARTITION BY county ORDER BY violations DESC, registration_state) AS INTEGER) AS rank,
       registration_state, violations, violations / sum(violations) OVER (PARTITION BY county) AS share
FROM (SELECT {q.county()} AS county, registration_state, count(*) AS violations
      FROM parking_tickets
      WHERE {q.non_empty('violation_county')} AND {q.non_empty('registration_state')}
      GROUP BY ALL) c
QUALIFY rank <= 5
"""

PLATE_TYPE_SHARE_BY_COUNTY_SQL = f"""
SELECT county, plate_type, violations, violations / sum(violations) OVER (PARTITION BY county) AS share
FROM (SELECT {q.county()} AS county, plate_type, count(*) AS violations
      FROM parking_tickets WHERE {q.non_empty('violation_county')} GROUP BY ALL) c
"""
