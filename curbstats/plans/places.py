"""Where tickets are written: streets, precincts, meters and geographic hotspots."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstats.functions.county import county_code
from curbstats.functions.parsing import date_year, decimal_value, non_empty, normalize_street
from curbstats.operators.ranking import count_by, top_k_overall, top_k_per_group
from curbstats.operators.rules import valid_year
from curbstats.plans import sql_text as q


def top_streets_by_county(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The k most-ticketed streets of each county; names compared ignoring case and spacing."""
    rows = (tickets.where(non_empty("violation_county"))
            .select(county_code("violation_county").alias("county"),
                    normalize_street("street_name").alias("street"))
            .where(non_empty("street")))
    top = top_k_per_group(count_by(rows, ["county", "street"]), ["county"], ["street"], k)
    return top.select("county", F.col("rank").cast("int"), "street", "violations")


def _precinct():
    return F.when(F.col("violation_precinct").rlike(r"^[0-9]+\z"),
                  F.col("violation_precinct").try_cast("int"))


def top_precincts_by_year(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The k precincts with most tickets in each year; unknown precinct 0 is left out."""
    rows = (tickets.where(valid_year())
            .select(date_year("issue_date").alias("year"), _precinct().alias("precinct"))
            .where(F.col("precinct") > 0))
    top = top_k_per_group(count_by(rows, ["year", "precinct"]), ["year"], ["precinct"], k)
    return top.select("year", F.col("rank").cast("int"), "precinct", "violations")


def precinct_county_consistency(tickets: DataFrame) -> DataFrame:
    """Per precinct: tickets, the county most of them name, its share and counties seen."""
    rows = (tickets.where(non_empty("violation_county"))
            .select(_precinct().alias("precinct"),
                    county_code("violation_county").alias("county"))
            .where(F.col("precinct") > 0))
    per_county = count_by(rows, ["precinct", "county"], "n")
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("county").alias("county")))
    agg = per_county.groupBy("precinct").agg(
        F.sum("n").cast("bigint").alias("tickets"), best.alias("best"),
        F.count(F.lit(1)).alias("counties"))
    return agg.select("precinct", "tickets", F.col("best.county").alias("main_county"),
                      F.try_divide(-F.col("best.neg"), F.col("tickets")).alias("main_share"), "counties")


def top_meters(tickets: DataFrame, k: int = 50) -> DataFrame:
    """The k meters with most tickets, and the county most of their tickets name."""
    rows = (tickets.where(F.col("meter_number").rlike(r"^[0-9]+-[0-9]+\z"))
            .select("meter_number", county_code("violation_county").alias("county")))
    per_county = count_by(rows, ["meter_number", "county"], "n")
    best = F.min(F.when(F.col("county").isNotNull(),
                        F.struct((-F.col("n")).alias("neg"), F.col("county").alias("county"))))
    agg = per_county.groupBy("meter_number").agg(F.sum("n").cast("bigint").alias("tickets"),
                                                 best.alias("best"))
    top = top_k_overall(agg, ["meter_number"], k, "tickets")
    return top.select(F.col("rank").cast("int"), "meter_number", "tickets",
                      F.col("best.county").alias("county"))


def hotspot_points(tickets: DataFrame) -> DataFrame:
    """Ticket coordinates inside the city's bounding box: latitude 40-41, longitude -75 to -73."""
    pts = tickets.select(decimal_value("latitude").alias("lat"), decimal_value("longitude").alias("lon"))
    return pts.where(F.col("lat").between(40, 41) & F.col("lon").between(-75, -73))


#: Points near a border between clusters that are collected at once, about.
NEAR_BORDERS = 1 << 17


def hotspot_clusters(tickets: DataFrame, k: int = 20, seed: int = 7, max_iter: int = 200) -> DataFrame:
    """k geographic hotspots by k-means on (lat, lon); every ticket counts, repeats included.

    Tickets cluster around few spots, so identical coordinates are first counted into one
    weighted point: k-means on the weighted distinct points reaches the same fixed points as
    on every ticket, while each of its iterations reads far fewer rows. Spark ML finds centers
    that hardly move, with `max_iter` iterations at most; `_settled` goes on until no point changes
    its cluster. So each center is the weighted mean of its points and sizes sum to all tickets.
    Fewer than k distinct points give one cluster each.
    """
    weighted = (hotspot_points(tickets).groupBy("lat", "lon")
                .agg(F.count(F.lit(1)).cast("double").alias("w")))
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(weighted)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    k = min(k, features.limit(k).count())
    found = np.zeros((0, 3))
    while len(found) < k:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", weightCol="w").fit(features)
        found = _settled(features, np.array(model.clusterCenters()))
        seed += 1  # for another start if this one ended with an empty cluster
    features.unpersist()
    return tickets.sparkSession.createDataFrame(
        [(i, float(lat / w), float(lon / w), int(w)) for i, (w, lat, lon) in enumerate(found)],
        "cluster_id int, center_lat double, center_lon double, points long")


def _settled(points: DataFrame, centers: np.ndarray) -> np.ndarray:
    """Weight and weighted sums of lat and lon of each cluster once no point changes its cluster; none if a cluster gets empty.

    While no center has moved by more than `reach`, only points whose two nearest centers differ by
    less than twice that in distance can change. They are collected, of all others only the sums, and
    the iterations run on them; then all points are compared again with the new centers.
    """
    total = points.count()
    while True:
        squares = F.array(*[(F.col("lat") - float(a)) ** 2 + (F.col("lon") - float(b)) ** 2 for a, b in centers])
        near = points.select("lat", "lon", "w", squares.alias("squares")).select(
            "lat", "lon", "w", (F.array_position("squares", F.array_min("squares")) - 1).cast("int").alias("cluster"),
            F.sort_array("squares").alias("squares"))
        second = F.sqrt(F.get("squares", F.lit(1))) if len(centers) > 1 else F.lit(float("inf"))
        near = near.select("lat", "lon", "w", "cluster", (second - F.sqrt(F.get("squares", F.lit(0)))).alias("margin"))
        border = float("inf") if total <= NEAR_BORDERS else near.agg(F.percentile_approx("margin", NEAR_BORDERS / total, 10_000)).first()[0]
        sums = np.zeros((len(centers), 3))
        for r in near.where(F.col("margin") >= border).groupBy("cluster").agg(
                F.sum("w").alias("w"), F.sum(F.col("lat") * F.col("w")).alias("lat"), F.sum(F.col("lon") * F.col("w")).alias("lon")).collect():
            sums[r.cluster] = r.w, r.lat, r.lon
        few = near.where(F.col("margin") < border).select("lat", "lon", "w", "cluster").toPandas()
        places, weights, cluster = few[["lat", "lon"]].to_numpy(), few["w"].to_numpy(), few["cluster"].to_numpy()
        begun, reach = centers, 0.49 * border  # a little less than half, for rounding
        while True:
            each = sums + np.stack([np.bincount(cluster, x, len(centers)) for x in (weights, places[:, 0] * weights, places[:, 1] * weights)], 1)
            if not each[:, 0].all():
                return np.zeros((0, 3))
            centers = each[:, 1:] / each[:, :1]
            if np.sqrt(((centers - begun) ** 2).sum(1)).max() > reach:
                break
            before, cluster = cluster, ((places[:, None] - centers) ** 2).sum(2).argmin(1)
            if (before == cluster).all():
                return each


TOP_STREETS_BY_COUNTY_SQL = f"""
SELECT county, CAST(row_number() OVER (PARTITION BY county ORDER BY violations DESC, street) AS INTEGER) AS rank,
       street, violations
FROM (SELECT {q.county()} AS county,
             upper(regexp_replace(regexp_replace(street_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS street,
             count(*) AS violations
      FROM parking_tickets WHERE {q.non_empty('violation_county')} GROUP BY ALL) c
WHERE coalesce(street <> '', false)
QUALIFY rank <= 10
"""

TOP_PRECINCTS_BY_YEAR_SQL = f"""
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY violations DESC, precinct) AS INTEGER) AS rank,
       precinct, violations
FROM (SELECT {q.strict_int('substr(issue_date, 7, 4)')} AS year,
             CASE WHEN regexp_full_match(violation_precinct, '[0-9]+') THEN TRY_CAST(violation_precinct AS INTEGER) END AS precinct,
             count(*) AS violations
      FROM parking_tickets
      WHERE coalesce(length(issue_date) = 10, false)
        AND coalesce({q.strict_int('substr(issue_date, 7, 4)')} BETWEEN 2013 AND 2017, false)
      GROUP BY ALL) c
WHERE precinct > 0
QUALIFY rank <= 10
"""

PRECINCT_COUNTY_CONSISTENCY_SQL = f"""
WITH c AS (
  SELECT CASE WHEN regexp_full_match(violation_precinct, '[0-9]+') THEN TRY_CAST(violation_precinct AS INTEGER) END AS precinct,
         {q.county()} AS county, count(*) AS n
  FROM parking_tickets WHERE {q.non_empty('violation_county')} GROUP BY ALL)
SELECT precinct, sum(n)::BIGINT AS tickets, arg_min(county, (-n, county)) AS main_county,
       max(n) / sum(n) AS main_share, count(*) AS counties
FROM c WHERE precinct > 0 GROUP BY precinct
"""

TOP_METERS_SQL = f"""
WITH c AS (SELECT meter_number, {q.county()} AS county, count(*) AS n FROM parking_tickets
           WHERE regexp_full_match(meter_number, '[0-9]+-[0-9]+') GROUP BY ALL),
m AS (SELECT meter_number, sum(n)::BIGINT AS tickets,
             arg_min(county, (-n, county)) FILTER (WHERE county IS NOT NULL) AS county
      FROM c GROUP BY meter_number)
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, meter_number) AS INTEGER) AS rank,
       meter_number, tickets, county
FROM m QUALIFY rank <= 50
"""
