"""Tickets written close to parking meters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Radius of the sphere on which distances are measured, in metres.
EARTH = 6_371_000
#: The part of the world in which tickets are located: degrees of latitude and longitude.
LATITUDES, LONGITUDES = (40, 41), (-75, -73)
#: Tickets of one cell are dealt into so many parts, so that a crowded cell has several tasks.
PARTS = 8


def _metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    return 2 * EARTH * F.asin(F.sqrt(half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)))


def tickets_near_meters(tickets: DataFrame, metres: float = 50) -> DataFrame:
    """For each meter with located tickets: its mean position, its own tickets, and all within `metres`.

    Places are laid on a grid whose cells are twice as wide as `metres`, so all that is near a meter
    lies in two rows and two columns of it. Tickets of one place are counted first and meet each meter once.
    """
    number = lambda name: F.when(F.col(name).rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.col(name).try_cast("double"))
    located = (tickets.select("meter_number", number("latitude").alias("latitude"), number("longitude").alias("longitude"))
               .where(F.col("latitude").between(*LATITUDES) & F.col("longitude").between(*LONGITUDES)))
    meters = located.where(F.col("meter_number").rlike(r"^[0-9]+-[0-9]+\z")).groupBy("meter_number").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"), F.count(F.lit(1)).alias("own_tickets"))

    high = math.degrees(metres / EARTH) * 1.01
    wide = high / math.cos(math.radians(LATITUDES[1] + high))
    cell = lambda place, reach: F.floor(place / (2 * reach))
    around = lambda name, reach: F.explode(F.sequence(cell(F.col(name) - reach, reach), cell(F.col(name) + reach, reach)))
    places = located.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "n", cell(F.col("latitude"), high).alias("row"),
        cell(F.col("longitude"), wide).alias("column"), F.pmod(F.xxhash64("latitude", "longitude"), F.lit(PARTS)).alias("part"))
    asked = (meters.select("meter_number", "latitude", "longitude", around("latitude", high).alias("row"))
             .select("*", around("longitude", wide).alias("column"))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part")))
    # Most places of the four cells are too far north, south, east or west, which is seen without the distance.
    near = (asked.join(places, ["row", "column", "part"])
            .where((F.abs(F.col("lat") - F.col("latitude")) <= high) & (F.abs(F.col("lon") - F.col("longitude")) <= wide)
                   & (_metres(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= metres))
            .groupBy("meter_number").agg(F.sum("n").alias("near_tickets")))
    return meters.join(near, "meter_number", "left").select(
        "meter_number", "latitude", "longitude", "own_tickets", F.coalesce("near_tickets", F.lit(0)).alias("near_tickets"))


TICKETS_NEAR_METERS_SQL = f"""
WITH located AS (
    SELECT * FROM (
        SELECT meter_number,
               CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(latitude AS DOUBLE) END AS lat,
               CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(longitude AS DOUBLE) END AS lon
        FROM parking_tickets) t
    WHERE lat BETWEEN {LATITUDES[0]} AND {LATITUDES[1]} AND lon BETWEEN {LONGITUDES[0]} AND {LONGITUDES[1]}),
meters AS (
    SELECT meter_number, avg(lat) AS latitude, avg(lon) AS longitude, count(*) AS own_tickets
    FROM located WHERE regexp_full_match(meter_number, '[0-9]+-[0-9]+') GROUP BY meter_number)
SELECT meter_number, latitude, longitude, own_tickets,
       (SELECT count(*) FROM located
        WHERE 2 * {EARTH} * asin(sqrt(pow(sin(radians(lat - latitude) / 2), 2)
              + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(lon - longitude) / 2), 2))) <= 50) AS near_tickets
FROM meters
"""
