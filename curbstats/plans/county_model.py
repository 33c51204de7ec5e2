"""Predicting a ticket's county from where it was written.

Tickets whose county text is one of the five clean codes are the training labels. The model
is a set of small lookup tables learned by aggregation: the most frequent label per precinct,
per location cell (latitude and longitude rounded to two decimals) and per street code, plus
the overall most frequent label. A ticket is scored by the first table that knows its
features, in that order. Training is a few grouped counts; scoring is joins against tables
whose size is bounded by the number of precincts, cells and street codes, broadcast after a
size check. The learned table is materialised once (checkpointed to the cluster's checkpoint
folder when one is set) and saved as Parquet for later scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstats.functions.county import KEPT_CODES
from curbstats.functions.parsing import decimal_value
from curbstats.operators.joins import join_dimension
from curbstats.operators.materialize import materialize

FEATURES = ["precinct", "cell", "street_code"]


def _features(tickets: DataFrame) -> DataFrame:
    precinct = F.when(F.col("violation_precinct").rlike(r"^[0-9]+\z"),
                      F.col("violation_precinct").try_cast("int"))
    lat, lon = decimal_value("latitude"), decimal_value("longitude")
    cell = F.when(lat.isNotNull() & lon.isNotNull(),
                  F.format_string("%.2f:%.2f", F.round(lat, 2), F.round(lon, 2)))
    street = F.when(F.col("street_code1").rlike(r"^[0-9]+\z") & (F.col("street_code1").try_cast("int") > 0),
                    F.col("street_code1"))
    return tickets.select(
        "summons_number", F.col("violation_county").alias("raw_county"),
        F.when(precinct > 0, precinct).alias("precinct"), cell.alias("cell"),
        street.alias("street_code"))


def is_clean_label(raw: Column) -> Column:
    return F.coalesce(raw.isin(*KEPT_CODES), F.lit(False))


def _majorities(labeled: DataFrame) -> DataFrame:
    """(feature, key, label, support): the most frequent label of every feature value.

    All features are stacked into (feature, key) pairs so one scan and one shuffle count
    them together; ties go to the smaller county code.
    """
    stacked = labeled.select("label", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("key"))
        for f in FEATURES]))).where(F.col("key").isNotNull())
    counts = stacked.groupBy("feature", "key", "label").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("label").alias("label")))
    agg = counts.groupBy("feature", "key").agg(best.alias("b"), F.sum("n").alias("support"))
    return agg.select("key", F.col("b.label").alias("label"), "support", "feature")


@dataclass
class CountyModel:
    """Learned lookup tables: (feature, key, label, support) rows and the fallback label."""

    table: DataFrame
    default_label: str

    @classmethod
    def train(cls, tickets: DataFrame) -> CountyModel:
        feats = _features(tickets)
        labeled = feats.where(is_clean_label(F.col("raw_county"))).withColumn("label", F.col("raw_county"))
        table = materialize(_majorities(labeled))
        overall = (labeled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.desc("n"), "label").first())
        return cls(table, overall.label if overall else KEPT_CODES[0])

    def predict(self, tickets: DataFrame) -> DataFrame:
        """summons_number, raw_county and predicted_county for every ticket without a clean
        code (NULL, '' or any other spelling); repeated rows are scored each time."""
        return self.score(tickets.where(~is_clean_label(F.col("violation_county"))))

    def score(self, tickets: DataFrame) -> DataFrame:
        """summons_number, raw_county and predicted_county for every ticket given."""
        out = _features(tickets)
        for f in FEATURES:
            side = self.table.where(F.col("feature") == f).select(
                F.col("key").alias(f"_{f}"), F.col("label").alias(f"label_{f}"))
            out = join_dimension(out, side, out[f].cast("string") == side[f"_{f}"], "left")
        predicted = F.coalesce(*[F.col(f"label_{f}") for f in FEATURES], F.lit(self.default_label))
        return out.select("summons_number", "raw_county", predicted.alias("predicted_county"))

    def save(self, path: str) -> None:
        (self.table.withColumn("default_label", F.lit(self.default_label))
         .write.parquet(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CountyModel:
        table = spark.read.parquet(path)
        default = table.select("default_label").first()
        return cls(table.drop("default_label"), default.default_label if default else KEPT_CODES[0])


def county_from_precinct_model(tickets: DataFrame) -> DataFrame:
    """Trains the model on clean-coded tickets and scores every other ticket."""
    return CountyModel.train(tickets).predict(tickets)
