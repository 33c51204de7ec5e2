"""Readers for the county-level census files.

Each file is `acs5_<year>_<aspect>_counties.csv`: a header, then one line per county. The
`name` field is quoted and holds a comma, and the order of the trailing `state` and `county`
columns changes between files, so fields are always matched by header name, never by
position. Files are read as (file_name, line_no, value) rows, the same shape as a census
lines table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbstats.operators.joins import join_dimension

# File names of the census extracts: year and aspect.
CENSUS_FILE_PATTERN = r"acs5_([0-9]{4})_([a-z]+)_counties\.csv"

# A comma outside double quotes separates fields.
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Columns that identify a line rather than measure something.
ID_COLUMNS = ["geoid", "name", "state", "county"]


def read_census_extracts(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all written extracts under a folder: file_name, line_no and value.

    An extract is a folder with a single text file, of which file_name is the folder's name.
    """
    place = F.col("_metadata.file_path")
    lines = (spark.read.option("lineSep", "\n").text(f"{path}/*_counties.csv")
             .select(F.regexp_extract(place, "([^/]+)/[^/]+$", 1).alias("file_name"), "value",
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id")))
    in_file = Window.partitionBy("file_name").orderBy("block", "id")
    return lines.select("file_name", F.row_number().over(in_file).cast("bigint").alias("line_no"), "value")


def read_census_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every census file of a folder as (file_name, line_no, value).

    Census files are a fixed, small set (a few counties per file), so each file is read whole
    and split into numbered lines inside its task.
    """
    files = (spark.read.text(folder, wholetext=True)
             .select(F.col("_metadata.file_name").alias("file_name"), "value"))
    lines = files.select("file_name", F.posexplode(F.split("value", r"\r?\n")).alias("pos", "value"))
    return (lines.where(F.col("value") != "")
            .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"))


def with_file_parts(lines: DataFrame) -> DataFrame:
    """Adds year (int) and aspect from the file name; other files get NULLs."""
    year = F.regexp_extract("file_name", CENSUS_FILE_PATTERN, 1)
    aspect = F.regexp_extract("file_name", CENSUS_FILE_PATTERN, 2)
    return lines.withColumn("year", F.nullif(year, F.lit("")).try_cast("int")).withColumn(
        "aspect", F.nullif(aspect, F.lit("")))


def csv_split(value: Column | str) -> Column:
    """A census line's fields: split at commas outside quotes, enclosing quotes removed."""
    v = F.col(value) if isinstance(value, str) else value
    return F.transform(F.split(v, _SEPARATOR, -1), lambda x: F.regexp_replace(x, r'^"|"$', ""))


def census_fields(lines: DataFrame) -> DataFrame:
    """Data lines with their file's header: file_name, year, aspect, line_no, value, header,
    fields and `row`, a map from header name to field text.

    Headers are one row per file; that side is broadcast after a size check.
    """
    parts = with_file_parts(lines).where(F.col("year").isNotNull())
    headers = parts.where(F.col("line_no") == 1).select(
        "file_name", csv_split("value").alias("header"))
    data = parts.where(F.col("line_no") > 1).withColumn("fields", csv_split("value"))
    joined = join_dimension(data, headers, "file_name", "inner")
    row = F.map_from_entries(F.transform(
        "header", lambda h, i: F.struct(h.alias("key"), F.get(F.col("fields"), i).alias("value"))))
    return joined.withColumn("row", row)


def is_measure(name: Column) -> Column:
    return ~(name.endswith("_annotation") | name.endswith("_moe") | name.isin(*ID_COLUMNS))


def read_census_measures(lines: DataFrame) -> DataFrame:
    """One typed row per data line and measure, matched by header name.

    estimate and moe are doubles (NULL when empty; a negative margin is the no-margin
    sentinel and becomes NULL); annotations are text with '' as NULL.
    """
    rows = census_fields(lines)
    measures = F.filter("header", is_measure)
    long = rows.select("year", "aspect", "line_no", "row",
                       F.explode(measures).alias("measure"))
    r = F.col("row")
    m = F.col("measure")

    def field(suffix: str) -> Column:
        return F.try_element_at(r, F.concat(m, F.lit(suffix)))

    estimate = F.nullif(F.try_element_at(r, m), F.lit("")).try_cast("double")
    moe = F.nullif(field("_moe"), F.lit("")).try_cast("double")
    return long.select(
        "year", "aspect",
        *[F.try_element_at(r, F.lit(c)).alias(c) for c in ID_COLUMNS],
        "line_no", "measure", estimate.alias("estimate"),
        F.nullif(field("_annotation"), F.lit("")).alias("annotation"),
        F.when(moe >= 0, moe).alias("moe"),
        F.nullif(field("_moe_annotation"), F.lit("")).alias("moe_annotation"))


def census_file_path(folder: str, year: int, aspect: str) -> str:
    return f"{folder.rstrip('/')}/acs5_{year}_{aspect}_counties.csv"


def read_census(spark: SparkSession, folder: str, aspect: str, years: list[int]) -> DataFrame:
    """One aspect's census files for the given years as one table with a `year` column.

    Each year's file is read on its own with its own header, then the years are combined by
    column name, so files whose trailing columns swap order line up correctly. Every value
    stays text (zero-padded identifiers keep their zeros).
    """
    tables = [spark.read.options(header=True, quote='"', escape='"')
              .csv(census_file_path(folder, y, aspect))
              .withColumn("year", F.lit(y)) for y in years]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out.select("year", *[c for c in out.columns if c != "year"])
