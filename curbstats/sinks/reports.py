"""Writers for the job outputs: ordered text reports, per-year folders and single CSV files.

Writers refuse an output path that already exists unless the caller asks for another save
mode, so a job never removes data it did not write.

Only aggregated results, a handful of rows per county or year, are funnelled into one writer
task. Text is rendered at the sink; the DataFrames the jobs return stay typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstats.functions.county import report_position


def write_text_report(df: DataFrame, path: str, line: Column | str, order: Sequence[Column | str],
                      mode: str = "errorifexists") -> None:
    """One text file, one line per row, in the given order."""
    text = F.col(line) if isinstance(line, str) else line
    (df.select(text.alias("_line"), *order)
       .coalesce(1)
       .sortWithinPartitions(*order)
       .select("_line")
       .write.mode(mode).text(path))


def write_county_report(df: DataFrame, path: str, line: Column, mode: str = "errorifexists") -> None:
    """One line per county, counties in report order R, Q, K, NY, BX."""
    (df.select(line.alias("line"), report_position("county").alias("position"))
       .coalesce(1)
       .sortWithinPartitions("position")
       .select("line")
       .write.mode(mode).text(path))


def write_partitioned_report(df: DataFrame, path: str, partition_by: Sequence[str],
                             order: Sequence[str], line: Column, mode: str = "errorifexists") -> None:
    """One folder per partition value (e.g. year=2015/county=K), lines sorted within it."""
    (df.select(*partition_by, *order, line.alias("line"))
       .repartition(*partition_by)
       .sortWithinPartitions(*partition_by, *order)
       .select(*partition_by, "line")
       .write.mode(mode).partitionBy(*partition_by).text(path))


def write_single_csv(df: DataFrame, path: str, order: Sequence[str], header: bool = False,
                     mode: str = "errorifexists") -> None:
    """One CSV part file holding every row in the given order."""
    df.coalesce(1).sortWithinPartitions(*order).write.mode(mode).csv(path, header=header)


def write_yearly_reports(ranked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Monthly rankings as one folder per year and county, lines '(Mon,count)' in rank order."""
    line = F.format_string("(%s,%d)", "month_name", "violations")
    write_partitioned_report(ranked, path, ["year", "county"], ["rank"], line, mode)


def write_census_extract(extract: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A census extract (aspect, year, line_no, value) as one text folder for each aspect and year,
    named like 2014_ny_poverty_counties.csv, lines in file order and so the header first."""
    for aspect, year in extract.select("aspect", "year").distinct().collect():  # at most one for each census file
        own = extract.where((F.col("aspect") == aspect) & (F.col("year") == year))
        write_text_report(own, f"{path}/{year}_ny_{aspect}_counties.csv", "value", ["line_no"], mode)
