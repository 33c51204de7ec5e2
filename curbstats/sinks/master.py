"""The ticket master table, kept up to date delivery by delivery.

All good lines are appended to one Parquet table, in a folder for each delivered file. The master
is computed from it: the latest line of each summons number. So the result doesn't depend on the
order or grouping of the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbstats.functions.csvline import is_good_line
from curbstats.plans.lines import ticket_master
from curbstats.streaming.sources import LINE_SCHEMA


def read_master(spark: SparkSession, lines_dir: str) -> DataFrame:
    """The current master table from the lines kept so far."""
    return ticket_master(spark.read.schema(LINE_SCHEMA).parquet(lines_dir))


def merge_into_master(spark: SparkSession, lines_dir: str, new_lines: DataFrame) -> DataFrame:
    """Adds delivered lines to those kept under `lines_dir`; returns the master table.

    Lines are known by file_name and line_no. Those kept already are skipped, so merging a file
    again changes nothing, and a merge that failed halfway can be run again.
    """
    spark.createDataFrame([], LINE_SCHEMA).write.mode("append").parquet(lines_dir)
    kept = spark.read.schema(LINE_SCHEMA).parquet(lines_dir)
    delivered = new_lines.select("file_name").distinct()
    known = kept.join(delivered, "file_name", "left_semi").select("file_name", "line_no")
    (new_lines.where(is_good_line("value")).select(*LINE_SCHEMA.names)
     .join(known, ["file_name", "line_no"], "left_anti")
     .write.mode("append").partitionBy("file_name").parquet(lines_dir))
    return read_master(spark, lines_dir)
