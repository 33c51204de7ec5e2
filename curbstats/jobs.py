"""Command-line jobs: read raw files, run one report, write its output, print the audit.

    python -m curbstats <job> <arguments...>

Jobs and arguments:

    peak-hour          <input> <output>           busiest hour per county, from header CSV
    peak-hour-lines    <input> <output>           the same from raw lines split on every comma
    peak-month         <input> <output>           busiest month per county, from header CSV
    monthly            <input> <output> <county>  one county's ranked months per year
    monthly-all        <input> <output>           every county's ranked months, one folder each
    top-makes          <input> <output>           five top makes per county, one line each
    codes-by-year      <input> <output>           known codes per year, one header-less CSV
    profile            <input> [output]           raw county spellings and column statistics
    deduplicate        <input> <output>           the tickets without exact repeats
    typed-table        <input> <output>           distinct tickets with types, by issue year and county
    census-extract     <folder> <output> [aspect|all] [years]
                                                   five-county cut of census files, per aspect and year
    ingest             <landing> <tickets> <quarantine> <checkpoint>
                                                   load newly delivered lines, restartable
    split-lines        <lines-parquet> <tickets> <quarantine>
                                                   parse lines, set bad ones aside with a reason
    merge-master       <lines-parquet> <master-dir>
                                                   merge delivered lines into the master table

<input> is a ticket CSV file, folder or glob. A wrong argument count or an unknown county is
refused with an error before Spark starts any work. Audits (row counts before and after the
validity rule) are gathered with `DataFrame.observe` during the write, so they cost no extra
pass over the input.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbstats.functions.county import county_code
from curbstats.operators.rules import valid_date, valid_hour, valid_month
from curbstats.plans import census, codes, duplicates, hourly, makes, monthly, profiling, typed
from curbstats.schema import CENSUS_YEARS, COUNTY_CODES, POS_VIOLATION_COUNTY, POS_VIOLATION_TIME
from curbstats.session import get_session
from curbstats.sinks.master import merge_into_master
from curbstats.sinks.reports import (
    write_census_extract,
    write_county_report,
    write_single_csv,
    write_text_report,
    write_yearly_reports,
)
from curbstats.sources.census import read_census_lines
from curbstats.sources.tickets import (
    drop_header_lines,
    parse_ticket_lines_csv_counted,
    quarantine_ticket_lines,
    read_lines,
    read_tickets_csv,
)


class UsageError(ValueError):
    """Wrong arguments for a job."""


def _audited(df: DataFrame, rule, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, *profiling.audit_observation(rule)), obs


def _print_audit(name: str, obs: Observation) -> dict:
    counts = obs.get
    print(f"{name}: total_records={counts['total_records']} valid_records={counts['valid_records']}")
    return counts


def peak_hour(spark: SparkSession, source: str, output: str) -> dict:
    tickets, obs = _audited(read_tickets_csv(spark, source), valid_hour(), "hour")
    peak = hourly.peak_hour_by_county(tickets)
    write_county_report(peak, output, hourly.peak_hour_line(peak))
    return _print_audit("hour", obs)


def peak_hour_lines(spark: SparkSession, source: str, output: str) -> dict:
    lines = drop_header_lines(read_lines(spark, source))
    parts = F.split("value", ",", POS_VIOLATION_COUNTY + 2)
    fields = lines.select(F.get(parts, POS_VIOLATION_TIME).alias("violation_time"),
                          F.get(parts, POS_VIOLATION_COUNTY).alias("violation_county"))
    fields, obs = _audited(fields, valid_hour(), "hour")
    peak = hourly.peak_hour_by_county(fields)
    write_county_report(peak, output, hourly.peak_hour_line(peak))
    return _print_audit("hour", obs)


def peak_month(spark: SparkSession, source: str, output: str) -> dict:
    tickets, obs = _audited(read_tickets_csv(spark, source), valid_month(), "month")
    peak = monthly.peak_month_by_county(tickets)
    write_county_report(peak, output, F.format_string("(%s,%s)", "county", "month_name"))
    return _print_audit("month", obs)


def monthly_one_county(spark: SparkSession, source: str, output: str, county: str) -> dict:
    monthly.check_county(county)
    tickets, obs = _audited(read_tickets_csv(spark, source),
                            valid_date() & (county_code("violation_county") == county), "date")
    write_yearly_reports(monthly.monthly_violations_for_county(tickets, county), output)
    return _print_audit("date", obs)


def monthly_all(spark: SparkSession, source: str, output: str) -> dict:
    tickets, obs = _audited(read_tickets_csv(spark, source), valid_date(), "date")
    write_yearly_reports(monthly.monthly_violations_all_counties(tickets), output)
    return _print_audit("date", obs)


def top_makes(spark: SparkSession, source: str, output: str) -> None:
    lines = makes.top_makes_report_lines(read_tickets_csv(spark, source))
    write_text_report(lines, output, "line", ["position"])


def codes_by_year(spark: SparkSession, source: str, output: str, code_list: str | None = None) -> None:
    tickets = read_tickets_csv(spark, source)
    known = (spark.read.option("header", True).csv(code_list).select(F.col("CODE").alias("code"))
             if code_list else default_code_list(spark))
    write_single_csv(codes.violation_codes_by_year(tickets, known), output, ["year", "violation_code"])


def default_code_list(spark: SparkSession) -> DataFrame:
    """The 97 known violation codes: 1 to 99 without 94 and 95, as unpadded text."""
    return spark.range(1, 100).where(~F.col("id").isin(94, 95)).select(
        F.col("id").cast("string").alias("code"))


def profile(spark: SparkSession, source: str, output: str | None = None) -> None:
    """Writes the profile as one CSV with a header, or prints it when no output is given
    (a bounded result: the county spellings and five statistics per column)."""
    tickets = read_tickets_csv(spark, source)
    report = profiling.profile_tickets(tickets)
    if output is None:
        for r in report.collect():
            print(f"{r.column_name}\t{r.statistic}\t{r.value}")
        return
    report.coalesce(1).write.csv(output, header=True)


def deduplicate(spark: SparkSession, source: str, output: str) -> None:
    """Writes the tickets without exact repeats as Parquet."""
    duplicates.deduplicate_tickets(read_tickets_csv(spark, source)).write.parquet(output)


def typed_table(spark: SparkSession, source: str, output: str) -> None:
    """Writes the typed ticket table as Parquet, in a folder for each issue year and county.

    Rows are first brought together by folder; Spark splits a folder that is too large for a task.
    """
    table = typed.typed_ticket_table(read_tickets_csv(spark, source)).withColumn("issue_year", F.year("issue_date"))
    table.hint("rebalance", "issue_year", "county").write.partitionBy("issue_year", "county").parquet(output)


def census_extract(spark: SparkSession, folder: str, output: str, aspect: str = "poverty",
                   years: str | None = None) -> None:
    """Writes the county extract of one aspect, or of every aspect and year if it is `all`."""
    wanted = [int(y) for y in years.split(",")] if years else CENSUS_YEARS
    lines = read_census_lines(spark, folder)
    aspects = None if aspect == "all" else [aspect]
    write_census_extract(census.census_extract_all_aspects(lines, aspects, wanted), output)


def ingest(spark: SparkSession, landing: str, tickets: str, quarantine: str, checkpoint: str) -> None:
    """Loads every delivered-lines file not yet loaded, then stops; safe to run again."""
    from curbstats.streaming.jobs import start_ingest
    from curbstats.streaming.sources import delivered_lines
    for q in start_ingest(delivered_lines(spark, landing), tickets, quarantine, checkpoint):
        q.awaitTermination()


def split_lines(spark: SparkSession, lines: str, tickets: str, quarantine: str) -> dict:
    """Parses a Parquet table of delivered lines: good lines to a ticket table, the rest to a
    quarantine table with their reason; prints the line counts by kind."""
    source = spark.read.parquet(lines)
    parsed, obs = parse_ticket_lines_csv_counted(source)
    parsed.write.parquet(tickets)
    quarantine_ticket_lines(source).write.parquet(quarantine)
    counts = obs.get
    print(" ".join(f"{k}={v}" for k, v in counts.items()))
    return counts


def merge_master(spark: SparkSession, lines: str, master_dir: str) -> None:
    """Merges a Parquet table of delivered lines into the ticket master table."""
    merge_into_master(spark, master_dir, spark.read.parquet(lines))


JOBS: dict[str, tuple[Callable, int, int]] = {
    "peak-hour": (peak_hour, 2, 2),
    "peak-hour-lines": (peak_hour_lines, 2, 2),
    "peak-month": (peak_month, 2, 2),
    "monthly": (monthly_one_county, 3, 3),
    "monthly-all": (monthly_all, 2, 2),
    "top-makes": (top_makes, 2, 2),
    "codes-by-year": (codes_by_year, 2, 3),
    "profile": (profile, 1, 2),
    "deduplicate": (deduplicate, 2, 2),
    "typed-table": (typed_table, 2, 2),
    "census-extract": (census_extract, 2, 4),
    "ingest": (ingest, 4, 4),
    "split-lines": (split_lines, 3, 3),
    "merge-master": (merge_master, 2, 2),
}


def check_arguments(argv: list[str]) -> tuple[Callable, list[str]]:
    """The job and its arguments; raises UsageError on an unknown job or a wrong count."""
    if not argv or argv[0] not in JOBS:
        raise UsageError(f"usage: python -m curbstats <{'|'.join(JOBS)}> <arguments...>")
    job, least, most = JOBS[argv[0]]
    args = argv[1:]
    if not least <= len(args) <= most:
        raise UsageError(f"{argv[0]} takes {least}" + (f" to {most}" if most > least else "")
                         + f" arguments, got {len(args)}")
    if argv[0] == "monthly" and args[2] not in COUNTY_CODES:
        raise UsageError(f"county must be one of {', '.join(COUNTY_CODES)}, not {args[2]!r}")
    return job, args


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    try:
        job, args = check_arguments(argv)
    except UsageError as err:
        print(err, file=sys.stderr)
        return 2
    spark = get_session()
    job(spark, *args)
    return 0
