"""Profiles of the raw ticket table: summary statistics, nulls, spellings, audits, field quality.

Statistics over all 51 columns start from counts of (column, value) pairs: one scan unpivots the
table, and Spark pre-combines equal pairs in every task. What needs each value only once, such as
reading it as a number, is then done once for each pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstats.functions.county import county_code
from curbstats.functions.parsing import decimal_value, real_date
from curbstats.operators.rules import RULES
from curbstats.plans import sql_text as q
from curbstats.schema import TICKET_COLUMNS, TICKET_YEARS


def _columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return list(columns) if columns is not None else [c for c in TICKET_COLUMNS if c in df.columns]


def _value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """How often each column has each value: column_no, value, n. Null is a value."""
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("column_no"), F.col(c).alias("value")) for i, c in enumerate(cols)])))
    return pairs.groupBy("column_no", "value").agg(F.count(F.lit(1)).alias("n"))


def _column_name(cols: Sequence[str]) -> Column:
    return F.get(F.array(*map(F.lit, cols)), F.col("column_no")).alias("column_name")


def _describe(counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    # Numbers are read once for each different value. Squares are added up around the mean, which
    # keeps the deviation exact where it is small against the values. No step filters the counts,
    # so that Spark makes them once for all steps.
    known = counts.withColumn("x", decimal_value("value"))
    numbers = F.sum(F.when(F.col("x").isNotNull(), F.col("n")))
    means = known.groupBy("column_no").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("value_count"), numbers.alias("numbers"),
        (F.sum(F.col("x") * F.col("n")) / numbers).alias("mean"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    squares = known.join(F.broadcast(means.select("column_no", "mean")), "column_no").groupBy("column_no").agg(
        F.sum(F.col("n") * F.pow(F.col("x") - F.col("mean"), 2)).alias("squares"))
    every = counts.sparkSession.range(len(cols), numPartitions=1).select(F.col("id").cast("int").alias("column_no"))
    return every.join(F.broadcast(means), "column_no", "left").join(F.broadcast(squares), "column_no", "left").select(
        _column_name(cols), F.coalesce("value_count", F.lit(0)).alias("value_count"), "mean",
        F.when(F.col("numbers") > 1, F.sqrt(F.col("squares") / (F.col("numbers") - 1))).alias("stddev"), "min_value", "max_value")


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, stddev, min and max of every column, one typed row per column.

    Mean and sample stddev run over the values that read as decimal numbers once edge white
    space is trimmed; min and max are the binary-order extremes of the non-null text. The table
    is read once, to count each column's values; all else follows from the counts.
    """
    cols = _columns(df, columns)
    return _describe(_value_counts(df, cols), cols)


def distinct_values(df: DataFrame, column: str = "violation_county") -> DataFrame:
    """Each distinct value of the column once, compared exactly; NULL and '' are values too."""
    return df.select(column).distinct()


def profile_tickets(tickets: DataFrame) -> DataFrame:
    """The raw-data profile as (column_name, statistic, value) text rows.

    One 'distinct_value' row per raw county spelling (NULL once), then count, mean, stddev,
    min and max for every column.
    """
    cols = _columns(tickets, None)
    counts = _value_counts(tickets, cols)
    described = _describe(counts, cols)
    stats = described.select("column_name", F.inline(F.array(
        *[F.struct(F.lit(name).alias("statistic"), F.col(src).cast("string").alias("value"))
          for name, src in [("count", "value_count"), ("mean", "mean"), ("stddev", "stddev"),
                            ("min", "min_value"), ("max", "max_value")]])))
    # The condition reads n so that it stays above the counts, which all parts of the profile share.
    is_county = F.when(F.col("n") > 0, F.col("column_no")) == cols.index("violation_county")
    spellings = counts.where(is_county).select(
        F.lit("violation_county").alias("column_name"), F.lit("distinct_value").alias("statistic"), "value")
    return spellings.unionByName(stats)


def describe_ticket_columns(tickets: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, minimum and maximum of every ticket column, typed."""
    return describe_columns(tickets)


def column_null_profile(tickets: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: total rows, NULL, '' and white-space-only counts, exact distinct values.

    One scan unpivots the columns to (column, value) pairs, which are counted per pair
    (pre-combined in every task) and then per column.
    """
    cols = _columns(tickets, columns)
    v = F.col("value")
    out = _value_counts(tickets, cols).groupBy("column_no").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).cast("bigint").alias("empty_count"),
        F.sum(F.when(v.rlike(r"^\s+\z"), F.col("n")).otherwise(0)).cast("bigint").alias("blank_count"),
        F.count(v).alias("distinct_count"))
    return out.select(_column_name(cols), "total_rows", "null_count", "empty_count", "blank_count", "distinct_count",
                      F.try_divide("null_count", "total_rows").alias("null_share"))


def record_audit(tickets: DataFrame, rules: dict | None = None) -> DataFrame:
    """Rows before and after each job's validity rule: (rule, total_records, valid_records).

    All rules are counted in the same single pass over the table.
    """
    rules = rules or RULES
    names = list(rules)
    wide = tickets.agg(F.count(F.lit(1)).alias("total"),
                       *[F.count_if(rules[n]()).alias(f"v_{n}") for n in names])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col("total").alias("total_records"),
                 F.col(f"v_{n}").alias("valid_records")) for n in names])))


def audit_observation(rule: Column) -> list[Column]:
    """Aggregates for `DataFrame.observe`: all rows and rows passing the rule, counted as the
    job's own scan runs, with no extra pass over the input."""
    return [F.count(F.lit(1)).alias("total_records"), F.count_if(rule).alias("valid_records")]


def county_spelling_map(tickets: DataFrame) -> DataFrame:
    """Every raw county spelling, both readings of it, and how many tickets carry it."""
    counts = tickets.groupBy(F.col("violation_county").alias("raw_county")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_county", county_code("raw_county").alias("county_main"),
                         county_code("raw_county", full_names=True).alias("county_make_job"),
                         "rows")


def _class_counts(df: DataFrame, klass: Column, name: str) -> DataFrame:
    counts = df.groupBy(klass.alias(name)).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.try_divide(F.col("rows"), F.sum("rows").over(Window.partitionBy())))


def issue_date_class(date: str = "issue_date") -> Column:
    d = F.col(date)
    real = real_date(date)
    years = TICKET_YEARS
    return (F.when(d.isNull(), "null").when(d == "", "empty")
            .when(~d.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), "bad_format")
            .when(real.isNull(), "bad_calendar_date")
            .when(~F.year(real).between(min(years), max(years)), "out_of_range")
            .otherwise("ok"))


def issue_date_quality(tickets: DataFrame) -> DataFrame:
    """Tickets per issue-date class: null, empty, bad_format, bad_calendar_date, out_of_range, ok."""
    return _class_counts(tickets, issue_date_class(), "issue_date_class")


def violation_time_class(time: str = "violation_time") -> Column:
    t = F.col(time)
    hour = F.substring(t, 1, 2).try_cast("int")
    minute = F.substring(t, 3, 2).try_cast("int")
    return (F.when(t.isNull(), "null").when(t == "", "empty")
            .when(~t.rlike(r"^[0-9]{4}[AP]\z"), "bad_format")
            .when((hour > 12) | (minute > 59), "bad_clock")
            .otherwise("ok"))


def violation_time_quality(tickets: DataFrame) -> DataFrame:
    """Tickets per violation-time class: null, empty, bad_format, bad_clock, ok."""
    return _class_counts(tickets, violation_time_class(), "violation_time_class")


DISTINCT_RAW_COUNTIES_SQL = "SELECT DISTINCT violation_county FROM parking_tickets"

TICKET_RECORD_AUDIT_SQL = f"""
SELECT 'hour' AS rule, count(*) AS total_records, count(*) FILTER (WHERE {q.valid_hour()}) AS valid_records FROM parking_tickets
UNION ALL
SELECT 'month', count(*), count(*) FILTER (WHERE {q.valid_month()}) FROM parking_tickets
UNION ALL
SELECT 'date', count(*), count(*) FILTER (WHERE {q.valid_date()}) FROM parking_tickets
UNION ALL
SELECT 'make', count(*), count(*) FILTER (WHERE {q.non_empty('violation_county')} AND {q.non_empty('vehicle_make')}) FROM parking_tickets
"""

COUNTY_SPELLING_MAP_SQL = f"""
SELECT violation_county AS raw_county, {q.county()} AS county_main,
       {q.county(full_names=True)} AS county_make_job, count(*) AS rows
FROM parking_tickets GROUP BY violation_county
"""

ISSUE_DATE_QUALITY_SQL = f"""
WITH c AS (
  SELECT CASE WHEN issue_date IS NULL THEN 'null' WHEN issue_date = '' THEN 'empty'
              WHEN NOT regexp_full_match(issue_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'bad_format'
              WHEN {q.real_date()} IS NULL THEN 'bad_calendar_date'
              WHEN year({q.real_date()}) NOT BETWEEN 2013 AND 2017 THEN 'out_of_range'
              ELSE 'ok' END AS issue_date_class
  FROM parking_tickets)
SELECT issue_date_class, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM c GROUP BY issue_date_class
"""

VIOLATION_TIME_QUALITY_SQL = """
WITH c AS (
  SELECT CASE WHEN violation_time IS NULL THEN 'null' WHEN violation_time = '' THEN 'empty'
              WHEN NOT regexp_full_match(violation_time, '[0-9]{4}[AP]') THEN 'bad_format'
              WHEN CAST(substr(violation_time, 1, 2) AS INTEGER) > 12
                OR CAST(substr(violation_time, 3, 2) AS INTEGER) > 59 THEN 'bad_clock'
              ELSE 'ok' END AS violation_time_class
  FROM parking_tickets)
SELECT violation_time_class, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM c GROUP BY violation_time_class
"""


def _describe_sql(c: str) -> str:
    num = (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')"
           f" THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")
    return (f"SELECT '{c}' AS column_name, count({c}) AS value_count, avg({num}) AS mean,"
            f" stddev_samp({num}) AS stddev, min({c}) AS min_value, max({c}) AS max_value"
            f" FROM parking_tickets")


def _null_profile_sql(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, count(*) AS total_rows,"
            f" count(*) FILTER (WHERE {c} IS NULL) AS null_count,"
            f" count(*) FILTER (WHERE {c} = '') AS empty_count,"
            f" count(*) FILTER (WHERE regexp_full_match({c}, '\\s+')) AS blank_count,"
            f" count(DISTINCT {c}) AS distinct_count,"
            f" count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share"
            f" FROM parking_tickets")


DESCRIBE_TICKET_COLUMNS_SQL = "\nUNION ALL\n".join(_describe_sql(c) for c in TICKET_COLUMNS)

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_null_profile_sql(c) for c in TICKET_COLUMNS)
