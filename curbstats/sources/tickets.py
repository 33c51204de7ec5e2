"""Readers for ticket data: header CSV files, raw lines, and lines already loaded as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbstats.functions.csvline import (
    csv_field_count,
    csv_fields,
    is_good_line,
    is_header_line,
    is_header_prefix,
    positional_fields,
    quarantine_reason,
)
from curbstats.schema import TICKET_COLUMNS, TICKET_SCHEMA, clean_column_name


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, e.g. `parking_tickets`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Renames header-text columns to identifiers: trim, lower case, drop '?', spaces to '_'."""
    return df.toDF(*[clean_column_name(c) for c in df.columns])


def read_tickets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV files (a file, folder or glob) as 51 text columns; malformed rows dropped.

    Every value stays text; nothing is inferred. The header of each file is skipped and the
    column names are the cleaned header names. Every column is parsed whatever a report selects,
    as only then a row with too few or too many fields is known to be malformed.
    """
    return (spark.read
            .options(header=True, mode="DROPMALFORMED", quote='"', escape='"', columnPruning=False)
            .schema(TICKET_SCHEMA)
            .csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files (a file, folder or glob) as one row per line: (file_name, value)."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_name").alias("file_name"), "value"))


def drop_header_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drops every line starting with the header's first word, wherever it sits."""
    return lines.where(~is_header_prefix(value))


def split_ticket_fields(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines to the 51 named ticket columns by position, splitting on every comma.

    Quotes are ordinary characters, so a quoted comma shifts the later fields. A field past
    the end of the line is NULL and an empty field is ''. Fields past the 51st are ignored.
    `keep` names input columns carried in front of the ticket columns.
    """
    keep = keep or []
    parts = positional_fields("value")
    return lines.select(*keep, *[F.get(parts, i).alias(c) for i, c in enumerate(TICKET_COLUMNS)])


def parse_ticket_lines_positional(lines: DataFrame) -> DataFrame:
    """Ticket file lines (file_name, line_no, value, ...) to positional ticket rows."""
    return split_ticket_fields(drop_header_lines(lines), keep=["file_name", "line_no"])


def parse_ticket_lines_csv(lines: DataFrame,
                           keep: tuple[str, ...] = ("file_name", "line_no", "arrived_at")) -> DataFrame:
    """Ticket file lines to ticket rows under quoted-CSV rules.

    Header and empty lines are dropped, and so is every line that does not hold exactly 51
    fields. Empty fields become NULL; other text is kept exactly. The line test is decided
    on the whole line before any column is read, so the result does not depend on which
    columns a later step selects.
    """
    good = lines.where(is_good_line("value"))
    parsed = good.select(*keep, csv_fields("value").alias("t"))
    return parsed.select(*keep, *[F.col(f"t.{c}").alias(c) for c in TICKET_COLUMNS])


def line_kind_counts(name: str = "lines") -> tuple[Observation, list]:
    """An observation and its aggregates counting lines by kind while a job reads them:
    total, header, empty, malformed (dropped by the CSV parse) and good lines."""
    v = F.col("value")
    header, empty, good = is_header_line(v), v == "", is_good_line(v)
    aggs = [F.count(F.lit(1)).alias("total_lines"), F.count_if(header).alias("header_lines"),
            F.count_if(empty).alias("empty_lines"),
            F.count_if(~header & ~empty & ~good).alias("malformed_lines"),
            F.count_if(good).alias("good_lines")]
    return Observation(name), aggs


def parse_ticket_lines_csv_counted(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """`parse_ticket_lines_csv` plus an observation that, once the result has been written or
    collected, holds how many lines were dropped as malformed (and the other kinds)."""
    obs, aggs = line_kind_counts("parse")
    return parse_ticket_lines_csv(lines.observe(obs, *aggs)), obs


def quarantine_ticket_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become ticket rows, with a reason and the fields found.

    Columns: file_name, line_no, reason, field_count (NULL for empty and header lines), value.
    """
    reason = quarantine_reason("value", "line_no")
    counted = F.when(reason.isin("field_count", "unclosed_quote"), csv_field_count("value"))
    return (lines.select("file_name", "line_no", reason.alias("reason"),
                         counted.cast("int").alias("field_count"), "value")
            .where(F.col("reason").isNotNull()))


def rejected_ticket_lines(lines: DataFrame) -> DataFrame:
    """Lines with text, headers apart, that cannot become ticket rows: with what `parse_ticket_lines_csv`
    keeps, they are all lines but headers and empty ones."""
    reason = quarantine_reason("value", "line_no")
    return (lines.select("file_name", "line_no", "arrived_at", reason.alias("reason"), "value")
            .where(F.col("reason").isin("unclosed_quote", "field_count")))


def header_names(lines: DataFrame) -> DataFrame:
    """The header line's fields with their positions and cleaned column names.

    Every header line of every file is the same text, so the distinct header lines collapse
    to one before the split; the result has one row per header field.
    """
    headers = lines.where(is_header_prefix("value")).select("value").distinct()
    fields = headers.select(F.posexplode(F.split("value", ",", -1)).alias("position", "raw_header"))
    clean = F.replace(F.replace(F.lower(F.trim("raw_header")), F.lit("?"), F.lit("")),
                      F.lit(" "), F.lit("_"))
    return fields.select(F.col("position").cast("int"), "raw_header", clean.alias("column_name"))
