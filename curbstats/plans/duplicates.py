"""Repeated and conflicting ticket rows, and the de-duplicated table.

Rows are the same when all 51 columns are equal, NULL equal to NULL and text exact; grouping
on every column gives exactly that. A group of identical copies can be very large, so all
steps are aggregates, pre-combined in each task before the shuffle, never windows that would
pull a whole group into one task.

Equal rows have equal summons numbers, and few numbers stand in more than one row. So the numbers
alone are counted first, and only rows whose number is repeated are shuffled with all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstats.operators.materialize import materialize
from curbstats.schema import TICKET_COLUMNS

#: Repeated summons numbers that every executor gets at most, as hashes; with more of them all rows are shuffled.
MOST_REPEATED = 1 << 23


def _columns(df: DataFrame) -> list[str]:
    return [c for c in TICKET_COLUMNS if c in df.columns]


def _by_number(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that surely differ from all others, as their summons number stands nowhere else, and the other rows.

    The numbers are counted when this is called. Numbers with equal hashes count as repeated.
    """
    number = F.xxhash64("summons_number")
    repeated = materialize(tickets.groupBy(number.alias("number")).agg(F.count(F.lit(1)).alias("rows"))
                           .where(F.col("rows") >= 2).select("number"))
    if repeated.count() > MOST_REPEATED:
        return tickets.where(F.lit(False)), tickets
    same = number == F.col("number")
    return tickets.join(F.broadcast(repeated), same, "left_anti"), tickets.join(F.broadcast(repeated), same, "left_semi")


def row_copies(tickets: DataFrame) -> DataFrame:
    """Each distinct row once, with how many times it occurs."""
    return tickets.groupBy(*_columns(tickets)).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_ticket_rows(tickets: DataFrame) -> DataFrame:
    """Rows that occur two or more times: summons_number, plate_id, issue_date, copies."""
    return (row_copies(_by_number(tickets)[1]).where(F.col("copies") >= 2)
            .select("summons_number", "plate_id", "issue_date", "copies"))


def conflicting_summons_numbers(tickets: DataFrame) -> DataFrame:
    """Summons numbers carried by two or more distinct rows: versions and all rows."""
    per_number = row_copies(_by_number(tickets)[1]).groupBy("summons_number").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").cast("bigint").alias("rows"))
    return per_number.where(F.col("versions") >= 2)


def deduplicate_tickets(tickets: DataFrame) -> DataFrame:
    """The table with exact repeats removed; every distinct row kept once, columns unchanged."""
    rows = tickets.select(*_columns(tickets))
    if "summons_number" not in rows.columns:
        return rows.dropDuplicates()
    single, others = _by_number(rows)
    return single.unionByName(others.dropDuplicates())


_ALL = ", ".join(TICKET_COLUMNS)

DUPLICATE_TICKET_ROWS_SQL = f"""
SELECT summons_number, plate_id, issue_date, count(*) AS copies
FROM parking_tickets GROUP BY {_ALL} HAVING count(*) >= 2
"""

CONFLICTING_SUMMONS_NUMBERS_SQL = f"""
SELECT summons_number, count(*) AS versions, sum(copies)::BIGINT AS rows
FROM (SELECT summons_number, count(*) AS copies FROM parking_tickets GROUP BY {_ALL}) d
GROUP BY summons_number HAVING count(*) >= 2
"""

DEDUPLICATE_TICKETS_SQL = f"SELECT DISTINCT {_ALL} FROM parking_tickets"
