"""The typed ticket table that later analyses read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstats.functions.county import county_code
from curbstats.functions.parsing import compact_date, real_date
from curbstats.plans import sql_text as q
from curbstats.plans.duplicates import deduplicate_tickets
from curbstats.schema import TICKET_COLUMNS


def minute_of_day(time: str) -> Column:
    """Minutes after midnight of an hhmmA or hhmmP text; 12 and 00 both start the half-day."""
    t = F.col(time)
    hour, minute = F.substring(t, 1, 2).try_cast("int"), F.substring(t, 3, 2).try_cast("int")
    exact = t.rlike(r"^[0-9]{4}[AP]\z") & (hour <= 12) & (minute <= 59)
    return F.when(exact, hour % 12 * 60 + minute + F.when(t.endswith("P"), 720).otherwise(0))


def _number(name: str, pattern: str, kind: str) -> Column:
    return F.when(F.col(name).rlike(pattern), F.col(name).try_cast(kind))


def typed_columns() -> dict[str, Column]:
    """The columns that get a type, with how each is read; text that can't be read gives null."""
    whole, decimal = r"^[0-9]{1,9}\z", r"^-?[0-9]+(\.[0-9]+)?\z"
    return {
        "issue_date": real_date(F.substring("issue_date", 1, 10)),
        "vehicle_expiration_date": compact_date("vehicle_expiration_date"),
        "violation_time": minute_of_day("violation_time"),
        **{c: _number(c, whole, "int") for c in ("vehicle_year", "violation_precinct", "feet_from_curb")},
        **{c: _number(c, decimal, "double") for c in ("latitude", "longitude")},
    }


def typed_ticket_table(tickets: DataFrame) -> DataFrame:
    """Every distinct ticket row once, with dates, times and numbers typed.

    `county` is the code read from violation_county, and `unreadable` names the typed columns whose
    text, neither null nor empty, could not be read.
    """
    typed = typed_columns()
    unreadable = [F.when((F.col(c) != "") & typed[c].isNull(), c) for c in sorted(typed)]
    return deduplicate_tickets(tickets).select(
        *[typed.get(c, F.col(c)).alias(c) for c in TICKET_COLUMNS],
        county_code("violation_county").alias("county"), F.array_compact(F.array(*unreadable)).alias("unreadable"))


def _sql_columns() -> dict[str, str]:
    number = lambda c, pattern, kind: f"CASE WHEN regexp_full_match({c}, '{pattern}') THEN TRY_CAST({c} AS {kind}) END"
    return {
        "issue_date": q.real_date("substr(issue_date, 1, 10)"),
        "vehicle_expiration_date": "CASE WHEN regexp_full_match(vehicle_expiration_date, '[0-9]{8}') "
                                   "THEN TRY_CAST(try_strptime(vehicle_expiration_date, '%Y%m%d') AS DATE) END",
        "violation_time": "CASE WHEN regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]') "
                          "THEN (substr(violation_time, 1, 2)::INTEGER % 12) * 60 + substr(violation_time, 3, 2)::INTEGER "
                          "+ CASE WHEN violation_time LIKE '%P' THEN 720 ELSE 0 END END",
        **{c: number(c, "[0-9]{1,9}", "INTEGER") for c in ("vehicle_year", "violation_precinct", "feet_from_curb")},
        **{c: number(c, "-?[0-9]+([.][0-9]+)?", "DOUBLE") for c in ("latitude", "longitude")},
    }


_TYPED = _sql_columns()

TYPED_TICKET_TABLE_SQL = f"""
SELECT {', '.join(f'{_TYPED.get(c, c)} AS {c}' for c in TICKET_COLUMNS)}, {q.county()} AS county,
       list_filter([{', '.join(f"CASE WHEN {c} <> '' AND ({_TYPED[c]}) IS NULL THEN '{c}' END" for c in sorted(_TYPED))}],
                   lambda x: x IS NOT NULL) AS unreadable
FROM (SELECT DISTINCT {', '.join(TICKET_COLUMNS)} FROM parking_tickets) t
"""
