"""Column expressions that read the raw text fields of a ticket.

All ticket fields arrive as text. These builders turn that text into typed values without
Python code: each returns a Catalyst expression that stays inside whole-stage codegen.
A value that does not parse becomes NULL, so callers filter on `isNotNull()`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstats.schema import MONTH_NAMES

ColumnOrName = Column | str

# An integer: optional sign, then digits; no spaces, points or other characters.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"

# An issue date written exactly as MM/DD/YYYY.
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(c: ColumnOrName) -> Column:
    """True when the text is neither NULL nor ''. NULL input gives False, never NULL."""
    c = col(c)
    return F.coalesce(c != "", F.lit(False))


def strict_int(c: ColumnOrName) -> Column:
    """Text to int, or NULL unless it is a sign and digits only (' 8', '8.' and '' fail)."""
    c = col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


# Characters trimmed as white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def trim_whitespace(c: ColumnOrName) -> Column:
    """Removes white space of any kind from both ends."""
    return F.trim(col(c), F.lit(WHITESPACE))


# A decimal number with optional white space around it.
PADDED_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def decimal_value(c: ColumnOrName) -> Column:
    """Text to double when it reads as a decimal number once edge white space is trimmed.

    One regular-expression test decides; only matching values are trimmed and cast.
    """
    c = col(c)
    return F.when(c.rlike(PADDED_DECIMAL_PATTERN), trim_whitespace(c).try_cast("double"))


def hour_bucket(time: ColumnOrName) -> Column:
    """Truncates an hhmmX time to its hour: '0841A' -> '0800A', '09XXZ' -> '0900Z'."""
    t = col(time)
    return F.concat(F.substring(t, 1, 2), F.lit("00"), F.substring(t, 5, 1))


def time_hour(time: ColumnOrName) -> Column:
    """First two characters of the time as a strict integer."""
    return strict_int(F.substring(col(time), 1, 2))


def date_month(date: ColumnOrName) -> Column:
    """Characters 1-2 of an MM/DD/YYYY text as a strict integer; the date is never parsed."""
    return strict_int(F.substring(col(date), 1, 2))


def date_year(date: ColumnOrName) -> Column:
    """Characters 7-10 of an MM/DD/YYYY text as a strict integer."""
    return strict_int(F.substring(col(date), 7, 4))


def date_year_text(date: ColumnOrName) -> Column:
    """Characters 7-10 of the date as text, with no length or format check."""
    return F.substring(col(date), 7, 4)


def real_date(date: ColumnOrName) -> Column:
    """An exact MM/DD/YYYY text that names a real Gregorian day, as DATE; otherwise NULL."""
    d = col(date)
    parsed = F.try_to_date(d, "MM/dd/yyyy")
    exact = d.rlike(US_DATE_PATTERN) & (F.date_format(parsed, "MM/dd/yyyy") == d)
    return F.when(exact, parsed)


def compact_date(text: ColumnOrName) -> Column:
    """An eight-digit YYYYMMDD text that names a real day, as DATE; otherwise NULL."""
    t = col(text)
    parsed = F.try_to_date(t, "yyyyMMdd")
    exact = t.rlike(r"^[0-9]{8}\z") & (F.date_format(parsed, "yyyyMMdd") == t)
    return F.when(exact, parsed)


def month_name(month: ColumnOrName) -> Column:
    """1-12 to 'Jan'..'Dec'; anything else gives NULL."""
    names = F.create_map(*[x for k, v in MONTH_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(names, col(month))


def normalize_street(c: ColumnOrName) -> Column:
    """Street name with edges trimmed, inner white-space runs made one space, upper case."""
    return F.upper(F.regexp_replace(trim_whitespace(c), r"\s+", " "))


def canonical_make(c: ColumnOrName) -> Column:
    """Vehicle make with all white space removed and upper-cased."""
    return F.upper(F.regexp_replace(col(c), r"\s+", ""))


def issue_minute(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Minutes since 1970 of an exact MM/DD/YYYY and an hhmmA or hhmmP; NULL unless both are real.

    Hours run from 0 to 12, and both 0 and 12 begin the half-day. The time counts as UTC, whatever
    the session's zone, so no clock changes.
    """
    t = col(time)
    hour, minute = (F.substring(t, at, 2).try_cast("int") for at in (1, 3))
    afternoon = F.when(t.endswith("P"), F.lit(12)).otherwise(F.lit(0))
    real = t.rlike(r"^(0[0-9]|1[0-2])[0-5][0-9][AP]\z")
    return F.when(real, F.unix_date(real_date(date)).cast("long") * 1440 + (hour % 12 + afternoon) * 60 + minute)
