"""Expressions over one raw line of a delivered ticket file.

Two readings exist. The positional one splits on every comma and ignores quotes, so a
quoted comma shifts later fields; the line-based jobs count on exactly that. The CSV one
honours double quotes, which may wrap a field holding commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstats.functions.parsing import ColumnOrName, col
from curbstats.schema import HEADER_PREFIX, TICKET_COLUMNS, TICKET_HEADER_LINE

# Options of Spark's CSV parser for one ticket line: '' is NULL, "" inside quotes is a quote.
CSV_LINE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

TICKET_DDL = ", ".join(f"`{c}` STRING" for c in TICKET_COLUMNS)


def is_header_prefix(value: ColumnOrName) -> Column:
    """True for a header line, recognised by its first word, as the line-based jobs do."""
    return col(value).startswith(HEADER_PREFIX)


def is_header_line(value: ColumnOrName) -> Column:
    """True when the line equals the ticket header text exactly."""
    return col(value) == F.lit(TICKET_HEADER_LINE)


def positional_fields(value: ColumnOrName, last: int | None = None) -> Column:
    """The line split at every comma, quotes kept as characters; trailing empties kept.

    With `last`, splitting stops after field `last` (the rest of the line stays in one more
    piece), so a report that needs only the first fields does not cut the whole line.
    """
    return F.split(col(value), ",", -1 if last is None else last + 2)


# A quote wraps a field only where it is the field's first character; inside, "" stands for a quote.
_WRAPPED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'
_OPEN_FIELD = r'(?s)(^|,)".*'


def _has_quote(value: ColumnOrName) -> Column:
    return col(value).contains('"')


def _unwrapped(value: ColumnOrName) -> Column:
    # Wrapped fields as a plain mark, so that their commas are no separators.
    return F.regexp_replace(col(value), _WRAPPED_FIELD, "$1_")


def csv_field_count(value: ColumnOrName) -> Column:
    """Number of fields under quoted-CSV rules; a field left open reaches to the end of the line."""
    # Few lines have quotes, and the patterns take far longer than counting commas.
    rest = F.when(_has_quote(value), F.regexp_replace(_unwrapped(value), _OPEN_FIELD, "$1")).otherwise(col(value))
    return F.array_size(F.split(rest, ",", -1))


def has_open_quote(value: ColumnOrName) -> Column:
    """True when a double quote at the start of a field is never closed."""
    return _has_quote(value) & _unwrapped(value).rlike('(^|,)"')


def csv_fields(value: ColumnOrName) -> Column:
    """The line parsed as quoted CSV into the 51 named ticket columns (a struct); '' gives NULL."""
    return F.from_csv(col(value), TICKET_DDL, CSV_LINE_OPTIONS)


def quarantine_reason(value: ColumnOrName, line_no: ColumnOrName) -> Column:
    """Why a line cannot become a ticket row, or NULL for a good line.

    'header' marks repeated header lines (line 1 is the expected header and gets NULL too,
    though it is not a ticket); 'empty', 'unclosed_quote' and 'field_count' the rest.
    """
    v = col(value)
    return (F.when(is_header_line(v), F.when(col(line_no) > 1, F.lit("header")))
            .when(v == "", F.lit("empty"))
            .when(has_open_quote(v), F.lit("unclosed_quote"))
            .when(csv_field_count(v) != len(TICKET_COLUMNS), F.lit("field_count")))


def is_good_line(value: ColumnOrName) -> Column:
    """True for a line that parses as quoted CSV into exactly 51 fields and is no header."""
    v = col(value)
    return (~is_header_line(v) & (v != "") & ~has_open_quote(v)
            & (csv_field_count(v) == len(TICKET_COLUMNS)))
