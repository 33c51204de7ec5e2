"""Column expression builders: parsing raw ticket text, county codes and ticket-file lines."""

from curbstats.functions.county import county_code, known_spelling, report_position
from curbstats.functions.parsing import (
    canonical_make,
    compact_date,
    date_month,
    date_year,
    date_year_text,
    decimal_value,
    hour_bucket,
    month_name,
    non_empty,
    normalize_street,
    real_date,
    strict_int,
    time_hour,
    trim_whitespace,
)

__all__ = [
    "canonical_make", "compact_date", "county_code", "date_month", "date_year", "date_year_text",
    "decimal_value", "hour_bucket", "known_spelling", "month_name", "non_empty",
    "normalize_street", "real_date", "report_position", "strict_int", "time_hour",
    "trim_whitespace",
]
