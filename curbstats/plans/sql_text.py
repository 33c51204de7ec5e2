"""Shared pieces of the DuckDB SQL that states, in plain SQL, what each report returns.

The SQL texts serve as independent checks of the DataFrame plans: the tests run them in DuckDB
over the same Parquet tables and compare results. They are never executed by Spark.
"""

from __future__ import annotations


def strict_int(expr: str) -> str:
    """Text to integer only when it is a sign and digits."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


def non_empty(expr: str) -> str:
    return f"coalesce({expr} <> '', false)"


def county(expr: str = "violation_county", full_names: bool = False) -> str:
    """The main county reading; with full_names also the make report's full names."""
    extra = ""
    if full_names:
        extra = (f" WHEN lower({expr}) = 'richmond' THEN 'R' WHEN lower({expr}) = 'queens' THEN 'Q'"
                 f" WHEN lower({expr}) = 'bronx' THEN 'BX' WHEN lower({expr}) = 'kings' THEN 'K'")
    return (f"(CASE WHEN {expr} IS NULL OR {expr} = '' THEN NULL"
            f" WHEN {expr} IN ('BX', 'NY', 'K', 'Q', 'R') THEN {expr}"
            f" WHEN {expr} IN ('RICH', 'RC') THEN 'R' WHEN {expr} = 'QUEEN' THEN 'Q'"
            f" WHEN {expr} = 'BRONX' THEN 'BX' WHEN {expr} IN ('KINGS', 'KI') THEN 'K'"
            f"{extra} ELSE 'NY' END)")


def hour_bucket(expr: str = "violation_time") -> str:
    return f"(substr({expr}, 1, 2) || '00' || substr({expr}, 5, 1))"


def month_name(expr: str) -> str:
    return f"(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][{expr}])"


def valid_hour(county_expr: str = "violation_county", time: str = "violation_time") -> str:
    return (f"{non_empty(county_expr)} AND coalesce(length({time}) = 5, false)"
            f" AND coalesce({strict_int(f'substr({time}, 1, 2)')} < 12, false)")


def valid_month() -> str:
    return (f"{non_empty('violation_county')} AND coalesce(length(issue_date) = 10, false)"
            f" AND coalesce({strict_int('substr(issue_date, 1, 2)')} BETWEEN 1 AND 12, false)"
            f" AND coalesce(length(violation_time) >= 2, false)"
            f" AND coalesce({strict_int('substr(violation_time, 1, 2)')} < 12, false)")


def valid_date(first_year: int = 2013, last_year: int = 2017) -> str:
    return (f"{non_empty('violation_county')} AND coalesce(length(issue_date) = 10, false)"
            f" AND coalesce({strict_int('substr(issue_date, 1, 2)')} BETWEEN 1 AND 12, false)"
            f" AND coalesce({strict_int('substr(issue_date, 7, 4)')} BETWEEN {first_year} AND {last_year}, false)")


def real_date(expr: str = "issue_date") -> str:
    """An exact MM/DD/YYYY text naming a real day, as DATE."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')"
            f" THEN TRY_CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END)")
