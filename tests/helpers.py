"""Test folders, comparison of result rows, and builders for small ticket tables made up inside the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from curbstats.schema import TICKET_COLUMNS, TICKET_SCHEMA

TABLES = ["parking_tickets", "ticket_lines", "census_lines", "violation_codes", "county_codes"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


def tickets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A 51-column ticket table; fields not given are NULL."""
    data = [tuple(r.get(c) for c in TICKET_COLUMNS) for r in rows]
    return spark.createDataFrame(data, TICKET_SCHEMA)


def line(fields: dict) -> str:
    """A raw ticket-file line with the given fields at their positions."""
    return ",".join(fields.get(c) or "" for c in TICKET_COLUMNS)


def normalize(value):
    """Makes Spark and DuckDB values comparable: floats rounded, timestamps as UTC instants."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.timestamp()
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=sort_key)


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9):
    a, b = as_rows(spark_rows), as_rows(duck_rows)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)
