"""Expressions against plain-Python versions of the same rules, on generated text.

Each case gathers a batch of generated strings into one DataFrame so Spark runs once per case.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbstats.functions import county_code, hour_bucket, strict_int

ALIASES = {"BX": "BX", "NY": "NY", "K": "K", "Q": "Q", "R": "R", "RICH": "R", "RC": "R",
           "QUEEN": "Q", "BRONX": "BX", "KINGS": "K", "KI": "K"}
FULL = {"richmond": "R", "queens": "Q", "bronx": "BX", "kings": "K"}

texts = st.one_of(
    st.text(alphabet="0123456789+- .AP:XZ", max_size=7),
    st.sampled_from(list(ALIASES) + ["Queens", "kings", "BRONX ", " K", "", "ZZ", "MN", "Richmond"]),
    st.none())


def py_strict_int(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -2**31 <= n < 2**31 else None


def py_county(v, full):
    if v is None or v == "":
        return None
    if v in ALIASES:
        return ALIASES[v]
    if full and v.lower() in FULL:
        return FULL[v.lower()]
    return "NY"


def run(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select(*[e.alias(f"c{i}") for i, e in enumerate(exprs)]).collect()


@settings(max_examples=8, deadline=None)
@given(st.lists(texts, min_size=1, max_size=200))
def test_strict_int_and_bucket(spark, values):
    rows = run(spark, values, strict_int("v"), hour_bucket("v"))
    for v, r in zip(values, rows):
        assert r.c0 == py_strict_int(v)
        assert r.c1 == (None if v is None else v[0:2] + "00" + v[4:5])


@settings(max_examples=8, deadline=None)
@given(st.lists(texts, min_size=1, max_size=200))
def test_county_readings(spark, values):
    rows = run(spark, values, county_code("v"), county_code("v", full_names=True))
    for v, r in zip(values, rows):
        assert (r.c0, r.c1) == (py_county(v, False), py_county(v, True))


field_text = st.text(alphabet='ab ,"1', max_size=6)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(field_text, min_size=51, max_size=51), min_size=1, max_size=40),
       st.lists(st.lists(field_text, min_size=1, max_size=60), min_size=1, max_size=40))
def test_quoted_csv_lines_round_trip(spark, rows, other_rows):
    import csv
    import io

    from curbstats.functions.csvline import csv_field_count, has_open_quote
    from curbstats.sources.tickets import parse_ticket_lines_csv
    from curbstats.schema import TICKET_COLUMNS

    def render(fields):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        return buf.getvalue()

    values = [render(r) for r in rows] + [render(r) for r in other_rows]
    df = spark.createDataFrame([("f", i + 2, v) for i, v in enumerate(values)],
                               "file_name string, line_no bigint, value string")
    counted = [(r[0], r[1]) for r in df.select(csv_field_count("value"), has_open_quote("value")).collect()]
    for v, (n, open_quote) in zip(values, counted):
        want = next(csv.reader([v])) if v else [""]
        assert (n, open_quote) == (len(want), False)
    parsed = {r.line_no: tuple(r[c] for c in TICKET_COLUMNS)
              for r in parse_ticket_lines_csv(df.withColumn("arrived_at", F.current_timestamp())).collect()}
    for i, v in enumerate(values):
        fields = next(csv.reader([v])) if v else [""]
        if len(fields) == 51 and v != "":
            assert parsed[i + 2] == tuple(f if f != "" else None for f in fields)
        else:
            assert i + 2 not in parsed
