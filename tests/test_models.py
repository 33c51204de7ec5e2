"""County prediction quality, k-means fixed point, the forecast and the duplicate laws."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from helpers import tickets
from curbstats.plans import county_model, duplicates, monthly, places, typed
from curbstats.sources.tickets import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return read_table(spark, data_dir(request.param), "parking_tickets")


def test_county_model_follows_precinct_majority(t):
    rows = t.select("violation_precinct", "violation_county").collect()
    labels = defaultdict(Counter)
    for r in rows:
        if r.violation_county in ("BX", "K", "NY", "Q", "R"):
            labels[r.violation_precinct][r.violation_county] += 1
    pred = county_model.county_from_precinct_model(t)
    scored = pred.join(t.select("summons_number", "violation_precinct").distinct(),
                       "summons_number").collect()
    unlabeled = sum(1 for r in rows if r.violation_county not in ("BX", "K", "NY", "Q", "R"))
    assert pred.count() == unlabeled
    checked = agree = 0
    for r in scored:
        p = r.violation_precinct
        if p and p.isdigit() and int(p) > 0 and sum(labels[p].values()) >= 20:
            best = sorted(labels[p].items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
            checked += 1
            agree += r.predicted_county == best
    assert checked and agree >= 0.95 * checked


def test_county_model_round_trip(spark, t, tmp_path):
    model = county_model.CountyModel.train(t)
    model.save(str(tmp_path / "model"))
    again = county_model.CountyModel.load(spark, str(tmp_path / "model"))
    key = lambda r: tuple(str(x) for x in r)
    a = sorted((tuple(r) for r in model.predict(t).collect()), key=key)
    b = sorted((tuple(r) for r in again.predict(t).collect()), key=key)
    assert a == b


def test_hotspots_are_a_fixed_point(t):
    pts = places.hotspot_points(t).collect()
    centers = {r.cluster_id: (r.center_lat, r.center_lon, r.points)
               for r in places.hotspot_clusters(t).collect()}
    assert len(centers) == min(20, len({(p.lat, p.lon) for p in pts}))
    assert sum(c[2] for c in centers.values()) == len(pts)
    members = defaultdict(list)
    for p in pts:
        near = min(centers, key=lambda k: (p.lat - centers[k][0]) ** 2 + (p.lon - centers[k][1]) ** 2)
        members[near].append(p)
    for k, (lat, lon, n) in centers.items():
        ms = members[k]
        assert ms and len(ms) == n
        assert abs(sum(p.lat for p in ms) / n - lat) < 1e-6
        assert abs(sum(p.lon for p in ms) / n - lon) < 1e-6


def test_hotspots_with_few_points_at_borders_are_a_fixed_point(t, monkeypatch):
    monkeypatch.setattr(places, "NEAR_BORDERS", 300)
    test_hotspots_are_a_fixed_point(t)


def test_forecast_covers_every_county_month(t):
    out = monthly.monthly_volume_forecast(t).collect()
    assert len(out) == 60 and all(r.year == 2018 and r.forecast >= 0 for r in out)


def test_duplicate_laws(t):
    total, distinct = t.count(), t.distinct().count()
    dup = duplicates.duplicate_ticket_rows(t)
    assert dup.agg(F.sum(F.col("copies") - 1)).first()[0] == total - distinct
    deduped = duplicates.deduplicate_tickets(t)
    assert deduped.count() == distinct
    assert duplicates.deduplicate_tickets(deduped).count() == distinct


def test_duplicates_treat_nulls_as_equal(spark):
    # Made-up rows for the test: two identical copies and one other version of number 1.
    rows = [{"summons_number": "1", "plate_id": None}, {"summons_number": "1", "plate_id": None},
            {"summons_number": "1", "plate_id": "A"}]
    df = tickets(spark, rows)
    assert [tuple(r) for r in duplicates.duplicate_ticket_rows(df).collect()] == [("1", None, None, 2)]
    assert [tuple(r) for r in duplicates.conflicting_summons_numbers(df).collect()] == [("1", 2, 3)]
    assert duplicates.deduplicate_tickets(df).count() == 2


def test_county_model_held_out_accuracy(t):
    clean = t.where(F.col("violation_county").isin("BX", "K", "NY", "Q", "R"))
    fold = F.abs(F.xxhash64("summons_number")) % 5 == 0
    model = county_model.CountyModel.train(clean.where(~fold))
    held = clean.where(fold)
    scored = model.score(held).collect()
    right = sum(1 for r in scored if r.predicted_county == r.raw_county)
    assert len(scored) == held.count() and right >= 0.8 * len(scored)


def test_forecast_equals_least_squares(t):
    import numpy as np
    series = monthly.dense_month_counts(t).collect()
    by_key = defaultdict(dict)
    for r in series:
        by_key[(r.county, r.month)][r.year] = r.violations
    got = {(r.county, r.month): r for r in monthly.monthly_volume_forecast(t).collect()}
    for key, points in by_key.items():
        xs = np.array(sorted(points), dtype=float)
        ys = np.array([points[int(x)] for x in xs], dtype=float)
        slope, intercept = np.polyfit(xs, ys, 1)
        want = max(0.0, intercept + slope * 2018)
        assert abs(got[key].forecast - want) <= 1e-6 * max(1.0, abs(want))
        assert abs(got[key].trend_per_year - slope) <= 1e-6 * max(1.0, abs(slope))


@pytest.mark.parametrize("most", [duplicates.MOST_REPEATED, 1])
def test_only_rows_with_a_repeated_number_are_compared(spark, monkeypatch, most):
    # Made-up rows for the test.
    monkeypatch.setattr(duplicates, "MOST_REPEATED", most)  # 1: more numbers are repeated than executors get
    rows = [(str(n), "A", None) for n in range(50)] + [("7", "A", None), ("8", "B", None), ("8", "A", None), (None, "A", "x"), (None, "A", "x"), (None, None, "x")]
    table = spark.createDataFrame(rows, "summons_number string, plate_id string, issue_date string")
    single, others = duplicates._by_number(table)
    assert (single.count(), others.count()) == ((48, 8) if most > 1 else (0, 56))
    assert sorted(map(tuple, duplicates.deduplicate_tickets(table).collect()), key=str) == sorted(set(rows), key=str)
    assert sorted(map(tuple, duplicates.duplicate_ticket_rows(table).collect()), key=str) == sorted(
        [("7", "A", None, 2), ("8", "A", None, 2), (None, "A", "x", 2)], key=str)
    assert sorted(map(tuple, duplicates.conflicting_summons_numbers(table).collect()), key=str) == sorted([("8", 2, 3), (None, 2, 3)], key=str)


def test_typed_rows_with_their_own_number_are_not_shuffled(t):
    assert "LeftAnti" in typed.typed_ticket_table(t)._jdf.queryExecution().optimizedPlan().toString()
