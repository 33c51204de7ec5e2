"""Moves between precincts, steady periods and new plates, against plain Python. Tickets and series are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from helpers import tickets
from curbstats import catalog
from curbstats.plans.flows import precinct_flow_rank
from curbstats.plans.periods import daily_count_change_points, steady_periods
from curbstats.plans.plates import same_day_repeat_tickets
from curbstats.sources.tickets import parse_ticket_lines_csv, read_table


def test_scores_solve_the_equations_of_the_moves(spark):
    rng = random.Random(1)
    rows = [{"summons_number": str(n), "plate_id": rng.choice(["A", "B", "C", "D", "E", "BLANKPLATE", "", None]), "registration_state": rng.choice(["NY", None]),
             "violation_precinct": rng.choice(["1", "2", "3", "14", "014", "0", "x"]), "issue_date": f"0{rng.randrange(1, 9)}/10/2015",
             "violation_time": f"{rng.randrange(13):02}15{rng.choice('AP')}"} for n in range(400)]
    rows.append({"summons_number": "999", "plate_id": "F", "violation_precinct": "1", "issue_date": "01/01/2015", "violation_time": "0100A"})
    rows.append({"summons_number": "998", "plate_id": "F", "violation_precinct": "77", "issue_date": "01/02/2015", "violation_time": "0100A"})
    vehicles = defaultdict(list)
    for r in rows:
        precinct = int(r["violation_precinct"]) if r["violation_precinct"].isdigit() else 0
        if r["plate_id"] not in ("BLANKPLATE", "", None) and precinct:
            hour = int(r["violation_time"][:2]) % 12 + 12 * r["violation_time"].endswith("P")
            vehicles[r.get("registration_state"), r["plate_id"]].append((r["issue_date"], hour, r["summons_number"], precinct))
    moves = Counter((a[3], b[3]) for own in map(sorted, vehicles.values()) for a, b in zip(own, own[1:]) if a[3] != b[3])
    names = sorted({p for pair in moves for p in pair})
    matrix = np.array([[moves[a, b] for a in names] for b in names], float)
    leaving = matrix.sum(0)
    matrix = np.where(leaving > 0, matrix / np.maximum(leaving, 1), 1 / len(names))
    score = np.linalg.solve(np.eye(len(names)) - 0.85 * matrix, np.full(len(names), 0.15 / len(names)))
    found = sorted(map(tuple, precinct_flow_rank(tickets(spark, rows)).collect()))
    assert [f[:3] for f in found] == [(p, leaving[i], sum(moves[q, p] for q in names)) for i, p in enumerate(names)]
    assert np.allclose([f[3] for f in found], score, rtol=1e-9) and leaving[names.index(77)] == 0
    assert precinct_flow_rank(tickets(spark, [])).count() == 0


def test_periods_are_the_best_of_all():
    rng = np.random.default_rng(2)
    for _ in range(60):
        values = np.repeat(rng.integers(0, 6, 4), rng.integers(1, 5, 4)) + rng.integers(0, 2, 1) * rng.normal(size=1)
        values = values + rng.integers(0, 2, len(values)) * 0.5
        n, price = len(values), 1.5
        every = [(0, *c) for k in range(n) for c in combinations(range(1, n), k) if all(b - a >= 2 for a, b in zip((0, *c), (*c, n)))]
        cost = lambda c: round(sum(((p := values[a:b]) - p.mean()) @ (p - p.mean()) + price * values.var() for a, b in zip(c, (*c[1:], n))), 7)
        assert steady_periods(values, 2, price) == list(min(every or [(0,)], key=lambda c: (cost(c), len(c), c)))
    assert steady_periods(np.zeros(500)) == [0]


def test_a_change_of_level_is_found(spark):
    start = dt.date(2013, 1, 1)
    rows = [{"summons_number": "1", "violation_county": "K", "issue_date": f"{start + dt.timedelta(days=d):%m/%d/%Y}"}
            for d in range(1826) for _ in range(1 + 2 * (d >= 700) + (d % 7 == 3))]
    found = daily_count_change_points(tickets(spark, rows)).orderBy("first_day").collect()
    assert [(r.county, r.first_day, r.last_day) for r in found] == [
        ("K", start, start + dt.timedelta(days=699)), ("K", start + dt.timedelta(days=700), dt.date(2017, 12, 31))]
    assert sum(r.violations for r in found) == len(rows) and found[0].daily_mean == found[0].violations / 700


def first_files(lines):
    files, plates = {}, defaultdict(Counter)
    for r in lines.collect():
        files[r.file_name] = min(files.get(r.file_name, r.arrived_at), r.arrived_at)
    for r in parse_ticket_lines_csv(lines).collect():
        if r.plate_id is not None:
            plates[r.registration_state, r.plate_id][files[r.file_name], r.file_name] += 1
    return {(*plate, name, arrived, own[arrived, name]) for plate, own in plates.items() for arrived, name in [min(own)]}


def test_no_known_plate_is_new_and_few_are_missed(spark, sf001):
    expected = first_files(read_table(spark, sf001, "ticket_lines"))
    found = set(map(tuple, catalog.plates_new_in_delivery(spark, sf001).collect()))
    assert found <= expected and len(found) >= 0.99 * len(expected)


def test_same_day_repeats_keep_null_states_and_count_repeated_rows(spark):
    day = dt.date(2015, 3, 1)
    row = lambda number, code, street="Main  St", **other: {
        "summons_number": number, "violation_code": code, "street_name": street, "plate_id": "A", "issue_date": "03/01/2015"} | other
    rows = [row("1", "21"), row("1", "21"), row("2", None, " MAIN st"), row(None, "38"),
            row("3", "21", registration_state="NY"), row("4", "21", registration_state="NY"), row("5", "21", registration_state=""),
            row("6", None, "ELM", registration_state="NY"), row("7", None, "ELM", registration_state="NY")]
    rows += [row("8", "21", plate_id=plate) for plate in (None, "")] * 2 + [row("9", "21", street) for street in (None, "", " ")] * 2
    rows += [row("9", "21", issue_date=date) for date in (None, "02/30/2015", "3/1/2015")] * 2
    found = same_day_repeat_tickets(tickets(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("NY", "A", day, "ELM", 2, 2, 0), ("NY", "A", day, "MAIN ST", 2, 2, 1), (None, "A", day, "MAIN ST", 4, 2, 2)]
