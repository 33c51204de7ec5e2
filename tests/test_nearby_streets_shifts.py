"""Tickets near meters, misspelt streets and issuers' shifts on made-up tickets, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from helpers import tickets
from curbstats.plans.nearby import PARTS, tickets_near_meters
from curbstats.plans.shifts import issuer_shifts
from curbstats.plans.streets import street_name_repairs


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_every_misspelling_is_found(spark):
    rng = random.Random(1)
    names = ["BROADWAY", "E 41 ST", "E 42 ST", "W 41 ST", "MAIN STREET", "ÉLAN RD", "AA", "A", "5 AVE"]
    rows = []
    for _ in range(1500):
        name = list(rng.choice(names))
        if rng.random() < 0.5:
            at = rng.randrange(len(name))
            name[at:at + rng.randrange(2)] = rng.choice(["", "X", "A", " ", "É", "4"])
        rows.append("".join(name))
    rows += ["  broadway ", "Main\t street", None, "", "  "]
    counts = Counter(s for s in (" ".join((r or "").upper().split()) for r in rows) if s)
    marks = lambda s: ("".join(c for c in s if c in "0123456789"), [w for w in s.split() if len(w) == 1])
    expected = []
    for street, n in counts.items():
        more = [(-m, other) for other, m in counts.items() if m > n and one_apart(street, other) and marks(street) == marks(other)]
        if more:
            expected.append((street, n, min(more)[1], -min(more)[0], len(more)))
    found = street_name_repairs(tickets(spark, [{"summons_number": "1", "street_name": r} for r in rows])).collect()
    assert len(expected) > 20 and sorted(map(tuple, found)) == sorted(expected)


def test_all_tickets_near_a_meter_are_counted(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        lat, lon = 40.7 + rng.uniform(0, 0.003), -73.9 - rng.uniform(0, 0.003)
        rows.append((rng.choice(["101-1", "101-2", "101-3", "-", None]), f"{lat:.5f}", f"{lon:.5f}"))
    rows += [("101-4", "40.99999", "-73.0"), (None, "41", "-73"), (None, "41.0001", "-73"), ("101-5", None, "-73"), ("101-6", " 40.7", "-73.9")] * 2
    located = [(m, float(a), float(o)) for m, a, o in rows if a and o and a[0] != " " and float(a) <= 41]

    def metres(a, b):
        (p, x), (r, y) = (map(math.radians, place) for place in (a, b))
        return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((x - y) / 2) ** 2))

    expected = {}
    for meter in {m for m, *_ in located if m and m != "-"}:
        own = [place for m, *place in located if m == meter]
        centre = [sum(c) / len(own) for c in zip(*own)]
        expected[meter] = (len(own), sum(metres(centre, place) <= 50 for _, *place in located))
    found = tickets_near_meters(tickets(spark, [
        {"summons_number": "1", "meter_number": m, "latitude": a, "longitude": o} for m, a, o in rows])).collect()
    assert {r.meter_number: (r.own_tickets, r.near_tickets) for r in found} == expected and expected["101-4"] == (2, 4)


def exploded(plan) -> list[int]:
    """Rows that each explode of a plan gave when it ran."""
    if plan.nodeName().startswith("AdaptiveSparkPlan"):
        return exploded(plan.executedPlan())
    children = plan.children()
    below = [plan.plan()] if "QueryStage" in plan.nodeName() else [children.apply(i) for i in range(children.size())]
    own = [plan.metrics().apply("numOutputRows").value()] if plan.nodeName() == "Generate" else []
    return own + [n for child in below for n in exploded(child)]


def test_a_meter_is_compared_with_the_cells_in_reach_only(spark):
    step = 0.00015  # degrees, about 17 metres to the north and 13 to the east
    rows = [("101-1", 40.7, -73.9)] + [(None, 40.7 + a * step, -73.9 + b * step) for a in range(-5, 6) for b in range(-5, 6)]
    near = tickets_near_meters(tickets(spark, [
        {"summons_number": "1", "meter_number": m, "latitude": f"{a:.5f}", "longitude": f"{o:.5f}"} for m, a, o in rows]))
    within = sum((a * step * 111_195) ** 2 + (b * step * 84_300) ** 2 <= 2500 for a in range(-5, 6) for b in range(-5, 6))
    assert [(r.own_tickets, r.near_tickets) for r in near.collect()] == [(1, within + 1)]
    assert max(exploded(near._jdf.queryExecution().executedPlan())) <= 4 * PARTS


def test_shifts_are_cut_after_more_than_four_hours(spark):
    rng = random.Random(3)
    rows, times = [], defaultdict(list)
    for n in range(600):
        moment = dt.datetime(2015, 12, 30) + dt.timedelta(minutes=rng.randrange(0, 12_000, 20))
        issuer, precinct = rng.choice(["7", "8", "07"]), rng.choice(["1", "2", "0", "", None])
        hour = moment.hour % 12 or rng.choice([0, 12])
        rows.append({"summons_number": str(n // 2), "issuer_code": issuer, "violation_precinct": precinct, "issue_date": f"{moment:%m/%d/%Y}",
                     "violation_time": f"{hour:02}{moment:%M}{'AP'[moment.hour >= 12]}"})
        times[issuer].append((moment, str(n // 2), precinct))
    bad = [{"issuer_code": "0"}, {"issuer_code": ""}, {"issuer_code": None}, {"violation_time": "1300A"}, {"violation_time": "0860A"},
           {"violation_time": None}, {"issue_date": "02/30/2015"}, {"issue_date": "01/01/2012"}]
    expected = []
    for issuer, own in times.items():
        shift = []
        for ticket in [*sorted(own, key=lambda t: t[0]), (dt.datetime.max, None, None)]:
            if shift and ticket[0] - shift[-1][0] > dt.timedelta(hours=4):
                expected.append((issuer, shift[0][0], shift[-1][0], len({s for _, s, _ in shift}), len({p for *_, p in shift} - {"0", "", None})))
                shift = []
            shift.append(ticket)
    found = issuer_shifts(tickets(spark, rows + rows[:50] + [rows[0] | b for b in bad])).collect()
    assert len(expected) > 6 and sorted(map(tuple, found)) == sorted(expected)
