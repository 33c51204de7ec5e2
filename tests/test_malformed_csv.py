"""Rows with too few or too many fields count nowhere, whichever columns a report reads."""

from curbstats import jobs
from curbstats.plans.places import hotspot_clusters
from curbstats.plans.profiling import profile_tickets
from curbstats.schema import TICKET_COLUMNS
from curbstats.sources.tickets import read_tickets_csv
from helpers import line, tickets


def test_malformed_rows_are_dropped_for_any_selection(spark, tmp_path):
    good = line({"summons_number": "1", "violation_code": "21", "violation_county": "K"})
    text = [",".join(TICKET_COLUMNS), good, "2,short,row", f"{good},one,too,many"]  # made-up rows
    (tmp_path / "tickets.csv").write_text("\n".join(text) + "\n")
    table = read_tickets_csv(spark, str(tmp_path / "tickets.csv"))
    assert table.count() == 1
    assert [r[0] for r in table.select("violation_code").collect()] == ["21"]
    counts = {r.column_name: r.value for r in profile_tickets(table).where("statistic = 'count'").collect()}
    assert counts["violation_code"] == counts["summons_number"] == "1"


def test_hotspots_end_in_a_fixed_point(spark):
    spots = [(40.1 + i / 10, -74.0 + i / 10) for i in range(5)]
    table = tickets(spark, [{"latitude": str(a), "longitude": str(b)} for a, b in spots * 3])
    found = hotspot_clusters(table, k=20, max_iter=1).collect()
    assert sorted(round(r.center_lat, 6) for r in found) == [round(a, 6) for a, _ in spots]
    assert {r.points for r in found} == {3}


def test_deduplicated_table_is_written(spark, tmp_path):
    one, two = line({"summons_number": "1"}), line({"summons_number": "2"})  # made-up rows
    (tmp_path / "tickets.csv").write_text("\n".join([",".join(TICKET_COLUMNS), one, two, one]) + "\n")
    assert jobs.main(["deduplicate", str(tmp_path / "tickets.csv"), str(tmp_path / "out")]) == 0
    assert sorted(r.summons_number for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["1", "2"]
