"""Every report as a function of (spark, tables_dir).

`tables_dir` is a folder of Parquet tables: parking_tickets, ticket_lines, census_lines,
violation_codes and county_codes. Each function reads only the tables it needs and returns a
DataFrame. Only small, bounded work runs while a plan is built (sizing a dimension before a
broadcast, learning a model's lookup table, merging sketch summaries); the reports themselves
run when the caller writes or collects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstats.operators.materialize import new_folder
from curbstats.plans import (
    census,
    codes,
    county_model,
    duplicates,
    enforcement,
    flows,
    hourly,
    lines,
    makes,
    monthly,
    nearby,
    new_plates,
    periods,
    places,
    plates,
    profiling,
    shifts,
    streets,
    typed,
)
from curbstats.sinks.reports import write_census_extract
from curbstats.sources.census import read_census_extracts
from curbstats.sources.tickets import read_table


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parking_tickets")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_lines")


def peak_hour_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.peak_hour_by_county(_tickets(spark, tables_dir))


def peak_hour_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.peak_hour_report_lines(_tickets(spark, tables_dir))


def peak_hour_by_county_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.peak_hour_by_county_from_lines(_lines(spark, tables_dir))


def hourly_violations_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.hourly_violations_by_county(_tickets(spark, tables_dir))


def hour_share_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.hour_share_by_county(_tickets(spark, tables_dir))


def peak_hour_by_county_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.peak_hour_by_county_and_year(_tickets(spark, tables_dir))


def _codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "violation_codes")


def peak_month_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.peak_month_by_county(_tickets(spark, tables_dir))


def peak_month_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.peak_month_report_lines(_tickets(spark, tables_dir))


def monthly_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_report_lines(_tickets(spark, tables_dir))


def monthly_violations_for_county(spark: SparkSession, tables_dir: str, county: str = "NY") -> DataFrame:
    return monthly.monthly_violations_for_county(_tickets(spark, tables_dir), county)


def monthly_violations_all_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_violations_all_counties(_tickets(spark, tables_dir))


def peak_month_by_county_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.peak_month_by_county_and_year(_tickets(spark, tables_dir))


def monthly_trend_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_trend_moving_average(_tickets(spark, tables_dir))


def year_over_year_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.year_over_year_monthly_change(_tickets(spark, tables_dir))


def violations_rollup_county_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.violations_rollup_county_year_month(_tickets(spark, tables_dir))


def fiscal_year_county_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.fiscal_year_county_counts(_tickets(spark, tables_dir))


def county_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.county_share_by_year(_tickets(spark, tables_dir))


def monthly_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_volume_forecast(_tickets(spark, tables_dir))


def top_makes_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return makes.top_makes_by_county(_tickets(spark, tables_dir))


def top_makes_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return makes.top_makes_report_lines(_tickets(spark, tables_dir))


def top_body_types_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return makes.top_body_types_by_county(_tickets(spark, tables_dir))


def make_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return makes.make_spelling_variants(_tickets(spark, tables_dir))


def vehicle_age_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    return makes.vehicle_age_by_make(_tickets(spark, tables_dir))


def approx_vehicle_year_quartiles_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    return makes.approx_vehicle_year_quartiles_by_make(_tickets(spark, tables_dir))


def violation_codes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.violation_codes_by_year(_tickets(spark, tables_dir), _codes(spark, tables_dir))


def top_violation_codes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.top_violation_codes_by_year(_tickets(spark, tables_dir), _codes(spark, tables_dir))


def top_codes_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.top_codes_by_county(_tickets(spark, tables_dir), _codes(spark, tables_dir))


def code_share_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.code_share_by_county(_tickets(spark, tables_dir), _codes(spark, tables_dir))


def top_code_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.top_code_by_hour(_tickets(spark, tables_dir), _codes(spark, tables_dir))


def unknown_violation_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.unknown_violation_codes(_tickets(spark, tables_dir), _codes(spark, tables_dir))


def description_code_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.description_code_mismatch(_tickets(spark, tables_dir))


def profile_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    return profiling.profile_tickets(t)


def describe_ticket_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    return profiling.describe_ticket_columns(t)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    return profiling.column_null_profile(t)


def distinct_raw_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.distinct_values(_tickets(spark, tables_dir), "violation_county")


def ticket_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.record_audit(_tickets(spark, tables_dir))


def county_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.county_spelling_map(_tickets(spark, tables_dir))


def issue_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.issue_date_quality(_tickets(spark, tables_dir))


def violation_time_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.violation_time_quality(_tickets(spark, tables_dir))


def repeat_offender_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.repeat_offender_plates(_tickets(spark, tables_dir))


def plate_ticket_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.plate_ticket_histogram(_tickets(spark, tables_dir))


def same_day_repeat_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.same_day_repeat_tickets(_tickets(spark, tables_dir))


def approx_distinct_plates_by_county_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.approx_distinct_plates_by_county_year(_tickets(spark, tables_dir))


def approx_heavy_hitter_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.approx_heavy_hitter_plates(_tickets(spark, tables_dir))


def out_of_state_share_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.out_of_state_share_by_county(_tickets(spark, tables_dir))


def top_registration_states_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.top_registration_states_by_county(_tickets(spark, tables_dir))


def stratified_ticket_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.stratified_ticket_sample(_tickets(spark, tables_dir))


def duplicate_ticket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_ticket_rows(_tickets(spark, tables_dir))


def conflicting_summons_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.conflicting_summons_numbers(_tickets(spark, tables_dir))


def deduplicate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.deduplicate_tickets(_tickets(spark, tables_dir))


def top_streets_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.top_streets_by_county(_tickets(spark, tables_dir))


def top_precincts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.top_precincts_by_year(_tickets(spark, tables_dir))


def precinct_county_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.precinct_county_consistency(_tickets(spark, tables_dir))


def top_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.top_meters(_tickets(spark, tables_dir))


def tickets_near_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearby.tickets_near_meters(_tickets(spark, tables_dir))


def street_name_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streets.street_name_repairs(_tickets(spark, tables_dir))


def issuer_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.issuer_shifts(_tickets(spark, tables_dir))


def precinct_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.precinct_flow_rank(_tickets(spark, tables_dir))


def daily_count_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.daily_count_change_points(_tickets(spark, tables_dir))


def plates_new_in_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes the files of one year of arrivals after the other, as yearly runs of the job would."""
    lines = _lines(spark, tables_dir)
    year = F.year("arrived_at")
    folder = new_folder(spark, "plates")
    room = lines.count()
    memory = spark.createDataFrame([], new_plates.MEMORY_SCHEMA)
    found = []
    for r in lines.select(year.alias("year")).distinct().orderBy("year").collect():
        new_plates.new_plates(lines.where(year == r.year), memory, room).write.parquet(f"{folder}/new/year={r.year}")
        found.append(f"{folder}/new/year={r.year}")
        new_plates.remembered(spark.read.parquet(found[-1]), room).write.mode("append").parquet(f"{folder}/memory")
        memory = spark.read.schema(new_plates.MEMORY_SCHEMA).parquet(f"{folder}/memory")
    return spark.read.parquet(*found) if found else new_plates.new_plates(lines, memory, room)


def hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.hotspot_clusters(_tickets(spark, tables_dir))


def issuer_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforcement.issuer_productivity(_tickets(spark, tables_dir))


def agency_yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforcement.agency_yearly_counts(_tickets(spark, tables_dir))


def expired_registration_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforcement.expired_registration_share(_tickets(spark, tables_dir))


def violations_by_weekday_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforcement.violations_by_weekday_and_hour(_tickets(spark, tables_dir))


def daily_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforcement.daily_count_anomalies(_tickets(spark, tables_dir))


def _census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_lines")


def _counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "county_codes")


def parse_ticket_lines_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.parse_ticket_lines_positional(_lines(spark, tables_dir))


def parse_ticket_lines_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.parse_ticket_lines_csv(_lines(spark, tables_dir))


def ticket_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.header_names(_lines(spark, tables_dir))


def quarantine_bad_ticket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.quarantine_ticket_lines(_lines(spark, tables_dir))


def file_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.file_delivery_audit(_lines(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.late_arrival_report(_lines(spark, tables_dir))


def ticket_master_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.ticket_master(_lines(spark, tables_dir))


def ticket_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.ticket_change_log(_lines(spark, tables_dir))


def monthly_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.monthly_count_revisions(_lines(spark, tables_dir))


def typed_ticket_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.typed_ticket_table(_tickets(spark, tables_dir))


def violation_codes_on_same_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.violation_codes_on_same_vehicle(
        _tickets(spark, tables_dir), read_table(spark, tables_dir, "violation_codes"))


def census_county_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.census_county_extract(_census(spark, tables_dir))


def census_extract_all_aspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.census_extract_all_aspects(_census(spark, tables_dir))


def census_extract_lines_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the extract of every census file, and returns the lines read back from the files."""
    folder = new_folder(spark, "census-extracts")
    write_census_extract(census.census_extract_all_aspects(_census(spark, tables_dir)), folder)
    return read_census_extracts(spark, folder)


def census_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.census_file_validation(_census(spark, tables_dir))


def read_census_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.read_census_measures(_census(spark, tables_dir))


def census_county_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.census_county_profile(_census(spark, tables_dir), _counties(spark, tables_dir))


def census_population_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.census_population_growth(_census(spark, tables_dir), _counties(spark, tables_dir))


def tickets_per_resident(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.tickets_per_resident(_tickets(spark, tables_dir), _census(spark, tables_dir),
                                       _counties(spark, tables_dir))


def tickets_vs_income_poverty_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.tickets_vs_income_poverty_employment(
        _tickets(spark, tables_dir), _census(spark, tables_dir), _counties(spark, tables_dir))


def county_from_precinct_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county_model.county_from_precinct_model(_tickets(spark, tables_dir))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.arrival_delay_profile(_lines(spark, tables_dir))


def daily_violations_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforcement.daily_violations_by_county(_tickets(spark, tables_dir))


def violation_code_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.violation_code_trend_by_year(_tickets(spark, tables_dir), _codes(spark, tables_dir))


def plate_type_share_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.plate_type_share_by_county(_tickets(spark, tables_dir))


def approx_distinct_plates_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.approx_distinct_plates_by_county(_tickets(spark, tables_dir))
