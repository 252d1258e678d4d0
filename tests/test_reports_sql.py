"""Every report with a SQL statement gives the same rows as that statement run in DuckDB."""

from __future__ import annotations

import os

import pytest

from meterflow.operators.aggregates import non_null_counts
from meterflow.operators.cleaning import clean_trips
from meterflow.operators.models import features_as_array
from meterflow.operators.splits import keyed_random_split
from meterflow import jobs
from meterflow.plans import data_quality, distributions, experiments, run_logs, trip_reports as tr
from tests.conftest import duck_tables, rows_of, table_folders


def tables(spark, root):
    names = ("trip_records", "legacy_trip_records", "zone_lookup", "scored_trips", "run_timings")
    return {n: spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in names}


CASES = {
    "zone_fare_summary": (lambda t: tr.zone_fare_summary(t["trip_records"], t["zone_lookup"]), tr.ZONE_FARE_SUMMARY_SQL),
    "zone_fare_summary_by_month": (
        lambda t: tr.zone_fare_summary_by_month(t["trip_records"], t["zone_lookup"]),
        tr.ZONE_FARE_SUMMARY_BY_MONTH_SQL,
    ),
    "year_over_year_boroughs": (
        lambda t: tr.year_over_year_boroughs(t["trip_records"], t["legacy_trip_records"], t["zone_lookup"]),
        tr.YEAR_OVER_YEAR_BOROUGHS_SQL,
    ),
    "borough_trip_matrix": (lambda t: tr.borough_trip_matrix(t["trip_records"], t["zone_lookup"]), tr.BOROUGH_TRIP_MATRIX_SQL),
    "daily_trip_volume": (lambda t: tr.daily_trip_volume(t["trip_records"]), tr.DAILY_TRIP_VOLUME_SQL),
    "monthly_revenue_by_vendor": (lambda t: tr.monthly_revenue_by_vendor(t["trip_records"]), tr.MONTHLY_REVENUE_BY_VENDOR_SQL),
    "payment_type_mix": (lambda t: tr.payment_type_mix(t["trip_records"]), tr.PAYMENT_TYPE_MIX_SQL),
    "tip_share_by_pickup_zone": (lambda t: tr.tip_share_by_pickup_zone(t["trip_records"]), tr.TIP_SHARE_BY_PICKUP_ZONE_SQL),
    "top_zone_pairs": (lambda t: tr.top_zone_pairs(t["trip_records"]), tr.TOP_ZONE_PAIRS_SQL),
    "align_zone_key": (lambda t: tr.align_zone_key(t["zone_lookup"], t["trip_records"]), tr.ALIGN_ZONE_KEY_SQL),
    "pickup_zone_join": (lambda t: tr.pickup_zone_join(t["trip_records"], t["zone_lookup"]), tr.PICKUP_ZONE_JOIN_SQL),
    "pickup_zone_error": (
        lambda t: tr.pickup_zone_error(t["scored_trips"], t["trip_records"], t["zone_lookup"]),
        tr.PICKUP_ZONE_ERROR_SQL,
    ),
    "fare_band": (lambda t: tr.fare_band_labels(t["trip_records"]), tr.FARE_BAND_SQL),
    "fare_band_counts": (lambda t: tr.fare_band_counts(t["trip_records"]), tr.FARE_BAND_COUNTS_SQL),
    "per_person_cost": (lambda t: tr.per_person_cost_rows(t["trip_records"]), tr.PER_PERSON_COST_SQL),
    "mean_fare_by_passenger_count": (
        lambda t: tr.mean_fare_by_passenger_count(t["trip_records"]),
        tr.MEAN_FARE_BY_PASSENGER_COUNT_SQL,
    ),
    "first_trips_preview": (lambda t: tr.first_trips_preview(t["trip_records"]), tr.FIRST_TRIPS_PREVIEW_SQL),
    "last_trips_preview": (lambda t: tr.last_trips_preview(t["trip_records"]), tr.LAST_TRIPS_PREVIEW_SQL),
    "clean_trips": (lambda t: clean_trips(t["trip_records"]), tr.CLEANED_TRIPS_SQL),
    "dedupe_trip_records": (lambda t: data_quality.dedupe_trip_records(t["trip_records"]), data_quality.DEDUPE_TRIP_RECORDS_SQL),
    "late_arrival_report": (lambda t: data_quality.late_arrival_report(t["trip_records"]), data_quality.LATE_ARRIVAL_REPORT_SQL),
    "invalid_time_report": (lambda t: data_quality.invalid_time_report(t["trip_records"]), data_quality.INVALID_TIME_REPORT_SQL),
    "monthly_fare_partial_sums": (
        lambda t: distributions.monthly_fare_partial_sums(t["trip_records"]),
        distributions.MONTHLY_FARE_PARTIAL_SUMS_SQL,
    ),
    "merged_partial_means": (
        lambda t: distributions.merged_partial_means(distributions.monthly_fare_partial_sums(t["trip_records"])),
        distributions.MERGED_PARTIAL_MEANS_SQL,
    ),
    "non_null_counts": (lambda t: non_null_counts(t["trip_records"]), jobs.NON_NULL_COUNTS_SQL),
    "keyed_random_split": (
        lambda t: keyed_random_split(clean_trips(t["trip_records"])).select("trip_id", "split"),
        jobs.KEYED_RANDOM_SPLIT_SQL,
    ),
    "assemble_features": (
        lambda t: features_as_array(experiments.fare_model_input(t["trip_records"])),
        jobs.ASSEMBLE_FEATURES_SQL,
    ),
    "library_step_medians": (lambda t: run_logs.library_step_medians(t["run_timings"]), run_logs.LIBRARY_STEP_MEDIANS_SQL),
    "library_speedup_report": (lambda t: run_logs.library_speedup_report(t["run_timings"]), run_logs.LIBRARY_SPEEDUP_REPORT_SQL),
    "failed_runs_report": (lambda t: run_logs.failed_runs_report(t["run_timings"]), run_logs.FAILED_RUNS_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, name):
    job, sql = CASES[name]
    for root in table_folders(data_root):
        got = job(tables(spark, root)).toPandas()
        want = duck_tables(root).execute(sql).fetchdf()
        assert list(got.columns) == list(want.columns), name
        assert rows_of(got) == rows_of(want), f"{name} at {root}"
