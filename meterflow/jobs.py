"""Ready-to-run jobs over a table folder.

Each job takes a Spark session and the folder holding the trip tables
(`<table>.parquet` each), reads what it needs and returns its result as a
DataFrame. Jobs that write tables or reports put them in a fresh folder under
the session's shared checkpoint folder. Jobs that need their input as CSV
files or as monthly file drops live in the modules that take those paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.columns import fare_band
from meterflow.operators import aggregates, profile
from meterflow.operators.cleaning import clean_trips
from meterflow.operators.models import features_as_array
from meterflow.operators.splits import exact_split, keyed_random_split, stratified_split
from meterflow.plans import data_quality, demand, distributions, experiments, fare_models, prediction_metrics, run_logs, trip_reports
from meterflow.sources import tables
from meterflow.sources.files import write_parquet
from meterflow.storage import new_folder


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_trips(spark, root)


def _legacy(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.LEGACY_TRIP_RECORDS)


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_zones(spark, root)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.SCORED_TRIPS)


def _timings(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.RUN_TIMINGS)


# Trip reports


def borough_trip_matrix(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.borough_trip_matrix(_trips(spark, root), _zones(spark, root))


def zone_fare_summary_by_month(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.zone_fare_summary_by_month(_trips(spark, root), _zones(spark, root))


def year_over_year_boroughs(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.year_over_year_boroughs(_trips(spark, root), _legacy(spark, root), _zones(spark, root))


def daily_trip_volume(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.daily_trip_volume(_trips(spark, root))


def monthly_revenue_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.monthly_revenue_by_vendor(_trips(spark, root))


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.payment_type_mix(_trips(spark, root))


def tip_share_by_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.tip_share_by_pickup_zone(_trips(spark, root))


def top_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.top_zone_pairs(_trips(spark, root))


def align_zone_key(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.align_zone_key(_zones(spark, root), _trips(spark, root))


def pickup_zone_join(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.pickup_zone_join(_trips(spark, root), _zones(spark, root))


def pickup_zone_error(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.pickup_zone_error(_scored(spark, root), _trips(spark, root), _zones(spark, root))


def fare_band_labels(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.fare_band_labels(_trips(spark, root))


def fare_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.fare_band_counts(_trips(spark, root))


def per_person_cost(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.per_person_cost_rows(_trips(spark, root))


def mean_fare_by_passenger_count(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.mean_fare_by_passenger_count(_trips(spark, root))


def first_trips_preview(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.first_trips_preview(_trips(spark, root))


def last_trips_preview(spark: SparkSession, root: str) -> DataFrame:
    return trip_reports.last_trips_preview(_trips(spark, root))


# Demand


def zone_day_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.zone_day_demand(_trips(spark, root), _zones(spark, root))


def zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return demand.zone_demand_forecast(_trips(spark, root), _zones(spark, root))


def fleet_in_use_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return demand.fleet_in_use_by_hour(_trips(spark, root))


# Table profiles and counts


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_profile(_trips(spark, root))


def partition_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.partition_profile(_trips(spark, root))


def non_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.non_null_counts(_trips(spark, root))


# Data quality


def dedupe_trip_records(spark: SparkSession, root: str) -> DataFrame:
    return data_quality.dedupe_trip_records(_trips(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return data_quality.late_arrival_report(_trips(spark, root))


def invalid_time_report(spark: SparkSession, root: str) -> DataFrame:
    return data_quality.invalid_time_report(_trips(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return data_quality.schema_drift_report(spark, _trips(spark, root), _legacy(spark, root))


def clean_trips_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned model table and return it as written."""
    out = new_folder(spark, "clean_trips")
    write_parquet(clean_trips(_trips(spark, root)), out, mode="overwrite")
    return spark.read.parquet(out)


def trip_quality_split(spark: SparkSession, root: str) -> DataFrame:
    out = new_folder(spark, "trip_quality")
    return data_quality.trip_quality_split(_trips(spark, root), f"{out}/cleaned", f"{out}/quarantine")


# Distributions and partial sums


def trip_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return distributions.trip_duration_quantiles(_trips(spark, root))


def fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return distributions.fare_quantiles(_trips(spark, root))


def distinct_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    return distributions.distinct_zone_pairs(_trips(spark, root))


def monthly_fare_partial_sums(spark: SparkSession, root: str) -> DataFrame:
    out = new_folder(spark, "monthly_fare_partial_sums")
    stored = distributions.store_monthly_partial_sums(_trips(spark, root), out)
    return stored.select("source_month", "passenger_count", "fare_sum", "fare_count")


def merged_partial_means(spark: SparkSession, root: str) -> DataFrame:
    out = new_folder(spark, "monthly_fare_partial_sums")
    return distributions.merged_partial_means(distributions.store_monthly_partial_sums(_trips(spark, root), out))


# Benchmark logs


def library_step_medians(spark: SparkSession, root: str) -> DataFrame:
    return run_logs.library_step_medians(_timings(spark, root))


def library_speedup_report(spark: SparkSession, root: str) -> DataFrame:
    return run_logs.library_speedup_report(_timings(spark, root))


def failed_runs_report(spark: SparkSession, root: str) -> DataFrame:
    return run_logs.failed_runs_report(_timings(spark, root))


# Model inputs and splits


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    return features_as_array(experiments.fare_model_input(_trips(spark, root)))


def keyed_random_split_job(spark: SparkSession, root: str) -> DataFrame:
    return keyed_random_split(clean_trips(_trips(spark, root))).select("trip_id", "split")


def exact_split_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_split(clean_trips(_trips(spark, root)))


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    banded = clean_trips(_trips(spark, root)).withColumn("fare_class", fare_band("fare_amount"))
    return stratified_split(banded).select("trip_id", "fare_class", "split")


def random_split_membership(spark: SparkSession, root: str) -> DataFrame:
    return experiments.random_split_membership(_trips(spark, root))


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    return experiments.split_sizes(_trips(spark, root))


# Models and experiments


def gbt_fare_predictions(spark: SparkSession, root: str) -> DataFrame:
    return experiments.gbt_fare_predictions(_trips(spark, root))


def gbt_long_fare_predictions(spark: SparkSession, root: str) -> DataFrame:
    return experiments.gbt_fare_predictions(_trips(spark, root), long=True)


def logistic_band_predictions(spark: SparkSession, root: str) -> DataFrame:
    return experiments.logistic_band_predictions(_trips(spark, root))


def l2_logistic_band_predictions(spark: SparkSession, root: str) -> DataFrame:
    return experiments.logistic_band_predictions(_trips(spark, root), l2=True)


def l2_logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return experiments.l2_logistic_coefficients(_trips(spark, root))


def fare_regression_experiment(spark: SparkSession, root: str) -> DataFrame:
    return experiments.regression_experiment(_trips(spark, root))


def fare_regression_experiment_long(spark: SparkSession, root: str) -> DataFrame:
    return experiments.regression_experiment(_trips(spark, root), long=True)


def fare_band_classification_experiment(spark: SparkSession, root: str) -> DataFrame:
    return experiments.classification_experiment(_trips(spark, root))


def fare_band_classification_l2(spark: SparkSession, root: str) -> DataFrame:
    return experiments.classification_experiment(_trips(spark, root), l2=True)


def model_report(spark: SparkSession, root: str) -> DataFrame:
    return experiments.model_report(_trips(spark, root), new_folder(spark, "model_report"))


def score_new_year_fares(spark: SparkSession, root: str) -> DataFrame:
    out = new_folder(spark, "new_year_fares")
    return fare_models.score_new_year_fares(_legacy(spark, root), _trips(spark, root), f"{out}/model", f"{out}/scored")


def fare_model_drift(spark: SparkSession, root: str) -> DataFrame:
    return fare_models.fare_model_drift(_legacy(spark, root), _trips(spark, root))


def fare_model_tuning(spark: SparkSession, root: str) -> DataFrame:
    return fare_models.fare_model_tuning(_trips(spark, root))


def fare_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return fare_models.fare_feature_importance(_trips(spark, root))


def fare_range_predictions(spark: SparkSession, root: str) -> DataFrame:
    return fare_models.fare_range_predictions(_trips(spark, root))


# Stored predictions


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return prediction_metrics.regression_metrics(_scored(spark, root))


def classification_metrics_weighted(spark: SparkSession, root: str) -> DataFrame:
    return prediction_metrics.classification_metrics_weighted(_scored(spark, root))


def classification_metrics_macro(spark: SparkSession, root: str) -> DataFrame:
    return prediction_metrics.classification_metrics_macro(_scored(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return prediction_metrics.confusion_matrix(_scored(spark, root))


def regression_error_by_fare_band(spark: SparkSession, root: str) -> DataFrame:
    return prediction_metrics.regression_error_by_fare_band(_scored(spark, root))


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    return prediction_metrics.per_class_metrics(_scored(spark, root))


# Reference SQL for jobs defined in this module, over tables named as in the table folder.

CLEAN_TRIPS_SQL = trip_reports.CLEANED_TRIPS_SQL

KEYED_RANDOM_SPLIT_SQL = f"""
SELECT trip_id,
  CASE WHEN substr(md5('42:' || CAST(trip_id AS VARCHAR)), 1, 8) < '33333333' THEN 'test' ELSE 'train' END AS split
FROM ({trip_reports.CLEANED_TRIPS_SQL})
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT trip_id,
  [CAST(trip_distance AS DOUBLE), CAST(passenger_count AS DOUBLE), CAST(PULocationID AS DOUBLE),
   CAST(DOLocationID AS DOUBLE), CAST(payment_type AS DOUBLE)] AS features,
  fare_amount AS label
FROM ({trip_reports.CLEANED_TRIPS_SQL})
"""

NON_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS \"column\", "
    + (
        f"count(CASE WHEN (isfinite({f.name}) OR isinf({f.name})) THEN 1 END)"
        if f.dataType.simpleString() == "double"
        else f"count({f.name})"
    )
    + " AS non_null FROM trip_records"
    for f in tables.TRIP_SCHEMA.fields
)
