"""Jobs whose inputs are files as they are delivered: the zone lookup as CSV
and trip records as monthly Parquet files in a drop folder.

Each job takes the paths it reads and, where it writes, the folders it writes
to; nothing here picks a location on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans import trip_reports, workload
from meterflow.sources.consolidate import consolidate, layout_report
from meterflow.sources.files import scan_csv, scan_parquet
from meterflow.sources.months import read_months, record_changes, replace_month
from meterflow.streaming import trip_streams

# Monthly trip files as the feed names them, e.g. yellow_tripdata_2025-01.parquet.
MONTHLY_PATTERN = "yellow_tripdata_*.parquet"


def zone_fare_summary(spark: SparkSession, trips_path: str, lookup_csv: str) -> DataFrame:
    """Trips and mean fare per pickup zone name over cleaned trips, zones read from the lookup CSV."""
    return trip_reports.zone_fare_summary(scan_parquet(spark, trips_path), scan_csv(spark, lookup_csv))


def scan_zone_csv(spark: SparkSession, lookup_csv: str) -> DataFrame:
    """The zone lookup CSV with its header and inferred types ('N/A' stays text, empty cells are NULL)."""
    return scan_csv(spark, lookup_csv)


def benchmark_workload(spark: SparkSession, trips_path: str, lookup_csv: str) -> DataFrame:
    return workload.benchmark_workload(spark, trips_path, lookup_csv)


def benchmark_report(spark: SparkSession, trips_path: str, lookup_csv: str, out: str) -> DataFrame:
    return workload.benchmark_report(spark, trips_path, lookup_csv, out)


def consolidate_trip_files(
    spark: SparkSession, drop_folder: str, out: str, patterns: Sequence[str] = (MONTHLY_PATTERN,)
) -> DataFrame:
    """All monthly files of the drop folder, every layout, as one written Parquet dataset."""
    return consolidate(spark, drop_folder, patterns, out, mode="overwrite")


def consolidated_schema_report(
    spark: SparkSession, drop_folder: str, patterns: Sequence[str] = (MONTHLY_PATTERN,)
) -> DataFrame:
    """Which layout each monthly file of the drop folder has, and which columns of the consolidated table it lacks."""
    return layout_report(spark, drop_folder, patterns)


def replace_reissued_month(spark: SparkSession, table: str, reissued_file: str, month: str) -> DataFrame:
    """Put a reissued monthly file in the place of its month in the stored trip table; returns the table."""
    return replace_month(scan_parquet(spark, reissued_file), table, month)


def reissued_month_changes(spark: SparkSession, table: str, reissued_file: str, month: str) -> DataFrame:
    """What loading a reissued monthly file would add to, withdraw from or change in the stored trip table."""
    stored = read_months(spark, table).where(F.col("source_month") == month)
    return record_changes(stored, scan_parquet(spark, reissued_file))


def benchmark_workload_consolidated(
    spark: SparkSession, drop_folder: str, lookup_csv: str, out: str, patterns: Sequence[str] = (MONTHLY_PATTERN,)
) -> DataFrame:
    return workload.benchmark_workload_consolidated(spark, drop_folder, tuple(patterns), lookup_csv, out)


def _source(drop_folder: str, pattern: str) -> str:
    return f"{drop_folder.rstrip('/')}/{pattern}"


def ingest_trip_month_files(
    spark: SparkSession, drop_folder: str, table: str, checkpoint: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    return trip_streams.ingest_trip_files(spark, _source(drop_folder, pattern), table, checkpoint)


def streaming_clean_trips(
    spark: SparkSession, drop_folder: str, table: str, checkpoint: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    return trip_streams.clean_trip_stream(spark, _source(drop_folder, pattern), table, checkpoint)


def streaming_trip_quality_split(
    spark: SparkSession, drop_folder: str, table: str, quarantine: str, checkpoint: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    return trip_streams.quality_split_stream(spark, _source(drop_folder, pattern), table, quarantine, checkpoint)


def streaming_dedupe_trips(
    spark: SparkSession, drop_folder: str, table: str, checkpoint: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    return trip_streams.dedupe_trip_stream(spark, _source(drop_folder, pattern), table, checkpoint)


def streaming_zone_fare_means(
    spark: SparkSession, drop_folder: str, log: str, checkpoint: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    return trip_streams.zone_fare_mean_stream(spark, _source(drop_folder, pattern), log, checkpoint)


def streaming_hourly_pickups(
    spark: SparkSession, drop_folder: str, log: str, checkpoint: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    return trip_streams.hourly_pickup_stream(spark, _source(drop_folder, pattern), log, checkpoint)


def streaming_monthly_partial_sums(
    spark: SparkSession, drop_folder: str, log: str, checkpoint: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    return trip_streams.monthly_partial_sum_stream(spark, _source(drop_folder, pattern), log, checkpoint)


def compact_stream_summaries(
    spark: SparkSession, drop_folder: str, log: str, checkpoint: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    return trip_streams.fare_summary_stream(spark, _source(drop_folder, pattern), log, checkpoint)
