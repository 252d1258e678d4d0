"""Checks on delivered trip files: late and repeated records, impossible times,
schema drift between file layouts, and the valid / quarantine split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.columns import in_calendar_year, minutes_between
from meterflow.operators.cleaning import clean_trips, validate_trips
from meterflow.operators.rows import dedupe_by_key
from meterflow.plans.trip_reports import DISTINCT_TRIPS_SQL, REPORT_YEAR
from meterflow.sources.consolidate import widened_schema
from meterflow.sources.files import write_parquet
from meterflow.sources.tables import TRIP_KEY

DEDUPED_COLUMNS = (
    TRIP_KEY,
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "total_amount",
    "source_month",
)


def dedupe_trip_records(trips: DataFrame) -> DataFrame:
    """One row per trip_id with the record's columns unchanged."""
    return trips.select(*DEDUPED_COLUMNS).distinct()


DEDUPE_TRIP_RECORDS_SQL = f"""
SELECT {", ".join(DEDUPED_COLUMNS)} FROM ({DISTINCT_TRIPS_SQL})
"""


def late_arrival_report(trips: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Per delivery file (source_month): rows, late, out_of_span and repeated record counts.

    late: pickup month of the year earlier than the file's month. out_of_span:
    pickup outside the year. repeated: rows beyond the first per trip_id in the
    file. Counts are first taken per (file, trip_id), which Spark combines in
    every task, and then summed per file.
    """
    pickup = F.col("tpep_pickup_datetime")
    in_year = in_calendar_year(pickup, year)
    late = in_year & (F.date_format(pickup, "yyyy-MM") < F.col("source_month"))
    per_trip = trips.groupBy("source_month", TRIP_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late"),
        F.count_if(~in_year).alias("out_of_span"),
    )
    return per_trip.groupBy("source_month").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("late").cast("bigint").alias("late"),
        F.sum("out_of_span").cast("bigint").alias("out_of_span"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("repeated"),
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT source_month, count(*) AS rows,
  count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01'
                   AND strftime(tpep_pickup_datetime, '%Y-%m') < source_month) AS late,
  count(*) FILTER (WHERE NOT (tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01')) AS out_of_span,
  count(*) - count(DISTINCT trip_id) AS repeated
FROM trip_records GROUP BY source_month
"""


def invalid_time_report(trips: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One row per trip_id whose dropoff precedes pickup or whose pickup lies outside the year."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    ends_early = dropoff < pickup
    suspect = trips.select(TRIP_KEY, "tpep_pickup_datetime", "tpep_dropoff_datetime").where(
        ends_early | ~in_calendar_year(pickup, year)
    )
    return dedupe_by_key(suspect).select(
        TRIP_KEY,
        F.when(ends_early, F.lit("ends_before_start")).otherwise(F.lit("outside_span")).alias("problem"),
        minutes_between(pickup, dropoff).alias("minutes"),
    )


INVALID_TIME_REPORT_SQL = f"""
WITH t AS ({DISTINCT_TRIPS_SQL})
SELECT trip_id,
  CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'ends_before_start' ELSE 'outside_span' END AS problem,
  CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS DOUBLE) / 60000000.0 AS minutes
FROM t
WHERE tpep_dropoff_datetime < tpep_pickup_datetime
   OR NOT (tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01')
"""


def schema_drift_report(spark: SparkSession, current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Columns whose presence or type differs between two layouts, matched by name ignoring case.

    Reports the lower-case name, each layout's SQL type (NULL where absent) and
    the type Spark widens both to when the layouts are unioned. Reads schemas
    only, never rows.
    """
    cur = {f.name.lower(): f.dataType for f in current.schema.fields}
    old = {f.name.lower(): f.dataType for f in legacy.schema.fields}
    widened = {f.name.lower(): f.dataType for f in widened_schema([current, legacy]).fields}
    rows = []
    for name in list(cur) + [n for n in old if n not in cur]:
        a, b = cur.get(name), old.get(name)
        if a is not None and b is not None and a == b:
            continue
        rows.append(
            (
                name,
                a.simpleString() if a is not None else None,
                b.simpleString() if b is not None else None,
                widened[name].simpleString(),
            )
        )
    return spark.createDataFrame(rows, "column string, current_type string, legacy_type string, widened_type string")


def trip_quality_split(trips: DataFrame, valid_path: str, quarantine_path: str, mode: str = "overwrite") -> DataFrame:
    """Write valid rows to the cleaned table and rejected rows, with their reason, to a quarantine.

    Returns one row per input row (trip_id, valid, reason), read back from the
    two written tables. Each write scans only the seven model and key columns;
    two pruned scans cost less than staging a validated copy of every row.
    """
    spark = trips.sparkSession
    write_parquet(clean_trips(trips), valid_path, mode=mode)
    write_parquet(validate_trips(trips).where(~F.col("valid")).drop("valid"), quarantine_path, mode=mode)
    valid = spark.read.parquet(valid_path).select(
        TRIP_KEY, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    )
    rejected = spark.read.parquet(quarantine_path).select(TRIP_KEY, F.lit(False).alias("valid"), "reason")
    return valid.unionByName(rejected)


TRIP_QUALITY_SPLIT_SQL = """
SELECT trip_id,
  CASE WHEN reason IS NULL THEN true ELSE false END AS valid, reason
FROM (
  SELECT trip_id,
    CASE WHEN trip_distance IS NULL OR NOT (isfinite(trip_distance) OR isinf(trip_distance)) OR passenger_count IS NULL OR PULocationID IS NULL
              OR DOLocationID IS NULL OR payment_type IS NULL OR fare_amount IS NULL OR NOT (isfinite(fare_amount) OR isinf(fare_amount))
         THEN 'missing'
         WHEN NOT (fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0) THEN 'non_positive'
    END AS reason
  FROM trip_records
)
"""
