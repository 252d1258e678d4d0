"""The six-step benchmark workload over a raw trip table and the zone lookup CSV.

Each step is one Spark action, timed on its own, and its answer is returned
with the time so that runs can be checked as well as timed. The arithmetic
step sums its formula, so Spark has to evaluate it rather than prune it away
behind a row count.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.columns import per_person_cost
from meterflow.operators.aggregates import sum_defined
from meterflow.operators.joins import lookup_join
from meterflow.sources.consolidate import consolidate
from meterflow.sources.files import scan_csv, scan_parquet, write_csv

STEPS = (
    "1. Read Data",
    "2. Count Operation",
    "3. Complex Arithmetic",
    "4. Standard Deviation",
    "5. GroupBy Mean",
    "6. Join & Count",
)
LIBRARY = "PySpark"


def _timed(action: Callable[[], float]) -> tuple[float, float]:
    start = time.perf_counter()
    value = action()
    return float(value) if value is not None else None, time.perf_counter() - start


def run_steps(spark: SparkSession, read: Callable[[], tuple[DataFrame, DataFrame]]) -> list[tuple[str, float, float]]:
    """Run the six steps; `read` opens the trip table and the lookup. Returns (operation, value, seconds)."""
    state: dict[str, DataFrame] = {}

    def read_and_count() -> int:
        state["trips"], state["zones"] = read()
        return state["trips"].count()

    def arithmetic() -> float:
        return state["trips"].agg(sum_defined(per_person_cost())).first()[0]

    def deviation() -> float:
        return state["trips"].agg(F.stddev_samp(F.nanvl("trip_distance", F.lit(None).cast("double")))).first()[0]

    def group_mean() -> int:
        means = state["trips"].groupBy("passenger_count").agg(F.avg("fare_amount").alias("mean_fare_amount"))
        # Counting groups alone would let Spark skip the means; summing them keeps them evaluated.
        return means.agg(F.count(F.lit(1)), F.sum("mean_fare_amount")).first()[0]

    def join_count() -> int:
        return lookup_join(state["trips"], state["zones"], "PULocationID", "LocationID").count()

    actions = (read_and_count, lambda: state["trips"].count(), arithmetic, deviation, group_mean, join_count)
    return [(name, *_timed(action)) for name, action in zip(STEPS, actions)]


def benchmark_workload(spark: SparkSession, trips_path: str, lookup_csv_path: str) -> DataFrame:
    """operation, value and duration_s of the six steps over the raw trips and the lookup CSV."""

    def read() -> tuple[DataFrame, DataFrame]:
        return scan_parquet(spark, trips_path), scan_csv(spark, lookup_csv_path)

    rows = run_steps(spark, read)
    return spark.createDataFrame(rows, "operation string, value double, duration_s double")


def benchmark_report(
    spark: SparkSession, trips_path: str, lookup_csv_path: str, out: str, mode: str = "overwrite"
) -> DataFrame:
    """Run the workload once and write (operation, library, duration seconds) as CSV with a header.

    Returns the report as read back from the written CSV.
    """
    steps = benchmark_workload(spark, trips_path, lookup_csv_path)
    report = steps.select("operation", F.lit(LIBRARY).alias("library"), F.col("duration_s").alias("duration"))
    write_csv(report, out, mode=mode, single_file=True)
    return scan_csv(spark, out, schema="operation string, library string, duration double")


# Answers of the six steps in SQL (durations are not comparable and are left out).
BENCHMARK_WORKLOAD_VALUES_SQL = """
SELECT * FROM (VALUES
  ('1. Read Data', (SELECT CAST(count(*) AS DOUBLE) FROM trip_records)),
  ('2. Count Operation', (SELECT CAST(count(*) AS DOUBLE) FROM trip_records)),
  ('3. Complex Arithmetic', (SELECT sum(CASE WHEN NOT (isfinite(fare_amount) OR isinf(fare_amount)) OR NOT (isfinite(tip_amount) OR isinf(tip_amount)) OR passenger_count + 1 = 0
                                           THEN NULL ELSE (fare_amount + tip_amount) * 1.5 / (passenger_count + 1) END)
                             FROM trip_records)),
  ('4. Standard Deviation', (SELECT stddev_samp(CASE WHEN (isfinite(trip_distance) OR isinf(trip_distance)) THEN trip_distance END) FROM trip_records)),
  ('5. GroupBy Mean', (SELECT CAST(count(*) AS DOUBLE) FROM (SELECT passenger_count FROM trip_records GROUP BY 1))),
  ('6. Join & Count', (SELECT CAST(count(*) AS DOUBLE) FROM trip_records t
                       JOIN zone_lookup z ON t.PULocationID = CAST(z.LocationID AS INTEGER)))
) AS v(operation, value)
"""


def benchmark_workload_consolidated(
    spark: SparkSession,
    directory: str,
    patterns: tuple[str, ...],
    lookup_csv_path: str,
    out: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Consolidate the monthly files into one dataset at `out`, then run the six steps on it."""
    consolidate(spark, directory, patterns, out, mode=mode)
    return benchmark_workload(spark, out, lookup_csv_path)
