"""Analyses of logged benchmark runs: step medians, speed relative to PySpark, failed runs.

The logs hold one row per (run, step) with the elapsed time as text; a run
logged twice appears as exact copies, and some library labels were edited by
hand. Medians are exact (see `exact_median`): no group of durations is ever
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import canonical_library, elapsed_text_seconds
from meterflow.operators.quantiles import exact_median

# Data path suffix of the consolidated year file; any other input is a monthly file.
CONSOLIDATED_SUFFIX = "2025_yellow_tripdata.parquet"


def step_durations(timings: DataFrame) -> DataFrame:
    """One row per (run_id, operation): canonical library, input kind and seconds (NULL for a failed step)."""
    steps = timings.dropDuplicates(["run_id", "operation"])
    kind = F.when(F.col("data_path").endswith(CONSOLIDATED_SUFFIX), F.lit("consolidated")).otherwise(F.lit("monthly"))
    return steps.select(
        "run_id",
        canonical_library("library").alias("library"),
        "operation",
        kind.alias("input_kind"),
        elapsed_text_seconds("duration").alias("seconds"),
    )


def library_step_medians(timings: DataFrame) -> DataFrame:
    """library, operation, runs (durations counted) and median_seconds, failed steps left out."""
    med = exact_median(step_durations(timings), ["library", "operation"], "seconds")
    return med.select("library", "operation", F.col("n").alias("runs"), F.col("median").alias("median_seconds"))


# Timing text 'D days HH:MM:SS.ffffff' in seconds, in DuckDB.
_SECONDS_SQL = """
  CAST(regexp_extract(trim(duration), '^(-?\\d+) days? (\\d+):(\\d+):(\\d+(\\.\\d+)?)$', 1) AS DOUBLE) * 86400
+ CAST(regexp_extract(trim(duration), '^(-?\\d+) days? (\\d+):(\\d+):(\\d+(\\.\\d+)?)$', 2) AS DOUBLE) * 3600
+ CAST(regexp_extract(trim(duration), '^(-?\\d+) days? (\\d+):(\\d+):(\\d+(\\.\\d+)?)$', 3) AS DOUBLE) * 60
+ CAST(regexp_extract(trim(duration), '^(-?\\d+) days? (\\d+):(\\d+):(\\d+(\\.\\d+)?)$', 4) AS DOUBLE)
"""

STEP_DURATIONS_SQL = f"""
SELECT DISTINCT run_id,
  CASE lower(trim(library)) WHEN 'pyspark' THEN 'PySpark' WHEN 'dask' THEN 'Dask' WHEN 'joblib' THEN 'Joblib'
       ELSE trim(library) END AS library,
  operation,
  CASE WHEN data_path LIKE '%{CONSOLIDATED_SUFFIX}' THEN 'consolidated' ELSE 'monthly' END AS input_kind,
  CASE WHEN duration IS NOT NULL THEN {_SECONDS_SQL} END AS seconds
FROM run_timings
"""

LIBRARY_STEP_MEDIANS_SQL = f"""
WITH s AS ({STEP_DURATIONS_SQL})
SELECT library, operation, count(seconds) AS runs, median(seconds) AS median_seconds
FROM s WHERE seconds IS NOT NULL GROUP BY library, operation
"""


def library_speedup_report(timings: DataFrame) -> DataFrame:
    """Per input kind, operation and library: median_seconds and its ratio to PySpark's median."""
    med = exact_median(step_durations(timings), ["input_kind", "operation", "library"], "seconds").select(
        "input_kind", "operation", "library", F.col("median").alias("median_seconds")
    )
    # The medians table has one row per (kind, operation, library): a handful of rows.
    pyspark = med.where(F.col("library") == "PySpark").select(
        "input_kind", "operation", F.col("median_seconds").alias("_base")
    )
    joined = med.join(F.broadcast(pyspark), ["input_kind", "operation"], "left")
    return joined.select(
        "input_kind",
        "operation",
        "library",
        "median_seconds",
        F.try_divide(F.col("median_seconds"), F.col("_base")).alias("relative_to_pyspark"),
    )


LIBRARY_SPEEDUP_REPORT_SQL = f"""
WITH s AS ({STEP_DURATIONS_SQL}),
m AS (SELECT input_kind, operation, library, median(seconds) AS median_seconds
      FROM s WHERE seconds IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.input_kind, m.operation, m.library, m.median_seconds,
       m.median_seconds / p.median_seconds AS relative_to_pyspark
FROM m LEFT JOIN m p ON p.input_kind = m.input_kind AND p.operation = m.operation AND p.library = 'PySpark'
"""


def failed_runs_report(timings: DataFrame) -> DataFrame:
    """Runs with at least one failed step: library, first failed operation and completed step count."""
    steps = step_durations(timings)
    failed = F.col("seconds").isNull()
    return (
        steps.groupBy("run_id")
        .agg(
            F.first("library").alias("library"),
            F.min(F.when(failed, F.col("operation"))).alias("first_failed"),
            F.count_if(~failed).cast("int").alias("completed"),
        )
        .where(F.col("first_failed").isNotNull())
    )


FAILED_RUNS_REPORT_SQL = f"""
WITH s AS ({STEP_DURATIONS_SQL})
SELECT run_id, min(library) AS library, min(operation) FILTER (WHERE seconds IS NULL) AS first_failed,
       CAST(count(seconds) AS INTEGER) AS completed
FROM s GROUP BY run_id HAVING count(*) FILTER (WHERE seconds IS NULL) > 0
"""
