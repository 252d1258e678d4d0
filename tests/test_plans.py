"""Physical plans: filters reach the scan, lookups are broadcast, no Python runs per row."""

from __future__ import annotations

import os

import pytest

from meterflow import jobs
from meterflow.operators.cleaning import clean_trips
from meterflow.operators.joins import bounded_broadcast, has_at_most
from meterflow.operators.profile import partition_profile, table_profile


def plan_of(df) -> str:
    """The formatted physical plan, as `explain("formatted")` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_filters_and_columns_reach_the_parquet_scan(spark, sf001):
    df = clean_trips(spark.read.parquet(os.path.join(sf001, "trip_records.parquet")))
    plan = plan_of(df)
    assert "GreaterThan(fare_amount,0.0)" in plan and "GreaterThan(passenger_count,0)" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "tip_amount" not in read_schema and "fare_amount" in read_schema


@pytest.mark.parametrize("name", ["borough_trip_matrix", "pickup_zone_join", "pickup_zone_error", "align_zone_key"])
def test_zone_lookups_are_broadcast(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    if name == "align_zone_key":
        assert "Join" not in plan
    else:
        assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "name",
    ["borough_trip_matrix", "daily_trip_volume", "late_arrival_report", "library_step_medians",
     "trip_duration_quantiles", "distinct_zone_pairs", "exact_split_job", "keyed_random_split_job"],
)
def test_no_python_in_hot_paths(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_broadcast_needs_a_proven_bound(spark):
    small, large = spark.range(10), spark.range(50)
    assert has_at_most(small, 10) and not has_at_most(large, 10)
    hinted = spark.range(10**6).join(bounded_broadcast(small, 10), "id")
    unhinted = spark.range(10**6).join(bounded_broadcast(large, 10), "id")
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in unhinted._jdf.queryExecution().analyzed().toString().lower()


def test_profiles(spark, sf001):
    trips = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    prof = table_profile(trips).collect()
    assert [r["column"] for r in prof] == trips.columns and [r["position"] for r in prof] == list(range(1, len(trips.columns) + 1))
    assert {r["type"] for r in prof} >= {"bigint", "int", "double", "string", "timestamp_ntz"}
    assert {r["n_rows"] for r in prof} == {trips.count()} and {r["n_columns"] for r in prof} == {len(trips.columns)}
    parts = partition_profile(trips.repartition(4)).collect()
    assert sum(r["rows"] for r in parts) == trips.count() and len({r["partition_id"] for r in parts}) == len(parts)
