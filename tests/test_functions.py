"""Column functions, cleaning and aggregates on hand-made rows with NULL, NaN and edge values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meterflow.functions.columns import canonical_library, elapsed_text_seconds, fare_band, per_person_cost
from meterflow.operators.aggregates import group_mean, merge_partial_means, non_null_counts, partial_sums, sample_stddev
from meterflow.operators.cleaning import clean_trips, validate_trips
from meterflow.operators.joins import join_count
from meterflow.plans.trip_reports import fare_band_counts
from tests.edge_rows import edge_trips


def by_id(df, column):
    return {r["trip_id"]: r[column] for r in df.collect()}


def test_per_person_cost_handles_missing_nan_and_zero_divisor(spark):
    got = by_id(edge_trips(spark).select("trip_id", per_person_cost().alias("result")), "result")
    want = {1: 12.0, 2: 11.25, 3: 21.0, 4: 5.0, 5: 30.0, 6: None, 7: 3.9375, 8: None, 9: -3.75, 10: None}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == (None if v is None else pytest.approx(v)), k


def test_fare_band_edges_belong_to_the_upper_band(spark):
    got = by_id(edge_trips(spark).select("trip_id", fare_band("fare_amount").alias("b")), "b")
    assert got == {1: 0, 2: 1, 3: 2, 4: 0, 5: 1, 6: 1, 7: 0, 8: 0, 9: 0, 10: 1}
    nulls = spark.createDataFrame([(None,), (float("nan"),)], "f double").select(fare_band("f").alias("b"))
    assert [r["b"] for r in nulls.collect()] == [None, None]


def test_clean_trips_keeps_complete_positive_rows_and_is_idempotent(spark):
    cleaned = clean_trips(edge_trips(spark))
    assert sorted(r["trip_id"] for r in cleaned.collect()) == [1, 2, 3, 10]
    assert cleaned.columns == [
        "trip_id", "trip_distance", "passenger_count", "PULocationID", "DOLocationID", "payment_type", "fare_amount"
    ]
    again = clean_trips(cleaned)
    assert sorted(again.collect()) == sorted(cleaned.collect())


def test_validation_reasons_match_cleaning(spark):
    checked = validate_trips(edge_trips(spark))
    reasons = by_id(checked, "reason")
    assert reasons == {
        1: None, 2: None, 3: None, 4: "non_positive", 5: "non_positive", 6: "missing",
        7: "missing", 8: "non_positive", 9: "non_positive", 10: None,
    }
    assert checked.where("valid").count() == clean_trips(edge_trips(spark)).count()


def test_counts_deviation_and_group_means_skip_nan(spark):
    trips = edge_trips(spark)
    counts = {r["column"]: r["non_null"] for r in non_null_counts(trips).collect()}
    assert counts["trip_distance"] == 9 and counts["passenger_count"] == 9 and counts["tip_amount"] == 9
    assert sample_stddev(trips, "trip_distance").first()[0] == pytest.approx(2.738613, abs=1e-6)
    means = {r["passenger_count"]: r["mean_fare_amount"] for r in group_mean(trips, ["passenger_count"], "fare_amount", "mean_fare_amount").collect()}
    assert means == pytest.approx({-1: 8.0, 0: 20.0, 1: 7.5, 2: 29.916667, None: 30.0}, abs=1e-6)
    dropped = group_mean(trips, ["passenger_count"], "fare_amount", drop_null_keys=True)
    assert None not in {r["passenger_count"] for r in dropped.collect()}


def test_merged_partial_sums_equal_the_direct_mean_for_any_slicing(spark):
    trips = edge_trips(spark).withColumn("slice", (F.col("trip_id") % 3).cast("int"))
    direct = {r[0]: r[1] for r in group_mean(trips, ["passenger_count"], "fare_amount").collect()}
    for slicing in ("slice", "trip_id"):
        parts = partial_sums(trips, [slicing, "passenger_count"], "fare_amount")
        merged = merge_partial_means(parts, ["passenger_count"], "fare_sum", "fare_count", "m")
        assert {r[0]: r[1] for r in merged.collect()} == pytest.approx(direct)


def test_join_count_multiplies_duplicate_keys_and_never_matches_null(spark):
    zones = spark.createDataFrame([(1,), (2,), (2,), (None,)], "LocationID bigint")
    assert join_count(edge_trips(spark), zones, "PULocationID", "LocationID") == 11


def test_fare_band_counts_count_edges(spark):
    extra = spark.createDataFrame(
        [(11, 1.0, 1, 1, 1, 1, 40.0, 0.0), (12, 1.0, 1, 1, 1, 1, 15.0, 0.0), (13, 1.0, 1, 1, 1, 1, 14.99, 0.0)],
        edge_trips(spark).schema,
    )
    counts = {r["fare_class"]: (r["trips"], r["on_edge"]) for r in fare_band_counts(edge_trips(spark).union(extra)).collect()}
    assert counts == {0: (2, 0), 1: (3, 2), 2: (2, 2)}


def test_elapsed_text_and_library_labels(spark):
    rows = spark.createDataFrame(
        [("0 days 00:00:03.809316", " pyspark "), ("1 days 02:03:04.5", "DASK"), (None, "Joblib"), ("garbage", "x")],
        "duration string, library string",
    )
    out = rows.select(elapsed_text_seconds("duration").alias("s"), canonical_library("library").alias("lib")).collect()
    assert out[0]["s"] == pytest.approx(3.809316) and out[0]["lib"] == "PySpark"
    assert out[1]["s"] == pytest.approx(86400 + 7384.5) and out[1]["lib"] == "Dask"
    assert out[2]["s"] is None and out[3]["s"] is None and out[2]["lib"] == "Joblib"
    assert not math.isnan(out[0]["s"])


def test_schema_drift_between_layouts(spark):
    from meterflow.plans.data_quality import schema_drift_report

    current = spark.createDataFrame([], "trip_id bigint, VendorID int, passenger_count bigint, Airport_fee double, cbd_congestion_fee double")
    legacy = spark.createDataFrame([], "trip_id bigint, VendorID bigint, passenger_count double, airport_fee double, extra_col string")
    got = {tuple(r) for r in schema_drift_report(spark, current, legacy).collect()}
    assert got == {
        ("vendorid", "int", "bigint", "bigint"),
        ("passenger_count", "bigint", "double", "double"),
        ("cbd_congestion_fee", "double", None, "double"),
        ("extra_col", None, "string", "string"),
    }
