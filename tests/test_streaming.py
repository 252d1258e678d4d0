"""File-drop streams: a run, a restart with new files and a rerun with nothing new all end at the batch result."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from meterflow.operators.cleaning import clean_trips
from meterflow.operators.rows import dedupe_by_key
from meterflow.plans.data_quality import trip_quality_split
from meterflow.streaming import summaries, trip_streams
from tests.conftest import rows_of


def drop_months(spark, trips, folder, months):
    """Write the given months as monthly files, oldest first (arrival order)."""
    for month in months:
        part = trips.where(F.col("source_month") == month).coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(folder, f"yellow_tripdata_{month}.parquet"))


@pytest.fixture(scope="module")
def trips(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "trip_records.parquet"))


def run_in_two_drops(spark, trips, scratch, job):
    """Run `job` after half the months arrive and again after the rest; then once more with nothing new."""
    months = sorted(r[0] for r in trips.select("source_month").distinct().collect())
    drop, out, checkpoint = (os.path.join(scratch, p) for p in ("drop", "out", "checkpoint"))
    source = os.path.join(drop, "yellow_tripdata_*.parquet")
    drop_months(spark, trips, drop, months[: len(months) // 2])
    job(spark, source, out, checkpoint)
    drop_months(spark, trips, drop, months[len(months) // 2 :])
    first = rows_of(job(spark, source, out, checkpoint).toPandas())
    again = rows_of(job(spark, source, out, checkpoint).toPandas())
    assert first == again
    return first


def split_with_quarantine(spark, source, out, checkpoint):
    return trip_streams.quality_split_stream(spark, source, f"{out}/cleaned", f"{out}/quarantine", checkpoint)


@pytest.mark.parametrize(
    "job",
    [
        trip_streams.clean_trip_stream,
        trip_streams.ingest_trip_files,
        trip_streams.dedupe_trip_stream,
        trip_streams.zone_fare_mean_stream,
        trip_streams.hourly_pickup_stream,
        trip_streams.monthly_partial_sum_stream,
        split_with_quarantine,
    ],
)
def test_a_late_month_with_an_old_file_time_counts(spark, trips, tmp_path, job):
    """January comes after April, in two parts, with files a year older than those already read."""
    results = []
    for name, order in (("late", ["2025-04", "2025-01"]), ("in-order", ["2025-01", "2025-04"])):
        folder = tmp_path / name
        source, out, checkpoint = (str(folder / p) for p in ("drop/*.parquet", "out", "checkpoint"))
        for month in order:
            for part in (0, 1) if name == "late" else (None,):
                rows = trips.where(F.col("source_month") == month)
                path = folder / "drop" / f"{month}-{part}.parquet"
                (rows if part is None else rows.where(F.col("DOLocationID") % 2 == part)).coalesce(1).write.parquet(str(path))
                if order[0] != month and name == "late":
                    old = time.time() - 365 * 86400
                    for file in [*path.iterdir(), path]:
                        os.utime(file, (old, old))
            result = job(spark, source, out, checkpoint)
        results.append(rows_of(result.toPandas()))
    assert results[0] == results[1]


def test_clean_stream_equals_batch_cleaning(spark, trips, scratch):
    got = run_in_two_drops(spark, trips, scratch, trip_streams.clean_trip_stream)
    assert got == rows_of(clean_trips(trips).toPandas())


def test_ingest_loads_each_file_once(spark, trips, scratch):
    got = run_in_two_drops(spark, trips, scratch, trip_streams.ingest_trip_files)
    assert got == rows_of(trips.toPandas())


def test_dedupe_stream_emits_each_trip_once(spark, trips, scratch):
    got = run_in_two_drops(spark, trips, scratch, trip_streams.dedupe_trip_stream)
    assert got == rows_of(dedupe_by_key(trips).toPandas())


def test_zone_means_stream_equals_batch(spark, trips, scratch):
    got = run_in_two_drops(spark, trips, scratch, trip_streams.zone_fare_mean_stream)
    batch = clean_trips(trips).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare_amount")
    )
    assert got == rows_of(batch.toPandas())


def test_hourly_stream_counts_late_deliveries(spark, trips, scratch):
    got = run_in_two_drops(spark, trips, scratch, trip_streams.hourly_pickup_stream)
    in_year = trips.where("tpep_pickup_datetime >= '2025-01-01' AND tpep_pickup_datetime < '2026-01-01'")
    batch = in_year.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    assert got == rows_of(batch.toPandas())


def test_monthly_partial_sums_stream_merges_exactly(spark, trips, scratch):
    got = run_in_two_drops(spark, trips, scratch, trip_streams.monthly_partial_sum_stream)
    batch = trips.groupBy("passenger_count").agg(
        F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_count"),
        F.avg("fare_amount").alias("mean_fare_amount"),
    )
    assert got == rows_of(batch.toPandas())


def test_quality_stream_equals_the_batch_split(spark, trips, scratch):
    got = run_in_two_drops(spark, trips, scratch, split_with_quarantine)
    assert got == rows_of(trip_quality_split(trips, f"{scratch}/valid", f"{scratch}/rejected").toPandas())


def test_a_quality_batch_stopped_between_its_two_tables_is_split_once(spark, trips, scratch, monkeypatch):
    drop, out, checkpoint = (os.path.join(scratch, p) for p in ("drop", "out", "checkpoint"))
    drop_months(spark, trips, drop, ["2025-02", "2025-03"])
    real = trip_streams.validate_trips
    monkeypatch.setattr(trip_streams, "validate_trips", lambda batch: real(batch).withColumn("reason", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        split_with_quarantine(spark, f"{drop}/*.parquet", out, checkpoint)
    assert spark.read.parquet(f"{out}/cleaned").count() > 0
    monkeypatch.setattr(trip_streams, "validate_trips", real)
    got = split_with_quarantine(spark, f"{drop}/*.parquet", out, checkpoint)
    received = trips.where("source_month IN ('2025-02', '2025-03')")
    assert rows_of(got.toPandas()) == rows_of(trip_quality_split(received, f"{scratch}/valid", f"{scratch}/rejected").toPandas())


def expected_fare_summary(trips):
    return rows_of(
        trips.groupBy("passenger_count").agg(
            F.count_distinct("source_month").alias("months"),
            F.count("fare_amount").alias("fare_count"),
            F.sum("fare_amount").alias("fare_sum"),
            F.avg("fare_amount").alias("mean_fare_amount"),
        ).toPandas()
    )


def test_summaries_are_folded_while_files_arrive_and_after_a_stop(spark, trips, scratch, monkeypatch):
    """The job stops midway through a fold; the restart counts every file once and readers open few folders."""
    drop, log, checkpoint = (os.path.join(scratch, p) for p in ("drop", "log", "checkpoint"))
    months = sorted(r[0] for r in trips.select("source_month").distinct().collect())
    drop_months(spark, trips, drop, months[:5])
    real = summaries.added_up
    dies = lambda parts, keys: real(parts, keys).withColumn("fare_count", F.raise_error(F.lit("stopped")).cast("bigint"))
    monkeypatch.setattr(summaries, "added_up", dies)
    with pytest.raises(Exception, match="stopped"):
        trip_streams.fare_summary_stream(spark, f"{drop}/*.parquet", log, checkpoint, fold_every=3)
    monkeypatch.setattr(summaries, "added_up", real)
    assert len(summaries.folders_to_read(spark, log)) == 3
    for arrived in (5, len(months)):
        drop_months(spark, trips, drop, months[5:arrived])
        got = trip_streams.fare_summary_stream(spark, f"{drop}/*.parquet", log, checkpoint, fold_every=3)
        assert rows_of(got.toPandas()) == expected_fare_summary(trips.where(F.col("source_month").isin(months[:arrived])))
        assert len(summaries.folders_to_read(spark, log)) == 1
    # Folding again, or not reading the last fold, changes nothing.
    summaries.fold(spark, log, ["source_month", "passenger_count"], 7)
    again = trip_streams.fare_summary_stream(spark, f"{drop}/*.parquet", log, checkpoint, fold_every=3)
    assert rows_of(again.toPandas()) == expected_fare_summary(trips)


def test_small_files_are_deduplicated_together(spark, trips, scratch):
    """Files of one month are not read back once for each further file."""
    for part in range(4):
        trips.where(F.col("DOLocationID") % 4 == part).coalesce(1).write.parquet(f"{scratch}/drop/{part}.parquet")
    got = trip_streams.dedupe_trip_stream(spark, f"{scratch}/drop/*.parquet", f"{scratch}/out", f"{scratch}/checkpoint")
    assert rows_of(got.toPandas()) == rows_of(dedupe_by_key(trips).toPandas())
    assert len([f for f in os.listdir(f"{scratch}/out") if f.startswith("batch_id=")]) == 1
