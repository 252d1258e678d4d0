"""A reissued monthly file replaces its month, whatever stops on the way, and its changes are listed."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from meterflow.sources.months import read_months, record_changes, replace_month, store_by_month
from tests.conftest import rows_of

JUNE = "2025-06"


@pytest.fixture(scope="module")
def trips(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "trip_records.parquet"))


def reissue(trips):
    """June's file as issued again: no repeats, some records withdrawn, all fares higher."""
    june = trips.where(F.col("source_month") == JUNE).dropDuplicates(["trip_id"])
    return june.where("payment_type <> 0").withColumn("fare_amount", F.col("fare_amount") + 1)


def test_only_the_reissued_month_changes_and_a_rerun_changes_nothing(trips, scratch):
    table = os.path.join(scratch, "trips")
    assert rows_of(store_by_month(trips, table).toPandas()) == rows_of(trips.toPandas())
    others = {f: os.stat(os.path.join(table, f)).st_mtime_ns for f in os.listdir(table) if f.startswith("source_month") and JUNE not in f}
    want = rows_of(trips.where(F.col("source_month") != JUNE).union(reissue(trips)).toPandas())
    for _ in range(2):
        assert rows_of(replace_month(reissue(trips), table, JUNE).toPandas()) == want
    assert others == {f: os.stat(os.path.join(table, f)).st_mtime_ns for f in others}


def test_a_stop_midway_and_a_rerun_give_the_same_table(spark, trips, scratch):
    table = os.path.join(scratch, "trips")
    before = rows_of(store_by_month(trips, table).toPandas())
    new = reissue(trips)
    last = new.agg(F.max("trip_id")).first()[0]
    # The write dies on its last record: the table is untouched.
    dying = new.withColumn("fare_amount", F.when(F.col("trip_id") == last, F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("fare_amount")))
    with pytest.raises(Exception, match="stopped"):
        replace_month(dying, table, JUNE)
    assert rows_of(read_months(spark, table).toPandas()) == before
    # The old month is gone and the new one not yet in place: the rerun completes the table.
    shutil.rmtree(os.path.join(table, f"source_month={JUNE}"))
    want = rows_of(trips.where(F.col("source_month") != JUNE).union(new).toPandas())
    assert rows_of(replace_month(new, table, JUNE).toPandas()) == want


def test_an_empty_file_empties_its_month_and_strays_are_refused(trips, scratch):
    table = os.path.join(scratch, "trips")
    store_by_month(trips, table)
    with pytest.raises(ValueError, match="do not belong"):
        replace_month(trips, table, JUNE)
    left = replace_month(trips.limit(0), table, JUNE)
    assert rows_of(left.toPandas()) == rows_of(trips.where(F.col("source_month") != JUNE).toPandas())


def test_changes_between_two_files(spark):
    nan, columns = float("nan"), "trip_id bigint, passengers bigint, Fare double, month string"
    old = spark.createDataFrame([(1, 1, 5.0, "a"), (1, 1, 5.0, "a"), (2, None, nan, "a"), (3, 0, 1.0, "a"), (4, 2, 2.0, "a"), (6, None, None, None)], columns)
    new = spark.createDataFrame([(1, 1, 5.0, "a"), (2, None, nan, "a"), (3, None, 2.0, "a"), (5, 1, 1.0, "a"), (6, None, nan, None), (5, 1, 1.0, "a")], columns)
    want = {3: ("changed", ["Fare", "passengers"]), 4: ("withdrawn", []), 5: ("added", []), 6: ("changed", ["Fare"])}
    swap = {"added": "withdrawn", "withdrawn": "added", "changed": "changed"}
    assert {r.trip_id: (r.change, r.changed_columns) for r in record_changes(old, new).collect()} == want
    assert {r.trip_id: (swap[r.change], r.changed_columns) for r in record_changes(new, old).collect()} == want
    assert record_changes(old, old).count() == 0 and record_changes(old.limit(0), new.limit(0)).count() == 0
