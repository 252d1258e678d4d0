"""CSV and Parquet sources and sinks, layout reconciliation and consolidation."""

from __future__ import annotations

import os

import pytest

from meterflow.sources.consolidate import consolidate, layout_report, union_layouts
from meterflow.sources.files import NoMatchingFiles, matching_entries, scan_csv, scan_files, write_csv, write_parquet


def test_csv_round_trip_keeps_text_and_reads_empty_cells_as_null(spark, scratch):
    # Zone-like rows made up for the test: a literal 'N/A', trailing blanks, an accent, a comma.
    rows = [("1", "N/A", "Airport ", None), ("2", "Bronx", "Señora, East", "Boro Zone"), ("10", "Queens", "–Dash", "")]
    df = spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")
    out = write_csv(df, os.path.join(scratch, "zones.csv"), mode="overwrite", single_file=True)
    back = scan_csv(spark, out)
    assert dict(back.dtypes)["LocationID"] == "int"
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, "N/A", "Airport ", None), (2, "Bronx", "Señora, East", "Boro Zone"), (10, "Queens", "–Dash", None)]
    assert scan_csv(spark, out, null_value="N/A").where("Borough IS NULL").count() == 1


def test_write_modes_are_explicit(spark, scratch):
    df = spark.range(3)
    path = write_parquet(df, os.path.join(scratch, "t"), mode="error")
    with pytest.raises(Exception):
        write_parquet(df, path, mode="error")
    write_parquet(df, path, mode="append")
    assert spark.read.parquet(path).count() == 6
    with pytest.raises(ValueError):
        write_parquet(df, path, mode="sometimes")


def test_union_layouts_widens_and_fills(spark):
    a = spark.createDataFrame([(1, 2)], "a bigint, b int")
    b = spark.createDataFrame([(1.5, 3)], "A double, c int")
    out = union_layouts([a, b])
    assert out.dtypes == [("a", "double"), ("b", "int"), ("c", "int")]
    assert sorted(tuple(r) for r in out.collect()) == [(1.0, 2, None), (1.5, None, 3)]


def test_pattern_matching_and_clear_errors(spark, scratch):
    for month in ("2025-01", "2025-02"):
        write_parquet(spark.range(2), os.path.join(scratch, f"yellow_tripdata_{month}.parquet"))
    write_parquet(spark.range(5), os.path.join(scratch, "other.parquet"))
    entries = matching_entries(spark, scratch, "yellow_tripdata_*.parquet")
    assert [os.path.basename(e) for e in entries] == ["yellow_tripdata_2025-01.parquet", "yellow_tripdata_2025-02.parquet"]
    assert scan_files(spark, scratch, "yellow_tripdata_*.parquet").count() == 4
    with pytest.raises(NoMatchingFiles):
        scan_files(spark, scratch, "green_*.parquet")
    with pytest.raises(NoMatchingFiles):
        consolidate(spark, scratch, ["green_*.parquet"], os.path.join(scratch, "..", "out"))
    with pytest.raises(ValueError):
        consolidate(spark, scratch, ["yellow_tripdata_*.parquet"], os.path.join(scratch, "yellow_tripdata_all.parquet"))


def test_consolidate_reconciles_layouts_and_restores_every_row(spark, scratch):
    new = spark.createDataFrame([(1, 10, 1.5), (2, 20, None)], "trip_id bigint, VendorID int, Airport_fee double")
    old = spark.createDataFrame([(3, 30, 2.0, 1.0)], "trip_id bigint, VendorID bigint, airport_fee double, passenger_count double")
    drop = os.path.join(scratch, "drop")
    write_parquet(old, os.path.join(drop, "yellow_tripdata_2024-12.parquet"))
    write_parquet(new, os.path.join(drop, "yellow_tripdata_2025-01.parquet"))
    out = consolidate(spark, drop, ["yellow_tripdata_*.parquet"], os.path.join(scratch, "all.parquet"))
    assert dict(out.dtypes) == {"trip_id": "bigint", "VendorID": "bigint", "Airport_fee": "double", "passenger_count": "double"}
    assert sorted(tuple(r) for r in out.select("trip_id", "VendorID", "Airport_fee", "passenger_count").collect()) == [
        (1, 10, 1.5, None), (2, 20, None, None), (3, 30, 2.0, 1.0)
    ]


def test_layout_report_names_what_each_file_lacks(spark, scratch):
    layouts = {
        "trips_2025-02": "trip_id bigint, VendorID int, Airport_fee double, new_fee double",
        "trips_2025-01": "new_fee double, trip_id bigint, VendorID int, Airport_fee double",
        "trips_2024-12": "trip_id bigint, VendorID bigint, airport_fee double",
        "trips_2024-11": "trip_id bigint, VendorID int",
    }
    for name, columns in layouts.items():
        write_parquet(spark.createDataFrame([], columns), os.path.join(scratch, f"{name}.parquet"))
    got = {r.file.removesuffix(".parquet"): (r.layout, r.missing_columns) for r in layout_report(spark, scratch, ["trips_*.parquet"]).collect()}
    assert got == {
        "trips_2025-02": (1, []), "trips_2025-01": (1, []), "trips_2024-12": (2, ["new_fee"]), "trips_2024-11": (3, ["Airport_fee", "new_fee"])
    }
