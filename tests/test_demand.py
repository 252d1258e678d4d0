"""Demand per zone and day, its forecast, and cabs in use, against SQL and plain counting."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from meterflow.operators.rows import dealt_by_key
from meterflow.plans import demand
from tests.conftest import duck_tables, rows_of, table_folders

RIDES = "trip_id bigint, PULocationID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def tables(spark, root):
    return [spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("trip_records", "zone_lookup")]


def test_zone_day_demand_matches_sql(spark, data_root):
    for root in table_folders(data_root):
        got = demand.zone_day_demand(*tables(spark, root)).toPandas()
        assert rows_of(got) == rows_of(duck_tables(root).execute(demand.ZONE_DAY_DEMAND_SQL).fetchdf())
        assert len(got) == 365 * got.LocationID.nunique()


def test_forecast_beats_last_week_and_never_looks_ahead(spark, sf001):
    trips, zones = tables(spark, sf001)
    got = demand.zone_demand_forecast(trips, zones).toPandas()
    assert len(got) == 61 * got.LocationID.nunique() and np.isfinite(got.forecast).all() and (got.forecast >= 0).all()
    assert ((got.trips - got.forecast) ** 2).mean() <= 0.75 * ((got.trips - got.trips_week_before) ** 2).mean()
    cut = dt.date(2025, 12, 1)
    earlier = trips.where(F.to_date("tpep_pickup_datetime") < cut)
    unseen = demand.zone_demand_forecast(earlier.union(earlier), zones).toPandas()
    both = got.merge(unseen, on=["LocationID", "pickup_date"])
    assert np.allclose(*(both[both.pickup_date <= cut][c] for c in ("forecast_x", "forecast_y")))


def test_forecast_without_trips_is_zero(spark, sf0001):
    trips, zones = tables(spark, sf0001)
    assert demand.zone_demand_forecast(trips.limit(0), zones).where("forecast <> 0").count() == 0


def in_use(rides, year=2025):
    """Peak and mean rides under way per hour, counted at every pickup and hour start."""
    first, hour = dt.datetime(year, 1, 1), dt.timedelta(hours=1)
    rides = {i: (a, b) for i, _, a, b in rides if a < b}.values()
    out = []
    for k in range(8760):
        start = first + k * hour
        here = [(a, b) for a, b in rides if a < start + hour and b > start]
        moments = [start] + [a for a, _ in here if a > start]
        peak = max(sum(a <= m < b for a, b in here) for m in moments)
        out.append((start, peak, sum(((min(b, start + hour) - max(a, start)) / hour for a, b in here), 0.0)))
    return out


def test_fleet_in_use_matches_plain_counting(spark, sf0001):
    at = lambda text: dt.datetime.fromisoformat(text)
    odd = [
        (1, 1, at("2024-12-31T23:50:00"), at("2025-01-01T00:10:00")),  # begun the year before
        (2, 1, at("2025-01-01T00:10:00"), at("2025-01-01T03:00:00")),  # starts as the first ends, over hours
        (2, 1, at("2025-01-01T00:10:00"), at("2025-01-01T03:00:00")),  # a copy
        (3, 1, at("2025-01-01T03:00:00"), at("2025-01-01T03:00:00.000001")),  # a microsecond, as the second ends
        (4, 1, at("2025-05-05T05:00:00"), at("2025-05-05T04:00:00")),  # ends before it starts
        (5, 1, at("2025-12-31T23:59:59.5"), at("2027-01-01T00:00:00")),  # ends years later
        (6, 1, at("2025-03-09T01:30:00"), at("2025-03-09T03:30:00")),  # over the hour that clocks skip in some places
        (7, 1, at("2023-03-09T01:30:00"), at("2024-03-09T03:30:00")),  # another year
    ]
    got = rows_of(demand.fleet_in_use_by_hour(spark.createDataFrame(odd, RIDES)).toPandas())
    import pandas as pd

    assert got == rows_of(pd.DataFrame(in_use(odd)))
    trips, _ = tables(spark, sf0001)
    some = trips.select(*[c.split()[0] for c in RIDES.split(", ")])
    rides = [tuple(r) for r in some.collect()]
    assert rows_of(demand.fleet_in_use_by_hour(some).toPandas()) == rows_of(pd.DataFrame(in_use(rides)))
    idle = demand.fleet_in_use_by_hour(some.limit(0))
    assert idle.count() == 8760 and idle.where("peak_trips <> 0 OR mean_trips <> 0").count() == 0


def test_more_rows_make_more_parts_not_larger_ones(spark):
    rows = spark.range(20_000).select((F.col("id") % 10_000).alias("trip_id"))
    parts = dealt_by_key(rows, rows=1000).groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), F.count_distinct("trip_id").alias("ids")).collect()
    assert len(parts) == 20 and max(p.n for p in parts) < 2000 and sum(p.ids for p in parts) == 10_000
