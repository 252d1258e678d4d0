"""Pickup demand: trips per zone and day, a forecast one day ahead, and cabs in use at once.

Trips are counted once per trip_id and reduced to one row per zone and day, or
per moment, before anything looks back in time. What the windows then order is
bounded by the calendar and the zone list, whatever the number of trips.
"""

from __future__ import annotations

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import in_calendar_year, micros_since, ntz
from meterflow.operators.rows import dealt_by_key, dedupe_by_key
from meterflow.plans.trip_reports import DISTINCT_TRIPS_SQL, REPORT_YEAR, zones_by_int_key
from meterflow.sources.tables import TRIP_KEY

MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000  # microseconds


def daily_zone_trips(trips: DataFrame, zones: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """LocationID, pickup_date and trips for every listed zone on every day of the year, idle days as 0."""
    picked_up = trips.select(TRIP_KEY, "PULocationID", "tpep_pickup_datetime").where(
        F.col("PULocationID").isNotNull() & in_calendar_year("tpep_pickup_datetime", year)
    )
    counted = dedupe_by_key(picked_up).groupBy(
        F.col("PULocationID").cast("int").alias("LocationID"), F.to_date("tpep_pickup_datetime").alias("pickup_date")
    ).agg(F.count(F.lit(1)).alias("trips"))
    days = F.sequence(F.lit(datetime.date(year, 1, 1)), F.lit(datetime.date(year, 12, 31)))
    calendar = zones_by_int_key(zones).select("LocationID", F.explode(days).alias("pickup_date"))
    return calendar.join(counted, ["LocationID", "pickup_date"], "left").fillna(0, ["trips"])


def days_before(column: Column, nearest: int, farthest: int) -> Column:
    """An aggregate over the zone's days from `farthest` to `nearest` days ago; NULL where the year has no such day yet."""
    zone = Window.partitionBy("LocationID").orderBy("pickup_date")
    complete = F.row_number().over(zone) > farthest
    return F.when(complete, column.over(zone.rowsBetween(-farthest, -nearest)))


def zone_day_demand(trips: DataFrame, zones: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Each zone's trips per day with those a week earlier and the mean of the seven days before (NULL in the first week)."""
    return daily_zone_trips(trips, zones, year).select(
        "LocationID",
        "pickup_date",
        "trips",
        days_before(F.max("trips"), 7, 7).alias("trips_week_before"),
        days_before(F.avg("trips"), 1, 7).alias("mean_trips_prior_week"),
    )


ZONE_DAY_DEMAND_SQL = f"""
WITH counted AS (
  SELECT PULocationID AS zone, CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS n FROM ({DISTINCT_TRIPS_SQL}) GROUP BY ALL
), calendar AS (
  SELECT CAST(z.LocationID AS INTEGER) AS LocationID, CAST(d.day AS DATE) AS pickup_date
  FROM zone_lookup z, (SELECT unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS day) d
), daily AS (
  SELECT LocationID, pickup_date, coalesce(n, 0) AS trips
  FROM calendar LEFT JOIN counted ON zone = LocationID AND day = pickup_date
)
SELECT LocationID, pickup_date, trips, lag(trips, 7) OVER w AS trips_week_before,
  CASE WHEN row_number() OVER w > 7 THEN avg(trips) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS mean_trips_prior_week
FROM daily WINDOW w AS (PARTITION BY LocationID ORDER BY pickup_date)
"""

FORECAST_INPUTS = ("trips_week_before", "mean_same_weekday", "mean_week", "mean_four_weeks")


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, year: int = REPORT_YEAR, first_month: int = 11) -> DataFrame:
    """Expected trips per zone and day from `first_month` to the end of the year, each from days before its own.

    A linear model weighs the zone's trips a week ago, its mean on the last four
    such weekdays, and its means of the last week and the last four weeks. It is
    fitted on the days before `first_month`; a negative forecast becomes 0.
    """
    same_weekday = sum(days_before(F.max("trips"), 7 * k, 7 * k) for k in range(1, 5)) / 4
    history = daily_zone_trips(trips, zones, year).select(
        "LocationID",
        "pickup_date",
        "trips",
        days_before(F.max("trips"), 7, 7).alias("trips_week_before"),
        same_weekday.alias("mean_same_weekday"),
        days_before(F.avg("trips"), 1, 7).alias("mean_week"),
        days_before(F.avg("trips"), 1, 28).alias("mean_four_weeks"),
    )
    rows = VectorAssembler(inputCols=list(FORECAST_INPUTS), outputCol="history", handleInvalid="skip").transform(history)
    ahead = F.month("pickup_date") >= first_month
    model = LinearRegression(featuresCol="history", labelCol="trips", predictionCol="expected").fit(rows.where(~ahead))
    return model.transform(rows.where(ahead)).select(
        "LocationID", "pickup_date", "trips", "trips_week_before", F.greatest("expected", F.lit(0.0)).alias("forecast")
    )


def fleet_in_use_by_hour(trips: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """For every clock hour of the year: the most trips under way at one moment, and their mean number over the hour.

    A trip is under way from its pickup up to, not including, its dropoff. Only
    the changes at each moment are added up in time order, minute by minute;
    what each minute starts with comes from the sums of the minutes before.
    """
    first, days = f"{year}-01-01", (datetime.date(year + 1, 1, 1) - datetime.date(year, 1, 1)).days
    start = F.greatest(micros_since("tpep_pickup_datetime", first), F.lit(0))
    stop = F.least(micros_since("tpep_dropoff_datetime", first), F.lit(days * DAY))
    rides = dedupe_by_key(dealt_by_key(trips.select(TRIP_KEY, start.alias("start"), stop.alias("stop")).where("start < stop")))
    changes = rides.select(
        F.inline(F.array(*[F.struct(F.col(at).alias("at"), F.lit(by).cast("bigint").alias("change")) for at, by in (("start", 1), ("stop", -1))]))
    ).where(F.col("at") < days * DAY)
    every_minute = trips.sparkSession.range(days * 24 * 60).select((F.col("id") * MINUTE).alias("at"), F.lit(0).cast("bigint").alias("change"))
    moments = (
        changes.union(every_minute)
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", F.floor(F.col("at") / MINUTE))
        .withColumn("risen", F.sum("change").over(Window.partitionBy("minute").orderBy("at")))
    )
    minutes = moments.groupBy("minute").agg(
        F.max("risen").alias("peak"),
        F.sum("change").alias("net"),
        F.sum(F.col("change") * ((F.col("minute") + 1) * MINUTE - F.col("at"))).alias("ride_time"),
    )
    # One row for each minute of the year: a bounded table to run through in one task.
    before = F.coalesce(F.sum("net").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        minutes.withColumn("before", before)
        .groupBy(F.floor(F.col("minute") / 60).alias("hour"))
        .agg(
            F.max(F.col("before") + F.col("peak")).alias("peak_trips"),
            (F.sum(F.col("before") * MINUTE + F.col("ride_time")) / HOUR).alias("mean_trips"),
        )
        .select((ntz(f"{first} 00:00:00") + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("hour_start"), "peak_trips", "mean_trips")
    )
