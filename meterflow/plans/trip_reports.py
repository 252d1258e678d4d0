"""Reports over trip records: zone, borough, day, month, vendor and payment views.

Every report reads the whole trip table. Reports marked "one row per trip_id"
first remove repeated deliveries; the projection and filters come before that
step so the shuffle on trip_id carries only the columns the report needs.
Zone lookups are broadcast after a size check, so the busiest pickup zone never
piles up in one join task, and every grouping aggregates partially in each
task before its shuffle.

Each report has a SQL statement of the same result beside it, written over
tables named as in the table folder; tests run it in DuckDB as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import fare_band, fare_band_lower_edge, in_calendar_year, per_person_cost
from meterflow.operators.aggregates import group_mean
from meterflow.operators.cleaning import clean_trips
from meterflow.operators.joins import align_key, lookup_join
from meterflow.operators.rows import dedupe_by_key, head_rows, tail_rows
from meterflow.sources.consolidate import union_layouts
from meterflow.sources.tables import MODEL_COLUMNS, TRIP_KEY

REPORT_YEAR = 2025

# Cleaned trips in SQL: the six model columns complete (no NULL, no NaN) and
# fare, distance and passenger count above zero. In these statements a value
# is "not NaN" when it is finite or infinite: unlike isnan(), that test is not
# folded away by DuckDB from Parquet statistics, which leave NaN out.
CLEANED_TRIPS_SQL = """
SELECT trip_id, trip_distance, passenger_count, PULocationID, DOLocationID, payment_type, fare_amount
FROM trip_records
WHERE trip_distance IS NOT NULL AND (isfinite(trip_distance) OR isinf(trip_distance))
  AND passenger_count IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND payment_type IS NOT NULL
  AND fare_amount IS NOT NULL AND (isfinite(fare_amount) OR isinf(fare_amount))
  AND fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
"""

# One row per trip_id (repeated deliveries are exact copies).
DISTINCT_TRIPS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY source_month) AS copy_no FROM trip_records
) WHERE copy_no = 1
"""


def zones_by_int_key(zones: DataFrame, key: str = "LocationID") -> DataFrame:
    """The zone lookup with its key read as an integer (an unconvertible key raises)."""
    return zones.withColumn(key, F.col(key).cast("int"))


def zone_fare_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup zone name, over cleaned trips.

    Zone names are compared exactly, so ids sharing a name merge into one row.
    """
    cleaned = clean_trips(trips)
    joined = lookup_join(cleaned, zones_by_int_key(zones), "PULocationID", "LocationID")
    return joined.groupBy("Zone").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare_amount")
    )


ZONE_FARE_SUMMARY_SQL = f"""
WITH cleaned AS ({CLEANED_TRIPS_SQL})
SELECT z.Zone AS Zone, count(*) AS trips, avg(c.fare_amount) AS mean_fare_amount
FROM cleaned c JOIN zone_lookup z ON c.PULocationID = CAST(z.LocationID AS INTEGER)
GROUP BY z.Zone
"""


def zone_fare_summary_by_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup zone name and file month, over cleaned trips."""
    cleaned = clean_trips(trips, keep=(TRIP_KEY, "source_month"))
    joined = lookup_join(cleaned, zones_by_int_key(zones), "PULocationID", "LocationID")
    return joined.groupBy("Zone", "source_month").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare_amount")
    )


ZONE_FARE_SUMMARY_BY_MONTH_SQL = f"""
WITH cleaned AS ({CLEANED_TRIPS_SQL.replace("SELECT trip_id,", "SELECT source_month,")})
SELECT z.Zone AS Zone, c.source_month, count(*) AS trips, avg(c.fare_amount) AS mean_fare_amount
FROM cleaned c JOIN zone_lookup z ON c.PULocationID = CAST(z.LocationID AS INTEGER)
GROUP BY z.Zone, c.source_month
"""


def year_over_year_boroughs(trips: DataFrame, legacy: DataFrame, zones: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Per pickup borough and month: trips and revenue of `year` and of the year before, and how trips changed.

    Both file layouts count together, one row per trip_id; the pickup time
    decides the year, not the file. A year without trips has count and revenue
    0, and trips_change is NULL when the earlier year has none.
    """
    columns = (TRIP_KEY, "PULocationID", "tpep_pickup_datetime", "total_amount")
    pickup = F.col("tpep_pickup_datetime")

    def located(df: DataFrame) -> DataFrame:
        in_years = in_calendar_year(pickup, year - 1) | in_calendar_year(pickup, year)
        return df.select(*columns).where(F.col("PULocationID").isNotNull() & in_years)

    both = dedupe_by_key(union_layouts([located(trips), located(legacy)]))
    boroughs = zones_by_int_key(zones).select("LocationID", "Borough")
    joined = lookup_join(both, boroughs, "PULocationID", "LocationID").withColumn("year", F.year(pickup))
    totals = []
    for y in (year - 1, year):
        of_year = F.col("year") == y
        totals += [
            F.count_if(of_year).alias(f"trips_{y}"),
            F.sum(F.when(of_year, F.col("total_amount")).otherwise(F.lit(0.0))).alias(f"revenue_{y}"),
        ]
    a, b = year - 1, year
    grouped = joined.groupBy("Borough", F.month(pickup).alias("month")).agg(*totals)
    change = F.try_divide(F.col(f"trips_{b}").cast("double"), F.col(f"trips_{a}").cast("double")) - 1
    return grouped.select("Borough", "month", f"trips_{a}", f"trips_{b}", f"revenue_{a}", f"revenue_{b}", change.alias("trips_change"))


YEAR_OVER_YEAR_BOROUGHS_SQL = """
WITH both_years AS (
  SELECT trip_id, PULocationID, tpep_pickup_datetime, total_amount FROM trip_records
  UNION ALL
  SELECT trip_id, PULocationID, tpep_pickup_datetime, total_amount FROM legacy_trip_records
), t AS (
  SELECT trip_id, any_value(PULocationID) AS zone, any_value(tpep_pickup_datetime) AS pickup, any_value(total_amount) AS amount
  FROM both_years GROUP BY trip_id
), joined AS (
  SELECT z.Borough, year(t.pickup) AS y, month(t.pickup) AS m, t.amount
  FROM t JOIN zone_lookup z ON t.zone = CAST(z.LocationID AS INTEGER) WHERE year(t.pickup) IN (2024, 2025)
)
SELECT Borough, CAST(m AS INTEGER) AS month,
  count(*) FILTER (WHERE y = 2024) AS trips_2024, count(*) FILTER (WHERE y = 2025) AS trips_2025,
  coalesce(sum(amount) FILTER (WHERE y = 2024), 0) AS revenue_2024,
  coalesce(sum(amount) FILTER (WHERE y = 2025), 0) AS revenue_2025,
  CASE WHEN count(*) FILTER (WHERE y = 2024) > 0
       THEN (count(*) FILTER (WHERE y = 2025)) / (count(*) FILTER (WHERE y = 2024))::DOUBLE - 1 END AS trips_change
FROM joined GROUP BY Borough, m
"""


def borough_trip_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean total charge per (pickup borough, dropoff borough), one row per trip_id."""
    located = trips.select(TRIP_KEY, "PULocationID", "DOLocationID", "total_amount").where(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    )
    distinct = dedupe_by_key(located)
    boroughs = zones_by_int_key(zones).select("LocationID", "Borough")
    pu = lookup_join(distinct, boroughs.withColumnRenamed("Borough", "pu_borough"), "PULocationID", "LocationID")
    both = lookup_join(
        pu.drop("LocationID"), boroughs.withColumnRenamed("Borough", "do_borough"), "DOLocationID", "LocationID"
    )
    return both.groupBy("pu_borough", "do_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total_amount")
    )


BOROUGH_TRIP_MATRIX_SQL = f"""
WITH t AS ({DISTINCT_TRIPS_SQL})
SELECT pz.Borough AS pu_borough, dz.Borough AS do_borough, count(*) AS trips,
       avg(t.total_amount) AS mean_total_amount
FROM t
JOIN zone_lookup pz ON t.PULocationID = CAST(pz.LocationID AS INTEGER)
JOIN zone_lookup dz ON t.DOLocationID = CAST(dz.LocationID AS INTEGER)
GROUP BY pz.Borough, dz.Borough
"""


def daily_trip_volume(trips: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Trips, passengers and fare revenue per pickup date of `year`, one row per trip_id."""
    in_year = trips.select(TRIP_KEY, "tpep_pickup_datetime", "passenger_count", "fare_amount").where(
        in_calendar_year("tpep_pickup_datetime", year)
    )
    return (
        dedupe_by_key(in_year)
        .groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
            F.sum("fare_amount").alias("fare_revenue"),
        )
    )


DAILY_TRIP_VOLUME_SQL = f"""
WITH t AS ({DISTINCT_TRIPS_SQL})
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, sum(fare_amount) AS fare_revenue
FROM t
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01'
GROUP BY 1
"""


def monthly_revenue_by_vendor(trips: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Trips and charge totals per pickup month (its first day) and VendorID, one row per trip_id."""
    cols = (TRIP_KEY, "tpep_pickup_datetime", "VendorID", "fare_amount", "tip_amount", "total_amount")
    in_year = trips.select(*cols).where(in_calendar_year("tpep_pickup_datetime", year))
    return (
        dedupe_by_key(in_year)
        .groupBy(F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("pickup_month"), "VendorID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare_total"),
            F.sum("tip_amount").alias("tip_total"),
            F.sum("total_amount").alias("total_amount_total"),
        )
    )


MONTHLY_REVENUE_BY_VENDOR_SQL = f"""
WITH t AS ({DISTINCT_TRIPS_SQL})
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, VendorID,
       count(*) AS trips, sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total,
       sum(total_amount) AS total_amount_total
FROM t
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01'
GROUP BY 1, 2
"""


def payment_type_mix(trips: DataFrame) -> DataFrame:
    """Trips, share of all trips and mean fare per payment type, one row per trip_id."""
    per_type = (
        dedupe_by_key(trips.select(TRIP_KEY, "payment_type", "fare_amount"))
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare_amount"))
    )
    # The grouped table has one row per payment code, so a whole-table window over it is small.
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy())
    return per_type.select("payment_type", "trips", share.alias("share"), "mean_fare_amount")


PAYMENT_TYPE_MIX_SQL = f"""
WITH t AS ({DISTINCT_TRIPS_SQL})
SELECT payment_type, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share,
       avg(fare_amount) AS mean_fare_amount
FROM t GROUP BY payment_type
"""


def tip_share_by_pickup_zone(trips: DataFrame) -> DataFrame:
    """Tips over fares for card-paid trips with a positive fare, per pickup zone, one row per trip_id."""
    card = trips.select(TRIP_KEY, "PULocationID", "payment_type", "fare_amount", "tip_amount").where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("PULocationID").isNotNull()
    )
    return (
        dedupe_by_key(card)
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"), (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_share"))
    )


TIP_SHARE_BY_PICKUP_ZONE_SQL = f"""
WITH t AS ({DISTINCT_TRIPS_SQL})
SELECT PULocationID, count(*) AS trips, sum(tip_amount) / sum(fare_amount) AS tip_share
FROM t WHERE payment_type = 1 AND fare_amount > 0 AND PULocationID IS NOT NULL
GROUP BY PULocationID
"""


def top_zone_pairs(trips: DataFrame, n: int = 20) -> DataFrame:
    """The `n` most frequent (pickup, dropoff) zone pairs, ranked; ties by zone ids ascending."""
    pairs = (
        dedupe_by_key(trips.select(TRIP_KEY, "PULocationID", "DOLocationID").where(F.col("PULocationID").isNotNull()))
        .groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    order = [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc_nulls_first()]
    top = pairs.orderBy(*order).limit(n)
    # At most n rows remain, so ranking them in one window is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "PULocationID", "DOLocationID", "trips")


TOP_ZONE_PAIRS_SQL = f"""
WITH t AS ({DISTINCT_TRIPS_SQL}),
p AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM t WHERE PULocationID IS NOT NULL GROUP BY 1, 2)
SELECT CAST(rank AS INTEGER) AS rank, PULocationID, DOLocationID, trips FROM (
  SELECT row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID NULLS FIRST) AS rank, * FROM p
) WHERE rank <= 20
"""


def align_zone_key(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """The zone lookup with LocationID cast to the trip table's pickup key type."""
    return align_key(zones, "LocationID", trips, "PULocationID")


ALIGN_ZONE_KEY_SQL = """
SELECT CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone, service_zone FROM zone_lookup
"""


def pickup_zone_join(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every raw trip with its pickup zone details (inner join; both keys kept)."""
    joined = lookup_join(trips.select(TRIP_KEY, "PULocationID", "fare_amount"), zones, "PULocationID", "LocationID")
    return joined.select(TRIP_KEY, "PULocationID", "LocationID", "Borough", "Zone", "fare_amount")


PICKUP_ZONE_JOIN_SQL = """
SELECT t.trip_id, t.PULocationID, CAST(z.LocationID AS INTEGER) AS LocationID, z.Borough, z.Zone, t.fare_amount
FROM trip_records t JOIN zone_lookup z ON t.PULocationID = CAST(z.LocationID AS INTEGER)
"""


def pickup_zone_error(scored: DataFrame, trips: DataFrame, zones: DataFrame, model: str = "GBTRegressor") -> DataFrame:
    """Rows, mean absolute error and bias of one regression model's predictions per pickup zone."""
    preds = scored.where((F.col("task") == "regression") & (F.col("model") == model)).select(
        TRIP_KEY, "label", "prediction"
    )
    pickup = dedupe_by_key(trips.select(TRIP_KEY, "PULocationID").where(F.col("PULocationID").isNotNull()))
    located = preds.join(pickup, TRIP_KEY, "inner")
    joined = lookup_join(located, zones_by_int_key(zones).select("LocationID", "Zone"), "PULocationID", "LocationID")
    err = F.col("prediction") - F.col("label")
    return joined.groupBy("LocationID", "Zone").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")
    )


PICKUP_ZONE_ERROR_SQL = f"""
WITH t AS ({DISTINCT_TRIPS_SQL})
SELECT CAST(z.LocationID AS INTEGER) AS LocationID, z.Zone, count(*) AS rows,
       avg(abs(s.label - s.prediction)) AS mae, avg(s.prediction - s.label) AS bias
FROM scored_trips s
JOIN t ON s.trip_id = t.trip_id
JOIN zone_lookup z ON t.PULocationID = CAST(z.LocationID AS INTEGER)
WHERE s.task = 'regression' AND s.model = 'GBTRegressor'
GROUP BY 1, 2
"""


def fare_band_labels(trips: DataFrame) -> DataFrame:
    """trip_id, fare_amount and fare_class of every cleaned trip (repeats kept)."""
    return clean_trips(trips).select(TRIP_KEY, "fare_amount", fare_band("fare_amount").alias("fare_class"))


FARE_BAND_SQL = f"""
WITH cleaned AS ({CLEANED_TRIPS_SQL})
SELECT trip_id, fare_amount,
       CAST(CASE WHEN fare_amount >= 40 THEN 2 WHEN fare_amount >= 15 THEN 1 ELSE 0 END AS INTEGER) AS fare_class
FROM cleaned
"""


def fare_band_counts(trips: DataFrame) -> DataFrame:
    """Cleaned trips per fare band and how many sit exactly on the band's lower edge."""
    banded = fare_band_labels(trips)
    edge = fare_band_lower_edge(F.col("fare_class"))
    return banded.groupBy("fare_class").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(edge.isNotNull() & (F.col("fare_amount") == edge)).alias("on_edge"),
    )


FARE_BAND_COUNTS_SQL = f"""
WITH b AS ({FARE_BAND_SQL})
SELECT fare_class, count(*) AS trips,
       count(*) FILTER (WHERE (fare_class = 1 AND fare_amount = 15) OR (fare_class = 2 AND fare_amount = 40)) AS on_edge
FROM b GROUP BY fare_class
"""


def per_person_cost_rows(trips: DataFrame) -> DataFrame:
    """trip_id and the per-person cost `result` of every raw trip."""
    return trips.select(TRIP_KEY, per_person_cost().alias("result"))


PER_PERSON_COST_SQL = """
SELECT trip_id,
       CASE WHEN NOT (isfinite(fare_amount) OR isinf(fare_amount)) OR NOT (isfinite(tip_amount) OR isinf(tip_amount)) OR passenger_count + 1 = 0 THEN NULL
            ELSE (fare_amount + tip_amount) * 1.5 / (passenger_count + 1) END AS result
FROM trip_records
"""


def mean_fare_by_passenger_count(trips: DataFrame) -> DataFrame:
    """Mean fare per passenger count over raw trips; NULL passenger counts form their own group."""
    return group_mean(trips, ["passenger_count"], "fare_amount", alias="mean_fare_amount")


MEAN_FARE_BY_PASSENGER_COUNT_SQL = """
SELECT passenger_count, avg(CASE WHEN (isfinite(fare_amount) OR isinf(fare_amount)) THEN fare_amount END) AS mean_fare_amount
FROM trip_records GROUP BY passenger_count
"""

PREVIEW_COLUMNS = (TRIP_KEY, "tpep_pickup_datetime", "passenger_count", "trip_distance", "PULocationID", "fare_amount")


def first_trips_preview(trips: DataFrame, n: int = 5) -> DataFrame:
    """The `n` trips with the smallest trip_id, ascending."""
    return head_rows(trips.select(*PREVIEW_COLUMNS), [TRIP_KEY], n)


FIRST_TRIPS_PREVIEW_SQL = """
SELECT trip_id, tpep_pickup_datetime, passenger_count, trip_distance, PULocationID, fare_amount
FROM trip_records ORDER BY trip_id LIMIT 5
"""


def last_trips_preview(trips: DataFrame, n: int = 5) -> DataFrame:
    """The `n` cleaned trips with the largest trip_id, listed ascending."""
    return tail_rows(clean_trips(trips), [TRIP_KEY], n).select(TRIP_KEY, *MODEL_COLUMNS)


LAST_TRIPS_PREVIEW_SQL = f"""
SELECT * FROM (({CLEANED_TRIPS_SQL}) ORDER BY trip_id DESC LIMIT 5) ORDER BY trip_id
"""
