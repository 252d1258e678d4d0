"""Small trip tables made up for the tests, with the awkward rows real feeds carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDGE_SCHEMA = (
    "trip_id bigint, trip_distance double, passenger_count bigint, PULocationID int, DOLocationID int, "
    "payment_type bigint, fare_amount double, tip_amount double"
)

NAN = float("nan")

# id, distance, passengers, pickup zone, dropoff zone, payment, fare, tip
EDGE_ROWS = [
    (1, 1.0, 1, 1, 1, 1, 14.75, 1.25),   # survives cleaning, band 0
    (2, 2.0, 1, 2, 1, 1, 15.0, 0.0),     # fare exactly on the first edge: band 1
    (3, 3.0, 2, 2, 1, 1, 40.0, 2.0),     # fare exactly on the second edge: band 2
    (4, 0.0, 2, 1, 1, 1, 10.0, 0.0),     # zero distance
    (5, 4.0, 0, 999, 1, 1, 20.0, 0.0),   # zero passengers, unknown zone
    (6, 5.0, None, None, 1, 1, 30.0, 0.0),  # missing passengers and zone
    (7, NAN, 1, 1, 1, 1, 5.25, 0.0),     # NaN distance
    (8, 6.0, -1, 1, 1, 1, 8.0, 0.0),     # passenger count -1: zero divisor
    (9, 7.0, 1, 1, 1, 1, -5.0, 0.0),     # refund: negative fare
    (10, 8.0, 2, 2, 1, 1, 39.75, None),  # missing tip only
]


def edge_trips(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
