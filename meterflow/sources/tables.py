"""Where the trip tables live and what they look like.

A *table folder* holds one Parquet dataset per table, named `<table>.parquet`.
The declared schemas let file streams and incremental loads read new files
without inferring types from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRIP_RECORDS = "trip_records"
LEGACY_TRIP_RECORDS = "legacy_trip_records"
ZONE_LOOKUP = "zone_lookup"
SCORED_TRIPS = "scored_trips"
RUN_TIMINGS = "run_timings"

# Columns of the current monthly trip file layout, in stored order.
_TRIP_COLUMNS = (
    ("trip_id", LongType()),
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("Airport_fee", DoubleType()),
    ("cbd_congestion_fee", DoubleType()),
    ("source_month", StringType()),
)
TRIP_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in _TRIP_COLUMNS])

# The five model features, in the order they are packed into a vector, and the target.
FEATURES = ("trip_distance", "passenger_count", "PULocationID", "DOLocationID", "payment_type")
TARGET = "fare_amount"
MODEL_COLUMNS = FEATURES + (TARGET,)
TRIP_KEY = "trip_id"


def table_path(root: str, name: str) -> str:
    """Location of table `name` in the table folder `root`."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table of the folder with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRIP_RECORDS)


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ZONE_LOOKUP)
