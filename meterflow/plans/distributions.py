"""Distribution summaries: approximate quantiles and distinct counts, and monthly partial sums.

Quantiles use Spark's mergeable quantile sketch and distinct counts use
HyperLogLog++, so both are computed partially in every task; a zone holding
a tenth of all trips costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import fare_band, minutes_between
from meterflow.operators.aggregates import merge_partial_means, partial_sums
from meterflow.operators.cleaning import clean_trips
from meterflow.operators.quantiles import approx_quantiles
from meterflow.operators.rows import dedupe_by_key
from meterflow.sources.files import write_parquet
from meterflow.sources.tables import TRIP_KEY

DURATION_PROBS = (0.25, 0.5, 0.75, 0.99)
DECILES = tuple(round(0.1 * k, 1) for k in range(1, 10))
# Relative standard deviation of the distinct-count sketch: 1% keeps 95% of
# estimates within about 2% of the exact count.
DISTINCT_RSD = 0.01


def trip_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Per pickup zone: trips and approximate p25, p50, p75, p99 of duration in minutes.

    One row per trip_id; trips without a pickup zone or ending before they start are left out.
    """
    timed = trips.select(TRIP_KEY, "PULocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime").where(
        F.col("PULocationID").isNotNull() & (F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"))
    )
    minutes = dedupe_by_key(timed).select(
        "PULocationID", minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("minutes")
    )
    q = approx_quantiles(minutes, ["PULocationID"], "minutes", DURATION_PROBS)
    return q.select(
        "PULocationID",
        F.col("rows").alias("trips"),
        *[F.col("quantiles")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(DURATION_PROBS)],
    )


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Per fare band, payment type and decile q: the group's rows and its approximate q-quantile fare."""
    banded = clean_trips(trips).select("payment_type", "fare_amount", fare_band("fare_amount").alias("fare_class"))
    q = approx_quantiles(banded, ["fare_class", "payment_type"], "fare_amount", DECILES)
    deciles = F.arrays_zip(F.array(*[F.lit(d) for d in DECILES]).alias("q"), F.col("quantiles").alias("fare"))
    return q.select("fare_class", "payment_type", "rows", F.inline(deciles)).select(
        "fare_class", "payment_type", "q", "rows", "fare"
    )


def distinct_zone_pairs(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct dropoff zones per pickup zone, plus an overall row (PULocationID NULL).

    The overall row counts distinct (pickup, dropoff) pairs. A rollup computes
    both levels in one pass: within one pickup zone, distinct pairs are
    distinct dropoffs.
    """
    pairs = trips.select("PULocationID", "DOLocationID").where(F.col("PULocationID").isNotNull())
    return pairs.rollup("PULocationID").agg(
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).alias("distinct_dropoffs")
    )


def monthly_fare_partial_sums(trips: DataFrame) -> DataFrame:
    """Per file month and passenger count: fare_sum and fare_count (present fares)."""
    return partial_sums(trips, ["source_month", "passenger_count"], "fare_amount")


MONTHLY_FARE_PARTIAL_SUMS_SQL = """
SELECT source_month, passenger_count,
       sum(CASE WHEN (isfinite(fare_amount) OR isinf(fare_amount)) THEN fare_amount END) AS fare_sum,
       count(CASE WHEN (isfinite(fare_amount) OR isinf(fare_amount)) THEN fare_amount END) AS fare_count
FROM trip_records GROUP BY source_month, passenger_count
"""


def store_monthly_partial_sums(trips: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Write the monthly partial sums as a table partitioned by month; returns it read back.

    The read declares the written schema, so month folders are read as text
    rather than having a type guessed from their names.
    """
    sums = monthly_fare_partial_sums(trips)
    write_parquet(sums, out, mode=mode, partition_by=["source_month"])
    return trips.sparkSession.read.schema(sums.schema).parquet(out)


def merged_partial_means(partials: DataFrame) -> DataFrame:
    """Exact mean fare per passenger count from stored partial sums (total sum over total count)."""
    return merge_partial_means(partials, ["passenger_count"], "fare_sum", "fare_count", "mean_fare_amount")


MERGED_PARTIAL_MEANS_SQL = f"""
SELECT passenger_count, sum(fare_sum) / sum(fare_count) AS mean_fare_amount
FROM ({MONTHLY_FARE_PARTIAL_SUMS_SQL}) GROUP BY passenger_count
"""
