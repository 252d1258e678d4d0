"""Structured Streaming jobs over monthly trip files as they arrive.

Every job reads new files of a folder with a declared schema, processes them
in micro-batches and keeps its progress in a checkpoint folder, so a stopped
job restarts where it left off and a rerun with no new files changes nothing.
Jobs run with `Trigger.AvailableNow`: each run processes every file present
and stops, which suits files that land once a month; the same code runs
continuously with a processing-time trigger.

Two sinks are used:

* the Parquet file sink (append mode), whose commit log makes appends
  exactly-once;
* folders per micro-batch: each batch is written to `batch_id=<n>` with
  overwrite, so replaying it after a failure rewrites the same rows. Summaries
  stored this way are folded together as they grow in number (`summaries`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meterflow.functions.columns import in_calendar_year
from meterflow.operators.aggregates import partial_sums
from meterflow.operators.cleaning import clean_trips, validate_trips
from meterflow.operators.rows import dedupe_by_key
from meterflow.sources.tables import TRIP_KEY, TRIP_SCHEMA
from meterflow.streaming.summaries import FOLD_EVERY, summary_stream

# A month may be delivered long after newer ones, with its old file time. By
# default Spark passes over files a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"
REPORT_YEAR = 2025
BATCH_BYTES = 1 << 30


def file_stream(
    spark: SparkSession, source: str, schema: StructType = TRIP_SCHEMA, files_per_batch: int | None = 1
) -> DataFrame:
    """A stream of the Parquet files at `source` (a folder or glob), oldest first, with a declared schema.

    Without `files_per_batch` a batch takes files up to BATCH_BYTES.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("latestFirst", False)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source)
    )


def append_to_table(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append the stream to a Parquet table (exactly-once) and process all available input."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()


def clean_trip_stream(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Clean new trip files and append surviving rows to the cleaned table; returns the table."""
    append_to_table(clean_trips(file_stream(spark, source, files_per_batch=files_per_batch)), table, checkpoint)
    return spark.read.parquet(table)


def ingest_trip_files(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    schema: StructType = TRIP_SCHEMA,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load every not-yet-loaded trip file into the trip table exactly once; returns the table.

    The checkpoint records which files each batch loaded; the sink's commit
    log records which batches landed. A restart after a stop mid-file replays
    that batch into the same commit slot, and files already loaded are never
    read again.
    """
    append_to_table(file_stream(spark, source, schema, files_per_batch), table, checkpoint)
    return spark.read.parquet(table)


def dedupe_trip_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Emit each trip record once, even when its copy comes in a later batch; returns the table.

    Copies of a record carry the same delivery month, whenever they arrive. A
    batch drops repeats within itself and then the ids that earlier batches
    wrote for its months, so months may come late, out of order or in parts.
    Each batch writes `batch_id=<n>`, split by month; a replay overwrites only
    its own rows, and only the batch's months are read back. By default a batch
    is limited by size, not by files: a month in many small files would
    otherwise be read back once for each of them.
    """
    written = StructType([*TRIP_SCHEMA.fields, StructField("batch_id", LongType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = dedupe_by_key(batch)
        if batch_id > 0:
            months = [r[0] for r in batch.select("source_month").distinct().collect()]
            seen = spark.read.schema(written).parquet(table).where(F.col("source_month").isin(months) & (F.col("batch_id") < batch_id))
            new = new.join(seen.select(TRIP_KEY), TRIP_KEY, "left_anti")
        new.write.mode("overwrite").partitionBy("source_month").parquet(os.path.join(table, f"batch_id={batch_id}"))

    query = (
        file_stream(spark, source, files_per_batch=files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(written).parquet(table).select(*TRIP_SCHEMA.names)


def quality_split_stream(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Append valid trips to the model table and rejected ones, with their reason, to the quarantine.

    Returns one row per trip received: trip_id, valid and reason. A batch
    writes its own folder in both tables; the checkpoint names the files of an
    unfinished batch, so a restart rewrites both folders from the same rows and
    each row stays in exactly one table.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        rejected = validate_trips(batch).where(~F.col("valid")).drop("valid")
        for rows, path in ((clean_trips(batch), table), (rejected, quarantine)):
            rows.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    query = (
        file_stream(spark, source, files_per_batch=files_per_batch)
        .writeStream.foreachBatch(split)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    valid = spark.read.parquet(table).select(TRIP_KEY, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    return valid.unionByName(spark.read.parquet(quarantine).select(TRIP_KEY, F.lit(False).alias("valid"), "reason"))


def zone_fare_mean_stream(spark: SparkSession, source: str, log: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep trips and mean fare per pickup zone over the cleaned trip stream; returns the current result."""

    def by_zone(batch: DataFrame) -> DataFrame:
        return clean_trips(batch).groupBy("PULocationID").agg(
            F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum")
        )

    stream = file_stream(spark, source, files_per_batch=files_per_batch)
    totals = summary_stream(stream, log, checkpoint, by_zone, ["PULocationID"])
    return totals.select("PULocationID", "trips", (F.col("fare_sum") / F.col("trips")).alias("mean_fare_amount"))


def hourly_pickup_stream(
    spark: SparkSession, source: str, log: str, checkpoint: str, files_per_batch: int = 1, year: int = REPORT_YEAR
) -> DataFrame:
    """Trips per clock hour of pickup over the year's pickups; returns the current counts.

    Each batch's counts are added to those stored before, so a pickup counts
    however late it is delivered, and what is stored stays below the hours of a year.
    """

    def by_hour(batch: DataFrame) -> DataFrame:
        hourly = batch.where(in_calendar_year("tpep_pickup_datetime", year)).groupBy(F.window("tpep_pickup_datetime", "1 hour"))
        return hourly.agg(F.count(F.lit(1)).alias("trips")).select(F.col("window.start").alias("hour_start"), "trips")

    stream = file_stream(spark, source, files_per_batch=files_per_batch)
    return summary_stream(stream, log, checkpoint, by_hour, ["hour_start"])


def fare_summary_stream(
    spark: SparkSession, source: str, log: str, checkpoint: str, files_per_batch: int = 1, fold_every: int = FOLD_EVERY
) -> DataFrame:
    """Add each batch's fare sums by (file month, passenger count) to those stored; returns them merged.

    One row per passenger count: months (files it occurs in), fare_count (fares
    that are present), fare_sum (0 without any) and mean_fare_amount (NULL
    without any). The merged result is exact for any batching.
    """
    keys = ["source_month", "passenger_count"]
    stream = file_stream(spark, source, files_per_batch=files_per_batch)
    stored = summary_stream(stream, log, checkpoint, lambda batch: partial_sums(batch, keys, "fare_amount"), keys, fold_every)
    merged = stored.groupBy("passenger_count").agg(
        F.count_distinct("source_month").alias("months"),
        F.sum("fare_count").alias("fare_count"),
        F.coalesce(F.sum("fare_sum"), F.lit(0.0)).alias("fare_sum"),
    )
    return merged.withColumn("mean_fare_amount", F.try_divide("fare_sum", F.col("fare_count").cast("double")))


def monthly_partial_sum_stream(
    spark: SparkSession, source: str, log: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep fare sums and means per passenger count current as monthly files arrive."""
    merged = fare_summary_stream(spark, source, log, checkpoint, files_per_batch)
    return merged.select("passenger_count", "fare_sum", "fare_count", "mean_fare_amount")
