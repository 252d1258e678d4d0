"""Additive summaries that a stream stores batch by batch, folded so that readers open only a few.

A summary log is a folder that holds

* `batch_id=<n>`: the summary of micro-batch n, overwritten when the batch is replayed;
* `folded_to=<n>`: the summaries of batches 0 to n added up.

Readers take the newest finished fold and the batches after it, at most
`FOLD_EVERY` + 1 folders however many files have come. A folder counts once its
write has finished, so a stop midway through a fold only means that readers use
the fold before it until the batch is replayed. Folding never removes anything;
folders that a finished fold covers are not read again and may be deleted by
whoever keeps the storage.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.storage import finished_folders

FOLD_EVERY = 8


def added_up(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with the sum of every other column."""
    values = [c for c in summaries.columns if c not in keys]
    return summaries.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def _numbers(spark: SparkSession, log: str, kind: str) -> list[int]:
    return [int(folder.rsplit("=", 1)[1]) for folder in finished_folders(spark, os.path.join(log, f"{kind}=*"))]


def folders_to_read(spark: SparkSession, log: str, fold_to: int | None = None) -> list[str]:
    """The folders that together hold every batch once; with `fold_to`, those that the fold up to that batch adds up."""
    folds = [n for n in _numbers(spark, log, "folded_to") if fold_to is None or n < fold_to]
    start = max(folds, default=-1)
    batches = sorted(n for n in _numbers(spark, log, "batch_id") if n > start and (fold_to is None or n <= fold_to))
    return [os.path.join(log, f"folded_to={start}")] * bool(folds) + [os.path.join(log, f"batch_id={n}") for n in batches]


def fold(spark: SparkSession, log: str, keys: Sequence[str], to: int) -> None:
    """Add up the summaries of batches 0 to `to`. Doing it again gives the same fold."""
    parts = spark.read.parquet(*folders_to_read(spark, log, fold_to=to))
    added_up(parts, keys).write.mode("overwrite").parquet(os.path.join(log, f"folded_to={to}"))


def summary_stream(
    stream: DataFrame, log: str, checkpoint: str, summarise: Callable[[DataFrame], DataFrame], keys: Sequence[str], fold_every: int = FOLD_EVERY
) -> DataFrame:
    """Store `summarise(batch)` for all available input, folding as it comes and once at the end; returns the totals per key."""
    spark = stream.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(os.path.join(log, f"batch_id={batch_id}"))
        if (batch_id + 1) % fold_every == 0:
            fold(batch.sparkSession, log, keys, batch_id)

    query = (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if len(folders_to_read(spark, log)) > 1:
        fold(spark, log, keys, max(_numbers(spark, log, "batch_id")))
    return added_up(spark.read.parquet(*folders_to_read(spark, log)), keys)
