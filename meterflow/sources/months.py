"""The trip table stored by file month, and what happens when a month's file is issued again.

Each month is a partition of its own, so a reissued file rewrites one folder
and no other. Spark first writes the new files beside the table and moves them
into place when all are complete: a stop while rows are being written leaves
the table as it was, and a stop during the move is mended by loading the same
file again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.rows import dedupe_by_key
from meterflow.sources.files import write_parquet
from meterflow.sources.tables import TRIP_KEY, TRIP_SCHEMA

MONTH = "source_month"


def store_by_month(trips: DataFrame, table: str, mode: str = "error") -> DataFrame:
    """Write trips as a table partitioned by file month; returns the table."""
    write_parquet(trips, table, mode=mode, partition_by=[MONTH])
    return read_months(trips.sparkSession, table)


def read_months(spark: SparkSession, table: str) -> DataFrame:
    """The trip table of `store_by_month`; months are read as text, not as whatever type their names suggest."""
    return spark.read.schema(TRIP_SCHEMA).parquet(table)


def replace_month(reissued: DataFrame, table: str, month: str) -> DataFrame:
    """Make the table's rows of `month` exactly those of the reissued file; returns the table.

    Rows of other months stay as they are. Loading the same file again changes
    nothing. A file without rows empties its month. A file with rows of any
    other month is refused before anything is written.
    """
    spark = reissued.sparkSession
    rows = reissued.select(*TRIP_SCHEMA.names)
    of_month = F.col(MONTH).eqNullSafe(F.lit(month))
    found = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~of_month).alias("strays")).first()
    if found["strays"]:
        raise ValueError(f"{found['strays']} rows of the reissued file do not belong to {month}")
    if found["rows"]:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(table)
    else:
        rows.drop(MONTH).write.mode("overwrite").parquet(os.path.join(table, f"{MONTH}={month}"))
    return read_months(spark, table)


def record_changes(old: DataFrame, new: DataFrame, key: str = TRIP_KEY) -> DataFrame:
    """What changes when the file `new` replaces `old`: one row per record that only one has or that differs.

    change is 'added', 'withdrawn' or 'changed'; changed_columns lists the
    columns that differ, sorted, and is empty for the other two. NULL equals
    NULL and NaN equals NaN. Both files have the same columns; records that
    repeat a key within a file are copies and count once.
    """
    columns = sorted(c for c in old.columns if c != key)

    def records(df: DataFrame, side: str) -> DataFrame:
        return dedupe_by_key(df, [key]).select(key, F.struct(*columns).alias(side))

    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
    )
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("withdrawn"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    compared = records(old, "old").join(records(new, "new"), key, "full_outer")
    return compared.select(
        key,
        change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where(F.col("change").isNotNull())
