"""Descriptions of a table: its columns and how its rows are spread over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), column, type (SQL name), n_rows, n_columns.

    The schema comes from the plan; the only data pass is one row count.
    """
    fields = df.schema.fields
    columns = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
            )
            for i, f in enumerate(fields, start=1)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(columns), "n_rows", F.lit(len(fields)).alias("n_columns"))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of `df` as Spark reads it: partition_id and rows."""
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
