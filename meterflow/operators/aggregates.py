"""Counts, moments and grouped means over trip tables.

All of these are single aggregates that Spark computes in two phases (a
partial aggregate in every task, then a small merge), so a hot group such as
the busiest pickup zone never has to sit in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import is_floating, is_present, missing_safe


def row_count(df: DataFrame) -> DataFrame:
    """One row with `rows`, counting rows with missing values too."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row per column of `df`: `column` and `non_null`, NaN counted as missing.

    All counts come from one aggregate (one scan); the wide result row is then
    turned into a long table.
    """
    names = df.columns
    aliases = [f"c{i}" for i in range(len(names))]
    wide = df.agg(*[F.count_if(is_present(df, n)).alias(a) for n, a in zip(names, aliases)])
    pairs = [F.struct(F.lit(n).alias("column"), F.col(a).cast("bigint").alias("non_null")) for n, a in zip(names, aliases)]
    return wide.select(F.inline(F.array(*pairs)))


def sample_stddev(df: DataFrame, column: str) -> DataFrame:
    """Sample standard deviation (n - 1) of `column`, skipping NULL and NaN; NULL below two values."""
    return df.agg(F.stddev_samp(missing_safe(df, column)).alias(f"stddev_{column}"))


def group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    alias: str | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Mean of `value` per group of `keys`, NaN skipped. A NULL key is its own group unless dropped."""
    src = df.dropna(subset=list(keys)) if drop_null_keys else df
    return src.groupBy(*keys).agg(F.avg(missing_safe(df, value)).alias(alias or f"mean_{value}"))


def partial_sums(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "fare") -> DataFrame:
    """Per-group `<prefix>_sum` and `<prefix>_count` (present values) of `value` for one slice of the data.

    Stored summaries of this shape can be merged later (see `merge_partial_means`)
    without rescanning the rows.
    """
    v = missing_safe(df, value)
    return df.groupBy(*keys).agg(F.sum(v).alias(f"{prefix}_sum"), F.count(v).alias(f"{prefix}_count"))


def merge_partial_means(
    partials: DataFrame,
    keys: Sequence[str],
    sum_col: str,
    count_col: str,
    alias: str,
) -> DataFrame:
    """Exact means from stored partial sums: total sum over total count, never a mean of means.

    NULL when a group's total count is 0.
    """
    return partials.groupBy(*keys).agg(
        F.try_divide(F.sum(sum_col), F.sum(count_col).cast("double")).alias(alias)
    )


def sum_defined(c: Column) -> Column:
    """Sum of an expression over the rows where it is defined (neither NULL nor NaN)."""
    return F.sum(F.nanvl(c, F.lit(None).cast("double")))
