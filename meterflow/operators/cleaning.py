"""Projection, missing-value and validity filters that turn raw trips into model rows.

The order matters and follows the workload: project first, then drop missing
values, then keep positive amounts. Projecting first means a NULL in a column
the model never uses cannot drop a trip.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import is_present
from meterflow.sources.tables import MODEL_COLUMNS, TRIP_KEY

# Columns that must be strictly above zero for a trip to be usable.
POSITIVE_COLUMNS = ("fare_amount", "trip_distance", "passenger_count")


def project(df: DataFrame, columns: Sequence[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Keep `columns` in the given order, optionally renaming some of them."""
    renames = renames or {}
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop a row when any of `columns` (all by default) is NULL or NaN."""
    return df.dropna(how="any", subset=list(columns) if columns is not None else None)


def positive(df: DataFrame, columns: Sequence[str] = POSITIVE_COLUMNS) -> Column:
    """All `columns` strictly above zero; NaN counts as not positive.

    Written as `c > 0 AND NOT isnan(c)` so the comparison is still pushed down
    to the Parquet reader.
    """
    return reduce(lambda a, b: a & b, [(F.col(c) > 0) & is_present(df, c) for c in columns])


def filter_positive(df: DataFrame, columns: Sequence[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Keep rows where every one of `columns` is strictly above zero."""
    return df.where(positive(df, columns))


def complete(df: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [is_present(df, c) for c in columns])


def clean_trips(
    df: DataFrame,
    keep: Sequence[str] = (TRIP_KEY,),
    columns: Sequence[str] = MODEL_COLUMNS,
    positive_columns: Sequence[str] = POSITIVE_COLUMNS,
) -> DataFrame:
    """The cleaned model table: `keep` columns plus the model columns of complete, positive trips.

    Projection, then missing-value removal (over the model columns only, so a
    NULL key column never drops a row), then the positivity filter. Repeated
    rows stay repeated. Cleaning cleaned rows changes nothing.
    """
    kept = [c for c in keep if c not in columns]
    projected = project(df, list(kept) + list(columns))
    return filter_positive(drop_missing(projected, columns), positive_columns)


def validate_trips(
    df: DataFrame,
    keep: Sequence[str] = (TRIP_KEY,),
    columns: Sequence[str] = MODEL_COLUMNS,
    positive_columns: Sequence[str] = POSITIVE_COLUMNS,
) -> DataFrame:
    """Every input row with `valid` and, for rejected rows, a `reason`.

    reason is 'missing' when a model column is NULL or NaN, else 'non_positive'
    when a positive column is zero or below; NULL for valid rows. The valid rows
    are exactly those `clean_trips` keeps.
    """
    is_complete = complete(df, columns)
    is_positive = reduce(lambda a, b: a & b, [F.col(c) > 0 for c in positive_columns])
    reason = F.when(~is_complete, F.lit("missing")).when(~is_positive, F.lit("non_positive"))
    return df.select(*keep, *columns, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())
