"""Lookup joins of the trip fact table to small dimension tables.

A dimension is broadcast only after its row count has been checked against a
bound; above the bound the join is left to Spark's shuffle joins (with adaptive
execution splitting skewed keys). Trip keys are heavily skewed (one pickup zone
holds about a tenth of all rows), so a shuffle join on the zone key would put
that zone in one task; the broadcast keeps the fact side where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import cast_like

# Largest dimension (in rows) that is broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when `df` has no more than `max_rows` rows; reads at most max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`dim` marked for broadcast when its size is proven small, else unchanged."""
    return F.broadcast(dim) if has_at_most(dim, max_rows) else dim


def align_key(dim: DataFrame, dim_key: str, fact: DataFrame, fact_key: str) -> DataFrame:
    """Cast the dimension key to the fact key's type; other columns are unchanged.

    Under ANSI mode a key that cannot be converted raises instead of becoming NULL.
    """
    return dim.withColumn(dim_key, cast_like(dim_key, fact, fact_key))


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Equi-join `fact.fact_key = dim.dim_key` after aligning the key types.

    Both keys are kept; NULL keys never match; duplicate dimension keys
    multiply fact rows, as in SQL.
    """
    aligned = align_key(dim, dim_key, fact, fact_key)
    small = bounded_broadcast(aligned, max_broadcast_rows)
    return fact.join(small, fact[fact_key] == small[dim_key], how)


def join_count(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> int:
    """Number of rows of the inner lookup join."""
    return lookup_join(fact, dim, fact_key, dim_key).count()
