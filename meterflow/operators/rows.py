"""Row-level operators: removing repeated deliveries and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str] = ("trip_id",)) -> DataFrame:
    """One row per distinct key.

    Rows sharing a key are copies of one record, so which copy survives does
    not matter. Spark removes copies inside each task before the shuffle on the
    key, so only one copy per task crosses the network. Idempotent.
    """
    return df.dropDuplicates(list(keys))


def dealt_by_key(df: DataFrame, key: str = "trip_id", rows: int = 1_000_000) -> DataFrame:
    """df with equal keys in one partition and about `rows` rows in each, so that a task's memory doesn't grow with the table."""
    return df.repartition(max(1, -(-df.count() // rows)), key)


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first `n` rows by `order_by` ascending (a top-k per task, then a merge)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def tail_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The last `n` rows by `order_by`, listed in ascending order."""
    last = df.orderBy(*[F.col(c).desc_nulls_first() for c in order_by]).limit(n)
    return last.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
