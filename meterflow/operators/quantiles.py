"""Approximate and exact quantiles per group.

Approximate quantiles use Spark's mergeable quantile sketch
(`percentile_approx`), so a hot group is summarised in every task before the
merge. The exact median reuses that sketch to bracket the middle ranks: the
rows inside the bracket are counted per distinct value, and everything below it
is just counted. Only the distinct values of the bracket are put in order, so a
value that most of a group repeats is one row there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.joins import bounded_broadcast
from meterflow.storage import shared_dir

# Relative rank error of the sketches: 1 / SKETCH_ACCURACY of the group size.
SKETCH_ACCURACY = 10_000


def approx_quantiles(
    df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Group size `rows` and an array `quantiles` (one value per prob) per group."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, list(probs), accuracy).alias("quantiles"),
    )


def exact_median(
    df: DataFrame, group: Sequence[str], value: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Exact median of `value` per group (mean of the two middle values for an even count).

    Returns the group columns, `n` (values counted, NULL and NaN skipped) and
    `median`. Works in three passes over the data, none of which gathers a
    whole group: (1) count and sketch a bracket around the middle ranks,
    (2) count values below the bracket, (3) count each distinct value inside it
    and find those that the middle ranks fall on.
    """
    g = list(group) or ["_all"]
    v = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    if not group:
        v = v.withColumn("_all", F.lit(0))
    # Every pass reads these few columns, whatever it took to compute them.
    shared_dir(df.sparkSession)
    v = v.checkpoint()
    margin = 3.0 / accuracy
    brackets = v.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    # The middle ranks (1-based); they are equal for an odd count. One row per group,
    # checkpointed so the size check and the joins below do not rescan the input.
    brackets = brackets.select(
        *g,
        "n",
        F.floor((F.col("n") + 1) / 2).cast("bigint").alias("_k1"),
        F.floor(F.col("n") / 2 + 1).cast("bigint").alias("_k2"),
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
        "_min",
        "_max",
    ).checkpoint()
    # The size check bounds what is broadcast.
    placed = (
        v.join(bounded_broadcast(brackets), g, "inner")
        .groupBy(*g)
        .agg(
            F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
            F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"),
        )
    )
    # If a sketch ever misses the middle ranks, that group falls back to its full range.
    ok = (F.col("_below") < F.col("_k1")) & (F.col("_upto") >= F.col("_k2"))
    final = brackets.join(placed, g, "inner").select(
        *g,
        "n",
        "_k1",
        "_k2",
        F.when(ok, F.col("_lo")).otherwise(F.col("_min")).alias("_lo"),
        F.when(ok, F.col("_hi")).otherwise(F.col("_max")).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    ).checkpoint()
    inside = v.join(bounded_broadcast(final), g, "inner").where(
        (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    )
    counted = inside.groupBy(*g, "n", "_k1", "_k2", "_below", "_v").agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.col("_below") + F.sum("_rows").over(Window.partitionBy(*g).orderBy("_v"))
    ranked = counted.withColumn("_upto", upto)
    # How many of the two middle ranks fall on the value.
    hits = sum(F.col(k).between(F.col("_upto") - F.col("_rows") + 1, F.col("_upto")).cast("int") for k in ("_k1", "_k2"))
    middle = ranked.withColumn("_hits", hits).where("_hits > 0")
    return middle.groupBy(*g, "n").agg((F.sum(F.col("_v") * F.col("_hits")) / 2).alias("median")).drop(*([] if group else ["_all"]))
