"""Hold-out metrics as aggregates over (label, prediction) rows.

Regression metrics come from one aggregate per group. Classification metrics
come from one confusion table per group (`groupBy(group, label, prediction)`),
which has at most groups x classes^2 rows, so everything after it is tiny.
Every group column list may be empty, giving one row for the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    df: DataFrame, group: Sequence[str] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """rows, mae, mse, rmse and r2 per group.

    r2 = 1 - SSE / SST. When the label is constant (SST = 0) r2 is 1 for a
    perfect fit, else 0; below two rows it is NULL. It can be negative.
    """
    err = F.col(label) - F.col(prediction)
    stats = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    sst = F.col("_var") * F.col("rows")
    r2 = (
        F.when(F.col("rows") < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_sse") / sst)
    )
    return stats.select(*group, "rows", "mae", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def confusion_matrix(
    df: DataFrame, group: Sequence[str] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Rows per (group, label, prediction) pair that occurs."""
    return df.groupBy(*group, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def per_class_metrics(
    df: DataFrame, group: Sequence[str] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Per group and class seen as a label or a prediction: support, predicted, precision, recall, f1.

    precision = tp / predicted, recall = tp / support, f1 = 2 tp / (predicted + support),
    each 0 when its denominator is 0 (a class that is only predicted has recall 0).
    """
    cm = confusion_matrix(df, group, label, prediction)
    as_label = cm.groupBy(*group, F.col("label").alias("fare_class")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("tp"),
    )
    as_pred = cm.groupBy(*group, F.col("prediction").alias("fare_class")).agg(F.sum("rows").alias("predicted"))
    joined = as_label.join(as_pred, [*group, "fare_class"], "full_outer").fillna(0, ["support", "tp", "predicted"])

    def ratio(num: str, den: Column) -> Column:
        return F.when(den == 0, F.lit(0.0)).otherwise(F.col(num) / den)

    return joined.select(
        *group,
        "fare_class",
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("tp").cast("bigint").alias("tp"),
        ratio("tp", F.col("predicted")).alias("precision"),
        ratio("tp", F.col("support")).alias("recall"),
        F.when(F.col("predicted") + F.col("support") == 0, F.lit(0.0))
        .otherwise(F.lit(2.0) * F.col("tp") / (F.col("predicted") + F.col("support")))
        .alias("f1"),
    )


def classification_metrics(
    df: DataFrame, group: Sequence[str] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """accuracy with weighted and macro precision, recall and F1 per group.

    Weighted averages weight each class by its support; macro averages are
    plain means over the classes seen as a label or a prediction. macro F1 is
    the mean of per-class F1, not the harmonic mean of macro precision and recall.
    """
    pc = per_class_metrics(df, group, label, prediction)
    total = F.sum("support")
    return pc.groupBy(*group).agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision_weighted"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall_weighted"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1_weighted"),
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        F.avg("f1").alias("f1_macro"),
    )


WEIGHTED = ("accuracy", "precision_weighted", "recall_weighted", "f1_weighted")
MACRO = ("accuracy", "precision_macro", "recall_macro", "f1_macro")
REGRESSION = ("mae", "mse", "rmse", "r2")
