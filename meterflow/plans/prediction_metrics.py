"""Metrics of stored model predictions, per model.

Stored hold-out predictions (trip_id, model, task, label, prediction) are
scored without refitting anything: regression models by one aggregate,
classifiers through their confusion tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import fare_band
from meterflow.operators import metrics


def _task(scored: DataFrame, task: str) -> DataFrame:
    return scored.where(F.col("task") == task)


def regression_metrics(scored: DataFrame) -> DataFrame:
    """rows, mae, mse, rmse and r2 per regression model."""
    return metrics.regression_metrics(_task(scored, "regression"), ["model"])


REGRESSION_METRICS_SQL = """
SELECT model, count(*) AS rows, avg(abs(label - prediction)) AS mae,
       avg((label - prediction) * (label - prediction)) AS mse,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(label) = 0 THEN CASE WHEN sum((label - prediction) * (label - prediction)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((label - prediction) * (label - prediction)) / (var_pop(label) * count(*)) END AS r2
FROM scored_trips WHERE task = 'regression' GROUP BY model
"""


def classification_metrics_weighted(scored: DataFrame) -> DataFrame:
    """accuracy and support-weighted precision, recall and F1 per classifier."""
    return metrics.classification_metrics(_task(scored, "classification"), ["model"]).select("model", *metrics.WEIGHTED)


def classification_metrics_macro(scored: DataFrame) -> DataFrame:
    """accuracy and macro-averaged precision, recall and F1 per classifier."""
    return metrics.classification_metrics(_task(scored, "classification"), ["model"]).select("model", *metrics.MACRO)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Rows per classifier, true band and predicted band."""
    return metrics.confusion_matrix(_task(scored, "classification"), ["model"])


CONFUSION_MATRIX_SQL = """
SELECT model, label, prediction, count(*) AS rows
FROM scored_trips WHERE task = 'classification' GROUP BY 1, 2, 3
"""


def per_class_metrics(scored: DataFrame) -> DataFrame:
    """Per classifier and band: support, predicted, precision, recall and f1."""
    return metrics.per_class_metrics(_task(scored, "classification"), ["model"]).drop("tp")


PER_CLASS_METRICS_SQL = """
WITH s AS (SELECT model, label, prediction FROM scored_trips WHERE task = 'classification'),
classes AS (SELECT model, label AS fare_class FROM s UNION SELECT model, prediction FROM s),
c AS (
  SELECT k.model, k.fare_class,
    (SELECT count(*) FROM s WHERE s.model = k.model AND s.label = k.fare_class) AS support,
    (SELECT count(*) FROM s WHERE s.model = k.model AND s.prediction = k.fare_class) AS predicted,
    (SELECT count(*) FROM s WHERE s.model = k.model AND s.label = k.fare_class AND s.prediction = k.fare_class) AS tp
  FROM classes k
)
SELECT model, fare_class, support, predicted,
  CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
  CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
  CASE WHEN predicted + support = 0 THEN 0.0 ELSE 2.0 * tp / (predicted + support) END AS f1
FROM c
"""

CLASSIFICATION_METRICS_WEIGHTED_SQL = f"""
WITH p AS ({PER_CLASS_METRICS_SQL}),
t AS (SELECT model, label, prediction FROM scored_trips WHERE task = 'classification')
SELECT p.model,
  (SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM t WHERE t.model = p.model) AS accuracy,
  sum(precision * support) / sum(support) AS precision_weighted,
  sum(recall * support) / sum(support) AS recall_weighted,
  sum(f1 * support) / sum(support) AS f1_weighted
FROM p GROUP BY p.model
"""

CLASSIFICATION_METRICS_MACRO_SQL = f"""
WITH p AS ({PER_CLASS_METRICS_SQL}),
t AS (SELECT model, label, prediction FROM scored_trips WHERE task = 'classification')
SELECT p.model,
  (SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM t WHERE t.model = p.model) AS accuracy,
  avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro
FROM p GROUP BY p.model
"""


def regression_error_by_fare_band(scored: DataFrame) -> DataFrame:
    """Per regression model and true fare band: rows, mae and bias (mean prediction - label).

    Shows where a fare model errs: short cheap trips or long expensive ones.
    """
    reg = _task(scored, "regression").withColumn("fare_class", fare_band("label"))
    err = F.col("prediction") - F.col("label")
    return reg.groupBy("model", "fare_class").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")
    )


REGRESSION_ERROR_BY_FARE_BAND_SQL = """
SELECT model,
  CAST(CASE WHEN label >= 40 THEN 2 WHEN label >= 15 THEN 1 ELSE 0 END AS INTEGER) AS fare_class,
  count(*) AS rows, avg(abs(prediction - label)) AS mae, avg(prediction - label) AS bias
FROM scored_trips WHERE task = 'regression' GROUP BY 1, 2
"""
