"""Regression and classification metrics on fixed predictions, and against MLlib's evaluators."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from meterflow.operators.metrics import classification_metrics, per_class_metrics, regression_metrics
from meterflow.plans import prediction_metrics
from tests.conftest import duck_tables, rows_of, table_folders


def frame(spark, pairs):
    return spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")


def test_regression_metrics_on_fixed_rows(spark):
    m = regression_metrics(frame(spark, [(1, 2), (2, 2), (3, 2), (6, 4)])).first()
    assert (m["mae"], m["mse"], m["rmse"], m["r2"]) == pytest.approx((1.0, 1.5, 1.224745, 0.571429), abs=1e-6)


def test_r2_of_a_constant_label(spark):
    assert regression_metrics(frame(spark, [(1, 1), (1, 1)])).first()["r2"] == 1.0
    assert regression_metrics(frame(spark, [(1, 1), (1, 2)])).first()["r2"] == 0.0
    assert regression_metrics(frame(spark, [(1, 3)])).first()["r2"] is None


def test_weighted_and_macro_averages(spark):
    m = classification_metrics(frame(spark, [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)])).first()
    got = [m[k] for k in ("accuracy", "precision_weighted", "recall_weighted", "f1_weighted",
                          "precision_macro", "recall_macro", "f1_macro")]
    assert got == pytest.approx([0.5, 0.444444, 0.5, 0.466667, 0.333333, 0.388889, 0.355556], abs=1e-6)


def test_a_class_that_is_only_predicted(spark):
    df = frame(spark, [(0, 0), (0, 1)])
    m = classification_metrics(df).first()
    assert (m["precision_macro"], m["recall_macro"], m["f1_macro"]) == pytest.approx((0.5, 0.25, 0.333333), abs=1e-6)
    only_predicted = [r for r in per_class_metrics(df).collect() if r["fare_class"] == 1][0]
    assert only_predicted["support"] == 0 and only_predicted["recall"] == 0.0


def test_metrics_agree_with_mllib_evaluators(spark, sf001):
    scored = spark.read.parquet(os.path.join(sf001, "scored_trips.parquet"))
    reg = scored.where("model = 'GBTRegressor'")
    ours = regression_metrics(reg).first()
    for name in ("mae", "mse", "rmse", "r2"):
        assert ours[name] == pytest.approx(RegressionEvaluator(metricName=name).evaluate(reg), rel=1e-9)
    cls = scored.where("model = 'LogisticRegression'")
    ours = classification_metrics(cls).first()
    for ours_name, mllib_name in (("accuracy", "accuracy"), ("precision_weighted", "weightedPrecision"),
                                  ("recall_weighted", "weightedRecall"), ("f1_weighted", "f1")):
        assert ours[ours_name] == pytest.approx(MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(cls), rel=1e-9)


@pytest.mark.parametrize(
    "job, sql",
    [
        (prediction_metrics.regression_metrics, prediction_metrics.REGRESSION_METRICS_SQL),
        (prediction_metrics.classification_metrics_weighted, prediction_metrics.CLASSIFICATION_METRICS_WEIGHTED_SQL),
        (prediction_metrics.classification_metrics_macro, prediction_metrics.CLASSIFICATION_METRICS_MACRO_SQL),
        (prediction_metrics.confusion_matrix, prediction_metrics.CONFUSION_MATRIX_SQL),
        (prediction_metrics.per_class_metrics, prediction_metrics.PER_CLASS_METRICS_SQL),
        (prediction_metrics.regression_error_by_fare_band, prediction_metrics.REGRESSION_ERROR_BY_FARE_BAND_SQL),
    ],
)
def test_stored_prediction_metrics_match_sql(spark, data_root, job, sql):
    for root in table_folders(data_root):
        scored = spark.read.parquet(os.path.join(root, "scored_trips.parquet"))
        assert rows_of(job(scored).toPandas()) == rows_of(duck_tables(root).execute(sql).fetchdf())
