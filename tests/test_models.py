"""Fare models on sf0.01: quality floors, exact hold-out sizes and the L2 optimum by its gradient."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.functions.columns import fare_band
from meterflow.operators.cleaning import clean_trips
from meterflow.operators.models import binned_rows, feature_bins, gbt_regressor
from meterflow.operators.splits import holdout_size
from meterflow.plans import experiments
from meterflow.sources.tables import FEATURES


@pytest.fixture(scope="module")
def trips(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))


def r2(df):
    p = df.toPandas()
    return 1 - ((p.label - p.prediction) ** 2).sum() / ((p.label - p.label.mean()) ** 2).sum(), p


def test_regression_experiment_meets_the_floor(trips):
    row = experiments.regression_experiment(trips).first()
    assert row["model"] == "GBTRegressor" and row["train_time"] > 0
    assert row["r2"] >= 0.55 and row["mse"] == pytest.approx(row["rmse"] ** 2)


def test_boosted_predictions_short_and_long(trips):
    short_r2, short = r2(experiments.gbt_fare_predictions(trips))
    assert short_r2 >= 0.55 and np.isfinite(short.prediction).all()
    train, _ = experiments.keyed_sets(clean_trips(trips))
    assert short.prediction.between(*train.agg(F.min("fare_amount"), F.max("fare_amount")).first()).all()
    long_r2, long = r2(experiments.gbt_fare_predictions(trips, long=True))
    n = clean_trips(trips).select("trip_id").distinct().count()
    assert len(long) == long.trip_id.nunique() == holdout_size(n, 0.2)
    assert long_r2 >= 0.55
    # Compare on the same rows: refit the short preset's metric on the long preset's test ids.
    same = short[short.trip_id.isin(set(long.trip_id))]
    if len(same) > 100:
        same_r2 = 1 - ((same.label - same.prediction) ** 2).sum() / ((same.label - same.label.mean()) ** 2).sum()
        assert long_r2 >= same_r2 - 0.02


def test_classifiers_meet_the_floor(trips):
    weighted = experiments.classification_experiment(trips).first()
    assert weighted["accuracy"] >= 0.6 and weighted["recall_weighted"] == pytest.approx(weighted["accuracy"])
    macro = experiments.classification_experiment(trips, l2=True).first()
    assert macro["accuracy"] >= 0.6 and macro["model"] == "LogisticRegression_L2"


def test_l2_coefficients_are_the_optimum(spark, trips):
    coef = experiments.l2_logistic_coefficients(trips).toPandas()
    terms = ["intercept", *FEATURES]
    b = np.array([[coef[(coef.fare_class == k) & (coef.term == t)].coefficient.iloc[0] for t in terms] for k in range(3)])
    assert np.allclose(b.sum(axis=0), 0)
    data = clean_trips(trips).withColumn("y", fare_band("fare_amount")).select(*FEATURES, "y").toPandas()
    x = np.column_stack([np.ones(len(data))] + [data[f].astype(float) for f in FEATURES])
    y = np.eye(3)[data.y.values]
    z = x @ b.T
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    grad = (p - y).T @ x
    grad[:, 1:] += b[:, 1:]
    assert np.linalg.norm(grad) <= 1e-4 * len(data)


def test_model_report_writes_both_tasks(spark, trips, scratch):
    report = experiments.model_report(trips, os.path.join(scratch, "results.csv")).toPandas().set_index("task")
    assert set(report.index) == {"regression", "classification"}
    assert np.isnan(report.loc["regression", "accuracy"]) and np.isnan(report.loc["classification", "mae"])
    assert report.loc["regression", "r2"] >= 0.55 and report.loc["classification", "accuracy"] >= 0.6
    header = open([os.path.join(scratch, "results.csv", f) for f in os.listdir(os.path.join(scratch, "results.csv")) if f.endswith(".csv")][0]).readline()
    assert header.strip().split(",")[:3] == ["library", "task", "model"]


def test_band_predictions_beat_the_majority_band(trips):
    for l2 in (False, True):
        p = experiments.logistic_band_predictions(trips, l2=l2).toPandas()
        accuracy = (p.label == p.prediction).mean()
        majority = p.label.value_counts(normalize=True).max()
        assert accuracy >= 0.6 and accuracy > majority
        assert set(p.prediction.unique()) <= {0.0, 1.0, 2.0}
        if l2:
            assert p.trip_id.is_unique


def test_trees_over_joint_rows_equal_those_over_all_rows(trips):
    rows = experiments.boosting_input(trips).coalesce(1)
    estimator = gbt_regressor(max_iter=3, max_depth=3, max_bins=8)
    bins = feature_bins(rows, 8)
    joint, single = binned_rows(rows, bins), bins.transform(rows).withColumn("rows", F.lit(1.0))
    assert joint.agg(F.sum("rows")).first()[0] == rows.count() > 4 * joint.count()
    a, b = (estimator.fit(train.coalesce(1)).transform(single).agg(F.sum("prediction"), F.sum(F.col("prediction") * F.col("label"))).first() for train in (joint, single))
    assert np.allclose(a, b, rtol=1e-6)


def test_trees_split_features_by_order_not_by_sets_of_values(spark):
    rows = spark.range(2000).select(*[(F.col("id") * (i + 3) % 40 + 1).alias(c) for i, c in enumerate(FEATURES)], (F.col("id") * 7 % 60 + 3.0).alias("label"))
    trees = experiments.fit_fare_trees(gbt_regressor(max_iter=2, max_depth=3), rows).stages[-2]
    assert "<=" in trees.toDebugString and " in {" not in trees.toDebugString
