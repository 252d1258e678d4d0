"""The fare model tuned, stored, applied to another year and explained, on sf0.01 and small made-up tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators.cleaning import clean_trips
from meterflow.operators.splits import key_hash
from meterflow.plans import experiments, fare_models
from meterflow.sources.tables import FEATURES
from tests.conftest import duck_tables, rows_of, table_folders


@pytest.fixture(scope="module")
def trips(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))


@pytest.fixture(scope="module")
def legacy(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "legacy_trip_records.parquet"))


def test_last_years_stored_model_scores_every_new_trip(spark, trips, legacy, scratch):
    model, out = f"{scratch}/model", f"{scratch}/scored"
    report = fare_models.score_new_year_fares(legacy, trips, model, out).toPandas()
    scored = spark.read.parquet(out).toPandas()
    assert len(scored) == report.trips.sum() == clean_trips(trips).count()
    known = clean_trips(legacy).agg(F.min("fare_amount"), F.max("fare_amount")).first()
    assert scored.prediction.between(*known).all()
    error = (scored.prediction - scored.label).abs()
    assert error.mean() <= 0.7 * (scored.label - scored.label.mean()).abs().mean()
    assert np.allclose(report.sort_values("source_month").mae, error.groupby(scored.source_month).mean())
    again = fare_models.score_fares(trips, model, f"{scratch}/again").toPandas()
    assert rows_of(again) == rows_of(scored)


def test_drift_matches_sql(spark, data_root):
    for root in table_folders(data_root):
        legacy, trips = (spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("legacy_trip_records", "trip_records"))
        got = rows_of(fare_models.fare_model_drift(legacy, trips).toPandas())
        assert got == rows_of(duck_tables(root).execute(fare_models.FARE_MODEL_DRIFT_SQL).fetchdf())
    assert fare_models.fare_model_drift(legacy.limit(0), trips).where("drift IS NOT NULL").count() == 0
    same = fare_models.fare_model_drift(trips, trips.withColumn("source_month", F.lit("2025-01")))
    assert {r.drift for r in same.collect()} == {0.0}


def test_tuning_chooses_by_training_trips_alone(trips):
    got = fare_models.fare_model_tuning(trips, depths=(2, 4)).toPandas()
    assert list(got.max_depth) == [2, 4] and got.chosen.sum() == 1
    best = got[got.chosen].iloc[0]
    assert best.cv_rmse == got.cv_rmse.min() and best.test_r2 >= 0.55 and got[~got.chosen].test_rmse.isna().all()
    assert (got.cv_rmse < clean_trips(trips).agg(F.stddev("fare_amount")).first()[0]).all()


@pytest.mark.parametrize("n", [0, 1, 2, 3000])
def test_a_shuffle_gives_every_value_away_once(spark, n):
    rows = spark.range(n).select("id", (F.col("id") * 10).alias("value")).repartition(5)
    got = fare_models.with_donor(rows, "value", key_hash("id", 42)).collect()
    assert sorted(r.donor for r in got) == sorted(r.value for r in got) == [10 * i for i in range(n)]
    assert n < 2 or all(r.donor != r.value for r in got)


def test_distance_matters_most(trips):
    got = fare_models.fare_feature_importance(trips).toPandas().set_index("feature")
    assert set(got.index) == set(FEATURES) and got.rmse.nunique() == 1
    assert got.importance.idxmax() == "trip_distance"
    assert np.allclose(got.importance, got.shuffled_rmse - got.rmse)
    _, test = experiments.keyed_sets(clean_trips(trips))
    assert got.rmse.iloc[0] ** 2 <= 0.45 * test.agg(F.var_pop("fare_amount")).first()[0]


def test_ranges_hold_nine_fares_in_ten(trips):
    got = fare_models.fare_range_predictions(trips).toPandas()
    distance = clean_trips(trips).dropDuplicates(["trip_id"]).select("trip_id", "trip_distance").toPandas()
    got = got.merge(distance, on="trip_id")
    inside, n = got.label.between(got.lower, got.upper), len(got)
    near = got.trip_distance <= got.trip_distance.median()
    assert got.trip_id.is_unique and (got.lower <= got.upper).all() and np.isfinite(got[["lower", "upper"]]).all(axis=None)
    assert abs(inside.mean() - 0.9) <= 0.02 + 4 * (0.09 / n) ** 0.5
    assert all(abs(inside[half].mean() - 0.9) <= 0.05 + 4 * (0.18 / n) ** 0.5 for half in (near, ~near))
    assert (got.upper - got.lower).mean() <= 0.7 * (got.label.quantile(0.95) - got.label.quantile(0.05))
