"""Exact medians, approximate quantiles and distinct counts against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators.quantiles import approx_quantiles, exact_median
from meterflow.plans.distributions import distinct_zone_pairs, fare_quantiles, trip_duration_quantiles


def test_exact_median_matches_numpy_with_a_hot_group_ties_and_nan(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(20001)]          # one third of rows, many ties
    rows += [("even", rng.random()) for _ in range(1000)]
    rows += [("odd", rng.gauss(0, 1)) for _ in range(999)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 4.0), ("nan", float("nan")), ("nan", 3.0), ("null", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, ["g"], "v").collect()}
    for g in ("hot", "even", "odd", "one", "two", "nan"):
        vals = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
        assert got[g][0] == len(vals) and got[g][1] == pytest.approx(float(np.median(vals))), g
    assert "null" not in got
    whole = exact_median(df.where("g = 'even'"), [], "v").first()
    assert whole["median"] == pytest.approx(got["even"][1])


def test_median_of_a_group_that_mostly_repeats_one_value_orders_distinct_values_only(spark):
    rows = [("same", 7.0)] * 18_000 + [("same", float(i)) for i in range(2_000)] + [("split", 1.0)] * 500 + [("split", 2.0)] * 500
    out = exact_median(spark.createDataFrame(rows, "g string, v double").repartition(4), ["g"], "v")
    assert {r["g"]: (r["n"], r["median"]) for r in out.collect()} == {"same": (20_000, 7.0), "split": (1_000, 1.5)}
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    window = plan.index("Window [")
    assert "Aggregate [" in plan[window:]


def test_approx_quantile_rank_error_is_within_bound(spark):
    values = [float(i % 997) * 1.5 for i in range(50000)]
    df = spark.createDataFrame([(0, v) for v in values], "g int, v double")
    q = approx_quantiles(df, ["g"], "v", [0.1, 0.5, 0.99]).first()
    s = np.sort(values)
    for p, est in zip([0.1, 0.5, 0.99], q["quantiles"]):
        lo, hi = np.searchsorted(s, est, "left"), np.searchsorted(s, est, "right")
        target = p * len(s)
        assert lo - len(s) * 0.01 <= target <= hi + len(s) * 0.01


def test_duration_quantiles_are_values_of_the_zone_within_rank_tolerance(spark, sf001):
    trips = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    got = trip_duration_quantiles(trips).where("PULocationID IN (132, 1, 50)").collect()
    minutes = (
        trips.dropDuplicates(["trip_id"])
        .where("tpep_dropoff_datetime >= tpep_pickup_datetime AND PULocationID IN (132, 1, 50)")
        .select("PULocationID", (F.timestamp_diff("MICROSECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime") / 6e7).alias("m"))
        .toPandas()
    )
    for r in got:
        s = np.sort(minutes[minutes.PULocationID == r["PULocationID"]].m.values)
        assert r["trips"] == len(s)
        tol = max(1, 0.01 * len(s))
        for p, est in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"]), (0.99, r["p99"])):
            assert np.isclose(s, est).any()
            lo, hi = np.searchsorted(s, est - 1e-9, "left"), np.searchsorted(s, est + 1e-9, "right")
            assert lo - tol <= p * len(s) <= hi + tol


def test_fare_deciles_cover_every_group(spark, sf001):
    trips = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    out = fare_quantiles(trips)
    groups = out.select("fare_class", "payment_type").distinct().count()
    assert out.count() == 9 * groups
    assert out.where("q = 0.5").agg(F.sum("rows")).first()[0] > 0


def test_distinct_pairs_within_five_percent(spark, sf001):
    trips = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    got = {r["PULocationID"]: r["distinct_dropoffs"] for r in distinct_zone_pairs(trips).collect()}
    exact = {
        r[0]: r[1]
        for r in trips.where("PULocationID IS NOT NULL").groupBy("PULocationID").agg(F.countDistinct("DOLocationID")).collect()
    }
    exact[None] = trips.where("PULocationID IS NOT NULL").select("PULocationID", "DOLocationID").distinct().count()
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
