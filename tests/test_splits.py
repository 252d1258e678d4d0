"""Keyed, exact and stratified splits: sizes, disjointness and independence from partitioning."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from meterflow.functions.columns import fare_band
from meterflow.operators.cleaning import clean_trips
from meterflow.operators.splits import (
    exact_split,
    holdout_size,
    keyed_random_split,
    label_exact_rows,
    stratified_quotas,
    stratified_split,
    whole_keys,
)
from meterflow.plans import experiments
from meterflow.plans.experiments import split_sizes


def trips(spark, root):
    return spark.read.parquet(os.path.join(root, "trip_records.parquet"))


def as_dict(df, value="split"):
    return {r["trip_id"]: r[value] for r in df.select("trip_id", value).collect()}


def test_quota_rule():
    assert holdout_size(47288, 0.2) == 9458 and holdout_size(5, 0.2) == 1 and holdout_size(0, 0.2) == 0
    assert stratified_quotas({0: 7278, 1: 19316, 2: 20694}) == {0: 1456, 1: 3863, 2: 4139}


def test_keyed_split_is_stable_under_repartitioning(spark, sf001):
    cleaned = clean_trips(trips(spark, sf001))
    a = as_dict(keyed_random_split(cleaned))
    b = as_dict(keyed_random_split(cleaned.repartition(7, "PULocationID")))
    assert a == b
    n, n_test = len(a), sum(v == "test" for v in a.values())
    assert abs(n_test / n - 0.2) <= 3 * math.sqrt(0.16 / n)


def test_keyed_split_matches_the_portable_hash(spark):
    df = spark.createDataFrame([(i,) for i in range(1000)], "trip_id bigint")
    ours = as_dict(keyed_random_split(df))
    rule = {r[0]: ("test" if r[1] < "33333333" else "train") for r in df.select(
        "trip_id", F.substring(F.md5(F.concat(F.lit("42:"), F.col("trip_id").cast("string"))), 1, 8)).collect()}
    assert ours == rule


def test_exact_split_size_and_repeats(spark, sf001):
    cleaned = clean_trips(trips(spark, sf001))
    ids = cleaned.select("trip_id").distinct().count()
    split = exact_split(cleaned)
    sides = as_dict(split)
    assert len(sides) == split.count() == ids
    assert sum(v == "test" for v in sides.values()) == holdout_size(ids, 0.2)
    assert sides == as_dict(exact_split(cleaned.repartition(5)))


def test_exact_split_on_tiny_inputs(spark):
    for n in (0, 1, 2, 5, 11):
        df = spark.createDataFrame([(i,) for i in range(n)] + [(0,)] * (n > 0), "trip_id bigint")
        sides = as_dict(exact_split(df))
        assert len(sides) == n and sum(v == "test" for v in sides.values()) == holdout_size(n, 0.2)


def test_stratified_split_counts_per_band(spark, sf001):
    banded = clean_trips(trips(spark, sf001)).withColumn("fare_class", fare_band("fare_amount"))
    split = stratified_split(banded)
    per_band = {}
    for r in split.collect():
        per_band.setdefault(r["fare_class"], [0, 0])[r["split"] == "test"] += 1
    sizes = {k: v[0] + v[1] for k, v in per_band.items()}
    assert {k: v[1] for k, v in per_band.items()} == stratified_quotas(sizes)
    assert split.count() == banded.select("trip_id").distinct().count()


def test_split_sizes_report(spark, sf001):
    sizes = {r["split"]: r["rows"] for r in split_sizes(trips(spark, sf001)).collect()}
    n = clean_trips(trips(spark, sf001)).select("trip_id").distinct().count()
    assert sizes == {"test": holdout_size(n, 0.2), "train": n - holdout_size(n, 0.2)}


def test_random_split_membership_follows_spark_random_split(spark, sf001):
    from pyspark.ml.feature import VectorAssembler

    from meterflow.plans.experiments import random_split_membership
    from meterflow.sources.tables import FEATURES

    raw = trips(spark, sf001)
    ours = random_split_membership(raw)
    # The model input as a notebook builds it, with no row key at all.
    df = raw.select(*FEATURES, "fare_amount").dropna().where("fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0")
    ml = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="skip").transform(df)
    _, test = ml.select("features", F.col("fare_amount").alias("label")).randomSplit([0.8, 0.2], seed=42)
    want = sorted((tuple(r.features.toArray()), r.label) for r in test.collect())
    rows = raw.dropDuplicates(["trip_id"]).select("trip_id", *FEATURES, "fare_amount")
    got = sorted(
        (tuple(float(r[f]) for f in FEATURES), r["fare_amount"])
        for r in ours.where("split = 'test'").join(rows, "trip_id").collect()
    )
    assert got == want


@pytest.mark.parametrize("by_label", [False, True])
def test_row_exact_sets_fill_the_test_set_and_keep_repeats(spark, sf001, by_label):
    trips = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    data = experiments.band_model_input(trips).select("trip_id", "label")
    train, test = experiments.row_exact_sets(data, by_label)
    bands = {r[0]: r[1] for r in data.groupBy("label").count().collect()}
    held_out = {r[0]: r[1] for r in test.groupBy("label").count().collect()}
    n = sum(bands.values())
    assert sum(held_out.values()) == -(-n // 5) and train.count() == n - sum(held_out.values())
    assert train.join(test, "trip_id", "left_semi").count() == 0
    if by_label:
        assert held_out == stratified_quotas(bands)


@pytest.mark.parametrize("copies", [[2] * 5, [2] * 20, [2] * 99, [3] * 7, [2, 3] * 10, [1, 4, 4, 4, 4], [50, 1, 1, 2], [7], []])
def test_exact_rows_when_trips_repeat(spark, copies):
    """Every trip occurs several times: the test set is exact and at most one trip is divided, if nothing else fits."""
    rows = [(i, i % 2, f"r{i}") for i, c in enumerate(copies) for _ in range(c)]
    df = spark.createDataFrame(rows, "trip_id bigint, band int, other string").repartition(3)
    for label in (None, "band"):
        got = label_exact_rows(df, label=label).collect()
        assert sorted((r.trip_id, r.band, r.other) for r in got) == sorted(rows)
        assert sorted(got) == sorted(label_exact_rows(df.repartition(5), label=label).collect())
        for band in {None} if label is None else {r.band for r in got}:
            side = [r for r in got if band is None or r.band == band]
            n = {b: sum(r[1] == b for r in rows) for b in {r[1] for r in rows}}
            want = holdout_size(len(rows), 0.2) if band is None else stratified_quotas(n)[band]
            assert sum(r.split == "test" for r in side) == want
            divided = [t for t in {r.trip_id for r in side} if len({r.split for r in side if r.trip_id == t}) > 1]
            sums = {0}
            for t in {r.trip_id for r in side}:
                sums |= {s + copies[t] for s in sums}
            assert len(divided) == (want not in sums)


def test_whole_keys_take_their_share_of_every_number_of_copies():
    taken, lacking = whole_keys({1: 1000, 2: 100, 3: 10}, 246, 0.2)
    assert lacking == 0 and sum(c * t for c, t in taken.items()) == 246
    assert abs(taken[1] - 200) <= 6 and abs(taken[2] - 20) <= 2 and abs(taken[3] - 2) <= 2
