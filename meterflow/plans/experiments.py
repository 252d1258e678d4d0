"""Fare regression and fare-band classification experiments.

Each experiment cleans the trips, packs the five features, splits train and
test by trip_id, fits an MLlib model on the persisted training set, scores the
test set and reduces the scores to one metrics row in a single aggregate.
Persisted sets are released as soon as the metrics are in.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from meterflow.functions.columns import fare_band
from meterflow.operators.cleaning import clean_trips
from meterflow.operators.metrics import classification_metrics, regression_metrics
from meterflow.operators.models import (
    FEATURES_COL,
    LONG_PRESET,
    assemble_features,
    binned_rows,
    centred_coefficients,
    feature_bins,
    gbt_regressor,
    l2_logistic_regression,
    logistic_regression,
    within_training_range,
)
from meterflow.operators.rows import dedupe_by_key
from meterflow.operators.splits import (
    TEST,
    TRAIN,
    exact_split,
    keyed_random_split,
    label_exact_rows,
    label_exact_split,
    label_stratified_split,
)
from meterflow.sources.files import scan_csv, write_csv
from meterflow.sources.tables import FEATURES, TRIP_KEY

LIBRARY = "PySpark"
SEED = 42
TEST_FRACTION = 0.2
MIN_TRAINING_PARTITIONS = 8
TRAINING_PARTITION_ROWS = 500_000
BIN_COLUMNS = tuple(f"{c}_bin" for c in FEATURES)

REGRESSION_ROW = "library string, task string, model string, train_time double, mae double, mse double, rmse double, r2 double"
WEIGHTED_ROW = (
    "library string, task string, model string, train_time double, accuracy double, "
    "precision_weighted double, recall_weighted double, f1_weighted double"
)
MACRO_ROW = (
    "library string, task string, model string, train_time double, accuracy double, "
    "precision_macro double, recall_macro double, f1_macro double"
)
MODEL_REPORT_ROW = (
    "library string, task string, model string, train_time double, mae double, mse double, rmse double, "
    "r2 double, accuracy double, precision_weighted double, recall_weighted double, f1_weighted double"
)


@contextmanager
def materialized(*frames: DataFrame) -> Iterator[tuple[DataFrame, ...]]:
    """Persist frames (memory, spilling to disk) for the duration of the block, then release them."""
    kept = tuple(df.persist(StorageLevel.MEMORY_AND_DISK) for df in frames)
    try:
        yield kept
    finally:
        for df in kept:
            df.unpersist()


def random_split_membership(trips: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = SEED) -> DataFrame:
    """trip_id and split of Spark's seeded `randomSplit` over the model input, as a notebook run builds it.

    The model input is built the same way (features and fare selected,
    missing values dropped, positives kept, features assembled) with trip_id
    carried as the last column, so each partition sorts as it would without
    it and Spark's per-partition Bernoulli draws land on the same rows.
    Membership depends on how the input file is split into partitions, as
    it does for any `randomSplit`; for a partition-independent split use
    `keyed_random_split`.
    """
    data = fare_model_input(trips).select("features", "label", TRIP_KEY)
    train, test = data.randomSplit(list(weights), seed)
    return train.select(TRIP_KEY, F.lit(TRAIN).alias("split")).unionByName(
        test.select(TRIP_KEY, F.lit(TEST).alias("split"))
    )


def spread_for_training(df: DataFrame, keys: Sequence[str] = (TRIP_KEY,)) -> DataFrame:
    """Deal training rows by `keys` into a number of partitions that only their count decides.

    Boosted trees depend on how rows are dealt out and ordered; this way a fit
    is the same on any number of cores.
    """
    partitions = max(MIN_TRAINING_PARTITIONS, -(-df.count() // TRAINING_PARTITION_ROWS))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def fare_model_input(trips: DataFrame) -> DataFrame:
    """trip_id, features and label (fare) of the cleaned trips, repeats kept."""
    return assemble_features(clean_trips(trips))


def boosting_input(trips: DataFrame) -> DataFrame:
    """trip_id, the five features as columns, and label (fare) of the cleaned trips, repeats kept."""
    return assemble_features(clean_trips(trips), keep=(TRIP_KEY, *FEATURES)).drop(FEATURES_COL)


def band_model_input(trips: DataFrame) -> DataFrame:
    """trip_id, features and label (fare band 0-2 as double) of the cleaned trips, repeats kept."""
    banded = clean_trips(trips).withColumn("fare_class", fare_band("fare_amount"))
    return assemble_features(banded, label="fare_class")


def both_sides(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The train and the test rows of a table with the column `split`."""
    return (
        split.where(F.col("split") == TRAIN).drop("split"),
        split.where(F.col("split") == TEST).drop("split"),
    )


def keyed_sets(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test rows by the keyed ~80/20 split (repeats share a side and stay repeated)."""
    return both_sides(keyed_random_split(data, TRIP_KEY, TEST_FRACTION, SEED))


def exact_sets(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train rows (repeats kept) and one test row per id of the exact ceil(20%) split."""
    split = label_exact_split(data, TRIP_KEY, TEST_FRACTION, SEED)
    return (
        split.where(F.col("split") == TRAIN).drop("split"),
        dedupe_by_key(split.where(F.col("split") == TEST).drop("split")),
    )


def stratified_sets(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train rows (repeats kept) and one test row per id of the stratified exact split by label."""
    banded = data.withColumn("_band", F.col("label").cast("int"))
    split = label_stratified_split(banded, TRIP_KEY, "_band", TEST_FRACTION, SEED).drop("_band")
    return (
        split.where(F.col("split") == TRAIN).drop("split"),
        dedupe_by_key(split.where(F.col("split") == TEST).drop("split")),
    )


def row_exact_sets(data: DataFrame, by_label: bool = False) -> tuple[DataFrame, DataFrame]:
    """Train and test rows, repeats kept on both sides: exactly ceil(20%) of all rows in test, with `by_label` by fare band."""
    banded = data.withColumn("_band", F.col("label").cast("int")) if by_label else data
    split = label_exact_rows(banded, TRIP_KEY, "_band" if by_label else None, TEST_FRACTION, SEED).drop("_band")
    return split.where(F.col("split") == TRAIN).drop("split"), split.where(F.col("split") == TEST).drop("split")


@contextmanager
def training_cells(train: DataFrame, bins: PipelineModel) -> Iterator[DataFrame]:
    """The training rows reduced to one for each combination of bins, persisted for fitting."""
    with materialized(binned_rows(train, bins)) as (cells,), materialized(spread_for_training(cells, BIN_COLUMNS)) as (kept,):
        yield kept


def fit_fare_trees(estimator: GBTRegressor, train: DataFrame) -> PipelineModel:
    """Boosted trees over all training rows, which are read twice: to choose the bins, and to reduce them by these."""
    bins = feature_bins(train, estimator.getMaxBins())
    with training_cells(train, bins) as cells:
        return within_training_range(bins, estimator.fit(cells), cells)


def _fit(estimator, train: DataFrame):
    start = time.perf_counter()
    model = estimator.fit(train)
    return model, time.perf_counter() - start


def _predictions(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select(TRIP_KEY, "label", F.col("prediction").cast("double").alias("prediction"))


def gbt_fare_predictions(trips: DataFrame, long: bool = False) -> DataFrame:
    """Fit boosted trees on the training split and predict every test trip (trip_id, label, prediction).

    The short preset (50 trees, depth 6) uses the keyed ~80/20 split; the long
    preset (100 trees, depth 6, learning rate 0.1) uses the exact split.
    """
    train, test = (exact_sets if long else keyed_sets)(boosting_input(trips))
    estimator = gbt_regressor(**LONG_PRESET) if long else gbt_regressor()
    return _predictions(fit_fare_trees(estimator, train), test)


def logistic_band_predictions(trips: DataFrame, l2: bool = False) -> DataFrame:
    """Fit multinomial logistic regression of the fare band and give each test trip its most probable band.

    Unpenalised with the keyed split, or L2-penalised (C = 1) with the stratified split.
    """
    train, test = (stratified_sets if l2 else keyed_sets)(band_model_input(trips))
    with materialized(spread_for_training(train)) as (kept,):
        estimator = l2_logistic_regression(kept.count()) if l2 else logistic_regression()
        model, _ = _fit(estimator, kept)
    return _predictions(model, test)


def regression_experiment(trips: DataFrame, long: bool = False) -> DataFrame:
    """One row: library, task, model, train_time and hold-out mae, mse, rmse, r2."""
    spark = trips.sparkSession
    data = boosting_input(trips)
    estimator = gbt_regressor(**LONG_PRESET) if long else gbt_regressor()
    split = (label_exact_rows if long else keyed_random_split)(data, key=TRIP_KEY, test_fraction=TEST_FRACTION, seed=SEED)
    with materialized(split) as (kept,):  # both sets at once: the trips are split a single time
        kept.count()  # fill the cache first so that train_time covers fitting only
        kept_train, kept_test = both_sides(kept)
        start = time.perf_counter()
        model = fit_fare_trees(estimator, kept_train)
        seconds = time.perf_counter() - start
        m = regression_metrics(_predictions(model, kept_test)).first()
    name = "GBTRegressor_100" if long else "GBTRegressor"
    row = (LIBRARY, "regression", name, seconds, m["mae"], m["mse"], m["rmse"], m["r2"])
    return spark.createDataFrame([row], REGRESSION_ROW)


def classification_experiment(trips: DataFrame, l2: bool = False) -> DataFrame:
    """One row: library, task, model, train_time, accuracy and weighted (or, with l2, macro) P / R / F1."""
    spark = trips.sparkSession
    data = band_model_input(trips)
    train, test = row_exact_sets(data, by_label=True) if l2 else keyed_sets(data)
    with materialized(spread_for_training(train), test) as (kept_train, kept_test):
        n_train = kept_train.count()
        kept_test.count()
        estimator = l2_logistic_regression(n_train) if l2 else logistic_regression()
        model, seconds = _fit(estimator, kept_train)
        m = classification_metrics(_predictions(model, kept_test)).first()
    if l2:
        row = (LIBRARY, "classification", "LogisticRegression_L2", seconds, m["accuracy"],
               m["precision_macro"], m["recall_macro"], m["f1_macro"])
        return spark.createDataFrame([row], MACRO_ROW)
    row = (LIBRARY, "classification", "LogisticRegression", seconds, m["accuracy"],
           m["precision_weighted"], m["recall_weighted"], m["f1_weighted"])
    return spark.createDataFrame([row], WEIGHTED_ROW)


def l2_logistic_coefficients(trips: DataFrame) -> DataFrame:
    """Centred coefficients and intercepts of the L2 (C = 1) band model fitted on all cleaned trips."""
    data = band_model_input(trips)
    with materialized(spread_for_training(data)) as (kept,):
        model, _ = _fit(l2_logistic_regression(kept.count()), kept)
    return centred_coefficients(trips.sparkSession, model)


def model_report(trips: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Stack the regression and classification results into one table and write it as CSV.

    Metrics of the other task are NULL. Returns the report read back from the CSV.
    """
    spark = trips.sparkSession
    stacked = regression_experiment(trips).unionByName(classification_experiment(trips), allowMissingColumns=True)
    write_csv(stacked.select(*[c.split()[0] for c in MODEL_REPORT_ROW.split(", ")]), out, mode=mode, single_file=True)
    return scan_csv(spark, out, schema=MODEL_REPORT_ROW)


def split_sizes(trips: DataFrame) -> DataFrame:
    """Rows on each side of the exact split of cleaned trip ids.

    The split table (both sets) is persisted while it is counted, as a
    training job would keep it for reuse, and released afterwards.
    """
    spark = trips.sparkSession
    sides = exact_split(clean_trips(trips), TRIP_KEY, TEST_FRACTION, SEED)
    with materialized(sides) as (kept,):
        counts = {r["split"]: r["rows"] for r in kept.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).collect()}
    return spark.createDataFrame([(TRAIN, counts.get(TRAIN, 0)), (TEST, counts.get(TEST, 0))], "split string, rows bigint")
