"""The fare model in use: tuned, stored, applied to a new year, and explained.

All jobs share the cleaned trips, the five features and the keyed train/test
split of the experiments. Fitting is MLlib's distributed training; everything
around it is grouped aggregation, so only models and small tables of errors
reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.cleaning import clean_trips
from meterflow.operators.metrics import regression_metrics
from meterflow.operators.models import LABEL_COL, assemble_features, binned_rows, feature_bins, gbt_regressor
from meterflow.operators.rows import dedupe_by_key
from meterflow.operators.splits import BUCKET_DIGITS, key_hash
from meterflow.plans.experiments import SEED, boosting_input, fit_fare_trees, keyed_sets, materialized, training_cells
from meterflow.sources.files import write_parquet
from meterflow.sources.tables import FEATURES, MODEL_COLUMNS, TRIP_KEY

MONTH = "source_month"
MAX_HASH = 2**32


def hash_share(seed: int, key: str = TRIP_KEY) -> Column:
    """A number in [0, 1) that follows from the key, independent of the hash digits that the train/test split reads."""
    return F.conv(F.substring(key_hash(key, seed), 9, 8), 16, 10).cast("double") / MAX_HASH


# Last year's model on the new year's trips


def store_fare_model(trips: DataFrame, path: str) -> None:
    """Fit the fare model on all cleaned trips and store it, replacing one stored there before."""
    fit_fare_trees(gbt_regressor(), boosting_input(trips)).write().overwrite().save(path)


def score_fares(trips: DataFrame, model_path: str, out: str) -> DataFrame:
    """Predict the fare of every cleaned trip with the stored model and write one row for each; returns them."""
    data = assemble_features(clean_trips(trips, keep=(TRIP_KEY, MONTH)), keep=(TRIP_KEY, MONTH, *FEATURES))
    scored = PipelineModel.load(model_path).transform(data).select(TRIP_KEY, MONTH, LABEL_COL, "prediction")
    write_parquet(scored, out, mode="overwrite")
    return trips.sparkSession.read.parquet(out)


def monthly_fare_errors(scored: DataFrame) -> DataFrame:
    """Per file month of scored trips: trips, mean_fare_amount, mae, rmse and bias (predicted minus true)."""
    error = F.col("prediction") - F.col(LABEL_COL)
    return scored.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(LABEL_COL).alias("mean_fare_amount"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
    )


def score_new_year_fares(legacy: DataFrame, trips: DataFrame, model_path: str, out: str) -> DataFrame:
    """Train on last year's trips, score the new year's with the stored model, and report the error by month."""
    store_fare_model(legacy, model_path)
    return monthly_fare_errors(score_fares(trips, model_path, out))


def fare_model_drift(legacy: DataFrame, trips: DataFrame) -> DataFrame:
    """Per file month and model column: how far the month's values lie from last year's, between 0 and 1.

    drift is the greatest difference between the shares of values up to x, over
    all x (the Kolmogorov-Smirnov distance); NULL without training trips. Trips
    are reduced to counts per distinct value first. What is then put in order is
    bounded by the cents and hundredths of a mile that meters can print, once
    for each month.
    """

    def values(df: DataFrame, *keep: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in MODEL_COLUMNS])
        return clean_trips(df, keep=keep).select(*keep, F.inline(pairs)).groupBy(*keep, "column_name", "x").agg(F.count(F.lit(1)).alias("rows"))

    month, before = values(trips, MONTH), values(legacy)
    zero = F.lit(0).cast("bigint")
    months = F.broadcast(trips.select(MONTH).distinct())  # one row a month
    both = month.select(MONTH, "column_name", "x", F.col("rows").alias("new"), zero.alias("old")).union(
        before.join(months).select(MONTH, "column_name", "x", zero, "rows")
    )
    counted = both.groupBy(MONTH, "column_name", "x").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    group = Window.partitionBy(MONTH, "column_name")
    share = {c: F.try_divide(F.sum(c).over(group.orderBy("x")).cast("double"), F.sum(c).over(group).cast("double")) for c in ("new", "old")}
    return (
        counted.select(MONTH, "column_name", "new", F.abs(share["new"] - share["old"]).alias("apart"))
        .groupBy(MONTH, "column_name")
        .agg(F.sum("new").alias("trips"), F.max("apart").alias("drift"))
        .where("trips > 0")
    )


FARE_MODEL_DRIFT_SQL = """
WITH cleaned AS (
  SELECT 'old' AS source_month, CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(passenger_count AS DOUBLE) AS passenger_count,
    CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID,
    CAST(payment_type AS DOUBLE) AS payment_type, CAST(fare_amount AS DOUBLE) AS fare_amount FROM legacy_trip_records
  UNION ALL
  SELECT source_month, trip_distance, passenger_count, PULocationID, DOLocationID, payment_type, fare_amount FROM trip_records
), long AS (
  UNPIVOT (
    SELECT * FROM cleaned
    WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
      AND payment_type IS NOT NULL AND (isfinite(fare_amount) OR isinf(fare_amount)) AND (isfinite(trip_distance) OR isinf(trip_distance))
      AND (isfinite(passenger_count) OR isinf(passenger_count))
  ) ON COLUMNS(* EXCLUDE source_month) INTO NAME column_name VALUE x
), points AS (SELECT DISTINCT column_name, x FROM long),
months AS (SELECT source_month, column_name, count(*) AS trips FROM long WHERE source_month <> 'old' GROUP BY ALL),
sizes AS (SELECT column_name, count(*) AS n FROM long WHERE source_month = 'old' GROUP BY ALL),
per_value AS (SELECT source_month, column_name, x, count(*) AS n FROM long GROUP BY ALL),
shares AS (
  SELECT m.source_month, m.column_name, m.trips,
    sum(coalesce(a.n, 0)) OVER w / m.trips AS new_share, sum(coalesce(b.n, 0)) OVER w / s.n AS old_share
  FROM months m JOIN points p ON p.column_name = m.column_name
  LEFT JOIN sizes s ON s.column_name = m.column_name
  LEFT JOIN per_value a ON a.source_month = m.source_month AND a.column_name = m.column_name AND a.x = p.x
  LEFT JOIN per_value b ON b.source_month = 'old' AND b.column_name = m.column_name AND b.x = p.x
  WINDOW w AS (PARTITION BY m.source_month, m.column_name ORDER BY p.x)
)
SELECT source_month, column_name, trips, max(abs(new_share - old_share)) AS drift FROM shares GROUP BY ALL
"""


# Tuning and explaining the model


def fold_errors(estimator: GBTRegressor, depths: Sequence[int], train: DataFrame, fold: DataFrame) -> list[float]:
    """Root mean squared error on the fold's rows for each depth, after fitting on the training rows."""
    bins = feature_bins(train, estimator.getMaxBins())
    off = F.col(LABEL_COL) - F.col("prediction")
    with training_cells(train, bins) as cells, materialized(binned_rows(fold, bins)) as (held_out,):

        def error(depth: int) -> float:
            scored = estimator.copy({estimator.maxDepth: depth}).fit(cells).transform(held_out)
            # The rows of a cell share a prediction: their errors are its own and their deviations from their mean.
            return scored.agg(F.sqrt(F.sum(F.col("squares") + F.col("rows") * off * off) / F.sum("rows"))).first()[0]

        with ThreadPool(len(depths)) as pool:
            return pool.map(error, depths)


def fare_model_tuning(trips: DataFrame, depths: tuple[int, ...] = (2, 4, 6), folds: int = 3) -> DataFrame:
    """Choose the tree depth by cross-validation over the training trips; one row per depth.

    cv_rmse is the mean error over the folds. Rows of one trip share a fold.
    Only the chosen depth (the smaller of equals) is fitted on all training
    trips and meets the test trips: test_rmse and test_r2 are NULL for others.
    """
    train, test = keyed_sets(boosting_input(trips))
    estimator, depths = gbt_regressor(), tuple(sorted(depths))
    fold = F.floor(hash_share(SEED) * folds).cast("int")
    by_fold = [fold_errors(estimator, depths, train.where(fold != k), train.where(fold == k)) for k in range(folds)]
    errors = [sum(e) / folds for e in zip(*by_fold, strict=True)]
    best = errors.index(min(errors))
    fitted = fit_fare_trees(estimator.copy({estimator.maxDepth: depths[best]}), train)
    # Compared as in the folds: by the trees alone, without the bounds that come last.
    held_out = regression_metrics(PipelineModel(stages=fitted.stages[:-1]).transform(test)).first()
    rows = [(d, e, i == best, *((held_out["rmse"], held_out["r2"]) if i == best else (None, None))) for i, (d, e) in enumerate(zip(depths, errors, strict=True))]
    return trips.sparkSession.createDataFrame(rows, "max_depth int, cv_rmse double, chosen boolean, test_rmse double, test_r2 double")


def with_donor(rows: DataFrame, value: str, order: Column, name: str = "donor") -> DataFrame:
    """Every row with the `value` of another, each value given away once: a shuffle of the column over all rows.

    Rows stand in a circle by the hex hash `order`, and each takes the value of
    the next. The hash's first digits deal them into buckets that are put in
    order one by one; the last row of a bucket takes the first value of the next
    bucket, from a table of at most 65,536 rows.
    """
    placed = rows.withColumn("_order", order).withColumn("_bucket", F.substring("_order", 1, BUCKET_DIGITS))
    firsts = placed.groupBy("_bucket").agg(F.min_by(value, "_order").alias("_first"))
    circle = Window.orderBy("_bucket")
    whole = circle.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = firsts.select("_bucket", F.coalesce(F.lead("_first").over(circle), F.first("_first").over(whole)).alias("_following"))
    within = F.lead(value).over(Window.partitionBy("_bucket").orderBy("_order"))
    return placed.join(F.broadcast(following), "_bucket").withColumn(name, F.coalesce(within, "_following")).drop("_order", "_bucket", "_following")


def fare_feature_importance(trips: DataFrame) -> DataFrame:
    """How much the test error of one fitted model grows when a feature's values are shuffled among the test trips.

    One row per feature: rmse (as is), shuffled_rmse and importance, their difference.
    """
    train, test = keyed_sets(boosting_input(trips))
    model = fit_fare_trees(gbt_regressor(), train)
    own = test.select(TRIP_KEY, LABEL_COL, F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("own"))
    given = with_donor(own, "own", key_hash(TRIP_KEY, SEED))
    variants = [F.struct(F.lit("").alias("feature"), F.col("own").alias("values"))]
    for i, feature in enumerate(FEATURES):
        mixed = F.array(*[F.col("donor" if j == i else "own")[j] for j in range(len(FEATURES))])
        variants.append(F.struct(F.lit(feature).alias("feature"), mixed.alias("values")))
    rows = given.select(LABEL_COL, F.inline(F.array(*variants))).select("feature", LABEL_COL, *[F.col("values")[i].alias(c) for i, c in enumerate(FEATURES)])
    errors = {r["feature"]: r["rmse"] for r in regression_metrics(model.transform(rows), ["feature"]).collect()}
    out = [(f, errors.get(""), errors.get(f), errors[f] - errors[""] if errors else None) for f in FEATURES]
    return trips.sparkSession.createDataFrame(out, "feature string, rmse double, shuffled_rmse double, importance double")


def fare_range_predictions(trips: DataFrame, coverage: float = 0.9, most_bands: int = 20, band_rows: int = 200) -> DataFrame:
    """A fare range for each test trip that holds the true fare with probability `coverage`.

    The model is fitted on two thirds of the training trips. How far it is off
    on the last third, taken apart by the height of the predicted fare, gives
    what is added to a prediction below and above. A band of predicted fares
    holds at least `band_rows` of those trips.
    """
    train, test = keyed_sets(boosting_input(trips))
    aside = hash_share(SEED) < 1 / 3
    model = fit_fare_trees(gbt_regressor(), train.where(~aside))
    tails = [(1 - coverage) / 2, (1 + coverage) / 2]
    with materialized(model.transform(train.where(aside)).select("prediction", (F.col(LABEL_COL) - F.col("prediction")).alias("off"))) as (checked,):
        bands = max(1, min(most_bands, checked.count() // band_rows))
        edges = checked.agg(F.percentile_approx("prediction", [k / bands for k in range(1, bands)] or [0.5], 10_000)).first()[0] or []
        edges = sorted(set(edges)) if bands > 1 else []

        def band(prediction: Column) -> Column:
            return sum((F.when(prediction >= e, 1).otherwise(0) for e in edges), F.lit(0))

        off = {r["band"]: r["off"] for r in checked.groupBy(band(F.col("prediction")).alias("band")).agg(F.percentile_approx("off", tails, 10_000).alias("off")).collect()}
    added = [F.element_at(F.array(*[F.lit(float(off.get(b, (0.0, 0.0))[side])) for b in range(len(edges) + 1)]), band(F.col("prediction")) + 1) for side in (0, 1)]
    ranges = model.transform(dedupe_by_key(test))
    return ranges.select(TRIP_KEY, LABEL_COL, (F.col("prediction") + added[0]).alias("lower"), (F.col("prediction") + added[1]).alias("upper"))
