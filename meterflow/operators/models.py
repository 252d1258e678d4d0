"""Feature assembly and the MLlib models of the fare experiments.

Two regressors (gradient-boosted trees, a short and a long preset) and two
multinomial logistic classifiers (unpenalised and L2-penalised). All fitting
is MLlib's distributed training; only the fitted model reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.sources.tables import FEATURES, TARGET, TRIP_KEY

FEATURES_COL = "features"
BINS_COL = "bins"
LABEL_COL = "label"


def assemble_features(
    df: DataFrame,
    columns: Sequence[str] = FEATURES,
    label: str = TARGET,
    keep: Sequence[str] = (TRIP_KEY,),
) -> DataFrame:
    """`keep` columns, `features` (vector of `columns` in order, unscaled) and `label`.

    Rows with a NULL or NaN feature are skipped; infinities are kept.
    """
    assembler = VectorAssembler(inputCols=list(columns), outputCol=FEATURES_COL, handleInvalid="skip")
    return assembler.transform(df).select(*keep, FEATURES_COL, F.col(label).cast("double").alias(LABEL_COL))


def features_as_array(df: DataFrame) -> DataFrame:
    """The vector column as array<double>, for storage or comparison."""
    return df.withColumn(FEATURES_COL, vector_to_array(FEATURES_COL, "float64"))


def gbt_regressor(
    max_iter: int = 50, max_depth: int = 6, step_size: float = 0.1, seed: int = 42, max_bins: int = 32
) -> GBTRegressor:
    """Gradient-boosted regression trees with squared loss.

    With a checkpoint folder set on the session, the boosting state is
    checkpointed every ten trees, so a lost executor costs at most ten trees.
    """
    return GBTRegressor(
        featuresCol=BINS_COL,
        labelCol=LABEL_COL,
        weightCol="rows",
        lossType="squared",
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=max_bins,
        seed=seed,
        checkpointInterval=10,
    )


def feature_bins(train: DataFrame, most: int, columns: Sequence[str] = FEATURES) -> PipelineModel:
    """Stages that cut each column into at most `most` bins and pack the bins' numbers as the vector `bins`.

    A column with few distinct values has a bin for each of them; otherwise bins
    hold about equally many training rows. Values are counted to two decimals,
    as meters print them, before they are put in order.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("column"), (F.rint(F.col(c).cast("double") * 100) / 100).alias("x")) for i, c in enumerate(columns)])
    counted = train.select(F.inline(pairs)).groupBy("column", "x").agg(F.count(F.lit(1)).alias("rows"))
    column = Window.partitionBy("column")
    before = F.sum("rows").over(column.orderBy("x")) - F.col("rows")
    share = F.floor(before * most / F.sum("rows").over(column))
    place = F.when(F.count(F.lit(1)).over(column) <= most, F.row_number().over(column.orderBy("x"))).otherwise(share)
    first = counted.select("column", "x", place.alias("place")).groupBy("column", "place").agg(F.min("x").alias("x"))
    edges: list[list[float]] = [[] for _ in columns]
    for row in first.orderBy("column", "x").collect():
        edges[row["column"]].append(row["x"])
    # Everything below the second bin belongs to the first; a column of one value still needs an edge.
    splits = [[-math.inf, *([x for x in e[1:] if math.isfinite(x)] or [0.0]), math.inf] for e in edges]
    names = [f"{c}_bin" for c in columns]
    # Bucketizer marks its output as categories. Trees would then split by sets of bins, not by
    # order, and look each row up in these sets; a computed column carries no such mark.
    numbers = ", ".join(f"{c} + 0D AS {c}" for c in names)
    return PipelineModel(stages=[
        Bucketizer(splitsArray=splits, inputCols=list(columns), outputCols=names),
        SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(names)}), {numbers} FROM __THIS__"),
        VectorAssembler(inputCols=names, outputCol=BINS_COL),
    ])


def binned_rows(train: DataFrame, bins: PipelineModel, keys: Sequence[str] = (), columns: Sequence[str] = FEATURES) -> DataFrame:
    """Rows that share all bins (and `keys`) as one: their number, mean label, squared deviations from it, and extreme labels.

    Trees can't tell such rows apart, and with squared loss the mean, weighted
    by `rows`, gives the same trees as the rows themselves.
    """
    *numbering, assembler = bins.stages
    label = F.col(LABEL_COL)
    grouped = PipelineModel(stages=numbering).transform(train).groupBy(*keys, *[f"{c}_bin" for c in columns]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.avg(label), 9).alias(LABEL_COL),  # sums differ in their last digits by the order of rows
        (F.var_pop(label) * F.count(F.lit(1))).alias("squares"),
        F.min(label).alias("lowest"),
        F.max(label).alias("highest"),
    )
    return assembler.transform(grouped)


def within_training_range(bins: PipelineModel, model: GBTRegressionModel, cells: DataFrame, columns: Sequence[str] = FEATURES) -> PipelineModel:
    """The binning and the fitted trees as one model, its predictions kept between the smallest and the largest training label.

    Boosted trees add up corrections and can overshoot both. The bounds are a
    stage of the returned model and are stored with it.
    """
    low, high = cells.agg(F.min("lowest"), F.max("highest")).first()
    extra = ", ".join(["prediction", BINS_COL, *[f"{c}_bin" for c in columns]])
    bounded = f"SELECT * EXCEPT ({extra}), greatest(least(prediction, {high!r}D), {low!r}D) AS prediction FROM __THIS__"
    return PipelineModel(stages=[*bins.stages, model, SQLTransformer(statement=bounded)])


# The long boosting preset: 100 trees of depth 6 at learning rate 0.1 over 256
# histogram bins. MLlib fits every tree after the first to the negative
# gradient of squared loss, 2 * (label - prediction), so its step size is half
# the learning rate applied to the residual.
LONG_PRESET = {"max_iter": 100, "max_depth": 6, "step_size": 0.05, "max_bins": 256, "seed": 42}


def logistic_regression(max_iter: int = 100, reg_param: float = 0.0, standardization: bool = True) -> LogisticRegression:
    """Multinomial logistic regression of the fare band (an L2 penalty when reg_param > 0)."""
    return LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol=LABEL_COL,
        family="multinomial",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=standardization,
    )


def l2_logistic_regression(n_rows: int, c: float = 1.0, max_iter: int = 1000) -> LogisticRegression:
    """Logistic regression minimising summed log loss + ||W||^2 / (2 C); intercepts unpenalised.

    MLlib minimises mean log loss + regParam / 2 * ||W||^2, so regParam = 1 / (C n)
    gives the same minimiser. Standardization is off so the penalty falls on the
    unscaled coefficients (MLlib still conditions the optimisation internally).
    """
    reg = float(Fraction(1) / (Fraction(str(c)) * n_rows))
    return logistic_regression(max_iter=max_iter, reg_param=reg, standardization=False).setTol(1e-10)


def centred_coefficients(spark: SparkSession, model: LogisticRegressionModel, terms: Sequence[str] = FEATURES) -> DataFrame:
    """fare_class, term ('intercept' or a feature) and coefficient, centred over classes per term.

    Multinomial models are identified only up to a per-term shift across
    classes, so each term's class mean is subtracted (each term sums to 0).
    """
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    k = weights.shape[0]
    rows = []
    for j, term in enumerate(["intercept", *terms]):
        column = intercepts if j == 0 else weights[:, j - 1]
        mean = float(sum(column)) / k
        rows.extend((cls, term, float(column[cls]) - mean) for cls in range(k))
    return spark.createDataFrame(rows, "fare_class int, term string, coefficient double")
