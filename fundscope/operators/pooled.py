"""One model for all funds together: linear, ridge, lasso and a random forest.

The linear models read the rows once. Each year is reduced to a few rows with the same means
and covariances, from which any set of years can be fitted and scored; so every fold of a
cross-validation is solved without another pass. The forest grows on all executors at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.models import FOREST_SEED, error_metrics, expanding_folds, fit_rows
from fundscope.operators.reduction import WEIGHT, compact_groups, equivalent_rows
from fundscope.schema import MODEL_FEATURES, TOTAL
from fundscope.session import spread

LINEAR_MODELS = ["lasso", "linear", "ridge"]
# Each tree node costs a fixed amount of shuffled statistics; leaves of five rows keep nodes few.
TREES, DEPTH, LEAF_ROWS = 100, 12, 5
# Every partition shuffles statistics of all tree nodes that its rows reach. So beyond a few
# partitions, which small tables need to keep all cores busy, each must hold many rows.
FEW_PARTITIONS, PARTITION_ROWS = 12, 50_000
# The forest learns totals in steps of a millionth of the largest. Sums of such whole numbers
# are exact in any order, so a rerun grows the same trees.
STEPS = 1 << 20
_INPUT = "_features"

# Rows and their weights, by year.
YearRows = dict[int, tuple[np.ndarray, np.ndarray]]


def yearly_rows(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> YearRows:
    """A few rows for each year, whose means and covariances are those of all its rows."""
    columns = [*features, TOTAL]

    def shrink(pdf: pd.DataFrame) -> pd.DataFrame:
        values, weight = pdf[columns].to_numpy(float), pdf[WEIGHT].to_numpy(float)
        few = equivalent_rows(values, weight)
        return pd.DataFrame(few, columns=columns).assign(
            year=pdf["year"].iloc[0], **{WEIGHT: weight.sum() / len(few)})

    compact = compact_groups(rows, ["year"], columns)
    found = compact.groupBy("year").applyInPandas(shrink, compact.schema).toPandas()
    return {int(year): (group[columns].to_numpy(float), group[WEIGHT].to_numpy(float))
            for year, group in found.groupby("year")}


def _together(by_year: YearRows, years: Sequence[int]) -> tuple[np.ndarray, int]:
    """Rows of equal weight that stand for all rows of some years, and how many those are."""
    values, weight = (np.concatenate(parts) for parts in zip(*[by_year[y] for y in years], strict=True))
    return equivalent_rows(values, weight), round(weight.sum())


def fit_linear_models(by_year: YearRows, years: Sequence[int], features: Sequence[str] = MODEL_FEATURES
                      ) -> list[tuple[str, str, float, float, float, int]]:
    """(model, term, coef, mean, std, n) of the three linear models trained on some years."""
    values, n = _together(by_year, years)
    out = []
    for model in LINEAR_MODELS:
        b, w, mean, std = fit_rows(model, values, n)
        out.append((model, "intercept", b, 0.0, 1.0, n))
        out += [(model, f, float(c), float(m), float(s), n)
                for f, c, m, s in zip(features, w, mean, std, strict=True)]
    return out


COEFFICIENTS = "model string, term string, coef double, mean double, std double, n long"


def fit_forest(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> tuple[RandomForestRegressionModel, float]:
    """A seeded forest on unscaled features, and the size of the steps (see STEPS) that it predicts.

    Rows are dealt and sorted by their values, so a rerun in an equal session grows the same trees.
    """
    top, n = rows.agg(F.max(F.abs(TOTAL)), F.count(F.lit(1))).first()
    step = 2.0 ** math.ceil(math.log2(top / STEPS)) if top else 1.0
    dealt = spread(rows, "fund_id", "year", most=max(FEW_PARTITIONS, math.ceil(n / PARTITION_ROWS)))
    dealt = dealt.sortWithinPartitions("fund_id", "year", *features, TOTAL)
    data = VectorAssembler(inputCols=list(features), outputCol=_INPUT).transform(
        dealt.withColumn("_steps", F.round(F.col(TOTAL) / step)))
    forest = RandomForestRegressor(featuresCol=_INPUT, labelCol="_steps", numTrees=TREES, maxDepth=DEPTH,
                                   minInstancesPerNode=LEAF_ROWS, featureSubsetStrategy="all", seed=FOREST_SEED,
                                   cacheNodeIds=True)
    return forest.fit(data), step


def forest_predictions(forest: RandomForestRegressionModel, step: float, rows: DataFrame,
                       features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """(model, fund_id, year, actual, predicted) of a fitted or reloaded forest."""
    forest = forest.setFeaturesCol(_INPUT).setPredictionCol("_steps")
    scored = forest.transform(VectorAssembler(inputCols=list(features), outputCol=_INPUT).transform(rows))
    return scored.select(F.lit("random_forest").alias("model"), "fund_id", "year", F.col(TOTAL).alias("actual"),
                         (F.col("_steps") * step).alias("predicted"))


def linear_predictions(coefficients: DataFrame, rows: DataFrame) -> DataFrame:
    """(model, fund_id, year, actual, predicted) of every model in a table of coefficients."""
    predicted = {}
    for r in coefficients.orderBy("model", "term").collect():
        term = F.lit(r.coef) if r.term == "intercept" else r.coef * (F.col(r.term) - r.mean) / r.std
        predicted[r.model] = predicted[r.model] + term if r.model in predicted else term
    each = F.array(*[F.struct(F.lit(m).alias("model"), p.alias("predicted")) for m, p in predicted.items()])
    return rows.select("fund_id", "year", F.col(TOTAL).alias("actual"), F.inline(each)).select(
        "model", "fund_id", "year", "actual", "predicted")


def save_models(rows: DataFrame, by_year: YearRows, years: Sequence[int], folder: str,
                features: Sequence[str] = MODEL_FEATURES) -> None:
    """Train all four models on ``rows``, those of ``years``, and store them in a new folder."""
    spark = rows.sparkSession
    spark.createDataFrame(fit_linear_models(by_year, years, features), COEFFICIENTS).write.parquet(f"{folder}/linear")
    forest, step = fit_forest(rows, features)
    forest.write().save(f"{folder}/forest")
    spark.createDataFrame([(step,)], "step double").write.parquet(f"{folder}/forest_step")


def score_saved(folder: str, rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """(model, fund_id, year, actual, predicted) of all models stored in a folder."""
    read = rows.sparkSession.read
    forest = RandomForestRegressionModel.load(f"{folder}/forest")
    return linear_predictions(read.parquet(f"{folder}/linear"), rows).union(
        forest_predictions(forest, read.parquet(f"{folder}/forest_step").first().step, rows, features))


def cross_validation(rows: DataFrame, by_year: YearRows, features: Sequence[str] = MODEL_FEATURES
                     ) -> list[tuple[str, int, float]]:
    """(model, fold, rmse) over expanding folds of whole years; the folds' forests grow side by side."""
    years = sorted(by_year)

    def errors(fold: int, train: list[int], test: list[int]) -> list[tuple[str, int, float]]:
        out = []
        values, _ = _together(by_year, test)
        terms = fit_linear_models(by_year, train, features)
        for model in LINEAR_MODELS:
            (_, _, b, *_), *slopes = [t for t in terms if t[0] == model]
            coef, mean, std = (np.array([t[i] for t in slopes]) for i in (2, 3, 4))
            error = values[:, -1] - b - (values[:, :-1] - mean) / std @ coef
            out.append((model, fold, float(np.sqrt(np.mean(error ** 2)))))
        forest, step = fit_forest(rows.where(F.col("year") < test[0]), features)
        scored = forest_predictions(forest, step, rows.where(F.col("year").between(test[0], test[-1])), features)
        return [*out, ("random_forest", fold, error_metrics(scored, ["model"]).first().rmse)]

    folds = [(i, [years[k] for k in train], [years[k] for k in test])
             for i, (train, test) in enumerate(expanding_folds(len(years)))]
    if not folds:
        return []
    with ThreadPool(len(folds)) as pool:
        return sum(pool.starmap(inheritable_thread_target(rows.sparkSession)(errors), folds), [])


LEADERBOARD = ("model string, n_train long, n_test long, mae double, rmse double, r2 double, "
               "cv_rmse_mean double, cv_rmse_std double, rank int")


def leaderboard(predictions: DataFrame, n_train: int, folds: Sequence[tuple[str, int, float]]) -> DataFrame:
    """One row per model, ranked by its error on the test rows; cross-validation is null without folds."""
    cv = predictions.sparkSession.createDataFrame(folds, "model string, fold int, rmse double").groupBy("model").agg(
        F.avg("rmse").alias("cv_rmse_mean"), F.stddev_pop("rmse").alias("cv_rmse_std"))
    # Four rows: the number of models.
    place = F.row_number().over(Window.orderBy("rmse", "model"))
    return error_metrics(predictions, ["model"]).join(cv, "model", "left").select(
        "model", F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), "mae", "rmse", "r2",
        "cv_rmse_mean", "cv_rmse_std", place.alias("rank"))
