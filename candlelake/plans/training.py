"""Train a model on data before a cutoff date, save it, and score the remaining data with the reloaded model."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, greatest, lit

from candlelake.operators.examples import (
    build_direction_examples,
    build_volatility_examples,
)
from candlelake.plans.errors import NoDataError
from candlelake.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """Out-of-sample predictions and their evaluation metrics."""

    scores: DataFrame
    metrics: dict[str, float | None]


def forecast_direction(bars: DataFrame, cutoff: date, model_path: str) -> Forecast:
    """Predict the probability that the next close is higher, using logistic regression."""
    train_df, test_df = _split(build_direction_examples(bars), cutoff)
    # Scale regularisation with the sampling noise, so that weak features are dropped when history is short.
    estimator = LogisticRegression(
        regParam=2 / math.sqrt(train_df.count()), elasticNetParam=0.5, tol=1e-5
    )
    log_odds = _fit_and_reload(estimator, train_df, model_path)
    predictions = test_df.withColumn("probability_up", 1 / (1 + exp(-log_odds)))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability_up")
    metrics = {"area_under_roc": evaluator.evaluate(predictions)}
    logger.info("direction model saved to %s: %s", model_path, metrics)
    scores = predictions.selectExpr(
        "symbol", "trade_date", "label = 1 AS went_up", "probability_up"
    )
    return Forecast(scores, metrics)


def forecast_volatility(bars: DataFrame, cutoff: date, model_path: str) -> Forecast:
    """Forecast 10-bar volatility with linear regression and compare it to a baseline fit on 30-bar volatility."""
    train_df, test_df = _split(build_volatility_examples(bars), cutoff)
    # The features are collinear. A ridge penalty that decreases with sample size stabilises the coefficients.
    estimator = LinearRegression(solver="normal", regParam=50 / train_df.count())
    raw_prediction = _fit_and_reload(estimator, train_df, model_path)
    predictions = test_df.withColumn(
        "predicted_volatility", greatest(raw_prediction, lit(0.0))
    )
    baseline_fit = train_df.selectExpr(
        "array(regr_intercept(label, features[0]), regr_slope(label, features[0]))"
    )
    errors = predictions.withColumn("line", baseline_fit.scalar()).selectExpr(
        "avg(pow(predicted_volatility - label, 2)) AS mean_squared_error",
        "avg(pow(line[0] + line[1] * features[0] - label, 2)) AS baseline_mean_squared_error",
    )
    metrics = errors.first().asDict()
    logger.info("volatility model saved to %s: %s", model_path, metrics)
    scores = predictions.selectExpr(
        "symbol", "trade_date", "label AS realized_volatility", "predicted_volatility"
    )
    return Forecast(scores, metrics)


def _split(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets at `cutoff`, excluding examples whose label window spans it."""
    materialized = materialize(examples)
    train_df = materialized.filter(col("known_on") < cutoff)
    if train_df.isEmpty():
        raise NoDataError(f"no example is complete before {cutoff}")
    return train_df, materialized.filter(col("trade_date") >= cutoff)


def _fit_and_reload(estimator: Estimator, train_df: DataFrame, path: str) -> Column:
    """Fit a linear model, save it to a new `path`, and return the reloaded model's linear predictor over `features`.

    Task completion order is nondeterministic and affects the last digits of the coefficients. Rounding them
    makes reruns produce identical results.
    """
    fitted_model = estimator.fit(
        train_df.withColumn("features", array_to_vector(col("features")))
    )
    fitted_model.save(path)
    model = type(fitted_model).load(path)
    terms = (
        f"{weight:.6e}D * features[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
    return expr(" + ".join([f"{model.intercept:.6e}D", *terms]))
