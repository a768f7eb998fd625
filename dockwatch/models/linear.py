"""Fit generalized linear models and apply them as native column expressions.

A least-squares iteration needs only sums of products of a few columns, so each is a single aggregation over
the examples. The algorithm matches MLlib's ``GeneralizedLinearRegression`` but avoids a vector object per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log, sqrt

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keeps the normal equations solvable when a feature has zero variance.
_L2_PENALTY = 1e-5

# Logistic regression stops when every coefficient changes by less than the tolerance, or at the iteration limit.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 25

# Clips fitted probabilities away from 0 and 1, where a row would get zero weight.
_MIN_PROBABILITY = 1e-16


def fit_and_save(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    model_path: str,
) -> None:
    """Fit a ``gaussian`` or ``binomial`` model to all examples and save it. ``model_path`` must not exist yet."""
    feature_names = [f"x{i}" for i in range(len(features))]
    train_df = examples.select(
        *(column.cast("double") for column in (*features, label))
    ).toDF(*feature_names, "label")
    fit = {"gaussian": _fit_ridge, "binomial": _fit_logistic}[family]
    intercept, *weights = fit(
        train_df, list(map(F.col, feature_names)), F.col("label")
    ).tolist()
    model_class = "org.apache.spark.ml.regression.GeneralizedLinearRegressionModel"
    java_model = JavaWrapper._new_java_obj(
        model_class, "glm", Vectors.dense(weights), intercept
    )
    GeneralizedLinearRegressionModel(java_model)._set(
        family=family, regParam=_L2_PENALTY, tol=_TOLERANCE
    ).save(model_path)


def linear_score(model_path: str, features: Sequence[Column]) -> Column:
    """Return a saved model's linear predictor (intercept plus weighted features) as a column expression."""
    model = GeneralizedLinearRegressionModel.load(model_path)
    return _linear_predictor(features, [model.intercept, *model.coefficients.toArray()])


def _linear_predictor(
    features: Sequence[Column], coefficients: Sequence[float]
) -> Column:
    intercept, *weights = map(float, coefficients)
    return sum(
        (feature * weight for feature, weight in zip(features, weights, strict=True)),
        F.lit(intercept),
    )


def _fit_ridge(rows: DataFrame, features: list[Column], target: Column) -> np.ndarray:
    """Fit a ridge regression with the penalty applied to standardized columns."""
    means, covariances = _compute_weighted_moments(
        rows, [*features, target], F.lit(1.0)
    )
    *variances, target_variance = np.diag(covariances)
    if target_variance <= 0:
        return np.append(means[-1], np.zeros(len(features)))
    return _solve_normal_equations(
        means, covariances, _L2_PENALTY * np.array(variances) / sqrt(target_variance)
    )


def _fit_logistic(rows: DataFrame, features: list[Column], label: Column) -> np.ndarray:
    """Fit a logistic regression by iteratively reweighted least squares, starting from 3:1 odds for each label."""
    coefficients = _fit_ridge(rows, features, (2 * label - 1) * log(3))
    log_odds = F.col("log_odds")
    probability = F.col("chance")
    weight = F.col("weight")
    clipped = F.least(
        F.greatest(1 / (1 + F.exp(-log_odds)), F.lit(_MIN_PROBABILITY)),
        F.lit(1 - _MIN_PROBABILITY),
    )
    for _ in range(_MAX_ITERATIONS):
        scored_df = rows.withColumn(
            "log_odds", _linear_predictor(features, coefficients)
        ).withColumn("chance", clipped)
        weighted_df = scored_df.withColumn("weight", probability * (1 - probability))
        moments = _compute_weighted_moments(
            weighted_df, [*features, log_odds + (label - probability) / weight], weight
        )
        previous = coefficients
        coefficients = _solve_normal_equations(
            *moments, np.full(len(features), _L2_PENALTY)
        )
        if np.abs(coefficients - previous).max() < _TOLERANCE:
            break
    return coefficients


def _compute_weighted_moments(
    rows: DataFrame, columns: list[Column], weight: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted means and covariance matrix of the columns."""
    terms = [F.lit(1.0), *columns]
    row_indices, col_indices = np.triu_indices(len(terms))
    sums = rows.agg(
        *(F.sum(weight * terms[i] * terms[j]) for i, j in zip(row_indices, col_indices))
    ).first()
    if None in tuple(sums):
        raise ValueError("There are no examples to fit a model to")
    raw_moments = np.empty((len(terms), len(terms)))
    raw_moments[row_indices, col_indices] = raw_moments[col_indices, row_indices] = (
        np.array(sums) / sums[0]
    )
    means = raw_moments[0, 1:]
    covariances = raw_moments[1:, 1:] - np.outer(means, means)
    # Zero out the covariances of constant columns, which contain only rounding error.
    has_variance = np.diag(covariances) > 1e-12 * means**2
    return means, covariances * np.outer(has_variance, has_variance)


def _solve_normal_equations(
    means: np.ndarray, covariances: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the intercept and weights from regressing the last column on the others."""
    weights = np.linalg.lstsq(
        covariances[:-1, :-1] + np.diag(penalties), covariances[:-1, -1], rcond=None
    )[0]
    return np.append(means[-1] - means[:-1] @ weights, weights)
