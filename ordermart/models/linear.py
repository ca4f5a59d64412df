"""Linear models that are stored as one row and scored as a plain column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import total
from ordermart.sources.parquet import write_table

# Minimal L2 regularization to keep the solution unique when features are collinear.
RIDGE = 1e-4
LOGISTIC_CONVERGENCE_TOLERANCE = 1e-4

# Cap on log-scale predictions. Larger values are unrealistic and risk overflowing exp().
_MAX_LOG_VALUE = 50.0


def compute_feature_means(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return each feature's mean for imputing missing values, or 0 for an all-null feature."""
    means = df.agg(*map(F.avg, features)).first()
    return {name: mean or 0.0 for name, mean in zip(features, means)}


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in ``combinations_with_replacement`` order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _impute_features(defaults: Mapping[str, float]) -> dict[str, Column]:
    return {
        name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()
    }


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature.

    ``defaults`` maps each feature column to the value used to impute its nulls.
    """

    intercept: float
    coefficients: dict[str, float]
    defaults: dict[str, float]

    @classmethod
    def fit_least_squares(
        cls,
        df: DataFrame,
        defaults: dict[str, float],
        label: Column,
        weight: Column | int = 1,
    ) -> "LinearModel":
        """Fit weighted least squares on the rows with a non-null label.

        A single aggregation computes the normal equations. MLlib would solve the same system, but
        builds a vector per row and rescans the data for its training summary.
        """
        columns = {
            "intercept": F.lit(1.0),
            **_impute_features(defaults),
            "label": label.cast("double"),
        }
        column_pairs = combinations_with_replacement(map(F.col, columns), 2)
        upper_triangle = (
            df.filter(label.isNotNull())
            .withColumns({**columns, "weight": F.lit(weight)})
            .agg(*(total(F.col("weight") * a * b) for a, b in column_pairs))
            .first()
        )
        gram_matrix = build_symmetric_matrix(upper_triangle, len(columns))
        penalty = RIDGE * gram_matrix[0, 0] * np.diag([0] + [1] * len(defaults))
        solution, *_ = np.linalg.lstsq(
            gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1]
        )
        intercept, *coefficients = solution.tolist()
        return cls(intercept, dict(zip(defaults, coefficients)), defaults)

    @classmethod
    def fit_logistic(
        cls, df: DataFrame, defaults: dict[str, float], label: Column
    ) -> "LinearModel":
        """Fit logistic regression on the rows with a non-null boolean label."""
        examples = df.filter(label.isNotNull()).select(
            array_to_vector(F.array(*_impute_features(defaults).values())).alias(
                "features"
            ),
            label.cast("double").alias("label"),
        )
        if examples.isEmpty():
            return cls(0.0, dict.fromkeys(defaults, 0.0), defaults)
        estimator = LogisticRegression(
            family="binomial", regParam=RIDGE, tol=LOGISTIC_CONVERGENCE_TOLERANCE
        )
        model = estimator.fit(examples)
        return cls(
            model.intercept, dict(zip(defaults, model.coefficients.tolist())), defaults
        )

    def times(self, factor: float) -> "LinearModel":
        """Return a copy with the intercept and coefficients scaled by ``factor``."""
        coefficients = {
            name: factor * value for name, value in self.coefficients.items()
        }
        return LinearModel(factor * self.intercept, coefficients, self.defaults)

    def score(self) -> Column:
        """Return the linear prediction for each row."""
        terms = (
            value * self.coefficients[name]
            for name, value in _impute_features(self.defaults).items()
        )
        return sum(terms, F.lit(self.intercept))

    def quantity(self, offset: Column | float = 0.0) -> Column:
        """Return a finite, non-negative prediction on the original scale of a ``log1p`` label."""
        log_prediction = F.least(self.score() + offset, F.lit(_MAX_LOG_VALUE))
        return F.expm1(F.greatest(log_prediction, F.lit(0.0)))

    def probability(self) -> Column:
        """Return the predicted probability of a logistic model."""
        return 1 / (1 + F.exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a one-row table."""

        def to_struct(values: dict[str, float]) -> Column:
            return F.struct(
                *(F.lit(value).alias(name) for name, value in values.items())
            )

        model_df = spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("intercept"),
            to_struct(self.coefficients).alias("coefficients"),
            to_struct(self.defaults).alias("defaults"),
        )
        write_table(model_df, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        return cls(**spark.read.parquet(path).first().asDict(recursive=True))
