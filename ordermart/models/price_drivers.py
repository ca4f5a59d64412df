"""Estimate the effect of each factor on price, controlling for the other factors."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.models.linear import build_symmetric_matrix
from ordermart.reports.prices import DECIMALS, load_price_factors
from ordermart.sources.dataset import Dataset

INTERCEPT = "intercept"

# Terms count as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-10


def price_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log price on freight, weight, photo count and rating, returning one row per term.

    Coefficients and ``r_squared`` are null if price is constant or the fit is not unique.
    """
    price, freight, weight = map(F.col, ("price", "freight_value", "product_weight_g"))
    observations = (
        load_price_factors(Dataset(spark, data_dir))
        .filter((price > 0) & (freight >= 0) & (weight > 0))
        .select(
            F.log1p(freight).alias("ln_freight"),
            F.log(weight).alias("ln_weight"),
            F.col("product_photos_qty").alias("photos"),
            "review_score",
            F.log(price).alias("ln_price"),
        )
    )
    return fit_ols(observations, "ln_price")


def fit_ols(observations: DataFrame, response: str) -> DataFrame:
    """Regress ``response`` on all other columns, using covariances computed in a single pass.

    With collinear predictors, MLlib would return one of many possible solutions. These
    coefficients are interpreted as effects, so null is returned in that case instead.
    """
    terms = [name for name in observations.columns if name != response]
    names = [*terms, response]
    count, all_vary, means, covariances = observations.agg(
        F.count("*"),
        F.least(*(F.min(name) < F.max(name) for name in names)),
        F.array(*map(F.avg, names)),
        F.array(
            *(F.covar_pop(*pair) for pair in combinations_with_replacement(names, 2))
        ),
    ).first()
    solution = _solve_ols(np.array(means), covariances) if all_vary else None
    coefficients, r_squared = solution or ([None] * len(names), None)

    rows = [
        F.struct(
            F.lit(term).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for term, value in zip([INTERCEPT, *terms], coefficients)
    ]
    return observations.sparkSession.tvf.inline(F.array(*rows)).select(
        "term",
        F.round("coefficient", DECIMALS).alias("coefficient"),
        F.lit(count).cast("long").alias("observation_count"),
        F.lit(r_squared).cast("double").alias("r_squared"),
    )


def _solve_ols(
    means: np.ndarray, upper_triangle: list[float]
) -> tuple[list[float], float] | None:
    """Return ``([intercept, *slopes], r_squared)``, or None if the predictors are collinear.

    The response must be the last variable in both inputs.
    """
    covariance = build_symmetric_matrix(upper_triangle, len(means))
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    predictor_corr = correlation[:-1, :-1]
    response_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(predictor_corr).min() < _RANK_TOLERANCE:
        return None
    standardised_slopes = np.linalg.solve(predictor_corr, response_corr)
    slopes = standardised_slopes * stddevs[-1] / stddevs[:-1]
    intercept = means[-1] - slopes @ means[:-1]
    return [float(intercept), *slopes.tolist()], float(
        standardised_slopes @ response_corr
    )
