"""Forecast next week's unit demand per product and per region, and recommend stock levels.

Most series have intermittent demand, too sparse to fit individually, so all share one global
model. It learns weights for a series' recent and long-run sales rates, a discount for the first
weeks of a new series, and the uplift from upcoming holidays.

Units are forecast as orders times units per order. Every unit counts towards the second factor,
which is estimated robustly: it reflects a shop that regularly sells in packs, but is barely
affected by a single bulk purchase.

Forecasts cover the last eight weeks, which are held out from training for evaluation, and the
following week.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.forecasting.backtest import (
    BASELINE_METHODS,
    compute_error_metrics_by_category,
    with_baseline_forecasts,
)
from ordermart.forecasting.features import with_holiday_features
from ordermart.forecasting.smoothing import upsert_forecasts
from ordermart.functions.numbers import coalesce_zero
from ordermart.functions.times import add_weeks
from ordermart.models.linear import LinearModel
from ordermart.operators.joins import lookup_join
from ordermart.operators.series import WeeklySeries
from ordermart.plans.sales import (
    load_product_categories,
    product_sales,
    load_sales,
    with_category,
)
from ordermart.scratch import materialize, output_folder, store
from ordermart.sources.dataset import Dataset

TEST_WEEKS = 8
RATE_WINDOWS = (1, 4, 13, 52)
HOLIDAY_HORIZONS = (1, 2, 3)

# Pseudo-count of orders used to shrink a series' order size towards the global mean.
PRIOR_ORDERS = 3

SERVICE_LEVEL = 0.9
MIN_WEEKS_PER_BAND = 50

_RATE_FEATURES = (
    *(f"rate_{weeks}" for weeks in RATE_WINDOWS),
    "novelty",
    "launch_rate",
)
_HOLIDAY_FEATURES = {f"holidays_in_{weeks}": weeks for weeks in HOLIDAY_HORIZONS}


def build_demand_series(sales: DataFrame, *keys: str) -> WeeklySeries:
    """Aggregate weekly sales per key, with an ``orders`` count and summed order ``log_sizes``."""
    orders = sales.groupBy(*keys, "order_id", "purchased_at").count()
    measures = [F.count("*").alias("orders"), F.sum(F.log("count")).alias("log_sizes")]
    return WeeklySeries.aggregate(
        orders, keys, "purchased_at", F.sum("count"), *measures
    )


def build_demand_examples(
    series: WeeklySeries, holidays: DataFrame | None = None
) -> DataFrame:
    """Build one row per demand series and ``forecast_week``, with features from prior weeks.

    Rates are orders per week, and ``order_size`` is the geometric mean of units per order.
    ``actual_orders`` and ``actual_units`` are the labels. ``is_training`` is false from the test
    weeks on. The result is persisted, partitioned by ``is_training``, for fitting and scoring.
    """
    window, age = series.in_order, F.col("age")
    running_totals = {
        name: F.sum(name).over(window) for name in ("orders", "log_sizes")
    }
    labels = {
        f"actual_{name}": F.lead(coalesce_zero(name)).over(window)
        for name in ("orders", "units")
    }
    cumulative_orders = F.col("orders")
    rates = {
        f"rate_{weeks}": (
            cumulative_orders - F.lag(cumulative_orders, weeks, 0).over(window)
        )
        / F.least(age, F.lit(weeks))
        for weeks in RATE_WINDOWS
    }
    log_sizes = F.col("log_sizes") + PRIOR_ORDERS * _mean_log_order_size(series)
    examples = (
        series.all_weeks()
        .withColumns({**labels, **running_totals, "age": F.count("*").over(window)})
        .withColumns({**rates, "novelty": 1 / age})
        .withColumn("order_size", F.exp(log_sizes / (cumulative_orders + PRIOR_ORDERS)))
        .withColumn("forecast_week", add_weeks(F.col("week_start"), 1))
        .withColumn("launch_rate", F.col("rate_52") * F.col("novelty"))
        .withColumn(
            "is_training", series.weeks_ago(F.col("forecast_week")) >= TEST_WEEKS
        )
        .drop(*running_totals, "age", "weeks_since_active")
    )
    if holidays is not None:
        # Holiday uplift is proportional to the series' baseline sales rate.
        examples = with_holiday_features(
            examples, holidays, **_HOLIDAY_FEATURES
        ).withColumns(
            {name: F.col(name) * F.col("rate_13") for name in _HOLIDAY_FEATURES}
        )
    return store(examples, partition_by=["is_training"])


def fit_demand(examples: DataFrame) -> LinearModel:
    """Fit expected units, in multiples of ``order_size``, on the training weeks of the examples.

    Inverse-variance weighting prevents best sellers from dominating the fit. The geometric mean
    underestimates the arithmetic mean, so the model is scaled by the median weekly bias correction
    factor. Recurring large orders are therefore forecast in full.
    """
    features = [
        name
        for name in (*_RATE_FEATURES, *_HOLIDAY_FEATURES)
        if name in examples.columns
    ]
    training_df = examples.filter("is_training")
    actual_orders = F.col("actual_orders")
    weight = 1 / _variance(F.col("rate_52"))
    model = LinearModel.fit_least_squares(
        training_df, dict.fromkeys(features, 0.0), actual_orders, weight
    )
    correction = F.sum("actual_units") / F.sum(actual_orders * F.col("order_size"))
    weekly_corrections = (
        training_df.filter(actual_orders > 0)
        .groupBy("forecast_week")
        .agg(correction.alias("shortfall"))
    )
    return model.times(weekly_corrections.agg(F.median("shortfall")).first()[0] or 1.0)


def score_demand(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Add ``forecast_units`` to the output of ``build_demand_examples``."""
    forecast_units = F.greatest(model.score(), F.lit(0.0)) * F.col("order_size")
    return examples.withColumn("forecast_units", forecast_units)


def _mean_log_order_size(series: WeeklySeries) -> Column:
    """Return the mean log units per order across all series, before the test weeks."""
    training_weeks = series.active_weeks.filter(
        series.weeks_ago(F.col("week_start")) >= TEST_WEEKS
    )
    return training_weeks.agg(
        coalesce_zero(F.sum("log_sizes") / F.sum("orders"))
    ).scalar()


def _variance(rate: Column) -> Column:
    """Approximate the variance of weekly orders as Poisson noise plus about 30% rate variation."""
    return 0.25 + rate + 0.1 * rate * rate


def _select_holdout_predictions(
    scored_df: DataFrame, series: WeeklySeries, prediction_col: str
) -> DataFrame:
    holdout_df = scored_df.filter(~F.col("is_training"))
    return holdout_df.select(
        *series.keys, "forecast_week", "actual_units", prediction_col
    )


def _fit_and_store(
    series: WeeklySeries, dataset: Dataset, output_dir: str, name: str
) -> DataFrame:
    examples = build_demand_examples(series, dataset.holidays)
    model = fit_demand(examples)
    model.save(dataset.spark, f"{output_dir}/{name}_model.parquet")
    forecasts = _select_holdout_predictions(
        score_demand(model, examples), series, "forecast_units"
    )
    return upsert_forecasts(forecasts, f"{output_dir}/{name}_forecasts.parquet")


def forecast_product_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train one model across all products, and save it with each product's weekly forecasts."""
    dataset = Dataset(spark, data_dir)
    series = build_demand_series(product_sales(dataset), "product_id")
    return _fit_and_store(series, dataset, output_folder(spark, output), "product")


def forecast_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product model with the baseline methods on the test weeks, per category.

    This shows where the model outperforms the baselines, and where a simple average does as well.
    """
    dataset = Dataset(spark, data_dir)
    series = build_demand_series(product_sales(dataset), "product_id")
    series = series.with_attributes(load_product_categories(dataset))
    examples = build_demand_examples(series, dataset.holidays)
    recent_forecasts = (
        score_demand(fit_demand(examples), examples)
        .withColumnRenamed("forecast_units", "model")
        .filter(
            series.weeks_ago(F.col("week_start"))
            < TEST_WEEKS + max(BASELINE_METHODS.values())
        )
    )
    test_weeks = with_baseline_forecasts(
        recent_forecasts, series.in_order, ahead=1
    ).filter(~F.col("is_training") & F.col("actual_units").isNotNull())
    return compute_error_metrics_by_category(
        test_weeks, "actual_units", ["model", *BASELINE_METHODS]
    )


def forecast_regional_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model and save weekly forecasts per state and category, for stock allocation."""
    dataset = Dataset(spark, data_dir)
    sales = with_category(load_sales(dataset, "customer_state"), dataset)
    series = build_demand_series(sales, "customer_state", "category")
    return _fit_and_store(series, dataset, output_folder(spark, output), "regional")


def forecast_stock_levels(
    spark: SparkSession, data_dir: str, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Estimate the whole units needed to meet each product's weekly demand at ``service_level``.

    Stock is the forecast plus a safety margin. The margin is the empirical quantile of past
    forecast errors among products with a similar sales rate, so no distribution is assumed.
    """
    series = build_demand_series(product_sales(Dataset(spark, data_dir)), "product_id")
    examples = build_demand_examples(series)
    forecast = F.col("forecast_units")
    rate = forecast / F.col("order_size")
    stddev = F.sqrt(_variance(rate)) * F.col("order_size")
    scored_df = score_demand(fit_demand(examples), examples).withColumn(
        "band", _rate_band(rate)
    )
    standardized_error = (F.col("actual_units") - forecast) / stddev
    margins = _error_quantiles(
        scored_df.filter("is_training"), standardized_error, service_level
    )
    global_margin = margins.filter(F.col("band").isNull()).select("margin").scalar()
    band_margins = margins.filter(F.col("weeks") >= MIN_WEEKS_PER_BAND)
    stock_units = F.round(
        forecast + coalesce_zero(F.coalesce("margin", global_margin)) * stddev
    )
    stock_levels = lookup_join(scored_df, band_margins, "band").withColumn(
        "stock_units", F.greatest(stock_units, F.lit(0.0))
    )
    return _select_holdout_predictions(stock_levels, series, "stock_units")


def _rate_band(rate: Column) -> Column:
    """Bucket rates into log-scale bands about 30% wide, with near-zero rates sharing one band."""
    return F.floor(4 * F.log(rate + 0.05))


def _error_quantiles(
    training_df: DataFrame, error: Column, quantile: float
) -> DataFrame:
    """Compute the error quantile (``margin``) per ``band``, plus an overall row with a null band.

    Uses a histogram, which unlike a sketch is deterministic. Bins are 0.01 wide near 0 and 1% wide
    in the tails, which keeps the bin count small for errors of any magnitude.
    """
    upper_edge = F.sinh(F.ceil(F.asinh(error) * 100) / 100)
    histogram = training_df.groupBy("band", upper_edge.alias("error")).count()
    return materialize(
        histogram.rollup("band").agg(
            F.sum("count").alias("weeks"),
            F.percentile("error", quantile, F.col("count")).alias("margin"),
        )
    )
