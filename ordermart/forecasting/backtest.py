"""Backtesting for the baseline forecasting methods."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from ordermart.forecasting.weekly import product_series
from ordermart.functions.numbers import safe_divide
from ordermart.plans.sales import load_product_categories
from ordermart.sources.dataset import Dataset

# Maps each method to its moving-average window size in weeks.
BASELINE_METHODS = {"last_week": 1, "mean_4": 4, "mean_13": 13}


def with_baseline_forecasts(
    weeks: DataFrame, window: WindowSpec, ahead: int = 0
) -> DataFrame:
    """Add ``BASELINE_METHODS`` forecasts for each row's week, or the next week if ``ahead=1``."""
    return weeks.withColumns(
        {
            method: F.avg("units").over(
                window.rowsBetween(ahead - num_weeks, ahead - 1)
            )
            for method, num_weeks in BASELINE_METHODS.items()
        }
    )


def compute_error_metrics_by_category(
    forecasts: DataFrame, actual_col: str, methods: Iterable[str]
) -> DataFrame:
    """Compute error metrics per category and method. Each method names a forecast column."""

    def build_metrics(method: str) -> Column:
        error = F.col(actual_col) - F.col(method)
        return F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("forecast_count"),
            F.sum(actual_col).alias("actual_units"),
            F.sum(method).alias("forecast_units"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            safe_divide(F.sum(F.abs(error)), F.sum(actual_col)).alias("wape"),
        )

    return (
        forecasts.groupBy("category")
        .agg(F.array(*map(build_metrics, methods)).alias("methods"))
        .select("category", F.inline("methods"))
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-week-ahead forecasts over the full history and compare errors by category."""
    dataset = Dataset(spark, data_dir)
    series = product_series(dataset).with_attributes(load_product_categories(dataset))
    forecasts = with_baseline_forecasts(series.all_weeks(), series.in_order)
    return compute_error_metrics_by_category(
        forecasts.dropna(subset=list(BASELINE_METHODS)), "units", BASELINE_METHODS
    )
