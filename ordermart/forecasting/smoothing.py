"""One-week-ahead forecasts based on each product's own sales history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.forecasting.weekly import product_series
from ordermart.functions.numbers import safe_divide, total
from ordermart.functions.times import weeks_between
from ordermart.operators.columns import with_column_evaluated_once
from ordermart.scratch import materialize, output_folder
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import write_partitions

MOVING_AVERAGE_WEEKS = 4
SMOOTHING_ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))
CROSTON_ALPHA = 0.1

# Differences below this are rounding noise and neither affect alpha selection nor count as demand.
_ERROR_TOLERANCE = 1e-9


def upsert_forecasts(forecasts: DataFrame, path: str) -> DataFrame:
    """Write forecasts, overwriting matching ``forecast_week`` partitions, and return them."""
    forecasts = materialize(forecasts)
    write_partitions(forecasts, path, ["forecast_week"])
    return forecasts


def forecast_moving_average(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write four-week moving-average forecasts of units and revenue per product."""
    series = product_series(Dataset(spark, data_dir), F.sum("price").alias("revenue"))
    is_recent = series.weeks_ago(F.col("week_start")) < MOVING_AVERAGE_WEEKS
    weeks_used = F.least(series.length(), F.lit(MOVING_AVERAGE_WEEKS))
    forecasts = series.active_weeks.groupBy("product_id").agg(
        series.next_week.alias("forecast_week"),
        weeks_used.alias("weeks_used"),
        safe_divide(total(F.when(is_recent, F.col("units"))), weeks_used).alias(
            "forecast_units"
        ),
        safe_divide(total(F.when(is_recent, F.col("revenue"))), weeks_used).alias(
            "forecast_revenue"
        ),
    )
    output_dir = output_folder(spark, output)
    return upsert_forecasts(forecasts, f"{output_dir}/moving_average_forecasts.parquet")


def forecast_exp_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product by exponential smoothing, choosing alpha to minimize squared error.

    Ties are broken by choosing the smallest alpha.
    """
    series = product_series(Dataset(spark, data_dir))
    week = F.col("week_start")
    next_active_week = F.coalesce(F.lead(week).over(series.in_order), series.next_week)
    histories = (
        series.active_weeks.withColumn(
            "quiet_weeks", weeks_between(week, next_active_week) - 1
        )
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(week, "units", "quiet_weeks"))).alias(
                "history"
            )
        )
    )
    fits = F.transform(
        F.lit(list(SMOOTHING_ALPHAS)),
        lambda alpha: _fit_exp_smoothing(F.col("history"), alpha),
    )
    min_error = F.array_min("fits.squared_error")
    best_fit = F.filter(
        "fits",
        lambda fit: fit["squared_error"] - min_error
        <= (1 + min_error) * _ERROR_TOLERANCE,
    )[0]
    level = F.col("best.level")
    return (
        with_column_evaluated_once(histories, "fits", fits)
        .withColumn("best", best_fit)
        .select(
            "product_id",
            series.next_week.alias("forecast_week"),
            "best.alpha",
            F.when(level < _ERROR_TOLERANCE, 0.0)
            .otherwise(level)
            .alias("forecast_units"),
        )
    )


def _fit_exp_smoothing(history: Column, alpha: Column) -> Column:
    """Smooth one series and return ``alpha``, the final ``level`` and the total ``squared_error``.

    Most products have no sales in most weeks. Over a run of zero-sales weeks, the level decays
    geometrically and equals the absolute error, so the whole run is computed in closed form.
    """

    def make_state(level: Column, squared_error: Column) -> Column:
        return F.struct(
            alpha.alias("alpha"),
            level.alias("level"),
            squared_error.alias("squared_error"),
        )

    def update_state(state: Column, week: Column) -> Column:
        error = week["units"] - state["level"]
        level = state["level"] + alpha * error
        decay = F.pow(1 - alpha, week["quiet_weeks"])
        gap_squared_error = level * level * (1 - decay * decay) / (alpha * (2 - alpha))
        return make_state(
            level * decay, state["squared_error"] + error * error + gap_squared_error
        )

    return F.aggregate(
        history,
        make_state(history[0]["units"].cast("double"), F.lit(0.0)),
        update_state,
    )


def forecast_intermittent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast intermittent demand by smoothing demand sizes and intervals (Croston's method).

    The recurrence unrolls into a weighted sum in which each week with sales decays the weights of
    all earlier weeks, so no iteration is needed.
    """
    series = product_series(Dataset(spark, data_dir))
    week = F.col("week_start")
    previous_week = F.lag(week).over(series.in_order)
    unbounded_window = series.in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_later_weeks = F.count("*").over(unbounded_window) - F.row_number().over(
        series.in_order
    )
    base_weight = F.when(previous_week.isNull(), 1.0).otherwise(CROSTON_ALPHA)
    weighted_weeks = series.active_weeks.withColumns(
        {
            "interval": F.coalesce(weeks_between(previous_week, week), F.lit(1)),
            "weight": base_weight * F.pow(1 - CROSTON_ALPHA, num_later_weeks),
        }
    )

    def weighted_mean(col_name: str) -> Column:
        return F.sum(F.col("weight") * F.col(col_name)) / F.sum("weight")

    return (
        weighted_weeks.groupBy("product_id")
        .agg(
            series.next_week.alias("forecast_week"),
            weighted_mean("units").alias("demand_size"),
            weighted_mean("interval").alias("demand_interval"),
        )
        .withColumn("forecast_units", F.col("demand_size") / F.col("demand_interval"))
    )
