"""Category-based forecasts for products with limited sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.forecasting.weekly import product_series
from ordermart.functions.numbers import coalesce_zero, safe_divide
from ordermart.functions.times import weeks_between
from ordermart.operators.joins import lookup_join, with_group_aggregates
from ordermart.plans.sales import load_product_categories
from ordermart.scratch import materialize
from ordermart.sources.dataset import Dataset

TREND_WEEKS = 13
LAUNCH_WEEKS = 4


def forecast_top_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each category's 13-week trend and allocate it to products by recent sales.

    Product forecasts therefore sum to the category forecast.
    """
    dataset = Dataset(spark, data_dir)
    series = product_series(dataset)
    # A least-squares fit over weeks 1..n, evaluated at n + 1, weights week i by
    # 2 (3 i - n - 2) / (n (n - 1)). Zero-sales weeks contribute 0, so no gap filling is needed.
    week_index = TREND_WEEKS - series.weeks_ago(F.col("week_start"))
    weight = 2 * (3 * week_index - TREND_WEEKS - 2)
    scale = TREND_WEEKS * (TREND_WEEKS - 1)
    products = materialize(
        series.active_weeks.filter(week_index >= 1)
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"), F.sum(weight * F.col("units")).alias("trend")
        )
        .join(load_product_categories(dataset), "product_id", "left")
    )
    share = safe_divide("units", "category_units")
    return with_group_aggregates(
        products,
        "category",
        category_units=F.sum("units"),
        category_forecast=F.greatest(F.sum("trend") / scale, F.lit(0.0)),
    ).select(
        "product_id",
        "category",
        series.next_week.alias("forecast_week"),
        "category_forecast",
        share.alias("product_share"),
        (F.col("category_forecast") * share).alias("forecast_units"),
    )


def forecast_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast catalogue products with under four weeks of history from peers' launch sales.

    Peers are the established products in the same category, falling back to all established
    products if the category has none.
    """
    dataset = Dataset(spark, data_dir)
    series = product_series(dataset)
    week = F.col("week_start")
    is_launch = weeks_between(F.min(week).over(series.in_order), week) < LAUNCH_WEEKS
    launches = (
        series.active_weeks.withColumn(
            "launch_units", F.when(is_launch, F.col("units"))
        )
        .groupBy("product_id")
        .agg(
            series.length().alias("series_weeks"),
            F.sum("launch_units").alias("launch_units"),
        )
    )
    products = materialize(
        load_product_categories(dataset)
        .join(launches, "product_id", "left")
        .withColumn("series_weeks", coalesce_zero("series_weeks"))
    )
    is_established = F.col("series_weeks") >= LAUNCH_WEEKS
    established_products = products.filter(is_established)
    peer_stats = F.struct(
        F.count("*").alias("peer_count"),
        (F.avg("launch_units") / LAUNCH_WEEKS).alias("forecast_units"),
    ).alias("peers")
    category_stats = established_products.groupBy("category").agg(peer_stats)
    return (
        lookup_join(
            products.filter(~is_established),
            category_stats,
            "category",
            match_nulls=True,
        )
        .withColumn(
            "peers", F.coalesce("peers", established_products.agg(peer_stats).scalar())
        )
        .select("product_id", "category", "series_weeks", "peers.*")
    )
