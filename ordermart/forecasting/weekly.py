"""Weekly sales per product, the target series for all forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import exact_mean, safe_divide, total
from ordermart.functions.times import week_start
from ordermart.operators.columns import money_as_double
from ordermart.operators.series import WeeklySeries
from ordermart.plans.sales import product_sales
from ordermart.sources.dataset import Dataset

# Thresholds from Syntetos, Boylan and Croston (2005), scaled by 100 for exact comparison.
SPARSE_INTERVAL_PERCENT = 132
VARIABLE_CV_SQUARED_PERCENT = 49


def product_series(dataset: Dataset, *agg_exprs: Column) -> WeeklySeries:
    """Build a weekly series of units sold per product, with optional extra aggregates."""
    sales = product_sales(dataset)
    return WeeklySeries.aggregate(
        sales, ["product_id"], "purchased_at", F.count("*"), *agg_exprs
    )


def weekly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, orders, revenue, freight and mean price per product and week with sales."""
    return money_as_double(
        product_sales(Dataset(spark, data_dir))
        .groupBy("product_id", week_start(F.col("purchased_at")).alias("week_start"))
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
            total("price").alias("revenue"),
            total("freight_value").alias("freight"),
            exact_mean("price").alias("mean_price"),
        )
    )


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify product demand as smooth, erratic, intermittent or lumpy for model selection.

    Sparsity is measured by the average demand interval (ADI), and variability by the squared
    coefficient of variation of demand sizes.
    """
    series = product_series(Dataset(spark, data_dir))
    units = F.col("units").cast("decimal(18,0)")
    product_stats = series.active_weeks.groupBy("product_id").agg(
        series.length().alias("series_weeks"),
        F.count("*").alias("selling_weeks"),
        (F.sum(units) * F.sum(units)).alias("squared_sum"),
        F.sum(units * units).alias("sum_of_squares"),
    )
    scaled_variance = F.col("selling_weeks") * F.col("sum_of_squares") - F.col(
        "squared_sum"
    )
    is_sparse = (
        F.col("series_weeks") * 100 >= F.col("selling_weeks") * SPARSE_INTERVAL_PERCENT
    )
    is_variable = (
        scaled_variance * 100 >= F.col("squared_sum") * VARIABLE_CV_SQUARED_PERCENT
    )
    pattern = (
        F.when(is_sparse & is_variable, "lumpy")
        .when(is_sparse, "intermittent")
        .when(is_variable, "erratic")
        .otherwise("smooth")
    )
    return product_stats.select(
        "product_id",
        "series_weeks",
        "selling_weeks",
        safe_divide("series_weeks", "selling_weeks").alias("mean_interval"),
        safe_divide(scaled_variance, "squared_sum").alias("cv_squared"),
        pattern.alias("pattern"),
    )
