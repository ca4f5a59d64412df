"""Approximate reports built on sketches, whose size is bounded regardless of data volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.times import month_start, week_start
from ordermart.plans.sales import product_sales, load_sales, with_category
from ordermart.reports.buyers import BUYER_KEY
from ordermart.scratch import output_folder
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import write_table

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB.
BUYER_SKETCH_BITS = 14
TRAILING_WEEKS = 13

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A frequent-items sketch of this size has a count error below 0.03% of all rows. A 0.15% threshold
# thus includes every product above 0.2% and none below 0.1%, so fewer than 1,000 products qualify.
TRACKED_PRODUCTS = 10_000
BEST_SELLER_SHARE = 0.0015
MAX_BEST_SELLERS = 1_000


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per category for each week and its trailing 13-week window.

    The weekly sketches are written to Parquet so that ``estimate_buyers_between`` can query any
    range of weeks without rescanning the sales data.
    """
    data = Dataset(spark, data_dir)
    weekly_sketches = (
        with_category(
            load_sales(data, BUYER_KEY).filter(F.col(BUYER_KEY).isNotNull()), data
        )
        .groupBy("category", week_start(F.col("purchased_at")).alias("week_start"))
        .agg(
            F.count("*").alias("units"),
            F.hll_sketch_agg(F.xxhash64(BUYER_KEY), BUYER_SKETCH_BITS).alias("buyers"),
        )
    )
    sketches = write_table(
        weekly_sketches, f"{output_folder(spark, output)}/buyer_sketches.parquet"
    )
    trailing_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * (TRAILING_WEEKS - 1), 0)
    )
    return sketches.select(
        "category",
        "week_start",
        "units",
        F.hll_sketch_estimate("buyers").alias("buyers_week"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(trailing_window)).alias(
            "buyers_13_weeks"
        ),
    )


def estimate_buyers_between(
    sketches: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Estimate each category's distinct ``buyers`` over a range of weeks from stored sketches."""
    return (
        sketches.filter(F.col("week_start").between(first_week, last_week))
        .groupBy("category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of price and freight per category."""
    data = Dataset(spark, data_dir)
    value = F.col("value").cast("double")
    quantiles = F.percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_category(data.items, data)
        .unpivot("category", ["price", "freight_value"], "measure", "value")
        .filter(value.isNotNull())
        .groupBy("category", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's best-selling products without an exact count for every product."""
    top_products = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(MAX_BEST_SELLERS),
        F.lit(TRACKED_PRODUCTS),
    )
    return (
        product_sales(Dataset(spark, data_dir))
        .groupBy(month_start(F.col("purchased_at")).alias("month_start"))
        .agg(F.count("*").alias("month_units"), top_products.alias("leaders"))
        .select("*", F.inline("leaders").alias("product_id", "estimated_units"))
        .filter(F.col("estimated_units") >= F.col("month_units") * BEST_SELLER_SHARE)
        .select("month_start", "product_id", "month_units", "estimated_units")
    )
