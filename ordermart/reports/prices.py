"""Price correlations, price elasticity and price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import correlation, exact_mean
from ordermart.functions.times import week_start, weeks_between
from ordermart.operators.columns import money_as_double
from ordermart.operators.joins import lookup_join
from ordermart.operators.ordering import collapse_runs
from ordermart.operators.ranks import correlation_matrix
from ordermart.plans.order_totals import review_means
from ordermart.plans.sales import load_product_categories, product_sales
from ordermart.sources.dataset import Dataset

PRICE_FACTORS = (
    "price",
    "freight_value",
    "review_score",
    "product_weight_g",
    "product_photos_qty",
)
DECIMALS = 6

# Variation below this threshold is floating-point noise, so no slope or correlation is reported.
_EPSILON = 1e-9


def load_price_factors(data: Dataset) -> DataFrame:
    """Load each item's ``PRICE_FACTORS`` as doubles, dropping rows with any missing value."""
    products = data.products.select(
        "product_id", "product_weight_g", "product_photos_qty"
    )
    reviewed_items = lookup_join(
        data.items, review_means(data.reviews), "order_id", "inner"
    )
    return (
        lookup_join(reviewed_items, products, "product_id", "inner")
        .select(*(F.col(name).cast("double") for name in PRICE_FACTORS))
        .dropna()
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the ``PRICE_FACTORS``."""
    matrix = correlation_matrix(load_price_factors(Dataset(spark, data_dir)))
    return matrix.withColumns(
        {name: F.round(name, DECIMALS) for name in ("pearson", "spearman")}
    )


def _weekly_prices(data: Dataset, *customer_columns: str) -> DataFrame:
    """Compute ``volume`` and mean ``price`` per product and week for sales priced above zero."""
    week = week_start(F.col("purchased_at")).alias("week_start")
    return (
        product_sales(data, *customer_columns)
        .filter(F.col("price") > 0)
        .groupBy(*customer_columns, "product_id", week)
        .agg(F.count("*").alias("volume"), exact_mean("price").alias("price"))
    )


def price_volume_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate week-over-week changes in product price and volume for each state."""
    week_window = Window.partitionBy("customer_state", "product_id").orderBy(
        "week_start"
    )
    weekly_changes = (
        _weekly_prices(Dataset(spark, data_dir), "customer_state")
        .withColumns(
            {
                "gap": weeks_between(
                    F.lag("week_start").over(week_window), F.col("week_start")
                ),
                "price_change": F.col("price") / F.lag("price").over(week_window) - 1,
                "volume_change": F.col("volume") / F.lag("volume").over(week_window)
                - 1,
            }
        )
        .filter(F.col("gap") == 1)
    )
    has_variance = (
        F.least(F.stddev_pop("price_change"), F.stddev_pop("volume_change")) >= _EPSILON
    )
    coefficient = F.when(has_variance, correlation("price_change", "volume_change"))
    return weekly_changes.groupBy("customer_state").agg(
        F.count("*").alias("step_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.round(coefficient, DECIMALS).alias("correlation"),
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate elasticity per category: the percent change in weekly units per 1% change in price.

    Fits a log-log regression with product fixed effects, so that differences between cheap and
    expensive products are not mistaken for the effect of a price change.
    """
    data = Dataset(spark, data_dir)
    log_price = F.log("price")
    log_volume = F.log("volume")
    week_count = F.count("*")
    product_stats = (
        _weekly_prices(data)
        .groupBy("product_id")
        .agg(
            week_count.alias("weeks"),
            (F.covar_pop(log_price, log_volume) * week_count).alias("covariation"),
            (F.var_pop(log_price) * week_count).alias("variation"),
        )
        .join(load_product_categories(data), "product_id", "left")
    )
    slope = F.when(
        F.sum("variation") >= _EPSILON, F.sum("covariation") / F.sum("variation")
    )
    return product_stats.groupBy("category").agg(
        F.count("*").alias("product_count"),
        F.sum("weeks").alias("observation_count"),
        F.round(slope, DECIMALS).alias("elasticity"),
    )


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history per product and seller, with one row per run of same-price sales."""
    offer_keys = ["product_id", "seller_id"]
    sale_counts = (
        product_sales(Dataset(spark, data_dir))
        .filter(F.col("seller_id").isNotNull() & F.col("price").isNotNull())
        .groupBy(*offer_keys, "purchased_at", "price")
        .count()
    )
    periods = collapse_runs(
        sale_counts, offer_keys, "purchased_at", "price", "price", F.col("count")
    )
    return money_as_double(
        periods.select(
            *offer_keys,
            F.col("run_no").alias("period_no"),
            "price",
            F.col("previous_value").alias("previous_price"),
            F.col("first_at").alias("first_sold_at"),
            F.col("last_at").alias("last_sold_at"),
            F.col("size").alias("units"),
        )
    )
