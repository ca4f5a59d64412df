"""Per-order aggregates of reviews, payments and items.

Each table is aggregated before joining to avoid fan-out. Rows with a null order id are excluded,
and duplicate rows are not removed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import total
from ordermart.operators.columns import money_as_double, nan_as_null
from ordermart.sources.dataset import Dataset


def aggregate_by_order(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per non-null ``order_id``."""
    return df.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(*aggregates)


def review_means(reviews: DataFrame) -> DataFrame:
    """Return each order's mean ``review_score``, or null if none of its reviews has a score."""
    return aggregate_by_order(
        reviews, F.avg(nan_as_null(reviews, "review_score")).alias("review_score")
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return each order's ``total_payment``."""
    return aggregate_by_order(
        payments, total(nan_as_null(payments, "payment_value")).alias("total_payment")
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Return each order's total value, total freight and maximum ``order_item_id``.

    Despite its name, ``number_of_items_ordered`` is not a row count: it ignores duplicate rows and
    includes gaps in the item sequence.
    """
    return aggregate_by_order(
        items,
        total(nan_as_null(items, "price")).alias("total_order_value"),
        total(nan_as_null(items, "freight_value")).alias("total_freight_value"),
        F.max(nan_as_null(items, "order_item_id")).alias("number_of_items_ordered"),
    )


def order_review_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score for each reviewed order."""
    return review_means(Dataset(spark, data_dir).reviews)


def order_payment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount paid for each order with payments."""
    return money_as_double(payment_totals(Dataset(spark, data_dir).payments))


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total value, total freight and maximum item number for each order with items."""
    return money_as_double(item_totals(Dataset(spark, data_dir).items))


def order_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the review, payment and item aggregates on ``order_id``.

    Unlike gold, this keeps unmatched orders: metrics are null where a table has no matching rows.
    """
    data = Dataset(spark, data_dir)
    return money_as_double(
        review_means(data.reviews)
        .join(payment_totals(data.payments), "order_id", "full")
        .join(item_totals(data.items), "order_id", "full")
    )
