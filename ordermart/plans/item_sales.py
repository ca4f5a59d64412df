"""Item-level sales table for modelling, with one row per unit sold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero, safe_divide
from ordermart.functions.times import week_start
from ordermart.operators.columns import money_as_double
from ordermart.operators.joins import lookup_join
from ordermart.plans.order_totals import item_totals, payment_totals, review_means
from ordermart.plans.sales import load_dated_orders, with_category
from ordermart.scratch import output_folder
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import write_preserving_empty_strings


def item_sales_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fact table with one row per sale and additive amounts, partitioned by category.

    Gold duplicates items per payment and drops unreviewed orders. Here every sale appears once, and
    an order's payments are allocated to its items in proportion to price plus freight.
    """
    data = Dataset(spark, data_dir)
    orders = (
        load_dated_orders(data, "customer_state")
        .join(item_totals(data.items), "order_id")
        .join(payment_totals(data.payments), "order_id", "left")
        .join(review_means(data.reviews), "order_id", "left")
    )
    sellers = data.sellers.select("seller_id", "seller_state")
    items = lookup_join(with_category(data.items, data), sellers, "seller_id")
    allocation_ratio = safe_divide(
        coalesce_zero("price") + coalesce_zero("freight_value"),
        F.col("total_order_value") + F.col("total_freight_value"),
    )
    item_sales = lookup_join(items, orders, "order_id", "inner").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "order_status",
        "purchased_at",
        week_start(F.col("purchased_at")).alias("week_start"),
        "price",
        "freight_value",
        (F.col("total_payment").cast("double") * allocation_ratio).alias(
            "allocated_payment"
        ),
        "review_score",
        "customer_state",
        "seller_state",
        "category",
    )
    path = f"{output_folder(spark, output)}/item_sales.parquet"
    return money_as_double(
        write_preserving_empty_strings(item_sales, path, ["category"])
    )
