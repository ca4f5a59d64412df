"""Reconciliation of orders, revenue and payments across the source exports and gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero, total
from ordermart.operators.columns import money_as_double
from ordermart.operators.joins import lookup_join
from ordermart.plans.order_totals import item_totals, payment_totals, aggregate_by_order
from ordermart.plans.sales import load_product_categories
from ordermart.sources.dataset import Dataset


def _count_rows_per_order(df: DataFrame, count_column: str) -> DataFrame:
    return aggregate_by_order(df, F.count("*").alias(count_column))


def gold_dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders dropped by gold's inner joins, with the reasons and lost revenue."""
    data = Dataset(spark, data_dir)
    known_products = data.products.select("product_id", F.lit(True).alias("is_listed"))
    item_aggregates = aggregate_by_order(
        lookup_join(data.items, known_products, "product_id"),
        F.count("is_listed").alias("listed_items"),
        F.sum("price").alias("revenue"),
    )
    drop_reasons = {
        "no_items": F.col("listed_items").isNull(),
        "no_payments": F.col("payments").isNull(),
        "no_reviews": F.col("reviews").isNull(),
        "no_listed_product": F.col("listed_items").eqNullSafe(0),
    }
    return money_as_double(
        data.orders.join(item_aggregates, "order_id", "left")
        .join(_count_rows_per_order(data.payments, "payments"), "order_id", "left")
        .join(_count_rows_per_order(data.reviews, "reviews"), "order_id", "left")
        .withColumns(drop_reasons)
        .filter(F.greatest(*drop_reasons))
        .select(
            "order_id",
            "order_status",
            *drop_reasons,
            coalesce_zero("revenue").alias("lost_revenue")
        )
    )


def gold_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each category's item revenue with the sum of ``price`` in gold.

    Gold revenue is item revenue, minus dropped items, plus duplicates from the payments join
    fan-out. The fan-out is computed per order, without building gold.
    """
    data = Dataset(spark, data_dir)
    orders_in_gold = (
        _count_rows_per_order(data.payments, "payments")
        .join(_count_rows_per_order(data.reviews, "reviews"), "order_id")
        .join(data.orders.select("order_id"), "order_id")
    )
    known_products = load_product_categories(data).withColumn("is_listed", F.lit(True))
    items = lookup_join(
        lookup_join(data.items, orders_in_gold, "order_id"),
        known_products,
        "product_id",
    )
    price = F.col("price")
    fan_out = coalesce_zero(F.when(F.col("is_listed"), F.col("payments")))
    return money_as_double(
        items.groupBy("category").agg(
            F.count("*").alias("item_rows"),
            F.sum(fan_out).alias("gold_rows"),
            total(price).alias("item_revenue"),
            total(F.when(fan_out == 0, price)).alias("dropped_revenue"),
            total(F.when(fan_out > 1, price * (fan_out - 1))).alias("repeated_revenue"),
            total(price * fan_out).alias("gold_revenue"),
        )
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments differ from item prices plus freight by at least one cent."""
    data = Dataset(spark, data_dir)
    billed = F.col("total_order_value") + F.col("total_freight_value")
    paid = F.col("total_payment")
    difference = coalesce_zero(paid) - coalesce_zero(billed)
    mismatch_type = (
        F.when(billed.isNull(), "no_items")
        .when(paid.isNull(), "no_payments")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return money_as_double(
        data.orders.join(item_totals(data.items), "order_id", "left")
        .join(payment_totals(data.payments), "order_id", "left")
        .filter(difference != 0)
        .select(
            "order_id",
            "order_status",
            coalesce_zero(billed).alias("billed"),
            coalesce_zero(paid).alias("paid"),
            difference.alias("difference"),
            mismatch_type.alias("finding"),
        )
    )
