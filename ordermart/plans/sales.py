"""The shared definition of a sale, used by forecasts and reports.

A sale is an item row whose order has a valid purchase timestamp. Duplicate rows and all order
statuses are included; payments and reviews are ignored. Unmatched products and customers yield
nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import date_of
from ordermart.operators.columns import rename_columns, title_case_columns
from ordermart.operators.joins import lookup_join
from ordermart.plans.dimensions import product_dimension
from ordermart.sources.dataset import Dataset

LOCATION_COLUMNS = ("customer_state", "customer_city")

# Short aliases for the order lifecycle timestamps.
ORDER_TIMESTAMP_RENAMES = {
    "order_purchase_timestamp": "purchased_at",
    "order_approved_at": "approved_at",
    "order_delivered_carrier_date": "handed_over_at",
    "order_delivered_customer_date": "delivered_at",
    "order_estimated_delivery_date": "promised_at",
}


def load_orders(data: Dataset, *customer_columns: str) -> DataFrame:
    """Load all orders with renamed timestamp columns and the requested customer columns."""
    orders = rename_columns(data.orders, ORDER_TIMESTAMP_RENAMES)
    if not customer_columns:
        return orders
    return lookup_join(
        orders, data.customers.select("customer_id", *customer_columns), "customer_id"
    )


def load_dated_orders(data: Dataset, *customer_columns: str) -> DataFrame:
    """Return the rows of ``load_orders`` with a non-null purchase timestamp."""
    return load_orders(data, *customer_columns).filter(
        F.col("purchased_at").isNotNull()
    )


def days_late() -> Column:
    """Return the days from an order's promised date to its delivery date; negative if early."""
    return F.datediff(date_of(F.col("delivered_at")), date_of(F.col("promised_at")))


def load_sales(data: Dataset, *customer_columns: str) -> DataFrame:
    """Load one row per sale, with its order columns and the requested customer columns."""
    return lookup_join(
        data.items, load_dated_orders(data, *customer_columns), "order_id", "inner"
    )


def product_sales(data: Dataset, *customer_columns: str) -> DataFrame:
    """Load sales with a non-null ``product_id``, even if it is not in the products table."""
    return load_sales(data, *customer_columns).filter(F.col("product_id").isNotNull())


def load_sales_with_location(data: Dataset) -> DataFrame:
    """Load sales with a non-null customer city, with ``LOCATION_COLUMNS`` cleaned as in silver."""
    orders = load_dated_orders(data, *LOCATION_COLUMNS).filter(
        F.col("customer_city").isNotNull()
    )
    return lookup_join(
        data.items, title_case_columns(orders, "customer_city"), "order_id", "inner"
    )


def load_product_categories(data: Dataset) -> DataFrame:
    """Load each ``product_id`` in the products table with its English ``category``."""
    products = product_dimension(data.products, data.translation)
    return products.select(
        "product_id", F.col("english_category_name").alias("category")
    )


def with_category(df: DataFrame, data: Dataset) -> DataFrame:
    """Add the English ``category`` of each row's product."""
    return lookup_join(df, load_product_categories(data), "product_id")
