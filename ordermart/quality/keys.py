"""Referential integrity and uniqueness checks for join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero, total
from ordermart.operators.columns import named, union_all
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset

# The joins used to build gold, as (child table, parent table, join key).
RELATIONS = {
    "items_orders": (schemas.ITEMS, schemas.ORDERS, "order_id"),
    "payments_orders": (schemas.PAYMENTS, schemas.ORDERS, "order_id"),
    "reviews_orders": (schemas.REVIEWS, schemas.ORDERS, "order_id"),
    "items_products": (schemas.ITEMS, schemas.PRODUCTS, "product_id"),
    "items_sellers": (schemas.ITEMS, schemas.SELLERS, "seller_id"),
    "orders_customers": (schemas.ORDERS, schemas.CUSTOMERS, "customer_id"),
    "products_translation": (
        schemas.PRODUCTS,
        schemas.TRANSLATION,
        "product_category_name",
    ),
}


def audit_relation(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return a one-row summary of null keys, orphans, unmatched parents and maximum fan-out.

    Both tables are counted per key in a single aggregation, so the join itself is never run.
    """
    child_count = F.col("children")
    parent_count = F.col("parents")
    keys = union_all(
        [
            child_df.select(join_key, F.lit(1).alias("children")),
            parent_df.select(join_key, F.lit(1).alias("parents")),
        ]
    )
    key_counts = keys.groupBy(join_key).agg(
        F.count(child_count).alias("children"), F.count(parent_count).alias("parents")
    )
    has_key = F.col(join_key).isNotNull()
    is_orphan = has_key & (parent_count == 0)
    return key_counts.agg(
        total(child_count).alias("child_rows"),
        total(F.when(~has_key, child_count)).alias("null_keys"),
        total(F.when(is_orphan, child_count)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        total(F.when(~has_key | (child_count == 0), parent_count)).alias(
            "childless_parents"
        ),
        coalesce_zero(F.max(F.when(has_key, child_count))).alias("max_rows_per_key"),
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, orphans and fan-out for each join in gold, to explain its row count."""
    raw_tables = Dataset(spark, data_dir).exports()
    return union_all(
        audit_relation(raw_tables[child], raw_tables[parent], join_key).select(
            F.lit(name).alias("relation"), "*"
        )
        for name, (child, parent, join_key) in RELATIONS.items()
    )


def find_duplicate_keys(df: DataFrame, key_id: Column, key_no: Column) -> DataFrame:
    """Return duplicate composite keys with total and distinct row counts, ignoring keys with nulls."""
    return (
        df.filter(key_id.isNotNull() & key_no.isNotNull())
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(key_id.alias("key_id"), key_no.cast("long").alias("key_no"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate item, payment and review keys, which distort order totals.

    A ``version_count`` of 1 indicates exact duplicates; a higher count indicates conflicting rows.
    """
    data = Dataset(spark, data_dir)
    natural_keys = {
        schemas.ITEMS: (F.col("order_id"), F.col("order_item_id")),
        schemas.PAYMENTS: (F.col("order_id"), F.col("payment_sequential")),
        schemas.REVIEWS: (F.col("review_id"), F.lit(0)),
    }
    return union_all(
        find_duplicate_keys(data.raw(name), *key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in natural_keys.items()
    )
