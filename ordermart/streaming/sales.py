"""Running sales and order totals over streams of items, payments and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.column_types import INTEGER, TEXT
from ordermart.functions.numbers import coalesce_zero, total
from ordermart.functions.times import week_start
from ordermart.operators.columns import money_as_double, union_all
from ordermart.operators.joins import lookup_join, semi_join
from ordermart.plans.order_totals import aggregate_by_order
from ordermart.plans.sales import load_dated_orders, load_product_categories
from ordermart.scratch import Materializer, output_folder, working_tables
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from ordermart.sources.upsert_table import UpsertTable
from ordermart.streaming.runner import (
    process_available_batches,
    upsert_stream_aggregates,
)

_WEEKLY_KEYS = {"week_start": "date", "category": TEXT, "customer_state": TEXT}
_WEEKLY_MEASURES = {
    "units": INTEGER,
    "revenue": "decimal(38,2)",
    "freight": "decimal(38,2)",
}

# Columns required from each source stream to compute order totals.
_ORDER_DETAIL_COLUMNS = {
    schemas.ITEMS: ("order_item_id", "price", "freight_value"),
    schemas.PAYMENTS: ("payment_value",),
    schemas.REVIEWS: ("review_score",),
}


def weekly_totals(
    items: DataFrame, dataset: Dataset, materialize: Materializer
) -> DataFrame:
    """Aggregate one micro-batch, first filtering orders, customers and products to its keys."""
    items = materialize(items)
    products = semi_join(load_product_categories(dataset), items, "product_id")
    orders = load_dated_orders(dataset).select(
        "order_id", "customer_id", "purchased_at"
    )
    orders = materialize(semi_join(orders, items, "order_id"))
    orders = lookup_join(
        orders, semi_join(dataset.customers, orders, "customer_id"), "customer_id"
    )
    return (
        lookup_join(
            lookup_join(items, products, "product_id"), orders, "order_id", "inner"
        )
        .withColumn("week_start", week_start(F.col("purchased_at")))
        .groupBy(*_WEEKLY_KEYS)
        .agg(
            F.count("*").alias("units"),
            total("price").alias("revenue"),
            total("freight_value").alias("freight"),
        )
    )


def stream_weekly_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update weekly sales per category and state, with no cutoff for late items.

    Each micro-batch is joined and aggregated as a batch query, because stateful streams run
    without adaptive query execution, which handles the skew from best-selling products. Its sums
    are added to the totals stored before that batch, so replaying a batch is idempotent.
    """
    dataset = Dataset(spark, data_dir)
    items = dataset.stream(schemas.ITEMS).select(
        "order_id", "product_id", "price", "freight_value"
    )
    path = f"{output_folder(spark, output)}/weekly_sales"
    table = UpsertTable(
        spark, path, _WEEKLY_KEYS | _WEEKLY_MEASURES, list(_WEEKLY_KEYS)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_totals = table.read(before=batch_id).select(
            *_WEEKLY_KEYS, F.struct(*_WEEKLY_MEASURES).alias("stored")
        )
        running_sums = {
            name: F.col(name) + coalesce_zero(F.col("stored")[name])
            for name in _WEEKLY_MEASURES
        }
        with working_tables(spark) as materialize:
            batch_totals = weekly_totals(batch_df, dataset, materialize)
            updates = lookup_join(
                batch_totals, previous_totals, _WEEKLY_KEYS, match_nulls=True
            )
            table.upsert(updates.withColumns(running_sums), batch_id)

    process_available_batches(items, upsert_batch, table.path)
    return money_as_double(table.read())


def stream_order_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running totals for every order that has items, payments and reviews.

    Any of the three streams may be ahead of the others. They are unioned and aggregated rather
    than joined, so the state store holds one row per order instead of every input row.
    """
    dataset = Dataset(spark, data_dir)
    order_details = union_all(
        dataset.stream(name).select("order_id", *columns, F.lit(name).alias("source"))
        for name, columns in _ORDER_DETAIL_COLUMNS.items()
    )
    has_source_flags = [
        F.bool_or(F.col("source") == name) for name in _ORDER_DETAIL_COLUMNS
    ]
    totals = aggregate_by_order(
        order_details,
        total("payment_value").alias("total_payment"),
        total("price").alias("total_order_value"),
        total("freight_value").alias("total_freight_value"),
        F.max("order_item_id").alias("number_of_items_ordered"),
        F.avg("review_score").alias("review_score"),
        F.least(*has_source_flags).alias("is_complete"),
    )
    complete_orders = totals.filter("is_complete").drop("is_complete")
    path = f"{output_folder(spark, output)}/order_totals"
    return money_as_double(
        upsert_stream_aggregates(complete_orders, ["order_id"], path)
    )
