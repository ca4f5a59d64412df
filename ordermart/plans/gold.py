"""The gold layer: one wide modelling table.

The grain is one row per *item and payment* of an order. An order with two payments lists each item
twice, so summing ``price`` overstates revenue; use ``item_sales`` instead. Orders missing items,
payments or reviews are excluded. Items with no matching product are also excluded, but still
count towards their order's totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.column_types import TEXT
from ordermart.functions.numbers import total
from ordermart.functions.times import date_of
from ordermart.operators.categories import mark_categorical
from ordermart.operators.columns import drop_columns, money_as_double, select_columns
from ordermart.operators.joins import (
    MAX_UNSALTED_FAN_OUT,
    broadcast_if_small,
    filter_by_key_hashes,
    find_hot_key_hashes,
    fan_out_join,
    join_all,
    lookup_join,
    suffix_clashes,
)
from ordermart.operators.packed_ids import pack_ids, unpack_ids
from ordermart.plans.config import GOLD_PARTITION_COLUMNS, Layout
from ordermart.plans.dimensions import CATEGORY_COLUMN_RENAMES, product_dimension
from ordermart.plans.order_totals import item_totals, payment_totals, review_means
from ordermart.plans.silver import silver_tables
from ordermart.scratch import output_folder, store
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import write_and_mark_complete

# Silver columns that are dropped from the gold table.
EXCLUDED_COLUMNS = ("order_status", "customer_id", "customer_unique_id")

# Optional partition columns, mapped to the period that the purchase date is truncated to.
PURCHASE_PERIODS = {"purchase_month": "month", "purchase_quarter": "quarter"}

# Orders with more item rows than this are treated as hot keys and joined across multiple tasks.
ITEM_SKEW_THRESHOLD = 10_000

# Gold join keys, mapped to the tables that are joined on them.
_TABLES_BY_JOIN_KEY = {
    "order_id": (schemas.ORDERS, schemas.ITEMS, schemas.PAYMENTS, schemas.REVIEWS),
    "customer_id": (schemas.ORDERS, schemas.CUSTOMERS),
    "product_id": (schemas.ITEMS, schemas.PRODUCTS),
    "seller_id": (schemas.ITEMS, schemas.SELLERS),
}


def build_gold(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Join the eight silver tables into the gold table.

    Undeclared columns of orders, items, payments, sellers and customers pass through, with the
    suffixes ``_x`` and ``_y`` added on name collisions.
    """
    silver, packed_keys = _pack_join_keys(silver)
    products = product_dimension(silver[schemas.PRODUCTS], silver[schemas.TRANSLATION])
    tables, columns = suffix_clashes(
        silver[schemas.ORDERS],
        [
            *((table, "order_id") for table in _build_order_detail_tables(silver)),
            (silver[schemas.SELLERS], "seller_id"),
            (silver[schemas.CUSTOMERS], "customer_id"),
            (products, "product_id"),
        ],
    )
    orders, items, payments, *aggregates, sellers, customers, products = tables

    # Join dimensions first, while rows are still narrow and before the fan-out on payments.
    orders = lookup_join(orders, customers, "customer_id")
    items = lookup_join(items, broadcast_if_small(products), "product_id", "inner")
    items = lookup_join(items, broadcast_if_small(sellers), "seller_id")
    joined = _join_on_order(
        orders, items, payments, *aggregates, all_items=silver[schemas.ITEMS]
    )
    joined = unpack_ids(select_columns(joined, columns), packed_keys)
    return mark_categorical(
        drop_columns(joined, EXCLUDED_COLUMNS), CATEGORY_COLUMN_RENAMES.values()
    )


def with_periods(gold: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add the ``PURCHASE_PERIODS`` columns that are listed in ``partition_by``."""
    order_date = date_of(F.col("order_purchase_timestamp"))
    periods = {
        name: PURCHASE_PERIODS[name]
        for name in partition_by
        if name in PURCHASE_PERIODS
    }
    return gold.withColumns(
        {name: F.trunc(order_date, period) for name, period in periods.items()}
    )


def _pack_join_keys(
    silver: Mapping[str, DataFrame],
) -> tuple[dict[str, DataFrame], list[str]]:
    """Pack join keys that are strings in all their tables; return the tables and packed keys."""
    tables, packed_keys = dict(silver), []
    for key, table_names in _TABLES_BY_JOIN_KEY.items():
        if all((key, TEXT) in tables[name].dtypes for name in table_names):
            tables |= {name: pack_ids(tables[name], key) for name in table_names}
            packed_keys.append(key)
    return tables, packed_keys


def _build_order_detail_tables(silver: Mapping[str, DataFrame]) -> list[DataFrame]:
    items = silver[schemas.ITEMS]
    payments = silver[schemas.PAYMENTS]
    reviews = silver[schemas.REVIEWS]
    return [
        items,
        payments,
        payment_totals(payments),
        item_totals(items),
        review_means(reviews),
    ]


def _join_on_order(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    *aggregates: DataFrame,
    all_items: DataFrame,
) -> DataFrame:
    """Inner-join all tables on ``order_id``.

    Non-skewed orders are joined in one stage to avoid reshuffling joined rows. Only hot keys
    (orders with very many items or payments) incur the extra shuffles that split them across tasks.
    """
    tables = [orders, items, payments, *aggregates]
    if len({table.select("order_id").dtypes[0][1] for table in tables}) > 1:
        # Equal keys of different types hash differently, so rows cannot be split by key hash.
        return _join_in_stages(*tables, all_items=all_items)
    hot_payment_hashes = find_hot_key_hashes(payments, "order_id", MAX_UNSALTED_FAN_OUT)
    hot_hashes = store(
        hot_payment_hashes.union(
            find_hot_key_hashes(all_items, "order_id", ITEM_SKEW_THRESHOLD)
        )
    )
    if hot_hashes.isEmpty():
        return join_all(tables, "order_id")

    hot_hashes = broadcast_if_small(hot_hashes)
    non_skewed = [
        filter_by_key_hashes(table, hot_hashes, "order_id", "left_anti")
        for table in tables
    ]
    skewed = [
        filter_by_key_hashes(table, hot_hashes, "order_id", "left_semi")
        for table in (*tables, all_items)
    ]
    return join_all(non_skewed, "order_id").unionByName(
        _join_in_stages(*skewed[:-1], all_items=skewed[-1])
    )


def _join_in_stages(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    *aggregates: DataFrame,
    all_items: DataFrame,
) -> DataFrame:
    """Join payments and items in separate stages, so a skewed order can be split across tasks."""
    order_payments = lookup_join(
        payments, join_all([orders, *aggregates], "order_id"), "order_id", "inner"
    )
    return fan_out_join(
        items, order_payments, "order_id", left_keys=all_items, right_keys=payments
    )


def multiway_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their items, payments and totals, as in gold but without the dimensions."""
    table_names = (schemas.ORDERS, schemas.ITEMS, schemas.PAYMENTS, schemas.REVIEWS)
    silver = silver_tables(Dataset(spark, data_dir), *table_names)
    detail_joins = [(table, "order_id") for table in _build_order_detail_tables(silver)]
    tables, columns = suffix_clashes(silver[schemas.ORDERS], detail_joins)
    joined = _join_on_order(*tables, all_items=silver[schemas.ITEMS])
    return money_as_double(select_columns(joined, columns))


def gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide modelling table directly from the eight exports."""
    return money_as_double(build_gold(silver_tables(Dataset(spark, data_dir))))


def gold_partitioned_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partition_by: Sequence[str] = GOLD_PARTITION_COLUMNS,
) -> DataFrame:
    """Write the gold table, partitioned by category by default, and summarise each category."""
    gold = with_periods(
        build_gold(silver_tables(Dataset(spark, data_dir))), partition_by
    )
    stored_gold = write_and_mark_complete(
        gold, Layout(output_folder(spark, output)).gold, partition_by
    )
    return money_as_double(
        stored_gold.groupBy("english_category_name").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("product_id").alias("product_count"),
            total("price").alias("price_total"),
            total("payment_value").alias("payment_total"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )
