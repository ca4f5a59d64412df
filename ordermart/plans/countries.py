"""Flatten nested international orders into the domestic schema.

An international order is one row with arrays of lines, payments and ratings, so its totals and
unit numbers are computed without a join. Currencies and time zones are not converted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.column_types import MONEY
from ordermart.functions.numbers import coalesce_zero, safe_divide, total
from ordermart.functions.text import to_title_case
from ordermart.functions.times import parse_slash_timestamp, week_start
from ordermart.operators.columns import money_as_double
from ordermart.operators.joins import lookup_join, with_group_aggregates
from ordermart.plans.sales import load_orders, with_category
from ordermart.scratch import materialize, output_folder
from ordermart.session import shuffle_partitions
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import (
    write_preserving_empty_strings,
    write_partitions,
    write_table,
)

HOME = "HOME"
MONTH_FIRST_COUNTRIES = ("XB",)
POINTS_PER_STAR = 20
UNITS_PER_CHUNK = 10_000

UNIFIED_ITEM_COLUMNS = (
    "country",
    "order_id",
    "order_item_id",
    "purchased_at",
    "product_id",
    "seller_id",
    "category",
    "customer_state",
    "price",
    "freight_value",
)


def _cents_to_money(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)


def _unit_count(line: Column) -> Column:
    return F.greatest(line["quantity"], F.lit(0))


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, x: acc + coalesce_zero(x)
    )


def _load_abroad_orders(data: Dataset) -> DataFrame:
    is_month_first = F.col("country").isin(*MONTH_FIRST_COUNTRIES)
    return data.raw(schemas.ABROAD_ORDERS).withColumns(
        {
            "order_id": F.col("order_no").cast("string"),
            "purchased_at": parse_slash_timestamp(
                F.col("placed_local"), is_month_first
            ),
            "customer_state": F.col("buyer.province"),
        }
    )


def _array_prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums, doubling the offset at each step (Hillis-Steele scan)."""

    def apply_scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums, lambda x, i: x + coalesce_zero(F.get(sums, i - offset))
        )

    last_step = F.floor(F.log2(F.greatest(F.array_size(values), F.lit(1))))
    return F.aggregate(F.sequence(F.lit(0), last_step), values, apply_scan_step)


def _explode_units(orders: DataFrame) -> DataFrame:
    """Explode order lines into one row per unit, using the domestic column names.

    Units are numbered from 1 within each order. Lines are split into chunks and repartitioned, so
    an arbitrarily large quantity does not overload a single task.
    """
    line = F.col("line")
    first_unit = F.col("first_unit")
    last_unit = F.col("last_unit")
    cumulative_units = _array_prefix_sums(F.transform("order_lines", _unit_count))
    lines = F.arrays_zip(
        F.col("order_lines").alias("line"), cumulative_units.alias("last_unit")
    )
    chunk_starts = F.sequence(
        last_unit - line["quantity"] + 1, last_unit, F.lit(UNITS_PER_CHUNK)
    )
    unit_numbers = F.sequence(
        first_unit, F.least(last_unit, first_unit + UNITS_PER_CHUNK - 1)
    )
    return (
        orders.select("*", F.inline(lines))
        .drop("order_lines")
        .filter(line["quantity"] > 0)
        .withColumn("first_unit", F.explode(chunk_starts))
        .repartition(
            shuffle_partitions(orders.sparkSession), "country", "order_id", first_unit
        )
        .withColumns(
            {
                "product_id": line["sku"],
                "seller_id": line["merchant"],
                "category": line["category"],
                "price": _cents_to_money(line["unit_cents"]),
                "freight_value": _cents_to_money(line["unit_shipping_cents"]),
            }
        )
        .withColumn("order_item_id", F.explode(unit_numbers))
    )


def _load_home_items(data: Dataset, *customer_columns: str) -> DataFrame:
    items = lookup_join(
        data.items, load_orders(data, *customer_columns), "order_id", "inner"
    )
    return with_category(items, data).withColumn("country", F.lit(HOME))


def unified_items(data: Dataset) -> DataFrame:
    """Return one row per unit sold across all countries."""
    domestic = _load_home_items(data, "customer_state").select(*UNIFIED_ITEM_COLUMNS)
    return domestic.unionByName(
        _explode_units(_load_abroad_orders(data)).select(*UNIFIED_ITEM_COLUMNS)
    )


def country_unified_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = (),
) -> DataFrame:
    """Write the units sold in all countries to one table, partitioned by country.

    If ``countries`` is given, only those partitions are overwritten.
    """
    items = unified_items(Dataset(spark, data_dir))
    path = f"{output_folder(spark, output)}/unified_items.parquet"
    if not countries:
        return money_as_double(write_table(items, path, ["country"]))
    selected_items = items.filter(F.col("country").isin(*countries))
    return money_as_double(write_partitions(selected_items, path, ["country"]))


def abroad_gold_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the gold table for international orders, partitioned by country and category.

    As in the domestic gold table, there is one row per unit and payment of each reviewed order.
    """

    def sum_line_amounts(cents_field: str) -> Column:
        return _cents_to_money(
            _array_sum(
                F.transform(
                    "order_lines", lambda line: _unit_count(line) * line[cents_field]
                )
            )
        )

    ratings = F.array_compact("rating_points")
    orders = (
        _load_abroad_orders(Dataset(spark, data_dir))
        .filter(F.size("rating_points") > 0)
        .withColumns(
            {
                "total_payment": _cents_to_money(_array_sum(F.col("paid_cents"))),
                "total_order_value": sum_line_amounts("unit_cents"),
                "total_freight_value": sum_line_amounts("unit_shipping_cents"),
                "number_of_items_ordered": _array_sum(
                    F.transform("order_lines", _unit_count)
                ),
                "review_score": safe_divide(_array_sum(ratings), F.size(ratings))
                / POINTS_PER_STAR,
                "customer_city": to_title_case(F.col("buyer.town")),
            }
        )
    )
    gold = (
        _explode_units(orders)
        .withColumn("payment_cents", F.explode("paid_cents"))
        .select(
            "country",
            "order_id",
            F.col("purchased_at").alias("order_purchase_timestamp"),
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "freight_value",
            _cents_to_money(F.col("payment_cents")).alias("payment_value"),
            "total_payment",
            "total_order_value",
            "total_freight_value",
            "number_of_items_ordered",
            "review_score",
            "customer_city",
            "customer_state",
            F.col("category").alias("english_category_name"),
        )
    )
    path = f"{output_folder(spark, output)}/abroad_gold.parquet"
    return money_as_double(
        write_preserving_empty_strings(gold, path, ["country", "english_category_name"])
    )


def country_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units, order count, revenue and unit share per category in each country and week."""
    data = Dataset(spark, data_dir)
    order_columns = ["country", "order_id", "purchased_at"]
    domestic = _load_home_items(data).select(
        *order_columns,
        "category",
        F.lit(1).alias("units"),
        F.col("price").alias("revenue"),
    )
    line = F.col("line")
    international = (
        _load_abroad_orders(data)
        .select(*order_columns, F.explode("order_lines").alias("line"))
        .filter(line["quantity"] >= 1)
        .select(
            *order_columns,
            line["category"].alias("category"),
            line["quantity"].alias("units"),
            _cents_to_money(line["quantity"] * line["unit_cents"]).alias("revenue"),
        )
    )
    weekly = (
        domestic.unionByName(international)
        .filter(F.col("purchased_at").isNotNull())
        .groupBy(
            "country", week_start(F.col("purchased_at")).alias("week_start"), "category"
        )
        .agg(
            F.sum("units").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
            total("revenue").alias("revenue"),
        )
    )
    return money_as_double(
        with_group_aggregates(
            materialize(weekly), ["country", "week_start"], week_units=F.sum("units")
        )
        .withColumn("unit_share", safe_divide("units", "week_units"))
        .drop("week_units")
    )
