"""The silver layer: all bronze rows, with title-cased cities and only the columns forecasts need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero
from ordermart.functions.text import to_title_case
from ordermart.operators.columns import (
    drop_columns,
    require_columns,
    title_case_columns,
    union_all,
)
from ordermart.operators.profile import profile_columns
from ordermart.plans.config import Layout
from ordermart.scratch import output_folder
from ordermart.session import run_concurrently
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import write_table

# Tables with a city column, mapped to the prefix of their id and city columns.
PARTY_COLUMN_PREFIXES = {schemas.CUSTOMERS: "customer", schemas.SELLERS: "seller"}

# Columns not needed for sales forecasting.
DROPPED_COLUMNS = {
    schemas.ORDERS: (
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    schemas.ITEMS: ("shipping_limit_date",),
    schemas.PAYMENTS: ("payment_sequential", "payment_type", "payment_installments"),
    schemas.REVIEWS: (
        "review_comment_title",
        "review_comment_message",
        "review_answer_timestamp",
    ),
}


def to_silver(name: str, df: DataFrame) -> DataFrame:
    """Clean a bronze table, keeping all rows. Raise an error if an expected column is missing."""
    if name in PARTY_COLUMN_PREFIXES:
        df = title_case_columns(df, f"{PARTY_COLUMN_PREFIXES[name]}_city")
    return drop_columns(df, DROPPED_COLUMNS.get(name, ()))


def silver_tables(data: Dataset, *names: str) -> dict[str, DataFrame]:
    """Transform the named exports (all eight by default) to silver without writing them."""
    return run_concurrently(
        data.spark,
        lambda name: to_silver(name, data.typed(name)),
        names or schemas.EXPORTS,
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders for forecasting, without handover, delivery and estimated delivery times."""
    return to_silver(schemas.ORDERS, Dataset(spark, data_dir).orders)


def title_case_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and title-cased (silver) city name for each customer and seller."""
    data = Dataset(spark, data_dir)

    def select_cities(name: str, party: str) -> DataFrame:
        df = data.raw(name)
        id_column, city_column = require_columns(df, [f"{party}_id", f"{party}_city"])
        return df.select(
            F.lit(party).alias("party"),
            F.col(id_column).alias("party_id"),
            F.col(city_column).alias("raw_city"),
            to_title_case(F.col(city_column)).alias("city"),
        )

    return union_all(
        select_cities(name, party) for name, party in PARTY_COLUMN_PREFIXES.items()
    )


def silver_layer_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the silver layer and profile each column, including the number of changed values."""
    data = Dataset(spark, data_dir)
    layout = Layout(output_folder(spark, output))
    bronze = run_concurrently(spark, data.typed, schemas.EXPORTS)
    silver = run_concurrently(
        spark,
        lambda name: write_table(to_silver(name, bronze[name]), layout.silver(name)),
        bronze,
    )
    change_counts = union_all(
        _count_changed_cities(name, bronze[name]) for name in PARTY_COLUMN_PREFIXES
    )
    return (
        profile_columns(silver)
        .join(change_counts, ["table_name", "column_name"], "left")
        .select(
            "table_name",
            "column_name",
            "column_position",
            "row_count",
            "null_count",
            "distinct_count",
            coalesce_zero("changed").alias("changed_count"),
        )
    )


def _count_changed_cities(name: str, bronze_df: DataFrame) -> DataFrame:
    city_column = f"{PARTY_COLUMN_PREFIXES[name]}_city"
    city_counts = bronze_df.groupBy(city_column).count()
    return city_counts.agg(
        F.lit(name).alias("table_name"),
        F.lit(city_column).alias("column_name"),
        F.sum(
            F.when(
                to_title_case(F.col(city_column)) != F.col(city_column), F.col("count")
            )
        ).alias("changed"),
    )
