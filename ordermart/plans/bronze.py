"""The bronze layer: a typed copy of each export, with all rows and columns retained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.categories import build_category_dictionary, mark_categorical
from ordermart.operators.columns import parse_time_columns, select_columns, union_all
from ordermart.session import run_concurrently
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset


def to_bronze(table_name: str, df: DataFrame) -> DataFrame:
    """Parse timestamps and mark categorical columns. Malformed timestamps fail the job."""
    schema = schemas.schema_of(table_name)
    return mark_categorical(
        parse_time_columns(df, schema.time_columns), schema.categorical
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five time columns of every order as timezone-naive timestamps.

    Missing values are null. Malformed values fail the job instead of silently becoming null.
    """
    orders = to_bronze(schemas.ORDERS, Dataset(spark, data_dir).raw(schemas.ORDERS))
    return select_columns(
        orders, ["order_id", *schemas.EXPORTS[schemas.ORDERS].time_columns]
    )


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of every categorical column with stable integer codes for modelling."""
    data = Dataset(spark, data_dir)

    def build_table_dictionary(name: str) -> DataFrame:
        entries = build_category_dictionary(
            data.raw(name), schemas.EXPORTS[name].categorical
        )
        return entries.select(F.lit(name).alias("table_name"), "*")

    table_names = [
        name for name, schema in schemas.EXPORTS.items() if schema.categorical
    ]
    return union_all(
        run_concurrently(spark, build_table_dictionary, table_names).values()
    )
