"""Access to a folder of marketplace tables."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.columns import select_columns, try_parse_time_columns
from ordermart.session import run_concurrently
from ordermart.sources import files, schemas

# Session config key for the maximum input bytes per micro-batch.
BATCH_SIZE_SETTING = "spark.ordermart.bytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 64 * 2**30


class Dataset:
    """Reader for Parquet tables named ``<table>.parquet`` or ``<table>_bronze.parquet``.

    Supporting both names lets jobs run on raw exports or a bronze layer. The export properties
    return the declared columns of the eight exports, with timestamps parsed and unparseable ones
    set to null. A missing column only fails the jobs that use it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def raw(self, table: str) -> DataFrame:
        """Read a table exactly as stored."""
        return self.spark.read.parquet(f"{self.folder}/{self._file_name(table)}")

    def typed(self, table: str) -> DataFrame:
        """Read a table and parse its declared timestamp columns."""
        df = self.raw(table)
        return try_parse_time_columns(
            df, _existing_columns(schemas.schema_of(table).time_columns, df)
        )

    def declared(self, table: str) -> DataFrame:
        """Read a typed export, dropping undeclared columns to avoid name collisions in joins."""
        df = self.typed(table)
        return select_columns(df, _existing_columns(schemas.EXPORTS[table].columns, df))

    def exports(self) -> dict[str, DataFrame]:
        """Read the eight exports exactly as stored, keyed by table name."""
        return run_concurrently(self.spark, self.raw, schemas.EXPORTS)

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream, including files added later."""
        # A file stream needs a directory or glob; braces turn a single-file path into a glob.
        path_glob = f"{self.folder}/{{{self._file_name(table)}}}"
        bytes_per_batch = self.spark.conf.get(
            BATCH_SIZE_SETTING, str(DEFAULT_BYTES_PER_BATCH)
        )
        reader = self.spark.readStream.schema(self.raw(table).schema)
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path_glob)

    def _file_name(self, table: str) -> str:
        bronze_name = f"{table}_bronze.parquet"
        return (
            bronze_name
            if files.exists(self.spark, f"{self.folder}/{bronze_name}")
            else f"{table}.parquet"
        )

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.declared(schemas.ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        """One row per unit sold."""
        return self.declared(schemas.ITEMS)

    @cached_property
    def payments(self) -> DataFrame:
        """One row per payment; an order may have several."""
        return self.declared(schemas.PAYMENTS)

    @cached_property
    def reviews(self) -> DataFrame:
        """One row per review; an order may have several."""
        return self.declared(schemas.REVIEWS)

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer id; ``customer_unique_id`` identifies the buyer."""
        return self.declared(schemas.CUSTOMERS)

    @cached_property
    def sellers(self) -> DataFrame:
        """One row per seller."""
        return self.declared(schemas.SELLERS)

    @cached_property
    def products(self) -> DataFrame:
        """One row per listed product."""
        return self.declared(schemas.PRODUCTS)

    @cached_property
    def translation(self) -> DataFrame:
        """One row per category, with its English name."""
        return self.declared(schemas.TRANSLATION)

    @cached_property
    def holidays(self) -> DataFrame:
        """One row per holiday and year; ``holiday_state`` is null for national holidays."""
        return self.raw(schemas.HOLIDAYS)


def _existing_columns(names: Iterable[str], df: DataFrame) -> list[str]:
    return [name for name in names if name in df.columns]
