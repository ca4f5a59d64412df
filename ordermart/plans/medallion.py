"""Resumable end-to-end pipeline from CSV exports to the bronze, silver and gold layers."""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.errors import ConfigError, TableError
from ordermart.operators.columns import union_all
from ordermart.plans.bronze import to_bronze
from ordermart.plans.config import GOLD_TABLE, JobConfig, Layout
from ordermart.plans.gold import build_gold, with_periods
from ordermart.plans.silver import to_silver
from ordermart.session import run_concurrently
from ordermart.sources import files, schemas
from ordermart.sources.csv_files import read_csv, map_tables_to_files
from ordermart.sources.parquet import (
    mark_complete,
    read_with_template_schema,
    write_table,
)

logger = logging.getLogger(__name__)

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Layers:
    """The output tables of a completed run."""

    bronze: dict[str, DataFrame]
    silver: dict[str, DataFrame]
    gold: DataFrame

    def control_totals(self) -> DataFrame:
        """Return row, order, price and payment totals per table, to reconcile layers and runs."""
        layers = {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": {GOLD_TABLE: self.gold},
        }
        return union_all(
            df.agg(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                _aggregate_if_present(df, "order_id", F.count_distinct)
                .cast("long")
                .alias("order_count"),
                _aggregate_if_present(df, "price", F.sum)
                .cast("double")
                .alias("price_total"),
                _aggregate_if_present(df, "payment_value", F.sum)
                .cast("double")
                .alias("payment_total"),
            )
            for layer, tables in layers.items()
            for name, df in tables.items()
        )


def _aggregate_if_present(
    df: DataFrame, column: str, agg_func: Callable[[str], Column]
) -> Column:
    return agg_func(column) if column in df.columns else F.lit(None)


class MedallionRun:
    """A single pipeline run, in which each layer reads the tables written by the previous layer.

    A completion marker with the run id is added to each table once its write has been committed. A
    resumed run skips only the tables with that marker, so partial writes and stale tables from
    earlier runs are rebuilt.
    """

    def __init__(
        self, spark: SparkSession, layout: Layout, resume: bool = False
    ) -> None:
        """Start a new run, or continue the latest one if ``resume`` is set and a run exists."""
        self.spark = spark
        self.layout = layout
        run_log_dir = f"{layout.output_folder}/_runs"
        previous_runs = files.list_names(spark, run_log_dir)
        if resume and previous_runs:
            self.run_id = previous_runs[-1]
        else:
            run_no = (
                int(previous_runs[-1].partition("-")[0]) + 1 if previous_runs else 1
            )
            self.run_id = f"{run_no:08d}-{uuid.uuid4().hex}"
            files.create_marker(spark, f"{run_log_dir}/{self.run_id}")

    def store_bronze(
        self, reader: TableReader, names: Iterable[str]
    ) -> dict[str, DataFrame]:
        """Cast and write the named tables. ``reader`` is only called for incomplete tables."""

        def write_bronze(name: str) -> DataFrame:
            return self._store(
                name, self.layout.bronze(name), lambda: to_bronze(name, reader(name))
            )

        return run_concurrently(self.spark, write_bronze, names)

    def store_silver(self, bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Clean the bronze tables and write them to the silver layer."""

        def write_silver(name: str) -> DataFrame:
            path = self.layout.silver(name)
            return self._store(name, path, lambda: to_silver(name, bronze[name]))

        return run_concurrently(self.spark, write_silver, bronze)

    def store_gold(self, silver: Mapping[str, DataFrame]) -> DataFrame:
        """Join the silver tables and write the partitioned gold table."""
        path = self.layout.gold
        partition_by = self.layout.partition_columns
        gold = with_periods(build_gold(silver), partition_by)
        if self._is_finished(path):
            stored_df = read_with_template_schema(gold, path)
        else:
            stored_df = self._store(GOLD_TABLE, path, lambda: gold, partition_by)
        mark_complete(self.spark, path)
        return stored_df

    def store_all(
        self, reader: TableReader, names: Iterable[str] = schemas.EXPORTS
    ) -> Layers:
        """Write all three layers. Tables other than the eight exports are excluded from gold."""
        names = list(names)
        missing = [name for name in schemas.EXPORTS if name not in names]
        if missing:
            raise ConfigError(f"no input for {missing}; the inputs are {names}")
        bronze = self.store_bronze(reader, names)
        silver = self.store_silver(bronze)
        return Layers(bronze, silver, self.store_gold(silver))

    def _store(
        self,
        name: str,
        path: str,
        build_df: Callable[[], DataFrame],
        partition_by: Iterable[str] = (),
    ) -> DataFrame:
        if self._is_finished(path):
            logger.info("keeping %s at %s", name, path)
            return self.spark.read.parquet(path)
        try:
            stored_df = write_table(build_df(), path, list(partition_by))
        except Exception as error:
            raise TableError(name, error) from error
        files.create_marker(self.spark, self._marker(path))
        logger.info("stored %s at %s", name, path)
        return stored_df

    def _is_finished(self, path: str) -> bool:
        return files.exists(self.spark, self._marker(path))

    def _marker(self, path: str) -> str:
        return f"{path}/_FINISHED-{self.run_id}"


class CsvExports:
    """Reader for the configured CSV files, keyed by table name."""

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        self.spark = spark
        self.time_layout = config.time_layout
        input_paths = (f"{config.input_folder}/{file}" for file in config.files)
        self.paths = map_tables_to_files(input_paths, config.file_prefix)

    def read(self, name: str) -> DataFrame:
        """Read a table, using declared types for known columns and inferring the rest."""
        path = self.paths[name]
        schema = schemas.schema_of(name)
        return read_csv(
            self.spark, path, schema.columns, schema.optional, self.time_layout
        )


def load_bronze(spark: SparkSession, config: JobConfig) -> dict[str, DataFrame]:
    """Load the configured CSV files into the bronze layer only."""
    exports = CsvExports(spark, config)
    return MedallionRun(spark, config.layout).store_bronze(exports.read, exports.paths)


def run_medallion(
    spark: SparkSession, config: JobConfig, resume: bool = False
) -> Layers:
    """Build all three layers from the configured CSV files, overwriting existing tables.

    With ``resume``, tables already completed by the latest run are reused.
    """
    exports = CsvExports(spark, config)
    return MedallionRun(spark, config.layout, resume).store_all(
        exports.read, exports.paths
    )
