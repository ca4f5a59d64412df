"""Streaming ingestion of the item files sent by shops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.columns import money_as_double
from ordermart.plans.inbox import (
    accepted_records,
    validate_files,
    file_name_matches_kind,
    rejected_files,
)
from ordermart.scratch import materialize, output_folder
from ordermart.session import run_concurrently
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import read_with_template_schema, write_partitions
from ordermart.streaming.runner import process_available_batches


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kind: str = "order_items",
) -> DataFrame:
    """Append records from incoming files of the given kind to a typed bronze table, exactly once.

    Each file is accepted or rejected as a whole; rejected files are quarantined with a reason.
    Both tables are partitioned by micro-batch, so a retried batch overwrites its own partition.
    """
    folder = f"{output_folder(spark, output)}/{kind}_ingest"
    bronze_path = f"{folder}/bronze.parquet"
    quarantine_path = f"{folder}/quarantine.parquet"

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        validated_df = materialize(validate_files(batch_df))
        tables = {
            bronze_path: accepted_records(validated_df, kind),
            quarantine_path: rejected_files(validated_df),
        }

        def write(path: str) -> None:
            write_partitions(
                tables[path].withColumn("load", F.lit(batch_no)), path, ["load"]
            )

        run_concurrently(spark, write, tables)

    files = (
        Dataset(spark, data_dir)
        .stream(schemas.CSV_DROPS)
        .filter(file_name_matches_kind(kind))
    )
    process_available_batches(files, write_batch, folder)
    return money_as_double(
        read_with_template_schema(
            accepted_records(validate_files(files), kind), bronze_path
        )
    )
