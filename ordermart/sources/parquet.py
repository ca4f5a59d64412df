"""Parquet sinks. All writes are idempotent."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ordermart.column_types import TEXT
from ordermart.operators.columns import named, require_columns, select_columns
from ordermart.operators.joins import (
    broadcast_if_small,
    lookup_join,
    semi_join,
    anti_join,
)
from ordermart.operators.packed_ids import pack_ids, unpack_ids
from ordermart.scratch import working_tables
from ordermart.sources import files

# Custom marker files, since a cluster may be configured not to write Spark's _SUCCESS.
COMPLETE_MARKER = "_COMPLETE"
_PUBLISHED_MARKER = "_PUBLISHED"

# Much of the data is hex ids, which Zstandard compresses by half, unlike Spark's default, Snappy.
DEFAULT_CODEC = "zstd"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored table.

    Rows with a null or empty partition value are kept, and that value is read back as null.
    """
    _build_writer(rows, partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return read_with_template_schema(rows, path)


def write_preserving_empty_strings(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite a table like ``write_table``, preserving empty strings in partition columns.

    Empty strings and nulls share a partition, so a stored ``<name>_is_blank`` flag separates them.
    """
    flags = {name: f"{name}_is_blank" for name in partition_by}
    flagged_df = rows.withColumns(
        {flag: named(name).eqNullSafe("") for name, flag in flags.items()}
    )
    restored_values = {
        name: F.when(named(flag), "").otherwise(named(name))
        for name, flag in flags.items()
    }
    return (
        write_table(flagged_df, path, partition_by)
        .withColumns(restored_values)
        .drop(*flags.values())
    )


def write_and_mark_complete(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and create its completion marker only after the write succeeds."""
    stored_df = write_table(rows, path, partition_by)
    mark_complete(rows.sparkSession, path)
    return stored_df


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark the table at ``path`` as fully written."""
    files.create_marker(spark, f"{path}/{COMPLETE_MARKER}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a completion marker."""
    return files.exists(spark, f"{path}/{COMPLETE_MARKER}")


def write_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the whole table."""
    _build_writer(rows, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    return read_with_template_schema(rows, path)


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return a stored table's partition columns, or an empty list if it has no partitions."""
    for name in files.list_names(spark, path):
        if "=" in name:
            return [name.partition("=")[0], *partition_columns(spark, f"{path}/{name}")]
    return []


def replace_keys(
    rows: DataFrame, path: str, key: str, partition_by: Sequence[str]
) -> DataFrame:
    """Upsert ``rows`` into a partitioned table, replacing all stored rows with the same ``key``.

    A partition is rewritten only if one of its existing rows changes. In other partitions new rows
    are appended, so repeating a call is a no-op. A key must not move out of a partition.

    Partition overwrites are not atomic, so the new data is first staged in a subfolder of the table
    that readers ignore. If a call is interrupted, the next call finishes it from the staged data.
    """
    spark = rows.sparkSession
    staging_root = f"{path}/_staged"
    if not partition_by or any(
        name.endswith(".parquet") for name in files.list_names(spark, path)
    ):
        raise ValueError("replace_keys needs a partitioned table")
    for name in files.list_names(spark, staging_root):
        _publish_staged(rows, f"{staging_root}/{name}", path, partition_by)
    require_columns(rows, _stored_columns(spark, path))
    merge_keys = require_columns(rows, [key, *partition_by])

    def filter_by_partitions(
        df: DataFrame, partitions: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return lookup_join(
            df, partitions.select(*partition_by), partition_by, how, match_nulls=True
        )

    with working_tables(spark) as materialize:
        rows = materialize(
            rows.withColumns(
                {name: _normalize_partition_value(name) for name in partition_by}
            )
        )
        stored_df = read_with_template_schema(rows, path)
        incoming_keys = materialize(rows.select(key).distinct())
        matched_df = materialize(semi_join(stored_df, incoming_keys, key))
        changed_keys = _find_changed_groups(matched_df, rows, merge_keys)
        stale_partitions = broadcast_if_small(
            materialize(changed_keys.select(*partition_by).distinct())
        )
        if not stale_partitions.isEmpty():
            merged_df = anti_join(stored_df, incoming_keys, key).unionByName(rows)
            staging_path = f"{staging_root}/{uuid.uuid4().hex}"
            write_and_mark_complete(
                filter_by_partitions(merged_df, stale_partitions),
                f"{staging_path}/rows",
            )
            _publish_staged(rows, staging_path, path, partition_by)
            # Delete the staged rows first so they are never left without their published marker.
            for folder in (f"{staging_path}/rows", staging_path):
                files.remove_scratch_folder(spark, folder)
        existing_keys = matched_df.select(merge_keys).distinct()
        inserts_df = lookup_join(
            rows, existing_keys, merge_keys, "left_anti", match_nulls=True
        )
        inserts_df = filter_by_partitions(inserts_df, stale_partitions, "left_anti")
        _build_writer(inserts_df, partition_by).mode("append").parquet(path)
    return read_with_template_schema(rows, path)


def _find_changed_groups(
    old_df: DataFrame, new_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the ``keys`` in ``old_df`` whose rows differ in ``new_df``, counting duplicates."""
    signed_df = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    return (
        signed_df.groupBy(*map(named, old_df.columns))
        .agg(
            (F.sum("_sign") != 0).alias("_differs"),
            (F.min("_sign") < 0).alias("_is_old"),
        )
        .groupBy(keys)
        .agg((F.bool_or("_differs") & F.bool_or("_is_old")).alias("_has_changed"))
        .filter("_has_changed")
    )


def _stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the columns a rewrite must preserve. A table with no partitions stores no schema."""
    return spark.read.parquet(path).columns if partition_columns(spark, path) else []


def _normalize_partition_value(name: str) -> Column:
    return F.when(named(name).cast("string") != "", named(name))


def _publish_staged(
    template_df: DataFrame, staging_path: str, path: str, partition_by: Sequence[str]
) -> None:
    spark = template_df.sparkSession
    published_marker = f"{staging_path}/{_PUBLISHED_MARKER}"
    if is_complete(spark, f"{staging_path}/rows") and not files.exists(
        spark, published_marker
    ):
        write_partitions(
            read_with_template_schema(template_df, f"{staging_path}/rows"),
            path,
            partition_by,
        )
        files.create_marker(spark, published_marker)


def read_with_template_schema(template_df: DataFrame, path: str) -> DataFrame:
    """Read a table using the schema and column order of ``template_df``.

    Without an explicit schema Spark would infer partition types from folder names, turning category
    ``007`` into the number 7, and would fail on an empty partitioned table.
    """
    stored_df = template_df.sparkSession.read.schema(template_df.schema).parquet(path)
    return select_columns(stored_df, template_df.columns)


def _build_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    partition_by = require_columns(rows, partition_by)
    codec = rows.sparkSession.conf.get(_CODEC_SETTING, DEFAULT_CODEC)
    if not partition_by:
        return rows.write.mode("overwrite").option("compression", codec)
    string_columns = (name for name, data_type in rows.dtypes if data_type == TEXT)
    id_columns = [
        name
        for name in string_columns
        if name.endswith("_id") and name not in partition_by
    ]
    # Rebalancing coalesces small partitions into few files and, unlike repartition, lets adaptive
    # query execution split a skewed partition across many tasks.
    rebalanced_df = unpack_ids(
        pack_ids(rows, id_columns).hint("rebalance", *map(named, partition_by)),
        id_columns,
    )
    return (
        rebalanced_df.write.mode("overwrite")
        .option("compression", codec)
        .partitionBy(*partition_by)
    )
