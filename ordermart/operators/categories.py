"""Categorical column metadata and encoding.

Spark has no categorical type and Parquet already dictionary-encodes strings, so a categorical
column keeps its values and is flagged in its metadata. Integer codes are derived on demand.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.columns import (
    ColumnNames,
    as_column_names,
    named,
    require_columns,
)
from ordermart.operators.joins import lookup_join
from ordermart.operators.ordering import running_totals

CATEGORICAL = "categorical"


def _existing_columns(table: DataFrame, columns: ColumnNames) -> list[str]:
    return [name for name in as_column_names(columns) if name in table.columns]


def mark_categorical(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Mark the given columns as categorical, skipping any that are missing."""
    for name in _existing_columns(table, columns):
        metadata = {**table.schema[name].metadata, CATEGORICAL: True}
        table = table.withColumn(name, named(name).alias(name, metadata=metadata))
    return table


def categorical_columns(table: DataFrame) -> list[str]:
    """Return the columns marked as categorical. The metadata survives a Parquet round trip."""
    return [field.name for field in table.schema if field.metadata.get(CATEGORICAL)]


def build_category_dictionary(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Return ``column_name``, ``category``, ``code`` and ``row_count`` for the given string columns.

    Codes start at 0 and follow code point order, so they depend on the set of values and not on
    row order. Nulls and missing columns are skipped.
    """
    names = _existing_columns(table, columns)
    values_by_column = F.map_from_arrays(
        F.lit(names).cast("array<string>"),
        F.array(*map(named, names)).cast("array<string>"),
    )
    counts = (
        table.select(F.explode(values_by_column).alias("column_name", "category"))
        .filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("row_count"))
    )
    numbered = running_totals(
        counts, ["column_name"], ["category"], {"position": F.lit(1)}
    )
    return numbered.select(
        "column_name", "category", (F.col("position") - 1).alias("code"), "row_count"
    )


def encode_categories(
    table: DataFrame, columns: ColumnNames, dictionary: DataFrame
) -> DataFrame:
    """Add ``<column>_code`` using a dictionary from ``build_category_dictionary``.

    Null and unseen values are encoded as null.
    """
    for name in require_columns(table, columns):
        codes = dictionary.filter(F.col("column_name") == name).select(
            F.col("category").alias(name), F.col("code").alias(f"{name}_code")
        )
        table = lookup_join(table, codes, name)
    return table
