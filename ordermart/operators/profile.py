"""Column profiling statistics for validating loaded data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from ordermart.operators.columns import named, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table in a single pass, returning one row per table and column.

    Every column reports its ``kind`` and exact row, null and distinct counts. Timestamp columns
    also report their min and max, numeric columns their sum, and text columns their total length.
    """
    return union_all(_profile_table(name, table) for name, table in tables.items())


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    profiles = [
        _profile_column(field, position)
        for position, field in enumerate(table.schema, start=1)
    ]
    return table.agg(F.array(*profiles).alias("columns")).select(
        F.lit(name).alias("table_name"), F.inline("columns")
    )


def _column_kind(field: StructField) -> str:
    if isinstance(field.dataType, TimestampNTZType):
        return "timestamp"
    return "number" if isinstance(field.dataType, NumericType) else "text"


def _profile_column(field: StructField, position: int) -> Column:
    value = named(field.name)
    kind = _column_kind(field)
    sum_input = (
        value.cast("decimal(20,0)") if field.dataType.typeName() == "long" else value
    )

    def statistic_or_null(
        required_kind: str, statistic: Column, data_type: str
    ) -> Column:
        return (statistic if kind == required_kind else F.lit(None)).cast(data_type)

    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(position).cast("long").alias("column_position"),
        F.lit(kind).alias("kind"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(value)).alias("null_count"),
        F.count_distinct(value).alias("distinct_count"),
        statistic_or_null("timestamp", F.min(value), "timestamp_ntz").alias("min_time"),
        statistic_or_null("timestamp", F.max(value), "timestamp_ntz").alias("max_time"),
        statistic_or_null("number", F.sum(sum_input), "double").alias("number_total"),
        statistic_or_null("text", F.sum(F.length(value.cast("string"))), "long").alias(
            "text_length"
        ),
    )
