"""Column-level operators: select, drop, rename, title-case and parse columns by name.

Unlike Spark's own ``drop`` and ``select``, names are matched case-sensitively, are never read as
nested paths, and a missing column raises an error. A single name may be given in place of a list.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, TimestampNTZType

from ordermart.errors import MissingColumnError, TableError
from ordermart.functions.text import to_title_case
from ordermart.functions.times import parse_time

ColumnNames = str | Iterable[str]


def as_column_names(columns: ColumnNames) -> list[str]:
    """Return the column names as a deduplicated list, preserving order."""
    return [columns] if isinstance(columns, str) else list(dict.fromkeys(columns))


def named(name: str) -> Column:
    """Return a quoted column reference, so that dots and backticks in the name are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(table: DataFrame, columns: ColumnNames) -> list[str]:
    """Return the column names as a list, or raise ``MissingColumnError`` if any are missing."""
    names = as_column_names(columns)
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise MissingColumnError(f"missing columns {missing}; found {table.columns}")
    return names


def select_columns(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Select the given columns in the order listed."""
    return _select_by_position(
        table, map(table.columns.index, require_columns(table, columns))
    )


def drop_columns(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Drop the given columns."""
    to_drop = require_columns(table, columns)
    return _select_by_position(
        table, (i for i, name in enumerate(table.columns) if name not in to_drop)
    )


def _select_by_position(table: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Select by position, since names that differ only in case are ambiguous to Spark."""
    names = table.columns
    numbered = table.toDF(*(f"_{position}" for position in range(len(names))))
    positions = list(positions)
    return numbered.select(*(f"_{i}" for i in positions)).toDF(
        *(names[i] for i in positions)
    )


def rename_columns(table: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so names can be swapped. Unknown names are ignored."""
    return table.toDF(*(new_names.get(name, name) for name in table.columns))


def title_case_columns(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Convert the given string columns to title case."""
    names = require_columns(table, columns)
    return table.withColumns({name: to_title_case(named(name)) for name in names})


def parse_time_columns(
    table: DataFrame, columns: ColumnNames, pattern: str | None = None
) -> DataFrame:
    """Parse the given columns as ``timestamp_ntz``, skipping those that already have that type.

    Nulls and empty strings become null, and any other unparseable value fails the job. Formats
    other than year-month-day require a Spark datetime ``pattern``.
    """
    parsed = {}
    for name, text in _unparsed_timestamp_columns(table, columns).items():
        if pattern is None:
            timestamp = parse_time(text)
        else:
            timestamp = F.to_timestamp_ntz(F.nullif(text, F.lit("")), F.lit(pattern))
        parsed[name] = fail_on_parse_error(
            timestamp, text, f"unreadable time in {name}"
        )
    return table.withColumns(parsed)


def try_parse_time_columns(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Like ``parse_time_columns``, but unparseable values become null."""
    unparsed = _unparsed_timestamp_columns(table, columns)
    return table.withColumns(
        {name: parse_time(text) for name, text in unparsed.items()}
    )


def _unparsed_timestamp_columns(
    table: DataFrame, columns: ColumnNames
) -> dict[str, Column]:
    return {
        name: named(name).cast("string")
        for name in require_columns(table, columns)
        if not isinstance(table.schema[name].dataType, TimestampNTZType)
    }


def fail_on_parse_error(parsed: Column, text: Column, message: str) -> Column:
    """Return ``parsed``, failing the job if non-empty ``text`` was parsed to null."""
    parse_error = F.raise_error(F.concat(F.lit(f"{message}: "), text))
    return F.coalesce(parsed, F.when(text != "", parse_error))


def with_column_evaluated_once(
    table: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression only once per row.

    The optimiser inlines an ordinary column's expression into every filter and lambda that uses it.
    It does not inline through a generator, so the value is exploded from a one-element array.
    """
    return table.withColumn(name, F.explode(F.array(expression)))


def nan_as_null(table: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, so that aggregates skip it as a missing value."""
    if isinstance(table.schema[name].dataType, (FloatType, DoubleType)):
        return F.nanvl(named(name), F.lit(None))
    return named(name)


def money_as_double(table: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use as the last step of a job, after all aggregation."""
    decimal_columns = [
        field.name for field in table.schema if isinstance(field.dataType, DecimalType)
    ]
    return table.withColumns(
        {name: named(name).cast("double") for name in decimal_columns}
    )


def value_range(table: DataFrame, name: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum as literals, which are null if it has no values."""
    bounds = table.agg(
        *(agg_fn(named(name)).cast("string") for agg_fn in (F.min, F.max))
    ).first()
    min_value, max_value = (
        F.lit(text).cast(table.schema[name].dataType) for text in bounds
    )
    return min_value, max_value


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def apply_to_tables(
    tables: Mapping[str, DataFrame],
    operator: Callable[[DataFrame, ColumnNames], DataFrame],
    columns: Mapping[str, ColumnNames],
) -> dict[str, DataFrame]:
    """Apply a column operator to each table named in ``columns``, using that table's column list."""
    result = dict(tables)
    for table_name, column_names in columns.items():
        try:
            result[table_name] = operator(tables[table_name], column_names)
        except (KeyError, MissingColumnError) as error:
            raise TableError(table_name, error) from error
    return result
