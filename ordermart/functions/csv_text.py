"""Column expressions for CSV parsing and type inference.

``from_csv`` requires a single schema for all rows, but each file sent by a shop has its own header.
All quantifiers are possessive, so matching runs in linear time with no stack growth on long input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.column_types import BOOLEAN, DOUBLE, INTEGER, MONEY, TEXT, TIME
from ordermart.functions.times import parse_time

# Field values treated as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_VALUE_PATTERNS = {
    INTEGER: r"\A[+-]?\d{1,18}\z",
    MONEY: r"\A[+-]?\d{1,16}(?:\.\d{1,2})?\z",
    DOUBLE: r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
    BOOLEAN: r"(?i)\A(?:true|false)\z",
}
_INFERRED_TYPES = (INTEGER, DOUBLE, BOOLEAN)

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_FIELD_AND_COMMA = r'((?:"[^"]*+")*+[^,]*+),'
_CLOSED_FIELD = r'(?:"[^"]*+")*+(?!")[^,]*+'
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_WELL_FORMED_FIELD = r'(?>(?:"[^"]*+")++|[^",]*+)'
_WELL_FORMED_RECORD = rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\r?\z"


def has_unbalanced_quotes(text: Column) -> Column:
    """Return whether the text has an odd number of quotes, opening or closing a quoted field."""
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    return text.contains('"') & (quote_count % 2 == 1)


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a record starting on this line continues onto the next line."""
    return line.contains('"') & ~line.rlike(_CLOSED_RECORD)


def has_well_formed_quotes(line: Column) -> Column:
    """Return whether every quote on this line belongs to a fully quoted field."""
    return ~line.contains('"') | line.rlike(_WELL_FORMED_RECORD)


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header and skipping any BOM or empty lines."""
    return F.regexp_extract_all(
        F.regexp_replace(text, _BYTE_ORDER_MARK, ""), F.lit(_RECORD), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def null_if_token(field: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def matches_type(value: Column, data_type: str) -> Column:
    """Return whether the string is a valid ``data_type`` value, or null for null input."""
    if data_type in _VALUE_PATTERNS:
        return value.rlike(_VALUE_PATTERNS[data_type])
    return F.when(value.isNotNull(), parse_value(value, data_type).isNotNull())


def parse_value(value: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null if malformed. Whitespace is not trimmed."""
    if data_type == TEXT:
        return value
    if data_type == TIME:
        return parse_time(value)
    return F.when(value.rlike(_VALUE_PATTERNS[data_type]), value.try_cast(data_type))


def inferred_type(value: Column, record_count: Column) -> Column:
    """Aggregate function: infer the narrowest type that fits all non-null values in a column.

    Nulls are compatible with every type. An all-null column is inferred as double, and the columns
    of a file with no records are inferred as string.
    """
    type_expr = F.when(record_count == 0, TEXT).when(F.count(value) == 0, DOUBLE)
    for data_type in _INFERRED_TYPES:
        type_expr = type_expr.when(
            F.bool_and(matches_type(value, data_type)), data_type
        )
    return type_expr.otherwise(TEXT)
