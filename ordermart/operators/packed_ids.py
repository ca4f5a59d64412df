"""Compact binary encoding of string IDs to reduce shuffle size.

IDs account for most of the bytes in a shuffle of orders and are often hexadecimal. Hex strings hold
only four bits per character, a redundancy that fast shuffle compression codecs cannot exploit.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.columns import ColumnNames, named, require_columns

# The first byte of a packed ID is a tag that identifies the payload's encoding.
_HEXADECIMAL, _TEXT = b"\x00", b"\x01"


def pack_ids(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Encode string columns as binary, roughly halving the size of lowercase hexadecimal values.

    Any string can be packed. Packed values are equal if and only if the original strings are, and
    nulls are preserved.
    """
    return _convert_columns(table, columns, _pack_id)


def unpack_ids(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Decode columns encoded by ``pack_ids`` back to their original strings."""
    return _convert_columns(table, columns, _unpack_id)


def _pack_id(text: Column) -> Column:
    is_hexadecimal = (F.octet_length(text) % 2 == 0) & text.rlike(r"\A[0-9a-f]++\z")
    packed_hex = F.concat(F.lit(_HEXADECIMAL), F.unhex(text))
    return F.when(is_hexadecimal, packed_hex).otherwise(
        F.concat(F.lit(_TEXT), text.cast("binary"))
    )


def _unpack_id(packed: Column) -> Column:
    is_hexadecimal = F.substring(packed, 1, 1) == F.lit(_HEXADECIMAL)
    payload = F.substr(packed, F.lit(2))
    return F.when(is_hexadecimal, F.lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )


def _convert_columns(
    table: DataFrame, columns: ColumnNames, convert: Callable[[Column], Column]
) -> DataFrame:
    for name in require_columns(table, columns):
        metadata = table.schema[name].metadata
        table = table.withColumn(name, convert(named(name)))
        if metadata:
            table = table.withMetadata(name, metadata)
    return table
