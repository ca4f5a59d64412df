"""Helpers for writing small marketplace tables. All names, places and comments are synthetic."""

import csv
import uuid
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermart.column_types import INTEGER, MONEY
from ordermart.sources import schemas

Rows = Sequence[tuple | dict]

_RAW_ARROW_TYPES = {INTEGER: pa.int64(), MONEY: pa.decimal128(18, 2)}
_LINE_ITEM_FIELDS = [
    (name, pa.string()) for name in ("sku", "merchant", "category")
] + [(name, pa.int64()) for name in ("quantity", "unit_cents", "unit_shipping_cents")]

TABLE_FIELDS = {
    table_name: [
        (name, _RAW_ARROW_TYPES.get(column_type, pa.string()))
        for name, column_type in schema.columns.items()
    ]
    for table_name, schema in schemas.EXPORTS.items()
}
TABLE_FIELDS[schemas.HOLIDAYS] = [
    ("holiday_date", pa.date32()),
    ("holiday_name", pa.string()),
    ("holiday_state", pa.string()),
]
TABLE_FIELDS[schemas.ORDER_UPDATES] = [
    ("update_id", pa.int64()),
    ("change_type", pa.string()),
    ("changed_at", pa.timestamp("us")),
    ("published_at", pa.timestamp("us")),
    *TABLE_FIELDS[schemas.ORDERS],
]
TABLE_FIELDS[schemas.CSV_DROPS] = [
    ("file_id", pa.int64()),
    ("batch_id", pa.int64()),
    ("file_path", pa.string()),
    ("file_text", pa.string()),
]
TABLE_FIELDS[schemas.ABROAD_ORDERS] = [
    ("order_no", pa.int64()),
    ("country", pa.string()),
    ("placed_local", pa.string()),
    ("buyer", pa.struct([("town", pa.string()), ("province", pa.string())])),
    ("order_lines", pa.list_(pa.struct(_LINE_ITEM_FIELDS))),
    ("paid_cents", pa.list_(pa.int64())),
    ("rating_points", pa.list_(pa.int64())),
]
TABLE_FIELDS[schemas.REVIEW_FOLLOWUPS] = [
    ("followup_id", pa.int64()),
    *TABLE_FIELDS[schemas.REVIEWS][1:5],
]


def build_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns; omitted values are null."""
    schema = pa.schema(TABLE_FIELDS[table_name])
    records = [
        dict(row if isinstance(row, dict) else zip(schema.names, row)) for row in rows
    ]
    for record in records:
        for name, value in record.items():
            if value is not None and pa.types.is_decimal(schema.field(name).type):
                record[name] = Decimal(str(value))
    return pa.Table.from_pylist(records, schema)


def append_rows(folder: Path, table_name: str, rows: Rows) -> None:
    """Append rows to a table as a new Parquet file."""
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows), path / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all tables to a folder and return its path. Tables not provided are written empty."""
    for table_name in TABLE_FIELDS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def write_csv_exports(folder: Path, tables: Mapping[str, Rows]) -> tuple[str, ...]:
    """Write the eight exports as CSV files and return the file names."""
    folder.mkdir(parents=True, exist_ok=True)
    file_names = []
    for table_name in schemas.EXPORTS:
        file_names.append(f"shop_{table_name.removeprefix('data_')}_dataset.csv")
        arrow_table = build_arrow_table(table_name, tables.get(table_name, []))
        with (folder / file_names[-1]).open("w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, arrow_table.column_names)
            writer.writeheader()
            writer.writerows(arrow_table.to_pylist())
    return tuple(file_names)
