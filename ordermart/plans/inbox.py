"""Jobs that parse and validate incoming CSV files from other shops, stored one file per row."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.column_types import INTEGER, MONEY, TEXT, TIME
from ordermart.functions import csv_text
from ordermart.functions.text import base_name
from ordermart.operators.columns import with_column_evaluated_once
from ordermart.operators.joins import with_group_aggregates
from ordermart.scratch import materialize, output_folder
from ordermart.session import run_concurrently
from ordermart.sources import schemas
from ordermart.sources.csv_files import TABLE_PREFIX, file_name_affixes
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import write_table

logger = logging.getLogger(__name__)

# Supported file kinds, matched as substrings of the file name. The first match takes precedence.
FILE_KINDS = ("order_items", "order_payments", "order_reviews", "orders")
ACCEPTED_VERDICT = "ok"


def declared_columns(kind: str) -> dict[str, str]:
    """Return the required columns and their types for a file kind."""
    return schemas.EXPORTS[TABLE_PREFIX + kind].columns


def file_name_matches_kind(kind: str) -> Column:
    """Check whether a file's base name contains ``kind``."""
    return base_name(F.col("file_path")).contains(kind)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's text and add the ``header``, ``records`` and ``defect`` columns.

    A record is an array of fields. ``defect`` holds the parse error, or null if there is none.
    """
    text, parsed = F.col("file_text"), F.col("parsed")
    header = F.get(parsed, 0)
    parse_error = (
        F.when(csv_text.has_unbalanced_quotes(text), "unclosed quote")
        .when(header.isNull(), "no header")
        .when(
            F.exists(parsed, lambda record: F.size(record) > F.size(header)),
            "too many fields",
        )
    )
    all_records = F.transform(csv_text.split_records(text), csv_text.split_fields)
    records = F.filter(parsed, lambda _, position: position > 0)
    return (
        with_column_evaluated_once(files, "parsed", all_records)
        .withColumns({"header": header, "records": records, "defect": parse_error})
        .drop("parsed")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Parse and validate files, adding ``kind``, ``verdict``, ``record_count`` and ``bad_records``.

    The verdict is the first of ``unknown_kind``, ``broken``, ``missing_column``, ``bad_value`` and
    ``ok`` that applies. Records are only counted for the last two.
    """
    file_kind = F.coalesce(
        *(F.when(file_name_matches_kind(kind), kind) for kind in FILE_KINDS)
    )
    schema = F.coalesce(
        *(F.when(F.col("kind") == kind, _type_map(kind)) for kind in FILE_KINDS)
    )
    types = F.transform("header", lambda name: F.try_element_at(schema, name))
    parsed_files = with_column_evaluated_once(
        parse_files(files).withColumn("kind", file_kind), "types", types
    )

    def has_invalid_value(record: Column) -> Column:
        return F.array_contains(
            F.zip_with(record, "types", _matches_declared_type), False
        )

    def count_records(records: Column) -> Column:
        return F.when(F.col("verdict").isNull(), F.size(records).cast("long"))

    structure_verdict = (
        F.when(F.col("kind").isNull(), "unknown_kind")
        .when(F.col("defect").isNotNull(), "broken")
        .when(
            F.size(F.array_except(F.map_keys(schema), "header")) > 0, "missing_column"
        )
    )
    value_verdict = F.when(F.col("bad_records") > 0, "bad_value").otherwise(
        ACCEPTED_VERDICT
    )
    return (
        parsed_files.withColumn("verdict", structure_verdict)
        .withColumn("record_count", count_records(F.col("records")))
        .withColumn(
            "bad_records", count_records(F.filter("records", has_invalid_value))
        )
        .withColumn("verdict", F.coalesce("verdict", value_verdict))
        .drop("types")
    )


def _type_map(kind: str) -> Column:
    columns = declared_columns(kind)
    return F.map_from_arrays(F.lit(list(columns)), F.lit(list(columns.values())))


def _matches_declared_type(field: Column, data_type: Column) -> Column:
    value = csv_text.null_if_token(field)
    checked_types = (INTEGER, MONEY, TIME)
    return F.coalesce(
        *(
            F.when(data_type == dtype, csv_text.matches_type(value, dtype))
            for dtype in checked_types
        )
    )


def extract_typed_records(
    parsed_files: DataFrame, columns: dict[str, str]
) -> DataFrame:
    """Explode parsed files into one row per record with ``file_id``, ``record_no`` and ``columns``.

    Columns are resolved by header name. Missing fields, null tokens and malformed values are null.
    """

    def extract_field(name: str) -> Column:
        position = F.array_position("header", name).cast("int") - 1
        return csv_text.null_if_token(F.get("record", position)).alias(name)

    record_no = (F.col("index").cast("long") + 1).alias("record_no")
    return (
        parsed_files.select(
            "file_id", "header", F.posexplode("records").alias("index", "record")
        )
        .select("file_id", record_no, *map(extract_field, columns))
        .withColumns(
            {name: csv_text.parse_value(F.col(name), columns[name]) for name in columns}
        )
    )


def accepted_records(validated: DataFrame, kind: str) -> DataFrame:
    """Return the typed records from files of the given kind that passed ``validate_files``."""
    accepted = validated.filter(
        (F.col("kind") == kind) & (F.col("verdict") == ACCEPTED_VERDICT)
    )
    return extract_typed_records(accepted, declared_columns(kind))


def rejected_files(validated: DataFrame) -> DataFrame:
    """Return the files that failed ``validate_files``, with their raw text and rejection reason."""
    rejected = validated.filter(F.col("verdict") != ACCEPTED_VERDICT)
    return rejected.select(
        "file_id", "batch_id", "file_path", "file_text", "verdict", "defect"
    )


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all records from the review files, leaving text unchanged and timestamps as strings.

    Malformed files produce no rows; their paths are written to ``broken_files.parquet``.
    """
    files = (
        Dataset(spark, data_dir)
        .raw(schemas.CSV_DROPS)
        .filter(file_name_matches_kind("order_reviews"))
    )
    parsed_files = parse_files(files)
    report_path = f"{output_folder(spark, output)}/broken_files.parquet"
    is_malformed = F.col("defect").isNotNull()
    write_table(
        parsed_files.filter(is_malformed).select("file_id", "file_path", "defect"),
        report_path,
    )
    logger.info("broken review files are listed in %s", report_path)

    columns = {
        name: TEXT if data_type == TIME else data_type
        for name, data_type in declared_columns("order_reviews").items()
    }
    return extract_typed_records(parsed_files.filter(~is_malformed), columns)


def csv_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the tables in each batch, using the file with the highest ``file_id`` per table.

    ``batch_ok`` is false for the whole batch if any file is malformed, even a superseded one.
    """
    table_name = base_name(F.col("file_path"))
    for affix in file_name_affixes():
        table_name = F.replace(table_name, F.lit(affix))
    is_well_formed = F.col("defect").isNull()
    file_stats = F.struct(
        "file_id",
        "file_path",
        F.when(is_well_formed, F.size("header")).cast("long").alias("column_count"),
        F.when(is_well_formed, F.size("records")).cast("long").alias("row_count"),
    )
    tables = (
        parse_files(Dataset(spark, data_dir).raw(schemas.CSV_DROPS))
        .groupBy(
            "batch_id", F.concat(F.lit(TABLE_PREFIX), table_name).alias("table_name")
        )
        .agg(
            F.count("*").alias("file_count"),
            F.max(file_stats).alias("last_file"),
            F.bool_and(is_well_formed).alias("all_intact"),
        )
    )
    return with_group_aggregates(
        materialize(tables), "batch_id", batch_ok=F.bool_and("all_intact")
    ).select("batch_id", "table_name", "file_count", "last_file.*", "batch_ok")


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each well-formed file."""
    parsed_files = parse_files(Dataset(spark, data_dir).raw(schemas.CSV_DROPS))
    value = F.col("value")
    record_count = F.count_if("is_record")
    return (
        parsed_files.filter(F.col("defect").isNull())
        .select("file_id", "header", F.explode_outer("records").alias("record"))
        .select(
            "file_id", "record", F.posexplode("header").alias("index", "column_name")
        )
        .select(
            "file_id",
            "column_name",
            (F.col("index").cast("long") + 1).alias("column_position"),
            F.col("record").isNotNull().alias("is_record"),
            csv_text.null_if_token(F.get("record", F.col("index"))).alias("value"),
        )
        .groupBy("file_id", "column_name", "column_position")
        .agg(
            csv_text.inferred_type(value, record_count).alias("inferred_type"),
            F.count(value).alias("value_count"),
            (record_count - F.count(value)).alias("null_count"),
        )
    )


def csv_file_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every file and quarantine invalid ones, so they do not fail the whole load.

    Rejected files are written to ``quarantine.parquet``. Typed records from accepted files are
    written to one table per kind.
    """
    validated = materialize(
        validate_files(Dataset(spark, data_dir).raw(schemas.CSV_DROPS))
    )
    tables = {kind: accepted_records(validated, kind) for kind in FILE_KINDS}
    tables["quarantine"] = rejected_files(validated)
    output_dir = output_folder(spark, output)
    run_concurrently(
        spark,
        lambda name: write_table(tables[name], f"{output_dir}/{name}.parquet"),
        tables,
    )
    return validated.select("file_id", "kind", "verdict", "record_count", "bad_records")
