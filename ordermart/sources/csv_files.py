"""Read CSV exports into typed DataFrames.

Spark's CSV reader can split a file across tasks or handle quoted line breaks, but not both: with
``multiLine`` each file is read by a single task, and quoted carriage returns are lost. A quick
pre-scan therefore finds the files that do not have one well-formed record per line. Only those are
read as text, in parallel, and reassembled into records. The read path depends on a file's content,
never its size, and both paths produce the same rows.
"""

import csv
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermart.column_types import INTEGER, TEXT, TIME
from ordermart.errors import MalformedCsvError
from ordermart.functions import csv_text
from ordermart.operators.columns import (
    with_column_evaluated_once,
    named,
    fail_on_parse_error,
    parse_time_columns,
    require_columns,
    union_all,
)

DEFAULT_FILE_PREFIX = "shop_"
TABLE_PREFIX = "data_"

# A header spans multiple lines only if quoted names contain line breaks. Longer ones are rejected.
MAX_HEADER_LINES = 100


def file_name_affixes(file_prefix: str = DEFAULT_FILE_PREFIX) -> tuple[str, ...]:
    """Return the affixes to strip from a file name to get its table name, in removal order."""
    return (".csv", file_prefix, "_dataset")


def map_tables_to_files(
    paths: Iterable[str], file_prefix: str = DEFAULT_FILE_PREFIX
) -> dict[str, str]:
    """Name a table for each file: ``in/shop_orders_dataset.csv`` holds ``data_orders``.

    Of several files for one table, the last one listed counts.
    """
    table_paths = {}
    for path in paths:
        name = path.rstrip("/").rpartition("/")[2]
        for affix in file_name_affixes(file_prefix):
            name = name.replace(affix, "")
        table_paths[TABLE_PREFIX + name] = path
    return table_paths


def read_csv(
    spark: SparkSession,
    path: str,
    declared_types: Mapping[str, str] | None = None,
    optional_columns: Iterable[str] = (),
    timestamp_format: str | None = None,
) -> DataFrame:
    """Read a UTF-8 CSV file, or a folder of files with the same header, into a typed DataFrame.

    Columns are matched by header name. Columns in ``declared_types`` are required unless listed in
    ``optional_columns``. Other columns have their types inferred from all rows. Timestamps are
    parsed as year-month-day, or with the Spark datetime pattern ``timestamp_format``. Null tokens
    and missing trailing fields become null. A quote that does not start a field is a literal.

    A missing header, missing column or unclosed quote raises immediately. A record with too many
    fields or a value that cannot be cast fails the job that reads the rows.
    """
    declared_types = declared_types or {}
    raw_df = read_csv_text(spark, path)
    require_columns(
        raw_df, [name for name in declared_types if name not in optional_columns]
    )
    types = {**infer_types(raw_df.drop(*declared_types)), **declared_types}
    typed_df = raw_df.select(
        *(_cast_or_fail(name, types[name]).alias(name) for name in raw_df.columns)
    )
    time_columns = [name for name in raw_df.columns if types[name] == TIME]
    return parse_time_columns(typed_df, time_columns, timestamp_format)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as string columns, converting null tokens to null."""
    lines = _read_lines(spark, path)
    header = _read_header(lines, path)
    well_formed_by_file = _check_files_well_formed(lines)
    fallback_files = [
        file
        for file, is_well_formed in well_formed_by_file.items()
        if not is_well_formed
    ]
    dfs = []
    if len(fallback_files) < len(well_formed_by_file):
        dfs.append(
            _read_with_spark_csv(spark, path, header, skipped_files=fallback_files)
        )
    if fallback_files:
        records = _assemble_records(_read_lines(spark, path, only_files=fallback_files))
        dfs.append(_parse_record_fields(records, path, header))
    names = [name or f"Unnamed: {position}" for position, name in enumerate(header)]
    values = [csv_text.null_if_token(named(name)).alias(name) for name in names]
    return union_all(df.toDF(*names) for df in dfs).select(*values)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the type of each string column in a single pass over all rows."""
    if not df.columns:
        return {}
    type_exprs = [
        csv_text.inferred_type(named(name), F.count("*")) for name in df.columns
    ]
    return dict(zip(df.columns, df.agg(*type_exprs).first()))


def _cast_or_fail(name: str, data_type: str) -> Column:
    raw_value = named(name)
    if data_type in (TEXT, TIME):
        return raw_value
    value = raw_value.try_cast(data_type)
    if data_type == INTEGER:
        # Tools that store nullable integer columns as floats export 3 as 3.0.
        value = F.coalesce(
            value, F.regexp_replace(raw_value, r"\.0*\z", "").try_cast(INTEGER)
        )
    return fail_on_parse_error(value, raw_value, f"unreadable {data_type} in {name}")


def _is_non_empty_line(line: Column) -> Column:
    return ~line.isin("", "\r")


def _read_lines(
    spark: SparkSession, path: str, only_files: list[str] | None = None
) -> DataFrame:
    """Read each line with its file, split and effect on the quote state (inside or outside quotes).

    A line toggles the state (``flips``), overwrites it (``sets``), or leaves it unchanged.
    """
    line = F.col("value")
    file = F.col("_metadata.file_path")
    lines = spark.read.text(path, lineSep="\n")
    stays_in_quotes = ~line.contains('"') | csv_text.ends_inside_quotes(
        F.concat(F.lit('"'), line)
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    return (
        (lines.filter(file.isin(only_files)) if only_files else lines)
        .select(
            line, file.alias("file"), F.col("_metadata.file_block_start").alias("split")
        )
        .withColumns(
            {
                "tidy_quotes": csv_text.has_well_formed_quotes(line),
                "from_inside": stays_in_quotes,
            }
        )
        .withColumn(
            "from_outside", ~F.col("tidy_quotes") & csv_text.ends_inside_quotes(line)
        )
        .withColumn("flips", from_outside & ~from_inside)
        .withColumn("sets", F.when(from_outside == from_inside, from_outside))
    )


def _read_header(lines: DataFrame, path: str) -> list[str]:
    first_split_lines = lines.filter(
        (F.col("split") == 0) & _is_non_empty_line(F.col("value"))
    ).select("value")
    first_lines = [
        f"{line.value}\n" for line in first_split_lines.take(MAX_HEADER_LINES)
    ]
    if not first_lines:
        raise MalformedCsvError(f"{path} has no header")
    try:
        return next(csv.reader(first_lines, strict=True))
    except csv.Error as error:
        raise MalformedCsvError(f"{path} has an unreadable header: {error}") from error


def _check_files_well_formed(lines: DataFrame) -> dict[str, bool]:
    """Return whether each file has one well-formed record per line; raise on an unclosed quote.

    Collecting a row per file is safe, since Spark already lists the same files to plan any read.
    """
    line = F.col("value")
    has_embedded_cr = line.contains("\r") & line.rlike(r"\r(?!\z)")
    # Spark's CSV reader would skip a whitespace-only line, although it is a record.
    is_whitespace = (
        (line < "!") & _is_non_empty_line(line) & line.rlike(r"\A[\x00- ]++\z")
    )
    is_well_formed = F.col("tidy_quotes") & ~has_embedded_cr & ~is_whitespace
    file_summaries = (
        _summarise_splits(lines, F.bool_and(is_well_formed).alias("is_tidy"))
        .groupBy("file")
        .agg(F.bool_and("is_tidy"), F.max_by("ends_inside", "split"))
        .collect()
    )
    for file, _, ends_in_quotes in file_summaries:
        if ends_in_quotes:
            raise MalformedCsvError(f"{file} has an unclosed quote")
    return {file: well_formed for file, well_formed, _ in file_summaries}


def _with_line_id(lines: DataFrame) -> DataFrame:
    """Add an id used only to order lines within a split. That order is stable on task retry."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def _summarise_splits(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per file split, with ``starts_inside`` and ``ends_inside`` quote states.

    Like a line, a split toggles or overwrites the state. The aggregation avoids shuffling lines.
    """
    position, sets = F.col("position"), F.col("sets")
    last_set = F.max(F.when(sets.isNotNull(), F.struct(position, sets)))
    flip_positions = F.collect_list(F.when(F.col("flips"), position))
    later_flips = F.filter(
        "flips_at", lambda pos: pos > F.coalesce("last_set.position", F.lit(-1))
    )
    flip_parity = F.size(later_flips) % 2 == 1
    file_window = Window.partitionBy("file").orderBy("split")
    splits = (
        _with_line_id(lines)
        .groupBy("file", "split")
        .agg(last_set.alias("last_set"), flip_positions.alias("flips_at"), *aggregates)
        .withColumns(
            {"flips": flip_parity, "sets": F.col("last_set.sets") != flip_parity}
        )
    )
    return _with_quote_states(splits, file_window, F.lit(False))


def _with_quote_states(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the quote state before and after each row: the last state set, XOR any later flips."""
    flip_parity = F.col("flipped")
    base_state = F.last(F.col("sets") != flip_parity, ignorenulls=True).over(window)
    return (
        transitions.withColumn("flipped", F.count_if("flips").over(window) % 2 == 1)
        .withColumn("ends_inside", F.coalesce(base_state, initial_state) != flip_parity)
        .withColumn(
            "starts_inside",
            F.coalesce(F.lag("ends_inside").over(window), initial_state),
        )
    )


def _fail_if(condition: Column, message: str, record: Column) -> Column:
    """Build a predicate that fails the job if ``condition`` holds and is true otherwise."""
    return F.when(
        condition, F.raise_error(F.concat(F.lit(f"{message}: "), record))
    ).otherwise(True)


def _read_with_spark_csv(
    spark: SparkSession, path: str, header: list[str], skipped_files: list[str]
) -> DataFrame:
    """Read the fields with Spark's built-in CSV reader.

    Spark flags records with too few or too many fields as malformed; only the latter fail here.
    """
    corrupt_column = "_malformed_record"
    df = spark.read.csv(
        path,
        schema=StructType(
            [StructField(name, StringType()) for name in [*header, corrupt_column]]
        ),
        header=True,
        enforceSchema=False,
        escape='"',
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=corrupt_column,
    )
    if skipped_files:
        df = df.filter(~F.col("_metadata.file_path").isin(skipped_files))
    has_extra_fields = F.size(csv_text.split_fields(F.col(corrupt_column))) > len(
        header
    )
    # Spark only checks the field count when all columns are read; the message prevents pruning.
    record = F.concat_ws(",", *map(named, header))
    return df.filter(
        _fail_if(has_extra_fields, f"too many fields in {path}", record)
    ).drop(corrupt_column)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines read in parallel into records with ``value`` and ``is_header`` columns.

    Lines are first merged within each split. This leaves at most two fragments per split, from
    records that cross its boundaries, which are then merged with those of adjacent splits.
    """
    line = F.col("value")
    split_keys = ["file", "split"]
    file_window = Window.partitionBy("file").orderBy("split")
    split_window = Window.partitionBy(*split_keys).orderBy("position")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    split_states = _summarise_splits(
        lines, F.bool_or(_is_non_empty_line(line)).alias("is_filled")
    ).select(
        *split_keys,
        F.col("starts_inside").alias("at_first"),
        F.count_if("is_filled").over(preceding_splits).alias("filled_splits"),
    )
    non_empty_count = F.col("filled_splits") + F.count_if(
        _is_non_empty_line(line)
    ).over(split_window)
    # Split boundaries depend on the core count, which could change between planning the two scans.
    initial_state = F.coalesce(
        "at_first", F.raise_error("the splits changed; read the file again")
    )
    lines = _with_quote_states(
        _with_line_id(lines).join(split_states, split_keys, "left"),
        split_window,
        initial_state,
    )
    lines = lines.withColumn("is_header", non_empty_count == 1)

    is_fragment = F.col("starts_inside") | F.col("ends_inside")
    fragments = _merge_continuation_lines(lines.filter(is_fragment), split_keys)
    fragments = fragments.withColumn("own_split", F.when(~is_fragment, F.col("split")))
    single_line_records = lines.filter(_is_non_empty_line(line) & ~is_fragment)
    records = union_all(
        [
            single_line_records,
            _merge_continuation_lines(fragments, ["file", "own_split"]),
        ]
    )
    return records.select(
        F.regexp_replace(line, r"\r\z", "").alias("value"), "is_header"
    )


def _merge_continuation_lines(lines: DataFrame, group_keys: list[str]) -> DataFrame:
    """Append each line that starts inside quotes to the preceding line."""
    sort_keys = [name for name in ("split", "position") if name not in group_keys]
    record_id = F.count_if(~F.col("starts_inside")).over(
        Window.partitionBy(*group_keys).orderBy(*sort_keys)
    )
    line_struct = F.struct(
        *sort_keys, "value", "is_header", "starts_inside", "ends_inside"
    )
    parts = F.col("parts")
    return (
        lines.withColumn("record", record_id)
        .groupBy(*group_keys, "record")
        .agg(F.sort_array(F.collect_list(line_struct)).alias("parts"))
        .select(
            *group_keys,
            F.col("record").alias("position"),
            F.array_join(parts["value"], "\n").alias("value"),
            *(parts[0][name].alias(name) for name in ("is_header", "starts_inside")),
            F.element_at(parts, -1)["ends_inside"].alias("ends_inside"),
        )
    )


def _parse_record_fields(records: DataFrame, path: str, header: list[str]) -> DataFrame:
    record, fields = F.col("value"), F.col("fields")
    parsed_df = with_column_evaluated_once(
        records, "fields", csv_text.split_fields(record)
    )
    header_matches = _fail_if(
        fields != F.lit(header), f"headers differ in {path}", record
    )
    field_count_valid = _fail_if(
        F.size(fields) > len(header), f"too many fields in {path}", record
    )
    data_df = parsed_df.filter(
        F.when(F.col("is_header"), ~header_matches).otherwise(field_count_valid)
    )
    return data_df.select(
        *(F.get(fields, index).alias(name) for index, name in enumerate(header))
    )
