"""Tests for column operators and categorical columns."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from ordermart.errors import MissingColumnError, TableError
from ordermart.operators import categories, columns
from ordermart.operators.profile import profile_columns
from ordermart.sources.parquet import write_table
from tests.support import assert_rows_equal, settings


@pytest.fixture
def people(spark):
    rows = [
        ("ana", "new york"),
        ("bo", "here"),
        ("cy", "here"),
        ("di", ""),
        ("ed", None),
    ]
    return spark.createDataFrame(rows, "name string, `home.city` string")


def test_select_drop_and_rename(people):
    assert columns.select_columns(people, ["home.city", "name"]).columns == [
        "home.city",
        "name",
    ]
    assert columns.drop_columns(people, "home.city").columns == ["name"]
    swapped_df = columns.rename_columns(
        people, {"name": "home.city", "home.city": "name", "x": "y"}
    )
    assert swapped_df.columns == ["home.city", "name"]


def test_title_case_changes_only_the_named_columns(people):
    assert_rows_equal(
        columns.title_case_columns(people, "home.city"),
        [("ana", "New York"), ("bo", "Here"), ("cy", "Here"), ("di", ""), ("ed", None)],
    )


@pytest.mark.parametrize(
    "operator",
    [
        columns.select_columns,
        columns.drop_columns,
        columns.title_case_columns,
        columns.parse_time_columns,
        columns.try_parse_time_columns,
    ],
)
def test_case_mismatch_raises_missing_column_error(people, operator):
    with pytest.raises(MissingColumnError, match="NAME"):
        operator(people, ["NAME"])


def test_operator_applies_to_multiple_tables(people):
    tables = {"first": people, "second": people, "third": people}
    result_tables = columns.apply_to_tables(
        tables, columns.drop_columns, {"first": "name", "second": ["home.city"]}
    )
    assert [df.columns for df in result_tables.values()] == [
        ["home.city"],
        ["name"],
        people.columns,
    ]
    with pytest.raises(TableError, match="second"):
        columns.apply_to_tables(tables, columns.drop_columns, {"second": "age"})


def test_timestamp_parsing_is_idempotent(spark):
    df = spark.createDataFrame(
        [("2021-02-01",), ("2021-02-01 20:00",), ("",)], "at string"
    )
    reparsed_df = columns.parse_time_columns(
        columns.parse_time_columns(df, ["at", "at"]), "at"
    )
    assert_rows_equal(
        reparsed_df, [(datetime(2021, 2, 1),), (datetime(2021, 2, 1, 20),), (None,)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_timestamp_raises_unless_using_try_parse(spark, ansi):
    df = spark.createDataFrame([("2021-02-30",)], "at string")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(columns.try_parse_time_columns(df, "at"), [(None,)])
        with pytest.raises(
            SparkRuntimeException, match="unreadable time in at: 2021-02-30"
        ):
            columns.parse_time_columns(df, "at").collect()


def test_parses_timestamps_with_custom_format(spark):
    df = spark.createDataFrame([("15.10.2017 00:30",), ("",)], "at string")
    parsed_df = columns.parse_time_columns(df, "at", "dd.MM.yyyy HH:mm")
    assert_rows_equal(parsed_df, [(datetime(2017, 10, 15, 0, 30),), (None,)])


def test_parquet_round_trip_preserves_categorical_metadata(spark, people, tmp_path):
    categorical_df = categories.mark_categorical(people, ["home.city", "absent"])
    write_table(categorical_df, str(tmp_path / "people"))
    stored_df = spark.read.parquet(str(tmp_path / "people"))
    assert categories.categorical_columns(stored_df) == ["home.city"]
    assert_rows_equal(stored_df, people.collect())


@pytest.mark.usefixtures("like_a_cluster")
def test_category_codes_follow_value_order_and_skip_nulls(people):
    dictionary_df = categories.build_category_dictionary(
        people, ["home.city", "absent"]
    )
    assert_rows_equal(
        dictionary_df.drop("column_name"),
        [("", 0, 1), ("here", 1, 2), ("new york", 2, 1)],
    )
    encoded_df = categories.encode_categories(people, "home.city", dictionary_df).drop(
        "home.city"
    )
    assert_rows_equal(
        encoded_df, [("ana", 2), ("bo", 1), ("cy", 1), ("di", 0), ("ed", None)]
    )
    assert categories.build_category_dictionary(people, "absent").isEmpty()


def test_profile_reports_statistics_for_each_column_type(spark):
    df = spark.createDataFrame(
        [
            ("é📦", 2**62, "2021-01-02"),
            ("é📦", 2**62, None),
            (None, 2**62, "2021-01-01"),
        ],
        "note string, size bigint, at string",
    )
    profile_df = profile_columns({"notes": columns.parse_time_columns(df, "at")})
    timestamp_range = (datetime(2021, 1, 1), datetime(2021, 1, 2))
    assert_rows_equal(
        profile_df,
        [
            ("notes", "note", 1, "text", 3, 1, 1, None, None, None, 4),
            ("notes", "size", 2, "number", 3, 0, 1, None, None, 3.0 * 2**62, None),
            ("notes", "at", 3, "timestamp", 3, 1, 2, *timestamp_range, None, None),
        ],
    )


def test_column_names_are_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a", "A", "b"])
    assert columns.drop_columns(df, "a").first().asDict() == {"A": 2, "b": 3}
    assert columns.select_columns(df, ["b", "A"]).first().asDict() == {"b": 3, "A": 2}
