"""Tests for CSV ingestion. The malformed files are synthetic."""

import csv
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from ordermart.column_types import INTEGER, MONEY, TEXT, TIME
from ordermart.errors import MalformedCsvError, MissingColumnError
from ordermart.functions.csv_text import NULL_TOKENS
from ordermart.sources.csv_files import read_csv, read_csv_text, map_tables_to_files
from tests.support import assert_rows_equal, settings

# Line breaks inside fields determine which reader is used. All readers must behave the same.
parametrize_readers = pytest.mark.parametrize(
    "note", ["one line", "a\nb", "a\r\nb", "a\rb"]
)


@pytest.fixture
def csv_file(tmp_path):
    def write(content, name="table.csv"):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
        return str(path)

    return write


def test_table_names_derive_from_file_names_and_duplicates_use_last_file():
    paths = ["in/shop_orders_dataset.csv", "in/names.csv", "again/orders.csv.csv"]
    assert map_tables_to_files(paths) == {
        "data_orders": paths[2],
        "data_names": paths[1],
    }
    assert list(map_tables_to_files(["acme_orders_dataset.csv"], "acme_")) == [
        "data_orders"
    ]


@parametrize_readers
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_handles_bom_blank_lines_quoting_and_short_records(
    spark, csv_file, note, newline
):
    lines = [
        "\ufeffid,note,more",
        "",
        f'1,"{note}", pad ',
        '2,"a,""b""",c:\\',
        "3",
        '4,"NA",""',
    ]
    df = read_csv(spark, csv_file(newline.join(lines)))
    assert df.columns == ["id", "note", "more"]
    assert df.count() == 4
    assert_rows_equal(
        df, [(1, note, " pad "), (2, 'a,"b"', "c:\\"), (3, None, None), (4, None, None)]
    )


@pytest.mark.parametrize(
    ("breaks", "newline"), [("", "\n"), ("", "\r\n"), ("\n", "\n"), ("\r\n", "\r\n")]
)
def test_round_trips_csv_writer_output(spark, tmp_path, breaks, newline):
    alphabet = 'ab ,"\\#é📦' + breaks
    rng = random.Random(9)
    records = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 9, 400])))
            for _ in range(3)
        )
        for _ in range(500)
    ]
    path = tmp_path / "table.csv"
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=newline).writerows(
            [("a", "b", "c")] * 2 + records
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert_rows_equal(read_csv_text(spark, str(path)), [("a", "b", "c"), *records])


@parametrize_readers
def test_long_field_in_short_record_is_not_truncated(spark, csv_file, note):
    text = f"{note}, " * 150_000
    assert_rows_equal(
        read_csv_text(spark, csv_file(f'a,b\n\n\n"{text}"\n')), [(text, None)]
    )


def test_all_null_tokens_are_null(spark, csv_file):
    content = "n,value\n" + "".join(
        f'1,{token}\n1,"{token}"\n' for token in NULL_TOKENS
    )
    assert_rows_equal(read_csv_text(spark, csv_file(content)), [("1", None)] * 38)


def test_quote_in_unquoted_field_is_literal(spark, csv_file):
    assert_rows_equal(
        read_csv(spark, csv_file('n,item\n1,5" nail\n')), [(1, '5" nail')]
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_unescaped_quotes_are_literal_in_multiline_csv(
    spark, csv_file, newline, split_bytes
):
    content = '\nid,note\n1,"a\n\n,b"\n2,5" nail\n3,plain\n4,7" bolt\n"5\n","x"y\n6,end'
    expected = [
        ("1", f"a{newline * 2},b"),
        ("2", '5" nail'),
        ("3", "plain"),
        ("4", '7" bolt'),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_csv_text(spark, csv_file(content.replace("\n", newline)))
        assert_rows_equal(df, [*expected, (f"5{newline}", '"x"y'), ("6", "end")])


@parametrize_readers
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_whitespace_only_record_is_preserved(spark, csv_file, note, newline):
    path = csv_file(newline.join(["a,b", "  ", f'1,"{note}"', ""]))
    assert_rows_equal(read_csv_text(spark, path), [("  ", None), ("1", note)])


def test_declared_types_match_by_name_and_other_types_are_inferred(spark, csv_file):
    content = (
        ",at,price,id,count,rate,gift,day,blank,mixed\n"
        "0,2021-01-01,1.5,007,1,1,TRUE,2021-01-01,,1\n"
        "1,,NA,8,,2e3,false,2021-01-02,NA,true\n"
    )
    df = read_csv(spark, csv_file(content), {"id": TEXT, "price": MONEY, "at": TIME})
    assert dict(df.dtypes) == {
        "Unnamed: 0": "bigint",
        "at": TIME,
        "price": MONEY,
        "id": TEXT,
        "count": "bigint",
        "rate": "double",
        "gift": "boolean",
        "day": "string",
        "blank": "double",
        "mixed": "string",
    }
    assert_rows_equal(
        df.select("at", "price", "id", "count", "rate", "gift"),
        [(datetime(2021, 1, 1), Decimal("1.50"), "007", 1, 1.0, True)]
        + [(None, None, "8", None, 2000.0, False)],
    )


@parametrize_readers
def test_reads_directory_as_one_table_if_headers_match(spark, csv_file, tmp_path, note):
    csv_file(f'n,note\n1,"{note}"\n', "parts/a.csv")
    csv_file("n,note\n2,b\n", "parts/b.csv")
    assert_rows_equal(read_csv(spark, str(tmp_path / "parts")), [(1, note), (2, "b")])
    csv_file("note,n\nc,3\n", "parts/c.csv")
    with pytest.raises(Exception, match="header"):
        read_csv_text(spark, str(tmp_path / "parts")).collect()


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("", "no header"),
        ("\n\r\n", "no header"),
        ("a,b\r1,2\r", "unreadable header"),
        ('a,"' + "b\n" * 200 + '"\n1,2\n', "unreadable header"),
        ('a,b\n1,"open\n2,3\n', "unclosed quote"),
    ],
)
def test_malformed_files_are_rejected(spark, csv_file, content, problem):
    with pytest.raises(MalformedCsvError, match=problem):
        read_csv(spark, csv_file(content))


@parametrize_readers
@pytest.mark.parametrize("record", ["1,2,3", "1,2,"])
def test_record_with_too_many_fields_raises(spark, csv_file, note, record):
    df = read_csv_text(spark, csv_file(f'a,b\n0,"{note}"\n{record}\n'))
    with pytest.raises(Exception, match="too many fields"):
        df.select("a").collect()


def test_declared_numeric_columns_accept_float_notation(spark, csv_file):
    path = csv_file("n,price\n3.0,58.900000000000006\n9223372036854775807,1e2\n")
    expected = [(3, Decimal("58.90")), (2**63 - 1, Decimal(100))]
    assert_rows_equal(read_csv(spark, path, {"n": INTEGER, "price": MONEY}), expected)


def test_missing_column_or_invalid_cast_raises(spark, csv_file):
    path = csv_file("N\n1.5\n")
    with pytest.raises(MissingColumnError):
        read_csv(spark, path, {"n": INTEGER})
    with pytest.raises(SparkRuntimeException, match="unreadable bigint in N: 1.5"):
        read_csv(spark, path, {"N": INTEGER}).collect()
