"""Tests for column expression helpers."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.functions import csv_text, numbers, text, times


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each input string."""

    def evaluate(column_fn, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], "text string")
        return df.select(column_fn(F.col("text"))).toArrow().column(0).to_pylist()

    return evaluate


def test_title_case_starts_words_after_any_uncased_character(apply):
    cases = {
        "new york": "New York",
        "santa barbara d'oeste": "Santa Barbara D'Oeste",
        "mogi-guacu sp/sp": "Mogi-Guacu Sp/Sp",
        "4o CENTENÁRIO": "4O Centenário",
        "  two   spaces ": "  Two   Spaces ",
        "中a\tb": "中A\tB",
        "": "",
        None: None,
    }
    assert apply(text.to_title_case, cases) == list(cases.values())


def test_title_case_matches_python_str_title(apply):
    rng = random.Random(3)
    alphabet = "abIi ÉéçÃß ǆǅŉİıªº-'/4_中\n\u0301📦𐐨д"
    inputs = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    assert apply(text.to_title_case, inputs) == [value.title() for value in inputs]


def test_spelling_key_ignores_case_accents_and_extra_spaces(apply):
    spellings = ["  SÃO   Tuz ", "sa\u0303o tuz", "são-tuz", "ø\t", None]
    assert apply(text.spelling_key, spellings) == [
        "sao tuz",
        "sao tuz",
        "sao-tuz",
        "ø\t",
        None,
    ]


def test_words_tokenizes_on_non_letters(apply):
    assert apply(text.words, ["Não, a1b 📦não!", "123"]) == [
        ["não", "a", "b", "não"],
        [],
    ]


def test_parses_valid_timestamps(apply):
    cases = {
        "2021-01-01": datetime(2021, 1, 1),
        "2021-01-01 10:00": datetime(2021, 1, 1, 10),
        "2020-02-29T23:59:59.000001": datetime(2020, 2, 29, 23, 59, 59, 1),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    }
    assert apply(times.parse_time, cases) == list(cases.values())


def test_distinguishes_invalid_from_missing_timestamps(apply):
    invalid = [
        "2021",
        "2021-1-1",
        "2021-02-29",
        "2021-01-01 24:00",
        "2021-01-01 10:00:60",
        "2021-01-01 10",
        "2021-01-01 10:00:00Z",
        "2021-01-01 10:00:00.1234567",
        "2021-01-01\n",
        " 2021-01-01",
        "now",
    ]
    inputs = [*invalid, "", None]
    assert apply(times.parse_time, inputs) == [None] * len(inputs)
    assert apply(times.is_unreadable_time, inputs) == [True] * len(invalid) + [
        False,
        False,
    ]


def test_parses_day_first_and_month_first_slash_timestamps(apply):
    inputs = ["03/04/2018 10:05", "13/04/2018 10:05", "3/4/2018 10:05", "2018-04-03"]
    day_first = apply(
        lambda col: times.parse_slash_timestamp(col, F.lit(False)), inputs
    )
    month_first = apply(
        lambda col: times.parse_slash_timestamp(col, F.lit(True)), inputs
    )
    assert day_first == [
        datetime(2018, 4, 3, 10, 5),
        datetime(2018, 4, 13, 10, 5),
        None,
        None,
    ]
    assert month_first == [datetime(2018, 3, 4, 10, 5), None, None, None]


def test_timestamp_arithmetic_ignores_daylight_saving(apply):
    def derive_time_fields(col):
        timestamp = times.parse_time(col)
        day_before = times.add_hours(timestamp, -24)
        fields = (times.hour_start(timestamp), times.week_start(timestamp), day_before)
        return F.struct(
            *fields, times.days_between(day_before, times.add_hours(timestamp, 12))
        )

    (result,) = apply(derive_time_fields, ["2017-10-15 00:30"])
    expected = [
        datetime(2017, 10, 15),
        date(2017, 10, 9),
        datetime(2017, 10, 14, 0, 30),
        1.5,
    ]
    assert list(result.values()) == expected


def test_aggregates_handle_null_and_constant_columns(spark):
    df = spark.createDataFrame(
        [
            (Decimal("0.01"), None, 1.0),
            (Decimal(0), None, 1.0),
            (Decimal(0), None, 1.0),
        ],
        "cents decimal(18,2), nothing decimal(18,2), constant double",
    )
    row = df.agg(
        numbers.exact_mean("cents"),
        numbers.total("nothing"),
        numbers.exact_mean("nothing"),
        numbers.correlation("cents", "constant"),
    ).first()
    assert tuple(row) == (0.01 / 3, 0, None, None)


def parse_csv(whole_text):
    return F.transform(csv_text.split_records(whole_text), csv_text.split_fields)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_csv_parser_round_trips_csv_writer_output(apply, newline):
    rng = random.Random(5)

    def make_field():
        return "".join(rng.choices('ab ,"\\\n\ré📦', k=rng.randrange(5)))

    expected = [
        [[make_field(), make_field(), make_field()] for _ in range(4)]
        for _ in range(300)
    ]
    inputs = []
    for records in expected:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=newline).writerows(records)
        inputs.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
    assert apply(parse_csv, inputs) == expected


def test_long_csv_field_is_not_truncated(apply):
    (records,) = apply(parse_csv, ['"' + 'a"",\n' * 200_000 + '",end'])
    assert records == [['a",\n' * 200_000, "end"]]


def test_null_tokens_match_exactly(apply):
    non_null_values = [" NA", "na", "NONE", "0"]
    actual = apply(csv_text.null_if_token, [*csv_text.NULL_TOKENS, *non_null_values])
    assert actual == [None] * 19 + non_null_values
