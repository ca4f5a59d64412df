"""Helpers for building small test corpora from synthetic words."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ki ku ta te to na ni no ma mi ra ri so".split(),
    "bb": "sch ung keit ver be ö ü tz lich pf ein er".split(),
    "cc": "eau oi ç é è ment que elle aux ou ier re".split(),
}

# Edge cases that commonly break operators, keyed by IDs not otherwise used in tests.
EDGE_CASE_TEXTS = {
    -5: None,
    -4: "",
    -3: " \t\n",
    -2: "📦\x00é",
    2**62: None,
    2**62 + 1: "",
    -1: "Lone",
}

# Names that collide with the operators' internal columns, some differing only in case.
CONFLICTING_COLUMN_NAMES = [
    "size",
    "count",
    "spans",
    "kept",
    "chosen",
    "words",
    "offset",
    "TEXT",
    "a.b",
    "size",
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the words at the given positions with new words starting with ``prefix``."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}x{position}"
    return " ".join(words)


def create_dirty_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows`` with added dirty data that must not affect results.

    The first field of each row is its ID. Adds columns with conflicting names and, for non-empty
    input, a duplicate row, a duplicate ID with nulls in all other fields, and a row with a null ID.
    """
    dirty_rows = []
    if rows:
        first_row = rows[0]
        dirty_rows = [
            first_row,
            (first_row[0], *[None] * (len(first_row) - 1)),
            (None, *first_row[1:]),
        ]
    df = spark.createDataFrame([*rows, *dirty_rows], schema).coalesce(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping using ``create_dirty_df``."""
    return create_dirty_df(spark, list(texts.items()), "doc_id long, text string")
