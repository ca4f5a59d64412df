"""Text expressions for place names and review comments."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACE_OR_WORD = r" |[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"


def to_title_case(text: Column) -> Column:
    """Convert to title case, treating any character other than a cased letter as a word boundary.

    ``initcap`` only splits on spaces, which would give ``D'oeste`` and ``Mogi-guacu``. As a
    workaround, insert a temporary space before each word and double the existing spaces. Halving
    every run of spaces afterwards restores the original spacing.
    """
    padded_text = F.regexp_replace(text, _SPACE_OR_WORD, " $0")
    return F.regexp_replace(F.initcap(padded_text), " ( ?)", "$1")


@F.pandas_udf(StringType())
def _normalize_nfd(text: pd.Series) -> pd.Series:
    """Apply Unicode canonical decomposition (NFD), which has no Spark built-in."""
    return text.str.normalize("NFD")


def spelling_key(text: Column) -> Column:
    """Build a normalized matching key that ignores case, accents and extra spaces.

    This uses a pandas UDF, so apply it to distinct values rather than to every row.
    """
    unaccented = F.regexp_replace(_normalize_nfd(F.lower(text)), r"\p{M}+", "")
    return F.trim(F.regexp_replace(unaccented, " +", " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def base_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)
