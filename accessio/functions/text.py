"""String length checks and text normalization for name matching."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    length,
    lower,
    pandas_udf,
    regexp_replace,
    rtrim,
    trim,
)

from accessio.functions.logic import quoted

COMBINING_ACCENTS = r"[\x{0300}-\x{036F}]"


def text_length(text: Column | str) -> Column:
    """Count code points, excluding trailing spaces, for checking length constraints."""
    return length(rtrim(text))


def any_exceeds_length(max_lengths: Mapping[str, int]) -> Column:
    """Return whether any column exceeds its maximum length. The result is never null.

    Byte length is checked first to avoid counting characters for most values.
    """
    conditions = (
        f"(octet_length({quoted(name)}) > {limit} AND length(rtrim({quoted(name)})) > {limit})"
        for name, limit in max_lengths.items()
    )
    return expr(f"({' OR '.join(conditions) or 'false'}) IS TRUE")


def caseless(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces to match a case-insensitive database collation."""
    return lower(rtrim(text))


def normalize_spaces(text: Column) -> Column:
    return trim(regexp_replace(text, " +", " "))


def plain_form(text: Column | str) -> Column:
    """Normalize text by stripping accents, lowercasing, and trimming and collapsing spaces."""

    # Spark has no built-in Unicode normalization. Define the UDF locally so it is serialized by
    # value and executors do not need this package installed.
    @pandas_udf("string")
    def normalize_nfd(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD")

    return normalize_spaces(
        lower(regexp_replace(normalize_nfd(text), COMBINING_ACCENTS, ""))
    )
