"""Strict string-to-type conversions that return null for input in an unexpected format.

Spark's casts alone are too lenient: they ignore tabs and control characters, and parse ``1e3`` as
a number and ``2020`` as a date. All conversions here allow leading and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, trim

ID_PATTERN = r"([+-]?[0-9]+)"
DECIMAL_PATTERN = r"(-?[0-9]{1,12}(?:\.[0-9]{1,6})?)"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,7})?"
DATE_PATTERN = r"(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})" + rf"(?:[ T]{TIME_PATTERN})?"


def _extract_and_cast(text: Column | str, pattern: str, data_type: str) -> Column:
    return regexp_extract(text, rf"\A *+{pattern} *+\z", 1).try_cast(data_type)


def to_id(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer within the range of ``data_type``."""
    return _extract_and_cast(text, ID_PATTERN, data_type)


def to_day(text: Column | str) -> Column:
    """Parse a valid ISO date (year 1 or later), discarding any time component."""
    return _extract_and_cast(text, DATE_PATTERN, "date")


def plain_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse a number with up to 12 integer digits and 6 decimal places.

    Plus signs, thousands separators and exponents are not accepted.
    """
    return _extract_and_cast(text, DECIMAL_PATTERN, data_type)


def cast_to_type(text: Column | str, data_type: str) -> Column:
    """Cast to ``data_type``, parsing integers and dates strictly and using ``try_cast`` otherwise."""
    if data_type in ("int", "bigint"):
        return to_id(text, data_type)
    return to_day(text) if data_type == "date" else trim(text).try_cast(data_type)
