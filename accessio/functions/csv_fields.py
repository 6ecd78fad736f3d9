"""Strict CSV line parsing.

Spark's CSV parser silently repairs stray and unclosed quotes. Imports must report these lines as
malformed instead, so only lines that match the format exactly are passed to the parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_csv, lit

from accessio.functions.logic import quoted

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+")++|[^",]*+'

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is kept.
CSV_DIALECT = {
    "escape": '"',
    # If unset, this defaults to U+0000, and that character is then dropped next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_well_formed(line: Column, field_count: int) -> Column:
    return line.rlike(
        rf"\A(?>{FIELD_PATTERN})(?>,(?:{FIELD_PATTERN})){{{field_count - 1}}}\z"
    )


def parse_csv_line(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a well-formed CSV line into a struct of strings.

    Unquoted empty fields become null; quoted empty fields become empty strings.
    """
    # Prepend a dummy field so the parser does not strip a leading byte order mark.
    schema = ", ".join(f"{quoted(name)} string" for name in ("_start", *field_names))
    # Spark also converts fields equal to nullValue to null, so use a newline, which no line contains.
    return from_csv(concat(lit(","), line), schema, {**CSV_DIALECT, "nullValue": "\n"})
