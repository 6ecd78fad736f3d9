"""Normalization of personal names written on specimen labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, instr, regexp_replace, sort_array, split

from accessio.functions.text import plain_form, normalize_spaces


def person_form(name: Column | str) -> Column:
    """Normalize a name, reorder "Surnames, Given" to "Given Surnames" and remove punctuation."""
    reordered_name = regexp_replace(plain_form(name), r"\A([^,]*+),([^,]*+)\z", "$2 $1")
    return normalize_spaces(regexp_replace(reordered_name, r"[^\p{L}\p{M}\p{N}]", " "))


def sort_words(form: Column | str) -> Column:
    return array_join(sort_array(split(form, " ")), " ")


def starts_with_initial(form: Column | str) -> Column:
    return instr(form, " ") == 2


def initialled(form: Column | str) -> Column:
    """Abbreviate the given name in a normalized name to its initial."""
    return regexp_replace(form, r"\A([^ ])[^ ]*+ ", "$1 ")
