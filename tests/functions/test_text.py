"""Tests for the text functions. All personal names are fictional."""

from accessio.functions.geo import to_decimal_degrees
from accessio.functions.logic import fingerprint
from accessio.functions.names import initialled, person_form
from accessio.functions.text import any_exceeds_length, caseless, plain_form
from tests.support.compare import assert_maps


def test_length_counts_code_points_without_trailing_spaces(spark):
    within_limit = dict.fromkeys([None, "", "abc", "abc   ", "🌿🌿🌿"], False)
    over_limit = dict.fromkeys(["abcd", " abc", "abc\t", "abn\u0303"], True)
    assert_maps(
        spark, lambda col: any_exceeds_length({col: 3}), within_limit | over_limit
    )


def test_caseless_preserves_accents_and_leading_spaces(spark):
    assert_maps(spark, caseless, {" ÍÑIGO  Rey ": " íñigo  rey"})


def test_plain_form_strips_composed_and_decomposed_accents(spark):
    cases = {
        "  ÍÑIGO   Rey ": "inigo rey",
        "In\u0303igo": "inigo",
        "Søren": "søren",
        None: None,
    }
    assert_maps(spark, plain_form, cases)


def test_person_form_puts_given_name_first(spark):
    cases = {"Mora Peña, Ana": "ana mora pena", "A.Mora-Peña": "a mora pena", "?": ""}
    assert_maps(spark, person_form, cases)


def test_initialled_abbreviates_only_given_name(spark):
    assert_maps(spark, initialled, {"ana mora pena": "a mora pena", "mora": "mora"})


def test_to_decimal_degrees_converts_only_supported_formats(spark):
    cases = {
        " -9,5 ": "-9.5",
        "9°30'N": "9.500000",
        "30°22'53\"S": "-30.381389",
        "0° 00′ 1.8″ N": "0.000500",
        "9°30'W": "9°30'W",
        "9°60'N": "9°60'N",
        "1,234,5": "1,234,5",
    }
    assert_maps(spark, lambda col: to_decimal_degrees(col, "NS"), cases)


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("", "")]
    hashes = spark.createDataFrame(rows, "x string, y string").select(
        fingerprint(["x", "y"])
    )
    assert hashes.distinct().count() == len(rows)
