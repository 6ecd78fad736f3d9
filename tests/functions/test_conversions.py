from datetime import date
from decimal import Decimal

from accessio.functions.conversions import plain_number, to_day, to_id, cast_to_type
from tests.support.compare import assert_maps


def test_to_id_accepts_only_integers_in_range(spark):
    valid = {
        " 7 ": 7,
        "+7": 7,
        "007": 7,
        "-0": 0,
        str(-(2**63)): -(2**63),
        "0" * 40 + "1": 1,
    }
    invalid = ["", "pending", "1.5", "1e3", "\t7", "7\n", "- 7", "٧", str(2**63), None]
    assert_maps(spark, to_id, valid | dict.fromkeys(invalid))


def test_to_id_returns_null_on_target_type_overflow(spark):
    cases = {str(2**31 - 1): 2**31 - 1, str(2**31): None}
    assert_maps(spark, lambda col: to_id(col, "int"), cases)


def test_to_day_validates_dates_and_truncates_time(spark):
    valid = {
        "1991-01-13": date(1991, 1, 13),
        " 2020-02-29T23:59:59.9999999 ": date(2020, 2, 29),
        "0001-01-01 00:00:00": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "",
        "2020",
        "2020-2-3",
        "2021-02-29",
        "0000-01-01",
        "13/01/1991",
        "2020-01-01 10:00",
    ]
    invalid += [
        "2020-01-01 24:00:00",
        "2020-01-01 10:00:00.12345678",
        "2020-01-01T10:00:00Z",
    ]
    assert_maps(spark, to_day, valid | dict.fromkeys(invalid))


def test_plain_number_parses_exact_decimals(spark):
    valid = {
        text: Decimal(text) for text in (" 7 ", "-3.000001", "999999999999.999999")
    }
    invalid = [
        "",
        "+1",
        "5.",
        ".5",
        "12,50",
        "1e3",
        "NaN",
        "4\n",
        "1234567890123",
        "0.1234567",
    ]
    assert_maps(
        spark,
        lambda col: plain_number(col, "decimal(18,6)"),
        valid | dict.fromkeys(invalid),
    )


def test_cast_to_type_falls_back_to_spark_cast(spark):
    assert_maps(
        spark, lambda col: cast_to_type(col, "double"), {" 1e3 ": 1000.0, "many": None}
    )
