"""Test column functions on synthetic dirty strings."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapledger.functions import changes, dates, numbers, text
from snapledger.operators.joins import local_frame


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def check(request, spark, configure):
    """Assert that a column function maps each input string to its expected value, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(function, expected: dict) -> None:
        assert apply(spark, function, expected) == expected

    return assert_outputs


def apply(spark, function, inputs) -> dict:
    return dict(
        local_frame(spark, zip(inputs), "cell string")
        .repartition(1)
        .select("cell", function("cell"))
        .collect()
    )


def test_white_space_matches_unicode_property():
    assert (
        "".join(regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x10000)))))
        == text.WHITE_SPACE
    )


def test_folding_lowercases_and_trims_without_unicode_normalization(check):
    decomposed = "n\N{COMBINING TILDE}"
    check(
        text.folded,
        {
            "\xa0ÑU  a\t\n": "ñu  a",
            decomposed.upper(): decomposed,
            " ": None,
            "": None,
            None: None,
        },
    )


def test_labels_and_trigrams_count_code_points(check):
    check(text.truncate_label, {"🎓" * 41: "🎓" * 40, None: ""})
    check(text.trigrams, {"a🎓\nb": ["a🎓\n", "🎓\nb"], "aaaaa": ["aaa"], "ab": []})


def test_lenient_integer_truncates_toward_zero(check):
    valid = {
        "123": 123,
        "00123": 123,
        "\xa0123.7\t": 123,
        "1.23E2": 123,
        "-1.9": -1,
        ".5": 0,
        "5.": 5,
        "+7": 7,
    }
    extreme = {
        "999999999999999": 999999999999999,
        "1e15": None,
        "1e400": None,
        "0e400": 0,
        "1e-99999999": 0,
    }
    invalid = dict.fromkeys(
        [
            "1,000",
            "NaN",
            "Infinity",
            "1d",
            "0x1F",
            "٣",
            "1 2",
            "\x011",
            ".",
            "e5",
            "",
            None,
        ]
    )
    check(numbers.lenient_integer, valid | extreme | invalid)


def test_lenient_integer_does_not_round_long_fractions(check):
    check(numbers.lenient_integer, {"7." + "9" * 60: 7, "-7." + "9" * 60: -7})


def test_exponent_is_applied_before_truncation(check):
    nines = "9" * 40
    check(
        numbers.lenient_integer,
        {f"0.{nines}e0": 0, f"-{nines}e-39": -9, f"0.{'0' * 40}12e42": 12},
    )
    check(
        numbers.money,
        {
            f"4.{nines}e-3": 0,
            "5e-3": Decimal("0.01"),
            f"1e{nines}": None,
            f"1e-{nines}": 0,
        },
    )


def test_printed_number_preserves_precision(check):
    high_precision = {
        "1e-30": f"0.{'0' * 29}1",
        " 1e-99999999999\n": "1e-99999999999",
        f"7.{'9' * 60}": f"7.{'9' * 60}",
    }
    typical = {
        "\xa0+0012.50": "12.5",
        "-1.2E7": "-12000000",
        "100.": "100",
        "-.05": "-0.05",
        "-0.0e400": "0",
    }
    check(
        numbers.printed_number,
        high_precision
        | typical
        | dict.fromkeys(["1e15", "1e99999999999", "1,000", "", None]),
    )
    check(
        numbers.parse_grouped_number,
        {"1e-30": 1e-30, "\xa01,040.5": 1040.5, "1e15": None},
    )


def test_int_or_zero_distinguishes_null_from_invalid_input(check):
    check(
        numbers.int_or_zero,
        {None: 0, "40.9": 40, "2147483648": None, "cuarenta": None, " ": None},
    )


def test_money_rounds_half_up(check):
    check(
        numbers.money,
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1.2E7": 12000000,
            "1,000": None,
        },
    )


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.decimals(-(10**14), 10**14, places=6), min_size=20, max_size=50),
    st.sampled_from("feE"),
)
def test_numeric_parsing_matches_decimal_arithmetic(spark, values, notation):
    cells = {format(value, notation): value for value in values}
    assert apply(spark, numbers.lenient_integer, cells) == {
        cell: int(value) for cell, value in cells.items()
    }
    expected_amounts = {
        cell: value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for cell, value in cells.items()
    }
    assert apply(spark, numbers.money, cells) == expected_amounts


def test_parses_and_formats_thousands_separators(check):
    check(
        numbers.parse_grouped_number,
        {"1,200": 1200.0, " 40 ": 40.0, "n/a": None, "NaN": None},
    )
    formatted = {
        "1234.50": "1.234,5",
        "1.2E7": "12.000.000",
        "0.0005": "0,001",
        "-0.0004": "0",
        "-1000": "-1.000",
    }
    check(
        numbers.format_grouped_number,
        formatted | {"1,040": "1,040", " ": " ", "": "—", None: "—"},
    )


def test_formatting_strips_only_fractional_zeros(check):
    unchanged = {cell: cell for cell in ("1200.50", " 12.0", "1.0\n")}
    check(numbers.display_string, {"1200.00": "1200", None: ""} | unchanged)
    formatted = {"1200": "1200", "12.50": "12.5", "0": "0", "1e-9": "0.000000001"}
    check(
        lambda column: numbers.format_decimal(numbers.try_parse_decimal(column)),
        formatted,
    )


def test_parses_supported_date_formats(check):
    valid = [
        "2025-08-07",
        "7/8/2025",
        "07/08/25",
        "2025-8-7 23:59:59",
        "\t2025-08-07 1:2:3\xa0",
    ]
    invalid = [
        "31/02/2025",
        "2025-08-07 24:00:00",
        "2025-08-07T10:00:00",
        "2025-08",
        "0000-01-01",
        "7/8/025",
        "",
        None,
    ]
    check(
        dates.parse_date_multi,
        dict.fromkeys(valid, dt.date(2025, 8, 7)) | dict.fromkeys(invalid),
    )
    check(dates.parse_date_multi, {"1/1/99": dt.date(2099, 1, 1)})


def test_lenient_date_accepts_date_and_timestamp_types(spark):
    columns = [
        F.lit(dt.date(2025, 8, 7)),
        F.expr("TIMESTAMP_NTZ '2025-08-07 23:59:59.5'"),
        F.lit("7/8/25"),
        F.lit(2025),
    ]
    assert tuple(spark.range(1).select(*map(dates.lenient_date, columns)).first()) == (
        *[dt.date(2025, 8, 7)] * 3,
        None,
    )


def test_format_date_is_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    date_skipped_in_apia = F.lit(dt.date(2011, 12, 30))
    assert (
        spark.range(1)
        .select(dates.format_date(date_skipped_in_apia, day_first=True))
        .first()[0]
        == "30/12/2011"
    )


def test_date_from_filename_requires_exact_match(check):
    date = dt.date(2025, 8, 27)
    valid = [
        f"Programas postgrado {suffix}.xlsx"
        for suffix in ("27-08-25", "27-08-2025", "27-08-25__101500")
    ]
    invalid_suffixes = (
        "31-02-25.xlsx",
        "7-8-25.xlsx",
        "27-08-25__1.xlsx",
        "27-08-25.xlsx\n",
    )
    invalid = [f"Programas postgrado {suffix}" for suffix in invalid_suffixes]
    check(
        dates.date_from_filename,
        dict.fromkeys([*valid, dates.build_filename(date)], date)
        | dict.fromkeys(invalid),
    )
    check(dates.date_from_filename, {f"~${valid[0]}": None})


def test_extracts_changed_fields_from_summaries(check):
    check(
        changes.first_changed_field,
        {" credits : 1 → 2": "credits", "a mano": "a mano", "": "Otro", None: "Otro"},
    )
    check(
        changes.changed_fields,
        {"a: 1 | b: 2 | a: 3": ["a", "b"], "a: 1|b | ": ["a", ""], None: ["Otro"]},
    )
