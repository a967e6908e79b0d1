"""Test column expressions against Python's date and Unicode routines."""

import re
import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from kintrace.functions import calendar, signatures, text
from kintrace.functions.people import age_band, sex
from tests.clinic import parse_datetime, day
from tests.comparison import table


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each given value of column `x`."""

    def evaluate_expression(expression, values, data_type):
        df = table(spark, [(value,) for value in values], f"x {data_type}").coalesce(1)
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_reporting_period_closes_on_the_20th_and_can_skip_february(evaluate):
    periods = {
        "2024-01-20": "202401",
        "2024-01-21": "202402",
        "2024-01-30": "202402",
        "2024-01-31": "202403",
        "2025-01-30": "202503",
        "2024-12-21": "202501",
    }
    dates = [*map(day, periods), None]
    assert evaluate(calendar.reporting_period("x"), dates, "date") == [
        *periods.values(),
        None,
    ]
    assert evaluate(
        calendar.reporting_period("x", always_next_month=True), dates[3:5], "date"
    ) == ["202402", "202502"]


@pytest.mark.parametrize(
    ("as_of", "ages"),
    [
        (date(2023, 2, 28), [14, 15, 0, -1, None]),
        (date(2023, 3, 1), [15, 15, 0, -1, None]),
    ],
)
def test_age_in_years_truncates_toward_zero(evaluate, as_of, ages):
    birthdates = [
        day("2008-02-29"),
        day("2008-02-28"),
        day("2023-12-01"),
        day("2024-06-01"),
        None,
    ]
    assert evaluate(calendar.age_in_years("x", as_of), birthdates, "date") == ages


def test_date_range_includes_full_start_and_end_days(evaluate):
    timestamps = [
        parse_datetime("2023-12-31 23:59:59"),
        parse_datetime("2024-01-01"),
        parse_datetime("2024-01-31 23:59:59.999999"),
        parse_datetime("2024-02-01"),
    ]
    in_january = calendar.in_date_range("x", day("2024-01-01"), day("2024-01-31"))
    assert evaluate(in_january, timestamps, "timestamp_ntz") == [
        False,
        True,
        True,
        False,
    ]


def test_seconds_between_ignores_dst_and_truncates_toward_zero(evaluate, configure):
    configure({"spark.sql.session.timeZone": "Europe/Lisbon"})
    elapsed = calendar.seconds_between(lit("2024-03-31").cast("timestamp_ntz"), "x")
    assert evaluate(
        elapsed,
        [parse_datetime("2024-03-31 01:30"), parse_datetime("2024-03-30 23:59:58.5")],
        "timestamp_ntz",
    ) == [5400, -1]


def test_month_range_crosses_year_boundary():
    assert calendar.month_range(day("2024-12-31"), day("2025-01-01")) == [
        day("2024-12-01"),
        day("2025-01-01"),
    ]
    assert calendar.month_range(day("2024-01-01"), day("2023-12-31")) == []


def test_match_key_agrees_with_nfd_normalization_for_every_character(evaluate):
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    chunks = [characters[start : start + 64] for start in range(0, len(characters), 64)]
    expected = [
        re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", chunk).lower())
        for chunk in chunks
    ]
    assert evaluate(text.match_key("x", "a-z0-9"), chunks, "string") == expected


def test_card_key_drops_separators_and_placeholders(evaluate):
    # Synthetic card numbers.
    cards = [" z11/00-7 ", "é1ß", "0000/00", "pendente", "", None]
    assert evaluate(text.card_key("x"), cards, "string") == [
        "Z11007",
        "1",
        None,
        None,
        None,
        None,
    ]


def test_has_text_treats_spaces_but_not_tabs_as_blank(evaluate):
    assert evaluate(text.has_text("x"), [None, "", "   ", "\t", " a "], "string") == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_unmapped_codes_and_empty_name_lists_return_null(evaluate):
    assert evaluate(text.code_to_label("x", {1: "one"}), [1, 2, None], "int") == [
        "one",
        None,
        None,
    ]
    joined_names = text.join_true_names(
        {"even": col("x") % 2 == 0, "large": col("x") > 5}
    )
    assert evaluate(joined_names, [8, 7, 1, None], "int") == [
        "even,large",
        "large",
        None,
        None,
    ]


def test_sex_and_age_band_categories(evaluate):
    assert evaluate(sex("x"), ["f", "M ", "U", None], "string") == [
        "F",
        "M",
        "unknown",
        "unknown",
    ]
    bands = ["unknown", "0-4", "5-14", "15-24", "25-49", "50+", "unknown"]
    assert evaluate(age_band("x"), [-1, 0, 14, 15, 49, 50, None], "bigint") == bands


def test_lsh_bands_depend_only_on_trigram_set(evaluate):
    bands = signatures.trigram_bands(col("x"), lit(0), 12, 4)
    baseline, _, same_trigrams, different_trigrams = evaluate(
        bands, ["abcabc", "zzz", "bcabca", "abcabd"], "string"
    )
    assert baseline == same_trigrams != different_trigrams
