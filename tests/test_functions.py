"""Tests for column expressions, focusing on edge cases."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, bround, col

from talentlens.analytics.employers import company_key
from talentlens.analytics.pay import experience_band
from talentlens.functions import courses, dates, numbers, offers, paths, salaries, text
from talentlens.operators.sizing import create_local_dataframe
from tests.support import evaluate, rows

ALL_WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def assert_maps(spark, expression, expected, input_type="string"):
    assert evaluate(spark, expression, expected, input_type) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(f"aÉ;;;\u200b😀{ALL_WHITE_SPACE}", max_size=12), min_size=60))
def test_text_normalization_matches_python(spark, values):
    assert_maps(
        spark, text.normalize, {value: value.strip().lower() for value in values}
    )
    items = {
        value: [item.strip().lower() for item in value.split(";")] for value in values
    }
    assert_maps(spark, text.normalized_items, items)


def test_strip_handles_long_whitespace_runs_in_linear_time(spark):
    padded = f"a{' ' * 500_000}b"
    assert_maps(spark, text.strip, {f" {padded} ": padded})
    assert_maps(spark, text.normalized_items, {f" {padded} ;": [padded, ""]})


def test_tokenize_preserves_symbols_in_names(spark):
    expected = {
        "c++/c#,r&d l'outil x:": ["c++", "c#", "r&d", "l'outil", "x:"],
        "a-b.c;d(e)f[g]h\u00a0i\tj\u202fk": list("abcdefghijk"),
        "a, b": ["a", "", "b"],
    }
    assert_maps(spark, text.tokenize, expected)


@pytest.mark.parametrize(
    ("pattern", "matches"),
    [
        ("qrx", {"QRX"}),
        ("qrx%", {"QRX", "QRX Server"}),
        ("ÉVERZO", {"éverzo"}),
        ("dat_vex", {"dat_vex", "dat😀vex"}),
        ("dat\\_vex", {"dat_vex"}),
        ("q\\rx", {"QRX"}),
        ("q.x", set()),
        ("a\\", {"a\\"}),
    ],
)
def test_patterns_match_whole_names(spark, pattern, matches):
    names = ["QRX", "QRX Server", "éverzo", "everzo", "dat_vex", "dat😀vex", "a\\"]
    actual = evaluate(spark, lambda name: text.name_matches(name, pattern), names)
    assert {name for name in names if actual[name]} == matches


def test_finite_number_accepts_only_finite_decimal_notation(spark):
    valid = {
        "0": 0.0,
        "-5": -5.0,
        "1.2e5": 120000.0,
        ".5": 0.5,
        "7.": 7.0,
        " 12\t": 12.0,
    }
    invalid = [
        None,
        "",
        "NA",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "85k",
        "85d",
        "52,000",
        "0x1p3",
    ]
    assert_maps(spark, numbers.finite_number, valid | dict.fromkeys(invalid))


def test_decimal_mean_rounds_ties_exactly_and_avoids_overflow(spark):
    groups = {
        "up": [100.01, 100.02],
        "down": [0.1, 0.15, None],
        "huge": [1e300, 3e300],
        "no": [None],
    }
    amounts = [(name, amount) for name, values in groups.items() for amount in values]
    mean = bround(numbers.decimal_mean(col("amount")), 2)
    result_df = (
        create_local_dataframe(spark, amounts, "name string, amount double")
        .groupBy("name")
        .agg(mean)
    )
    assert dict(rows(result_df)) == {
        "up": 100.02,
        "down": 0.12,
        "huge": 2e300,
        "no": None,
    }


def test_salary_bounds_extracts_first_simple_range(spark):
    expected = {
        "Annuel de 45000.0 Euros à 55000.9 Euros": [45000, 55000],
        "Horaire de 11.88 Euro à 13.5": [11, 13],
        "de 1\u00a0Euros\u00a0à\u202f2, puis 3 Euros à 4": [1, 2],
        "Annuel de 45000,00 Euros à 55000,00 Euros": [0, 55000],
        "45 000 Euros à 55 000 Euros": [0, 55],
        "2147483647.9 Euros à 2147483648": [2147483647, None],
        "Annuel de 45000 Euros": [None, None],
        "45000 euros à 55000 euros": [None, None],
        None: [None, None],
    }
    assert_maps(spark, lambda label: array(*salaries.salary_bounds(label)), expected)


def test_yearly_range_handles_labels_misparsed_by_salary_bounds(spark):
    def parse_yearly_range(label):
        normalized = salaries.normalize_salary_label(label)
        return array(
            *salaries.yearly_range(normalized, salaries.pay_period(normalized))
        )

    expected = {
        "Annuel de 55\u202f000,50 Euros à 45 000 Euros": [45000.0, 55000.5],
        "Mensuel de 2500 Euros sur 13 mois": [32500.0, 32500.0],
        "MENSUEL de 1000 Euro à 2000": [12000.0, 24000.0],
        "Horaire de 10 Euros à 20 Euros": [18200.0, 36400.0],
        "45000 euros à 55000 euros": [None, None],
        "Annuel, en euros à 3 chiffres": [None, None],
    }
    assert_maps(spark, parse_yearly_range, expected)


def test_usd_to_eur_returns_null_for_zero(spark):
    assert_maps(
        spark, salaries.usd_to_eur, {100000.0: 92000.0, 0.0: None, None: None}, "double"
    )


def test_iso_timestamp_parses_without_timezone_conversion(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-10-03T11:54:30.593Z": datetime(2025, 10, 3, 11, 54, 30, 593000),
        "2025-10-03T23:59:59.1234567-11:00": datetime(2025, 10, 3, 23, 59, 59, 123456),
    }
    invalid = [
        None,
        "",
        "hier",
        "2025",
        "2025-02-29",
        "2025-1-3",
        "2025-10-03T24:00:01",
        "2025-10-03\n",
    ]
    assert_maps(spark, dates.iso_timestamp, valid | dict.fromkeys(invalid))


def test_months_before_preserves_time_and_clamps_to_month_end(spark):
    expected = {
        datetime(2025, 12, 31, 12): datetime(2025, 6, 30, 12),
        datetime(2024, 8, 30, 1, 2, 3): datetime(2024, 2, 29, 1, 2, 3),
    }
    assert_maps(spark, lambda ts: dates.months_before(ts, 6), expected, "timestamp_ntz")


def test_year_is_extracted_from_file_name(spark):
    expected = {"2020/survey_20210615_2025.csv": 2021, "2020/draft_123.csv": None}
    assert_maps(spark, paths.year_in_file_name, expected)


def test_department_codes_are_strings(spark):
    expected = {
        "01053": "01",
        "2A004": "2A",
        "97411": "97",
        "7": "7",
        "": None,
        None: None,
    }
    assert_maps(spark, offers.department_code, expected)


def test_course_url_resolution_and_slug_extraction(spark):
    resolved = {
        "/fr/paths/1": "https://site/fr/paths/1",
        "https://other/2": "https://other/2",
    }
    assert_maps(
        spark, lambda href: courses.absolute_url(href, "https://site"), resolved
    )
    assert_maps(
        spark,
        courses.url_slug,
        {"https://a/b/1-x//": "1-x", "https://a/b/2?r=3": "2?r=3"},
    )


def test_course_duration_and_tag_parsing(spark):
    durations = {
        "35 h, 6\u00a0mois": 6,
        "12mois ou 24 mois": 12,
        "3 Mois": None,
        None: None,
    }
    assert_maps(spark, courses.duration_months, durations)
    assert_maps(
        spark,
        courses.split_tags,
        {" Ab,\u00a0cd ;R,,😀😀": ["Ab", "cd", "😀😀"], "😀": []},
    )


def test_company_key_ignores_case_punctuation_and_last_legal_suffix(spark):
    expected = {
        "Orvazel-Intérim (SAS)": "orvazelintérim",
        "Duo sas SARL": "duosas",
        "SAS Kansas 3": "saskansas3",
        "Kansas": "kansas",
        "SARL": "",
    }
    assert_maps(spark, company_key, expected)


def test_experience_band_requires_digit_only_input(spark):
    known = {
        "0": "0-2",
        "2": "0-2",
        "003": "3-5",
        "6": "6-10",
        "10": "6-10",
        "9" * 30: "11+",
    }
    unknown = dict.fromkeys([None, "", "NA", " 4", "4.5", "Over 50"], "unknown")
    assert_maps(spark, experience_band, known | unknown)
