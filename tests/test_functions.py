"""Test column functions against hand-computed values and plain Python on generated strings."""

import re
from datetime import date, datetime, timedelta, timezone
from functools import partial
from itertools import product
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate, make_frame
from tidymill.functions import aggregates, dates, documents, folding, numbers, text

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def texts(alphabet: str):
    return st.lists(st.text(alphabet, max_size=10), min_size=60, max_size=60)


def as_pair(function):
    return lambda value: F.array(*function(value))


TEXT_CASES = {
    text.strip_text: {
        "\t a b\xa0\n": "a b",
        "\u200ea ": "\u200ea",
        "é\u3000": "é",
        " ": "",
        "~~": "~~",
    },
    text.trim_spaces: {" a\t ": "a\t"},
    text.upper_text: {"née": "NÉE"},
    text.title_case: {
        "o'neil mc-RAE": "O'Neil Mc-Rae",
        " 70% dark  3d": " 70% Dark  3D",
        "x X x": "X X X",
        "écoLE": "École",
        "星a": "星a",
        "": "",
    },
    text.strip_title: {"\xa0usb-c  HUB ": "Usb-C  Hub", "Fine ": "Fine", "\t": ""},
    text.normalize_label: {
        "\tnew \xa0 zealand\n": "New Zealand",
        "A  B": "A B",
        "A\tB": "A B",
    },
    text.initcap_trim: {" post-VIRAL fatigue ": "Post-viral Fatigue", "": ""},
    text.capitalize_first: {"aNN lee": "ANN lee", " ann": " ann", "": ""},
    text.clean_nullable_text: {" Nan ": "Nan", " \n": None},
    text.blank_to_null: {" \xa0": None, " a ": " a "},
    text.account_levels: {" A :: b:": ["A", "b"], ":": []},
    dates.parse_date_dayfirst: {
        "3/4/2022": date(2022, 4, 3),
        " 03-04-2022\xa0": date(2022, 4, 3),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["31/2/2022", "3/4/22", "3/4-2022", "2022-4-3", "1/1/0000", "2022", ""]
        ),
    },
    dates.parse_date_lenient: {
        "3/4/2022": date(2022, 3, 4),
        "13/4/2022": None,
        "3-4-2022": None,
    },
    dates.parse_date_format: {"3/4/2022": date(2022, 3, 4), "2022-03-04": None},
    dates.parse_timestamp_utc: {
        "2025-01-01T01:00:00+0800": datetime(2024, 12, 31, 17),
        "2024-03-10T02:00:00-0030 ": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(["soon", "2025-01-01T01:00:00Z", "2025-02-30T01:00:00+0000"]),
    },
    numbers.parse_number: {
        " -3.7 ": -3.7,
        "1e2": 100.0,
        **dict.fromkeys(["1d", "nan", "Infinity", "1e999", "1,204", "١٢", ".", ""]),
    },
    numbers.parse_count: {
        "-12.9": -12,
        "1.5e3": 1500,
        "1e-9999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "1e30", "1e999999999", "12 boxes"]),
    },
    numbers.parse_integer: {" +007": 7, "12.0": None, "9223372036854775808": None},
    numbers.parse_currency: {
        "$1,234.505 ": 1234.51,
        "-$5": -5.0,
        "(45.00)": None,
        "$": None,
    },
    numbers.parse_accounting: {
        "($1,000.50)": -1000.5,
        "$12": 12.0,
        "(-5)": None,
        "12 CR": None,
    },
    folding.fold_text: {
        "CAFÉ ": "cafe ",
        "cafe\u0301": "cafe",
        "Straße": "strasse",
        "ΟΔΌΣ": "οδοσ",
        "Łódź, Søren, Đặng": "lodz, soren, dang",
        "Æther\nŒuf Tæt": "aether\noeuf taet",
    },
    folding.plain_lower: {"Großé": "große"},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions_return_expected_values_and_propagate_nulls(spark, function):
    cases = TEXT_CASES[function] | {None: None}
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


@pytest.mark.parametrize(
    "function, cases",
    [
        (text.fill_text, {None: "", " a\n": "a"}),
        (text.has_text, {None: False, " \xa0": False, "\u200e": True}),
        (numbers.number_or_zero, {None: 0.0, "1.2K": 0.0, "2.5": 2.5}),
        (partial(numbers.cast_number, dtype="int"), {"12.9": 12, "3000000000": None}),
        (partial(text.markers_to_null, markers=["N/A"]), {"N/A": None, " N/A": " N/A"}),
        (
            as_pair(text.split_person_name),
            {"Ann": ["Ann"] * 2, "a  b\xa0c": ["a", "c"], "": [None] * 2},
        ),
        (
            as_pair(text.split_account),
            {"A : B:C": ["A", "B:C"], "A": ["A", None], ":B": [None, "B"]},
        ),
        (
            partial(folding.starts_with, prefix="é_%"),
            {"E_%x": True, "ex%": False, None: None},
        ),
        (partial(folding.equals_any, values=["café"]), {"CAFE": True, "cafe ": False}),
    ],
)
def test_functions_with_defaults_or_parameters(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


@HYPOTHESIS_SETTINGS
@given(texts("aBxX éÖ'-3\t\n\xa0\u2003"))
def test_label_normalization_matches_python(spark, values):
    assert evaluate(spark, text.strip_text, values) == [
        value.strip() for value in values
    ]
    assert evaluate(spark, text.strip_title, values) == [
        value.strip().title() for value in values
    ]
    expected = [" ".join(value.split()).title() for value in values]
    assert evaluate(spark, text.normalize_label, values) == expected


@HYPOTHESIS_SETTINGS
@given(texts("0011259..-+e "))
def test_parse_number_matches_python(spark, values):
    def parse_float(value: str) -> float | None:
        is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", value.strip())
        return float(value) if is_number and abs(float(value)) < float("inf") else None

    assert evaluate(spark, numbers.parse_number, values) == list(
        map(parse_float, values)
    )


def test_long_strings_are_processed_without_truncation(spark):
    long_label = "Word-3 " * 200_000 + "End"
    padding = " " * 500_000
    labels = evaluate(
        spark, text.normalize_label, [long_label, long_label.lower(), f"a{padding}b"]
    )
    assert labels == [long_label, long_label, "A B"]
    assert evaluate(
        spark, numbers.parse_count, [f"{padding}7{padding}", "1" * 5_000]
    ) == [7, None]
    assert evaluate(spark, dates.parse_date_dayfirst, [f"{padding}x{padding}"]) == [
        None
    ]


def test_parse_date_format_rejects_unsupported_formats(spark):
    for date_format in ("d/M/yy", "M/M/yyyy", "d MMM yyyy"):
        with pytest.raises(ValueError):
            dates.parse_date_format(F.col("value"), date_format)


def test_calendar_functions(spark):
    def build_calendar_fields(day):
        period_starts = [
            dates.period_start(day, grain)
            for grain in ("day", "month", "quarter", "year")
        ]
        day_diff = dates.days_between(day, F.lit(date(2024, 5, 1)))
        return F.struct(
            *dates.date_parts(day).values(),
            day_diff,
            dates.format_datetime(day),
            *period_starts,
        )

    (actual,) = evaluate(spark, build_calendar_fields, [date(2024, 5, 9)], "date")
    assert actual[:5] == (2024, 5, 2, -8, "2024-05-09")
    assert actual[5:] == (
        date(2024, 5, 9),
        date(2024, 5, 1),
        date(2024, 4, 1),
        date(2024, 1, 1),
    )


def test_utc_literal_converts_timezone_aware_datetime(spark):
    timestamp = datetime(2026, 1, 15, 8, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.utc_literal(timestamp)).first()[0] == datetime(
        2026, 1, 15, 6
    )


def test_rounding_is_half_even_on_scaled_double(spark):
    rounded = evaluate(
        spark, numbers.round_half_even, [0.125, 0.135, 1.015, -0.001], "double"
    )
    assert list(map(str, rounded)) == ["0.12", "0.14", "1.01", "0.0"]
    percentage = partial(numbers.rounded_ratio, F.lit(5), places=4, factor=100)
    assert evaluate(spark, percentage, [128, 0], "int") == [3.9062, None]


def test_count_percentages_round_half_up(spark):
    percent_of_32 = partial(numbers.percent_half_up, whole=F.lit(32))
    assert evaluate(spark, percent_of_32, [0, 1, 32], "bigint") == [0.0, 3.13, 100.0]


def test_postal_code_text_truncates_decimals(spark):
    assert evaluate(spark, numbers.postal_code_text, [5401.9, None], "double") == [
        "5401",
        "0",
    ]


@pytest.mark.parametrize(
    "values, total",
    [
        ([0.1] * 1000 + [1e12, -1e12, None], 100.0),
        ([0.001, 0.001], 0.002),
        ([1e300, 1.0], 1e300),
        ([2.0**46] * 2048, 2.0**57),
        ([None], 0.0),
    ],
)
def test_exact_sum_is_independent_of_partitioning_and_does_not_overflow(
    spark, values, total
):
    df = make_frame(spark, "value double", [(value,) for value in values])
    for num_partitions in (1, 7):
        total_df = df.repartition(num_partitions).agg(
            aggregates.exact_sum(F.col("value"))
        )
        assert total_df.first()[0] == total


def test_fingerprint_distinguishes_column_boundaries_and_nulls(spark):
    rows = [
        ("aS", "b"),
        ("a", "Sb"),
        ("N", ""),
        (None, ""),
        ("", None),
        ("", ""),
        ("ÁS", "B"),
    ]
    df = make_frame(spark, "a string, b string", rows)
    keys = [
        bytes(row[0]) for row in df.select(folding.fingerprint([df.a, df.b])).collect()
    ]
    assert len(set(keys)) == 6 and keys[0] == keys[-1]


def test_fold_text_matches_unicode_collation_on_latin_letters(spark):
    latin_letters = filter(
        str.isalpha, map(chr, [*range(0x41, 0x250), *range(0x1E00, 0x1F00)])
    )
    letter_pairs = map("".join, product(ascii_lowercase, repeat=2))
    letters_df = make_frame(spark, "text string", zip([*latin_letters, *letter_pairs]))
    folded_groups, collated_groups = (
        {
            frozenset(group)
            for _, group in letters_df.groupBy(key)
            .agg(F.collect_list("text"))
            .collect()
        }
        for key in (
            folding.fold_text(letters_df.text),
            F.collate("text", "UNICODE_CI_AI"),
        )
    )
    assert folded_groups == collated_groups


def test_parse_count_handles_arbitrary_length_exponents(spark):
    cases = {"1e-10000": 0, "0e99999": 0, "1e10000": None, f"0.{'0' * 9999}7e10000": 7}
    assert evaluate(spark, numbers.parse_count, cases) == list(cases.values())


def test_parse_declared_time_uses_first_format_that_parses(spark):
    formats = ["d.M.yyyy", "M.d.yyyy", "d MMM yy", "yyyy-MM-ddTHH:mm:ssX"]
    cases = {
        "\xa03.4.2024 ": datetime(2024, 4, 3),
        "3.24.2024": datetime(2024, 3, 24),
        "2 sEPTEMBER 99": datetime(2099, 9, 2),
        "31 May 25": datetime(2025, 5, 31),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:00:00+05:30": datetime(2023, 12, 31, 18, 30),
        "2024-01-01T00:00:00-0030": datetime(2024, 1, 1, 0, 30),
    } | dict.fromkeys(
        [None, "", "30.2.2024", "2 Sept 25", "2024-01-01T24:00:00Z", "2024-01-01"]
    )
    actual = evaluate(spark, partial(dates.parse_declared_time, layouts=formats), cases)
    assert dict(zip(cases, actual)) == cases


def test_parse_object_accepts_only_a_single_valid_json_object(spark):
    # Synthetic inputs that are deliberately not valid JSON objects.
    invalid_bodies = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},2',
        '{"a": 1},"end of document"] junk',
        '{"a": 1},{"end mark": "guess"}] junk',
        "{1.5: 2}",
        '{"a": 01.5}',
        '{"a": NaN}',
        "{'a': 1}",
        "[{}]",
        "null",
        "",
        None,
    ]
    actual = evaluate(
        spark,
        lambda body: documents.parse_object(body).isNotNull(),
        [" {} ", *invalid_bodies],
    )
    assert actual == [True] + [False] * len(invalid_bodies)


def test_integer_at_accepts_only_json_integers(spark):
    def extract_integer(body):
        return documents.integer_at(documents.parse_object(body), "$.n", default=0)

    bodies = [
        f'{{"n": {n}}}'
        for n in ("12", "-3", '"12"', "12.0", "1e2", "true", "null", "[1]")
    ]
    assert evaluate(spark, extract_integer, bodies) == [12, -3, 0, 0, 0, 0, 0, 0]
