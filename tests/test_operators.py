"""Unit tests for the projection, filter, repair, ranking and profiling operators."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_frame, collect_rows
from tidymill.functions.numbers import parse_count
from tidymill.operators import columns, filters, ordering, profile, repairs, shares
from tidymill.operators.date_layouts import (
    profile_date_columns,
    preview_date_parsing,
    parse_inferred_dates,
)
from tidymill.operators.inference import apply_inferred_types
from tidymill.operators.screening import Screen


def test_headers_are_normalised_and_collisions_fail(spark):
    df = spark.range(1).select(
        F.lit(1).alias(" Unit  Price "), F.lit(2).alias("Sub-Category")
    )
    assert columns.normalize_headers(df).columns == ["unit__price", "sub-category"]
    with pytest.raises(ValueError, match="order_id"):
        columns.normalize_headers(df.toDF("Order ID", "order_id "))


def test_columns_are_resolved_by_literal_name(spark):
    df = make_frame(spark, "`a.b` string, c string", [("x", "2024-01-02")])
    assert collect_rows(columns.transform_columns(df, ["a.b", "absent"], F.upper)) == [
        ("X", "2024-01-02")
    ]
    assert columns.select_columns(df, ["c", "a.b"]).columns == ["c", "a.b"]
    assert columns.drop_columns(df, ["a.b", "absent"]).columns == ["c"]
    assert columns.cast_column(df, "c", "date").first().c == date(2024, 1, 2)
    with pytest.raises(ValueError, match="absent"):
        columns.select_columns(df, ["d"])


def test_date_window_ends_at_midnight(spark):
    timestamps = [
        datetime(2024, 3, 1),
        datetime(2024, 3, 31),
        datetime(2024, 3, 31, 0, 0, 1),
        None,
    ]
    df = make_frame(spark, "at timestamp_ntz", zip(timestamps))
    window = filters.DateWindow(date(2024, 3, 1), date(2024, 3, 31))
    assert_same_rows(filters.filter_date_range(df, "at", window), zip(timestamps[:2]))


def test_filters_handle_nulls(spark):
    rows = [("x", 1), ("", None), (None, 2), (None, None), (" ", 3)]
    df = make_frame(spark, "a string, b int", rows)
    assert_same_rows(filters.drop_if_any_null(df, ["a", "b"]), [rows[0], rows[4]])
    assert_same_rows(filters.drop_if_all_null(df, ["a", "b"]), rows[:3] + rows[4:])
    assert_same_rows(filters.find_missing(df, "a"), rows[1:4])
    assert_same_rows(
        filters.delete_where(df, F.col("b") > 1), [rows[0], rows[1], rows[3]]
    )
    assert_same_rows(filters.filter_in(df, "a", ["X", " "]), [rows[4]])


def test_empty_slicers_keep_all_rows(spark):
    rows = [("Café", "x"), ("cafe ", "x"), (None, None), ("CAFE", None)]
    df = make_frame(spark, "a string, b string", rows)
    assert_same_rows(filters.apply_slicers(df, {"a": [], "b": []}), rows)
    assert_same_rows(
        filters.apply_slicers(df, {"a": ["cafe"], "b": []}), [rows[0], rows[3]]
    )


def test_range_checks_allow_boundary_values_and_nulls(spark):
    df = make_frame(
        spark, "age int, bill double", [(0, 0.0), (120, None), (121, None), (-1, -0.5)]
    )
    rules = {
        "bad_age": filters.ColumnBounds("age", 0, 120),
        "bad_bill": filters.ColumnBounds("bill", low=0),
    }
    expected = [(121, None, True, False), (-1, -0.5, True, True)]
    assert_same_rows(filters.find_out_of_range(df, rules), expected)


def test_overrides_accept_mapping_or_dataframe(spark):
    schema = "company string, industry string"
    df = make_frame(spark, schema, [("ÁCME", "Old"), ("acme ", None), (None, "Kept")])
    overrides_df = make_frame(
        spark, schema, [("Acme", "New"), ("ACME", "Newer"), (None, "Never")]
    )
    for overrides in ({"Acme": "New"}, overrides_df):
        result = repairs.override_by_key(df, "company", "industry", overrides)
        assert_same_rows(result, [("ÁCME", "New"), ("acme ", None), (None, "Kept")])


def test_mode_imputation_counts_case_and_accent_variants_together(spark):
    rows = [
        ("a", "retail"),
        ("A", "Rétail"),
        ("a", "Food"),
        ("á", ""),
        ("a", " "),
        ("", "X"),
        ("", None),
    ]
    df = make_frame(spark, "company string, industry string", rows)
    expected = [
        ("á", "Rétail", True) if row == ("á", "") else (*row, False) for row in rows
    ]
    assert_same_rows(
        repairs.impute_with_group_mode(df, "company", "industry"), expected
    )


def test_screen_splits_all_rows_into_accepted_and_rejected(spark):
    df = make_frame(
        spark, "n string, m int", [("1.9", 1), ("", 2), (None, 3), (" ", 4), (" ", 5)]
    )
    validator = Screen({"n": parse_count, "m": parse_count})
    assert_same_rows(validator.accepted(df), [(1, 1), (None, 2), (None, 3)])
    assert_same_rows(validator.rejected(df), [(" ", 4), (" ", 5)])
    assert collect_rows(validator.rejected_cells(df)) == [("n", " ", 2)]
    assert collect_rows(validator.rejected_cells(df.drop("n"))) == []


def test_sort_order_and_null_ordering(spark):
    first, last = date(2024, 1, 1), date(2024, 2, 1)
    df = make_frame(
        spark, "day date, n int", [(last, 1), (None, 2), (first, 4), (first, 3)]
    )
    assert [row.n for row in ordering.sort_by_date(df, "day").collect()] == [3, 4, 1, 2]
    assert [row.n for row in ordering.sort_by_keys(df, "day", "-n").collect()] == [
        2,
        4,
        3,
        1,
    ]
    assert collect_rows(ordering.top_n_rows(df, 2, "-day", "n")) == [
        (1, last, 1),
        (2, first, 3),
    ]


def test_ties_share_a_rank_and_leave_a_gap(spark):
    counts = make_frame(
        spark, "key string, n bigint", [("a", 5), (None, 5), ("c", 9), ("d", 1)]
    )
    expected = [("c", 9, 1), ("a", 5, 2), (None, 5, 2), ("d", 1, 4)]
    assert_same_rows(ordering.rank_by_count(counts, "n", "rank"), expected)


def test_percent_of_total_is_null_when_total_is_zero(spark):
    def compute_percentages(values):
        df = make_frame(spark, "n bigint", zip(values))
        return [
            row.rate for row in shares.with_percent_of_total(df, "n", "rate").collect()
        ]

    assert compute_percentages([5, 9, 1, 113]) == [3.9062, 7.0312, 0.7812, 88.2812]
    assert compute_percentages([0, 0]) == [None, None]


def test_basic_profiling_metrics(spark):
    day = date(2024, 1, 1)
    df = make_frame(spark, "a string, day date", [(None, day), (None, day), ("", None)])
    assert collect_rows(profile.profile_shape(df)) == [
        ("a", 1, "string", 3, 2),
        ("day", 2, "date", 3, 2),
    ]
    assert collect_rows(profile.null_counts(df)) == [(3, 2, 1)]
    assert collect_rows(profile.audit_nulls(df)) == [("a", 2, 1), ("day", 1, 2)]
    assert collect_rows(profile.count_duplicates(df)) == [(1,)]
    assert collect_rows(profile.get_date_range(df, "day")) == [(day, day)]


def test_distinct_values_are_ordered_ignoring_case_and_accents(spark):
    df = make_frame(spark, "a string", zip(["b", "Zed", "émile", "B", None, "b"]))
    expected = [
        ("a", None, 0, 1),
        ("a", "B", 2, 3),
        ("a", "émile", 1, 1),
        ("a", "Zed", 1, 1),
    ]
    assert collect_rows(profile.list_distinct_values(df, ["a"])) == expected
    exact_df = profile.list_distinct_values(df, ["a"], ignore_case=False)
    assert [row.value for row in exact_df.collect()] == [None, "B", "Zed", "b", "émile"]


def test_single_nonconforming_value_widens_inferred_type(spark):
    rows = [("1", "1", "1", None)] * 300 + [(" -2 ", "9" * 20, "1d", " ")]
    typed_df = apply_inferred_types(
        make_frame(spark, "a string, b string, c string, d string", rows)
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_rows(typed_df)[-1] == (-2, 1e20, "1d", " ")


def test_date_formats_are_inferred_per_column(spark):
    rows = [
        ("3.4.2022", "3/4/2022", "3/4/2022", "4 March 2022", "3/4/2022"),
        ("25.4.2022", "4/25/2022", "2022-04-25", "Apr 25, 2022", "A-12-3"),
        ("26.4.2022", "4/26/2022", None, "26-Apr-2022", "note"),
        ("4.27.2022", "pending", " ", "31 Feb 2022", "12"),
    ]
    df = make_frame(
        spark, "eu string, us string, unsure string, named string, other string", rows
    )
    date_orders = {
        row.column_name: row.day_month_order
        for row in profile_date_columns({"f": df}).collect()
    }
    assert date_orders == {
        "eu": "day_first",
        "us": "month_first",
        "unsure": "undecided",
        "named": "undecided",
    }

    parsed_df = parse_inferred_dates(df)
    assert parsed_df.columns[5:] == [
        "eu_parsed",
        "us_parsed",
        "unsure_parsed",
        "named_parsed",
    ]
    assert [row[5:] for row in parsed_df.collect()] == [
        (date(2022, 4, 3), date(2022, 3, 4), None, date(2022, 3, 4)),
        (date(2022, 4, 25),) * 4,
        (date(2022, 4, 26), date(2022, 4, 26), None, date(2022, 4, 26)),
        (None,) * 4,
    ]
    preview = {
        (r.column_name, r.raw_value): r.parsed_date
        for r in preview_date_parsing({"f": df}).collect()
    }
    for row in parsed_df.collect():
        assert all(
            preview.get((name, row[name])) == row[f"{name}_parsed"]
            for name in date_orders
        )
