"""Tests for report sort order and parameters, which unordered row comparisons do not cover."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, make_frame, collect_rows
from tidymill.plans.catalog import discover_queries
from tidymill.plans.sales import reports as sales
from tidymill.plans.social import insights
from tidymill.plans.social.flatten import flatten_posts
from tidymill.plans.social.responses import (
    OWNERS_SCHEMA,
    RESPONSES_SCHEMA,
    read_response_pages,
)

QUERIES = discover_queries()


def nulls_first(value):
    return (value is not None, value)


REPORT_SORT_KEYS = {
    "admissions_by_year": lambda row: nulls_first(row.admission_year),
    "billing_by_condition": lambda row: -row.avg_billing,
    "abnormal_rate_by_condition": lambda row: -row.abnormal_rate_pct,
    "patients_by_age_bracket": lambda row: row.age_bracket,
    "insurer_share": lambda row: -row.total_patients,
    "admission_type_share": lambda row: (nulls_first(row[0]), nulls_first(row[1])),
    "condition_ranking": lambda row: row.condition_rank,
    "top_products": lambda row: row.position,
    "shipments_clean": lambda row: (row.date is None, row.date),
    "online_sales_clean": lambda row: (row.order_date is None, row.order_date),
}


@pytest.mark.parametrize("name", REPORT_SORT_KEYS)
def test_report_is_ordered(spark, folders, name):
    keys = list(
        map(REPORT_SORT_KEYS[name], QUERIES[name](spark, folders["supplied"]).collect())
    )
    assert len(keys) > 1 and keys == sorted(keys)


def test_sales_reports_respect_grain_and_measure(spark):
    schema = "order_date date, product_name string, quantity bigint, sales double, profit double"
    rows = [
        (date(2024, 2, 1), "B", 1, 9.0, None),
        (date(2024, 3, 31), "A", 1, 1.0, 0.5),
        (date(2024, 4, 1), "", 99, 0.1, 0.2),
    ]
    orders = make_frame(spark, schema, rows)
    by_quarter = [(date(2024, 1, 1), 10.0, 0.5), (date(2024, 4, 1), 0.1, 0.2)]
    assert collect_rows(sales.sales_trend(orders, "quarter")) == by_quarter
    assert collect_rows(sales.top_products(orders, 1)) == [(1, "B", 9.0, 0.0, 1)]
    assert collect_rows(sales.top_products(orders, 1, by="quantity")) == [
        (1, "A", 1.0, 0.5, 1)
    ]
    with pytest.raises(ValueError, match="grain"):
        sales.sales_trend(orders, "fortnight")


def test_pivot_includes_all_metrics_by_default(spark):
    day = date(2024, 1, 1)
    metrics = [
        ("a.b", 1.0),
        ("reach", 2.0),
        ("reach", 3.0),
        ("Reach", 4.0),
        ("", 6.0),
        ("date", 7.0),
    ]
    rows = [("Page", day, *metric) for metric in metrics] + [("Other", day, "a.b", 8.0)]
    pivoted_df = insights.pivot_metrics(
        make_frame(
            spark, "page_name string, date date, metric string, value double", rows
        )
    )
    assert pivoted_df.columns == [
        "page_name",
        "date",
        "unnamed",
        "Reach",
        "a.b",
        "date_2",
        "reach_2",
    ]
    assert_same_rows(
        pivoted_df, [("Page", day, 6, 4, 1, 7, 5), ("Other", day, 0, 0, 8, 0, 0)]
    )


def test_posts_stop_at_first_failed_page_and_message_falls_back_to_story(spark):
    # Synthetic API responses; the first has a duplicate key, which is valid JSON.
    bodies = [
        '{"x": 1, "x": 2, "data": [{"story": "told", "shares": {"count": 3}}]}',
        '{"data": [{"message": "", "story": "told"}, {"message": null, "story": "error"}, 7]}',
        '{"error": {"message": "slow down"}}',
        '{"data": [{"message": "too late"}]}',
    ]
    rows = [
        (1, "page_posts", "p", page_no, datetime(2026, 3, 1), body)
        for page_no, body in enumerate(bodies, 1)
    ]
    pages = make_frame(spark, RESPONSES_SCHEMA, rows * 2)
    owners = make_frame(spark, OWNERS_SCHEMA, [("p", "page", None)])
    posts = flatten_posts(read_response_pages(pages, owners))
    assert_same_rows(
        posts.select("page_no", "item_no", "page_name", "message", "shares"),
        [
            (1, 1, "", "told", 3),
            (2, 1, "", "", 0),
            (2, 2, "", "error", 0),
            (2, 3, "", "", 0),
        ],
    )
