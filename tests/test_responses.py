"""Tests for parsing landed API response pages. All responses are synthetic."""

import json
from datetime import datetime

import pytest

from tests.support import assert_same_rows, executed_plan, make_frame, collect_rows
from tidymill.plans.social import flatten, posts
from tidymill.plans.social.responses import (
    OWNERS_SCHEMA,
    RESPONSES_SCHEMA,
    parse_pages,
    read_response_pages,
)


def make_responses_frame(spark, feed: str, *bodies: str):
    rows = [
        (7, feed, "p", n, datetime(2026, 3, 1), body)
        for n, body in enumerate(bodies, 1)
    ]
    return make_frame(spark, RESPONSES_SCHEMA, rows).repartition(1)


def read(spark, feed: str, *bodies: str):
    owners = make_frame(spark, OWNERS_SCHEMA, [("p", "page", "Page")])
    return read_response_pages(make_responses_frame(spark, feed, *bodies), owners)


def test_extracts_items_from_very_large_page_and_subsequent_pages(spark):
    large_body = json.dumps({"data": [{"id": "1", "message": "x" * 21_000_000}]})
    records = flatten.flatten_posts(
        read(spark, "own_posts", large_body, '{"data": [{"id": "2"}]}')
    )
    lengths = records.selectExpr("post_id", "length(message)")
    assert_same_rows(lengths, [("1", 21_000_000), ("2", 0)])


def test_valid_but_unparseable_page_raises_instead_of_being_marked_failed(spark):
    # A duplicate JSON key triggers this when the parser settings are not applied.
    with pytest.raises(
        Exception, match="page 1 of request 7 is valid but cannot be parsed"
    ):
        parse_pages(
            make_responses_frame(spark, "contacts", '{"a": 1, "a": 2}')
        ).collect()


def test_deeply_nested_page_raises_if_valid_and_is_marked_failed_if_malformed(spark):
    truncated_body = '{"data": ' + "[" * 5_000
    with pytest.raises(
        Exception, match="page 1 of request 7 is valid but cannot be parsed"
    ):
        parse_pages(
            make_responses_frame(spark, "contacts", truncated_body + "]" * 5_000 + "}")
        ).collect()
    assert (
        parse_pages(make_responses_frame(spark, "contacts", truncated_body))
        .first()
        .failed
    )


def test_preserves_original_number_formatting(spark):
    literals = ["12.50", "100.00", "1e2", "-0", "12", "-1.0E-3", "1" * 50]
    values = ", ".join(
        f'{{"note": "1.10,\\" 2.0]", "value": {number} }}' for number in literals
    )
    body = f'{{"data": [{{"name": "0.50}}", "values": [{values}]}}]}}'
    metrics_df = flatten.explode_insights(read(spark, "insights", body)).orderBy(
        "value_no"
    )
    assert collect_rows(metrics_df.select("metric", "value")) == [
        ("0.50}", number) for number in literals
    ]


def test_parses_bodies_once_without_shuffling_them_or_changing_session_config(spark):
    original_conf = spark.conf.getAll
    parse_plan = executed_plan(
        parse_pages(make_responses_frame(spark, "contacts", "{}"))
    )
    assert parse_plan.count("from_json(ArrayType(VariantType") == 1
    flatten_plan = executed_plan(
        flatten.flatten_contacts(read(spark, "contacts", '{"data": [{}]}'))
    )
    assert "from_json" not in flatten_plan and "body" not in flatten_plan
    assert spark.conf.getAll == original_conf


def test_overflow_nulls_only_affected_metrics(spark):
    rows = [{"likes": "1", "shares": shares} for shares in ("4e18", "2")]
    parsed_df = posts.parse_posts(make_frame(spark, posts.POSTS_SCHEMA, rows))
    metrics_df = parsed_df.select("total_interactions", "engagement_score")
    assert_same_rows(metrics_df, [(4 * 10**18 + 1, None), (3, 7)])
    assert posts.daily_post_summary(parsed_df).first().avg_engagement_score == 7
