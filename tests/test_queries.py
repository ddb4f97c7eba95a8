"""Compare query results with their DuckDB reference SQL and check their physical plans."""

import importlib
import re
from itertools import islice

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_matches_sql, assert_same_rows, executed_plan
from tidymill.plans.catalog import discover_queries
from tidymill.session import session_settings

QUERIES = discover_queries()
# Estimate, model and discovery queries have no reference SQL; other test modules cover them.
QUERIES_WITHOUT_SQL = {
    "abnormal_result_risk",
    "billing_quantiles",
    "date_layout_discovery",
    "date_order_evidence",
    "ledger_category_suggestions",
    "ledger_distinct_estimates",
    "ledger_frequent_values",
    "store_sales_forecast",
}
QUERIES_WITH_SALTED_JOINS = (
    "company_name_clusters",
    "customer_identity_groups",
    "feed_posts_flatten",
    "layoffs_industry_backfill",
    "ledger_balance_breaks",
    "ledger_monthly_statement",
    "ledger_rows_to_update",
    "ledger_upsert",
)
QUERIES_WITH_FINAL_SHUFFLE = (
    "admissions_duplicates",
    "customer_identity_groups",
    "feed_posts_flatten",
    "ledger_preclean",
    "ledger_rows_to_update",
    "online_sales_clean",
)
# Maximum method size, in bytes, that the JVM JIT-compiles; larger methods are interpreted.
JIT_LIMIT = 8000


def get_reference_sql(name: str) -> str:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(importlib.import_module(f"{package}.duckdb_sql"), name.upper())


def assert_plan_is_efficient(df: DataFrame) -> None:
    """Assert no Python UDFs, Cartesian or nested loop joins, or methods too large for the JIT."""
    spark = df.sparkSession
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        explain = spark._jvm.PythonSQLUtils.explainString
        plan = explain(execution, "simple")
        codegen = explain(execution, "codegen")
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen)), default=0)
        < JIT_LIMIT
    )


@pytest.mark.parametrize("data", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(spark, folders, name, data):
    result = QUERIES[name](spark, folders[data])
    assert_matches_sql(result, get_reference_sql(name), folders[data])
    if data == "supplied":
        assert_plan_is_efficient(result)


@pytest.mark.parametrize("data", ["supplied", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SALTED_JOINS)
def test_large_data_code_paths_match_reference_sql(
    spark, folders, as_if_large, name, data
):
    assert_matches_sql(
        QUERIES[name](spark, folders[data]), get_reference_sql(name), folders[data]
    )


@pytest.mark.parametrize("name", QUERIES_WITH_FINAL_SHUFFLE)
def test_results_are_unchanged_when_shuffle_output_is_lost_mid_query(
    spark, folders, as_if_large, name
):
    result = QUERIES[name](spark, folders["awkward"])
    expected = result.collect()
    row_iter = result.toLocalIterator()
    first_half = list(islice(row_iter, len(expected) // 2))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows([*first_half, *row_iter], expected)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_has_stable_schema_on_edge_cases(spark, folders, name):
    edge_case_df, empty_df = (
        QUERIES[name](spark, folders[data]) for data in ("awkward", "empty")
    )
    assert edge_case_df.dtypes == empty_df.dtypes
    assert len(edge_case_df.collect()) > 1 >= len(empty_df.collect())
    assert_plan_is_efficient(edge_case_df)


@pytest.mark.parametrize(
    "name", ["admissions_clean", "store_orders_clean", "contacts_transform"]
)
def test_rows_are_partially_deduplicated_before_shuffle(spark, folders, name):
    plan = executed_plan(QUERIES[name](spark, folders["supplied"]))
    assert re.search(r"WindowGroupLimit .*, 1, Partial", plan)


@pytest.mark.parametrize(
    "name", ["ledger_clean", "campaigns_transform", "own_posts_transform"]
)
def test_cleaning_without_deduplication_needs_no_shuffle(spark, folders, name):
    assert "Exchange" not in executed_plan(QUERIES[name](spark, folders["supplied"]))


def test_reports_use_column_pruning_and_predicate_pushdown(spark, folders):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        trend_plan = executed_plan(QUERIES["sales_trend"](spark, folders["supplied"]))
        posts_plan = executed_plan(
            QUERIES["page_posts_summary"](spark, folders["supplied"])
        )
    assert (
        "ReadSchema: struct<order_date:string,sales:double,profit:double>" in trend_plan
    )
    assert "EqualTo(feed,page_posts)" in posts_plan
    assert "message" not in posts_plan
