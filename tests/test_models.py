"""Validate estimates against exact results and models against holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, dataset, make_frame, collect_rows
from tidymill.operators import sketches
from tidymill.plans.admissions import queries as admissions
from tidymill.plans.admissions.risk import (
    FEATURE_COLUMNS,
    predict_abnormal_risk,
    compute_auc,
)
from tidymill.plans.intake import queries as intake
from tidymill.plans.ledger import queries as ledger
from tidymill.plans.ledger.suggestions import suggest_categories, suggestion_accuracy
from tidymill.plans.sales import queries as sales
from tidymill.plans.sales.forecast import compute_forecast_errors, forecast_sales
from tidymill.sources.tables import read_dataset
from tidymill.streaming.ledger import LedgerStream

HOLDOUT_START_DATE = date(2024, 1, 1)
ORDERS_SCHEMA = (
    "category string, region string, order_year int, order_month int, sales double"
)
RISK_SCHEMA = (
    "age int, gender string, medical_condition string, admission_type string, "
    "date_of_admission date, test_results string"
)


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, folders):
    return folders.get(request.param) or dataset(request.param)


def test_distinct_estimates_are_within_three_percent(spark, folder):
    columns = ("num", "name", "item_split_account", "territory")
    agg_exprs = [F.count("*"), *map(F.count_distinct, columns)]
    exact_df = ledger.ledger_clean(spark, folder).rollup("export_no").agg(*agg_exprs)
    exact_counts = {export: counts for export, *counts in exact_df.collect()}
    estimates = {
        export: counts
        for export, *counts in ledger.ledger_distinct_estimates(spark, folder).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for export, (row_count, *distinct) in exact_counts.items():
        assert estimates[export] == [
            row_count,
            *[pytest.approx(n, rel=0.03) for n in distinct],
        ]


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, folder):
    columns = ("num", "name", "territory", "memo_description", "item_split_account")
    rows = ledger.ledger_clean(spark, folder).select(*columns).collect()
    exact_counts = Counter(
        key for row in rows for key in zip(columns, row) if key[1] is not None
    )
    estimates = {
        (r.column_name, r.value): r
        for r in ledger.ledger_frequent_values(spark, folder).collect()
    }
    assert {key for key, n in exact_counts.items() if n >= 0.01 * len(rows)} <= set(
        estimates
    )
    for key, row in estimates.items():
        assert row.total_rows == len(rows) and exact_counts[key] >= 0.007 * len(rows)
        assert abs(row.approx_rows - exact_counts[key]) <= 0.001 * len(rows)


def test_sketches_from_many_tasks_are_merged_in_two_stages(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    value_col = F.when(F.col("id") % 100 == 0, "").otherwise(F.col("id").cast("string"))
    df = spark.range(200_000, numPartitions=10).select(
        F.lit(1).alias("key"), value_col.alias("v")
    )
    ((name, value, approx_rows, total),) = sketches.find_frequent_values(
        df, ["v"]
    ).collect()
    assert (name, value, approx_rows, total) == (
        "v",
        "",
        pytest.approx(2000, abs=200),
        200_000,
    )
    sketches_df = sketches.build_hll_sketches(df, "key", {"values": "v"})
    estimate = sketches_df.agg(
        sketches.estimate_distinct_count(F.col("values"))
    ).first()[0]
    assert estimate == pytest.approx(198_001, rel=0.03)


def test_billing_quantiles_are_within_rank_error_bound(spark, folder):
    by_condition = admissions.admissions_standardize(spark, folder).groupBy(
        "medical_condition"
    )
    sorted_amounts = dict(
        by_condition.agg(F.sort_array(F.collect_list("billing_amount"))).collect()
    )
    quantile_rows = admissions.billing_quantiles(spark, folder).collect()
    assert len(quantile_rows) == len(sorted_amounts)
    for condition, count, *estimates in quantile_rows:
        amounts = sorted_amounts[condition]
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_forecast_outperforms_flat_baseline(spark):
    errors = compute_forecast_errors(
        sales.store_sales_forecast(spark, dataset("sf0.1"))
    ).first()
    assert errors.forecast_error <= 0.6 * errors.baseline_error


@pytest.mark.parametrize("growth", [1.25, 2.0, 0.5])
def test_forecast_extrapolates_noiseless_seasonality_and_trend(spark, growth):
    def compute_sales(scale, year, month):
        return scale * month * growth ** (year - 2021)

    scales = {"small": 64, "large": 640}
    rows = [
        (category, "West", year, month, compute_sales(scale, year, month))
        for category, scale in scales.items()
        for year in range(2021, 2025)
        for month in range(1, 13)
    ]
    forecast = forecast_sales(make_frame(spark, ORDERS_SCHEMA, rows), 2024).collect()
    assert len(forecast) == 24
    for row in forecast:
        assert row.actual_sales == compute_sales(
            scales[row.category], 2024, row.month_start.month
        )
        assert row.baseline_sales == compute_sales(scales[row.category], 2023, 6.5)
        assert row.forecast_sales == pytest.approx(row.actual_sales, rel=1e-3)


def test_forecast_handles_edge_cases_without_leaking_future_data(spark):
    past = [
        ("old", "", 1, 5, 9.0),
        ("returns", "West", 2023, 2, -50.0),
        ("one", "West", 2023, 7, 120.0),
    ]
    past += [(None, "West", 2023, 7, 5.0), ("undated", "West", None, None, 5.0)]
    future = [
        ("one", "West", 2024, 7, 1e6),
        ("one", "West", 2025, 1, 1e6),
        ("new", "West", 2024, 1, 1.0),
    ]
    past_only_df, with_future_df = (
        forecast_sales(make_frame(spark, ORDERS_SCHEMA, rows), 2024).drop(
            "actual_sales"
        )
        for rows in (past, past + future)
    )
    assert_same_rows(past_only_df, with_future_df)
    assert Counter(r.category for r in past_only_df.collect()) == {
        "old": 12,
        "returns": 12,
        "one": 12,
    }
    assert all(0 <= r.forecast_sales < 1000 for r in past_only_df.collect())


def test_risk_model_meets_auc_threshold_on_holdout(spark):
    risks_df = admissions.abnormal_result_risk(spark, dataset("sf0.1"))
    profiles = risks_df.collect()
    positives = [row.risk for row in profiles for _ in range(row.abnormal_count)]
    negatives = sorted(
        r.risk for r in profiles for _ in range(r.total_patients - r.abnormal_count)
    )
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    auc = u_statistic / len(positives) / len(negatives)
    assert auc >= 0.7
    assert compute_auc(risks_df).first().auc == pytest.approx(auc)


def test_risk_scores_ignore_holdout_labels_and_partitioning(spark, folders):
    df = admissions.admissions_standardize(spark, folders["supplied"])
    is_normal_holdout = (F.col("date_of_admission") >= HOLDOUT_START_DATE) & (
        F.col("test_results") == "Normal"
    )
    relabelled_df = df.withColumn(
        "test_results",
        F.when(is_normal_holdout, "Abnormal").otherwise(F.col("test_results")),
    )
    expected, actual = (
        predict_abnormal_risk(input_df, HOLDOUT_START_DATE)
        for input_df in (df, relabelled_df.repartition(7))
    )
    cols = [*FEATURE_COLUMNS, "risk"]
    assert Counter(collect_rows(expected.select(cols))) == Counter(
        collect_rows(actual.select(cols))
    )


def test_risk_is_base_rate_for_unseen_profiles_and_null_without_training_data(spark):
    holdout_rows = [(-5, None, "Unseen", "", HOLDOUT_START_DATE, "Normal")]
    training_rows = [
        (40, "Male", "Anemia", "Urgent", date(2023, 12, 31), "Abnormal")
    ] * 4

    def predict_risks(rows):
        return [
            r.risk
            for r in predict_abnormal_risk(
                make_frame(spark, RISK_SCHEMA, rows), HOLDOUT_START_DATE
            ).collect()
        ]

    assert predict_risks(holdout_rows + training_rows) == [0.9]
    assert predict_risks(holdout_rows) == [None]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_suggestions_outperform_majority_class_baseline(spark, scale):
    suggestions_df = ledger.ledger_category_suggestions(spark, dataset(scale))
    label_counts = Counter(
        r.actual_category for r in suggestions_df.collect() if r.actual_category
    )
    baseline_accuracy = max(label_counts.values()) / label_counts.total()
    assert (
        suggestion_accuracy(suggestions_df).first().accuracy >= baseline_accuracy + 0.4
    )


def test_suggestions_ignore_holdout_labels_and_partitioning(spark, folders):
    df = read_dataset(spark, folders["supplied"], "ledger_exports")
    is_latest = F.col("export_no") == df.agg(F.max("export_no")).first()[0]
    relabelled_df = df.withColumn(
        "category", F.when(is_latest, "Leak").otherwise(F.col("category"))
    )
    expected, actual = (
        suggest_categories(input_df).drop("actual_category")
        for input_df in (df, relabelled_df.repartition(5))
    )
    assert_same_rows(expected, actual)


def test_row_without_known_features_falls_back_to_majority_class(spark):
    records = [
        {"export_no": 1, "category": "rent", "memo_description": "Office lease"},
        {"export_no": 1, "category": "wages", "name": "staff"},
        {"export_no": 1, "category": "wages", "name": "staff"},
        {"export_no": 1, "memo_description": "x " * 50_000 + "OFFICE LEASE"},
        {"export_no": 2, "category": "travel", "amount": "1e308"},
    ]
    rows = [
        {"line_id": i, "transaction_date": "1/2/2025"} | row
        for i, row in enumerate(records)
    ]
    df = make_frame(spark, LedgerStream.schema, rows)
    assert_same_rows(
        suggest_categories(df), [(3, 1, None, "Rent"), (4, 2, "Travel", "Wages")]
    )
    assert collect_rows(suggest_categories(df.filter("export_no = 2"))) == [
        (4, 2, "Travel", None)
    ]


def test_discovery_detects_date_columns_and_matches_declared_formats(spark, folders):
    discovery_df = intake.date_layout_discovery(spark, folders["supplied"])
    assert_same_rows(
        discovery_df.select("dataset", "column_name", "day_month_order").distinct(),
        [
            ("shipments", "date", "day_first"),
            ("online_sales", "order_date", "day_first"),
            ("store_orders", "order_date", "day_first"),
            ("store_orders", "ship_date", "day_first"),
            ("ledger_exports", "transaction_date", "month_first"),
        ],
    )
    inferred_df = (
        discovery_df.filter("dataset = 'online_sales'")
        .groupBy("parsed_date")
        .sum("cell_count")
    )
    declared_df = (
        sales.online_sales_clean(spark, folders["supplied"])
        .groupBy("order_date")
        .count()
    )
    assert_same_rows(inferred_df.dropna(), declared_df.dropna())
