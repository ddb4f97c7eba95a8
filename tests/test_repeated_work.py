"""Check the total number of times that multi-step jobs scan their input."""

from collections.abc import Callable
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.operators.classifier import train_classifier
from tidymill.operators.sequence import forward_fill, with_lag
from tidymill.plans.ledger.loading import load_ledger
from tidymill.sources.partitions import PARTITION, SHUFFLE_WRITE_CONFIG
from tidymill.sources.tables import FolderTable

ROW_COUNT = 12


@pytest.fixture
def lines(spark) -> DataFrame:
    row_id = F.col("id")
    return spark.range(ROW_COUNT, numPartitions=1).select(
        row_id.alias("line_id"),
        F.lit(1).alias("export_no"),
        row_id.cast("string").alias("num"),
        F.when(row_id % 3 == 0, "Rent").alias("category"),
        F.add_months(F.lit(date(2024, 1, 5)), (row_id % 2).cast("int")).alias(
            "transaction_date"
        ),
    )


def count_evaluations_per_row(
    df: DataFrame, job: Callable[[DataFrame], object]
) -> float:
    """Run a job on the DataFrame and return the average number of evaluations per row."""
    eval_count = df.sparkSession.sparkContext.accumulator(0)

    def record_evaluation() -> bool:
        eval_count.add(1)
        return True

    job(df.filter(F.udf(record_evaluation, "boolean").asNondeterministic()()))
    return eval_count.value / ROW_COUNT


def test_load_scans_input_once(spark, lines, tmp_path):
    def load(df):
        load_ledger(df, FolderTable(spark, f"{tmp_path}/ledger"), datetime(2026, 1, 15))

    initial_scans = count_evaluations_per_row(lines, load)
    upsert_scans = count_evaluations_per_row(lines, load)
    assert initial_scans == upsert_scans == 1


def test_lag_needs_one_extra_scan_for_block_summary(lines):
    def run_lag(df):
        with_lag(df, ["export_no"], "line_id", F.col("num"), "previous").collect()

    assert count_evaluations_per_row(lines, run_lag) == 2


def test_forward_fill_scans_null_and_non_null_rows_separately(lines):
    def run_forward_fill(df):
        forward_fill(df, ["export_no"], "line_id", "category").collect()

    assert count_evaluations_per_row(lines, run_forward_fill) == 3


def test_classifier_scans_input_once_to_train_and_once_to_predict(lines):
    def train_and_predict(df):
        features = F.array("num")
        label = F.coalesce("category", F.lit("Other"))
        train_classifier(df, features, label).predict(
            df, ["line_id"], features
        ).collect()

    assert count_evaluations_per_row(lines, train_and_predict) == 2


def test_small_partitions_are_written_in_parallel_as_one_file_each(spark, tmp_path):
    if spark.sparkContext.defaultParallelism == 1:
        pytest.skip("needs several cores")
    df = spark.range(4_000).withColumn(PARTITION, F.col("id") % 16)
    FolderTable(spark, f"{tmp_path}/table").refill(df)
    files = list(tmp_path.glob("table/*/*.parquet"))
    assert len(files) == 16
    assert len({file.name.split("-")[1] for file in files}) > 1
    assert all(spark.conf.get(key, None) is None for key in SHUFFLE_WRITE_CONFIG)
