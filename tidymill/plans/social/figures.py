"""Unpivot summary outputs into one long-format table so dashboards need only one schema."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.concurrency import run_concurrently
from tidymill.operators.columns import quote_identifier
from tidymill.operators.merge import union_with_source
from tidymill.sources.csv_files import read_csv_strings
from tidymill.sources.storage import join_path

_LABEL_COLUMNS = ("page_name", "metric", "objective", "account_name")


def _read_output_metrics(spark: SparkSession, path: str) -> DataFrame:
    summary = read_csv_strings(spark, path)
    label_columns = [name for name in summary.columns if name in _LABEL_COLUMNS]
    measure_columns = [
        quote_identifier(name)
        for name in summary.columns
        if name not in (*label_columns, "date")
    ]
    date_column = F.col("date") if "date" in summary.columns else F.lit(None)
    id_columns = [
        F.coalesce(*label_columns, F.lit("")).alias("label"),
        date_column.cast("date").alias("date"),
    ]
    metrics = summary.unpivot(id_columns, measure_columns, "measure", "value").dropna(
        subset="value"
    )
    return metrics.withColumn("value", F.col("value").cast("double"))


def read_summary_metrics(
    spark: SparkSession, folder: str, output_names: Iterable[str]
) -> DataFrame:
    """Return one ``output, label, date, measure, value`` row per non-null summary metric.

    Detail outputs (``*_transform``) in ``output_names`` are skipped.
    """
    summary_names = [name for name in output_names if not name.endswith("_transform")]
    read_tasks = {
        name: partial(_read_output_metrics, spark, join_path(folder, name))
        for name in summary_names
    }
    return union_with_source(run_concurrently(spark, read_tasks), "output")
