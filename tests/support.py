"""Helpers shared by the tests."""

import csv
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RAW_TABLES = (
    "shipments",
    "online_sales",
    "store_orders",
    "ledger_exports",
    "ledger_target",
    "admissions",
    "layoffs",
    "feed_responses",
    "feed_owners",
    "posts",
    "page_insights",
    "campaigns",
    "vendor_bills",
)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def dataset(name: str) -> str:
    """Return the directory of a test dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate(spark: SparkSession, column_fn, values, dtype: str = "string") -> list:
    """Apply a column function to values using Spark codegen and return results in input order."""
    df = make_frame(spark, f"place int, value {dtype}", enumerate(values)).repartition(
        1
    )
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(v) for v in row if not isinstance(v, float)]
    return (
        non_floats,
        [v is None for v in row],
        [v for v in row if isinstance(v, float)],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that DataFrames or lists of tuples are equal as multisets, with a float tolerance."""
    actual, expected = (
        Counter(collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows))
        for rows in (actual, expected)
    )
    surplus = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    assert len(surplus) == len(missing), f"surplus {surplus[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(surplus, missing):
        assert len(actual_row) == len(expected_row) and all(
            math.isclose(a, b, rel_tol=1e-12) if type(a) is type(b) is float else a == b
            for a, b in zip(actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str, tables=RAW_TABLES) -> None:
    """Assert that a DataFrame's schema and rows match a DuckDB query over tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_volume(spark: SparkSession, job: Callable[[], object]) -> Counter:
    """Run a job and return its total shuffle write ``rows`` and ``bytes`` across all stages."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        s for job_id in job_ids for s in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    volume = Counter()
    for stage_id in filter(sc.statusTracker().getStageInfo, stage_ids):
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        volume.update(
            rows=metrics.shuffleWriteRecords(), bytes=metrics.shuffleWriteBytes()
        )
    return volume


def write_file(path: Path, text: str, encoding: str = "utf-8") -> str:
    """Write text without newline translation, creating parent directories, and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


def read_output(folder) -> tuple[list[str], list[list[str]]]:
    """Read a CSV directory without Spark and return its header and records in part-file order."""
    header, records = None, []
    for part_file in sorted(Path(folder).glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *part_records = csv.reader(file)
            records += part_records
    return header, records
