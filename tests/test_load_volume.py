"""Tests that loads avoid shuffling most of a large table and do not lose rows."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_frame, shuffle_volume
from tidymill.operators import joins, merge
from tidymill.plans.ledger.loading import TARGET_SCHEMA, load_ledger
from tidymill.session import session_settings
from tidymill.sources.partitions import PARTITION
from tidymill.sources.tables import FolderTable, create_empty_dataframe
from tidymill.streaming.ledger import LedgerStream

MEMO_BYTES = 128


@pytest.fixture
def large_ledger(spark) -> DataFrame:
    """Return one month of ledger rows with synthetic memos, enough to fill one file per core."""
    id_str = F.col("id").cast("string")
    df = spark.range(25_000 * spark.sparkContext.defaultParallelism).select(
        id_str.alias("num"),
        F.lit(date(2024, 1, 5)).alias("transaction_date"),
        F.sha2(id_str, 4 * MEMO_BYTES).alias("memo_description"),
    )
    return merge.union_by_name([create_empty_dataframe(spark, TARGET_SCHEMA), df])


def test_adding_column_does_not_shuffle_table(spark, large_ledger, tmp_path):
    table = FolderTable(spark, f"{tmp_path}/ledger")
    row_count = large_ledger.count()
    table.replace(large_ledger)
    rows = [("7", date(2024, 1, 6), "Bank"), ("new", date(2024, 1, 7), "Cards")]
    batch_df = make_frame(
        spark, "num string, transaction_date date, acct_level1 string", rows
    )
    volume = shuffle_volume(
        spark, lambda: load_ledger(batch_df, table, datetime(2026, 1, 15))
    )
    assert table.read().count() == row_count + 1
    assert_same_rows(
        table.read().filter("num IN ('7', 'new')").select(batch_df.columns), rows
    )
    assert 0 < volume["bytes"] < row_count * MEMO_BYTES / 2


@pytest.mark.parametrize("words", [1, 1 << 19])
@pytest.mark.parametrize("collation", ["UTF8_BINARY", "UTF8_LCASE"])
def test_unmatched_rows_are_exact_despite_hash_collisions(
    spark, monkeypatch, words, collation
):
    monkeypatch.setattr(joins, "MARK_WORDS", words)
    keys = [None, "", *(f"k{n}" for n in range(100))]
    target_df, batch_df = (
        make_frame(spark, "key string", zip(values)).select(
            F.collate("key", collation).alias("key")
        )
        for values in (keys * 2, [*keys[:40], "K99"])
    )
    expected = keys[40:] if collation == "UTF8_BINARY" else keys[40:-1]
    assert_same_rows(
        merge.get_unmatched_target_rows(target_df, batch_df, ["key"]), zip(expected * 2)
    )


def test_overwrite_without_shuffle_replaces_only_specified_partitions(spark, tmp_path):
    table = FolderTable(spark, f"{tmp_path}/table")
    table.refill(spark.range(4).withColumn(PARTITION, F.col("id")))
    df = spark.range(40_000, numPartitions=1).withColumn(PARTITION, F.col("id") % 2)
    assert shuffle_volume(spark, lambda: table.refill(df, [0, 1, 2]))["rows"] < 100
    assert [table.read(partitions=[n]).count() for n in range(4)] == [
        20_000,
        20_000,
        0,
        1,
    ]


def test_micro_batch_does_not_shuffle_unchanged_rows(spark, large_ledger, tmp_path):
    stream = LedgerStream(spark, f"{tmp_path}/state")
    row_count = large_ledger.count()
    stream.start_from(large_ledger)
    fields = {"category": "Rent", "transaction_date": "01/06/2024", "num": "7"}
    rows = [
        {"line_id": n, "export_no": export, **fields}
        for n, export in enumerate([2, 1, 2])
    ]
    batch_df = stream.transform(make_frame(spark, stream.schema, rows))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        volume = shuffle_volume(spark, lambda: stream.store(batch_df, 0))
    assert stream.read().count() == row_count + 1
    assert_same_rows(stream.read().filter("num = '7'").select("line_id"), [(0,), (2,)])
    assert 0 < volume["bytes"] < row_count * MEMO_BYTES / 2
