"""Tests for streaming and batch parity under late-arriving data, restarts and crashes."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_frame, collect_rows
from tidymill.operators.merge import upsert_in_order
from tidymill.plans.admissions import cards
from tidymill.plans.admissions.cleaning import clean_admissions, standardize_admissions
from tidymill.plans.ledger.cleaning import FILE_COLUMNS, POSITION_COLUMNS, clean_ledger
from tidymill.plans.ledger.loading import MERGE_KEYS
from tidymill.plans.sales.cleaning import STORE_VALIDATOR, clean_store_lines
from tidymill.plans.social import posts
from tidymill.plans.social.responses import read_response_pages
from tidymill.sources.tables import FolderTable, read_dataset
from tidymill.streaming import feed_status, store_orders
from tidymill.streaming.admissions import AdmissionsStream
from tidymill.streaming.engagement import EngagementStream
from tidymill.streaming.feed_status import FeedStatusStream
from tidymill.streaming.ledger import LedgerStream
from tidymill.streaming.store_orders import StoreOrdersStream


def ingest_batch(stream, rows, tmp_path) -> None:
    """Append one Parquet file to the input folder and run the stream."""
    make_frame(stream.spark, stream.schema, rows).coalesce(1).write.parquet(
        f"{tmp_path}/in", "append"
    )
    stream.run(f"{tmp_path}/in")


def ingest_with_crashes(stream, df, tmp_path, monkeypatch) -> None:
    """Ingest a DataFrame as four shuffled files, injecting two crashes and restarting after each.

    The second micro-batch fails midway through its partition overwrite. The third fails after
    it has been fully written.
    """
    df.repartition(4).write.parquet(f"{tmp_path}/in")
    original_store = stream.store
    original_refill = FolderTable.refill
    attempts = []

    def refill_partially(table, replacement_df, partitions):
        original_refill(table, replacement_df.limit(1), partitions)

    def store_and_crash(batch_df, batch_id):
        attempts.append(batch_id)
        with monkeypatch.context() as refill_patch:
            if attempts == [0, 1]:
                refill_patch.setattr(FolderTable, "refill", refill_partially)
            original_store(batch_df, batch_id)
        if attempts in ([0, 1], [0, 1, 1, 2]):
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as store_patch:
        store_patch.setattr(stream, "store", store_and_crash)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                stream.run(f"{tmp_path}/in", files_per_batch=1)
    type(stream)(stream.spark, stream.folder).run(f"{tmp_path}/in", files_per_batch=1)


def test_store_orders_stream_matches_batch_job(spark, folders, tmp_path, monkeypatch):
    raw_df = read_dataset(spark, folders["awkward"], "store_orders")
    monkeypatch.setattr(store_orders, "ROW_ID_BITS", 6)
    stream = StoreOrdersStream(spark, f"{tmp_path}/state")
    ingest_with_crashes(stream, raw_df, tmp_path, monkeypatch)
    assert_same_rows(stream.read(), clean_store_lines(raw_df))
    assert_same_rows(
        stream.quarantine.read().select("line_id"),
        STORE_VALIDATOR.rejected(raw_df).select("line_id"),
    )


def test_ledger_stream_matches_ordered_batch_upsert(
    spark, folders, tmp_path, monkeypatch
):
    raw_df, target_df = (
        read_dataset(spark, folders["awkward"], f"ledger_{t}")
        for t in ("exports", "target")
    )
    stream = LedgerStream(spark, f"{tmp_path}/state")
    stream.start_from(target_df)
    ingest_with_crashes(stream, raw_df, tmp_path, monkeypatch)
    stream.start_from(target_df.limit(0))
    cleaned_df = clean_ledger(raw_df).replace("", None)
    expected = upsert_in_order(target_df, cleaned_df, MERGE_KEYS, "export_no")
    assert_same_rows(stream.read(), expected.select(*POSITION_COLUMNS, *FILE_COLUMNS))


def test_engagement_stream_matches_batch_summary(spark, folders, tmp_path, monkeypatch):
    raw_df = read_dataset(spark, folders["awkward"], "posts")
    stream = EngagementStream(spark, f"{tmp_path}/state")
    ingest_with_crashes(stream, raw_df, tmp_path, monkeypatch)
    in_window_df = posts.posts_in_window(
        posts.parse_posts(raw_df.filter("feed = 'page_posts'"))
    )
    assert_same_rows(stream.read(), posts.page_summary(in_window_df, "date"))


def test_admissions_stream_matches_batch_kpis(spark, folders, tmp_path, monkeypatch):
    raw_df = read_dataset(spark, folders["awkward"], "admissions")
    stream = AdmissionsStream(spark, f"{tmp_path}/state")
    ingest_with_crashes(stream, raw_df, tmp_path, monkeypatch)
    measures_df = cards.aggregate_measures(
        standardize_admissions(clean_admissions(raw_df)), "medical_condition"
    )
    assert_same_rows(stream.read(), cards.derive_kpis(measures_df))


def test_late_duplicate_that_sorts_first_updates_admission_condition(spark, tmp_path):
    stream = AdmissionsStream(spark, f"{tmp_path}/state")
    assert collect_rows(stream.read()) == []
    for raw_condition, expected_condition in [
        ("anémia", "Anémia"),
        ("ANEMIA", "Anemia"),
        ("Anémia", "Anemia"),
    ]:
        ingest_batch(
            stream,
            [{"medical_condition": raw_condition, "billing_amount": -5.0}],
            tmp_path,
        )
        assert collect_rows(stream.read()) == [(expected_condition, 1, 5.0, None, 0.0)]


def test_late_failed_page_invalidates_subsequent_pages(spark, tmp_path):
    def make_page(request_id, page_no, body):
        return (request_id, "contacts", None, page_no, datetime(2026, 3, page_no), body)

    # Synthetic API responses.
    success_body = '{"data": [{}, {}]}'
    error_body = '{"data": [{}], "error": {"message": "slow down"}}'
    stream = FeedStatusStream(spark, f"{tmp_path}/state")
    unaffected_status = (9, 1, 1, None, 0, 0, datetime(2026, 3, 1))

    ingest_batch(
        stream,
        [
            make_page(1, 1, success_body),
            make_page(1, 4, success_body),
            make_page(9, 1, "<html>"),
        ],
        tmp_path,
    )
    assert_same_rows(
        stream.read(),
        [(1, 2, None, None, 2, 4, datetime(2026, 3, 4)), unaffected_status],
    )
    ingest_batch(
        stream, [make_page(1, 2, error_body), make_page(1, 1, success_body)], tmp_path
    )
    ingest_batch(stream, [], tmp_path)
    assert_same_rows(
        stream.read(),
        [(1, 3, 2, "slow down", 1, 2, datetime(2026, 3, 4)), unaffected_status],
    )


def test_feed_status_stream_matches_batch_aggregation(
    spark, folders, tmp_path, monkeypatch
):
    raw_df = read_dataset(spark, folders["awkward"], "feed_responses")
    monkeypatch.setattr(feed_status, "REQUEST_ID_BITS", 7)
    stream = FeedStatusStream(spark, f"{tmp_path}/state")
    ingest_with_crashes(stream, raw_df, tmp_path, monkeypatch)
    item_count = F.coalesce(F.array_size("items"), F.lit(0))
    pages = (
        read_response_pages(raw_df)
        .parsed.withColumn("items", item_count)
        .drop("landing")
        .distinct()
    )
    expected = feed_status.aggregate_request_status(pages).select(
        *stream.read().columns
    )
    assert_same_rows(stream.read(), expected)


def test_order_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def make_order(line_id, row_id):
        return dict(
            line_id=line_id, row_id=row_id, order_id="o", customer_id="c", sales=1.0
        )

    stream = StoreOrdersStream(spark, f"{tmp_path}/state")
    next_partition_row_id = 1 << store_orders.ROW_ID_BITS
    ingest_batch(
        stream,
        [make_order(5, 1), make_order(6, 2), make_order(7, next_partition_row_id)],
        tmp_path,
    )
    unaffected_files = list(tmp_path.glob("state/orders/*=1/*.parquet"))
    ingest_batch(stream, [make_order(3, 1), make_order(9, 2)], tmp_path)
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    stored_df = spark.read.parquet(f"{tmp_path}/state/orders").select(
        "line_id", "row_id"
    )
    assert_same_rows(stored_df, [(3, 1), (6, 2), (7, next_partition_row_id)])


def test_admissions_batch_prunes_unaffected_month_partitions(spark, tmp_path):
    january, march = ({"date_of_admission": day} for day in ("1/2/2024", "3/2/2024"))
    stream = AdmissionsStream(spark, f"{tmp_path}/state")
    ingest_batch(stream, [january, march, {}], tmp_path)
    # Corrupt the January and null-date partitions so that reading either would fail.
    for month in (202401, 0):
        (file,) = tmp_path.glob(f"state/survivors/*={month}/*/*.parquet")
        file.write_text("spoiled")
    ingest_batch(stream, [march, march | {"age": 40}], tmp_path)
    assert stream.read().first().total_admissions == 4
