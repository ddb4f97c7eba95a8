"""Upsert cleaned ledger lines into the warehouse table, replacing whole transactions.

Every load goes through :mod:`tidymill.sources.staging`, so it is safe to rerun after an
interruption at any point. A folder-backed ledger is partitioned by month, and a load rewrites only
the affected partitions.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import utc_literal
from tidymill.operators.columns import (
    add_missing_columns,
    cast_to_schema,
    drop_columns,
    nullify_empty_strings,
    select_columns,
)
from tidymill.operators.filters import filter_in
from tidymill.operators.merge import (
    date_span_label,
    rows_to_update,
    add_batch_metadata,
    upsert,
    compute_upsert_counts,
    upsert_in_order,
)
from tidymill.plans.ledger.cleaning import FILE_COLUMNS, POSITION_COLUMNS
from tidymill.sources import staging
from tidymill.sources.partitions import (
    PARTITION,
    month_partition,
    collect_partition_values,
)
from tidymill.sources.storage import COMPACT, ScratchTables
from tidymill.sources.tables import Table, read_or_empty

log = logging.getLogger(__name__)

MERGE_KEYS = ("num",)
LINE_SCHEMA = (
    "category string, transaction_date date, transaction_type string, num string, name string, "
    "territory string, class_full_name string, memo_description string, "
    "item_split_account string, amount double, balance double"
)
TARGET_SCHEMA = f"{LINE_SCHEMA}, export_date string, run_timestamp timestamp_ntz"


def ledger_month() -> Column:
    """Return the month partition expression for ledger lines."""
    return month_partition(F.col("transaction_date"))


def find_affected_months(
    ledger: DataFrame, batch: DataFrame, keys: Sequence[str] = MERGE_KEYS
) -> list[int]:
    """List the months in which a batch inserts or replaces lines, reading only keys and dates."""
    required_columns = list(dict.fromkeys([*keys, "transaction_date"]))
    replaced = rows_to_update(select_columns(ledger, required_columns), batch, keys)
    return collect_partition_values(
        replaced.unionByName(select_columns(batch, required_columns)), ledger_month()
    )


def _prepare_batch(
    lines: DataFrame, keys: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Align lines to the ledger columns, with extra columns last and empty strings set to null.

    File position columns are dropped unless listed in ``carried``. The merge key columns must
    already exist: filling them with nulls would replace every target row with a null key.
    """
    lines = drop_columns(lines, set(POSITION_COLUMNS) - set(carried))
    aligned = add_missing_columns(
        lines, [name for name in FILE_COLUMNS if name not in keys]
    )
    column_order = list(dict.fromkeys([*FILE_COLUMNS, *lines.columns]))
    return nullify_empty_strings(select_columns(aligned, column_order))


def _stage_upsert(
    batch: DataFrame,
    target: Table,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    export_numbers: Sequence[int] = (),
) -> staging.StagedLoad:
    """Apply ``merge_fn`` to the month partitions affected by the batch and stage the result.

    The whole table is rewritten if it is not yet partitioned or the batch adds a column.
    """
    current = read_or_empty(target, TARGET_SCHEMA)
    months = None
    if target.is_partitioned() and set(batch.columns) <= {
        *current.columns,
        *POSITION_COLUMNS,
    }:
        months = find_affected_months(current, batch, keys)
        current = target.read(partitions=months)
    merged = merge_fn(current).withColumn(PARTITION, ledger_month())
    return staging.stage_load(merged, target, export_numbers, months)


def load_ledger(
    lines: DataFrame,
    target: Table,
    run_time: datetime,
    keys: Sequence[str] = MERGE_KEYS,
) -> dict[str, int]:
    """Add batch metadata to cleaned lines, upsert them as one batch and return the upsert counts.

    String columns are cast to the target schema. New columns are added to the table, and columns
    missing from the batch are null in its rows. A missing target is created, while an unreadable
    one fails the load. An empty batch is a no-op on an existing table. ``lines`` is evaluated once.
    """
    staging.recover_pending_load(target)
    current = read_or_empty(target, TARGET_SCHEMA)
    with ScratchTables(target.spark, **COMPACT) as scratch:
        batch = scratch.store(
            cast_to_schema(_prepare_batch(lines, keys), current.schema), "ledger-batch"
        )
        counts = compute_upsert_counts(current, batch, keys).first().asDict()
        log.info("loading into %s: %s", target, counts)
        if counts["batch_rows"] or not target.exists():
            updates = add_batch_metadata(batch, "transaction_date", run_time)
            staged_load = _stage_upsert(
                updates, target, keys, lambda df: upsert(df, updates, keys)
            )
            staging.publish_load(staged_load, target)
    return counts


def find_pending_exports(lines: DataFrame, target: Table) -> dict[int, str | None]:
    """Map each export not yet loaded into the target to its date span, oldest export first."""
    loaded = staging.get_loaded_batches(target)
    pending_lines = lines.filter(~F.col("export_no").isin(*loaded))
    date_spans = pending_lines.groupBy("export_no").agg(
        date_span_label(F.col("transaction_date"))
    )
    pending = dict(sorted(date_spans.collect()))
    if pending and loaded and min(pending) < max(loaded):
        raise ValueError(
            f"export {min(pending)} is older than the loaded export {max(loaded)} "
            "and would replace newer transactions"
        )
    return pending


def stage_exports(
    lines: DataFrame,
    date_spans: Mapping[int, str | None],
    target: Table,
    run_time: datetime,
) -> staging.StagedLoad:
    """Stage a single load equivalent to upserting the exports in ``date_spans`` sequentially."""
    span_by_export = F.map_from_arrays(
        F.lit(list(date_spans)), F.lit(list(date_spans.values()))
    )
    metadata_columns = {
        "export_date": span_by_export[F.col("export_no")].cast("string"),
        "run_timestamp": utc_literal(run_time),
    }
    current = read_or_empty(target, TARGET_SCHEMA)
    prepared = _prepare_batch(
        filter_in(lines, "export_no", date_spans), MERGE_KEYS, carried=["export_no"]
    )
    batches = cast_to_schema(prepared.withColumns(metadata_columns), current.schema)

    def upsert_batches(df: DataFrame) -> DataFrame:
        return upsert_in_order(df, batches, MERGE_KEYS, "export_no").drop("export_no")

    return _stage_upsert(batches, target, MERGE_KEYS, upsert_batches, list(date_spans))


def replay_exports(
    lines: DataFrame, target: Table, run_time: datetime, exports_per_load: int = 50
) -> list[int]:
    """Load the pending exports from cleaned ``lines`` and return their export numbers.

    Each transaction takes its lines from the latest export that contains it, so multiple exports
    can share one table rewrite. ``exports_per_load`` trades off the number of rewrites against the
    work lost on interruption. An incomplete load from an earlier run is recovered first.

    ``lines`` is read several times, so it should be materialized to avoid recomputation.
    """
    staging.recover_pending_load(target)
    pending = list(find_pending_exports(lines, target).items())
    for start in range(0, len(pending), exports_per_load):
        date_spans = dict(pending[start : start + exports_per_load])
        staging.publish_load(stage_exports(lines, date_spans, target, run_time), target)
        log.info("loaded exports %s into %s", list(date_spans), target)
    return [export_no for export_no, _ in pending]
