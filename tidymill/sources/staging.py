"""Crash-recoverable overwrite of a table with rows derived from that same table.

Rows are first written to a staging table next to the target. A journal table, ``<name>_loads``,
then records the staging path, the partitions to replace and the batches included. Only then is
the target overwritten, the load marked as published and the staging table dropped:

* a failure before the first journal entry leaves the target unchanged;
* after a later failure, :func:`recover_pending_load` retries the overwrite from the staging table.

Plain Parquet has no transactions, so this assumes one writer at a time, and readers can see a
partial table while it is being overwritten.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.sources.guards import require_only_spark_output
from tidymill.sources.storage import COMPACT, discard_scratch, create_unique_folder
from tidymill.sources.tables import FolderTable, Table

log = logging.getLogger(__name__)

_JOURNAL_SCHEMA = "number int, staging string, batches array<bigint>, partitions array<bigint>, published boolean"


@dataclass(frozen=True, order=True)
class StagedLoad:
    """A sequentially numbered load that replaces the given ``partitions`` or the whole table."""

    number: int
    staging: str
    batches: tuple[int, ...] = ()
    partitions: tuple[int, ...] | None = None


def _get_journal_table(target: Table) -> Table:
    return target.sibling("_loads")


def _note(target: Table, load: StagedLoad, published: bool) -> None:
    entry = target.spark.range(1, numPartitions=1).select(
        F.lit(load.number).alias("number"),
        F.lit(load.staging).alias("staging"),
        F.lit(list(load.batches)).cast("array<bigint>").alias("batches"),
        F.lit(load.partitions and list(load.partitions))
        .cast("array<bigint>")
        .alias("partitions"),
        F.lit(published).alias("published"),
    )
    _get_journal_table(target).append(entry)


def _read_journal(target: Table) -> tuple[set[StagedLoad], set[StagedLoad]]:
    """Return the staged and published loads. Only two small rows per load are collected."""
    journal = _get_journal_table(target)
    staged, published = set(), set()
    for entry in journal.read(_JOURNAL_SCHEMA).collect() if journal.exists() else []:
        partitions = entry.partitions and tuple(entry.partitions)
        load = StagedLoad(entry.number, entry.staging, tuple(entry.batches), partitions)
        (published if entry.published else staged).add(load)
    return staged, published


def _next_load_number(published: set[StagedLoad]) -> int:
    return max((load.number for load in published), default=0) + 1


def stage_load(
    rows: DataFrame,
    target: Table,
    batch_ids: Sequence[int] = (),
    partitions: Sequence[int] | None = None,
) -> StagedLoad:
    """Stage replacement rows for ``target``, or some of its partitions, without modifying it."""
    if isinstance(target, FolderTable):
        require_only_spark_output(target.spark, target.path)
    _, published = _read_journal(target)
    staging_path = create_unique_folder(target.spark, f"{target.location()}_staging")
    try:
        FolderTable(target.spark, staging_path).append(rows, **COMPACT)
    except Exception:
        discard_scratch(target.spark, staging_path)
        raise
    partitions = partitions and tuple(partitions)
    load = StagedLoad(
        _next_load_number(published), staging_path, tuple(batch_ids), partitions
    )
    _note(target, load, published=False)
    return load


def publish_load(load: StagedLoad, target: Table) -> None:
    """Overwrite the target from the staging table, which is dropped only on success."""
    target.refill(target.spark.read.parquet(load.staging), load.partitions)
    _note(target, load, published=True)
    discard_scratch(target.spark, load.staging)


def _find_pending_load(target: Table) -> StagedLoad | None:
    """Find the next load to publish, ignoring stale loads whose number is already published."""
    staged, published = _read_journal(target)
    next_number = _next_load_number(published)
    return min((load for load in staged if load.number == next_number), default=None)


def recover_pending_load(target: Table) -> None:
    """Complete an interrupted load. Call this before reading the target for a new load."""
    if load := _find_pending_load(target):
        log.warning("restoring %s from the staging table of an unfinished load", target)
        publish_load(load, target)


def require_no_pending_load(target: Table) -> None:
    """Raise if the target has a pending load, which may have left it partially overwritten."""
    if _find_pending_load(target):
        raise ValueError(
            f"a load into {target} has not finished; let it, or run it again"
        )


def get_loaded_batches(target: Table) -> set[int]:
    """Return the IDs of all batches published to the target."""
    _, published = _read_journal(target)
    if published and not target.exists():
        raise ValueError(
            f"{target} is gone; drop {_get_journal_table(target)} to load it from the start"
        )
    return {batch_id for load in published for batch_id in load.batches}


def replace_table(
    rows: DataFrame, target: Table, batch_ids: Sequence[int] = ()
) -> None:
    """Create or overwrite ``target``; ``rows`` may be derived from the target itself."""
    publish_load(stage_load(rows, target, batch_ids), target)
