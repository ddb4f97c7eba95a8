"""Read accounting exports from CSV files."""

import logging
import re
from collections.abc import Collection
from itertools import pairwise
from pathlib import PurePosixPath
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidymill.operators.columns import cast_to_schema, select_columns
from tidymill.plans.ledger.cleaning import (
    FILE_COLUMNS,
    POSITION_COLUMNS,
    REQUIRED_COLUMNS,
)
from tidymill.sources.csv_files import read_csv_strings
from tidymill.sources.positions import (
    natural_order,
    skip_files,
    list_source_files,
    with_source_order,
)
from tidymill.sources.storage import COMPACT, materialize

log = logging.getLogger(__name__)


def _parse_export_number(name: str) -> int | None:
    """Concatenate a file name's digit groups into an integer, zero-padding each to two digits."""
    groups = re.findall("[0-9]+", name.partition(".csv")[0])
    number = int("".join(group.zfill(2) for group in groups)) if groups else None
    if groups and number >= 2**63:
        raise ValueError(f"the number in the name {name!r} does not fit 64 bits")
    return number


def assign_export_numbers(files: list[str], require_numbers: bool = False) -> list[int]:
    """Return the export number for each file.

    The number is parsed from the file name, so ``ledger-2025-3.csv`` is export 202503. Spark part
    files in one folder form a single export and use the folder name. Numbers that conflict with
    the natural sort order of the names raise ``ValueError``, since an older export could overwrite
    a newer one. If the names do not yield unique numbers, exports are numbered sequentially in name
    order. These numbers shift as files are added or removed; ``require_numbers`` raises instead.
    """
    paths = [PurePosixPath(unquote(file)) for file in files]
    names = [
        path.parent.name if re.match(r"part-\d+-", path.name) else path.name
        for path in paths
    ]
    numbers = {name: _parse_export_number(name) for name in names}
    if len(set(numbers.values()) - {None}) < len(numbers):
        if require_numbers:
            raise ValueError(
                "every export needs its own number in its name, like ledger-07.csv"
            )
        sequential_numbers = {name: number for number, name in enumerate(numbers, 1)}
        return [sequential_numbers[name] for name in names]
    for earlier, later in pairwise(sorted(numbers, key=natural_order)):
        if numbers[earlier] > numbers[later]:
            raise ValueError(
                f"{earlier} comes before {later} by name, but after it by number"
            )
    return [numbers[name] for name in names]


def read_exports(
    spark: SparkSession,
    path: str,
    require_numbers: bool = False,
    skip: Collection[int] = (),
) -> DataFrame:
    """Read export files as string columns, adding ``line_id`` and ``export_no``.

    Existing values are preserved if the files have both columns, as this package's outputs do.
    Missing optional columns are logged and omitted. Files for the exports in ``skip`` are not
    read; the rest are parsed once and materialized in scratch space.
    """
    raw_df = read_csv_strings(spark, path, REQUIRED_COLUMNS)
    optional_columns = [name for name in FILE_COLUMNS if name not in REQUIRED_COLUMNS]
    missing_columns = [name for name in optional_columns if name not in raw_df.columns]
    if missing_columns:
        log.warning(
            "%s lacks the columns %s; skipping them", path, ", ".join(missing_columns)
        )
    if set(POSITION_COLUMNS) <= set(raw_df.columns):
        df = cast_to_schema(raw_df, "line_id bigint, export_no bigint")
        df = df.filter(~df.export_no.isin(*skip))
    else:
        files = list_source_files(raw_df)
        numbers = assign_export_numbers(files, require_numbers)
        pruned_df = skip_files(
            raw_df, [file for file, n in zip(files, numbers) if n in skip]
        )
        df = with_source_order(
            pruned_df, per_file={"export_no": pa.array(numbers, pa.int64())}
        )
    output_columns = list(dict.fromkeys([*POSITION_COLUMNS, *raw_df.columns]))
    return materialize(select_columns(df, output_columns), "ledger-lines", **COMPACT)
