"""Run NumPy and Arrow code in Spark tasks, on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tidymill
from tidymill.llm.kernels.arrays import lengths_to_offsets, find_runs
from tidymill.sources.storage import (
    join_path,
    qualify_path,
    create_scratch_folder,
    write_bytes,
)

# Bytes of text a task processes at a time, as working arrays are many times larger than the text.
SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object] | pa.RecordBatch

_applications_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    package_dir = Path(tidymill.__file__).parent
    # If the package is not a directory, it was loaded from an archive that Spark distributes.
    if sc.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = join_path(create_scratch_folder(spark, "library"), "tidymill.zip")
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(qualify_path(spark, path))
    _applications_with_library.add(sc.applicationId)


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema.names).cast(
        schema
    )


def map_batches(
    df: DataFrame,
    function: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``function`` to each partition and cast the named columns it yields to ``schema``."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield _as_batch(columns, arrow_schema)

    ship_library(df.sparkSession)
    return df.mapInArrow(map_partition, spark_schema)


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice of rows, sized by its ``text`` column, to any number of output rows."""
    return map_batches(
        df, lambda batches: map(function, slice_batches(batches)), schema
    )


def per_row(
    spark: SparkSession,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> Column:
    """Compute one struct per row from named inputs, in slices sized by the first input column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    sizing_column = next(iter(inputs))

    def run(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in slice_batches(
            map(pa.RecordBatch.from_struct_array, structs), sizing_column
        ):
            yield _as_batch(function(rows), arrow_schema).to_struct_array()

    ship_library(spark)
    input_struct = F.struct(*(value.alias(name) for name, value in inputs.items()))
    return F.arrow_udf(run, spark_schema)(input_struct)


def slice_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into slices with at most ``SLICE_BYTES`` of ``column``, plus one full row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, length in zip(
            *find_runs(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
        ):
            yield batch.slice(start, length)


def coalesce_batches(batches: Iterable[pa.RecordBatch], rows: int) -> Batches:
    """Concatenate batches until each has at least ``rows`` rows; the last may have fewer."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= rows:
            block = pa.concat_batches(buffer)
            buffer = []
            buffered_rows = 0
            yield block
    if buffered_rows:
        yield pa.concat_batches(buffer)


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _groups(batches: Batches, keys: Sequence[str]) -> Batches:
    buffer, current_key = [], None
    for batch in batches:
        key_columns = numbers(batch, *keys)
        for start, length in zip(*find_runs(*key_columns)):
            key = tuple(values[start] for values in key_columns)
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, length))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``function`` to each group. Keys must be non-null, and callers must bound group size.

    Groups take far longer to process than their size suggests, so the partition count is set
    explicitly to stop AQE from coalescing partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    return map_batches(
        grouped, lambda batches: map(function, _groups(batches, keys)), schema
    )
