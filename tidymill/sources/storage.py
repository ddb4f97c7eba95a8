"""Helpers for Hadoop-compatible file systems and scratch storage shared across the cluster."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidymill.session import session_settings

log = logging.getLogger(__name__)

# Write options for temporary table copies: high compression, small row groups for parallel reads.
COMPACT = {"compression": "zstd", "parquet.block.size": str(8 << 20)}

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Scratch folders created by this process. These are the only paths the library ever deletes.
_own_folders: set[str] = set()


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def join_path(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def sibling_path(path: str, suffix: str) -> str:
    """Return ``<path>_<suffix>``, for auxiliary output written next to a job's main output."""
    return f"{path.rstrip('/')}_{suffix}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    return _resolve_path(spark, path)[1].toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. File system errors are propagated."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the content of a small file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine gets a temporary folder when none is set.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tidymill-"))
    return context.getCheckpointDir()


def create_unique_folder(spark: SparkSession, stem: str) -> str:
    """Create an empty folder ``<stem>-<uuid>`` that is retained if the application fails."""
    path = f"{stem}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    _own_folders.add(path)
    return path


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    path = create_unique_folder(
        spark, join_path(get_shared_folder(spark), f"tidymill-{purpose}")
    )
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def discard_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder created by this process; for any other path, only log a warning."""
    if path not in _own_folders:
        log.warning("%s was made by an earlier run and is no longer needed", path)
        return
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)
    _own_folders.discard(path)


def materialize(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that tolerates executor loss, and gives downstream steps
    column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, purpose)
    df.write.options(**options).parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Context manager for the intermediate tables of a multi-step job, deleted on exit.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak disk usage
    depends on the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, **options: str) -> None:
        self._spark = spark
        self._options = options
        self._folders: list[str] = []

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *exc_info) -> None:
        for folder in self._folders:
            discard_scratch(self._spark, folder)

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize a DataFrame for use within the ``with`` block."""
        self._folders.append(create_scratch_folder(self._spark, purpose))
        return self._write(df, self._folders[-1])

    def result(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize a DataFrame that stays available until the application exits."""
        return self._write(df, create_scratch_folder(self._spark, purpose))

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with session_settings(self._spark, _FREE_SHUFFLE_FILES):
            df.write.options(**self._options).parquet(path, mode="append")
        return self._spark.read.schema(df.schema).parquet(path)
