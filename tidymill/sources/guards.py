"""Safety checks that prevent an overwrite from deleting anything except previous output."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tidymill.sources.partitions import PARTITION
from tidymill.sources.storage import list_names, path_exists, qualify_path

# Name prefixes of the files that Spark's writers and committers create in an output folder.
_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if the output path equals, contains or is nested under the source path."""
    source_prefix, output_prefix = (
        qualify_path(spark, path) + "/" for path in (source, output)
    )
    if source_prefix.startswith(output_prefix) or output_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"output {output} overlaps its input {source}")


def require_only_spark_output(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than files from a previous Spark write."""
    for name in list_names(spark, path):
        if not name.startswith((*_OUTPUT_PREFIXES, f"{PARTITION}=")):
            raise FileExistsError(f"{path} holds {name!r}, which is not earlier output")


def require_safe_overwrite(df: DataFrame, path: str) -> None:
    """Raise if ``path`` contains files not written by Spark, or any input files of ``df``.

    Spark clears the folder before running the query, so either would be permanently lost.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        return
    require_only_spark_output(spark, path)
    output_uri = urlsplit(qualify_path(spark, path))
    for input_uri in map(urlsplit, df.inputFiles()):
        if input_uri.netloc == output_uri.netloc and unquote(input_uri.path).startswith(
            output_uri.path + "/"
        ):
            raise ValueError(f"cannot replace {path} while reading from it")
