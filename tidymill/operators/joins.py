"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.operators.columns import column
from tidymill.operators.filters import all_of
from tidymill.operators.skew import compute_salt_buckets

_SALT_TYPES = (
    "int",
    "bigint",
    "double",
    "string",
    "date",
    "timestamp",
    "timestamp_ntz",
)
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MARK_WORDS = 1 << 19


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key, using null-safe equality.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Join keys must have the same
    types on both sides. Spark broadcasts the lookup table if it is small enough. In case it is
    not, hot keys are salted and their lookup rows are replicated once per salt value.

    The salt hashes a row's primitive columns, which splits a key held in one partition, and its
    partition ID, which spreads exact duplicates. It is deterministic across task retries.
    """
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if any(row_types[key] != lookup_types[key] for key in keys):
        raise ValueError(f"keys {list(keys)} must have the same types on both sides")
    salt_buckets = compute_salt_buckets(rows, [column(key) for key in keys])
    if salt_buckets is not None:
        hash_cols = [
            column(col_name) for col_name, dtype in rows.dtypes if dtype in _SALT_TYPES
        ]
        rows = rows.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *hash_cols), salt_buckets)
        )
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        column(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    joined_df = rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how)
    return joined_df.drop("_salt", *key_aliases.values())


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and possible matches without shuffling them.

    Each key in ``lookup_df`` sets one bit in a broadcast, single-hash Bloom filter. Only rows whose
    bit is set need a :func:`lookup_join`. Saturation adds false positives, never false negatives.
    Join keys must have the same types on both sides, and ``rows`` is scanned once per output.
    """
    dtypes = dict(rows.dtypes)
    # Equal values of other types, such as collated strings, may hash differently.
    key_hash = F.xxhash64(
        F.lit(0), *[column(key) for key in keys if dtypes[key] in _SALT_TYPES]
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(MARK_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_marks")
    )
    probed_df = rows.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_marks", F.lit(0)).bitwiseAND(mask) != 0
    unmatched_df = probed_df.filter(~might_match)
    candidates_df = probed_df.filter(might_match)
    return unmatched_df.drop(*bloom_df.columns), candidates_df.drop(*bloom_df.columns)


def join_parent(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    keep_orphans: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join each child row to its parent on ``key`` and any additional join keys in ``within``.

    Orphans (children with a null or unmatched key) are dropped by default. With ``keep_orphans``,
    they are kept with null parent columns.
    """
    valid_parents = parents.filter(column(key).isNotNull())
    return lookup_join(
        children, valid_parents, [key, *within], "left" if keep_orphans else "inner"
    )
