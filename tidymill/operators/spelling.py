"""Fuzzy matching of names at edit distance one, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.folding import plain_lower
from tidymill.functions.text import strip_text
from tidymill.operators.columns import column
from tidymill.operators.components import with_component
from tidymill.operators.joins import lookup_join
from tidymill.operators.shares import count_by
from tidymill.sources.storage import materialize


def _key(text: Column) -> Column:
    """Hash long strings so that shuffle size is linear rather than quadratic in their length."""
    return F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256))


def _build_one_edit_edges(names_df: DataFrame, min_length: int) -> DataFrame:
    """Build edges between the keys of names that are one insertion, deletion or substitution apart.

    Each name is indexed by itself and by every single-character deletion variant (``stem``). Names
    with the same variant and deletion position differ by a substitution, and each differs from the
    variant itself by a deletion. One edge per index entry is enough to keep them all connected.

    At most (variant length + 1) x (alphabet size) names can produce a variant, so the window
    partitions are bounded regardless of the number of names.
    """
    name = F.col("name")
    key = F.col("key")
    position = F.col("cut")
    variant = F.concat(F.left(name, position - 1), F.substr(name, position + 1))
    variants_df = (
        names_df.filter(F.length(name) >= min_length)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(name))))
        .select(key, position, _key(variant).alias("stem"))
    )
    exact_match = F.when(
        F.min(position).over(Window.partitionBy("stem")) == 0, F.col("stem")
    )
    neighbor = F.coalesce(
        exact_match, F.min(key).over(Window.partitionBy("stem", "cut"))
    )
    return variants_df.select(key, neighbor.alias("partner")).filter(
        key != F.col("partner")
    )


def cluster_spellings(
    df: DataFrame, column_name: str, min_length: int = 6
) -> DataFrame:
    """Cluster a column's spelling variants into ``name, mentions, canonical_name, cluster_size``.

    Names are trimmed, lowercased and stripped of accents. Those with at least ``min_length``
    characters are linked transitively by single edits; shorter ones cause too many false matches.
    The canonical name is the most frequent in its cluster, with ties going to the smallest name.
    """
    normalized_df = df.select(
        plain_lower(strip_text(column(column_name))).alias("name")
    )
    counts_df = count_by(normalized_df, "name", name="mentions").filter(
        F.col("name") != ""
    )
    names_df = materialize(counts_df.withColumn("key", _key(F.col("name"))), "names")
    members_df = with_component(
        names_df, "key", _build_one_edit_edges(names_df, min_length)
    ).drop("key")
    clusters_df = members_df.groupBy("component").agg(
        F.min(F.struct(-F.col("mentions"), "name"))
        .getField("name")
        .alias("canonical_name"),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(members_df, clusters_df, ["component"], "inner").drop(
        "component"
    )
