"""Label standardization, overrides and imputation. All matching ignores case and accents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.folding import fold_text, starts_with
from tidymill.functions.text import has_text
from tidymill.operators.columns import column
from tidymill.operators.filters import is_missing
from tidymill.operators.joins import lookup_join


def canonicalize_prefix(
    df: DataFrame, col_name: str, rules: Mapping[str, str]
) -> DataFrame:
    """Map values to their canonical form by prefix, using the first matching rule."""
    value = column(col_name)
    replacements = [
        F.when(starts_with(value, prefix), canonical)
        for prefix, canonical in rules.items()
    ]
    return df.withColumn(col_name, F.coalesce(*replacements, value))


def override_by_key(
    df: DataFrame, key: str, col_name: str, overrides: Mapping[str, str] | DataFrame
) -> DataFrame:
    """Set ``col_name`` on all rows whose key is in ``overrides``, replacing any existing value.

    Large sets of overrides can be passed as a DataFrame with the ``key`` and ``col_name`` columns.
    If it contains duplicate keys, the minimum value is used.
    """
    normalized_key = fold_text(column(key))
    if isinstance(overrides, DataFrame):
        lookup_df = (
            overrides.filter(column(key).isNotNull())
            .groupBy(normalized_key.alias("_folded"))
            .agg(F.min(column(col_name)).alias("_override"))
        )
        keyed_df = lookup_join(
            df.withColumn("_folded", normalized_key), lookup_df, ["_folded"]
        )
        replacements = [F.col("_override")]
    else:
        keyed_df = df.withColumn("_folded", normalized_key)
        replacements = [
            F.when(F.col("_folded") == fold_text(F.lit(override_key)), value)
            for override_key, value in overrides.items()
        ]
    return keyed_df.withColumn(
        col_name, F.coalesce(*replacements, column(col_name))
    ).drop("_folded", "_override")


def impute_with_group_mode(df: DataFrame, key: str, col_name: str) -> DataFrame:
    """Impute null or empty labels with the most frequent label among rows with the same key.

    Variants of a label are counted together under the one that sorts first; ties use the smallest
    label. Rows with a null or empty key are not imputed. ``<col_name>_filled`` flags imputed rows.
    """
    label = column(col_name)
    group_key = fold_text(column(key))
    label_counts = (
        df.filter(has_text(label) & ~is_missing(column(key)))
        .groupBy(group_key.alias("_peers"), fold_text(label).alias("_label"))
        .agg(
            F.struct((-F.count("*")).alias("fewer"), F.min(label).alias("label")).alias(
                "vote"
            )
        )
    )
    modes_df = label_counts.groupBy("_peers").agg(
        F.min("vote").getField("label").alias("_donated")
    )
    missing_df = df.filter(is_missing(label)).withColumn("_peers", group_key)
    imputed_df = lookup_join(missing_df, modes_df, ["_peers"]).drop("_peers")
    combined_df = df.filter(~is_missing(label)).unionByName(
        imputed_df, allowMissingColumns=True
    )
    mode = F.col("_donated")
    updates = {
        col_name: F.coalesce(mode, label),
        f"{col_name}_filled": mode.isNotNull(),
    }
    return combined_df.withColumns(updates).drop("_donated")
