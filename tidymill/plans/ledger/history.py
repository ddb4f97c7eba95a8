"""Transaction version history for auditing rows overwritten by later loads.

A *version* is the set of rows sharing a transaction number in the opening ledger or in one export.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymill.operators.columns import nullify_empty_strings
from tidymill.operators.filters import delete_where
from tidymill.operators.joins import lookup_join
from tidymill.operators.merge import union_by_name
from tidymill.plans.ledger.cleaning import FILE_COLUMNS, POSITION_COLUMNS

_VERSION_KEYS = ["num", "export_no"]


def build_version_history(opening_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Union the opening ledger with the cleaned export rows and add version columns.

    ``version_no`` starts at 1 for each transaction, and ``replaced_by`` is the superseding export.
    The window sorts only one row per version, so large transactions do not skew its partitions.
    """
    loaded_df = nullify_empty_strings(
        cleaned_df.select(*POSITION_COLUMNS, *FILE_COLUMNS)
    )
    combined_df = union_by_name([loaded_df, opening_df.select(*FILE_COLUMNS)])
    version_window = Window.partitionBy("num").orderBy(F.asc_nulls_first("export_no"))
    version_columns = {
        "version_no": F.row_number().over(version_window),
        "replaced_by": F.lead("export_no").over(version_window),
    }
    return lookup_join(
        combined_df,
        combined_df.select(*_VERSION_KEYS).distinct().withColumns(version_columns),
        _VERSION_KEYS,
    )


def ledger_as_of(history_df: DataFrame, export_no: int) -> DataFrame:
    """Return a snapshot of the ledger after loading exports up to and including ``export_no``."""
    is_not_current = (F.col("export_no") > export_no) | (
        F.col("replaced_by") <= export_no
    )
    return delete_where(history_df, is_not_current).drop("version_no", "replaced_by")
