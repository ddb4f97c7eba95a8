"""Incrementally update dashboard KPIs per medical condition from deduplicated admissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions.dates import parse_date_format
from tidymill.functions.folding import fold_text
from tidymill.operators.dedup import copy_key, dedup_keep_first
from tidymill.operators.merge import union_with_source
from tidymill.plans.admissions import cards
from tidymill.plans.admissions.cleaning import (
    ADMISSIONS_SCHEMA,
    repair_admissions,
    standardize_admissions,
)
from tidymill.sources.partitions import (
    PARTITION,
    month_partition,
    collect_partition_values,
)
from tidymill.streaming.base import FileStream

_SURVIVORS_SCHEMA = f"{ADMISSIONS_SCHEMA}, copy_key binary, month bigint"
_AGGREGATES_SCHEMA = (
    "medical_condition string, admissions bigint, billed bigint, billing double, stays bigint, "
    "stay_days bigint, abnormal bigint"
)


def _find_superseded_records(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """For each shared dedup key, return the existing survivor or new row, whichever sorts last."""
    row = F.struct(*incoming_df.columns)
    duplicate_pairs = existing_df.select("copy_key", row.alias("earlier")).join(
        incoming_df.select("copy_key", row.alias("arrived")), "copy_key"
    )
    superseded_row = F.greatest(F.min("earlier"), F.min("arrived"))
    return (
        duplicate_pairs.groupBy("copy_key")
        .agg(superseded_row.alias("row"))
        .select("row.*")
    )


class AdmissionsStream(FileStream):
    """Maintain deduplicated admissions (``survivors``) and the KPI aggregates (``tallies``).

    A late duplicate can sort before the current survivor and, if its accents differ, belong to
    another condition. Each batch therefore adds its own survivors to the aggregates and, for keys
    already seen, retracts whichever of the two records sorts last. Unaffected admissions are never
    re-aggregated.

    Duplicates share an admission month, so survivors are partitioned by month. A batch reads only
    the keys in its own months, and reads full rows only from files that contain a matching key.
    """

    schema = ADMISSIONS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.survivors = self.log("survivors", _SURVIVORS_SCHEMA, F.col("month"))
        self.tallies = self.table(
            "tallies", _AGGREGATES_SCHEMA, F.lit(0).cast("bigint")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        month = month_partition(
            parse_date_format(fold_text(F.col("date_of_admission")))
        )
        return df.withColumns({"copy_key": copy_key(df), "month": month})

    def condense(self, batch: DataFrame) -> DataFrame:
        return dedup_keep_first(batch, ["copy_key"], batch.columns)

    def _possible_rivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier batches' survivors from files that share a dedup key with this batch."""
        existing_df = self.survivors.read(
            collect_partition_values(batch, F.col("month"))
        )
        folder_key = F.concat_ws("/", PARTITION, "batch_id")
        batch_keys = batch.select("copy_key")
        matched_df = existing_df.filter(F.col("batch_id") < batch_id).join(
            batch_keys, "copy_key", "left_semi"
        )
        return existing_df.filter(
            folder_key.isin(collect_partition_values(matched_df, folder_key))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def compute_updated_aggregates() -> tuple[DataFrame, list[int]]:
            superseded_df = _find_superseded_records(
                self._possible_rivals(batch, batch_id), batch
            )
            weighted_df = union_with_source({1: batch, -1: superseded_df}, "weight")
            admissions = standardize_admissions(repair_admissions(weighted_df))
            delta_df = cards.aggregate_measures(
                admissions, "medical_condition", weight=F.col("weight")
            )
            return cards.merge_aggregates(
                self.tallies.read().unionByName(delta_df), "medical_condition"
            ), [0]

        self.tallies.update(batch_id, compute_updated_aggregates)
        self.survivors.append(batch, batch_id)

    def read(self) -> DataFrame:
        return cards.derive_kpis(self.tallies.read().filter(F.col("admissions") > 0))
