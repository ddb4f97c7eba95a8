"""Predict the probability of an abnormal test result from features known at admission.

The model is a scorecard. The points for each feature value are its weight of evidence: the log-odds
of an abnormal result for that value minus the overall log-odds. A profile (a combination of feature
values) is scored by adding its points to the overall log-odds. Training needs only counts, so it is
single-pass and deterministic, and a clinician can interpret the scorecard line by line.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.numbers import round_half_even
from tidymill.operators.filters import filter_in, drop_if_any_null
from tidymill.operators.joins import lookup_join
from tidymill.plans.admissions.cards import ABNORMAL
from tidymill.plans.admissions.cleaning import VALID_AGE_RANGE
from tidymill.plans.admissions.reports import OUTCOMES
from tidymill.sources.storage import materialize

FEATURE_COLUMNS = ("age", "gender", "medical_condition", "admission_type")
AGE_BAND_YEARS = 5
# Smoothing pseudo-count at the base rate, which shrinks the points of rare values toward zero.
PRIOR_PATIENTS = 30
RISK_DECIMALS = 4


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _unpivot_features(profiles_df: DataFrame) -> DataFrame:
    """Unpivot each profile to one ``trait, value`` row per feature; invalid ages become null."""
    age_band = F.floor(F.col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS
    features = {name: F.col(name) for name in FEATURE_COLUMNS}
    features["age"] = F.when(~VALID_AGE_RANGE.violated(), age_band)
    feature_structs = [
        F.struct(F.lit(name).alias("trait"), value.cast("string").alias("value"))
        for name, value in features.items()
    ]
    return profiles_df.select("*", F.inline(F.array(*feature_structs)))


def _fit_scorecard(train_df: DataFrame, base_rate: Column) -> DataFrame:
    """Return ``trait, value, points``. Points are integer millionths, so sums are order-independent."""
    smoothed_rate = (F.sum("abnormal_count") + base_rate * PRIOR_PATIENTS) / (
        F.sum("total_patients") + PRIOR_PATIENTS
    )
    points = F.rint((_log_odds(smoothed_rate) - _log_odds(base_rate)) * 1e6).cast(
        "bigint"
    )
    return (
        _unpivot_features(train_df)
        .groupBy("trait", "value")
        .agg(points.alias("points"))
    )


def predict_abnormal_risk(admissions: DataFrame, held_out_from: date) -> DataFrame:
    """Train on admissions before ``held_out_from`` and predict ``risk`` for each held-out profile.

    The output includes each profile's observed ``total_patients`` and ``abnormal_count``. Unseen
    feature values score zero points; the risk is null only if there is no training data.
    """
    is_held_out = (F.col("date_of_admission") >= F.lit(held_out_from)).alias("held_out")
    counts_df = (
        filter_in(admissions, "test_results", OUTCOMES)
        .groupBy(is_held_out, *FEATURE_COLUMNS)
        .agg(
            F.count("*").alias("total_patients"),
            F.count_if(F.col("test_results") == ABNORMAL).alias("abnormal_count"),
        )
    )
    profiles_df = drop_if_any_null(
        materialize(counts_df, "risk-profiles"), ["held_out"]
    )
    train_df = profiles_df.filter(~F.col("held_out"))
    base_rate_row = train_df.agg(
        (F.sum("abnormal_count") + 0.5) / (F.sum("total_patients") + 1)
    ).first()
    base_rate = F.lit(base_rate_row[0]).cast("double")

    scored_df = lookup_join(
        _unpivot_features(profiles_df.filter("held_out")),
        _fit_scorecard(train_df, base_rate),
        ["trait", "value"],
    )
    log_odds = _log_odds(base_rate) + F.coalesce(F.sum("points"), F.lit(0)) / 1e6
    risk = round_half_even(1 / (1 + F.exp(-log_odds)), RISK_DECIMALS)
    return scored_df.groupBy(*FEATURE_COLUMNS, "total_patients", "abnormal_count").agg(
        risk.alias("risk")
    )


def compute_auc(predictions_df: DataFrame) -> DataFrame:
    """Compute ROC ``auc`` with abnormal results as the positive class; ties count as half.

    Risks are rounded to four decimal places, so the unpartitioned window has at most 10,001 rows.
    """
    class_counts_df = (
        drop_if_any_null(predictions_df, ["risk"])
        .groupBy("risk")
        .agg(
            F.sum("abnormal_count").cast("double").alias("abnormal"),
            F.sum(F.col("total_patients") - F.col("abnormal_count")).alias("others"),
        )
    )
    negatives_below = F.sum("others").over(Window.orderBy("risk")) - F.col("others") / 2
    concordant_df = class_counts_df.withColumn(
        "wins", F.col("abnormal") * negatives_below
    )
    return concordant_df.agg(
        F.try_divide(F.sum("wins"), F.sum("abnormal") * F.sum("others")).alias("auc")
    )
