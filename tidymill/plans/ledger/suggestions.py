"""Suggest categories for uncategorized ledger lines that cleaning would otherwise drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.operators.classifier import train_classifier
from tidymill.operators.filters import drop_if_all_null
from tidymill.plans.ledger.cleaning import (
    TRANSACTION_COLUMNS,
    parse_lines,
    normalize_text_columns,
)


def line_features() -> Column:
    """Build feature tokens from a line's payee, type, account, amount bucket and memo words."""
    amount = F.col("amount")
    # Bucket amounts on a signed log2 scale.
    amount_bucket = (F.signum(amount) * F.ceil(F.log2(F.abs(amount) + 1))).try_cast(
        "int"
    )
    features = {
        "name": F.col("name"),
        "type": F.col("transaction_type"),
        "account": F.lower("item_split_account"),
        "amount": amount_bucket.cast("string"),
    }
    field_tokens = F.array(
        *[F.concat(F.lit(f"{tag}="), value) for tag, value in features.items()]
    )
    memo = F.lower(F.coalesce("memo_description", F.lit("")))
    memo_tokens = F.regexp_extract_all(memo, F.lit(r"\p{L}+"), 0)
    return F.array_except(
        F.concat(field_tokens, memo_tokens), F.array(F.lit(None).cast("string"))
    )


def clean_transaction_lines(raw: DataFrame) -> DataFrame:
    """Apply the standard cleaning, but keep lines that are only missing a category."""
    return normalize_text_columns(
        drop_if_all_null(parse_lines(raw), TRANSACTION_COLUMNS)
    )


def suggest_categories(raw: DataFrame) -> DataFrame:
    """Suggest a category for every uncategorized line and for all lines in the latest export.

    The latest export is held out of training, so its ``actual_category`` can be used to measure
    accuracy. Suggestions go in a separate column and never overwrite a booked category.
    """
    lines = clean_transaction_lines(raw)
    latest_export_no = raw.agg(F.max("export_no")).first()[0]
    is_training = F.col("category").isNotNull() & (
        F.col("export_no") < F.lit(latest_export_no)
    )
    model = train_classifier(
        lines.filter(is_training), line_features(), F.col("category")
    )
    scoring_lines = lines.filter(~is_training).withColumnRenamed(
        "category", "actual_category"
    )
    suggestions = model.predict(
        scoring_lines, ["line_id", "export_no", "actual_category"], line_features()
    )
    return suggestions.withColumnRenamed("label", "suggested_category")


def suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the held-out line count and the prediction accuracy on those lines."""
    correct_count = F.count_if(F.col("suggested_category") == F.col("actual_category"))
    held_out_count = F.count("actual_category")
    return suggestions.agg(
        held_out_count.alias("held_out_lines"),
        F.try_divide(correct_count, held_out_count).alias("accuracy"),
    )
