"""Clean, deduplicate and count the account's contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.text import fill_text, split_person_name
from tidymill.operators.columns import transform_columns
from tidymill.operators.dedup import dedup_keep_first
from tidymill.operators.shares import count_metric
from tidymill.plans.social.responses import ITEM_KEY


def parse_contacts(raw: DataFrame) -> DataFrame:
    """Trim IDs and names, replacing nulls with empty strings."""
    return transform_columns(raw, ["friend_id", "name"], fill_text)


def contact_list(parsed: DataFrame) -> DataFrame:
    """Deduplicate contacts by ID, keeping the first record, and add first and last names.

    Flat-file records are ordered by ``line_id``; API response records by request, page and item.
    All records without an ID are treated as a single contact.
    """
    order_columns = ["line_id"] if "line_id" in parsed.columns else ITEM_KEY
    first_name, last_name = split_person_name(F.col("name"))
    return dedup_keep_first(parsed, ["friend_id"], order_columns).select(
        "friend_id",
        "name",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
    )


def contacts_summary(contacts: DataFrame) -> DataFrame:
    """Return a single row with the contact count."""
    return count_metric(contacts, "Total Friends")
