"""Identity resolution for store customers who registered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.aggregates import exact_sum
from tidymill.operators.components import build_shared_key_edges, with_component
from tidymill.operators.joins import lookup_join
from tidymill.sources.storage import materialize

_MATCH_KEYS = ["customer_name", "postal_code"]


def resolve_customer_identities(store_orders: DataFrame) -> DataFrame:
    """Group customer IDs into connected components linked by a shared name and postal code.

    Returns each ``customer_id`` with its group's smallest ID as ``master_id``, plus the group's
    size and total sales. Records with a missing name or postal code create no edges.
    """
    total_sales = exact_sum(F.col("sales"))
    addresses = materialize(
        store_orders.groupBy("customer_id", *_MATCH_KEYS).agg(
            total_sales.alias("sales")
        ),
        "addresses",
    )
    valid_addresses = addresses.filter(
        (F.col("customer_name") != "") & (F.col("postal_code") != "0")
    )
    edges = build_shared_key_edges(valid_addresses, "customer_id", _MATCH_KEYS)
    customers = addresses.groupBy("customer_id").agg(total_sales.alias("sales"))
    members = with_component(customers, "customer_id", edges)
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("master_id"),
        F.count("*").alias("group_size"),
        total_sales.alias("group_sales"),
    )
    return lookup_join(members.drop("sales"), groups, ["component"], "inner").drop(
        "component"
    )
