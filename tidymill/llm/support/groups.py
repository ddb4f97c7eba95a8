"""Assign ids to connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.operators.components import connected_components
from tidymill.operators.joins import lookup_join


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Return ``node, component_id`` for each node in a two-column edge list.

    ``component_id`` is the minimum node id in the node's connected component.
    """
    components = connected_components(edges)
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return lookup_join(components, component_ids, ["component"]).select(
        "node", "component_id"
    )
