"""Identity resolution for leads and accounts that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.filters import filter_not_null, filter_not_deleted
from funnelworks.operators.graphs import connected_components
from funnelworks.operators.joins import join_dimension


def identity_clusters(touches: DataFrame, parties: DataFrame) -> DataFrame:
    """Return each entity id with its cluster id (the smallest member id) and cluster size.

    Ids are linked if they appear on the same non-deleted touch or share an organization. Each party is linked to
    the smallest party id in its organization, which connects them without generating all pairs.
    """
    touch_edges = filter_not_deleted(touches).selectExpr(
        "coalesce(lead_id, account_id) AS a", "coalesce(account_id, lead_id) AS b"
    )
    anchors = (
        filter_not_null(parties, "org_id")
        .groupBy("org_id")
        .agg(F.min("party_id").alias("anchor"))
    )
    org_edges = join_dimension(parties, anchors, ["org_id"]).selectExpr(
        "party_id AS a", "coalesce(anchor, party_id) AS b"
    )
    components = connected_components(
        filter_not_null(touch_edges, "a").union(org_edges)
    )
    return components.selectExpr(
        "node AS entity_id", "component AS cluster_id", "size AS cluster_size"
    )
