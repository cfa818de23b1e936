"""Identity resolution: cluster user IDs into people or households."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.plans.components import connected_components
from footfall.plans.lineage import materialise


def build_identity_clusters(events: DataFrame) -> DataFrame:
    """Assign each user to a cluster of users transitively connected by shared clients.

    Events need not be validated. The cluster ID is the minimum user ID in the cluster. Each
    client's users are linked to its minimum user ID (``owner``), so the edge count is linear
    rather than quadratic in the number of users per client.
    """
    distinct_pairs = (
        events.filter("user_id IS NOT NULL").select("user_id", "agent_id").distinct()
    )
    user_clients = materialise(distinct_pairs, "usage")
    clients = user_clients.filter("agent_id IS NOT NULL")
    owners = materialise(
        clients.groupBy("agent_id").agg(*columns(owner="min(user_id)")), "owners"
    )
    edges = clients.join(owners, "agent_id").selectExpr("user_id AS a", "owner AS b")
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    members = (
        user_clients.selectExpr("user_id", "0 AS owned")
        .unionByName(owners.selectExpr("owner AS user_id", "1 AS owned"))
        .groupBy("user_id")
        .agg(*columns(owned="sum(owned)"))
        .join(components, "user_id", "left")
        .selectExpr("user_id", "owned", "coalesce(component, user_id) AS component")
    )
    cluster_aggs = columns(
        cluster_id="min(user_id)", cluster_users="count(*)", cluster_agents="sum(owned)"
    )
    clusters = materialise(members.groupBy("component").agg(*cluster_aggs), "clusters")
    return members.join(clusters, "component").drop("component", "owned")
