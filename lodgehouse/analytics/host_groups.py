"""Group host accounts that are linked by listing ownership transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.operators.components import find_connected_components
from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize


def find_linked_host_groups(listing_rows: DataFrame) -> DataFrame:
    """Return each host with its group's id (the smallest host id), host count and listing count.

    ``listing_rows`` must contain all typed rows, including superseded ones, because snapshots do
    not track ownership. Each host of a listing gets one edge to the listing's smallest host id
    (its ``anchor``), which yields the same connected components as linking every pair.
    """
    owners = listing_rows.select("listing_id", "host_id").dropna().distinct()
    anchors = owners.groupBy("listing_id").agg(F.min("host_id").alias("anchor"))
    edges = (
        lookup(owners, anchors, ["listing_id"], "inner")
        .groupBy("host_id", "anchor")
        .count()
    )
    edges = materialize(edges, "host-links")

    components = find_connected_components(
        edges, "host_id", "anchor"
    ).withColumnRenamed("node", "host_id")
    # Attribute each listing to its anchor host to avoid double counting.
    hosts = edges.groupBy("host_id").agg(
        F.expr("sum(if(host_id = anchor, count, 0)) AS anchored")
    )
    members = hosts.join(components, "host_id", "left").selectExpr(
        "host_id", "coalesce(root, host_id) AS group_id", "anchored"
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_hosts"), F.sum("anchored").alias("group_listings")
    )
    return lookup(members, group_sizes, ["group_id"]).drop("anchored")
