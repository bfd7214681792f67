"""Users linked by shared client IPs: connected components.

Users and IPs form a graph with one edge for each distinct (uid, ip).  A group's id is its smallest uid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.operators.components import connected_components


def shared_ip_user_groups(events: DataFrame) -> DataFrame:
    """``uid``, ``group_id`` and ``group_size`` for every user; one without an IP is a group of its own."""
    users = events.select("uid").where(F.col("uid").isNotNull()).distinct()
    # The first character tells users from IPs and sorts users first.
    edges = events.where(F.col("ip").isNotNull()).select(
        F.concat(F.lit("0"), "uid").alias("user"), F.concat(F.lit("1"), "ip").alias("address")
    )
    found = connected_components(edges, "user", "address").where(F.startswith("node", F.lit("0")))
    groups = found.select(F.substr("node", F.lit(2)).alias("uid"), F.substr("component", F.lit(2)).alias("label"))
    labels = users.join(groups, "uid", "left").withColumn("label", F.coalesce("label", "uid"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("uid", F.col("label").alias("group_id"), "group_size")


def flagged_group_spread(groups: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per group holding a flagged user: its size, flagged users and their share."""
    flagged = anomalies.select("uid").distinct()
    hit = groups.join(flagged, "uid")
    per_group = hit.groupBy("group_id").agg(
        F.first("group_size").alias("users"), F.count(F.lit(1)).alias("flagged_users")
    )
    return per_group.withColumn("flagged_share", F.col("flagged_users").cast("double") / F.col("users").cast("double"))
