"""Users and IP addresses as a network: users who move together, and addresses near flagged users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.config import stored
from clickwatch.functions.timecols import trunc_seconds


def coordinated_users(events: DataFrame, slot_s: int = 300, shared: int = 3, similarity: float = 0.25) -> DataFrame:
    """Pairs of users who share addresses at the same times.

    A user's presence is the set of (ip, time slot) pairs with an event.  Returned are all pairs of users with at
    least ``shared`` of them in common that make up at least ``similarity`` of those of either user.

    Two users that alike share one of their rarest places already, as many as a user's set may lack in the other's
    and one more.  Only these places are matched, so crowded addresses are left alone unless a user has little
    else.  The pairs found are then counted exactly.
    """
    places = stored(
        events.where(F.col("ip").isNotNull()).select("uid", "ip", trunc_seconds(F.col("ts"), slot_s).alias("slot")).distinct(), "user-places"
    )
    crowd = places.groupBy("ip", "slot").agg(F.count("*").alias("crowd"))
    sized = places.groupBy("uid").agg(F.count("*").alias("size")).where(F.col("size") >= shared)
    # How many places of a user may count as rarest; places as crowded as the last of them count too.
    rarest = F.col("size") - F.greatest(F.lit(shared), F.ceil(F.col("size") * F.lit(similarity) - 1e-9)) + 1
    ranked = stored(places.join(crowd.where("crowd > 1"), ["ip", "slot"]).join(sized, "uid"), "shared-places")
    alone = ranked.groupBy("uid", "size", "crowd").agg(F.count("*").alias("places"))
    by_crowd = Window.partitionBy("uid").orderBy("crowd")
    within = Window.partitionBy("uid")
    lonely = F.col("size") - F.sum("places").over(within)  # places where nobody else was come first
    earlier = F.coalesce(F.sum("places").over(by_crowd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = alone.withColumn("earlier", lonely + earlier).where(F.col("earlier") < rarest).select("uid", "crowd")
    rare = stored(ranked.join(levels, ["uid", "crowd"]).select("uid", "ip", "slot", "size"), "rare-places")

    a, b = (rare.select("ip", "slot", F.col("uid").alias(f"uid_{s}"), F.col("size").alias(f"size_{s}")) for s in "ab")
    alike = (F.col("size_a") >= F.col("size_b") * similarity - 1e-9) & (F.col("size_b") >= F.col("size_a") * similarity - 1e-9)
    pairs = a.join(b, ["ip", "slot"]).where((F.col("uid_a") < F.col("uid_b")) & alike).select("uid_a", "uid_b", "size_a", "size_b").distinct()
    of = lambda s: ranked.select("ip", "slot", F.col("uid").alias(f"uid_{s}"))
    both = pairs.join(of("a"), "uid_a").join(of("b"), ["uid_b", "ip", "slot"])
    counted = both.groupBy("uid_a", "uid_b", "size_a", "size_b").agg(F.count("*").alias("shared"))
    share = F.col("shared").cast("double") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return counted.select("uid_a", "uid_b", "shared", share.alias("similarity")).where((F.col("shared") >= shared) & (F.col("similarity") >= similarity))


def ip_risk_scores(events: DataFrame, flagged: DataFrame, restart: float = 0.5, error: float = 1e-8) -> DataFrame:
    """For each address, how much suspicion flagged users spread to it over shared addresses.

    A walk moves from a user to an address and back, each time along one of the events of where it stands.  At
    every step it starts again at a flagged user with probability ``restart``.  ``score`` is the share of steps
    that it spends at the address, exact to ``error``; ``users`` and ``flagged_users`` count who used it.
    """
    edges = stored(events.where(F.col("ip").isNotNull()).groupBy("uid", "ip").agg(F.count("*").cast("double").alias("events")), "user-addresses")
    marked = flagged.select("uid").distinct()
    start = stored(edges.select("uid").distinct().join(marked, "uid", "left_semi"), "flagged-users")
    starts = start.count()
    users = edges.join(start.withColumn("flagged", F.lit(1)), "uid", "left").groupBy("ip").agg(F.count("*").alias("users"), F.count("flagged").alias("flagged_users"))
    if not starts:
        return users.select("ip", F.lit(0.0).alias("score"), "users", "flagged_users")
    total = lambda key: edges.groupBy(key).agg(F.sum("events").alias(f"{key}_events"))
    moves = edges.join(total("uid"), "uid").join(total("ip"), "ip")
    moves = stored(moves.select("uid", "ip", (F.col("events") / F.col("uid_events")).alias("there"), (F.col("events") / F.col("ip_events")).alias("back")), "walk")

    go_on, seed = 1 - restart, restart / starts
    seeds = start.select("uid", F.lit(seed).alias("share"))
    at_users, at_ips, left = seeds, None, restart
    while left > error:
        at_ips = moves.join(at_users, "uid").groupBy("ip").agg((F.sum(F.col("there") * F.col("share")) * go_on).alias("share"))
        returned = moves.join(at_ips, "ip").groupBy("uid").agg((F.sum(F.col("back") * F.col("share")) * go_on).alias("share"))
        # Written in every round, so that a lost executor costs one round.
        at_users = stored(returned.unionByName(seeds).groupBy("uid").agg(F.sum("share").alias("share")), "walk-shares")
        left *= go_on**2
    at_ips = moves.join(at_users, "uid").groupBy("ip").agg((F.sum(F.col("there") * F.col("share")) * go_on).alias("share"))
    return users.join(at_ips, "ip", "left").select("ip", F.coalesce("share", F.lit(0.0)).alias("score"), "users", "flagged_users")
