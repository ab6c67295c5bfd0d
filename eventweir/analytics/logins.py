"""Detection of attack patterns in login attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from eventweir.operators.components import connected_components
from eventweir.operators.patterns import match_repeated
from eventweir.plans.skew import join_lookup
from eventweir.storage import materialize

FAILURE_EVENT_TYPE = "fail"
CONSECUTIVE_FAILURE_THRESHOLD = 3


def is_failure() -> Column:
    return col("event_type") == FAILURE_EVENT_TYPE


def find_consecutive_failures(
    logins: DataFrame, num_failures: int = CONSECUTIVE_FAILURE_THRESHOLD
) -> DataFrame:
    """Return ``user_id`` and ``events`` for each match of ``num_failures`` consecutive failures in event-time order."""
    attempts = logins.select("seq", "user_id", "event_type", "ts").dropna(
        subset="user_id"
    )
    return match_repeated(attempts, ["user_id"], is_failure(), num_failures)


def find_failure_rings(logins: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by failed logins from shared IP addresses.

    Returns one row per ``user_id`` with ``ring_id`` (the ring's smallest user id) and the ring's user and IP counts.
    """
    user_ips = logins.where(is_failure()).select("user_id", "ip").dropna().distinct()
    # Represent each IP by its smallest user id, so n users sharing an IP produce n edges instead of n squared.
    ip_owners = user_ips.groupBy("ip").agg(F.min("user_id").alias("owner"))
    edges = materialize(
        join_lookup(user_ips, ip_owners, ["ip"])
        .groupBy("user_id", "owner")
        .agg(count("*").alias("ips"))
    )
    components = connected_components(
        edges.where("user_id != owner").selectExpr("user_id AS a", "owner AS b")
    )
    members = (
        edges.groupBy("user_id")
        .agg(expr("sum(if(user_id = owner, ips, 0)) AS owned_ips"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("*").alias("ring_users"),
        F.sum("owned_ips").alias("ring_ips"),
    )
    return join_lookup(members, rings, ["component"]).select(
        "user_id", "ring_id", "ring_users", "ring_ips"
    )
