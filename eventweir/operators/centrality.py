"""PageRank over weighted edges.

A node's score is the rank it receives through incoming edges plus a uniform share of the remaining rank. A virtual
node with a null ID tracks that share on behalf of all nodes: it has all of their edges, and rank sent along any edge
is deducted from it. Each iteration then needs one join and one sum, with no global total to collect and redistribute.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, isnull, lit, when

from eventweir.operators.routing import union_by_name
from eventweir.plans.skew import join_lookup
from eventweir.session import parallelism, with_settings
from eventweir.storage import materialize

# A node's outgoing edges are salted into buckets of about this size. Its score is replicated to each bucket.
LINKS_PER_PART = 20_000
LINKS_PER_PARTITION = 2_000_000
# Broadcast the scores instead of shuffling them when they fit in this many bytes.
MAX_BROADCAST_BYTES = 16 << 20
ITERATIONS_PER_CHECKPOINT = 2


def page_rank(
    nodes: DataFrame,
    transitions: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank ``score`` of each non-null ``node`` in a fixed number of iterations. Scores sum to 1.

    ``transitions`` has one (``source``, ``target``) row per transition, so duplicate rows increase the edge weight.
    Dangling nodes, which have no outgoing transitions, distribute their score uniformly across all nodes.
    """
    # Add zero-weight self-loops so that nodes without incoming edges are not dropped from the aggregation.
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0 AS moves")
    all_transitions = union_by_name(transitions.withColumn("moves", lit(1)), self_loops)
    weights = materialize(
        all_transitions.groupBy("source", "target").agg(F.sum("moves").alias("moves"))
    )
    node_stats = weights.where("source = target").selectExpr(
        "count(*)", "sum(octet_length(string(source)) + 48)"
    )
    num_nodes, score_bytes = node_stats.first()
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))

    edges = materialize(_build_weighted_edges(weights, num_nodes, damping))
    use_broadcast = score_bytes <= MAX_BROADCAST_BYTES
    if not use_broadcast:
        edges = _partition_and_sort_edges(edges)
    adjusted_rank = col("amount") + when(isnull("node"), 1 / num_nodes).otherwise(0.0)
    ranks = edges.dropna(subset="parts").selectExpr(
        "target AS node", "parts", "0D AS amount"
    )
    for remaining in reversed(range(iterations)):
        ranks = _propagate_ranks(
            ranks.withColumn("amount", adjusted_rank), edges, use_broadcast
        )
        if remaining % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
    uniform_share = ranks.where("node IS NULL").select(adjusted_rank).scalar()
    return ranks.dropna(subset="node").select(
        "node", (col("amount") + uniform_share).alias("score")
    )


def _build_weighted_edges(weights: DataFrame, count: int, damping: float) -> DataFrame:
    """Compute the ``share`` of a node's rank sent from each ``outlet`` (salted source key) to each ``target``.

    Each node's self-loop also stores its number of salt buckets in ``parts``.
    """
    source_stats = weights.groupBy("source").agg(
        F.sum("moves").alias("outgoing"),
        ceil(F.count("*") / LINKS_PER_PART).cast("int").alias("parts"),
    )
    # The cube's subtotal rows are the edges to and from the virtual null node.
    edges = (
        join_lookup(weights, source_stats, ["source"])
        .cube("source", "target")
        .agg(
            expr("sum(moves / greatest(outgoing, 1)) AS share"),
            F.max("parts").alias("parts"),
        )
        .withColumn(
            "parts",
            when(isnull("source"), math.ceil(count / LINKS_PER_PART)).otherwise(
                col("parts")
            ),
        )
    )
    return edges.select(
        expr("struct(source AS node, pmod(hash(target), parts) AS part) AS outlet"),
        "target",
        (
            col("share") * when(isnull("target"), -damping / count).otherwise(damping)
        ).alias("share"),
        expr("if(source <=> target, parts, NULL) AS parts"),
    )


def _partition_and_sort_edges(edges: DataFrame) -> DataFrame:
    """Partition and sort the edges by the join key to avoid shuffling them on each iteration."""
    spark = edges.sparkSession
    num_partitions = max(parallelism(spark), edges.count() // LINKS_PER_PARTITION)
    # Disable AQE, since checkpointing an adaptive plan loses its partitioning and ordering metadata.
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(
            edges.repartition(num_partitions, "outlet").sortWithinPartitions("outlet")
        )


def _propagate_ranks(
    ranks: DataFrame, edges: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Distribute each node's rank across its outgoing edges and sum the ``amount`` received by each ``node``."""
    replicated = ranks.selectExpr(
        "node", "explode(sequence(0, parts - 1)) AS part", "amount"
    )
    salted = replicated.selectExpr("struct(node, part) AS outlet", "amount").hint(
        "broadcast" if use_broadcast else "merge"
    )
    contributions = edges.join(salted, "outlet").selectExpr(
        "target AS node", "parts", "share * amount AS amount"
    )
    return contributions.groupBy("node").agg(
        F.max("parts").alias("parts"), F.sum("amount").alias("amount")
    )
