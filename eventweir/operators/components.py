"""Connected components of a graph. Each iteration is materialized to shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from eventweir.plans.skew import join_lookup
from eventweir.storage import materialize_as_table, temporary_table

# A contracted graph with at most this many edges is solved in a single task.
MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with a representative node as its ``component``.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours. This shrinks
    any graph by a constant factor, so the number of iterations is logarithmic in its size, regardless of its
    diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Intermediate tables are deleted; only the result remains in shared storage.
    """
    with ExitStack() as stack:
        components = _compute_components(
            edges, max_local_edges, lambda df: stack.enter_context(temporary_table(df))
        )
        return materialize_as_table(components)


def _compute_components(
    edges: DataFrame, max_local_edges: int, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    mappings = []
    while True:
        mappings.append(persist(_find_min_neighbours(edges, seed=len(mappings))))
        edges = persist(_contract_edges(edges, mappings[-1]))
        edge_count = edges.count()
        if edge_count <= max_local_edges:
            break
    if edge_count:
        mappings.append(
            edges.coalesce(1).mapInArrow(_compute_local_components, mappings[-1].schema)
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping,
            persist(components).toDF("component", "final"),
            ["component"],
            "left",
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed = [
        struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("node"))
        for name in "ab"
    ]
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed).alias("lowest")
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints with their components, then drop self-loops and duplicates."""
    relabelled = join_lookup(
        join_lookup(edges, mapping.toDF("a", "x"), ["a"]), mapping.toDF("b", "y"), ["b"]
    )
    return (
        relabelled.where("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    endpoints = (
        pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    parent = np.arange(len(endpoints.dictionary))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    yield pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(parent)}
    )
