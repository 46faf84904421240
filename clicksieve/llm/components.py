"""Distributed connected components for graphs of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from clicksieve.llm.skew import (
    salted_join_aggregate,
    observed_salts,
    salted_join_lookup,
)
from clicksieve.sources.scratch import Store

EDGES_PER_TASK = 500_000


def connected_components(
    pairs_df: DataFrame, checkpoint: Store, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for each non-root node.

    Alternates two steps until the graph is a set of disjoint stars, which takes a logarithmic
    number of iterations (Kiveris et al., 2014). Each task contracts its edges into stars, then
    every edge is redirected to its target's smallest neighbour.

    Args:
        pairs_df: Undirected edges as two id columns.
        checkpoint: Materialises each intermediate DataFrame to truncate its lineage.
    """
    endpoints = [
        greatest(*pairs_df.columns).alias("id"),
        least(*pairs_df.columns).alias("component"),
    ]
    edges = pairs_df.select(*endpoints).filter("id > component")
    while True:
        stars_df = checkpoint(_contract_edges(checkpoint(edges), edges_per_task))
        if _has_converged(stars_df):
            return stars_df
        parents_df = (
            stars_df.groupBy("id").agg(F.min("component")).toDF("component", "above")
        )
        joined_df = salted_join_lookup(
            stars_df, parents_df, ["component"], "id", "left"
        )
        edges = joined_df.select(
            "id", coalesce("above", "component").alias("component")
        )


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Partition edges by larger endpoint, salting skewed nodes, and contract them into stars."""
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    num_salts = ceil(count("*") / edges_per_task).alias("parts")
    skewed_df = (
        edges.groupBy("id")
        .agg(num_salts, observed_salts("component"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("component"), coalesce("parts", lit(1)))
    partitioned_df = salted_join_aggregate(
        edges, skewed_df, ["id"], "component", "left"
    ).select(
        pmod(xxhash64("id", salt), lit(num_tasks)).alias("task"), "id", "component"
    )
    return partitioned_df.groupBy("task").applyInArrow(
        _build_star_edges, "id long, component long"
    )


def _build_star_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.array([edges["id"].to_numpy(), edges["component"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (
        (edge_roots := roots[node_indices.reshape(endpoints.shape)])[0] != edge_roots[1]
    ).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    return pa.table({"id": nodes[is_leaf], "component": nodes[roots][is_leaf]})


def _has_converged(edges: DataFrame) -> bool:
    """Check that no node has multiple parent edges or is both a parent and a child."""
    endpoints_df = edges.select(
        posexplode(array("id", "component")).alias("upper", "node")
    )
    roles_df = endpoints_df.groupBy("node").agg(
        (F.sum(1 - col("upper")) + F.max("upper")).alias("roles")
    )
    return roles_df.filter("roles > 1").count() == 0
