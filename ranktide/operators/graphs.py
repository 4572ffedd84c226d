"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor costs at most one
iteration. High-degree nodes need no special handling: their incoming values are partially aggregated before the
shuffle, and skewed join partitions are split.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize, scratch_folder


def connected_components(
    edges: DataFrame, folder: SharedPath | None = None
) -> DataFrame:
    """Assign a ``component`` to each ``node`` of an undirected graph with edges between integer IDs ``a`` and ``b``.

    Each step contracts every node into the lowest-hashed node among itself and its neighbours, using a new seed,
    until no edges remain. This takes a logarithmic number of steps even on a long chain (Boegeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020). Alternate steps order by ID instead, which collapses a
    star centred on its smallest ID in one step. The result is materialized, under ``folder`` if given.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch:
        edges = materialize(edges.select("a", "b"), scratch)
        contractions = []
        for step in count():
            contractions.append(
                materialize(_choose_representatives(edges, step), scratch)
            )
            edges = materialize(_contract_edges(edges, contractions[-1]), scratch)
            if edges.isEmpty():
                break
        components = contractions.pop()
        for contraction in reversed(contractions):
            merge_mapping = components.select(
                col("node").alias("component"), col("component").alias("merged_into")
            )
            components = contraction.join(merge_mapping, "component", "left").select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        return materialize(components, folder)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run weighted PageRank for exactly ``iterations`` steps and return the ``rank`` of each ``node``.

    Edges have ``source``, ``target`` and ``weight`` columns. Ranks sum to 1. The rank of a dangling node (one with
    no outgoing edges) is distributed uniformly across all nodes.
    """
    with scratch_folder(nodes.sparkSession, "page-rank") as scratch:
        out_weights = materialize(
            edges.groupBy("source").agg(F.sum("weight").alias("outgoing")), scratch
        )
        transitions = edges.join(out_weights, "source").select(
            col("source").alias("node"),
            "target",
            (col("weight") / col("outgoing")).alias("share"),
        )
        transitions = materialize(transitions, scratch)
        nodes = nodes.join(out_weights, col("node") == col("source"), "left")
        nodes = materialize(
            nodes.select("node", col("outgoing").isNull().alias("dangling")), scratch
        )
        num_nodes = max(nodes.count(), 1)

        ranks = nodes.withColumn("rank", lit(1 / num_nodes))
        for _ in range(iterations):
            contributions = transitions.join(ranks, "node").select(
                col("target").alias("node"),
                (col("rank") * col("share")).alias("received"),
            )
            dangling_mass = ranks.agg(
                F.sum(when(col("dangling"), col("rank")).otherwise(0.0))
            ).scalar()
            totals = (
                nodes.withColumn("received", lit(0.0))
                .unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("dangling").alias("dangling"),
                    F.sum("received").alias("received"),
                )
            )
            rank = (1 - damping) / num_nodes + damping * (
                col("received") + dangling_mass / num_nodes
            )
            ranks = materialize(
                totals.select("node", "dangling", rank.alias("rank")), scratch
            )
        return materialize(ranks.select("node", "rank"))


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    priorities = {
        endpoint: xxhash64(lit(step), endpoint) if step % 2 else lit(0)
        for endpoint in "ab"
    }
    min_endpoint = least(
        *(
            struct(priority.alias("lot"), col(endpoint).alias("id"))
            for endpoint, priority in priorities.items()
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("candidate")
    )
    return candidates.groupBy("node").agg(F.min("candidate")["id"].alias("component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        endpoint_mapping = representatives.toDF(endpoint, f"new_{endpoint}")
        edges = edges.join(endpoint_mapping, endpoint)
    crossing_edges = edges.where(col("new_a") != col("new_b"))
    return crossing_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
