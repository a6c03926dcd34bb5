"""Graph algorithms built on joins and aggregations.

Each iteration is materialised to shared storage, and high-degree nodes are salted.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagpost.operators.layout import Salting, lookup, lookup_dimensions, rows_per_key
from flagpost.session import cached, checkpoint_dataframe, written


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge ``(a, b)`` in both directions, keeping ``extra_cols``."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", *extra_cols)


def _build_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a target ``into`` by taking two hops to the lowest-hash neighbour, itself included."""
    min_hash_node = F.least(
        *[
            F.struct(F.xxhash64(F.lit(seed), end), F.col(end).alias("node"))
            for end in "ab"
        ]
    )
    parents = symmetrize_edges(edges).groupBy("a").agg(F.min(min_hash_node)["node"])
    return written(
        lookup(
            parents.toDF("node", "via"), parents.toDF("via", "into"), ["via"]
        ).select("node", "into")
    )


def min_reachable_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute in memory the lowest node reachable over edges ``(a, b)`` from each node in ``range(num_nodes)``."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels


def _local_connected_components(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]), sort=True)
    return pd.DataFrame(
        {
            "node": nodes,
            "component": nodes[min_reachable_nodes(len(nodes), *codes.reshape(2, -1))],
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with an arbitrary representative of its ``component``.

    Uses randomised contraction. Each round shrinks a component by a constant factor on average, so even a long chain
    takes a logarithmic number of rounds (Bögeholz, Brand and Todor, "In-database connected component analysis",
    ICDE 2020). Once the edge count is within the rows-per-key limit, a single task processes the remaining edges.
    """
    contractions = []
    while edges.count() > rows_per_key(edges):
        contractions.append(_build_contraction_map(edges, len(contractions)))
        merged = lookup_dimensions(
            edges,
            {
                "a": contractions[-1].toDF("a", "x"),
                "b": contractions[-1].toDF("b", "y"),
            },
        )
        edges = written(
            merged.where("x <> y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
            .distinct()
        )

    schema = edges.selectExpr("a AS node", "a AS component").schema
    components = written(
        edges.select("a", "b")
        .groupBy()
        .applyInPandas(_local_connected_components, schema)
    )
    for contraction in reversed(contractions):
        resolved = lookup(
            contraction, components.toDF("into", "component"), ["into"], "left"
        )
        components = resolved.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return components


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``rank`` and ``in_degree`` of each ``node`` from distinct edges ``(source, target)``.

    A rank is the sum of incoming contributions plus a ``base_rank`` shared by all nodes. The base rank accounts for
    teleportation and dangling nodes by evenly distributing the remaining mass, so that the ranks sum to 1.
    """
    edges = checkpoint_dataframe(edges)
    nodes = checkpoint_dataframe(
        edges.selectExpr("stack(2, source, true, target, false) AS (node, outgoing)")
        .groupBy("node")
        .agg(
            F.count_if("outgoing").alias("out_degree"),
            F.count_if(~F.col("outgoing")).alias("in_degree"),
        )
    )
    num_nodes = max(nodes.count(), 1)
    salting = Salting.measure(edges, ["source"])
    weights = nodes.select(
        F.col("node").alias("source"),
        F.try_divide(F.lit(damping), "out_degree").alias("share"),
    )
    weighted_edges = salting.scatter(salting.join(salting.scatter(edges), weights))

    base_rank = 1 / num_nodes
    contributions = nodes.select("node", F.lit(0.0).alias("inflow")).limit(0)
    # Partition and sort the edges once so that each iteration shuffles only the ranks.
    with cached(
        weighted_edges.repartition(*salting.join_keys).sortWithinPartitions(
            *salting.join_keys
        )
    ) as partitioned:
        for _ in range(iterations):
            contributions = checkpoint_dataframe(
                salting.join(
                    partitioned,
                    contributions.withColumnRenamed("node", "source"),
                    "left",
                )
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.sum(
                        (F.coalesce("inflow", F.lit(0.0)) + base_rank) * F.col("share")
                    ).alias("inflow")
                )
            )
            base_rank = (
                1 - (contributions.agg(F.sum("inflow")).first()[0] or 0.0)
            ) / num_nodes
    ranked = nodes.join(contributions, "node", "left")
    return ranked.select(
        "node",
        (F.coalesce("inflow", F.lit(0.0)) + base_rank).alias("rank"),
        "in_degree",
    )
