"""Community detection on a bipartite member-item graph, without building a member-to-member projection.

The algorithm maximises bipartite modularity (Barber, Phys. Rev. E 76, 2007) by label propagation: members and items
alternately adopt the best neighbouring community, with a merge step in between (Liu and Murata, 2010). Edge weights
are compared with their expected values under the null model, so a popular item does not collapse all communities.

The edges are partitioned and cached once per side. Each sweep joins the labels to the cached edges and shuffles one
narrow row per edge in each direction.
"""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagpost.functions.ordering import first_by
from flagpost.operators.layout import Salting, lookup, lookup_dimensions, rows_per_key
from flagpost.session import cached, written

_INTEGER_DECIMAL = "decimal(38, 0)"


def _index_nodes(edges: DataFrame, side: str) -> DataFrame:
    """Return the name, order-preserving numeric ID, weighted degree and edge partition count of one side's nodes."""
    num_parts = F.ceil(F.count("*") / rows_per_key(edges)).alias(f"{side}_parts")
    nodes = edges.groupBy(f"{side}_name").agg(
        F.sum("weight").alias(f"{side}_degree"), num_parts
    )
    return written(
        nodes.orderBy(f"{side}_name").withColumn(side, F.monotonically_increasing_id())
    )


@contextmanager
def _prepare_label_join(
    edges: DataFrame, side: str, tasks: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache the edges partitioned by ``side`` and yield a function that joins that side's labels to them.

    The function replaces the ``side`` column with the node's ``community`` and that community's ``volume``.
    """
    salting = Salting.measure(edges, [side])
    partitioned = (
        salting.scatter(edges)
        .repartition(tasks, *salting.join_keys)
        .sortWithinPartitions(*salting.join_keys)
    )

    def join_labels(labels: DataFrame) -> DataFrame:
        volumes = labels.groupBy("community").agg(
            F.sum(f"{side}_degree").alias("volume")
        )
        return salting.join(
            partitioned,
            lookup(labels.select(side, "community"), volumes, ["community"]),
        ).drop(side)

    with cached(partitioned):
        # Materialise the cache so the planner sees its partitioning and does not shuffle the edges again.
        partitioned.count()
        yield join_labels


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    """Sum ``weight``, grouping by all other columns."""
    return edges.groupBy(*edges.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )


def _regroup(candidates: DataFrame, side: str, total_weight: int) -> DataFrame:
    """Assign each node of one side to the candidate community with the highest modularity gain.

    ``gain`` is the node's modularity contribution, scaled by the squared total weight to make it an integer.
    """
    gain = F.col("weight").cast(_INTEGER_DECIMAL) * total_weight - F.col(
        f"{side}_degree"
    ).cast(_INTEGER_DECIMAL) * F.col("volume")
    nodes = candidates.groupBy(
        *candidates.drop("part", "community", "volume", "weight").columns
    )
    return written(
        nodes.agg(
            first_by("community", -gain, "community").alias("community"),
            F.max(gain).alias("gain"),
        )
    )


def _inter_community_weights(
    candidates: DataFrame, members: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the ``weight`` between adjacent communities ``a`` and ``b``, with the member and item volumes of each."""
    volumes = (
        members.unionByName(items, allowMissingColumns=True)
        .fillna(0, ["member_degree", "item_degree"])
        .groupBy("community")
        .agg(F.sum("member_degree"), F.sum("item_degree"))
    )
    assignments = members.selectExpr(
        "member", "explode(sequence(0, member_parts - 1)) AS part", "community AS home"
    )
    cross_edges = candidates.join(assignments, ["member", "part"]).filter(
        "home <> community"
    )
    weights = written(
        _sum_edge_weights(
            cross_edges.selectExpr(
                "least(home, community) a", "greatest(home, community) b", "weight"
            )
        )
    )
    community_edges = lookup_dimensions(
        weights,
        {end: volumes.toDF(end, f"{end}_members", f"{end}_items") for end in "ab"},
    )
    a, b = (f"{end}, {end}_members, {end}_items" for end in "ab")
    return community_edges.selectExpr(
        f"stack(2, {a}, {b}, {b}, {a}) AS ({a}, {b})", "weight"
    )


def _find_community_merges(community_edges: DataFrame, total_weight: int) -> DataFrame:
    """Map each ``community`` to its best merge target ``into``, if that target is larger and is not itself merging."""
    expected_weight = F.col("a_members") / total_weight * F.col("b_items") + F.col(
        "b_members"
    ) / total_weight * F.col("a_items")
    size_a, size_b = (
        F.struct(
            F.col(f"{end}_members") + F.col(f"{end}_items"), F.col(end).alias("id")
        )
        for end in "ab"
    )
    proposed_merges = written(
        community_edges.filter(F.col("weight") > expected_weight)
        .groupBy(F.col("a").alias("community"))
        .agg(
            F.min(
                F.struct(
                    expected_weight - F.col("weight"),
                    "b",
                    (size_b > size_a).alias("larger"),
                )
            ).alias("best")
        )
        .filter("best.larger")
        .select("community", F.col("best.b").alias("into"))
    )
    return lookup(
        proposed_merges,
        proposed_merges.select(F.col("community").alias("into")),
        ["into"],
        "anti",
    )


def sweeps(edges: DataFrame) -> Iterator[tuple[Fraction, DataFrame]]:
    """Yield the modularity and member assignments for the initial state and after each sweep, indefinitely."""
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    named_edges = edges.selectExpr(
        "member AS member_name", "item AS item_name", "weight"
    )
    nodes = {
        f"{side}_name": _index_nodes(named_edges, side) for side in ("member", "item")
    }
    edges = written(lookup_dimensions(named_edges, nodes).drop(*nodes))
    max_tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(edges.count() // rows_per_key(edges) + 2, max_tasks)

    def resolve_names(members: DataFrame) -> DataFrame:
        names = nodes["item_name"].selectExpr("item AS community", "item_name")
        joined = lookup(
            members.select("member", "community"), names, ["community"]
        ).join(nodes["member_name"], "member")
        return joined.selectExpr("member_name AS member", "item_name AS community")

    items = nodes["item_name"].selectExpr("item", "item_degree", "item AS community")
    with (
        _prepare_label_join(
            edges["item", "member", "member_degree", "member_parts", "weight"],
            "item",
            tasks,
        ) as join_item_labels,
        _prepare_label_join(
            edges["member", "item", "item_degree", "weight"], "member", tasks
        ) as join_member_labels,
    ):
        while True:
            # Salt high-degree members across tasks. The cached rows feed both member assignment and community merging.
            salted = join_item_labels(items).withColumn(
                "part", F.pmod(F.hash("community"), "member_parts")
            )
            with cached(
                _sum_edge_weights(salted.repartition(tasks, "member", "part"))
            ) as candidates:
                members = _regroup(candidates, "member", total_weight)
                yield Fraction(
                    int(members.agg(F.sum("gain")).first()[0] or 0), total_weight**2
                ), resolve_names(members)
                merged = lookup(
                    members,
                    _find_community_merges(
                        _inter_community_weights(candidates, members, items),
                        total_weight,
                    ),
                    ["community"],
                    "left",
                )
            members = written(
                merged.selectExpr(
                    "member",
                    "member_degree",
                    "coalesce(`into`, community) AS community",
                )
            )
            items = _regroup(
                _sum_edge_weights(join_member_labels(members)), "item", total_weight
            )


def bipartite_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``member`` a ``community``, named after an item, from distinct edges ``(member, item, weight)``.

    Iterates until modularity stops improving. ``edges`` is read several times, so it should be materialised.
    Weights must be integers so that their sums, and therefore the assignments, do not depend on row order.
    """
    with closing(sweeps(edges)) as results:
        return next(
            members
            for (score, members), (next_score, _) in pairwise(results)
            if next_score <= score
        )
