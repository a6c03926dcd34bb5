"""Exact similarity join for the edges that an LSH forest leaves unresolved in its dense regions.

A dense region is usually either one large cluster of near-duplicates, already connected through their neighbours, or
dissimilar texts that share a passage. Prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008) prunes both cases in linear time. Only the remaining candidates are compared in full, in tiles of
bounded size, and only against texts in other components.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagpost.llm.minhash import Similarity
from flagpost.llm.staging import materialize
from flagpost.operators.graph import connected_components, min_reachable_nodes
from flagpost.operators.layout import lookup

# A tile compares two blocks. These are the approximate shingle count and maximum text count per block.
BLOCK_SHINGLES = 1 << 19
BLOCK_TEXTS = 1 << 10

_COLUMNS_AT_ONCE = 2048

# Shingles found in at most one in this many of a tile's texts are cheaper to count pairwise than by matrix product.
_RARE_ONE_IN = 64


def _build_candidate_edges(
    members: DataFrame, similarity: Similarity, within: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)``, one per bucket member, that connect any two similar members of different components.

    With shingles ordered rarest first, the overlap of two sets is at most the number of shingles remaining (``left``)
    in either one from their first common shingle on. This prunes each set to a short prefix, and the smaller set of
    a pair to an even shorter one.
    """
    bucket_keys = [*within, "shingle"]
    postings_df = members.select(
        "node", "component", "size", *within, F.explode("shingles").alias("shingle")
    )
    shared_df = lookup(
        postings_df,
        postings_df.groupBy(*bucket_keys).count().filter("count > 1"),
        bucket_keys,
    )
    remaining = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    size = F.col("size")
    prefixes_df = materialize(
        shared_df.withColumn("left", remaining).filter(
            similarity.links(F.col("left"), size, F.col("left"))
        )
    )
    has_smaller_set = F.bool_or(similarity.links(F.col("left"), size, size))
    is_unresolved = has_smaller_set & (F.min("component") < F.max("component"))
    buckets_df = prefixes_df.groupBy(*bucket_keys).agg(
        F.min("node").alias("b"), is_unresolved.alias("open")
    )
    return materialize(
        lookup(prefixes_df, buckets_df.filter("open"), bucket_keys)
        .select(F.col("node").alias("a"), "b")
        .distinct()
    )


def _tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each member of a candidate cluster (``crowd``) to every tile ``(low, high)`` that includes its block.

    The largest component is assigned to the last blocks, which are not compared with each other.
    """
    weight = F.sum(F.greatest("size", F.lit(block_shingles // BLOCK_TEXTS))).alias(
        "weight"
    )
    layout_df = (
        members.groupBy("crowd", "component")
        .agg(weight)
        .groupBy("crowd")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("largest"),
            F.ceil(F.max("weight") / block_shingles).alias("settled"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "strays"
            ),
        )
    )
    block = F.expr(
        "if(component = largest, strays + pmod(hash(node), settled), pmod(hash(node), strays))"
    )
    return (
        lookup(members, layout_df, ["crowd"])
        .withColumn("block", block)
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, if(component = largest, strays, strays + settled) - 1))"
            ),
        )
        .selectExpr(
            "crowd",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "component",
            "shingles",
        )
    )


def _count_pairwise_overlaps(
    set_ids: np.ndarray, codes: np.ndarray, size: int
) -> np.ndarray:
    """Count the codes shared by each pair of ``size`` sets, at a cost of one step per co-occurrence."""
    order = np.argsort(codes)
    set_ids = set_ids[order]
    codes = np.append(codes[order], -1)
    overlaps = np.zeros(size * size, np.int32)
    indices = np.arange(len(set_ids))
    gap = 1
    while len(indices := indices[codes[indices] == codes[indices + gap]]):
        np.add.at(
            overlaps, set_ids[indices] * size + set_ids[indices + gap], np.int32(1)
        )
        gap += 1
    return overlaps.reshape(size, size) + overlaps.reshape(size, size).T


def _count_common_shingles(sets: pa.Array) -> np.ndarray:
    """Return the intersection size for every pair of different sets."""
    set_ids = pc.list_parent_indices(sets).to_numpy()
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_frequent = np.bincount(codes) > max(len(sets) // _RARE_ONE_IN, 1)
    overlaps = _count_pairwise_overlaps(
        set_ids[~is_frequent[codes]], codes[~is_frequent[codes]], len(sets)
    )
    set_ids = set_ids[is_frequent[codes]]
    columns = (np.cumsum(is_frequent) - 1)[codes[is_frequent[codes]]]
    for start in range(0, is_frequent.sum(), _COLUMNS_AT_ONCE):
        in_batch = (columns >= start) & (columns < start + _COLUMNS_AT_ONCE)
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_AT_ONCE, is_frequent.sum() - start)), np.float32
        )
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def find_remaining_edges(
    members: DataFrame,
    similarity: Similarity,
    block_shingles: int = BLOCK_SHINGLES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return edges ``(a, b)`` that connect components wherever two of their members meet the similarity threshold.

    Each member has a ``node``, its current ``component``, its ``shingles`` and their count as ``size``. Matches are
    searched for only among members with equal values in the ``within`` columns.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = tile["shingles"].combine_chunks()
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        components, codes = np.unique(tile["component"].to_numpy(), return_inverse=True)
        adjacency = np.zeros((len(components), len(components)), bool)
        for code, size, overlaps in zip(codes, sizes, _count_common_shingles(sets)):
            adjacency[
                code, codes[similarity.links(overlaps.astype(np.int64), size, sizes)]
            ] = True
        roots = components[
            min_reachable_nodes(len(components), *np.nonzero(np.triu(adjacency, 1)))
        ]
        return pa.table(
            {"a": components[roots != components], "b": roots[roots != components]}
        )

    candidate_edges_df = _build_candidate_edges(members, similarity, within)
    if candidate_edges_df.isEmpty():
        return candidate_edges_df
    clusters_df = materialize(
        members.join(
            connected_components(candidate_edges_df).toDF("node", "crowd"), "node"
        )
    )
    return (
        _tiles(clusters_df, block_shingles)
        .groupBy("crowd", "low", "high")
        .applyInArrow(find_tile_edges, "a long, b long")
    )
