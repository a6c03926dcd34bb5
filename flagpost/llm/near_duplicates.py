"""MinHash near-duplicate detection, using an LSH forest to generate candidates and full shingle sets to verify them.

1. Texts with identical shingle sets are deduplicated into one node, so exact duplicates add no further cost.
2. Each tree in the forest sorts the nodes by a slice of their signature. Neighbours with a long common prefix become
   candidate pairs, and denser regions require longer prefixes.
3. Only the candidates' texts are re-read, and every edge is verified against the full shingle sets.
4. Dense regions are not expanded into all pairs. Overlapping ones form a group (``family``), and
   :mod:`flagpost.llm.crowds` finds the remaining edges within each group.
5. The near-duplicate classes are the connected components of the resulting graph.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagpost.llm.batches import (
    to_binary_array,
    flat_values,
    coalesce_batches,
    iter_text_slices,
)
from flagpost.llm.crowds import find_remaining_edges
from flagpost.llm.minhash import LABEL, LSHForest, Similarity
from flagpost.llm.staging import (
    StagedTable,
    deduplicate_by_key,
    row_key,
    materialize,
    replicate_rows,
)
from flagpost.operators.graph import connected_components
from flagpost.operators.layout import (
    lookup,
    prefilter_by_keys,
    repartition_if_small,
    with_column_evaluated_once,
)

# Only a node's top candidates are verified in a dense region. The exact search of dense regions covers the rest.
DENSE_REGION_NEIGHBOURS = 3

_CHUNK_BYTES = 16 << 20


def _compute_signatures(
    texts: DataFrame, similarity: Similarity, forest: LSHForest
) -> DataFrame:
    """Compute the ``size``, ``digest``, ``signature`` and ``sketch`` of the shingle set for each ``key``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_slices(batches):
            shingles, offsets = similarity.shingle_sets(batch_texts)
            signatures = forest.signatures(shingles, offsets)
            row_offsets = np.arange(len(offsets))
            sketches = forest.sketches(signatures)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "signature": to_binary_array(
                        signatures.ravel(), row_offsets * signatures[0].size
                    ),
                    "sketch": pa.ListArray.from_arrays(
                        row_offsets * sketches.shape[1], sketches.ravel()
                    ),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return repartition_if_small(texts).mapInArrow(
        hash_batches,
        f"key {key_type}, size long, digest binary, signature binary, sketch array<long>",
    )


def _find_candidate_pairs(
    nodes: DataFrame, similarity: Similarity, forest: LSHForest
) -> DataFrame:
    """Return distinct pairs ``a >= b``, flagging whether any or all of their occurrences were in dense regions."""
    min_depth = forest.least_depth(similarity.threshold)
    path_bytes = (1 + forest.depth) * LABEL.itemsize

    def pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, _CHUNK_BYTES):
            keys = flat_values(chunk["path"], LABEL)[0].reshape(len(chunk), -1)
            node_ids = chunk["node"].to_numpy()
            left, right, is_dense = forest.neighbours(keys, min_depth)
            endpoints = node_ids[left], node_ids[right]
            yield pa.record_batch(
                {
                    "a": np.maximum(*endpoints),
                    "b": np.minimum(*endpoints),
                    "crowded": is_dense,
                }
            )

    trees = nodes.select(
        "node",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree"),
    )
    paths = trees.select(
        "node",
        F.substring("signature", F.col("tree") * path_bytes + 1, path_bytes).alias(
            "path"
        ),
    )
    # Break ties by hash so that nodes with equal paths get different neighbours in each tree.
    sort_keys = ["path", F.hash("path", "node")]
    sorted_paths = paths.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    pairs = sorted_paths.mapInArrow(pair_neighbours, "a long, b long, crowded boolean")
    return pairs.groupBy("a", "b").agg(
        F.bool_or("crowded").alias("any_crowd"),
        F.bool_and("crowded").alias("only_crowds"),
    )


def _join_endpoints(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` onto both endpoints. The forest bounds each node's degree, so the join keys are not skewed."""
    for endpoint in "ab":
        pairs = pairs.join(
            nodes.select("node", *columns).toDF(
                endpoint, *(f"{name}_{endpoint}" for name in columns)
            ),
            endpoint,
        )
    return pairs


def _prune_candidates(
    candidates: DataFrame, nodes: DataFrame, similarity: Similarity, forest: LSHForest
) -> DataFrame:
    """Filter candidate pairs by set size and sketch Hamming distance."""
    sizes = F.col("size_a"), F.col("size_b")
    hamming_distance = F.expr(
        "aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)"
    )
    rank_window = Window.partitionBy("a", "only_crowds").orderBy("differing", "b")
    return (
        _join_endpoints(candidates.filter("a <> b"), nodes, "size", "sketch")
        .filter(similarity.links(F.least(*sizes), *sizes))
        .select("a", "b", "only_crowds", hamming_distance.alias("differing"))
        .filter(F.col("differing") <= forest.most_differing_bits(similarity.threshold))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(~F.col("only_crowds") | (F.col("place") <= DENSE_REGION_NEIGHBOURS))
        .select("a", "b")
    )


def _compute_shingle_sets(
    texts: DataFrame, candidate_nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute ``shingles`` and ``size`` for each ``(key, node, crowded)`` row of ``candidate_nodes``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_slices(batches):
            shingles, offsets = similarity.shingle_sets(batch_texts)
            shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield pa.record_batch(
                [batch["node"], batch["crowded"], np.diff(offsets), shingle_sets],
                column_names,
            )

    column_names = ["node", "crowded", "size", "shingles"]
    candidate_texts = (
        deduplicate_by_key(prefilter_by_keys(texts, candidate_nodes, "key"), "key")
        .join(candidate_nodes, "key")
        .drop("key")
    )
    return candidate_texts.mapInArrow(
        shingle_batches, "node long, crowded boolean, size long, shingles array<long>"
    )


def _group_components(
    dense_nodes: DataFrame, similarity: Similarity, forest: LSHForest
) -> DataFrame:
    """Assign a group id (``family``) to each ``component`` whose signatures share a region with another in any tree.

    Matching texts share a region, so no edge crosses groups. Unrelated texts often have a rare shingle in common, which
    in a large corpus would chain all near-duplicate classes into one group, but they almost never share a region.
    """
    path_bytes, prefix_bytes = (
        (1 + depth) * LABEL.itemsize
        for depth in (forest.depth, forest.least_depth(similarity.threshold))
    )
    starts = F.sequence(F.lit(1), F.lit(forest.trees * path_bytes), F.lit(path_bytes))
    regions = F.transform(
        starts, lambda start: F.xxhash64(F.substring("signature", start, prefix_bytes))
    )
    component_regions = StagedTable(
        dense_nodes.select("component", F.explode(regions).alias("region")).distinct()
    )
    region_stats = component_regions.rows.groupBy("region").agg(
        F.min("component").alias("b"), F.count("*").alias("visitors")
    )
    overlaps = lookup(
        component_regions.rows, region_stats.filter("visitors > 1"), ["region"]
    )
    edges = materialize(
        overlaps.filter("component <> b").selectExpr("component AS a", "b").distinct()
    )
    component_regions.discard()
    return connected_components(edges).toDF("component", "family")


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, forest: LSHForest
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has at least one edge."""
    candidates = StagedTable(_find_candidate_pairs(nodes, similarity, forest))
    pairs = StagedTable(_prune_candidates(candidates.rows, nodes, similarity, forest))
    dense_endpoints = candidates.rows.filter("any_crowd").selectExpr(
        "explode(array(a, b)) AS node", "true AS crowded"
    )
    endpoints = dense_endpoints.union(
        pairs.rows.selectExpr("explode(array(a, b))", "false")
    )
    node_flags = endpoints.groupBy("node").agg(F.bool_or("crowded").alias("crowded"))
    candidate_nodes = StagedTable(node_flags.join(nodes.select("node", "key"), "node"))
    shingle_sets = StagedTable(
        _compute_shingle_sets(texts, candidate_nodes.rows, similarity)
    )

    intersection_size = F.size(F.array_intersect("shingles_a", "shingles_b")).cast(
        "long"
    )
    compared = with_column_evaluated_once(
        _join_endpoints(pairs.rows, shingle_sets.rows, "size", "shingles"),
        "common",
        intersection_size,
    )
    edges = materialize(
        compared.filter(
            similarity.links(F.col("common"), F.col("size_a"), F.col("size_b"))
        ).select("a", "b")
    )
    partial_components = connected_components(edges)

    dense_nodes = candidate_nodes.rows.filter("crowded").join(
        partial_components, "node", "left"
    )
    dense_nodes = StagedTable(
        dense_nodes.select("node", F.coalesce("component", "node").alias("component"))
    )
    signatures = prefilter_by_keys(
        nodes.select("node", "signature"), dense_nodes.rows, "node"
    ).join(dense_nodes.rows, "node")
    node_groups = lookup(
        dense_nodes.rows,
        _group_components(signatures, similarity, forest),
        ["component"],
    )
    members = StagedTable(shingle_sets.rows.filter("crowded").join(node_groups, "node"))
    all_edges = materialize(
        partial_components.toDF("a", "b").union(
            find_remaining_edges(members.rows, similarity, within=["family"])
        )
    )
    for table in (
        candidates,
        pairs,
        candidate_nodes,
        shingle_sets,
        dense_nodes,
        members,
    ):
        table.discard()
    return materialize(connected_components(all_edges))


def _assign_classes(
    documents: DataFrame, similarity: Similarity, forest: LSHForest
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and ``leader`` (the minimum key in its class)."""
    texts = documents.select(
        row_key(documents).alias("key"), F.col("text").cast("string")
    )
    signatures = StagedTable(_compute_signatures(texts, similarity, forest))
    digests = materialize(signatures.rows.select("key", "size", "digest"))
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("key"))
    deduplicated = (
        signatures.rows.filter("size > 0")
        .withColumn("node", row_number)
        .filter("node = 1")
    )
    nodes = StagedTable(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    signatures.discard()

    components = nodes.rows.join(
        _find_components(texts, nodes.rows, similarity, forest), "node", "left"
    )
    components = materialize(
        components.select(
            "key", "digest", F.coalesce("component", "node").alias("component")
        )
    )
    nodes.discard()
    representatives = lookup(
        components.drop("key"),
        components.groupBy("component").agg(F.min("key").alias("leader")),
        ["component"],
    )
    return lookup(digests, representatives, ["digest"], "left").select(
        "key", "size", F.coalesce("leader", "key").alias("leader")
    )


def near_duplicate_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

    There are no false positives, and a true match is missed with probability at most about ``forest.miss``. A text
    that is null or has no words has no shingles and matches nothing. Every row is a separate document regardless of
    its id, so repeated rows are duplicates of each other; a class with only null ids has a null ``component_id``.
    Extra columns are ignored, and empty input returns an empty result.
    """
    classes = _assign_classes(documents.select("doc_id", "text"), similarity, forest)
    return classes.selectExpr(
        "key.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Keep exactly one row with the minimum id per class of :func:`near_duplicate_classes`, preserving all columns."""
    representatives = _assign_classes(documents, similarity, forest).filter(
        "key = leader"
    )
    copies = F.when(F.max("size") == 0, F.count("*")).otherwise(1).alias("copies")
    return replicate_rows(documents, representatives.groupBy("key").agg(copies))
