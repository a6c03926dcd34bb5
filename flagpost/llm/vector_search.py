"""Exact top-k search by integer inner product, on a pivot-distance index (Jagadish et al., "iDistance", 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorted by key, the vectors form cells of
bounded size, each split into thin annuli around the pivot. By the triangle inequality, the distance between a query and
a vector is at least the difference of their pivot distances, which gives an upper bound on their inner product. A query
first searches the cells of its nearest pivot, then only the annuli whose bound is at least its current k-th best score.

Pruning is effective on clustered vectors. Otherwise the search degrades to a blocked scan, but remains exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagpost.llm.batches import lengths_to_offsets, offsets_to_run_ids
from flagpost.llm.staging import with_row_index, materialize, shuffle_partition_count
from flagpost.operators.layout import sample_by_hash

CELL_ROWS = 4096
ANNULUS_ROWS = 256
QUERY_BLOCK_ROWS = 1024

# Number of vectors sampled per pivot when fitting the pivots.
SAMPLE_PER_PIVOT = 64

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to a ``vector`` of ``floor(scale * x)`` components.

    Rows are dropped if the id or embedding is null, or if any component is null or not finite.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        "vec_id", vector.alias("vector")
    )


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert lists of at most ``width`` integers to zero-padded matrix rows."""
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    rows = offsets_to_run_ids(offsets)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = vectors.flatten().to_numpy()
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=-1)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin(_squared_norms(pivots) - 2 * (vectors @ pivots.T), axis=1)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 when every sum fits in 53 bits. Results saturate at the int64 limits."""
    if _squared_norms(queries).max() * _squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.T.astype(object))
        .clip(_LOWEST, _HIGHEST)
        .astype(np.int64)
    )


def score_bounds(
    queries: np.ndarray, pivot: np.ndarray, min_radius, max_radius, max_sq_norm
) -> np.ndarray:
    """Return an upper bound on the score for each query and annulus.

    An annulus holds vectors from ``min_radius`` to ``max_radius`` away from the pivot, with squared norms up to ``max_sq_norm``.
    """
    sq_norm = _squared_norms(queries)[:, None]
    distance = np.sqrt(_squared_norms(queries - pivot))[:, None]
    min_distance = np.maximum(
        np.maximum(min_radius - distance, distance - max_radius), 0
    )
    bound = np.minimum(
        (sq_norm + max_sq_norm - min_distance**2) / 2,
        (queries @ pivot)[:, None] + np.sqrt(sq_norm) * max_radius,
    )
    tolerance = 1e-9 * (sq_norm + max_sq_norm + _squared_norms(pivot))
    return np.maximum(bound + tolerance, _LOWEST)


class _Hits(NamedTuple):
    """Parallel arrays of query index within the block, vector index within the cell, and score."""

    query: np.ndarray
    member: np.ndarray
    score: np.ndarray


def _search_cell(
    block: pa.StructArray, cell: pa.StructArray, pivot: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the cell's top ``k`` hits for each query in the block, among those scoring at least its ``floor``."""
    queries = _to_padded_matrix(block.field("vector"), len(pivot))
    vectors = _to_padded_matrix(cell.field("vector"), len(pivot))
    query_row_ids = block.field("query").to_numpy()
    min_scores = block.field("floor").to_numpy().copy()
    distances, vec_ids, row_ids = (
        cell.field(name).to_numpy() for name in ("distance", "vec_id", "row")
    )
    starts = np.arange(0, len(cell), ANNULUS_ROWS)
    max_radii = np.maximum.reduceat(distances, starts)
    max_sq_norms = np.maximum.reduceat(_squared_norms(vectors), starts)
    bounds = score_bounds(queries, pivot, distances[starts], max_radii, max_sq_norms)

    top_hits = _Hits(*np.empty((3, 0), np.int64))
    while (is_candidate := bounds >= min_scores[:, None]).any():
        annulus = np.argmax(np.where(is_candidate, bounds, -np.inf).max(axis=0))
        active_queries = np.flatnonzero(is_candidate[:, annulus])
        span = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
        bounds[:, annulus] = -np.inf
        scores = _inner_products(queries[active_queries], vectors[span])
        query_idx, vector_idx = np.nonzero(
            (scores >= min_scores[active_queries, None])
            & (query_row_ids[active_queries, None] != row_ids[span])
        )
        new_hits = _Hits(
            active_queries[query_idx],
            vector_idx + span.start,
            scores[query_idx, vector_idx],
        )
        merged = _Hits(*map(np.concatenate, zip(top_hits, new_hits)))
        order = np.lexsort((vec_ids[merged.member], ~merged.score, merged.query))
        ranks = np.arange(len(order)) - np.searchsorted(
            merged.query[order], merged.query[order]
        )
        top_hits, kth_idx = (
            _Hits(*(column[order[ranks < k]] for column in merged)),
            order[ranks == k - 1],
        )
        min_scores[merged.query[kth_idx]] = merged.score[kth_idx]
    query_columns = {
        name: block.field(name).take(top_hits.query) for name in ("query", "query_id")
    }
    return pa.record_batch(
        query_columns | {"vec_id": vec_ids[top_hits.member], "score": top_hits.score}
    )


def _fit_pivots(
    vectors: DataFrame, num_pivots: int, width: int, num_iterations: int = 5
) -> np.ndarray:
    """Fit centroids to a sample. Pivot choice does not affect search results, so a few k-means iterations suffice."""
    sample_table = sample_by_hash(
        vectors, F.xxhash64("vec_id", "vector"), num_pivots * SAMPLE_PER_PIVOT
    ).toArrow()
    sample = (
        _to_padded_matrix(sample_table["vector"].combine_chunks(), width).astype(float)
        if len(sample_table)
        else np.zeros((1, width))
    )
    pivots = sample[:num_pivots]
    for _ in range(num_iterations):
        assignments = _nearest_pivots(sample, pivots)
        pivots = np.array(
            [
                sample[assignments == pivot_id].mean(axis=0)
                for pivot_id in np.unique(assignments)
            ]
        )
    return pivots


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


class PivotIndex:
    """An index over the ``(vec_id, vector)`` rows from :func:`quantize_embeddings`, stored in the shared folder.

    Short vectors are zero-padded. Rows with duplicate ids are treated as separate candidates and separate queries.
    Extra columns are ignored, and an empty index returns no results.
    """

    def __init__(
        self, vectors: DataFrame, pivots: int = 64, cell_rows: int = CELL_ROWS
    ):
        vectors = vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        self._width = width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        self._pivots = centroids = _fit_pivots(vectors, pivots, width)

        @F.arrow_udf("pivot long, distance double, square double")
        def compute_index_key(vector_batch: pa.Array) -> pa.Array:
            matrix = _to_padded_matrix(vector_batch, width)
            pivot_ids = _nearest_pivots(matrix, centroids)
            fields = [
                pivot_ids,
                np.sqrt(_squared_norms(matrix - centroids[pivot_ids])),
                _squared_norms(matrix),
            ]
            return pa.StructArray.from_arrays(fields, ["pivot", "distance", "square"])

        keyed_df = vectors.withColumn("key", compute_index_key("vector")).select(
            "vec_id", "vector", "key.*"
        )
        self._rows, num_rows = with_row_index(
            keyed_df, "row", "pivot", "distance", "vec_id"
        )
        # Salt each pivot's cells with a round-robin ``lane``, so its share of the tasks is proportional to its size.
        num_salts = F.ceil(
            F.count("*")
            / max(cell_rows, num_rows / shuffle_partition_count(vectors.sparkSession))
        ).alias("lanes")
        bound_aggs = [
            F.min("distance").alias("near"),
            F.max("distance").alias("far"),
            F.max("square").alias("top_square"),
        ]
        self._regions = [
            region.asDict()
            for region in self._rows.groupBy("pivot")
            .agg(num_salts, *bound_aggs)
            .collect()
        ]
        num_salts_by_pivot = {
            region["pivot"]: region["lanes"] for region in self._regions
        }
        salt_counts = F.lit(
            [num_salts_by_pivot.get(pivot_id, 1) for pivot_id in range(len(centroids))]
        )
        self._cells = materialize(
            self._rows.groupBy("pivot", F.expr(f"row div {cell_rows}").alias("band"))
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("row", "distance", "vec_id", "vector"))
                ).alias("cell")
            )
            .select(
                "pivot",
                (F.col("band") % salt_counts[F.col("pivot").cast("int")]).alias("lane"),
                "cell",
            )
        )

    def neighbours(self, predicate: Column, k: int) -> DataFrame:
        """Run :meth:`search` for the indexed rows whose ``vec_id`` satisfies ``predicate``, excluding self-matches."""
        return self._search(
            self._rows.filter(predicate).selectExpr(
                "row AS query", "vec_id AS query_id", "vector"
            ),
            k,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` hits for each ``(vec_id, vector)`` query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ranks start at 1, and ties go to the smaller ``vec_id``. With fewer than ``k`` candidates, all are returned.
        """
        columns = [
            "bigint(vec_id) AS query_id",
            f"CAST(slice(vector, 1, {self._width}) AS array<long>) AS vector",
        ]
        return self._search(
            materialize(
                queries.selectExpr("~monotonically_increasing_id() AS query", *columns)
            ),
            k,
        )

    def _search(self, queries: DataFrame, k: int) -> DataFrame:
        initial_hits = materialize(
            _top_k(
                self._visit(queries.withColumn("floor", F.lit(_LOWEST)), k, home=True),
                k,
            )
        )
        min_scores = initial_hits.filter(F.col("rank") == k).select(
            "query", F.col("score").alias("floor")
        )
        bounded_queries = queries.join(min_scores, "query", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(_LOWEST))
        )
        hits = initial_hits.drop("rank").union(
            self._visit(bounded_queries, k, home=False)
        )
        return _top_k(hits, k).select("query_id", "rank", "vec_id", "score")

    def _visit(self, queries: DataFrame, k: int, home: bool) -> DataFrame:
        """Search the cells of each query's nearest pivot if ``home``, otherwise those of all other unpruned pivots."""
        pivots, regions = self._pivots, self._regions

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _to_padded_matrix(batch["vector"], pivots.shape[1])
                min_scores = batch["floor"].to_numpy()
                assignments = _nearest_pivots(vectors, pivots)
                for region in regions:
                    pivot_id = region["pivot"]
                    bounds = score_bounds(
                        vectors,
                        pivots[pivot_id],
                        region["near"],
                        region["far"],
                        region["top_square"],
                    )
                    routed_queries = batch.filter(
                        ((assignments == pivot_id) == home)
                        & (bounds[:, 0] >= min_scores)
                    ).to_struct_array()
                    offsets = np.append(
                        np.arange(0, len(routed_queries), QUERY_BLOCK_ROWS),
                        len(routed_queries),
                    ).astype(np.int32)
                    routing_columns = {
                        name: np.full(len(offsets) - 1, region[name])
                        for name in ("pivot", "lanes")
                    }
                    yield pa.record_batch(
                        routing_columns
                        | {"block": pa.ListArray.from_arrays(offsets, routed_queries)}
                    )

        def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pivot_id, block, cell in zip(
                    batch["pivot"].to_pylist(), batch["block"], batch["cell"]
                ):
                    yield _search_cell(block.values, cell.values, pivots[pivot_id], k)

        query_schema = (
            "struct<query: long, query_id: long, vector: array<long>, floor: long>"
        )
        typed_queries = queries.select(
            F.struct("query", "query_id", "vector", "floor")
            .cast(query_schema)
            .alias("it")
        ).select("it.*")
        blocks = typed_queries.mapInArrow(
            route_queries, f"pivot long, lanes long, block array<{query_schema}>"
        )
        salted_blocks = blocks.selectExpr(
            "pivot", "explode(sequence(0, lanes - 1)) AS lane", "block"
        )
        block_cell_pairs = salted_blocks.join(
            self._cells.hint("merge"), ["pivot", "lane"]
        )
        return block_cell_pairs.mapInArrow(
            search_cells, "query long, query_id long, vec_id long, score long"
        )
