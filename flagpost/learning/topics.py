"""Topic clustering of hate comments, using spherical k-means on hashed TF-IDF vectors.

Comments are short enough to have a single topic, and clustering costs far less per row than fitting a mixture model.
MLlib's k-means samples its initial centroids per partition. Here, initialization depends only on the data and the
seed, and centroid sums use fixed-point integers, so the topics are independent of partitioning and row order.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagpost.functions.labels import is_service_hate
from flagpost.functions.text import tokens
from flagpost.operators.cleaning import normalize
from flagpost.operators.layout import sample_by_hash
from flagpost.session import written

# Terms are hashed into this many features, which bounds the model size regardless of vocabulary size.
NUM_FEATURES = 1 << 18

# Initial centroids are fitted on a sample of this many comments, then refined on the full dataset.
INIT_SAMPLE_SIZE = 10_000

_TERMS_PER_LABEL = 6
_FIXED_POINT_SCALE = 1 << 20


class _TfidfVectors:
    """Sparse, L2-normalized TF-IDF vectors built from lists of distinct feature indices."""

    def __init__(self, feature_lists: pa.Array, idf: np.ndarray):
        self.count = len(feature_lists)
        self.rows = pc.list_parent_indices(feature_lists).to_numpy()
        self.features = feature_lists.flatten().to_numpy()
        weights = idf[self.features]
        self.values = (
            weights / np.sqrt(np.bincount(self.rows, weights * weights))[self.rows]
        )

    def similarities(self, centroid: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * centroid[self.features], self.count
        ).astype(float)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's topic and cosine similarity. If all similarities are 0, assign by feature hash."""
        similarities = np.array([self.similarities(centroid) for centroid in centroids])
        fallback_topics = np.bincount(self.rows, self.features, self.count).astype(
            np.int64
        ) % len(centroids)
        max_similarity = similarities.max(axis=0)
        return (
            np.where(max_similarity > 0, similarities.argmax(axis=0), fallback_topics),
            max_similarity,
        )

    def sums(self, centroids: np.ndarray) -> np.ndarray:
        """Sum the vectors assigned to each centroid, as fixed-point integers."""
        flat_indices = (
            self.nearest(centroids)[0][self.rows] * centroids.shape[1] + self.features
        )
        return (
            np.bincount(
                flat_indices, np.rint(self.values * _FIXED_POINT_SCALE), centroids.size
            )
            .astype(np.int64)
            .reshape(centroids.shape)
        )


def _refine_centroids(
    centroids: np.ndarray,
    compute_sums: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
) -> np.ndarray:
    """Update centroids until the relative gain in total similarity (norms of cluster sums) is within ``tolerance``."""
    previous_similarity = 0.0
    while True:
        sums = compute_sums(centroids)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = (sums / np.maximum(norms, 1)).astype(np.float32)
        if norms.sum() <= previous_similarity * (1 + tolerance):
            return centroids
        previous_similarity = norms.sum()


def _init_centroids(
    sample: _TfidfVectors, topics: int, num_features: int, seed: int
) -> np.ndarray:
    """Choose dissimilar comments as initial centroids, using k-means++ style seeding."""
    rng = np.random.default_rng(seed)
    centroids = np.zeros((topics, num_features), np.float32)
    max_similarity = np.zeros(sample.count)
    for centroid in centroids:
        sampling_weights = np.maximum(1 - max_similarity, 1e-9) ** 2
        row_mask = sample.rows == rng.choice(
            sample.count, p=sampling_weights / sampling_weights.sum()
        )
        centroid[sample.features[row_mask]] = sample.values[row_mask]
        max_similarity = np.maximum(max_similarity, sample.similarities(centroid))
    return centroids


def _fit(
    documents: DataFrame, topics: int, num_features: int, tolerance: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model, returning each feature's inverse document frequency and one centroid per topic."""
    doc_freqs = (
        documents.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    idf = np.zeros(num_features)
    idf[doc_freqs["feature"].to_numpy()] = np.log(
        1 + documents.count() / doc_freqs["count"].to_numpy()
    )
    if not len(doc_freqs):
        return idf, np.zeros((topics, num_features))

    def compute_global_sums(centroids: np.ndarray) -> np.ndarray:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (idf, centroids)
        )

        def compute_partition_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.ravel(
                sum(
                    _TfidfVectors(batch["features"], broadcast_model.value[0]).sums(
                        broadcast_model.value[1]
                    )
                    for batch in batches
                )
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "units": sums[sums > 0]}
            )

        totals = (
            documents.mapInArrow(compute_partition_sums, "cell long, units long")
            .groupBy("cell")
            .sum("units")
            .toArrow()
        )
        broadcast_model.destroy()
        sums = np.zeros(centroids.size, np.int64)
        sums[totals[0].to_numpy()] = totals[1].to_numpy()
        return sums.reshape(centroids.shape)

    sample_table = sample_by_hash(
        documents, F.xxhash64(F.lit(seed), "record_id"), INIT_SAMPLE_SIZE
    ).toArrow()
    sample = _TfidfVectors(sample_table["features"].combine_chunks(), idf)
    sample_centroids = _refine_centroids(
        _init_centroids(sample, topics, num_features, seed), sample.sums, tolerance
    )
    return idf, _refine_centroids(sample_centroids, compute_global_sums, tolerance)


def _label_topics(assignments: DataFrame) -> DataFrame:
    """Return each topic's top terms: those that are frequent in that topic and rare in the others."""
    term_counts = (
        assignments.select("topic", F.explode("terms").alias("term"))
        .groupBy("topic", "term")
        .count()
    )
    weight = (
        F.col("count")
        / F.sum("count").over(Window.partitionBy("term"))
        * F.col("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    )
    top_terms = (
        term_counts.withColumn("weight", weight)
        .withColumn("place", rank)
        .filter(F.col("place") <= _TERMS_PER_LABEL)
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("topic_terms")
    )


def hate_topics(
    comments: DataFrame,
    topics: int = 12,
    num_features: int = NUM_FEATURES,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return each hate comment with its ``topic``, that topic's top terms and its ``similarity`` to the centroid.

    All terms except English stop words are used. Topics are numbered from 0. Comments with no remaining terms are
    assigned to an extra topic, numbered ``topics``, which has no top terms.
    """
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    terms = F.array_except(tokens(F.coalesce("preprocessed", F.lit(""))), stop_words)
    feature_indices = F.array_distinct(
        F.transform("terms", lambda term: F.pmod(F.hash(term), F.lit(num_features)))
    )
    hate_comments = normalize(comments.filter(is_service_hate())).select(
        "record_id", "video_id", terms.alias("terms")
    )
    documents = written(hate_comments.withColumn("features", feature_indices))
    non_empty_documents = documents.filter(F.size("features") > 0).select(
        "record_id", "features"
    )
    broadcast_model = comments.sparkSession.sparkContext.broadcast(
        _fit(non_empty_documents, topics, num_features, tolerance, seed)
    )

    @F.arrow_udf("topic int, similarity double")
    def assign_topic(feature_lists: pa.Array) -> pa.Array:
        topic, similarity = _TfidfVectors(
            feature_lists, broadcast_model.value[0]
        ).nearest(broadcast_model.value[1])
        topic = np.where(
            pc.list_value_length(feature_lists).to_numpy() > 0, topic, topics
        ).astype(np.int32)
        return pa.StructArray.from_arrays([topic, similarity], ["topic", "similarity"])

    predictions = documents.withColumn("placed", assign_topic("features"))
    assignments = written(
        predictions.select("record_id", "video_id", "terms", "placed.*")
    )
    # The labels are safe to broadcast: there is only one row per topic.
    labelled = assignments.join(
        F.broadcast(_label_topics(assignments)), "topic", "left"
    ).fillna("", ["topic_terms"])
    return labelled.select(
        "record_id", "video_id", "topic", "topic_terms", "similarity"
    )
