"""Mix sources according to target weights, filling each source's budget with whole documents.

Each source is repeated for as many full passes as its target allows. The remainder is a subset-sum problem over the
source's histogram of exact document lengths. The solution gives the number of documents of each length that get one
extra copy, and a seeded hash selects them.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.llm.batches import WORD
from flagpost.llm.staging import with_row_index, row_key, materialize, replicate_rows
from flagpost.operators.layout import lookup

# Approximate budget reserved for the knapsack solver. The rest is sampled at the same rate from every length.
KNAPSACK_BUDGET = 1 << 16


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column. Null counts as 0."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def nearest_subset(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of each length, up to its count, sum closest to ``budget``. Ties go to the lower sum.

    Binary splitting of each count into items of 1, 2, 4, ... reduces the bounded knapsack to a 0/1 knapsack. Items are
    processed in random order to avoid bias towards any length.
    """
    items = []
    for index in np.flatnonzero((lengths > 0) & (lengths < 2 * budget)):
        remaining = min(counts[index], 2 * budget // lengths[index])
        multiplicity = 1
        while remaining > 0:
            items.append((index, min(multiplicity, remaining)))
            remaining = remaining - multiplicity
            multiplicity = 2 * multiplicity

    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_item = np.zeros(len(reachable), np.int32)
    for item_index in rng.permutation(len(items)):
        index, count = items[item_index]
        weight = count * lengths[index]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], last_item[new_sums] = True, item_index
        if reachable[budget]:
            break

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while total:
        index, count = items[last_item[total]]
        selected[index] += count
        total -= count * lengths[index]
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each of the ascending ``lengths`` to select for a ``budget`` below their total.

    Systematic sampling selects the same fraction of every length and misses its target by less than the longest
    eligible document. The knapsack solver fills the remainder, so its DP table does not grow with the source.
    """
    eligible = np.where((lengths > 0) & (2 * lengths <= budget), counts, 0)
    sample_target = budget - KNAPSACK_BUDGET - lengths[eligible > 0].max(initial=0)
    fraction = np.clip(sample_target / max(eligible @ lengths, 1), 0, 1)
    sampled = np.diff(
        np.floor(fraction * np.cumsum(eligible) + rng.random()), prepend=0
    ).astype(np.int64)
    sampled = np.minimum(sampled, eligible)
    return sampled + nearest_subset(
        lengths, counts - sampled, int(budget - sampled @ lengths), rng
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources, _ = with_row_index(
        documents.select(_source()).distinct(), "place", F.asc_nulls_last("source")
    )
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return sources.select(
        "source", weights[(F.col("place") % len(cycle)).cast("int")].alias("weight")
    )


def _allocate_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its limit."""
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    limit = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > limit
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, limit)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, limit))
        scale = next_scale


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Return each ``(doc_id, source, size)`` row with its ``copies`` and its source's ``source_size`` and ``target``.

    A budget of ``share`` times the total size is split in proportion to ``weights`` (``source``, ``weight``). No
    document appears more than ``max_copies`` times. The plan depends only on the rows and the seed.

    Null is treated as a regular source, and sources without a positive weight are excluded from the mix. A null size
    counts as 0; such rows are copied only in full passes over their source. Duplicate rows and rows with null ids are
    separate documents. Extra columns are ignored, and empty input returns an empty result.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(_source()).alias("group")
    size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    projected = materialize(doc_sizes.select("doc_id", source_key, size))
    indexed, _ = with_row_index(
        projected, "place", "group", "size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    histogram = materialize(
        indexed.groupBy("group", "size").agg(
            F.count("*").alias("count"), F.min("place").alias("first")
        )
    )

    source_weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = histogram.groupBy("group").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources = sources.join(source_weights, "group", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources = _allocate_targets(materialize(sources), share, max_copies).drop("weight")

    def compute_quotas(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("size")
        source = counts.iloc[0]
        passes, remainder = divmod(
            round(source["target"]), max(source["source_size"], 1)
        )
        rng = np.random.default_rng(int(source["lot"]) % 2**64)
        extra = fit_budget(
            counts["size"].to_numpy(), counts["count"].to_numpy(), remainder, rng
        )
        return counts.assign(passes=passes, extra=extra)

    # A source of n words has fewer than sqrt(2n) + 1 distinct lengths, regardless of its document count.
    counts = histogram.join(sources, "group").withColumn(
        "lot", F.xxhash64(F.lit(seed), "group")
    )
    quota_schema = counts.withColumns(
        {"passes": F.col("count"), "extra": F.col("count")}
    ).schema
    quotas = counts.groupBy("group").applyInPandas(compute_quotas, quota_schema)
    copies = F.col("passes") + (F.col("place") - F.col("first") < F.col("extra")).cast(
        "int"
    )
    return lookup(indexed, quotas, ["group", "size"]).select(
        "doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Replicate documents according to :func:`plan_mix`, using word counts as sizes and keeping all columns."""
    doc_sizes = documents.select(
        row_key(documents).alias("doc_id"), "source", word_count().alias("size")
    )
    plan = plan_mix(doc_sizes, weights, share, max_copies, seed)
    return replicate_rows(
        documents,
        plan.groupBy(F.col("doc_id").alias("key")).agg(F.sum("copies").alias("copies")),
    )
