"""Skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from flagpost.operators import layout
from flagpost.operators.layout import (
    ROWS_PER_KEY_SETTING,
    with_range_blocks,
    lookup,
    repeat_rows,
)
from tests.support import assert_results_equal, collect_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half of the rows share one key and a tenth have a null key."""
    key = F.when(F.col("id") % 2 == 0, -1).when(F.col("id") % 10 != 1, F.col("id"))
    return spark.range(0, 32_000, numPartitions=64).select(key.alias("key"))


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_unsalted_join(spark, facts, how):
    dimension = spark.range(-1, 1000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    with settings(spark, {ROWS_PER_KEY_SETTING: "250"}):
        assert_results_equal(
            lookup(facts, dimension, ["key"], how), facts.join(dimension, "key", how)
        )


def test_lookup_distributes_hot_key_across_partitions(spark, facts):
    dimension = spark.range(-1, 32_000).select(F.col("id").alias("key"))
    with settings(spark, {ROWS_PER_KEY_SETTING: "250"}):
        assert largest_task_share(facts.join(dimension, "key")) > 0.5
        assert largest_task_share(lookup(facts, dimension, ["key"])) < 0.2


def test_all_hot_keys_are_salted_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_BROADCAST_HASHES", 3)
    facts = spark.range(0, 8000, numPartitions=8).select(
        (F.col("id") % 20).alias("key")
    )
    with settings(spark, {ROWS_PER_KEY_SETTING: "100"}):
        salting = layout.Salting.measure(facts, ["key"])
    assert salting.hot.count() == 3
    assert {
        size
        for (size,) in collect_sorted_rows(
            salting.scatter(facts).groupBy(salting.join_keys).count(), "count"
        )
    } == {100}
    assert_results_equal(salting.join(salting.scatter(facts), facts.distinct()), facts)


def test_range_blocks_are_balanced_and_ordered(spark):
    df = spark.range(16_000).select(F.greatest("id", F.lit(8000)).alias("key"), "id")
    blocks = sorted(
        collect_sorted_rows(
            with_range_blocks(df, "key", "id")
            .groupBy("block")
            .agg(F.min("id"), F.max("id"))
        )
    )
    assert all(
        max_id + 1 == next_min_id
        for (_, _, max_id), (_, next_min_id, _) in zip(blocks, blocks[1:])
    )
    assert max(max_id - min_id for _, min_id, max_id in blocks) < 16_000 / 5


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = [("a", 1), ("b", 32), ("c", 33), ("d", 256), ("e", 257), ("f", 300_000)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "name string, times long"), "times"
    )
    assert collect_sorted_rows(repeated_df.groupBy("name").count()) == counts
    assert largest_task_share(repeated_df) < 0.2


@pytest.mark.parametrize(("most_hashes", "rows_left"), [(3, 16_002), (2, 32_000)])
def test_prefilter_applies_only_within_broadcast_limit(
    spark, facts, monkeypatch, most_hashes, rows_left
):
    monkeypatch.setattr(layout, "MAX_BROADCAST_HASHES", most_hashes)
    batch_df = spark.createDataFrame([(-1,), (3,), (5,), (5,)], "key long")
    assert layout.prefilter_by_keys(facts, batch_df, "key").count() == rows_left
