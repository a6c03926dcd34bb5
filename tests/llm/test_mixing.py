import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flagpost.llm import plans
from flagpost.llm.mixing import (
    cyclic_weights,
    fit_budget,
    mix,
    nearest_subset,
    plan_mix,
    word_count,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, documents, split_words


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), max_size=5),
    st.integers(0, 300),
)
def test_nearest_subset_finds_sum_closest_to_budget(histogram, budget):
    lengths = np.array(list(histogram), int)
    counts = np.array(list(histogram.values()), int)
    selected_counts = nearest_subset(lengths, counts, budget, np.random.default_rng(0))
    subset_sums = [
        np.dot(choice, lengths)
        for choice in itertools.product(*(range(count + 1) for count in counts))
    ]
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(selected_counts @ lengths - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_large_source_meets_budget_exactly_without_length_bias():
    lengths = np.arange(20, 3000)
    counts = np.full(2980, 10**7)
    budget = int(0.37 * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert selected_counts @ lengths == budget
    assert np.allclose(selected_counts / counts, 0.37, atol=0.001)


def create_doc_sizes_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_redistributes_excess_budget_until_no_source_exceeds_cap(
    spark, as_on_a_cluster
):
    sizes = {"a": [10] * 5, "b": [10] * 20, None: [7, 11, 13, 19] * 15}
    sizes_df = create_doc_sizes_df(
        spark,
        [(n, source, size) for source in sizes for n, size in enumerate(sizes[source])],
    )
    weights_df = cyclic_weights(sizes_df, (5, 1))
    assert dict(to_sorted_tuples(weights_df)) == {"a": 5, "b": 1, None: 5}
    weights_df = spark.createDataFrame(
        [("a", 5), ("b", 2), (None, 1), ("absent", 9)], "source string, weight int"
    )
    plan_df = plan_mix(sizes_df, weights_df, share=1.5, max_copies=2)
    totals_df = (
        plan_df.selectExpr("source", "target", "size * copies AS taken")
        .groupBy("source", "target")
        .sum("taken")
    )
    assert to_sorted_tuples(totals_df) == [
        ("a", 100, 100),
        ("b", 400, 400),
        (None, 1000, 1000),
    ]
    assert to_sorted_tuples(plan_df) == to_sorted_tuples(
        plan_mix(sizes_df.repartition(3), weights_df, share=1.5, max_copies=2)
    )


def test_sampling_depends_on_seed_and_excludes_unweighted_sources(spark):
    sizes_df = create_doc_sizes_df(
        spark, [(n, "a", 5) for n in range(40)] + [(40, "b", 200), (41, "a", None)]
    )
    weights_df = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    sampled_dfs = [
        plan_mix(sizes_df, weights_df, 0.25, 1, seed).filter("copies > 0")
        for seed in (1, 2)
    ]
    first, second = ({row.doc_id for row in df.collect()} for df in sampled_dfs)
    assert (
        len(first) == len(second) == 20 and first != second and max(first | second) < 40
    )


def test_mix_preserves_all_columns_of_edge_case_rows(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    assert to_sorted_tuples(df.select("doc_id", word_count())) == to_sorted_tuples(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS
    )
    mixed_df = mix(df, cyclic_weights(df, (5, 2, 1)), share=3, max_copies=2)
    assert mixed_df.columns == df.columns
    assert to_sorted_tuples(mixed_df) == to_sorted_tuples(df.collect() * 2)


def test_empty_input(spark):
    df = documents(spark, [])
    assert mix(df, cyclic_weights(df, (1,)), share=1, max_copies=1).count() == 0


def test_plan_meets_every_source_target(spark, sample_dir, sample_rows):
    rows = plans.source_mix(spark, sample_dir).collect()
    totals = Counter()
    targets = {row.source: row.target for row in rows}
    for row in rows:
        totals[row.source] += row.taken
        assert row.taken <= 2 * row.size and row.target <= 2 * row.source_size
    assert len(rows) == len(sample_rows)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(len(split_words(text)) for _, text, _ in sample_rows)
    )
    assert all(abs(totals[source] - target) <= 1 for source, target in targets.items())
