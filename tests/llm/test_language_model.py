import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagpost.llm import plans
from flagpost.llm.language_model import score_language
from flagpost.llm.seating import sample_table_counts, sample_gamma
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    lowercase_ascii,
    generate_text,
    split_words,
)

KEYS = np.arange(40_000)


def exact_table_count_distribution(customers, rate, discount):
    """Compute the exact Chinese restaurant process table count distribution, adding one customer at a time."""
    weights = np.array([0.0, 1.0])
    for num_seated in range(1, customers):
        weights = np.append(
            weights * (num_seated - discount * np.arange(len(weights))), 0
        ) + np.append(0, weights * rate)
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize("customers, rate", [(1, 3.0), (2, 0.3), (7, 2.0), (300, 9.0)])
def test_sampled_table_counts_match_exact_distribution(customers, rate):
    samples = sample_table_counts(
        np.full(len(KEYS), customers), np.full(len(KEYS), rate), 0.7, KEYS
    )
    frequencies = np.bincount(samples, minlength=customers + 1) / len(KEYS)
    assert frequencies == pytest.approx(
        exact_table_count_distribution(customers, rate, 0.7), abs=0.01
    )


@pytest.mark.parametrize("rate", [0.001, 20.0, 400.0, 50_000.0])
def test_sampled_table_counts_approximate_exact_mean_for_many_customers(rate):
    samples = sample_table_counts(
        np.full(len(KEYS), 2000), np.full(len(KEYS), rate), 0.7, KEYS
    )
    assert samples.mean() == pytest.approx(
        exact_table_count_distribution(2000, rate, 0.7) @ np.arange(2001), rel=0.15
    )


@pytest.mark.parametrize("shape", [0.2, 1.0, 50.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(np.full(len(KEYS), shape), KEYS)
    assert [samples.mean(), samples.var()] == pytest.approx([shape, shape], rel=0.06)


def compute_reference_scores(rows, is_training):
    tokenized_docs = [
        (doc_id, [*split_words(lowercase_ascii(text)), None])
        for doc_id, text, _ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, round(base_score, 4) + 0.0


def collect_score_stats(scored_df):
    return to_sorted_tuples(
        scored_df.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", F.round("base_score", 4)
        )
    )


def test_edge_case_scores_are_independent_of_partitioning(spark, monkeypatch):
    df = documents(spark, EDGE_CASE_ROWS)
    options = {"trains": F.col("doc_id") % 3 != 0, "burn_in": 1, "samples": 2}
    scored_df = score_language(df, **options)
    assert collect_score_stats(scored_df) == to_sorted_tuples(
        compute_reference_scores(
            EDGE_CASE_ROWS, lambda doc_id: doc_id is not None and doc_id % 3
        )
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())
    monkeypatch.setattr("flagpost.llm.block_sums.FAN_OUT", 4)
    assert to_sorted_tuples(
        score_language(df.repartition(3), block_bytes=800, **options)
    ) == to_sorted_tuples(scored_df)


def test_singleton_counts_match_hand_computed_probabilities(spark):
    df = documents(spark, ["a b", "A b", "b", "unseen"])
    scores = dict(
        to_sorted_tuples(
            score_language(df, F.col("doc_id") == 0, strength=1, burn_in=0, samples=1)[
                "doc_id", "score"
            ]
        )
    )
    # Three bigrams and three unigrams with one table each, so both discounts are (3 + 1) / (3 + 2).
    discount = 0.8
    p_unknown = (1 + 3 * discount) / 4 / (1 + 3)
    p_unigram = (1 - discount) / (1 + 3) + p_unknown
    backoff = (1 + discount) / (1 + 1)
    p_bigram = (1 - discount) / (1 + 1) + backoff * p_unigram
    assert p_bigram + backoff * (2 * p_unigram + p_unknown) == pytest.approx(1)
    expected = [
        p_bigram**3,
        p_bigram**3,
        backoff * p_unigram * p_bigram,
        backoff * p_unknown * p_unigram,
    ]
    assert [10 ** scores[doc_id] for doc_id in range(4)] == pytest.approx(expected)


def test_text_probabilities_sum_to_one_and_reflect_word_order(spark):
    training_rows = [
        (-1, text, "a") for text in ["a b", "a", "", "", "", "b", "a b"] * 30
    ]
    texts = [""]
    for _ in range(7):
        texts = [
            "",
            *(f"{word} {text}" for word in ("a", "b", "unseen") for text in texts),
        ]
    df = documents(
        spark,
        training_rows + [(doc_id, text, "a") for doc_id, text in enumerate(texts)],
    )
    scored_df = score_language(df, F.col("doc_id") < 0)
    probabilities = {
        texts[row.doc_id]: 10**row.score
        for row in scored_df.filter("doc_id >= 0").collect()
    }
    assert 0.999 < sum(probabilities.values()) < 1
    assert probabilities["a b "] > 100 * probabilities["b a "]


def test_empty_input_or_empty_training_set(spark):
    assert (
        score_language(documents(spark, []), F.lit(True), burn_in=0, samples=1).count()
        == 0
    )
    scored_df = score_language(
        documents(spark, [generate_text(1, 9)]), F.lit(False), burn_in=0, samples=1
    )
    assert to_sorted_tuples(scored_df["n_known", "score", "perplexity"]) == [
        (0, 0.0, 1.0)
    ]


def test_plan_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_rows
):
    scored_df = plans.language_scores(spark, sample_dir)
    assert collect_score_stats(scored_df) == to_sorted_tuples(
        compute_reference_scores(
            sample_rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
        )
    )
    score, base_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score
