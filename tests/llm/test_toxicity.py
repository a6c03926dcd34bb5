import random

import numpy as np
import pyarrow as pa
import pytest

from flagpost.llm import plans
from flagpost.llm.toxicity import (
    MIN_NGRAMS,
    SubwordBags,
    ToxicityTrainer,
    drop_toxic,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, documents, generate_text

# The insults, and their misspellings below, are made up for the test.
INSULTS = ["grumblewort", "snivelpox"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_insults(seed, insults):
    words = generate_text(seed, 60).split() + insults
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        generate_text_with_insults(doc_id, INSULTS if doc_id % 4 == 0 else [])
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (4, 1),
        (999, 0),
    ]
    return documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return ToxicityTrainer().fit(*training)


def test_backward_pass_is_transpose_of_averaging():
    bags = SubwordBags.of(pa.array(["", "a", generate_text(1, 90), "İ ß ß"]), 1000)
    rng = np.random.default_rng(0)
    bucket_values = rng.normal(size=len(bags.buckets))
    text_values = rng.normal(size=4)
    assert bags.average(bucket_values) @ text_values == pytest.approx(
        bags.hand_back(text_values) @ bucket_values
    )
    assert bags.average(np.ones(len(bags.buckets))) == pytest.approx(
        [0, 1 / MIN_NGRAMS, 1, 3 / MIN_NGRAMS]
    )


def test_detects_unseen_misspellings(model):
    spellings = [
        INSULTS,
        ["GRUMBLEWORTT", "snivelpoxx"],
        ["grumblew0rt", "sniv3lpox"] * 2,
        [],
        ["harmless"],
    ]
    scores = model.probabilities(
        pa.array([generate_text_with_insults(1000, insults) for insults in spellings])
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False, False]


def test_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.probabilities(
            pa.array([generate_text(7, 50_000) + " snivelpox grumblewort" * 1000])
        )[0]
        > 0.5
    )


def test_model_is_independent_of_partitioning_and_sample_is_bounded(training, model):
    docs_df, labels_df = training
    assert (
        ToxicityTrainer().fit(docs_df.repartition(3), labels_df.repartition(2)).vectors
        == model.vectors
    ).all()
    assert len(ToxicityTrainer(rows_per_class=10).sample(docs_df, labels_df)) <= 20
    assert (
        0
        < ToxicityTrainer(bytes_per_class=2000)
        .sample(docs_df, labels_df)["text"]
        .nbytes
        <= 4100
    )


def test_sample_skips_oversized_texts_and_keeps_short_texts(spark):
    short_texts = [generate_text(seed, 10) for seed in range(20)]
    oversized_texts = [generate_text(seed, 2000) for seed in range(20, 40)]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(40)], LABELS_SCHEMA
    )
    sample = ToxicityTrainer(bytes_per_class=5000).sample(
        documents(spark, short_texts + oversized_texts), labels_df
    )
    assert sorted(sample["text"].to_pylist()) == sorted(short_texts)


def test_edge_case_rows_are_scored_and_filtered(spark, model):
    df = documents(
        spark, [*EDGE_CASE_ROWS, (77, generate_text_with_insults(77, INSULTS), "a")]
    )
    scores = score_toxicity(df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert to_sorted_tuples(drop_toxic(df, model)) == to_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_handles_empty_input_empty_labels_and_degenerate_training_data(spark, model):
    assert score_toxicity(documents(spark, []), model).count() == 0
    df = documents(spark, EDGE_CASE_ROWS)
    assert drop_toxic(
        df, ToxicityTrainer().fit(df, spark.createDataFrame([], LABELS_SCHEMA))
    ).count() == len(EDGE_CASE_ROWS)
    empty_text_model = ToxicityTrainer().fit(
        df, spark.createDataFrame([(0, 0), (1, 1), (1, 0)], LABELS_SCHEMA)
    )
    assert 0 < empty_text_model.probabilities(pa.array(["anything"]))[0] < 1


def test_plan_is_accurate_on_held_out_documents(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out_df = (
        plans.toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
