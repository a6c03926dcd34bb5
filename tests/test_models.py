"""Models are evaluated on a holdout set, which must not leak into training."""

import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flagpost.functions.labels import HATE_THRESHOLD
from flagpost.jobs.outputs import Outputs
from flagpost.learning.fitting import holdout_cutoff
from flagpost.learning.risk import author_risk
from flagpost.learning.text_models import (
    NUM_FEATURES,
    PENALTY,
    HateClassifier,
    ScoreRegressor,
)
from flagpost.learning.topics import hate_topics
from flagpost.learning.training import train_classifier, train_service_imitation
from flagpost.operators.cleaning import normalize
from flagpost.operators.messages import filter_valid_messages, parse_comments
from flagpost.operators.moderation import moderate
from flagpost.plans import models
from flagpost.plans.shared_sql import build_query, tokens
from flagpost.sources.tables import DataFolder
from flagpost.streaming.moderation import moderate_with_classifier
from flagpost.streaming.runner import TO_COMPLETION
from tests.rows import create_input_df, land, message, stored
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

RECENT_COMMENTS_FILTER = (
    "received_at >= (SELECT max(received_at) FROM video_comments) - INTERVAL 336 HOUR"
)


def area_under_roc(y_true: pd.Series, y_score: pd.Series) -> float:
    y_true = y_true.astype(bool)
    positives = y_true.sum()
    negatives = (~y_true).sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def compute_scores(comments, scorer):
    return [
        score
        for _, score in collect_sorted_rows(
            moderate(comments.dropna(subset="text"), scorer), "record_id", "score"
        )
    ]


def test_classifier_scores_every_comment(spark, awkward_dir):
    result = models.train_hate_classifier(spark, awkward_dir)
    expected_sql = f"SELECT record_id, verdict, {RECENT_COMMENTS_FILTER} AS held_out FROM stored LEFT JOIN verdicts USING (record_id)"
    assert_matches_sql(
        result, build_query(f"{expected_sql} WHERE text IS NOT NULL"), awkward_dir
    )
    texts = run_sql(
        build_query("SELECT record_id, preprocessed FROM stored_moderated"), awkward_dir
    ).to_pandas()
    scored = result.toPandas().merge(texts)
    assert (
        scored.p_hate.between(0, 1).all()
        and (scored.groupby("preprocessed").p_hate.nunique() == 1).all()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_holdout_auc_exceeds_threshold(spark, data_root, scale):
    holdout = (
        models.train_hate_classifier(spark, str(data_root / scale))
        .where("held_out")
        .dropna()
        .toPandas()
    )
    assert area_under_roc(holdout.verdict, holdout.p_hate) > 0.88


def test_classifier_uses_holdout_labels_only_for_evaluation(spark, data_root, out):
    data = DataFolder(spark, data_root / "sf0.01")
    comments = data.table("video_comments")
    reviews = data.table("moderator_reviews")
    holdout_flags = comments.select(
        "record_id", (F.col("received_at") >= holdout_cutoff(comments)).alias("late")
    )
    flipped_reviews = reviews.join(holdout_flags, "record_id").withColumn(
        "is_hate", F.col("is_hate") != F.col("late")
    )
    baseline = train_classifier(comments, reviews, f"{out}/a")
    perturbed = train_classifier(comments, flipped_reviews, f"{out}/b")
    saved_scorer = HateClassifier.load(f"{out}/a/model")
    assert compute_scores(comments, perturbed.scorer) == pytest.approx(
        compute_scores(comments, saved_scorer), abs=1e-9
    )
    assert baseline.report["hate_precision"] == pytest.approx(
        1 - perturbed.report["hate_precision"]
    )
    assert spark.read.json(f"{out}/a/report").first().asDict() == baseline.report


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_regressor_beats_mean_baseline_on_holdout(spark, data_root, scale):
    labels = pd.read_parquet(
        data_root / scale / "video_comments.parquet",
        columns=["record_id", "service_score"],
    )
    predictions = (
        models.learn_service_score(spark, str(data_root / scale))
        .where("scored")
        .toPandas()
        .merge(labels)
    )
    holdout = predictions[predictions.held_out]
    train_mean = predictions[~predictions.held_out].service_score.mean()
    assert (holdout.predicted - holdout.service_score).abs().mean() < 0.6 * (
        holdout.service_score - train_mean
    ).abs().mean()


def test_regressor_has_fixed_feature_count_and_converges(spark, out):
    rng = random.Random(7)
    words = ["".join(letters) for letters in itertools.product("abcdef", repeat=2)]
    features = np.array(
        [
            [rng.random() < 1 / (1.2 + rank) for rank in range(len(words))]
            for _ in range(1500)
        ]
    )
    labels = features @ [rng.uniform(-0.3, 0.3) for _ in words]
    rows = [
        (" ".join(itertools.compress(words, row)), float(label))
        for row, label in zip(features, labels)
    ]
    train_df = spark.createDataFrame(rows, "preprocessed string, label double")
    scorer = ScoreRegressor.train(train_df, out)
    small_sample_scorer = ScoreRegressor.train(train_df.limit(3), f"{out}-few")
    assert (
        scorer.model.numFeatures
        == small_sample_scorer.model.numFeatures
        == NUM_FEATURES
    )

    # Closed-form ridge solution. MLlib divides the penalty by the standard deviation of the labels.
    design = np.c_[
        np.vstack([features, np.zeros((2, len(words)))]), np.ones(len(rows) + 2)
    ]
    labels = np.append(labels, [-1, 1])
    penalties = np.diag([PENALTY / labels.std()] * len(words) + [0])
    expected = design[:-2] @ np.linalg.solve(
        design.T @ design + penalties, design.T @ labels
    )
    assert [row.score for row in scorer(train_df).collect()] == pytest.approx(
        expected.clip(-1, 1), abs=0.002
    )


def test_regressor_scores_every_comment(spark, awkward_dir):
    result = models.learn_service_score(spark, awkward_dir)
    expected_sql = f"SELECT record_id, has_score AS scored, {RECENT_COMMENTS_FILTER} AS held_out FROM stored WHERE text IS NOT NULL"
    assert_matches_sql(result, build_query(expected_sql), awkward_dir)
    for predicted, sentiment in collect_sorted_rows(result, "predicted", "sentiment"):
        assert -1 <= predicted <= 1 and sentiment == (
            "hate" if predicted <= HATE_THRESHOLD else "normal"
        )


def with_later_scores_negated(comments):
    is_holdout = F.col("received_at") >= holdout_cutoff(comments)
    return comments.withColumn(
        "service_score", F.col("service_score") * F.when(is_holdout, -1).otherwise(1)
    )


def test_regressor_training_ignores_holdout_scores(spark, data_root, out):
    comments = DataFolder(spark, data_root / "sf0.001").table("video_comments")
    train_service_imitation(comments, f"{out}/a")
    perturbed_scorer = train_service_imitation(
        with_later_scores_negated(comments), f"{out}/b"
    ).scorer
    saved_scorer = ScoreRegressor.load(f"{out}/a/model")
    assert compute_scores(comments, perturbed_scorer) == pytest.approx(
        compute_scores(comments, saved_scorer), abs=1e-9
    )


def test_classifier_stream_moderates_every_valid_message(spark, awkward_dir):
    result = models.stream_with_learned_scorer(spark, awkward_dir)
    assert_matches_sql(
        result,
        build_query("SELECT message_id, text FROM decoded_comments"),
        awkward_dir,
    )
    for score, *routing in collect_sorted_rows(
        result, "score", "sentiment", "table_name"
    ):
        sentiment = "hate" if score <= HATE_THRESHOLD else "normal"
        assert -1 <= score <= 1 and routing == [sentiment, f"{sentiment}_comments"]


def test_classifier_stream_resumes_with_original_model(spark, tmp_path, out):
    train_df = normalize(
        create_input_df(
            spark,
            "video_comments",
            [stored(1, text=text) for text in ["vile", "nice"] * 100],
        )
    )
    original_scorer = HateClassifier.train(
        train_df.withColumn("label", F.col("text") == "vile"), str(tmp_path / "first")
    )
    HateClassifier.train(
        train_df.withColumn("label", F.col("text") == "nice"), str(tmp_path / "second")
    )
    for model_name in ("first", "second"):
        source = land(
            tmp_path / "in",
            "comment_messages",
            [message(1, {"text": text}) for text in ("vile", "nice", 5)],
        )
        moderate_with_classifier(
            spark, source, out, str(tmp_path / model_name), mode=TO_COMPLETION
        )
    batch_result = moderate(
        filter_valid_messages(parse_comments(spark.read.parquet(source))),
        original_scorer,
    )
    outputs = Outputs(spark, out)
    assert collect_sorted_rows(
        outputs.tables.read(), "text", "score"
    ) == collect_sorted_rows(batch_result, "text", "score")
    assert outputs.alerts.read().count() == outputs.rejects.read().count() == 2


def test_calibration_matches_decreasing_isotonic_regression(spark, data_dir):
    sql = build_query(
        "SELECT service_score, verdict FROM stored JOIN verdicts USING (record_id) WHERE has_score"
    )
    labeled = run_sql(sql, data_dir).to_pandas()
    score_bin = labeled.service_score.map(
        lambda score: int(Decimal(score * 1000).quantize(1, ROUND_HALF_UP))
    )
    bin_counts = labeled.groupby(score_bin).verdict.agg(["size", "sum"])
    cum_reviewed, cum_confirmed = (
        np.concatenate([[0], bin_counts[name].cumsum()]) for name in ("size", "sum")
    )
    # Min-max formula: the fit at bin i is the min over start <= i of the max over end >= i of the interval mean.
    expected = np.full(len(bin_counts), np.inf)
    for start in range(len(bin_counts)):
        means = (cum_confirmed[start + 1 :] - cum_confirmed[start]) / (
            cum_reviewed[start + 1 :] - cum_reviewed[start]
        )
        expected[start:] = np.minimum(
            expected[start:], np.maximum.accumulate(means[::-1])[::-1]
        )

    actual = sorted(
        collect_sorted_rows(models.calibrate_service_score(spark, data_dir))
    )
    assert [row[:3] for row in actual] == list(bin_counts.itertuples(name=None))
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-12)


def test_learned_weights_match_lexicon_polarity(spark, data_dir, awkward_dir):
    result = models.learn_lexicon(spark, data_dir)
    expected_sql = f"""
        SELECT term, count(*) AS comments, valence
        FROM (SELECT unnest(list_distinct({tokens("preprocessed")})) AS term FROM stored_moderated WHERE has_score)
        LEFT JOIN sentiment_lexicon USING (term) GROUP BY ALL HAVING comments >= 20"""
    assert_matches_sql(result, build_query(expected_sql), data_dir)
    term_weights = result.toPandas()
    assert np.isfinite(term_weights.weight).all()
    if data_dir != awkward_dir:
        polar_terms = term_weights[term_weights.valence.abs() >= 2]
        assert (
            len(polar_terms) >= 30
            and (np.sign(polar_terms.weight) == np.sign(polar_terms.valence)).mean()
            > 0.9
        )


def test_risk_ranks_future_offenders(spark, data_dir, awkward_dir):
    result = models.predict_author_risk(spark, data_dir)
    expected_sql = f"""
        SELECT user_id, count(*) FILTER (NOT late) AS past_comments,
               count(*) FILTER (hateful AND NOT late) AS past_hate, bool_or(hateful AND late) AS offended
        FROM (SELECT *, {RECENT_COMMENTS_FILTER} AS late FROM stored) WHERE user_id IS NOT NULL GROUP BY ALL HAVING past_comments > 0"""
    assert_matches_sql(result, build_query(expected_sql), data_dir)
    risks = result.toPandas()
    assert risks.risk.between(0, 1).all()
    if data_dir != awkward_dir:
        assert area_under_roc(risks.offended, risks.risk) > 0.74
        assert risks.risk.mean() == pytest.approx(risks.offended.mean(), rel=0.35)


def test_risk_ignores_holdout_scores(spark, data_root):
    comments = DataFolder(spark, data_root / "sf0.01").table("video_comments")
    baseline, perturbed = (
        dict(collect_sorted_rows(author_risk(df), "user_id", "risk"))
        for df in (comments, with_later_scores_negated(comments))
    )
    assert perturbed == pytest.approx(baseline, abs=1e-9)


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(6)
    topic_terms = [
        "referee penalty striker offside keeper",
        "singer chorus melody lyrics guitar",
    ]
    texts = [
        "the " + " ".join(rng.sample(topic_terms[i % 2].split(), 3)) for i in range(200)
    ] + [None, "the"]
    comments = [
        stored(record_id, text=text, service_score=-0.9)
        for record_id, text in enumerate(texts)
    ]
    result = hate_topics(
        create_input_df(
            spark, "video_comments", [*comments, stored(999, text=topic_terms[0])]
        ),
        topics=2,
    )
    rows = sorted(collect_sorted_rows(result, "record_id", "topic", "topic_terms"))
    assert [set(row[2].split()) for row in rows[:200]] == [
        set(topic_terms[i % 2].split()) for i in range(200)
    ]
    assert rows[200:] == [(200, 2, ""), (201, 2, "")]


def test_topic_model_finds_topic_with_rare_terms(spark):
    frequent_terms = " ".join(
        "x" + "".join(letters)
        for letters in itertools.product("abcdefghijklm", repeat=4)
    )
    texts = [frequent_terms] * 3 + [
        "referee penalty",
        "penalty offside",
        "offside referee",
    ]
    comments = [
        stored(record_id, text=text, service_score=-0.9)
        for record_id, text in enumerate(texts)
    ]
    actual = collect_sorted_rows(
        hate_topics(create_input_df(spark, "video_comments", comments), topics=2),
        "record_id",
        "topic_terms",
    )
    assert [terms for _, terms in actual[3:]] == ["offside penalty referee"] * 3


def test_topics_are_independent_of_partitioning(spark, data_root):
    comments = DataFolder(spark, data_root / "sf0.01").table("video_comments")
    assert collect_sorted_rows(
        hate_topics(comments.repartition(3))
    ) == collect_sorted_rows(hate_topics(comments.repartition(7)))


def test_every_hate_comment_is_assigned_a_topic(spark, data_dir):
    result = models.hate_topics(spark, data_dir)
    assert_matches_sql(
        result,
        build_query("SELECT record_id, video_id FROM stored WHERE hateful"),
        data_dir,
    )
    assert result.where("topic IS NULL OR topic_terms IS NULL").isEmpty()
    assert result.toPandas().topic.value_counts(normalize=True).max() < 0.6
