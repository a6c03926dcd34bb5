"""Predict each author's risk of posting hate in the near future."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.functions.instants import DAY, to_micros
from flagpost.functions.labels import is_service_hate, is_service_scored
from flagpost.learning.fitting import (
    CONVERGENCE_PARAMS,
    HOLDOUT_HORIZON,
    cache_for_training,
)
from flagpost.session import cached, checkpoint_dataframe
from flagpost.sources.tables import get_time_range_micros

# A day's weight in an author's features decays by a factor of e over this many days.
_DECAY_DAYS = 28

# Pseudocount of neutral comments that shrinks an author's hate rate and mean score toward zero.
_SMOOTHING = 3

# L2 penalty on the summed loss. The features are correlated, so with few positives the weights need regularization.
_PENALTY = 100.0


def _aggregate_author_days(comments: DataFrame, cutoff_micros: int) -> DataFrame:
    """Aggregate by author and 24-hour window. ``age`` is 1 just before the cutoff, and at most 0 at or after it."""
    age = F.ceil((cutoff_micros - F.unix_micros("received_at")) / to_micros(DAY))
    return (
        comments.dropna(subset="user_id")
        .groupBy("user_id", age.alias("age"))
        .agg(
            F.count("*").alias("comments"),
            F.count_if(is_service_hate()).alias("hate"),
            F.count_if(is_service_scored()).alias("scored"),
            F.sum(
                F.when(is_service_scored(), F.col("service_score")).otherwise(0.0)
            ).alias("score_sum"),
        )
    )


def _build_author_features(daily_stats: DataFrame, history_days: float) -> DataFrame:
    """Build each author's ``features`` from days before the cutoff, and the ``offended`` label from the rest."""
    is_past = F.col("age") > 0
    has_hate = F.col("hate") > 0

    def sum_before_cutoff(value: Column) -> Column:
        return F.sum(F.when(is_past, value))

    # Counting days rather than comments limits the influence of a single burst. Normalizing by the decayed history
    # length keeps rates comparable with those in training, where the history is shorter.
    weight = F.exp(-F.col("age") / _DECAY_DAYS) / (
        1 - math.exp(-max(history_days, 1) / _DECAY_DAYS)
    )
    features = F.array(
        F.log1p(sum_before_cutoff(weight)),
        F.log1p(sum_before_cutoff(weight * has_hate.cast("int"))),
        sum_before_cutoff(F.col("hate"))
        / (sum_before_cutoff(F.col("scored")) + _SMOOTHING),
        sum_before_cutoff(F.col("score_sum"))
        / (sum_before_cutoff(F.col("scored")) + _SMOOTHING),
    )
    return (
        daily_stats.groupBy("user_id")
        .agg(
            sum_before_cutoff(F.col("comments")).alias("past_comments"),
            sum_before_cutoff(F.col("hate")).alias("past_hate"),
            F.bool_or(~is_past & has_hate).alias("offended"),
            features.alias("features"),
        )
        .dropna(subset="past_comments")
    )


def _fit_risk_model(authors: DataFrame) -> Column:
    """Fit the probability of ``offended`` as an expression over ``features``, or a constant if a class is missing."""
    labelled = authors.select(
        array_to_vector(F.col("features")), F.col("offended").cast("double")
    )
    with cached(labelled.toDF("features", "label")) as examples:
        num_examples, num_positives = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if not 0 < num_positives < num_examples:
            return F.lit((num_positives + 1) / (num_examples + 2))
        model = LogisticRegression(
            regParam=_PENALTY / num_examples, **CONVERGENCE_PARAMS
        ).fit(cache_for_training(examples))
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def author_risk(
    comments: DataFrame, horizon_days: int = HOLDOUT_HORIZON.days
) -> DataFrame:
    """Predict each author's ``risk`` of posting hate in the table's last ``horizon_days``, using only earlier data.

    The model is trained with the cutoff shifted back one horizon, so no labels leak from the prediction window.
    ``offended`` holds the observed outcome.
    """
    start_micros, end_micros = (
        micros or 0 for micros in get_time_range_micros(comments, "received_at")
    )
    cutoff_micros = end_micros - horizon_days * to_micros(DAY)
    history_days = (cutoff_micros - start_micros) / to_micros(DAY)
    daily_stats = checkpoint_dataframe(_aggregate_author_days(comments, cutoff_micros))
    training_stats = daily_stats.filter(F.col("age") > 0).withColumn(
        "age", F.col("age") - horizon_days
    )
    risk = _fit_risk_model(
        _build_author_features(training_stats, history_days - horizon_days)
    )
    return (
        _build_author_features(daily_stats, history_days)
        .withColumn("risk", risk)
        .drop("features")
    )
