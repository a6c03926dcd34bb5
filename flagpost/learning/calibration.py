"""Calibration of external service scores against moderator verdicts, and per-term score weights."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagpost.functions.labels import is_service_scored
from flagpost.functions.text import tokens
from flagpost.operators.cleaning import normalize
from flagpost.operators.feedback import with_verdicts
from flagpost.session import checkpoint_dataframe


def hate_probabilities(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate the probability that moderators confirm hate, as a non-increasing function of the score.

    Scores are binned to thousandths, so the isotonic fit uses at most 2,001 weighted points regardless of input size.
    """
    score_bins = checkpoint_dataframe(
        with_verdicts(comments.filter(is_service_scored()), reviews, "inner")
        .groupBy(
            F.round(F.col("service_score") * 1000)
            .cast("int")
            .alias("score_thousandths")
        )
        .agg(F.count("*").alias("reviewed"), F.count_if("verdict").alias("confirmed"))
    )
    points = score_bins.withColumns(
        {
            "level": F.col("score_thousandths").cast("double"),
            "rate": F.col("confirmed") / F.col("reviewed"),
        }
    )
    estimator = IsotonicRegression(
        featuresCol="level",
        labelCol="rate",
        weightCol="reviewed",
        predictionCol="p_hate",
        isotonic=False,
    )
    return estimator.fit(points).transform(points).select(*score_bins.columns, "p_hate")


def term_weights(
    comments: DataFrame, min_comments: int = 20, penalty: float = 5.0
) -> DataFrame:
    """Estimate the effect on the service score of each token found in at least ``min_comments`` scored comments.

    ``weight`` is the slope of a univariate ridge regression of the score on token presence. All slopes come from a
    single aggregation, so vocabulary size is unlimited. Co-occurrence is not controlled for: a neutral term that
    often appears with hateful terms picks up some of their weight.
    """
    scored = comments.filter(is_service_scored() & F.col("text").isNotNull())
    num_rows, mean_score = scored.agg(F.count("*"), F.avg("service_score")).first()
    doc_freq = F.count("*")
    slope = F.sum(F.col("service_score") - (mean_score or 0.0)) / (
        doc_freq * (1 - doc_freq / max(num_rows, 1)) + penalty
    )
    return (
        normalize(scored)
        .withColumn("term", F.explode(F.array_distinct(tokens(F.col("preprocessed")))))
        .groupBy("term")
        .agg(doc_freq.alias("comments"), slope.alias("weight"))
        .filter(F.col("comments") >= min_comments)
    )
