"""Feedback on comments: logged sentiment service responses and moderator verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.functions.labels import is_scored
from flagpost.operators.layout import lookup


def call_score() -> Column:
    """Extract the score from a service call log row, or null if the call returned no score."""
    score = F.col("response.document_sentiment.score").cast("double")
    return F.when(is_scored(score), score)


def get_first_calls(calls: DataFrame) -> DataFrame:
    """Return the ``call_id`` and ``score`` of each message's earliest call."""
    call = F.struct("called_at", "call_id", call_score().alias("score"))
    return (
        calls.groupBy("message_id")
        .agg(F.min(call).alias("call"))
        .select("message_id", "call.call_id", "call.score")
    )


def with_first_call_scores(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the ``score`` of each message's first call, or null if that call failed or no call was made."""
    return lookup(
        messages, get_first_calls(calls).drop("call_id"), ["message_id"], "left"
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` for each ``record_id``, ignoring skipped reviews."""
    review = F.struct("reviewed_at", "review_id", F.col("is_hate").alias("verdict"))
    completed_reviews = reviews.filter(F.col("is_hate").isNotNull())
    return (
        completed_reviews.groupBy("record_id")
        .agg(F.max(review).alias("latest"))
        .select("record_id", "latest.*")
    )


def with_verdicts(
    comments: DataFrame, reviews: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each stored comment's ``verdict``. Use ``how="inner"`` to keep only comments that have one."""
    return comments.join(
        get_latest_verdicts(reviews).select("record_id", "verdict"), "record_id", how
    )
