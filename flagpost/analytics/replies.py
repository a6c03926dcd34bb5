"""Hate metrics for replies within comment threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagpost.functions.labels import HATE
from flagpost.operators.moderation import moderate
from flagpost.operators.scoring import Scorer
from flagpost.operators.threads import THREAD_KEY, flatten


def hate_by_parent(pages: DataFrame, scorer: Scorer) -> DataFrame:
    """Count replies and hate replies by video and the top-level comment's sentiment label."""
    is_reply = F.col("reply_pos") > 0
    return (
        moderate(flatten(pages), scorer)
        .groupBy(*THREAD_KEY)
        .agg(
            F.min_by("sentiment", "reply_pos").alias("parent_sentiment"),
            F.count_if(is_reply).alias("replies"),
            F.count_if(is_reply & (F.col("sentiment") == HATE)).alias("hate_replies"),
        )
        .groupBy("video_id", "parent_sentiment")
        .agg(
            F.count("*").alias("threads"),
            F.count_if(F.col("replies") > 0).alias("answered"),
            F.sum("replies").alias("replies"),
            F.sum("hate_replies").alias("hate_replies"),
        )
        .withColumn("hate_reply_rate", F.try_divide("hate_replies", "replies"))
    )


def detect_pile_ons(
    pages: DataFrame, scorer: Scorer, min_attackers: int = 3
) -> DataFrame:
    """Find threads with hate replies from at least ``min_attackers`` authors other than the top-level author."""
    replies = flatten(pages, min_replies=min_attackers).filter(F.col("reply_pos") > 0)
    author = F.col("user_id")
    is_attack = (
        (F.col("sentiment") == HATE)
        & author.isNotNull()
        & ~author.eqNullSafe(F.col("parent_user_id"))
    )
    return (
        moderate(replies, scorer)
        .groupBy(*THREAD_KEY, F.col("parent_user_id").alias("target_user_id"))
        .agg(
            F.count("*").alias("replies"),
            F.count_if(is_attack).alias("attacks"),
            F.count_distinct(F.when(is_attack, author)).alias("attackers"),
            F.min(F.when(is_attack, F.col("score"))).alias("worst_score"),
        )
        .filter(F.col("attackers") >= min_attackers)
    )
