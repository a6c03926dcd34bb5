"""Moderator review analytics: queues, audit samples, threshold evaluation, agreement and turnaround time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagpost.functions.instants import DAY, HOUR, to_micros, utc_day
from flagpost.functions.labels import is_hate, sentiment_label, is_service_hate
from flagpost.functions.ordering import last_by
from flagpost.operators.feedback import with_verdicts
from flagpost.operators.layout import lookup


def _top_n_per_group(
    df: DataFrame, keys: list[str], sort_keys: list[Column | str], size: int
) -> DataFrame:
    """Return the top ``size`` rows per group, with their rank (``place``) and group size (``group_rows``).

    Spark applies the ``row_number`` limit in each task before the shuffle. Counting over the same window would
    disable that optimization, so group sizes are computed separately.
    """
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_keys))
    )
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    return ranked.filter(F.col("place") <= size).join(group_sizes, keys)


def build_review_queue(
    comments: DataFrame, reviews: DataFrame, size: int = 10
) -> DataFrame:
    """Return each video's lowest-scoring hate comments with no verdict, and its total backlog (``waiting``)."""
    reviewed_ids = (
        reviews.filter(F.col("is_hate").isNotNull()).select("record_id").distinct()
    )
    pending = comments.filter(is_service_hate() & F.col("video_id").isNotNull()).join(
        reviewed_ids, "record_id", "anti"
    )
    return _top_n_per_group(
        pending, ["video_id"], ["service_score", "received_at", "record_id"], size
    ).select(
        "video_id",
        F.col("place").alias("queue_rank"),
        "record_id",
        "user_id",
        "text",
        "service_score",
        F.col("group_rows").alias("waiting"),
    )


def audit_sample(comments: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a sample stratified by UTC day and label (hate, normal or unscored), uniform within each stratum.

    Comments are ranked by a hash of the seed and their id, so the sample is independent of row order. ``weight`` is
    the inverse of the sampling probability.
    """
    strata = comments.select(
        utc_day("received_at").alias("day"),
        sentiment_label(F.col("service_score")).alias("sentiment"),
        "record_id",
    )
    sample_hash = F.xxhash64(F.lit(seed), "record_id")
    return _top_n_per_group(
        strata, ["day", "sentiment"], [sample_hash, "record_id"], size
    ).select(
        "day",
        "sentiment",
        F.col("place").alias("slot"),
        "record_id",
        F.col("group_rows").alias("stratum_rows"),
        (F.col("group_rows") / F.least("group_rows", F.lit(size))).alias("weight"),
    )


def confusion_matrix_aggs(is_flagged: Column, verdict: Column) -> list[Column]:
    """Build aggregates for the confusion matrix, precision and recall. Rows with a null verdict are excluded."""
    has_verdict = verdict.isNotNull()
    true_pos = F.count_if(is_flagged & verdict)
    return [
        true_pos.alias("true_pos"),
        F.count_if(is_flagged & ~verdict).alias("false_pos"),
        F.count_if(~is_flagged & verdict).alias("false_neg"),
        F.count_if(~is_flagged & ~verdict).alias("true_neg"),
        F.try_divide(true_pos, F.count_if(is_flagged & has_verdict)).alias(
            "hate_precision"
        ),
        F.try_divide(true_pos, F.count_if(verdict)).alias("hate_recall"),
    ]


def evaluate_thresholds(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute alert volume, precision and recall at each service score threshold from -1.0 to 0.0 in one pass."""
    metrics = []
    for tenths in range(-10, 1):
        is_flagged = is_hate(F.col("service_score"), tenths / 10)
        volume = F.count_if(is_flagged).alias("flagged")
        metrics.append(
            F.struct(
                F.lit(tenths).alias("threshold_tenths"),
                volume,
                *confusion_matrix_aggs(is_flagged, F.col("verdict"))
            )
        )
    return (
        with_verdicts(comments, reviews)
        .agg(F.array(*metrics).alias("rows"))
        .select(F.inline("rows"))
    )


def moderator_agreement(reviews: DataFrame) -> DataFrame:
    """Compute how often each moderator agrees with the majority of the other reviewers of the same comment.

    Only a moderator's latest verdict per comment is used. ``compared`` excludes comments with no other reviewers and
    those where the other votes are tied.
    """
    latest_verdicts = (
        reviews.dropna(subset="is_hate")
        .groupBy("record_id", "reviewer")
        .agg(last_by("is_hate", "reviewed_at", "review_id").alias("verdict"))
    )
    vote = F.when(F.col("verdict"), 1).otherwise(-1)
    peer_vote_margin = F.col("balance") - vote
    return (
        lookup(
            latest_verdicts,
            latest_verdicts.groupBy("record_id").agg(F.sum(vote).alias("balance")),
            ["record_id"],
        )
        .groupBy(F.col("reviewer").alias("moderator"))
        .agg(
            F.count("*").alias("judged"),
            F.count_if("verdict").alias("called_hate"),
            F.count_if(peer_vote_margin != 0).alias("compared"),
            F.count_if(peer_vote_margin * vote > 0).alias("agreed"),
        )
        .withColumn("agreement", F.try_divide("agreed", "compared"))
    )


def turnaround(
    comments: DataFrame, reviews: DataFrame, sla: timedelta = DAY
) -> DataFrame:
    """Count hate comments reviewed overall and within ``sla`` per UTC arrival date, with mean time to first verdict."""
    first_verdicts = (
        reviews.dropna(subset="is_hate")
        .groupBy("record_id")
        .agg(F.min("reviewed_at").alias("judged_at"))
    )
    wait_micros = F.unix_micros("judged_at") - F.unix_micros("received_at")
    return (
        comments.filter(is_service_hate())
        .join(first_verdicts, "record_id", "left")
        .groupBy(utc_day("received_at").alias("day"))
        .agg(
            F.count("*").alias("hate"),
            F.count("judged_at").alias("judged"),
            F.count_if(wait_micros <= to_micros(sla)).alias("judged_in_time"),
            F.avg(wait_micros / to_micros(HOUR)).alias("mean_wait_hours"),
        )
    )
