"""Exact reports for analysts and moderators."""

from pyspark.sql import DataFrame, SparkSession

from flagpost.analytics import (
    alerts,
    authors,
    lookalikes,
    networks,
    rates,
    replies,
    review,
    service,
    wording,
)
from flagpost.operators.messages import filter_valid_messages, parse_alerts
from flagpost.operators.scoring import LexiconScorer
from flagpost.sources.tables import DataFolder


def hate_rate_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hate rate and the number of unscored comments per video."""
    return rates.by_video(DataFolder(spark, data_dir).table("video_comments"))


def hate_rate_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hate rate across the videos selected for each search keyword."""
    data = DataFolder(spark, data_dir)
    return rates.by_keyword(
        data.table("search_responses"), data.table("video_comments")
    )


def daily_hate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day hate rates, and count first-time offenders per day."""
    return rates.daily_trend(DataFolder(spark, data_dir).table("video_comments"))


def hate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in each video's hate comments relative to the preceding 24 hours."""
    return rates.detect_spikes(DataFolder(spark, data_dir).table("video_comments"))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors with at least three distinct hate comments."""
    return authors.repeat_offenders(DataFolder(spark, data_dir).table("video_comments"))


def label_changing_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments whose label changed to or from hate after editing."""
    return authors.label_changing_edits(
        DataFolder(spark, data_dir).table("video_comments")
    )


def author_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each author's display name history with validity intervals (SCD Type 2)."""
    return authors.name_history(DataFolder(spark, data_dir).table("video_comments"))


def alert_author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its author's comment history as of the alert's publish time."""
    data = DataFolder(spark, data_dir)
    valid_alerts = filter_valid_messages(
        parse_alerts(data.spread_table("alert_messages"))
    )
    return alerts.author_history(valid_alerts, data.table("video_comments"))


def hate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute odds ratios for terms in hate comments versus normal comments."""
    return wording.term_odds_ratios(
        DataFolder(spark, data_dir).spread_table("video_comments")
    )


def disguised_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find obfuscated spellings of hostile terms that evade lexicon matching."""
    data = DataFolder(spark, data_dir)
    return wording.find_obfuscated_terms(
        data.spread_table("video_comments"), data.table("sentiment_lexicon")
    )


def mention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the handles mentioned in hate comments."""
    return wording.mention_targets(DataFolder(spark, data_dir).table("video_comments"))


def copy_paste_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hate messages posted by at least three accounts on the same day."""
    return wording.find_copy_paste_messages(
        DataFolder(spark, data_dir).spread_table("video_comments")
    )


def reply_hate_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hate rate of replies by video and parent comment sentiment."""
    data = DataFolder(spark, data_dir)
    return replies.hate_by_parent(
        data.spread_table("thread_pages"),
        LexiconScorer(data.table("sentiment_lexicon")),
    )


def pile_on_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find threads with hate replies from at least three users other than the top-level author."""
    data = DataFolder(spark, data_dir)
    return replies.detect_pile_ons(
        data.spread_table("thread_pages"),
        LexiconScorer(data.table("sentiment_lexicon")),
    )


def raid_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts that raid videos together."""
    return networks.raid_groups(DataFolder(spark, data_dir).table("video_comments"))


def reply_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank and hate comment count of each author in the reply graph."""
    data = DataFolder(spark, data_dir)
    return networks.reply_influence(
        data.spread_table("thread_pages"),
        LexiconScorer(data.table("sentiment_lexicon")),
    )


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign authors to communities based on shared videos, with hate metrics for each community."""
    return networks.communities(DataFolder(spark, data_dir).table("video_comments"))


def missed_hate_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged comments without a verdict that have Jaccard similarity >= 0.7 to moderator-confirmed hate."""
    data = DataFolder(spark, data_dir)
    return lookalikes.find_missed_hate(
        data.spread_table("video_comments"), data.table("moderator_reviews")
    )


def worst_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review queue from each video's ten lowest-scoring hate comments without a verdict."""
    data = DataFolder(spark, data_dir)
    return review.build_review_queue(
        data.table("video_comments"), data.table("moderator_reviews")
    )


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review counts and turnaround time for each day's hate comments."""
    data = DataFolder(spark, data_dir)
    return review.turnaround(
        data.table("video_comments"), data.table("moderator_reviews")
    )


def moderator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each moderator agrees with the majority of a comment's other reviewers."""
    return review.moderator_agreement(
        DataFolder(spark, data_dir).table("moderator_reviews")
    )


def threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at each threshold from -1.0 to 0.0."""
    data = DataFolder(spark, data_dir)
    return review.evaluate_thresholds(
        data.table("video_comments"), data.table("moderator_reviews")
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of lexicon scorer labels against external service labels."""
    data = DataFolder(spark, data_dir)
    matrix = service.agreement(
        data.spread_table("video_comments"),
        LexiconScorer(data.table("sentiment_lexicon")),
    )
    return matrix.withColumnRenamed("label", "lexicon_label")


def reconcile_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned service calls and messages that were not scored exactly once."""
    data = DataFolder(spark, data_dir)
    return service.reconcile(
        data.spread_table("comment_messages"), data.table("service_calls")
    )


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which more than half of each hour's service calls failed."""
    return service.detect_outages(DataFolder(spark, data_dir).table("service_calls"))


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the distribution of service scores."""
    return service.weekly_drift(DataFolder(spark, data_dir).table("video_comments"))
