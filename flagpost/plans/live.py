"""Plans for the streaming jobs that run alongside the main job. Each runs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from flagpost.operators.messages import filter_valid_messages, parse_alerts
from flagpost.operators.scoring import LexiconScorer
from flagpost.operators.threads import THREAD_KEY
from flagpost.session import scratch_folder
from flagpost.sources.tables import DataFolder
from flagpost.sources.topics import ParquetTopic
from flagpost.streaming.alerts import (
    AlertEnricher,
    SessionTracker,
    StrikeCounter,
    SurgeDetector,
)
from flagpost.streaming.comments import (
    ServiceResponseJoiner,
    HourlyHateCounts,
    ExactlyOnceModerator,
)
from flagpost.streaming.moderation import ALERT_WITH_POSITION, moderate_pages
from flagpost.streaming.runner import TO_COMPLETION


def stream_thread_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate thread pages as they arrive and return the alerts with each comment's position."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "pages")
    scorer = LexiconScorer(data.table("sentiment_lexicon"))
    topic = ParquetTopic(spark, f"{output_dir}/alerts")
    moderate_pages(
        data.stream("thread_pages"),
        output_dir,
        scorer,
        alerts=topic,
        mode=TO_COMPLETION,
    )
    alerts = filter_valid_messages(parse_alerts(topic.read(), ALERT_WITH_POSITION))
    return alerts.select(
        *THREAD_KEY, "reply_pos", "user_id", "parent_user_id", "text", "score"
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages and moderate each message exactly once."""
    data = DataFolder(spark, data_dir)
    job = ExactlyOnceModerator(spark, scratch_folder(spark, "once-only"))
    job.start(
        data.stream("comment_messages"),
        LexiconScorer(data.table("sentiment_lexicon")),
        mode=TO_COMPLETION,
    )
    return job.results.read().select(
        "message_id",
        "publish_time",
        "video_id",
        "user_id",
        "text",
        "score",
        "sentiment",
    )


def stream_hourly_hate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the comment stream into total and hate comment counts per video and hour."""
    data = DataFolder(spark, data_dir)
    job = HourlyHateCounts(spark, scratch_folder(spark, "hourly"))
    job.start(
        data.stream("comment_messages"),
        LexiconScorer(data.table("sentiment_lexicon")),
        mode=TO_COMPLETION,
    )
    return job.counts.read()


def stream_join_service_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each message to its service responses within ten minutes, labelling unmatched messages ``NA``."""
    data = DataFolder(spark, data_dir)
    job = ServiceResponseJoiner(spark, scratch_folder(spark, "answers"))
    job.start(
        data.spread_stream("comment_messages"),
        data.stream("service_calls"),
        TO_COMPLETION,
    )
    return job.results.read().drop("published")


def stream_alert_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a video has alerts from at least three distinct authors."""
    job = SurgeDetector(spark, scratch_folder(spark, "surges"))
    job.start(DataFolder(spark, data_dir).stream("alert_messages"), TO_COMPLETION)
    return job.surges.read()


def stream_hate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's alerts, starting a new session after a gap of more than 30 minutes."""
    job = SessionTracker(spark, scratch_folder(spark, "sessions"))
    job.start(DataFolder(spark, data_dir).stream("alert_messages"), TO_COMPLETION)
    return job.sessions.read()


def stream_author_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strikes per author and record the third strike, which triggers a suspension."""
    job = StrikeCounter(spark, scratch_folder(spark, "strikes"))
    job.start(DataFolder(spark, data_dir).stream("alert_messages"), TO_COMPLETION)
    return job.authors.read().drop("earliest")


def stream_enrich_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the video title and the author's total and hate comment counts."""
    data = DataFolder(spark, data_dir)
    job = AlertEnricher(spark, scratch_folder(spark, "enriched"))
    searches = data.spread_table("search_responses")
    comments = data.table("video_comments")
    job.start(data.stream("alert_messages"), searches, comments, TO_COMPLETION)
    enriched = job.enriched.read()
    return enriched.select(
        "message_id",
        "video_id",
        "user_id",
        "score",
        "title",
        "author_comments",
        "author_hate",
    )
