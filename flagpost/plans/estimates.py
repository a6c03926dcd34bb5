"""Plans for sketch-based approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from flagpost.analytics import review, sketches
from flagpost.session import scratch_folder
from flagpost.sources.store import AppendTable
from flagpost.sources.tables import DataFolder


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author counts for all comments and for hate comments, per video and overall."""
    return sketches.distinct_authors(
        DataFolder(spark, data_dir).table("video_comments")
    )


def approx_rolling_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches, then use only those to estimate distinct offenders over the last 1, 7 and 28 days."""
    sketch_table = AppendTable(
        spark, scratch_folder(spark, "daily-offenders"), sketches.DAILY_OFFENDERS
    )
    sketch_table.write(
        sketches.daily_offenders(DataFolder(spark, data_dir).table("video_comments")),
        batch=0,
    )
    return sketches.rolling_offenders(sketch_table.read())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment score quantiles for each video."""
    return sketches.score_quantiles(DataFolder(spark, data_dir).table("video_comments"))


def approx_service_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's daily call volume and approximate latency percentiles, by outcome."""
    return sketches.service_latency(DataFolder(spark, data_dir).table("service_calls"))


def approx_frequent_hate_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams in hate comments."""
    return sketches.frequent_phrases(
        DataFolder(spark, data_dir).spread_table("video_comments")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of 20 comments per day and label for moderators to audit."""
    return review.audit_sample(DataFolder(spark, data_dir).table("video_comments"))
