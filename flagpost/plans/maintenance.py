"""Table maintenance plans: upserts, score retries and moderator verdicts."""

from pyspark.sql import DataFrame, SparkSession

from flagpost.jobs.corrections import RetriedResults, ReviewedResults
from flagpost.jobs.upserts import upsert_catalog, upsert_comments
from flagpost.session import scratch_folder
from flagpost.sources.tables import DataFolder, split_at_time_midpoint


def retry_failed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages with their first call's score, update ``NA`` rows from retries, and return both result tables."""
    data = DataFolder(spark, data_dir)
    results = RetriedResults(spark, scratch_folder(spark, "retried"))
    results.load(data.table("comment_messages"), data.table("service_calls"))
    results.merge(data.table("service_calls"))
    return results.tables.read().select(
        "message_id", "table_name", "score", "sentiment", "repaired"
    )


def apply_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load comments with the service's labels, merge in moderator verdicts, and return both result tables."""
    data = DataFolder(spark, data_dir)
    results = ReviewedResults(spark, scratch_folder(spark, "reviewed"))
    results.load(data.table("video_comments"))
    results.merge(data.table("moderator_reviews"))
    merged_df = results.tables.read().withColumnRenamed("sentiment", "final_label")
    return merged_df.select(
        "record_id", "table_name", "machine_label", "final_label", "review_id"
    )


def merge_comment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert comments in two chronological batches and return the latest version of each comment."""
    output_dir = scratch_folder(spark, "comments")
    earlier, later = split_at_time_midpoint(
        DataFolder(spark, data_dir).table("video_comments"), "received_at"
    )
    upsert_comments(earlier, output_dir)
    return (
        upsert_comments(later, output_dir).read().drop("received_at", "lone_record_id")
    )


def video_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert search results in two chronological batches and return each video with its latest metadata."""
    output_dir = scratch_folder(spark, "catalog")
    earlier, later = split_at_time_midpoint(
        DataFolder(spark, data_dir).table("search_responses"), "fetched_at"
    )
    upsert_catalog(earlier, output_dir)
    return upsert_catalog(later, output_dir).read().drop("last_search_id")
