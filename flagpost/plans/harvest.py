"""Plans that transform raw search responses and thread pages into comment messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.jobs.harvest import RESOURCE, IncrementalHarvest, harvest, write_resources
from flagpost.operators import searches, threads
from flagpost.operators.layout import repeat_rows
from flagpost.schemas import COMMENT
from flagpost.session import scratch_folder
from flagpost.sources.tables import DataFolder, split_at_time_midpoint
from flagpost.sources.topics import Topic


def _searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).spread_table("search_responses")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).spread_table("thread_pages")


def _read_published_comments(topic: Topic) -> DataFrame:
    return (
        topic.read()
        .select(F.from_json(F.col("payload").cast("string"), COMMENT).alias("sent"))
        .select("sent.*")
    )


def read_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every search result with its position, regardless of resource kind."""
    return searches.search_items(_searches(spark, data_dir)).select(*RESOURCE.names)


def split_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write videos, playlists and channels to separate tables and return their union."""
    tables = write_resources(
        _searches(spark, data_dir), scratch_folder(spark, "resources"), batch=0
    )
    return tables.read().drop("table_name")


def search_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos in the search results."""
    return searches.resources(_searches(spark, data_dir), "video").select(
        *RESOURCE.names
    )


def search_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlists in the search results."""
    return searches.resources(_searches(spark, data_dir), "playlist").select(
        *RESOURCE.names
    )


def search_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels in the search results."""
    return searches.resources(_searches(spark, data_dir), "channel").select(
        *RESOURCE.names
    )


def count_search_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos, playlists and channels returned by each search."""
    return searches.count_items_by_kind(_searches(spark, data_dir))


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten videos of each search for crawling."""
    return searches.select_videos(_searches(spark, data_dir)).drop("fetched_at")


def read_thread_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw page's parse status, next token and thread count (null if it has no ``items`` array)."""
    parsed = threads.parse_pages(_pages(spark, data_dir))
    return parsed.select(
        "video_id",
        "page_no",
        "readable",
        "next_token",
        F.array_size("items").alias("threads"),
    )


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that belong to each video's crawl."""
    return threads.summarize_crawl_pages(_pages(spark, data_dir)).select(
        "video_id", "page_no", "next_token", "threads"
    )


def flatten_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all pages to one row per top-level comment or embedded reply, with its position."""
    return threads.flatten(_pages(spark, data_dir)).drop("parent_user_id")


def top_level_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level comment of each thread."""
    return (
        flatten_threads(spark, data_dir)
        .filter(F.col("reply_pos") == 0)
        .drop("reply_pos")
    )


def reply_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedded reply with the author of its parent comment."""
    return threads.flatten(_pages(spark, data_dir), min_replies=1).filter(
        F.col("reply_pos") > 0
    )


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl completeness and the resume token for each selected video."""
    return threads.audit_crawls(_searches(spark, data_dir), _pages(spark, data_dir))


def harvest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments on each search's top ten videos, once per selection, without publishing them."""
    return repeat_rows(
        threads.get_selected_comments(
            _searches(spark, data_dir), _pages(spark, data_dir)
        ),
        "times",
    )


def harvest_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comments on each search's top ten videos and return the messages read back from the topic."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "topic")
    return _read_published_comments(
        harvest(
            spark, data.path("search_responses"), data.path("thread_pages"), output_dir
        )
    )


def harvest_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest searches in two chronological batches and return each video's first selection and published count."""
    root = scratch_folder(spark, "incremental-harvest")
    job = IncrementalHarvest(spark, f"{root}/state", f"{root}/comments")
    for batch_df in split_at_time_midpoint(_searches(spark, data_dir), "fetched_at"):
        job.run(batch_df, _pages(spark, data_dir))
    published_counts = (
        _read_published_comments(job.topic)
        .groupBy("video_id")
        .agg(F.count("*").alias("published"))
    )
    return (
        job.videos().join(published_counts, "video_id", "left").fillna(0, ["published"])
    )
