"""Jobs that publish comment messages from landed searches and pages, or from a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.operators.layout import repeat_rows, repartition_if_small
from flagpost.operators.messages import encode_messages
from flagpost.operators.searches import (
    KINDS,
    VIDEOS_PER_SEARCH,
    resources,
    select_videos,
)
from flagpost.operators.threads import get_crawled_comments, get_selected_comments
from flagpost.schemas import COMMENT, INT, LONG, STRING, TIMESTAMP, build_schema
from flagpost.session import checkpoint_dataframe
from flagpost.sources.partitioned import PartitionedAppendTable
from flagpost.sources.store import SplitTable
from flagpost.sources.tables import read_table, require_columns
from flagpost.sources.topics import Topic, open_topic

RESOURCE = build_schema(
    search_id=LONG,
    query=STRING,
    pos=INT,
    kind=STRING,
    resource_id=STRING,
    title=STRING,
    description=STRING,
    url=STRING,
)
SELECTION = build_schema(
    video_id=STRING, fetched_at=TIMESTAMP, search_id=LONG, video_rank=INT
)


def harvest(
    spark: SparkSession,
    searches_path: str,
    pages_path: str,
    output: str | Topic,
    limit: int = VIDEOS_PER_SEARCH,
) -> Topic:
    """Publish every comment and reply of the first ``limit`` videos of each search, once per selection."""
    comments = get_selected_comments(
        repartition_if_small(read_table(spark, "search_responses", searches_path)),
        repartition_if_small(read_table(spark, "thread_pages", pages_path)),
        limit,
    )
    topic = open_topic(spark, output)
    topic.publish(repeat_rows(encode_messages(comments, COMMENT.names), "times"))
    return topic


def publish_table(comments: DataFrame, output: str | Topic) -> Topic:
    """Append one message per stored comment to a topic, for replay through the moderation stream."""
    require_columns(comments, COMMENT.names)
    topic = open_topic(comments.sparkSession, output)
    topic.publish(encode_messages(comments.select(*COMMENT.names)))
    return topic


def write_resources(searches: DataFrame, output: str, batch: int) -> SplitTable:
    """Write search results to the ``videos``, ``playlists`` and ``channels`` tables."""
    tables = SplitTable(
        searches.sparkSession, output, RESOURCE, [f"{kind}s" for kind in KINDS]
    )
    tables.write(
        resources(searches).withColumn("table_name", F.concat("kind", F.lit("s"))),
        batch,
    )
    return tables


class IncrementalHarvest:
    """Publishes each video's comments only once, in the first run that selects the video.

    The selection history and the harvested videos are persisted under ``state_path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        output: str | Topic,
        limit: int = VIDEOS_PER_SEARCH,
    ):
        self.state = state_path
        self.selections = PartitionedAppendTable(
            spark, f"{state_path}/selections", SELECTION, "fetched_at"
        )
        self.harvested = PartitionedAppendTable(
            spark, f"{state_path}/harvested", SELECTION, "video_id"
        )
        self.topic = open_topic(spark, output)
        self.limit = limit

    def run(self, searches: DataFrame, pages: DataFrame) -> None:
        """Ingest new searches and process all pending batches, including any left by an interrupted run."""
        selected = select_videos(searches, self.limit).dropna(subset="video_id")
        latest_batch = self.selections.append_unseen(selected, "search_id")
        for batch in range(self.harvested.next_batch(), latest_batch + 1):
            selected = self.selections.read(batch)
            new_videos = checkpoint_dataframe(
                selected.groupBy("video_id")
                .agg(
                    F.min(F.struct("fetched_at", "search_id", "video_rank")).alias(
                        "first"
                    )
                )
                .select("video_id", "first.*")
                .join(self.harvested.beside(selected, batch), "video_id", "anti")
            )
            comments = get_crawled_comments(pages, new_videos.select("video_id"))
            self.topic.publish(encode_messages(comments), self.state, batch)
            self.harvested.write(new_videos, batch)

    def videos(self) -> DataFrame:
        """Return each harvested video with the selection that published it and its count of ``skipped`` selections."""
        skipped_counts = (
            self.selections.read()
            .groupBy("video_id")
            .agg((F.count("*") - 1).alias("skipped"))
        )
        return self.harvested.read().drop("fetched_at").join(skipped_counts, "video_id")
