"""Idempotent upsert jobs that tolerate out-of-order and duplicate loads.

Each job appends a load's new rows to a history table, then merges every pending history batch into the current
table. If a run is interrupted between the two steps, the next run completes it. Both steps read and write only the
partitions affected by the load.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagpost.functions.labels import sentiment_label
from flagpost.functions.ordering import last_by
from flagpost.operators.searches import video_catalog, extract_video_occurrences
from flagpost.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from flagpost.session import cached
from flagpost.sources.partitioned import PartitionedAppendTable, KeyedTable

VERSION = build_schema(
    record_id=LONG,
    video_id=STRING,
    user_id=STRING,
    timestamp=TIMESTAMP,
    text=STRING,
    sentiment=STRING,
    received_at=TIMESTAMP,
    lone_record_id=LONG,
)
CURRENT_COMMENT = build_schema(VERSION, versions=LONG, first_received_at=TIMESTAMP)
COMMENT_KEY = ("video_id", "user_id", "timestamp", "lone_record_id")

_VIDEO = build_schema(video_id=STRING, title=STRING, description=STRING, url=STRING)
VIDEO_OBSERVATION = build_schema(_VIDEO, fetched_at=TIMESTAMP, search_id=LONG, pos=INT)
CATALOG_ENTRY = build_schema(
    _VIDEO,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    searches=LONG,
    last_search_id=LONG,
)


def _merge_pending_batches(
    history: PartitionedAppendTable,
    current: KeyedTable,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    for batch in range(current.next_batch(), history.next_batch()):
        load = history.read(batch)
        with cached(
            current.up_to_last_day(load).select(*current.keys).distinct()
        ) as keys:
            current.upsert(
                merge_fn(current.matching(keys), load), batch, replacing=keys
            )


def _merge_versions(stored: DataFrame, load: DataFrame) -> DataFrame:
    new_versions = load.withColumns(
        {"versions": F.lit(1), "first_received_at": F.col("received_at")}
    )
    return (
        stored.unionByName(new_versions)
        .groupBy(*COMMENT_KEY)
        .agg(
            F.max(F.struct("received_at", "record_id", "text", "sentiment")).alias(
                "latest"
            ),
            F.sum("versions").alias("versions"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select(*COMMENT_KEY, "latest.*", "versions", "first_received_at")
    )


def upsert_comments(load: DataFrame, output: str) -> KeyedTable:
    """Upsert stored comments into ``<output>/current``, which holds the latest version of each comment.

    Rows with the same video, author and timestamp are versions of one comment. Rows with a null in any of these key
    columns cannot be matched, so ``lone_record_id`` keeps their keys distinct.
    """
    history = PartitionedAppendTable(
        load.sparkSession, f"{output}/history", VERSION, "received_at"
    )
    current = KeyedTable(
        load.sparkSession,
        f"{output}/current",
        CURRENT_COMMENT,
        COMMENT_KEY,
        "timestamp",
    )
    has_null_key = F.isnull("video_id") | F.isnull("user_id") | F.isnull("timestamp")
    versions = load.withColumns(
        {
            "sentiment": sentiment_label(F.col("service_score")),
            "lone_record_id": F.when(has_null_key, F.col("record_id")),
        }
    )
    history.append_unseen(versions, "record_id")
    _merge_pending_batches(history, current, _merge_versions)
    return current


def _merge_observations(stored: DataFrame, load: DataFrame) -> DataFrame:
    metadata = F.struct("title", "description", "url", "last_seen", "last_search_id")
    return (
        stored.unionByName(video_catalog(load))
        .groupBy("video_id")
        .agg(
            last_by(metadata, "last_seen", "last_search_id").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("searches").alias("searches"),
        )
        .select("video_id", "latest.*", "first_seen", "searches")
    )


def upsert_catalog(searches: DataFrame, output: str) -> KeyedTable:
    """Upsert videos from landed searches into ``<output>/catalog``, which holds each video's latest metadata."""
    history = PartitionedAppendTable(
        searches.sparkSession, f"{output}/sightings", VIDEO_OBSERVATION, "fetched_at"
    )
    catalog = KeyedTable(
        searches.sparkSession,
        f"{output}/catalog",
        CATALOG_ENTRY,
        ["video_id"],
        "video_id",
    )
    history.append_unseen(extract_video_occurrences(searches), "search_id")
    _merge_pending_batches(history, catalog, _merge_observations)
    return catalog
