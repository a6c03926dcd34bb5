"""Parse raw keyword search results into videos, playlists and channels, and select the videos to crawl."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.functions.ordering import last_by
from flagpost.functions.strict_json import parse_object
from flagpost.operators.layout import with_column_evaluated_once
from flagpost.schemas import SEARCH_PAYLOAD
from flagpost.session import built_once

VIDEOS_PER_SEARCH = 10

# Maps each result kind to its API resource type and ID field.
KINDS = {
    "video": ("youtube#video", "videoId"),
    "playlist": ("youtube#playlist", "playlistId"),
    "channel": ("youtube#channel", "channelId"),
}


def _is_kind(item: Column, kind: str) -> Column:
    return item["id"]["kind"] == KINDS[kind][0]


def _items_of_kind(kind: str) -> Column:
    return F.filter("items", lambda item: _is_kind(item, kind))


@built_once
def _payload_items() -> Column:
    return F.coalesce(
        parse_object(F.col("payload"), SEARCH_PAYLOAD)["items"], F.array()
    )


@built_once
def _item_columns() -> dict[str, Column]:
    item = F.col("item")
    return {
        "kind": F.coalesce(*[F.when(_is_kind(item, kind), kind) for kind in KINDS]),
        "resource_id": F.coalesce(
            *[
                F.when(_is_kind(item, kind), item["id"][key])
                for kind, (_, key) in KINDS.items()
            ]
        ),
        "title": F.col("item.snippet.title"),
        "description": F.col("item.snippet.description"),
        "url": F.col("item.snippet.thumbnails.default.url"),
    }


def parse_searches(searches: DataFrame) -> DataFrame:
    """Replace ``payload`` with its ``items`` array, which is empty if the payload is malformed or has no items."""
    return with_column_evaluated_once(searches, "items", _payload_items()).drop(
        "payload"
    )


def search_items(searches: DataFrame) -> DataFrame:
    """Explode searches into one row per item, with its position ``pos``. ``kind`` is null for unknown kinds."""
    exploded = parse_searches(searches).select(
        "*", F.posexplode("items").alias("pos", "item")
    )
    return exploded.withColumns(_item_columns()).drop("items", "item")


def resources(searches: DataFrame, *kinds: str) -> DataFrame:
    """Filter :func:`search_items` to the given kinds, by default all three."""
    return search_items(searches).filter(F.col("kind").isin(*(kinds or KINDS)))


def count_items_by_kind(searches: DataFrame) -> DataFrame:
    """Count the ``videos``, ``playlists`` and ``channels`` returned by each search, including zero counts."""
    counts = [
        F.array_size(_items_of_kind(kind)).cast("long").alias(f"{kind}s")
        for kind in KINDS
    ]
    return parse_searches(searches).select("search_id", "query", *counts)


def select_videos(searches: DataFrame, limit: int = VIDEOS_PER_SEARCH) -> DataFrame:
    """Return the first ``limit`` videos of each search. Duplicates and videos without an ID count towards the limit."""
    return (
        parse_searches(searches)
        .select(
            "*",
            F.posexplode(F.slice(_items_of_kind("video"), 1, limit)).alias(
                "pos", "item"
            ),
        )
        .withColumns(
            {
                "video_rank": F.col("pos") + 1,
                "video_id": F.col("item.id.videoId"),
                "title": F.col("item.snippet.title"),
            }
        )
        .drop("items", "pos", "item")
    )


def extract_video_occurrences(searches: DataFrame) -> DataFrame:
    """Return every video result with a non-null ID, regardless of its position in the search."""
    return (
        resources(searches, "video")
        .withColumnRenamed("resource_id", "video_id")
        .dropna(subset="video_id")
    )


def video_catalog(occurrences: DataFrame) -> DataFrame:
    """Return one row per video with its latest metadata, first and last seen times, and distinct search count."""
    details = F.struct(
        "title", "description", "url", F.col("search_id").alias("last_search_id")
    )
    return (
        occurrences.groupBy("video_id")
        .agg(
            last_by(details, "fetched_at", "search_id", -F.col("pos")).alias("latest"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_distinct("search_id").alias("searches"),
        )
        .select("video_id", "latest.*", "first_seen", "last_seen", "searches")
    )
