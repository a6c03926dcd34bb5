"""Parse raw comment thread pages, determine which pages belong to a crawl, and extract their comments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagpost.functions.strict_json import parse_object
from flagpost.operators.layout import (
    lookup,
    prefilter_by_keys,
    with_column_evaluated_once,
)
from flagpost.operators.searches import VIDEOS_PER_SEARCH, select_videos
from flagpost.schemas import COMMENT, PAGE_SUMMARY_PAYLOAD, PAGE_PAYLOAD
from flagpost.session import built_once, checkpoint_dataframe, written

THREADS_PER_PAGE = 100
THREAD_KEY = ("video_id", "page_no", "thread_pos")

# The embedded replies of a ``thread``. They are ignored unless its ``totalReplyCount`` is positive.
_REPLIES = "coalesce(if(thread.snippet.totalReplyCount > 0, thread.replies.comments, null), array())"


@built_once
def _parsed_payload(schema: StructType) -> Column:
    return parse_object(F.col("payload"), schema)


def parse_pages(pages: DataFrame, schema: StructType = PAGE_PAYLOAD) -> DataFrame:
    """Parse each payload, adding a ``readable`` flag, ``items`` and ``next_token`` (null if the page ends a crawl)."""
    return (
        with_column_evaluated_once(pages, "page", _parsed_payload(schema))
        .selectExpr(
            "*",
            "page IS NOT NULL AS readable",
            "nullif(page.nextPageToken, '') AS next_token",
            "page.items",
        )
        .drop("page")
    )


def extract_comments(
    parsed_pages: DataFrame, min_replies: int = 0, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode threads with at least ``min_replies`` replies into one row per top-level comment or reply.

    ``reply_pos`` is 0 for a top-level comment and starts at 1 for replies. ``parent_user_id`` is the author of a
    reply's parent comment, and null for a top-level comment. Page columns listed in ``keep`` are passed through.
    """
    return (
        parsed_pages.selectExpr(
            "video_id", "page_no", *keep, "posexplode(items) AS (thread_pos, thread)"
        )
        .selectExpr(
            *THREAD_KEY,
            *keep,
            "thread.snippet.topLevelComment AS opener",
            f"{_REPLIES} AS replies",
        )
        .filter(F.array_size("replies") >= min_replies)
        .selectExpr(
            "*", "posexplode(concat(array(opener), replies)) AS (reply_pos, post)"
        )
        .selectExpr(
            *THREAD_KEY,
            "reply_pos",
            "post.snippet.publishedAt AS timestamp",
            "post.snippet.textDisplay AS text",
            "post.snippet.authorDisplayName AS user_name",
            "post.snippet.authorChannelId.value AS user_id",
            "post.snippet.authorChannelUrl AS user_profile",
            "if(reply_pos > 0, opener.snippet.authorChannelId.value, null) AS parent_user_id",
            *keep,
        )
    )


def flatten(pages: DataFrame, min_replies: int = 0) -> DataFrame:
    """Parse raw pages and apply :func:`extract_comments`, ignoring pagination tokens."""
    return extract_comments(parse_pages(pages), min_replies)


def _summarize_pages(pages: DataFrame) -> DataFrame:
    def sum_over_threads(thread_expr: str) -> str:
        return f"coalesce(aggregate(items, 0L, (so_far, thread) -> so_far + {thread_expr}), 0)"

    return parse_pages(pages, PAGE_SUMMARY_PAYLOAD).selectExpr(
        "video_id",
        "page_no",
        "next_token",
        "coalesce(array_size(items), 0) AS threads",
        "items IS NULL AS failed",
        sum_over_threads("greatest(thread.snippet.totalReplyCount, 0)")
        + " AS replies_declared",
        sum_over_threads(f"array_size({_REPLIES})") + " AS replies_fetched",
    )


def _find_last_pages(pages: DataFrame) -> DataFrame:
    """Return each video's ``last_page``: the first page without a next token, or else the highest page number.

    Uses an aggregation instead of a window so that no single task has to hold all the pages of a popular video.
    """
    first_terminal_page = F.min(F.when(F.col("next_token").isNull(), F.col("page_no")))
    return pages.groupBy("video_id").agg(
        F.coalesce(first_terminal_page, F.max("page_no")).alias("last_page")
    )


def _filter_to_last_page(
    last_pages: DataFrame, pages: DataFrame, row_weight: int = 1
) -> DataFrame:
    joined = lookup(pages, last_pages, ["video_id"], row_weight=row_weight)
    return joined.filter(F.col("page_no") <= F.col("last_page")).drop("last_page")


def summarize_crawl_pages(pages: DataFrame) -> DataFrame:
    """Return each page's next token and thread and reply counts, excluding pages after the crawl's last page."""
    page_summaries = checkpoint_dataframe(_summarize_pages(pages))
    return _filter_to_last_page(_find_last_pages(page_summaries), page_summaries)


def get_crawled_comments(pages: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the crawled comments for ``videos``, which must be unique on ``video_id``; its other columns are kept.

    Each page is parsed once and pruned to the fields needed for comments. The parsed pages are stored in a columnar
    format, so finding each crawl's last page does not scan the comments.
    """
    parsed = written(
        parse_pages(prefilter_by_keys(pages, videos, "video_id"))[
            "video_id", "page_no", "next_token", "items"
        ]
    )
    crawl_pages = _filter_to_last_page(
        _find_last_pages(parsed).join(videos, "video_id"), parsed, THREADS_PER_PAGE
    )
    passthrough_columns = [name for name in videos.columns if name != "video_id"]
    return extract_comments(crawl_pages, keep=passthrough_columns).select(
        *COMMENT.names, *passthrough_columns
    )


def get_selected_comments(
    searches: DataFrame, pages: DataFrame, limit: int = VIDEOS_PER_SEARCH
) -> DataFrame:
    """Return one row per comment on the selected videos, with the video's selection count in ``times``."""
    selection_counts = (
        select_videos(searches, limit)
        .groupBy("video_id")
        .agg(F.count("*").alias("times"))
    )
    return get_crawled_comments(pages, checkpoint_dataframe(selection_counts))


def audit_crawls(
    searches: DataFrame, pages: DataFrame, limit: int = VIDEOS_PER_SEARCH
) -> DataFrame:
    """Report crawl completeness for each selected video.

    ``status`` is ``missing`` without pages, ``failed`` if the last page is unparseable or has null ``items``, ``gap``
    if a page number is skipped, ``open`` if the crawl can resume from ``resume_token``, and otherwise ``complete``.
    """
    selected_videos = checkpoint_dataframe(
        select_videos(searches, limit).select("video_id").dropna().distinct()
    )
    crawl_stats = (
        summarize_crawl_pages(prefilter_by_keys(pages, selected_videos, "video_id"))
        .groupBy("video_id")
        .agg(
            F.count("*").alias("pages"),
            F.min("page_no").alias("first_page"),
            F.max(F.struct("page_no", "failed", "next_token")).alias("last"),
            F.sum("replies_declared").alias("replies_declared"),
            F.sum("replies_fetched").alias("replies_fetched"),
        )
    )
    status = (
        F.when(F.col("pages").isNull(), "missing")
        .when(F.col("last.failed"), "failed")
        .when(
            (F.col("first_page") != 0) | (F.col("last.page_no") != F.col("pages") - 1),
            "gap",
        )
        .when(F.col("last.next_token").isNotNull(), "open")
        .otherwise("complete")
    )
    return (
        selected_videos.join(crawl_stats, "video_id", "left")
        .select(
            "video_id",
            status.alias("status"),
            "pages",
            F.when(status == "open", F.col("last.next_token")).alias("resume_token"),
            "replies_declared",
            "replies_fetched",
        )
        .fillna(0)
    )
