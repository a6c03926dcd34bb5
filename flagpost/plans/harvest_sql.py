"""DuckDB reference queries for the plans in :mod:`flagpost.plans.harvest`."""

from flagpost.plans.shared_sql import COMMENT_FIELDS, build_query

_ITEMS = "SELECT * EXCLUDE (fetched_at) FROM search_items"

READ_SEARCH_RESULTS = build_query(_ITEMS)
SPLIT_SEARCH_RESULTS = build_query(f"{_ITEMS} WHERE kind IS NOT NULL")
SEARCH_VIDEOS = build_query(f"{_ITEMS} WHERE kind = 'video'")
SEARCH_PLAYLISTS = build_query(f"{_ITEMS} WHERE kind = 'playlist'")
SEARCH_CHANNELS = build_query(f"{_ITEMS} WHERE kind = 'channel'")

COUNT_SEARCH_KINDS = build_query(
    """
    SELECT search_id, query, count(*) FILTER (kind = 'video') AS videos,
           count(*) FILTER (kind = 'playlist') AS playlists, count(*) FILTER (kind = 'channel') AS channels
    FROM search_responses LEFT JOIN search_items USING (search_id, query) GROUP BY ALL"""
)

TOP_VIDEOS = build_query(
    "SELECT search_id, query, video_rank, video_id, title FROM selections"
)

READ_THREAD_PAGES = build_query(
    "SELECT video_id, page_no, readable, next_token, threads FROM parsed_pages"
)

PAGE_CHAIN = build_query(
    "SELECT video_id, page_no, next_token, coalesce(threads, 0) AS threads FROM chained_pages"
)

FLATTEN_THREADS = build_query("SELECT * EXCLUDE (parent_user_id) FROM page_comments")

TOP_LEVEL_COMMENTS = build_query(
    "SELECT * EXCLUDE (reply_pos, parent_user_id) FROM page_comments WHERE reply_pos = 0"
)

REPLY_COMMENTS = build_query("SELECT * FROM page_comments WHERE reply_pos > 0")

CRAWL_AUDIT = build_query("""
    WITH crawls AS (
        SELECT video_id, list(page_no ORDER BY page_no) AS numbers, last(threads IS NULL ORDER BY page_no) AS failed,
               last(next_token ORDER BY page_no) AS token
        FROM chained_pages GROUP BY video_id),
    replies AS (
        SELECT video_id, sum(declared) AS declared, sum(len(embedded)) AS fetched
        FROM page_threads JOIN chained_pages USING (video_id, page_no) WHERE declared > 0 GROUP BY video_id)
    SELECT video_id,
           CASE WHEN numbers IS NULL THEN 'missing' WHEN failed THEN 'failed'
                WHEN numbers <> range(len(numbers)) THEN 'gap' WHEN token IS NOT NULL THEN 'open'
                ELSE 'complete' END AS status,
           coalesce(len(numbers), 0) AS pages, CASE WHEN status = 'open' THEN token END AS resume_token,
           coalesce(declared, 0)::BIGINT AS replies_declared, coalesce(fetched, 0)::BIGINT AS replies_fetched
    FROM (SELECT DISTINCT video_id FROM selections WHERE video_id IS NOT NULL)
    LEFT JOIN crawls USING (video_id) LEFT JOIN replies USING (video_id)""")

HARVEST_COMMENTS = build_query(
    f"""
    SELECT {COMMENT_FIELDS}
    FROM selections JOIN chained_pages USING (video_id) JOIN page_comments USING (video_id, page_no)"""
)

HARVEST_AND_PUBLISH = HARVEST_COMMENTS

HARVEST_NEW_VIDEOS = build_query(
    """
    WITH sizes AS (
        SELECT video_id, count(*) AS comments
        FROM chained_pages JOIN page_comments USING (video_id, page_no) GROUP BY video_id)
    SELECT video_id, search_id, video_rank, count(*) OVER (PARTITION BY video_id) - 1 AS skipped,
           coalesce(comments, 0) AS published
    FROM selections LEFT JOIN sizes USING (video_id) WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at, search_id, video_rank) = 1"""
)
