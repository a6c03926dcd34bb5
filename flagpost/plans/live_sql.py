"""DuckDB reference queries for the plans in :mod:`flagpost.plans.live`."""

from flagpost.plans.shared_sql import NAN, instant, label, build_query

STREAM_THREAD_PAGES = build_query("""
    SELECT video_id, page_no, thread_pos, reply_pos, user_id, parent_user_id, text, score
    FROM page_moderated WHERE sentiment = 'hate'""")

STREAM_DROP_REDELIVERIES = build_query(
    """
    SELECT DISTINCT message_id, publish_time, video_id, user_id, text, score, sentiment FROM decoded_moderated"""
)

STREAM_HOURLY_HATE_COUNTS = build_query(
    f"""
    SELECT video_id, date_trunc('hour', {instant("timestamp")}) AS hour_start, count(*) AS comments,
           count(*) FILTER (sentiment = 'hate') AS hate, min(score) AS worst_score
    FROM decoded_moderated WHERE video_id IS NOT NULL AND hour_start IS NOT NULL GROUP BY ALL"""
)

STREAM_JOIN_SERVICE_ANSWERS = build_query(f"""
    SELECT message.message_id, call_id, video_id, coalesce(answer, {NAN}) AS score, {label("answer")} AS sentiment
    FROM (SELECT DISTINCT message_id, publish_time, video_id FROM decoded_comments) AS message
    LEFT JOIN logged_calls ON logged_calls.message_id = message.message_id AND answer IS NOT NULL
        AND called_at BETWEEN publish_time AND publish_time + INTERVAL 10 MINUTE""")

STREAM_ALERT_SURGES = build_query(
    """
    SELECT video_id, time_bucket(INTERVAL 15 MINUTE, publish_time) - to_minutes(back) AS window_start,
           window_start + INTERVAL 60 MINUTE AS window_end,
           count(*) AS alerts, count(DISTINCT user_id) AS authors, min(score) AS worst_score
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM distinct_alerts)
    WHERE video_id IS NOT NULL AND user_id IS NOT NULL GROUP BY video_id, window_start HAVING authors >= 3"""
)

STREAM_HATE_SESSIONS = build_query(f"""
    WITH timed AS (
        SELECT user_id, video_id, {instant("timestamp")} AS written
        FROM distinct_alerts WHERE user_id IS NOT NULL AND written IS NOT NULL),
    marked AS (
        SELECT *, written > lag(written) OVER (PARTITION BY user_id ORDER BY written) + INTERVAL 30 MINUTE AS pause
        FROM timed),
    numbered AS (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY written) AS spree FROM marked)
    SELECT user_id, min(written) AS first_at, max(written) AS last_at, count(*) AS alerts,
           count(DISTINCT video_id) AS videos
    FROM numbered GROUP BY user_id, spree""")

STREAM_AUTHOR_STRIKES = build_query("""
    SELECT user_id, count(*) AS strikes, max(publish_time) AS last_strike_at,
           list(publish_time ORDER BY publish_time, message_id)[3] AS suspended_at,
           list(message_id ORDER BY publish_time, message_id)[3] AS suspended_by
    FROM distinct_alerts WHERE user_id IS NOT NULL GROUP BY user_id""")

STREAM_ENRICH_ALERTS = build_query(
    """
    WITH authors AS (SELECT user_id, count(*) AS comments, count(*) FILTER (hateful) AS hate FROM stored GROUP BY ALL)
    SELECT message_id, video_id, user_id, score, title, coalesce(comments, 0) AS author_comments,
           coalesce(hate, 0) AS author_hate
    FROM decoded_alerts LEFT JOIN video_catalog USING (video_id) LEFT JOIN authors USING (user_id)"""
)
