"""DuckDB reference queries for the plans in :mod:`flagpost.plans.maintenance`."""

from flagpost.plans.shared_sql import NAN, TABLE_NAME, label, build_query

RETRY_FAILED_SCORES = build_query(
    f"""
    WITH first_good AS (
        SELECT message_id, arg_min(answer, attempt) AS answer, min(attempt) AS attempt
        FROM logged_calls WHERE answer IS NOT NULL GROUP BY message_id)
    SELECT message_id, {TABLE_NAME} AS table_name, coalesce(answer, {NAN}) AS score, sentiment,
           coalesce(attempt > 1, false) AS repaired
    FROM (SELECT *, {label("answer")} AS sentiment
          FROM (SELECT DISTINCT message_id FROM decoded_comments) LEFT JOIN first_good USING (message_id))"""
)

APPLY_REVIEW_VERDICTS = build_query(f"""
    SELECT record_id, {TABLE_NAME} AS table_name, service_label AS machine_label, sentiment AS final_label, review_id
    FROM (SELECT *, CASE verdict WHEN true THEN 'hate' WHEN false THEN 'normal' ELSE service_label END AS sentiment
          FROM stored LEFT JOIN verdicts USING (record_id))""")

MERGE_COMMENT_VERSIONS = build_query("""
    SELECT record_id, video_id, user_id, timestamp, text, service_label AS sentiment,
           count(*) OVER same AS versions, min(received_at) OVER same AS first_received_at
    FROM stored
    WINDOW same AS (PARTITION BY video_id, user_id, timestamp,
                    CASE WHEN video_id IS NULL OR user_id IS NULL OR timestamp IS NULL THEN record_id END)
    QUALIFY row_number() OVER (same ORDER BY received_at DESC, record_id DESC) = 1""")

VIDEO_CATALOG_UPSERT = build_query("SELECT * FROM video_catalog")
