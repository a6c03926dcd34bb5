"""DuckDB reference queries for the plans in :mod:`flagpost.plans.messages`."""

from flagpost.plans.shared_sql import build_query

READ_COMMENT_STREAM = "SELECT message_id, publish_time, payload FROM comment_messages"

DECODE_COMMENTS = build_query("SELECT * FROM decoded_comments")

QUARANTINE_BAD_MESSAGES = build_query("""
    SELECT message_id, publish_time, payload, reason, count(*) AS deliveries
    FROM parsed_comments WHERE reason IS NOT NULL GROUP BY ALL""")

MESSAGE_FIELD_PROFILE = build_query("""
    WITH members AS (
        SELECT message_id, publish_time, field,
               CASE coalesce(json_type(member_values[list_position(member_keys, field)]), 'NULL')
                    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                    WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
        FROM (SELECT *, unnest(member_keys) AS field FROM comment_documents))
    SELECT field, json_type, count(DISTINCT message_id) AS messages,
           min(publish_time) AS first_seen, max(publish_time) AS last_seen,
           field IN ('timestamp', 'text', 'user_name', 'user_id', 'user_profile', 'video_id')
               AND json_type IN ('string', 'null') AS expected
    FROM members GROUP BY field, json_type""")

READ_ALERTS = build_query("SELECT * FROM parsed_alerts")

CONSUME_ALERTS = build_query("SELECT * FROM decoded_alerts")
