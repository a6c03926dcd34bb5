"""DuckDB reference queries for the plans in :mod:`flagpost.plans.moderation`."""

from flagpost.plans.shared_sql import (
    COMMENT_FIELDS,
    CONTENT_FIELDS,
    NAN,
    SINKS,
    TABLE_NAME,
    instant,
    label,
    build_query,
)

_TYPED_FIELDS = f"{instant('timestamp')} AS timestamp, {CONTENT_FIELDS}"

MODERATE_STREAM = build_query(
    f"SELECT {SINKS} AS sink, {_TYPED_FIELDS}, score, sentiment FROM decoded_moderated"
)

MODERATE_STREAM_RESTART = build_query(f"""
    SELECT sink, message_id, count(*) AS copies
    FROM (SELECT {SINKS} AS sink, message_id FROM decoded_moderated
          UNION ALL SELECT 'rejects', message_id FROM parsed_comments WHERE reason IS NOT NULL)
    GROUP BY ALL""")

MODERATE_WITH_AUTHENTICATED_SERVICE = build_query(rf"""
    SELECT message_id, {TABLE_NAME} AS table_name, text, score, sentiment, error_code
    FROM (SELECT message_id, text,
                 CASE WHEN regexp_matches(preprocessed, '[\x{{370}}-\x{{1FFF}}]') THEN 'UNSUPPORTED_LANGUAGE' END
                     AS error_code,
                 CASE WHEN error_code IS NULL THEN score ELSE {NAN} END AS score,
                 CASE WHEN error_code IS NULL THEN sentiment ELSE 'NA' END AS sentiment
          FROM decoded_moderated)""")

COMPACT_RESULT_TABLES = build_query(f"""
    SELECT {TABLE_NAME} AS table_name, ({instant("timestamp")})::DATE AS day, count(*) AS records,
           count(DISTINCT user_id) AS authors, sum(length(text))::BIGINT AS text_chars, min(score) AS worst_score,
           1::BIGINT AS files
    FROM decoded_moderated GROUP BY table_name, day""")

SEARCH_TO_ALERTS = build_query("""
    SELECT video_id, count(*) AS published, count(*) FILTER (text IS NULL) AS rejected,
           count(*) FILTER (sentiment = 'hate') AS hate_rows, count(*) FILTER (sentiment = 'normal') AS normal_rows,
           hate_rows AS alerts_consumed, min(score) FILTER (sentiment = 'hate') AS worst_score
    FROM selections JOIN chained_pages USING (video_id) JOIN page_moderated USING (video_id, page_no)
    GROUP BY video_id""")

MODERATE_WITH_SERVICE_ANSWERS = build_query(
    f"""
    SELECT message_id, {TABLE_NAME} AS table_name, {_TYPED_FIELDS}, coalesce(answer, {NAN}) AS score, sentiment
    FROM (SELECT *, {label("answer")} AS sentiment
          FROM decoded_comments LEFT JOIN (SELECT * FROM logged_calls WHERE attempt = 1) USING (message_id))"""
)

MODERATE_BACKFILL = build_query(f"""
    SELECT record_id, {TABLE_NAME} AS table_name, {COMMENT_FIELDS}, score, sentiment
    FROM stored_moderated WHERE text IS NOT NULL""")

_LABELLED = f"""
    SELECT record_id, {COMMENT_FIELDS}, coalesce(service_score, {NAN}) AS score, service_label AS sentiment
    FROM stored"""

LABEL_SENTIMENT = build_query(_LABELLED)
ROUTE_HATE = build_query(f"{_LABELLED} WHERE hateful")
ROUTE_NORMAL = build_query(f"{_LABELLED} WHERE NOT hateful")
WRITE_HATE_TABLE = ROUTE_HATE
WRITE_NORMAL_TABLE = ROUTE_NORMAL

WRITE_ALERTS = build_query(
    f"""
    SELECT * REPLACE (strftime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS timestamp) FROM ({_LABELLED} WHERE hateful)"""
)

LABEL_AND_ROUTE = build_query(
    f"SELECT {SINKS} AS sink, record_id, text, score, sentiment FROM ({_LABELLED})"
)

FAN_OUT = build_query(f"""
    SELECT sink, sentiment, count(*) AS records FROM (SELECT {SINKS} AS sink, sentiment FROM decoded_moderated)
    GROUP BY ALL""")

MODERATE_COMMENTS = build_query(
    f"""
    SELECT record_id, {COMMENT_FIELDS}, coalesce(score, {NAN}) AS score, sentiment FROM stored_moderated"""
)

PROJECT_RESULTS = build_query(
    f"""
    SELECT message_id, publish_time, {COMMENT_FIELDS}, score, sentiment FROM decoded_moderated"""
)

CONFORM_RESULTS = build_query(
    f"SELECT {_TYPED_FIELDS}, score, sentiment FROM decoded_moderated"
)
