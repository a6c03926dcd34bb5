"""Shared DuckDB SQL helpers for the plans' reference queries. The connection time zone must be UTC.

The queries favour simplicity and share no code with the Spark jobs they validate.
"""

import re

WHITESPACE_PATTERN = r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

COMMENT_FIELDS = "timestamp, text, user_name, user_id, user_profile, video_id"
CONTENT_FIELDS = "text, user_name, user_id, user_profile, video_id"
TABLE_NAME = (
    "CASE WHEN sentiment = 'hate' THEN 'hate_comments' ELSE 'normal_comments' END"
)
SINKS = "unnest(CASE WHEN sentiment = 'hate' THEN ['alerts', 'hate_comments'] ELSE ['normal_comments'] END)"
NAN = "'NaN'::DOUBLE"

_NUMBER_PATTERN = "[" + "".join(filter(str.isdigit, map(chr, range(0x20000)))) + "]+"


def words(text: str) -> str:
    """Return SQL that splits ``text`` on whitespace into a list of non-empty words."""
    return f"list_filter(regexp_split_to_array({text}, '{WHITESPACE_PATTERN}+'), lambda word: word <> '')"


def _join_with_spaces(items: str) -> str:
    return f"array_to_string({items}, ' ')"


def _trim_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z', '', 'g')"


_SHORT_FORM_EXPANSION = """CASE word
    WHEN '''s' THEN ' is' WHEN 'ain''t' THEN 'are not' WHEN 'aren''t' THEN 'are not' WHEN 'can''t' THEN 'cannot'
    WHEN 'didn''t' THEN 'did not' WHEN 'don''t' THEN 'do not' WHEN 'fr' THEN 'for real' WHEN 'hv' THEN 'have'
    WHEN 'i''m' THEN 'i am' WHEN 'ik' THEN 'i know' WHEN 'won''t' THEN 'will not' WHEN 'wouldn''t' THEN 'would not'
    ELSE word END"""

# SQL templates over ``$text`` for the cleaning steps, in execution order. Only ``strip_html`` is disabled by default.
STEPS = {
    "trim_text": _trim_whitespace("$text"),
    "remove_newlines": "replace($text, chr(10), '')",
    "remove_backslashes": "replace($text, chr(92), '')",
    "remove_hash_marks": "replace($text, '#', '')",
    "split_ampersands": "replace($text, '&', ' ')",
    "collapse_whitespace": _join_with_spaces(words("$text")),
    "strip_html": "regexp_replace($text, '<[^>]+>', '', 'g')",
    "remove_mentions_urls": _join_with_spaces(
        words(
            f"regexp_replace($text, '(@|htt(ps?)?://|www)[^{WHITESPACE_PATTERN[1:]}+', '', 'g')"
        )
    ),
    "remove_punctuation": "translate($text, '-+.^:,!', '')",
    "remove_numbers": _join_with_spaces(
        f"list_filter({words('$text')}, lambda word: NOT regexp_full_match(word, '{_NUMBER_PATTERN}'))"
    ),
    "remove_emoji": r"regexp_replace($text, '[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]', '', 'g')",
    "lowercase_text": _trim_whitespace("$lower"),
    "expand_short_forms": _join_with_spaces(
        f"list_transform({words('$text')}, lambda word: {_SHORT_FORM_EXPANSION})"
    ),
}


def lower(text: str) -> str:
    """Return SQL for full Unicode lowercasing. DuckDB's ``lower`` lacks the final sigma and dotted capital I rules."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:\x{B7}\x{2018}\x{2019}"
    final_sigma = (
        rf"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:[^{cased}{ignorable}]|\z))"
    )
    return rf"lower(replace(regexp_replace({text}, '{final_sigma}', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"


def apply_cleaning_steps(text: str, *step_names: str) -> str:
    """Return SQL that applies the named cleaning steps to ``text`` in order."""
    for name in step_names:
        text = STEPS[name].replace("$lower", lower("$text")).replace("$text", text)
    return text


def clean_text_sql(text: str, drop_html: bool = False) -> str:
    """Return SQL that applies the full cleaning pipeline to ``text``."""
    return apply_cleaning_steps(
        text, *(name for name in STEPS if drop_html or name != "strip_html")
    )


def tokens(text: str) -> str:
    """Return SQL that extracts a list of tokens from cleaned text."""
    return rf"regexp_extract_all({text}, '[\p{{L}}'']+')"


def label(score: str) -> str:
    """Return SQL that maps a score to its sentiment label."""
    return f"CASE WHEN {score} IS NULL OR isnan({score}) THEN 'NA' WHEN {score} <= -0.6 THEN 'hate' ELSE 'normal' END"


def instant(text: str) -> str:
    """Return SQL that parses an RFC 3339 timestamp (null if invalid). Leap seconds roll over to the next month."""
    pattern = r"\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d:%s(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)"
    leap_ts = f"(try_cast(upper({text}[:17] || '59' || {text}[20:]) AS TIMESTAMPTZ) + INTERVAL 1 SECOND)"
    return f"""CASE
        WHEN regexp_full_match({text}, '{pattern % "[0-5][0-9]"}') THEN try_cast(upper({text}) AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '{pattern % 60}') AND date_trunc('second', {leap_ts}) = date_trunc('month', {leap_ts})
        THEN {leap_ts} END"""


def moderation_query(source: str) -> str:
    """Return a query that adds ``preprocessed``, lexicon statistics, ``score`` and ``sentiment`` to ``source``."""
    return f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, {clean_text_sql("text")} AS preprocessed, row_number() OVER () AS row_no FROM {source}),
    found AS (
        SELECT row_no, count(*) AS n_tokens, count(valence) AS n_hits, sum(valence) AS total
        FROM (SELECT row_no, unnest({tokens("preprocessed")}) AS term FROM numbered)
        LEFT JOIN sentiment_lexicon USING (term) GROUP BY row_no),
    tallied AS (
        SELECT numbered.* EXCLUDE (row_no),
               CASE WHEN text IS NOT NULL THEN coalesce(n_tokens, 0)::INT END AS tokens,
               CASE WHEN text IS NOT NULL THEN coalesce(n_hits, 0)::INT END AS hits,
               CASE WHEN text IS NOT NULL THEN coalesce(total, 0)::BIGINT END AS valence_sum
        FROM numbered LEFT JOIN found USING (row_no))
    SELECT *, valence_sum / sqrt(valence_sum * valence_sum + 15) AS score, {label("score")} AS sentiment FROM tallied"""


def _documents(topic: str) -> str:
    # DuckDB accepts trailing commas, NaN and Infinity, which are invalid JSON, so reject them explicitly.
    outside_strings = r"""regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""
    SELECT *, try(decode(payload)) AS body,
           CASE WHEN json_valid(body) AND NOT regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')
                THEN body END AS document,
           CASE WHEN json_type(document) = 'OBJECT' THEN list_reverse(json_keys(document)) END AS member_keys,
           list_reverse(json_extract(document, '$.*')) AS member_values
    FROM {topic}"""


def _json_member(key: str) -> str:
    return f"member_values[list_position(member_keys, '{key}')]"


def _json_string_fields(keys: str) -> str:
    return ", ".join(
        f"CASE WHEN json_type({_json_member(key)}) = 'VARCHAR' THEN {_json_member(key)} ->> '$' END AS {key}"
        for key in keys.split(", ")
    )


def _parse_payload_query(table: str) -> str:
    return f"""
    SELECT * EXCLUDE (payload), CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS document,
           json_extract(document, '$.items[*]') AS items
    FROM {table}"""


# Shared CTEs in dependency order. Each may reference those defined before it.
_RELATIONS = {
    "stored": f"""
        SELECT *, {label("service_score")} AS service_label, service_label = 'hate' AS hateful,
               service_label <> 'NA' AS has_score
        FROM video_comments""",
    "stored_moderated": moderation_query("stored"),
    "verdicts": """
        SELECT record_id, review_id, is_hate AS verdict FROM moderator_reviews WHERE is_hate IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY reviewed_at DESC, review_id DESC) = 1""",
    "logged_calls": """
        SELECT * EXCLUDE (response), response.document_sentiment.score::DOUBLE AS logged,
               CASE WHEN NOT isnan(logged) THEN logged END AS answer,
               row_number() OVER (PARTITION BY message_id ORDER BY called_at, call_id) AS attempt
        FROM service_calls""",
    "comment_documents": _documents("comment_messages"),
    "parsed_comments": f"""
        SELECT message_id, publish_time, payload, {_json_string_fields(COMMENT_FIELDS)},
               CASE WHEN body IS NULL THEN 'bad_utf8' WHEN document IS NULL THEN 'bad_json'
                    WHEN member_keys IS NULL THEN 'not_object'
                    WHEN coalesce(json_type({_json_member("text")}), 'NULL') = 'NULL' THEN 'no_text'
                    WHEN json_type({_json_member("text")}) <> 'VARCHAR' THEN 'text_not_string' END AS reason
        FROM comment_documents""",
    "decoded_comments": "SELECT * EXCLUDE (payload, reason) FROM parsed_comments WHERE reason IS NULL",
    "decoded_moderated": moderation_query("decoded_comments"),
    "parsed_alerts": f"""
        SELECT message_id, publish_time,
               CASE WHEN body IS NULL THEN 'bad_utf8' WHEN document IS NULL THEN 'bad_json'
                    WHEN member_keys IS NULL THEN 'not_object' END AS reason,
               {_json_string_fields(COMMENT_FIELDS)},
               CASE WHEN json_type({_json_member("score")}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN ({_json_member("score")} ->> '$')::DOUBLE END AS score,
               {_json_string_fields("sentiment")}
        FROM ({_documents("alert_messages")})""",
    "decoded_alerts": "SELECT * EXCLUDE (reason) FROM parsed_alerts WHERE reason IS NULL",
    "distinct_alerts": "SELECT DISTINCT * FROM decoded_alerts",
    "search_items": f"""
        SELECT search_id, query, fetched_at, (place - 1)::INT AS pos,
               CASE item ->> '$.id.kind' WHEN 'youtube#video' THEN 'video' WHEN 'youtube#playlist' THEN 'playlist'
                    WHEN 'youtube#channel' THEN 'channel' END AS kind,
               item ->> ('$.id.' || kind || 'Id') AS resource_id, item ->> '$.snippet.title' AS title,
               item ->> '$.snippet.description' AS description, item ->> '$.snippet.thumbnails.default.url' AS url
        FROM (SELECT search_id, query, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
              FROM ({_parse_payload_query("search_responses")}))""",
    "selections": """
        SELECT search_id, query, fetched_at, resource_id AS video_id, title,
               row_number() OVER (PARTITION BY search_id ORDER BY pos)::INT AS video_rank
        FROM search_items WHERE kind = 'video' QUALIFY video_rank <= 10""",
    "video_catalog": """
        SELECT resource_id AS video_id, title, description, url, min(fetched_at) OVER video AS first_seen,
               fetched_at AS last_seen, count(DISTINCT search_id) OVER video AS searches
        FROM search_items WHERE kind = 'video' AND resource_id IS NOT NULL
        WINDOW video AS (PARTITION BY resource_id)
        QUALIFY row_number() OVER (video ORDER BY fetched_at DESC, search_id DESC, pos) = 1""",
    "parsed_pages": f"""
        SELECT video_id, page_no, items, document IS NOT NULL AS readable,
               nullif(document ->> '$.nextPageToken', '') AS next_token,
               CASE WHEN json_type(document, '$.items') = 'ARRAY' THEN len(items)::INT END AS threads
        FROM ({_parse_payload_query("thread_pages")})""",
    "chained_pages": """
        SELECT * EXCLUDE (items) FROM parsed_pages AS page WHERE NOT EXISTS (
            SELECT 1 FROM parsed_pages AS earlier
            WHERE earlier.video_id = page.video_id AND earlier.page_no < page.page_no
              AND earlier.next_token IS NULL)""",
    "page_threads": """
        SELECT video_id, page_no, (place - 1)::INT AS thread_pos, thread -> '$.snippet.topLevelComment' AS opener,
               (thread ->> '$.snippet.totalReplyCount')::BIGINT AS declared,
               CASE WHEN declared > 0 THEN json_extract(thread, '$.replies.comments[*]') ELSE [] END AS embedded
        FROM (SELECT video_id, page_no, unnest(items) AS thread, generate_subscripts(items, 1) AS place
              FROM parsed_pages)""",
    "page_comments": """
        SELECT video_id, page_no, thread_pos, (place - 1)::INT AS reply_pos,
               post ->> '$.snippet.publishedAt' AS timestamp, post ->> '$.snippet.textDisplay' AS text,
               post ->> '$.snippet.authorDisplayName' AS user_name,
               post ->> '$.snippet.authorChannelId.value' AS user_id,
               post ->> '$.snippet.authorChannelUrl' AS user_profile,
               CASE WHEN place > 1 THEN opener ->> '$.snippet.authorChannelId.value' END AS parent_user_id
        FROM (SELECT video_id, page_no, thread_pos, opener, unnest([opener] || embedded) AS post,
                     generate_subscripts([opener] || embedded, 1) AS place
              FROM page_threads)""",
    "page_moderated": moderation_query("page_comments"),
}


def build_query(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on, directly or transitively."""
    ctes = []
    for name, definition in reversed(_RELATIONS.items()):
        if re.search(rf"(FROM|JOIN)\s+{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS MATERIALIZED ({definition})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({query})" if ctes else query
