"""DuckDB SQL reference queries for the plans in :mod:`flagpost.plans.text`."""

from flagpost.plans.shared_sql import (
    NAN,
    STEPS,
    apply_cleaning_steps,
    clean_text_sql,
    build_query,
    words,
)

NORMALIZE_COMMENTS = (
    f"SELECT record_id, {clean_text_sql('text')} AS preprocessed FROM video_comments"
)

_TEXT_BEFORE_HTML_STRIP = apply_cleaning_steps(
    "text", "remove_newlines", "remove_backslashes", "remove_hash_marks"
)

NORMALIZE_WITHOUT_HTML = f"""
    SELECT record_id, {clean_text_sql("text", drop_html=True)} AS preprocessed,
           coalesce(len(regexp_extract_all({_TEXT_BEFORE_HTML_STRIP}, '<[^>]+>')), 0)::INT AS tags_removed,
           preprocessed IS DISTINCT FROM {clean_text_sql("text")} AS differs
    FROM video_comments"""

_STEP_NAMES = [name for name in STEPS if name != "strip_html"]

CLEANING_STEP_IMPACT = " UNION ALL ".join(
    f"""
    SELECT {index + 1} AS step_no, '{name}' AS step, count(*) FILTER (earlier <> later) AS rows_changed,
           coalesce(sum(length(later)), 0)::BIGINT AS chars_after
    FROM (SELECT earlier, {apply_cleaning_steps("earlier", name)} AS later
          FROM (SELECT {apply_cleaning_steps("text", *_STEP_NAMES[:index])} AS earlier FROM video_comments))"""
    for index, name in enumerate(_STEP_NAMES)
)

CLEANING_BLIND_SPOTS = rf"""
    SELECT record_id, video_id, len(letters)::INT AS letters_before,
           len(regexp_extract_all(preprocessed, '\pL'))::INT AS letters_after,
           len(list_filter(letters, lambda letter: unicode(letter) >= 9410))::INT AS high_letters,
           preprocessed = '' AS emptied
    FROM (SELECT *, regexp_extract_all(text, '\pL') AS letters, {clean_text_sql("text")} AS preprocessed FROM video_comments)
    WHERE 2 * letters_after < letters_before"""

SCORE_WITH_LEXICON = build_query(
    "SELECT record_id, tokens, hits, valence_sum, score FROM stored_moderated"
)

SCORE_SENTIMENT = build_query(
    "SELECT video_id, page_no, thread_pos, reply_pos, score FROM page_moderated"
)

SCORE_WITH_FAILURES = build_query(rf"""
    SELECT record_id, if(refused, {NAN}, score) AS score, if(refused, 'NA', sentiment) AS sentiment
    FROM (SELECT *, length(preprocessed) > 1000 OR regexp_matches(preprocessed, '[\x{{370}}-\x{{1FFF}}]') AS refused
          FROM stored_moderated WHERE text IS NOT NULL)""")

SCORE_DISTINCT_TEXTS_ONCE = build_query("""
    SELECT record_id, score, count(*) OVER (PARTITION BY preprocessed) AS sharers,
           row_number() OVER (PARTITION BY preprocessed ORDER BY received_at, record_id) = 1 AS charged
    FROM stored_moderated WHERE text IS NOT NULL""")

TOKENIZE_TEXT = f"""
    SELECT record_id, (generate_subscripts(parts, 1) - 1)::INT AS pos, unnest(parts) AS word
    FROM (SELECT record_id, {words("text")} AS parts FROM video_comments)"""


def _cleaning_step_query(step: str) -> str:
    return f"SELECT record_id, {apply_cleaning_steps('text', step)} AS text FROM video_comments"


TRIM_TEXT = _cleaning_step_query("trim_text")
REMOVE_NEWLINES = _cleaning_step_query("remove_newlines")
REMOVE_BACKSLASHES = _cleaning_step_query("remove_backslashes")
REMOVE_HASH_MARKS = _cleaning_step_query("remove_hash_marks")
SPLIT_AMPERSANDS = _cleaning_step_query("split_ampersands")
COLLAPSE_WHITESPACE = _cleaning_step_query("collapse_whitespace")
STRIP_HTML = _cleaning_step_query("strip_html")
REMOVE_MENTIONS_URLS = _cleaning_step_query("remove_mentions_urls")
REMOVE_PUNCTUATION = _cleaning_step_query("remove_punctuation")
REMOVE_NUMBERS = _cleaning_step_query("remove_numbers")
REMOVE_EMOJI = _cleaning_step_query("remove_emoji")
LOWERCASE_TEXT = _cleaning_step_query("lowercase_text")
EXPAND_SHORT_FORMS = _cleaning_step_query("expand_short_forms")
