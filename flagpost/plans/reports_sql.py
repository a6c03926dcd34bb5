"""DuckDB reference queries for the plans in :mod:`flagpost.plans.reports`."""

from flagpost.plans.shared_sql import clean_text_sql, lower, build_query, tokens, words

HATE_RATE_BY_VIDEO = build_query("""
    SELECT video_id, count(*) AS comments, count(*) FILTER (hateful) AS hate,
           count(*) FILTER (NOT has_score) AS unscored, count(DISTINCT user_id) FILTER (hateful) AS hate_authors,
           hate / nullif(comments - unscored, 0) AS hate_rate, avg(service_score) FILTER (has_score) AS mean_score
    FROM stored GROUP BY video_id""")

HATE_RATE_BY_KEYWORD = build_query(f"""
    WITH per_video AS (
        SELECT keyword, video_id, count(*) FILTER (has_score) AS n_scored, count(*) FILTER (hateful) AS n_hate
        FROM (SELECT DISTINCT trim({lower("query")}, ' ') AS keyword, video_id
              FROM search_responses LEFT JOIN selections USING (search_id, query))
        LEFT JOIN stored USING (video_id) GROUP BY ALL)
    SELECT keyword, count(video_id) AS videos, sum(n_scored)::BIGINT AS scored, sum(n_hate)::BIGINT AS hate,
           hate / nullif(scored, 0) AS hate_rate,
           first(video_id ORDER BY n_hate DESC, video_id) FILTER (n_hate > 0) AS worst_video_id
    FROM per_video GROUP BY keyword""")

DAILY_HATE_TREND = build_query("""
    WITH daily AS (
        SELECT timestamp::DATE AS day, count(*) AS comments, count(*) FILTER (has_score) AS scored,
               count(*) FILTER (hateful) AS hate
        FROM stored WHERE timestamp IS NOT NULL GROUP BY ALL),
    debuts AS (SELECT min(timestamp)::DATE AS debut FROM stored WHERE hateful AND user_id IS NOT NULL GROUP BY user_id)
    SELECT *, hate / nullif(scored, 0) AS hate_rate,
           sum(hate) OVER lately / nullif(sum(scored) OVER lately, 0) AS hate_rate_7d,
           (SELECT count(*) FROM debuts WHERE debut = day) AS new_offenders
    FROM daily WINDOW lately AS (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)""")

HATE_SPIKES = build_query("""
    WITH hourly AS (
        SELECT video_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS hate,
               count(DISTINCT user_id) AS authors
        FROM stored WHERE hateful AND video_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
    SELECT this.video_id, this.hour_start, this.hate, coalesce(sum(earlier.hate), 0)::BIGINT AS prior_hate, this.authors
    FROM hourly AS this LEFT JOIN hourly AS earlier ON earlier.video_id = this.video_id
        AND earlier.hour_start < this.hour_start AND earlier.hour_start >= this.hour_start - INTERVAL 24 HOUR
    GROUP BY this.video_id, this.hour_start, this.hate, this.authors
    HAVING this.hate >= 3 AND 6 * this.hate > prior_hate""")

REPEAT_OFFENDERS = build_query(
    """
    WITH latest_names AS (
        SELECT user_id, last(user_name ORDER BY received_at, record_id) AS user_name
        FROM stored WHERE user_name IS NOT NULL GROUP BY user_id)
    SELECT user_id, user_name, count(*) AS offences, count(DISTINCT video_id) AS videos,
           count(DISTINCT timestamp::DATE) AS active_days, min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM (SELECT DISTINCT user_id, video_id, timestamp FROM stored
          WHERE hateful AND user_id IS NOT NULL AND video_id IS NOT NULL AND timestamp IS NOT NULL)
    LEFT JOIN latest_names USING (user_id) GROUP BY user_id, user_name HAVING offences >= 3"""
)

LABEL_CHANGING_EDITS = build_query("""
    SELECT video_id, user_id, timestamp, if(hateful, 'turned_hateful', 'toned_down') AS change,
           first_value(text) OVER versions AS original_text, text AS edited_text, record_id
    FROM stored WHERE has_score AND COLUMNS(['video_id', 'user_id', 'timestamp', 'text']) IS NOT NULL
    WINDOW versions AS (PARTITION BY video_id, user_id, timestamp ORDER BY received_at, record_id)
    QUALIFY lead(record_id) OVER versions IS NULL AND text <> original_text
        AND hateful <> first_value(hateful) OVER versions""")

AUTHOR_NAME_HISTORY = build_query("""
    WITH marked AS (
        SELECT *, user_name IS DISTINCT FROM lag(user_name) OVER (PARTITION BY user_id ORDER BY timestamp, record_id)
                  AS renamed
        FROM stored WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND timestamp IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY user_id ORDER BY timestamp, record_id)::INT AS run_no
        FROM marked)
    SELECT user_id, run_no, user_name, min(timestamp) AS valid_from,
           lead(min(timestamp)) OVER (PARTITION BY user_id ORDER BY run_no) AS valid_to,
           count(*) AS comments, count(*) FILTER (hateful) AS hate
    FROM numbered GROUP BY user_id, run_no, user_name""")

ALERT_AUTHOR_HISTORY = build_query("""
    SELECT message_id, alert.user_id,
           count(*) FILTER (received_at >= publish_time - INTERVAL 168 HOUR) AS comments_7d,
           count(*) FILTER (received_at >= publish_time - INTERVAL 168 HOUR AND hateful) AS hate_7d,
           last(record_id ORDER BY received_at, record_id) FILTER (hateful) AS last_hate_record_id
    FROM distinct_alerts AS alert LEFT JOIN stored ON stored.user_id = alert.user_id AND received_at < publish_time
    GROUP BY message_id, alert.user_id""")

HATE_TERMS = build_query(f"""
    WITH usable AS (SELECT hateful, {clean_text_sql("text")} AS message FROM stored WHERE has_score AND text IS NOT NULL)
    SELECT term, count(*) FILTER (hateful) AS hate_rows, count(*) FILTER (NOT hateful) AS normal_rows,
           ((hate_rows + 0.5::DOUBLE) / ((SELECT count(*) FROM usable WHERE hateful) - hate_rows + 0.5))
           / ((normal_rows + 0.5::DOUBLE) / ((SELECT count(*) FROM usable WHERE NOT hateful) - normal_rows + 0.5))
           AS odds_ratio
    FROM (SELECT hateful, unnest(list_distinct({words("message")})) AS term FROM usable)
    GROUP BY term HAVING hate_rows >= 5""")


def _normalize_spelling(word: str) -> str:
    obfuscated_chars = "013457$ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ"
    ascii_chars = "oieastsabcdefghijklmnopqrstuvwxyz"
    letters = rf"regexp_extract_all(translate({word}, '{obfuscated_chars}', '{ascii_chars}'), '\pL')"
    return f"list_filter({letters}, lambda letter, place: place = 1 OR letter <> {letters}[place - 1])"


DISGUISED_TERMS = build_query(
    rf"""
    WITH spellings AS (
        SELECT regexp_replace(written, '^[^\pL0-9$]+|[^\pL0-9$]+$', '', 'g') AS spelling,
               count(DISTINCT record_id) AS comments, count(DISTINCT record_id) FILTER (hateful) AS hate
        FROM (SELECT record_id, hateful, unnest({words(lower("text"))}) AS written FROM stored) GROUP BY spelling),
    suspects AS (
        SELECT spelling, term, valence, comments, hate, {tokens(clean_text_sql("spelling"))} AS seen
        FROM spellings JOIN sentiment_lexicon ON {_normalize_spelling("spelling")} = {_normalize_spelling("term")}
        WHERE valence <= -2 AND regexp_full_match(term, '\p{{Ll}}+')
        QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY valence, term) = 1)
    SELECT * EXCLUDE (seen) FROM suspects
    WHERE length(spelling) >= length(term) AND NOT list_has_any(seen, (SELECT list(term) FROM sentiment_lexicon))"""
)

MENTION_TARGETS = build_query(rf"""
    WITH mentions AS (
        SELECT DISTINCT record_id, user_id, video_id, hateful, {lower("written")} AS handle
        FROM (SELECT *, unnest(regexp_extract_all(' ' || text, '[^\pL\p{{Nd}}_]@([\pL\p{{Nd}}_]+)', 1)) AS written
              FROM stored WHERE has_score))
    SELECT handle, count(*) AS scored, count(*) FILTER (hateful) AS hate, hate / scored AS hate_rate,
           count(DISTINCT user_id) FILTER (hateful) AS attackers, count(DISTINCT video_id) FILTER (hateful) AS videos
    FROM mentions GROUP BY handle HAVING hate > 0""")

COPY_PASTE_CAMPAIGNS = build_query(f"""
    SELECT timestamp::DATE AS day, message, count(*) AS comments, count(DISTINCT user_id) AS authors,
           count(DISTINCT video_id) AS videos, min(timestamp) AS first_at, max(timestamp) AS last_at,
           first(user_id ORDER BY timestamp, record_id) AS first_user_id
    FROM (SELECT *, {clean_text_sql("text")} AS message FROM stored WHERE hateful)
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND length(message) >= 20
    GROUP BY day, message HAVING authors >= 3""")

REPLY_HATE_BY_PARENT = build_query("""
    SELECT video_id, parent_sentiment, count(*) AS threads, count(*) FILTER (n_replies > 0) AS answered,
           sum(n_replies)::BIGINT AS replies, sum(n_hate)::BIGINT AS hate_replies,
           hate_replies / nullif(replies, 0) AS hate_reply_rate
    FROM (SELECT video_id, any_value(sentiment) FILTER (reply_pos = 0) AS parent_sentiment, count(*) - 1 AS n_replies,
                 count(*) FILTER (reply_pos > 0 AND sentiment = 'hate') AS n_hate
          FROM page_moderated GROUP BY video_id, page_no, thread_pos)
    GROUP BY video_id, parent_sentiment""")

PILE_ON_THREADS = build_query("""
    SELECT video_id, page_no, thread_pos, parent_user_id AS target_user_id, count(*) AS replies,
           count(*) FILTER (attack) AS attacks, count(DISTINCT user_id) FILTER (attack) AS attackers,
           min(score) FILTER (attack) AS worst_score
    FROM (SELECT *, sentiment = 'hate' AND user_id IS NOT NULL AND user_id IS DISTINCT FROM parent_user_id AS attack
          FROM page_moderated WHERE reply_pos > 0)
    GROUP BY video_id, page_no, thread_pos, parent_user_id HAVING attackers >= 3""")

RAID_GROUPS = build_query("""
    WITH RECURSIVE raiders AS (
        SELECT raid, unnest(authors) AS user_id
        FROM (SELECT row_number() OVER () AS raid, list(DISTINCT user_id) FILTER (hateful) AS authors
              FROM stored WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND timestamp IS NOT NULL
              GROUP BY video_id, date_trunc('hour', timestamp)
              HAVING 2 * count(*) FILTER (hateful) > count(*) FILTER (has_score) AND len(authors) >= 3)),
    allies AS (
        SELECT DISTINCT one.user_id, other.user_id AS ally FROM raiders AS one JOIN raiders AS other USING (raid)),
    reach(origin, user_id) AS (
        SELECT user_id, user_id FROM allies GROUP BY user_id HAVING user_id = min(ally)
        UNION SELECT origin, ally FROM reach JOIN allies USING (user_id)),
    grouped AS (
        SELECT * FROM raiders JOIN (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY ALL) USING (user_id))
    SELECT DISTINCT user_id, group_id, count(DISTINCT user_id) OVER (PARTITION BY group_id) AS members,
           count(DISTINCT raid) OVER (PARTITION BY group_id) AS group_raids,
           count(*) OVER (PARTITION BY user_id) AS raids
    FROM grouped""")

_RANK_STEPS = ",".join(
    f"""
    rank_{step + 1} AS MATERIALIZED (
        SELECT user_id, outgoing, n, 0.15::DOUBLE / n + 0.85 * (
            coalesce(inflow, 0) + (SELECT coalesce(sum(influence), 0) FROM rank_{step} WHERE outgoing = 0) / n
        ) AS influence
        FROM rank_{step} LEFT JOIN (
            SELECT parent_user_id AS user_id, sum(influence / outgoing) AS inflow
            FROM links JOIN rank_{step} USING (user_id) GROUP BY parent_user_id) USING (user_id))"""
    for step in range(20)
)

REPLY_GRAPH_RANK = build_query(f"""
    WITH links AS MATERIALIZED (
        SELECT DISTINCT user_id, parent_user_id FROM page_comments WHERE user_id <> parent_user_id),
    rank_0 AS MATERIALIZED (
        SELECT user_id, sum(sent) AS outgoing, count(*) OVER () AS n, 1 / count(*) OVER () AS influence
        FROM (SELECT user_id, 1 AS sent FROM links UNION ALL SELECT parent_user_id, 0 FROM links) GROUP BY user_id),
    {_RANK_STEPS}
    SELECT user_id, influence, (SELECT count(*) FROM links WHERE parent_user_id = author.user_id) AS repliers,
           (SELECT count(*) FROM page_moderated WHERE user_id = author.user_id AND sentiment = 'hate') AS hate
    FROM rank_20 AS author""")

MISSED_HATE_LOOKALIKES = build_query(
    f"""
    WITH worded AS (
        SELECT record_id, hateful, verdict, list_distinct({tokens(clean_text_sql("text"))}) AS own, len(own) AS size
        FROM stored LEFT JOIN verdicts USING (record_id)),
    matches AS (
        SELECT record_id, example_record_id, count(*) / (size + example_size - count(*)) AS similarity
        FROM (SELECT record_id, size, unnest(own) AS word FROM worded WHERE NOT hateful AND verdict IS NULL)
        JOIN (SELECT record_id AS example_record_id, size AS example_size, unnest(own) AS word
              FROM worded WHERE hateful AND verdict) USING (word)
        GROUP BY record_id, example_record_id, size, example_size
        HAVING 10 * count(*) >= 7 * (size + example_size - count(*)))
    SELECT record_id, video_id, text, service_label AS sentiment, example_record_id, similarity
    FROM stored JOIN matches USING (record_id)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY similarity DESC, example_record_id) = 1"""
)

WORST_COMMENTS_PER_VIDEO = build_query(
    """
    SELECT video_id,
           row_number() OVER (PARTITION BY video_id ORDER BY service_score, received_at, record_id)::INT AS queue_rank,
           record_id, user_id, text, service_score, count(*) OVER (PARTITION BY video_id) AS waiting
    FROM stored ANTI JOIN verdicts USING (record_id) WHERE hateful AND video_id IS NOT NULL QUALIFY queue_rank <= 10"""
)

REVIEW_TURNAROUND = build_query("""
    SELECT received_at::DATE AS day, count(*) AS hate, count(judged_at) AS judged,
           count(*) FILTER (judged_at <= received_at + INTERVAL 24 HOUR) AS judged_in_time,
           avg((epoch_us(judged_at) - epoch_us(received_at)) / 3.6e9) AS mean_wait_hours
    FROM (SELECT *, (SELECT min(reviewed_at) FROM moderator_reviews AS review
                     WHERE review.record_id = stored.record_id AND is_hate IS NOT NULL) AS judged_at
          FROM stored WHERE hateful)
    GROUP BY day""")

MODERATOR_AGREEMENT = build_query("""
    WITH own AS (
        SELECT record_id, reviewer AS moderator, last(is_hate ORDER BY reviewed_at, review_id) AS verdict
        FROM moderator_reviews WHERE is_hate IS NOT NULL GROUP BY ALL)
    SELECT moderator, count(*) AS judged, count(*) FILTER (verdict) AS called_hate,
           count(*) FILTER (backing <> 0.5) AS compared, count(*) FILTER (backing > 0.5) AS agreed,
           agreed / nullif(compared, 0) AS agreement
    FROM (SELECT *, (SELECT avg((other.verdict = this.verdict)::INT) FROM own AS other
                     WHERE other.record_id = this.record_id AND other.moderator <> this.moderator) AS backing
          FROM own AS this)
    GROUP BY moderator""")

THRESHOLD_EVALUATION = build_query("""
    SELECT tenths::INT AS threshold_tenths, count(*) FILTER (flag) AS flagged,
           count(*) FILTER (flag AND verdict) AS true_pos, count(*) FILTER (flag AND NOT verdict) AS false_pos,
           count(*) FILTER (NOT flag AND verdict) AS false_neg, count(*) FILTER (NOT flag AND NOT verdict) AS true_neg,
           true_pos / nullif(true_pos + false_pos, 0) AS hate_precision,
           true_pos / nullif(true_pos + false_neg, 0) AS hate_recall
    FROM (SELECT tenths, verdict, has_score AND service_score <= tenths / 10 AS flag
          FROM range(-10, 1) AS thresholds(tenths) LEFT JOIN stored ON true LEFT JOIN verdicts USING (record_id))
    GROUP BY tenths""")

SCORER_AGREEMENT = build_query("""
    SELECT service_label, sentiment AS lexicon_label, count(*) AS comments,
           count(*) / (SELECT count(*) FROM video_comments) AS share,
           avg(abs(service_score - score)) FILTER (has_score) AS mean_gap
    FROM stored_moderated GROUP BY service_label, sentiment""")

RECONCILE_SERVICE_CALLS = build_query("""
    SELECT message_id,
           CASE WHEN delivered IS NULL THEN 'orphan' WHEN called IS NULL THEN 'never_called'
                WHEN good = 0 THEN 'never_scored' WHEN lowest <= -0.6 AND highest > -0.6 THEN 'conflict'
                WHEN good > 1 THEN 'scored_twice' END AS finding,
           coalesce(delivered, 0) AS deliveries, coalesce(called, 0) AS calls, coalesce(good, 0) AS good_calls
    FROM (SELECT message_id, count(*) AS delivered FROM decoded_comments GROUP BY ALL)
    FULL JOIN (SELECT message_id, count(*) AS called, count(answer) AS good, min(answer) AS lowest,
                      max(answer) AS highest
               FROM logged_calls GROUP BY ALL) USING (message_id)
    WHERE finding IS NOT NULL""")

SERVICE_OUTAGES = build_query("""
    WITH bad AS (
        SELECT date_trunc('hour', called_at) AS hour FROM logged_calls
        GROUP BY hour HAVING 2 * count(*) FILTER (answer IS NULL) > count(*)),
    in_outage AS (
        SELECT * FROM logged_calls
        JOIN (SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS outage FROM bad)
        ON hour = date_trunc('hour', called_at))
    SELECT min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end, count(*) AS calls,
           count(*) FILTER (answer IS NULL) AS failed,
           count(DISTINCT message_id) FILTER (answer IS NULL) AS messages_hit,
           first(error_code ORDER BY alike DESC, error_code) FILTER (answer IS NULL AND error_code IS NOT NULL)
           AS top_error
    FROM (SELECT *, count(*) FILTER (answer IS NULL) OVER (PARTITION BY outage, error_code) AS alike FROM in_outage)
    GROUP BY outage""")

WEEKLY_SCORE_DRIFT = build_query("""
    WITH banded AS (
        SELECT date_trunc('week', received_at)::DATE AS week_start,
               len(list_filter([-0.6, -0.2, 0.2, 0.6]::DOUBLE[], lambda edge: edge < service_score)) AS own_band,
               unnest([0, 1, 2, 3, 4]) AS band
        FROM stored WHERE has_score),
    shares AS (
        SELECT week_start, band, count(*) FILTER (band = own_band) AS comments,
               (comments + 0.5::DOUBLE) / (count(*) + 2.5) AS share
        FROM banded GROUP BY week_start, band)
    SELECT this.*, (this.share - earlier.share) * ln(this.share / earlier.share) AS drift
    FROM shares AS this LEFT JOIN shares AS earlier
    ON earlier.band = this.band AND earlier.week_start = this.week_start - 7""")
