"""Report tests using small synthetic inputs and hand-computed results, mostly covering boundary conditions."""

import math
import random

import pytest

from flagpost.analytics import alerts, authors, lookalikes, rates, service, wording
from flagpost.analytics import review as reviewing
from flagpost.session import written
from tests.awkward import NAN
from tests.rows import LEXICON, at, call, create_input_df, review, stored
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def comments(spark, *rows):
    return create_input_df(
        spark,
        "video_comments",
        [stored(record_id, **row) for record_id, row in enumerate(rows)],
    )


def reviews(spark, *rows):
    return create_input_df(spark, "moderator_reviews", list(rows))


def test_finds_obfuscated_terms(spark):
    texts = [
        "so V1LE!",
        "v1le v1le",
        "scummm",
        "vile",
        "(vile)",
        "dulll",
        "n1ce",
        "vle",
    ]
    comments_df = comments(
        spark,
        *[
            {"text": text, "service_score": -0.9 if "so" in text else 0.0}
            for text in texts
        ],
    )
    result_df = wording.find_obfuscated_terms(
        comments_df, create_input_df(spark, "sentiment_lexicon", LEXICON)
    )
    assert collect_sorted_rows(result_df) == [
        ("scummm", "scum", -4, 1, 0),
        ("v1le", "vile", -3, 2, 1),
    ]


def test_label_changing_edits(spark):
    edit_histories = {
        "sneaky": [("nice", 0.5), ("meh", 0.0), ("vile", -0.6), ("unscored", NAN)],
        "sorry": [("vile", -0.9), ("nice", -0.59)],
        "rescored": [("same", 0.0), ("same", -0.9)],
        "back again": [("nice", 0.5), ("vile", -0.9), ("fine", 0.5)],
    }
    rows = [
        {
            "user_id": user,
            "text": text,
            "service_score": score,
            "received_at": at(minute),
        }
        for user, versions in edit_histories.items()
        for minute, (text, score) in enumerate(versions)
    ]
    assert collect_sorted_rows(
        authors.label_changing_edits(comments(spark, *rows)).drop(
            "video_id", "timestamp"
        )
    ) == [
        ("sneaky", "turned_hateful", "nice", "vile", 2),
        ("sorry", "toned_down", "vile", "nice", 5),
    ]


def test_moderator_agreement(spark):
    verdicts = [
        (1, "a", False),
        (1, "a", True),
        (1, "b", True),
        (1, "c", False),
        (2, "a", True),
        (2, "b", True),
    ]
    verdicts += [(2, "b", None), (3, "c", True), (4, "d", False)]
    rows = [
        review(i, record_id, is_hate, minute=i) | {"reviewer": reviewer}
        for i, (record_id, reviewer, is_hate) in enumerate(verdicts)
    ]
    assert collect_sorted_rows(
        reviewing.moderator_agreement(reviews(spark, *rows))
    ) == [
        ("a", 2, 2, 1, 1, 1.0),
        ("b", 2, 2, 1, 1, 1.0),
        ("c", 2, 1, 1, 0, 0.0),
        ("d", 1, 0, 0, 0, None),
    ]


def test_review_turnaround(spark):
    hate_row = {"service_score": -0.9}
    comments_df = comments(
        spark, hate_row, hate_row, hate_row, {}, hate_row | {"received_at": at(days=1)}
    )
    verdicts = [
        review(1, 0, False, 24 * 60),
        review(2, 0, True, 99 * 60),
        review(3, 1, None),
    ]
    verdicts += [review(4, 1, True, 26 * 60), review(5, 3, True)]
    assert collect_sorted_rows(
        reviewing.turnaround(comments_df, reviews(spark, *verdicts))
    ) == [
        (at().date(), 3, 2, 1, 25.0),
        (at(days=1).date(), 1, 0, 0, None),
    ]


def test_spike_requires_three_hate_comments_and_over_four_times_trailing_hourly_average(
    spark,
):
    hate_by_hour = {
        "two": {24: 2},
        "exactly": {0: 18, 24: 3},
        "above": {0: 17, 24: 3},
        "forgotten": {-1: 18, 24: 3},
    }
    rows = [
        {
            "video_id": video,
            "timestamp": at(59, hours=hour),
            "service_score": -0.6,
            "user_id": f"u{i % 2}",
        }
        for video, hourly_counts in hate_by_hour.items()
        for hour, count in hourly_counts.items()
        for i in range(count)
    ]
    assert set(collect_sorted_rows(rates.detect_spikes(comments(spark, *rows)))) == {
        ("exactly", at(), 18, 0, 2),
        ("above", at(), 17, 0, 2),
        ("above", at(hours=24), 3, 17, 2),
        ("forgotten", at(hours=-1), 18, 0, 2),
        ("forgotten", at(hours=24), 3, 0, 2),
    }


def test_outage_requires_majority_failures_and_ends_at_hour_without_calls(spark):
    codes_by_hour = {
        0: ["TIMEOUT", "ok"],
        1: ["TIMEOUT", "DOWN", "ok"],
        2: [None],
        4: [None],
    }
    outcomes = [(hour, code) for hour, codes in codes_by_hour.items() for code in codes]
    calls = [
        call(
            call_id,
            hour % 2,
            0.1 if code == "ok" else None,
            hour * 60,
            error_code=None if code == "ok" else code,
        )
        for call_id, (hour, code) in enumerate(outcomes)
    ]
    assert collect_sorted_rows(
        service.detect_outages(create_input_df(spark, "service_calls", calls))
    ) == [
        (at(hours=1), at(hours=3), 4, 3, 2, "DOWN"),
        (at(hours=4), at(hours=5), 1, 1, 1, None),
    ]


def test_drift_compares_only_consecutive_weeks(spark):
    scores = [
        (at(days=7, seconds=-1), -0.6),
        (at(days=7), -0.2),
        (at(days=7), NAN),
        (at(days=21), 0.61),
    ]
    comments_df = comments(
        spark,
        *[{"received_at": time, "service_score": score} for time, score in scores],
    )
    rows = sorted(collect_sorted_rows(service.weekly_drift(comments_df)))
    week_starts = [at(weeks=week).date() for week in range(4)]
    assert [row[:3] for row in rows if row[2]] == [
        (week_starts[0], 0, 1),
        (week_starts[1], 1, 1),
        (week_starts[3], 4, 1),
    ]
    assert [row[3] for row in rows[:5]] == pytest.approx(
        [3 / 7, 1 / 7, 1 / 7, 1 / 7, 1 / 7]
    )
    assert [row[4] for row in rows] == pytest.approx(
        [None] * 5 + [2 / 7 * math.log(3)] * 2 + [0] * 3 + [None] * 5
    )


def test_thresholds_are_inclusive(spark):
    comments_df = comments(
        spark,
        *[{"service_score": score} for score in (-0.6, -0.7, -0.59, None, 0.4, -0.9)],
    )
    verdicts = [
        review(i, i, is_hate)
        for i, is_hate in enumerate([True, False, True, True, False])
    ]
    metrics = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            reviewing.evaluate_thresholds(comments_df, reviews(spark, *verdicts))
        )
    }
    assert sorted(metrics) == list(range(-10, 1))
    assert metrics[-10] == (0, 0, 0, 3, 2, None, 0.0)
    assert metrics[-7] == (2, 0, 1, 3, 1, 0.0, 0.0)
    assert metrics[-6] == (3, 1, 1, 2, 1, 1 / 2, 1 / 3)
    assert metrics[0] == (4, 2, 1, 1, 1, 2 / 3, 2 / 3)


def test_author_history_covers_168_hours_strictly_before_alert(spark):
    times = [at(hours=-168, microseconds=-1), at(hours=-168), at(-1), at(-1), at()]
    scores = [-0.9, 0.0, -0.9, -0.9, -0.9]
    comments_df = comments(
        spark,
        *[
            {"received_at": time, "service_score": score}
            for time, score in zip(times, scores)
        ],
    )
    input_alerts = [
        (1, at(), "u1"),
        (1, at(), "u1"),
        (2, at(days=30), "u1"),
        (3, at(), "new"),
        (4, at(), None),
    ]
    input_alerts = spark.createDataFrame(
        input_alerts, "message_id long, publish_time timestamp, user_id string"
    )
    assert collect_sorted_rows(alerts.author_history(input_alerts, comments_df)) == [
        (1, "u1", 3, 2, 3),
        (2, "u1", 0, 0, 4),
        (3, "new", 0, 0, None),
        (4, None, 0, 0, None),
    ]


def test_reused_name_starts_new_history_interval(spark):
    names = [(0, "Kit"), (1, None), (2, "Kit"), (3, ""), (3, "Kit"), (4, "Kit")]
    rows = [
        {"timestamp": at(minute), "user_name": name, "service_score": -minute / 4}
        for minute, name in names
    ]
    assert collect_sorted_rows(
        authors.name_history(comments(spark, *rows)).drop("user_id")
    ) == [
        (1, "Kit", at(0), at(3), 2, 0),
        (2, "", at(3), at(3), 1, 1),
        (3, "Kit", at(3), None, 2, 2),
    ]


def test_near_duplicates_require_at_least_70_percent_jaccard_similarity(spark):
    examples = [
        "a b c d e f g h i j",
        "J, i h g f e d c b a a",
        "a b c d e f g h x",
        "p q r",
        "!!!",
    ]
    candidates = [
        "a b c d e f j",
        "a b c d e j",
        "a b c d e f g h",
        "p q r",
        "!!!",
        None,
        examples[0],
    ]
    rows = [{"text": text, "service_score": -0.6} for text in examples] + [
        {"text": text} for text in candidates
    ]
    comments_df = comments(spark, *rows, {"text": examples[1], "service_score": NAN})
    verdicts = [review(i, i, True) for i in range(5)] + [
        review(9, 3, False),
        review(10, 11, False),
    ]
    matches_df = lookalikes.find_missed_hate(
        comments_df, reviews(spark, *verdicts)
    ).drop("video_id", "text")
    assert sorted(collect_sorted_rows(matches_df)) == [
        (5, "normal", 0, 0.7),
        (7, "normal", 2, 8 / 9),
        (12, "NA", 0, 1.0),
    ]


def find_closest_examples(spark, examples, candidates):
    def build_text(token_ids):
        return " ".join(
            f"qq{chr(97 + token_id // 26)}{chr(97 + token_id % 26)}"
            for token_id in token_ids
        )

    rows = [
        {"text": build_text(tokens), "service_score": -0.6} for tokens in examples
    ] + [{"text": build_text(tokens)} for tokens in candidates]
    reviews_df = reviews(spark, *[review(i, i, True) for i in range(len(examples))])
    matches_df = lookalikes.find_missed_hate(comments(spark, *rows), reviews_df)
    return sorted(
        collect_sorted_rows(matches_df, "record_id", "example_record_id", "similarity")
    )


def test_similarity_join_does_not_materialize_candidate_pairs(spark, monkeypatch):
    def record_write(df):
        materialized_dfs.append(written(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    token_sets = [[*range(9), 9 + i] for i in range(400)]
    monkeypatch.setattr(lookalikes, "written", record_write)
    assert find_closest_examples(spark, token_sets[:200], token_sets[200:]) == [
        (record_id, 0, 9 / 11) for record_id in range(200, 400)
    ]
    assert max(df.count() for df in materialized_dfs) <= sum(map(len, token_sets))


def test_similarity_join_matches_brute_force_across_text_lengths(spark):
    rng = random.Random(1)
    examples = [
        set(rng.sample(range(2 * size), size))
        for size in [*range(1, 45), 70, 100, 150, 210, 300]
    ]
    subsets = [
        set(sorted(tokens)[: max(len(tokens) * 7 // 10 + extra, 1)])
        for tokens in examples
        for extra in (0, 1)
    ]
    supersets = [
        tokens | set(range(540, 540 + len(tokens) * 3 // 7 + extra))
        for tokens in examples
        for extra in (0, 1)
    ]
    expected = []
    for record_id, tokens in enumerate(subsets + supersets, len(examples)):
        similarities = [
            len(tokens & example) / len(tokens | example) for example in examples
        ]
        if (max_similarity := max(similarities)) >= 0.7:
            expected.append(
                (record_id, similarities.index(max_similarity), max_similarity)
            )
    assert find_closest_examples(spark, examples, subsets + supersets) == expected
