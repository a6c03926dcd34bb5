"""Test that sketch estimates stay within their error bounds and that stratified sampling is unbiased."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from flagpost.analytics import review, sketches
from flagpost.plans import estimates
from flagpost.plans.shared_sql import clean_text_sql, build_query
from flagpost.sources.tables import DataFolder
from tests.support import collect_sorted_rows, run_sql


def compute_exact_rows(sql, data_dir):
    return collect_sorted_rows(run_sql(build_query(sql), data_dir))


def assert_close_count(estimate, exact_count):
    assert abs(estimate - exact_count) <= 0.05 * exact_count


def assert_quantiles(quantiles, probabilities, values, rank_error):
    values = sorted(values)
    assert list(quantiles) == sorted(quantiles)
    for estimate, probability in zip(quantiles, probabilities):
        assert bisect_left(values, estimate) <= (probability + rank_error) * len(values)
        assert bisect_right(values, estimate) >= (probability - rank_error) * len(
            values
        )


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate synthetic hate comments with enough volume and cardinality to force every sketch to approximate."""
    row_id = F.col("id")
    repeated_phrase = F.when(row_id % 150 == 0, "so vile").when(
        row_id % 600 == 1, "too rare"
    )
    phrase = repeated_phrase.otherwise(F.format_string("b c%d", row_id))
    return spark.range(0, 600_000, numPartitions=12).select(
        row_id.alias("record_id"),
        F.concat(F.lit("v"), row_id % 2).alias("video_id"),
        F.concat(F.lit("u"), row_id % 200_000).alias("user_id"),
        F.timestamp_seconds(F.floor(row_id / 20_000) * 86_400).alias("timestamp"),
        (-0.6 - row_id * 0.4 / 600_000).alias("service_score"),
        F.format_string("a%d %s", row_id, phrase).alias("text"),
    )


def test_distinct_authors(spark, data_dir):
    expected_rows = compute_exact_rows(
        """SELECT if(grouping(video_id) = 1, 'all', 'video'), video_id, count(*), count(DISTINCT user_id),
                  count(DISTINCT user_id) FILTER (hateful)
           FROM stored WHERE video_id IS NOT NULL GROUP BY ROLLUP (video_id)""",
        data_dir,
    )
    for actual, expected in zip(
        collect_sorted_rows(estimates.approx_distinct_authors(spark, data_dir)),
        expected_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert_close_count(actual[3], expected[3])
        assert_close_count(actual[4], expected[4])


def test_distinct_authors_at_high_cardinality(crowd):
    for scope, author_count in collect_sorted_rows(
        sketches.distinct_authors(crowd), "scope", "authors"
    ):
        assert_close_count(author_count, 200_000 if scope == "all" else 100_000)


def test_rolling_offenders(spark, data_dir):
    offences = compute_exact_rows(
        "SELECT timestamp::DATE, user_id FROM stored WHERE hateful AND user_id IS NOT NULL AND timestamp IS NOT NULL",
        data_dir,
    )
    actual_rows = collect_sorted_rows(
        estimates.approx_rolling_offenders(spark, data_dir)
    )
    assert {row[0]: row[1] for row in actual_rows} == Counter(
        day for day, _ in offences
    )
    for window_end, _, *approx_counts in actual_rows:
        for estimate, window_days in zip(approx_counts, (1, 7, 28), strict=True):
            assert_close_count(
                estimate,
                len(
                    {
                        user
                        for day, user in offences
                        if 0 <= (window_end - day).days < window_days
                    }
                ),
            )


def test_rolling_offenders_merges_sketches_from_two_batches(crowd):
    first_batch_df, second_batch_df = (
        sketches.daily_offenders(crowd.where(F.col("video_id") == video))
        for video in ("v0", "v1")
    )
    for day_index, (_, hate_count, *approx_counts) in enumerate(
        sorted(
            collect_sorted_rows(
                sketches.rolling_offenders(first_batch_df.union(second_batch_df))
            )
        )
    ):
        assert hate_count == 20_000
        for estimate, window_days in zip(approx_counts, (1, 7, 28), strict=True):
            assert_close_count(estimate, 20_000 * min(window_days, day_index + 1, 10))


def test_score_quantiles(spark, data_dir):
    sql = "SELECT video_id, list(service_score) FROM stored WHERE has_score AND video_id IS NOT NULL GROUP BY ALL"
    actual_rows = collect_sorted_rows(estimates.approx_score_quantiles(spark, data_dir))
    for (video, scored_count, *quantiles), (expected_video, scores) in zip(
        actual_rows, compute_exact_rows(sql, data_dir), strict=True
    ):
        assert (video, scored_count) == (expected_video, len(scores))
        assert_quantiles(quantiles, (0.05, 0.25, 0.5, 0.95), scores, 0.01)


def test_score_quantiles_at_high_cardinality(crowd):
    scores = crowd.select("video_id", "service_score").toPandas()
    for video, _, *quantiles in collect_sorted_rows(sketches.score_quantiles(crowd)):
        assert_quantiles(
            quantiles,
            (0.05, 0.25, 0.5, 0.95),
            scores[scores.video_id == video].service_score,
            0.002,
        )


def test_service_latency(spark, data_dir):
    sql = "SELECT called_at::DATE, coalesce(error_code, 'OK'), list(latency_ms) FROM service_calls GROUP BY ALL"
    actual_rows = collect_sorted_rows(estimates.approx_service_latency(spark, data_dir))
    for row, (day, outcome, latencies) in zip(
        actual_rows, compute_exact_rows(sql, data_dir), strict=True
    ):
        non_null_latencies = [latency for latency in latencies if latency is not None]
        assert row[:4] == (day, outcome, len(latencies), len(non_null_latencies))
        if non_null_latencies:
            assert_quantiles(row[4:], (0.5, 0.95, 0.99), non_null_latencies, 0.005)
        else:
            assert row[4:] == (None, None, None)


def test_frequent_phrases(spark, data_dir):
    texts = compute_exact_rows(
        f"SELECT {clean_text_sql('text')} FROM stored WHERE hateful AND text IS NOT NULL",
        data_dir,
    )
    exact_counts = Counter(
        " ".join(bigram) for (text,) in texts for bigram in pairwise(text.split())
    )
    actual_rows = collect_sorted_rows(
        estimates.approx_frequent_hate_phrases(spark, data_dir)
    )
    total = exact_counts.total()
    assert (
        {row[0] for row in actual_rows}
        >= {phrase for phrase, count in exact_counts.items() if count >= 0.002 * total}
        != set()
    )
    for phrase, occurrences, reported_total in actual_rows:
        assert reported_total == total and exact_counts[phrase] >= 0.001 * total >= abs(
            occurrences - exact_counts[phrase]
        )


def test_frequent_phrases_at_high_cardinality(crowd):
    ((phrase, occurrences, total),) = collect_sorted_rows(
        sketches.frequent_phrases(crowd)
    )
    assert (phrase, total) == ("so vile", 1_200_000) and abs(
        occurrences - 4000
    ) <= 0.001 * total


def test_sample_covers_every_stratum(spark, data_dir):
    sql = "SELECT received_at::DATE, service_label, list(record_id) FROM stored GROUP BY ALL"
    samples_by_stratum = defaultdict(list)
    for day, sentiment, *sampled_row in collect_sorted_rows(
        estimates.review_sample(spark, data_dir)
    ):
        samples_by_stratum[day, sentiment].append(sampled_row)
    for day, sentiment, stratum_record_ids in compute_exact_rows(sql, data_dir):
        slots, sampled_ids, stratum_sizes, weights = zip(
            *samples_by_stratum.pop((day, sentiment))
        )
        sample_size = min(20, len(stratum_record_ids))
        assert (
            sorted(slots) == list(range(1, sample_size + 1))
            and len(set(sampled_ids) & set(stratum_record_ids)) == sample_size
        )
        assert (set(stratum_sizes), set(weights)) == (
            {len(stratum_record_ids)},
            {len(stratum_record_ids) / sample_size},
        )
    assert not samples_by_stratum


def test_sample_depends_on_seed_not_row_order(spark, data_root):
    comments_df = DataFolder(spark, data_root / "sf0.01").table("video_comments")
    sample = collect_sorted_rows(review.audit_sample(comments_df, seed=1))
    assert sample == collect_sorted_rows(
        review.audit_sample(
            comments_df.repartition(5).sortWithinPartitions("text"), seed=1
        )
    )
    assert sample != collect_sorted_rows(review.audit_sample(comments_df, seed=2))


def test_sampling_is_uniform_within_stratum(spark):
    received_at = F.timestamp_seconds(F.floor(F.col("id") / 100) * 86_400).alias(
        "received_at"
    )
    comments_df = spark.range(200_000).select(
        F.col("id").alias("record_id"), received_at, F.lit(0.0).alias("service_score")
    )
    sample_counts = Counter(
        record_id % 100
        for (record_id,) in collect_sorted_rows(
            review.audit_sample(comments_df), "record_id"
        )
    )
    # Each position is sampled 400 times on average, with a standard deviation of 18.
    assert all(320 < sample_counts[position] < 480 for position in range(100))
