"""Test that streaming results are independent of input order, batch boundaries and crash timing."""

import math
import os
import random
import signal
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flagpost.jobs.outputs import Outputs
from flagpost.operators.messages import filter_valid_messages, parse_alerts
from flagpost.operators.scoring import ClientScorer, ScoreCache
from flagpost.plans import live_sql, messages_sql, moderation_sql
from flagpost.schemas import RESULT
from flagpost.session import PARQUET_TIMESTAMP_SETTING
from flagpost.sources.tables import DataFolder, stream_table
from flagpost.sources.topics import ParquetTopic, replay_in_batches
from flagpost.streaming.alerts import (
    AlertConsumer,
    AlertEnricher,
    SessionTracker,
    StrikeCounter,
    SurgeDetector,
)
from flagpost.streaming.comments import (
    ServiceResponseJoiner,
    HourlyHateCounts,
    ExactlyOnceModerator,
)
from flagpost.streaming.moderation import (
    ALERT_WITH_POSITION,
    moderate_messages,
    moderate_pages,
)
from flagpost.streaming.runner import TO_COMPLETION, RunMode, run_stream, await_and_stop
from tests.awkward import generate_edge_case_tables
from tests.rows import at, call, create_input_df, land, message
from tests.support import (
    assert_matches_sql,
    crash_at_commit,
    collect_sorted_rows,
    run_with_simulated_crashes,
    settings,
)

TABLES = generate_edge_case_tables()
NUM_BATCHES = 3


class FileStreamSources:
    """Manage landing directories for test data and the file streams that read them."""

    def __init__(self, spark, root: Path, output: str):
        self.spark = spark
        self.root = root
        self.output = output

    def path(self, table_name: str) -> str:
        return str(self.root / table_name)

    def land(self, table_name: str, *rows: dict) -> None:
        land(self.path(table_name), table_name, list(rows))

    def stream(self, table_name: str):
        return stream_table(self.spark, table_name, self.path(table_name))

    def roughly(self, run_job, *table_names: str) -> None:
        """Write the tables in randomized batches, crashing the job after each commit and replaying each batch."""
        shuffled_tables = {
            name: random.Random(2).sample(TABLES[name], len(TABLES[name]))
            for name in table_names
        }
        for batch in range(NUM_BATCHES):
            for name, rows in shuffled_tables.items():
                self.land(name, *rows[batch::NUM_BATCHES])
            run_with_simulated_crashes(run_job)
            for commit_file in Path(self.output, "_progress", "commits").glob(
                f"*{batch}*"
            ):
                commit_file.unlink()
            run_job()


@pytest.fixture
def feed(spark, tmp_path, out):
    return FileStreamSources(spark, tmp_path, out)


def list_parquet_files(directory):
    return {path for path in Path(directory).rglob("*.parquet")}


def test_message_moderation(spark, feed, scorer, out, awkward_dir):
    outputs = Outputs(spark, out)

    def run_job():
        moderate_messages(
            spark, feed.path("comment_messages"), out, scorer, mode=TO_COMPLETION
        )

    feed.roughly(run_job, "comment_messages")
    result_df = outputs.tables.read().withColumnRenamed("table_name", "sink")
    assert_matches_sql(
        result_df,
        f"FROM ({moderation_sql.MODERATE_STREAM}) WHERE sink <> 'alerts'",
        awkward_dir,
    )
    alerts_sql = f"SELECT * EXCLUDE (message_id, publish_time) FROM ({moderation_sql.PROJECT_RESULTS}) WHERE score <= -0.6"
    assert_matches_sql(parse_alerts(outputs.alerts.read()), alerts_sql, awkward_dir)
    assert result_df.count() + outputs.rejects.read().count() == len(
        TABLES["comment_messages"]
    )
    assert spark.read.parquet(f"{out}/hate_comments/batch=0").schema == RESULT

    files_before_rerun = list_parquet_files(out)
    run_job()
    assert list_parquet_files(out) == files_before_rerun


def test_nondeterministic_scorer_runs_once_per_message_and_sinks_are_consistent(
    spark, feed, out
):
    call_count = spark.sparkContext.accumulator(0)

    def client(text):
        call_count.add(1)
        return random.SystemRandom().choice([-1.0, 1.0]) / len(text)

    feed.land(
        "comment_messages",
        *[message(n, {"text": "x" * (n > 0), "user_id": str(n)}) for n in range(60)],
    )
    outputs = Outputs(spark, out)

    def run_job():
        moderate_messages(
            spark,
            feed.path("comment_messages"),
            out,
            ClientScorer(lambda: client),
            mode=TO_COMPLETION,
        )

    # The first commit persists the scores, so later crashes must not trigger more client calls.
    with pytest.raises(StreamingQueryException), crash_at_commit(1):
        run_job()
    run_with_simulated_crashes(run_job)

    results_by_user = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            outputs.tables.read(), "user_id", "table_name", "sentiment", "score"
        )
    }
    alert_user_ids = [
        row[0]
        for row in collect_sorted_rows(parse_alerts(outputs.alerts.read()), "user_id")
    ]
    assert (
        call_count.value == len(results_by_user) == outputs.tables.read().count() == 60
    )
    assert alert_user_ids == [
        user for user, row in results_by_user.items() if row[0] == "hate_comments"
    ]
    assert results_by_user["0"][:2] == ("normal_comments", "NA") and math.isnan(
        results_by_user["0"][2]
    )


def test_background_stream_processes_new_files(spark, feed, scorer, out):
    feed.land("comment_messages", message(1, {"text": "nice"}))
    query = moderate_messages(
        spark,
        feed.path("comment_messages"),
        out,
        scorer,
        mode=RunMode(interval="1 second"),
    )
    try:
        query.processAllAvailable()
        feed.land("comment_messages", message(2, {"text": "vile"}))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(Outputs(spark, out).tables.read(), "sentiment") == [
        ("hate",),
        ("normal",),
    ]


def test_stream_stops_after_timeout(spark, feed, out):
    feed.land("alert_messages", message(1, {}))
    query = AlertConsumer(spark, out).start(
        feed.path("alert_messages"), RunMode(wait=True, timeout=3)
    )
    assert not query.isActive


def test_stream_stops_cleanly_on_interrupt(spark, feed, out):
    feed.land("alert_messages", message(1, {}))
    query = AlertConsumer(spark, out).start(
        feed.path("alert_messages"), RunMode(interval="1 second")
    )
    query.processAllAvailable()
    threading.Timer(1, os.kill, (os.getpid(), signal.SIGINT)).start()
    with pytest.raises(KeyboardInterrupt):
        await_and_stop(query, timeout=60)
    assert not query.isActive and query.exception() is None


def test_alert_consumer(spark, feed, out, awkward_dir):
    consumer = AlertConsumer(spark, out)
    feed.roughly(
        lambda: consumer.start(feed.path("alert_messages"), TO_COMPLETION),
        "alert_messages",
    )
    assert_matches_sql(
        consumer.records.read(), messages_sql.CONSUME_ALERTS, awkward_dir
    )
    assert consumer.records.read().count() + consumer.rejects.read().count() == len(
        TABLES["alert_messages"]
    )


def test_consumer_commits_batch_only_after_handler_succeeds(spark, feed, out):
    handler_calls = []

    def handle_batch(batch_df, batch):
        handler_calls.append((batch, batch_df.count()))
        if len(handler_calls) == 2:
            raise ConnectionError("the destination is down")

    feed.land("alert_messages", message(1, {}))
    feed.land("alert_messages", message(2, {}))
    topic = ParquetTopic(spark, feed.path("alert_messages"), batch_bytes=1)
    with pytest.raises(StreamingQueryException):
        AlertConsumer(spark, out, handle_batch).start(topic, TO_COMPLETION)
    AlertConsumer(spark, out, handle_batch).start(topic, TO_COMPLETION)
    assert handler_calls == [(0, 1), (1, 1), (1, 1)]


def test_page_moderation(spark, feed, scorer, out, awkward_dir):
    feed.roughly(
        lambda: moderate_pages(
            feed.stream("thread_pages"), out, scorer, mode=TO_COMPLETION
        ),
        "thread_pages",
    )
    alerts_df = filter_valid_messages(
        parse_alerts(ParquetTopic(spark, f"{out}/alerts").read(), ALERT_WITH_POSITION)
    )
    assert_matches_sql(alerts_df, live_sql.STREAM_THREAD_PAGES, awkward_dir)
    malformed_payloads = {
        row[0]
        for row in collect_sorted_rows(
            spark.read.parquet(f"{out}/unreadable_pages"), "payload"
        )
    }
    assert malformed_payloads == {
        None,
        "",
        "null",
        "[]",
        '{"items": [',
        '{"items": []} ok',
    }
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{out}/comments_without_text"), "text")
    ) == {(None,)}


def test_exactly_once_moderation(spark, feed, scorer, out, awkward_dir):
    job = ExactlyOnceModerator(spark, out)
    feed.roughly(
        lambda: job.start(feed.stream("comment_messages"), scorer, mode=TO_COMPLETION),
        "comment_messages",
    )
    assert_matches_sql(
        job.results.read(), live_sql.STREAM_DROP_REDELIVERIES, awkward_dir
    )
    quarantine_sql = (
        f"SELECT * EXCLUDE (deliveries) FROM ({messages_sql.QUARANTINE_BAD_MESSAGES})"
    )
    assert_matches_sql(job.rejects.read(), quarantine_sql, awkward_dir)


def test_redeliveries_are_not_scored_again(spark, feed, out):
    call_count = spark.sparkContext.accumulator(0)
    scorer = ClientScorer(lambda: lambda text: call_count.add(1) or 0.0)
    original, newer, older = (
        message(n, {"text": "same"}, minute)
        for n, minute in enumerate([0, 500_000, -500_000])
    )
    for batch_rows in ([original, original], [newer], [original, older]):
        feed.land("comment_messages", *batch_rows)
        ExactlyOnceModerator(spark, out).start(
            feed.stream("comment_messages"), scorer, mode=TO_COMPLETION
        )
    assert (
        call_count.value == ExactlyOnceModerator(spark, out).results.read().count() == 3
    )


def test_hourly_counts(spark, feed, scorer, out, awkward_dir):
    job = HourlyHateCounts(spark, out)
    feed.roughly(
        lambda: job.start(feed.stream("comment_messages"), scorer, mode=TO_COMPLETION),
        "comment_messages",
    )
    assert_matches_sql(
        job.counts.read(), live_sql.STREAM_HOURLY_HATE_COUNTS, awkward_dir
    )
    assert not Path(out, "_progress", "state").exists()


@pytest.mark.parametrize(("through_cache", "paid"), [(False, 3), (True, 2)])
def test_hourly_counts_do_not_rescore_on_batch_retry(
    spark, feed, out, through_cache, paid
):
    call_count = spark.sparkContext.accumulator(0)
    scorer = ClientScorer(lambda: lambda text: call_count.add(1) or -len(text) / 4)
    scorer, job = (
        ScoreCache(scorer, f"{out}-scores") if through_cache else scorer
    ), HourlyHateCounts(spark, out)
    payloads = [
        {"text": text, "video_id": "v1", "timestamp": at(5).isoformat()}
        for text in ("vile", "vile", "ok")
    ]
    feed.land(
        "comment_messages",
        *[message(message_id, payload) for message_id, payload in enumerate(payloads)],
    )

    def run_job():
        job.start(feed.stream("comment_messages"), scorer, mode=TO_COMPLETION)

    with pytest.raises(StreamingQueryException), crash_at_commit(1 + through_cache):
        run_job()
    run_with_simulated_crashes(run_job)
    assert (collect_sorted_rows(job.counts.read()), call_count.value) == (
        [("v1", at(), 3, 2, -1.0)],
        paid,
    )


def test_replay_respects_default_batch_size_limit(spark, out, monkeypatch):
    def count_batches(name):
        batch_sizes = []
        messages_df = create_input_df(
            spark,
            "alert_messages",
            [message(message_id, {}) for message_id in range(90)],
        )
        topic = replay_in_batches(
            messages_df.repartition(9), f"{out}/{name}/landing", batches=3
        )
        run_stream(
            topic.stream(),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            f"{out}/{name}",
            TO_COMPLETION,
        )
        assert sum(batch_sizes) == 90
        return len(batch_sizes)

    assert 3 <= count_batches("thirds") <= 5
    monkeypatch.setattr("flagpost.sources.tables.BATCH_BYTES_PER_CORE", 1)
    assert count_batches("limited") == 9


def test_service_response_join(spark, as_on_a_cluster, feed, out, awkward_dir):
    job = ServiceResponseJoiner(spark, out)
    table_names = ("comment_messages", "service_calls")
    feed.roughly(
        lambda: job.start(*map(feed.stream, table_names), TO_COMPLETION), *table_names
    )
    assert_matches_sql(
        job.results.read(), live_sql.STREAM_JOIN_SERVICE_ANSWERS, awkward_dir
    )


def test_pending_message_is_unscored_until_response_arrives(spark, feed, out):
    job = ServiceResponseJoiner(spark, out)

    def process_calls(*calls):
        feed.land("service_calls", *calls)
        job.start(
            feed.stream("comment_messages"), feed.stream("service_calls"), TO_COMPLETION
        )
        return collect_sorted_rows(job.results.read(), "call_id", "sentiment")

    feed.land("comment_messages", message(1, {"text": "a"}))
    assert process_calls(call(1, 1, None)) == [(None, "NA")]
    assert process_calls(call(2, 1, -0.9, minute=10)) == [(2, "hate")]
    assert process_calls(call(3, 1, 0.5, minute=-5)) == [(2, "hate")]
    assert process_calls(call(4, 1, 0.5, minute=11)) == [(2, "hate")]


def test_upserting_joined_responses_does_not_rescan_history(
    spark, feed, out, monkeypatch
):
    job = ServiceResponseJoiner(spark, out)
    partitions_by_batch = {}

    def record_input_partitions(df, batch, delete):
        partitions_by_batch[batch] = {
            Path(path).parent.name for path in df.inputFiles() + delete.inputFiles()
        }

    monkeypatch.setattr(job.results, "upsert", record_input_partitions)
    for i in (1, 2):
        feed.land("comment_messages", message(i, {"text": "a"}))
        feed.land("service_calls", call(i, 1, -0.9))
        job.start(
            feed.stream("comment_messages"), feed.stream("service_calls"), TO_COMPLETION
        )
    assert partitions_by_batch == {0: {"batch=0"}, 1: {"batch=1"}}


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (SurgeDetector, "surges", live_sql.STREAM_ALERT_SURGES),
        (SessionTracker, "sessions", live_sql.STREAM_HATE_SESSIONS),
        (StrikeCounter, "authors", live_sql.STREAM_AUTHOR_STRIKES),
    ],
    ids=["surges", "sessions", "strikes"],
)
def test_alert_aggregations(
    spark, as_on_a_cluster, feed, out, awkward_dir, kind, table, sql
):
    job = kind(spark, out)
    feed.roughly(
        lambda: job.start(feed.stream("alert_messages"), TO_COMPLETION),
        "alert_messages",
    )
    assert_matches_sql(getattr(job, table).read(), sql, awkward_dir)


def test_stream_history_supports_timestamp_predicate_pushdown(spark, feed, out, capsys):
    feed.land("alert_messages", message(1, {"user_id": "u1"}))
    with settings(spark, {PARQUET_TIMESTAMP_SETTING: "INT96"}):
        job = StrikeCounter(spark, out)
        job.start(feed.stream("alert_messages"), TO_COMPLETION)
        assert spark.conf.get(PARQUET_TIMESTAMP_SETTING) == "INT96"
    (parquet_file,) = list_parquet_files(f"{out}/alerts")
    assert pq.read_metadata(parquet_file).row_group(0).column(1).statistics.min == at()
    job.alerts.around(job.alerts.read(), before=1).explain("formatted")
    assert "GreaterThanOrEqual(publish_time" in capsys.readouterr().out


def test_late_alert_merges_two_sessions(spark, feed, out):
    job = SessionTracker(spark, out)

    def process_alerts(*minutes):
        feed.land(
            "alert_messages",
            *[
                message(m, {"user_id": "u1", "timestamp": at(m).isoformat()})
                for m in minutes
            ],
        )
        job.start(feed.stream("alert_messages"), TO_COMPLETION)
        return sorted(
            collect_sorted_rows(job.sessions.read(), "first_at", "last_at", "alerts")
        )

    assert process_alerts(0, 60, 200) == [
        (at(0), at(0), 1),
        (at(60), at(60), 1),
        (at(200), at(200), 1),
    ]
    assert process_alerts(30, 60) == [(at(0), at(60), 3), (at(200), at(200), 1)]
    assert process_alerts(91, 170) == [
        (at(0), at(60), 3),
        (at(91), at(91), 1),
        (at(170), at(200), 2),
    ]


def test_alert_enrichment(spark, as_on_a_cluster, feed, out, awkward_dir):
    job = AlertEnricher(spark, out)
    data = DataFolder(spark, awkward_dir)
    static_dfs = data.table("search_responses"), data.table("video_comments")
    feed.roughly(
        lambda: job.start(feed.stream("alert_messages"), *static_dfs, TO_COMPLETION),
        "alert_messages",
    )
    assert_matches_sql(job.enriched.read(), live_sql.STREAM_ENRICH_ALERTS, awkward_dir)
