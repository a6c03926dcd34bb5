"""Batch jobs are idempotent, independent of input order, and recoverable after a crash."""

import json
import random
from contextlib import suppress

import pytest
from pyspark.sql import functions as F

from flagpost.jobs.corrections import RetriedResults, ReviewedResults
from flagpost.jobs.harvest import IncrementalHarvest, harvest
from flagpost.jobs.moderate import backfill, replay_service_answers
from flagpost.jobs.upserts import upsert_catalog, upsert_comments
from flagpost.operators.messages import parse_comments
from flagpost.plans import maintenance_sql
from flagpost.schemas import COMMENT
from flagpost.sources.partitioned import PartitionedAppendTable
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    at,
    call,
    create_input_df,
    item,
    land,
    message,
    page,
    post,
    search,
    stored,
    thread,
)
from tests.support import (
    Crash,
    assert_matches_sql,
    crash_at_commit,
    collect_sorted_rows,
)

TABLES = generate_edge_case_tables()


def create_overlapping_batches(spark, table_name):
    rows = random.Random(3).sample(TABLES[table_name], len(TABLES[table_name]))
    third = len(rows) // 3
    return [
        create_input_df(spark, table_name, batch)
        for batch in (rows[:third], rows[third // 2 : 2 * third], rows[2 * third :])
    ]


def read_payloads(topic):
    return [json.loads(row[0]) for row in collect_sorted_rows(topic.read(), "payload")]


def test_backfill_appends_only_new_rows(spark, scorer, tmp_path, out):
    source = land(
        tmp_path / "in",
        "video_comments",
        [stored(1, text="vile"), stored(2, text=None), stored(3, text="")],
    )
    with pytest.raises(Crash), crash_at_commit(2):
        backfill(spark, source, out, scorer)
    backfill(spark, source, out, scorer)
    expected = [(1, "hate_comments"), (2, "quarantine"), (3, "normal_comments")]
    assert (
        collect_sorted_rows(
            backfill(spark, source, out, scorer).read(), "record_id", "table_name"
        )
        == expected
    )

    land(source, "video_comments", [stored(4, text="dull")])
    tables = backfill(spark, source, out, scorer, threshold=-0.25)
    assert collect_sorted_rows(tables.read(), "record_id", "table_name") == [
        *expected,
        (4, "hate_comments"),
    ]


def test_backfill_rejects_input_with_missing_columns(spark, scorer, tmp_path, out):
    create_input_df(spark, "video_comments", [stored(1)]).drop(
        "user_id", "text"
    ).write.parquet(str(tmp_path / "in"))
    with pytest.raises(ValueError, match="text, user_id"):
        backfill(spark, str(tmp_path / "in"), out, scorer)


def test_replay_writes_to_all_outputs(spark, out):
    messages = create_input_df(
        spark,
        "comment_messages",
        [message(1, {"text": "a", "timestamp": "soon"}), message(2, b"{")],
    )
    calls = create_input_df(
        spark, "service_calls", [call(1, 1, -1.0), call(2, 2, -1.0)]
    )
    outputs = replay_service_answers(messages, calls, out, batch=0)
    expected_fields = dict.fromkeys(COMMENT.names) | {"timestamp": "soon", "text": "a"}
    assert read_payloads(outputs.alerts) == [
        {"message_id": 1, **expected_fields, "score": -1.0, "sentiment": "hate"}
    ]
    assert collect_sorted_rows(outputs.tables.read(), "message_id", "timestamp") == [
        (1, None)
    ]
    assert collect_sorted_rows(outputs.rejects.read(), "payload", "reason") == [
        (b"{", "bad_json")
    ]


def test_harvest_respects_limit_and_keeps_duplicate_selections(spark, tmp_path, out):
    search_items = [
        item("c", "channel"),
        item("v1"),
        item(None),
        item("v1"),
        item("v2"),
    ]
    searches = land(
        tmp_path / "searches", "search_responses", [search(1, search_items)]
    )
    v1_pages = [
        page("v1", 0, [thread(post("kept", None))]),
        page("v1", 1, [thread(post("after the end"))]),
    ]
    pages = land(
        tmp_path / "pages",
        "thread_pages",
        [*v1_pages, page("v2", 0, [thread(post("beyond the limit"))])],
    )
    published = read_payloads(harvest(spark, searches, pages, out, limit=3))
    assert [(comment["text"], comment["user_id"]) for comment in published] == [
        ("kept", None)
    ] * 2
    assert list(published[0]) == COMMENT.names


@pytest.mark.parametrize("commits", [1, 2, 3])
def test_incremental_harvest_publishes_each_video_once(spark, out, commits):
    pages = create_input_df(
        spark,
        "thread_pages",
        [page(video_id, 0, [thread(post(video_id))]) for video_id in ("v1", "v2")],
    )
    first_batch = create_input_df(
        spark, "search_responses", [search(1, [item("v1"), item("v1")])]
    )
    second_batch = create_input_df(
        spark, "search_responses", [search(2, [item("v1"), item("v2")], minute=1)]
    )
    job = IncrementalHarvest(spark, f"{out}/state", f"{out}/topic")
    with suppress(Crash), crash_at_commit(commits):
        job.run(first_batch, pages)
    job.run(second_batch, pages)
    job.run(first_batch.union(second_batch), pages)
    assert collect_sorted_rows(parse_comments(job.topic.read()), "text") == [
        ("v1",),
        ("v2",),
    ]
    assert collect_sorted_rows(job.videos()) == [("v1", 1, 1, 2), ("v2", 2, 2, 0)]


@pytest.mark.parametrize(
    ("upsert", "name", "sql"),
    [
        (upsert_comments, "video_comments", maintenance_sql.MERGE_COMMENT_VERSIONS),
        (upsert_catalog, "search_responses", maintenance_sql.VIDEO_CATALOG_UPSERT),
    ],
    ids=["comments", "catalog"],
)
def test_upserts_are_idempotent_and_order_independent(
    spark, out, awkward_dir, upsert, name, sql
):
    first_batch, second_batch, third_batch = create_overlapping_batches(spark, name)
    upsert(first_batch, out)
    with pytest.raises(Crash), crash_at_commit(1):
        upsert(second_batch, out)
    upsert(third_batch, out)
    assert_matches_sql(upsert(first_batch, out).read(), sql, awkward_dir)


def test_upsert_scans_batch_once_for_merge_and_once_for_keys(spark, out, monkeypatch):
    scan_count = spark.sparkContext.accumulator(0)
    original_read = PartitionedAppendTable.read
    count_scan = F.udf(
        lambda: scan_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        PartitionedAppendTable,
        "read",
        lambda table, batch: original_read(table, batch).filter(count_scan()),
    )
    upsert_comments(create_input_df(spark, "video_comments", [stored(1)]), out)
    assert scan_count.value == 1
    upsert_comments(create_input_df(spark, "video_comments", [stored(2)]), out)
    assert scan_count.value == 1 + 2


def test_upsert_handles_null_keys_duplicate_ids_and_empty_batches(
    spark, out, as_on_a_cluster
):
    before_next_day = at(days=1, microseconds=-1)
    next_day = at(days=1)
    first_batch = [
        stored(1),
        stored(1),
        stored(2, timestamp=None),
        stored(3, user_id=None),
        stored(4, timestamp=before_next_day),
    ]
    second_batch = [
        stored(1),
        stored(5, timestamp=None),
        stored(6, timestamp=before_next_day, text=None, received_at=next_day),
        stored(7, timestamp=next_day, received_at=None),
    ]
    for rows in ([], first_batch, second_batch, [], second_batch):
        table = upsert_comments(create_input_df(spark, "video_comments", rows), out)
    assert collect_sorted_rows(table.read(), "record_id", "versions") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (5, 1),
        (6, 2),
        (7, 1),
    ]
    assert collect_sorted_rows(table.upserted_in(2), "record_id", "text") == [
        (5, "hello"),
        (6, None),
        (7, "hello"),
    ]


def test_review_merge_is_idempotent_and_order_independent(spark, out, awkward_dir):
    results = ReviewedResults(spark, out)
    for comments in create_overlapping_batches(spark, "video_comments"):
        results.load(comments)
    first_batch, second_batch, third_batch = create_overlapping_batches(
        spark, "moderator_reviews"
    )
    with pytest.raises(Crash), crash_at_commit(2):
        results.merge(first_batch)
    assert results.tables.read().count() == len(TABLES["video_comments"])
    for reviews in (second_batch, third_batch, first_batch):
        results.merge(reviews)
    assert results.tables.upserted_in(results.tables.next_batch() - 1).isEmpty()
    final_df = results.tables.read().withColumnRenamed("sentiment", "final_label")
    assert_matches_sql(final_df, maintenance_sql.APPLY_REVIEW_VERDICTS, awkward_dir)
    for table_name in ("hate_comments", "normal_comments"):
        parquet_df = spark.read.parquet(f"{out}/{table_name}")
        assert collect_sorted_rows(parquet_df, "record_id") == collect_sorted_rows(
            final_df.filter(F.col("table_name") == table_name), "record_id"
        )


@pytest.mark.parametrize("commits", [0, 1, 2, 4, 8, 10])
def test_retry_publishes_one_alert_per_repaired_hate_row(
    spark, out, awkward_dir, commits
):
    messages, calls = (
        create_input_df(spark, name, TABLES[name])
        for name in ("comment_messages", "service_calls")
    )
    results = RetriedResults(spark, out)
    results.load(messages, calls)
    with suppress(Crash), crash_at_commit(commits):
        results.merge(calls)
    results.load(messages, calls)
    results.merge(calls)
    assert_matches_sql(
        results.tables.read(), maintenance_sql.RETRY_FAILED_SCORES, awkward_dir
    )
    repaired_hate_df = results.tables.read().filter(
        F.col("repaired") & (F.col("table_name") == "hate_comments")
    )
    alerted_ids = sorted(alert["message_id"] for alert in read_payloads(results.alerts))
    assert alerted_ids and alerted_ids == sorted(
        row[0] for row in collect_sorted_rows(repaired_hate_df, "message_id")
    )
