"""Batches access only the affected partitions, and tables remain readable as plain Parquet after any crash."""

import itertools
from contextlib import suppress
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flagpost.schemas import LONG, MESSAGE, STRING, build_schema
from flagpost.sources.partitioned import (
    BUCKETS_SETTING,
    PartitionedAppendTable,
    KeyedTable,
)
from flagpost.streaming.history import DatePartitionedTable
from tests.rows import at, create_input_df, message
from tests.support import (
    Crash,
    crash_at_commit,
    list_visible_parquet_files,
    collect_sorted_rows,
    settings,
)

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)
MINUTES_PER_DAY = 24 * 60


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA)


def deliveries(spark, *minutes):
    return create_input_df(
        spark, "alert_messages", [message(minute, {}, minute) for minute in minutes]
    )


def get_input_dir_names(df, up=0):
    return {Path(path).parents[up].name for path in df.inputFiles()}


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, out):
    table, expected = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], "key"), {}
    steps = [
        ({"a": 1, None: 2}, ["z"]),
        ({"a": None, "b": 4}, []),
        ({None: 5}, ["a"]),
        ({}, [None]),
        ({"a": 6}, []),
    ]
    for batch_id, (upserts, deleted_keys) in enumerate(steps):
        table.upsert(
            pairs(spark, *upserts.items()),
            batch_id,
            delete=pairs(spark, *[(key, 0) for key in deleted_keys]),
        )
        table.upsert(pairs(spark, ("ignored", 0)), batch_id)
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        parquet_df = spark.read.parquet(out)["key", "value"]
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(parquet_df)
            == collect_sorted_rows(pairs(spark, *expected.items()))
        )
        assert dict(collect_sorted_rows(table.upserted_in(batch_id))) == upserts
    assert collect_sorted_rows(table.matching(pairs(spark, ("b", 0), ("b", 1)))) == [
        ("b", 4)
    ]
    table.upsert(pairs(spark), table.next_batch(), delete=table.read())
    assert (
        collect_sorted_rows(table.read()) == []
        and list_visible_parquet_files(out) == set()
    )


def test_single_key_upsert_reads_and_writes_only_its_partition(spark, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], "key")
    update_df = pairs(spark, ("7", -1))
    with settings(spark, {BUCKETS_SETTING: "8"}):
        table.upsert(
            spark.range(1000).selectExpr("string(id) AS key", "id AS value"), 0
        )
    (target_partition,), files_before = get_input_dir_names(
        table.matching(update_df)
    ), list_visible_parquet_files(out)
    other_files = {
        file for file in files_before if file.parent.name != target_partition
    }
    for file in other_files:
        # Corrupt the other partitions so that any attempt to read them fails.
        file.write_bytes(b"no Parquet")
    table.upsert(update_df, 1)
    assert (
        len(other_files) == 7
        and list_visible_parquet_files(out) & files_before == other_files
    )
    assert collect_sorted_rows(table.matching(update_df)) == [("7", -1)]


def test_row_move_between_tables_is_atomic_at_every_crash_point(spark, tmp_path):
    for commits in itertools.count():
        root = str(tmp_path / str(commits))
        tables = KeyedTable(
            spark, root, KEY_VALUE_SCHEMA, ["key"], "key", ["old", "new"]
        )
        initial_df = spark.createDataFrame(
            [("a", 1, "old"), ("b", 2, "old"), ("c", 3, "new")],
            [*KEY_VALUE_SCHEMA.names, "table_name"],
        )
        tables.upsert(initial_df, 0)
        to_move_df = initial_df.filter("key = 'a'")
        with suppress(Crash), crash_at_commit(commits):
            tables.upsert(
                to_move_df.withColumn("table_name", F.lit("new")), 1, delete=to_move_df
            )
            break
        assert collect_sorted_rows(tables.read()) == [
            ("a", 1, "new" if commits else "old"),
            ("b", 2, "old"),
            ("c", 3, "new"),
        ]
        tables.upsert(
            to_move_df.withColumn("table_name", F.lit("new")), 1, delete=to_move_df
        )
        parquet_keys = [
            collect_sorted_rows(spark.read.parquet(f"{root}/{name}"), "key")
            for name in ("old", "new")
        ]
        assert parquet_keys == [[("b",)], [("a",), ("c",)]]
    assert commits >= 4


def test_late_event_does_not_scan_intermediate_date_partitions(spark, out):
    table = DatePartitionedTable(spark, out, MESSAGE, "publish_time")
    table.write(deliveries(spark, *range(0, 30 * MINUTES_PER_DAY, 720)), 0)
    table.write(deliveries(spark, MINUTES_PER_DAY - 4, 29 * MINUTES_PER_DAY + 700), 1)
    table.write(deliveries(spark, MINUTES_PER_DAY - 3), 2)
    nearby_df = table.around(
        deliveries(spark, MINUTES_PER_DAY - 1, 29 * MINUTES_PER_DAY + 720),
        before=2,
        margin=timedelta(minutes=5),
    )
    assert get_input_dir_names(nearby_df, up=1) == {
        f"day={at(days=days).date()}" for days in (0, 1, 29)
    }
    message_ids = {minute for (minute,) in collect_sorted_rows(nearby_df, "message_id")}
    assert {
        MINUTES_PER_DAY - 4,
        MINUTES_PER_DAY,
        29 * MINUTES_PER_DAY + 720,
    } <= message_ids and MINUTES_PER_DAY - 3 not in message_ids


@pytest.mark.parametrize("commits", [1, 2])
def test_batch_is_deduplicated_only_against_matching_date_partitions(
    spark, out, commits
):
    history = PartitionedAppendTable(spark, out, MESSAGE, "publish_time")
    with pytest.raises(Crash), crash_at_commit(commits):
        history.append_unseen(
            deliveries(spark, 0, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY), "message_id"
        )
    batch_df = deliveries(spark, MINUTES_PER_DAY, MINUTES_PER_DAY + 1)
    assert collect_sorted_rows(
        history.read(history.append_unseen(batch_df, "message_id")), "message_id"
    ) == [(MINUTES_PER_DAY + 1,)]
    assert get_input_dir_names(history.beside(batch_df, 2), up=1) == {
        f"day={at(days=1).date()}"
    }
    assert history.read().count() == spark.read.parquet(out).count() == 4


def test_only_rows_after_latest_partition_skip_duplicate_check(
    spark, out, as_on_a_cluster
):
    history = PartitionedAppendTable(spark, out, MESSAGE, "publish_time")
    batch_df = deliveries(spark, -MINUTES_PER_DAY, MINUTES_PER_DAY - 1, MINUTES_PER_DAY)
    assert history.up_to_last_day(batch_df).isEmpty()
    history.write(deliveries(spark, 0), 0)
    assert collect_sorted_rows(history.up_to_last_day(batch_df), "message_id") == [
        (-MINUTES_PER_DAY,),
        (MINUTES_PER_DAY - 1,),
    ]
    history.write(
        deliveries(spark, 1).withColumn(
            "publish_time", F.expr("TIMESTAMP '+10000-06-01'")
        ),
        1,
    )
    assert history.up_to_last_day(batch_df).count() == 3
