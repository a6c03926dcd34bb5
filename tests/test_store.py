from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flagpost.schemas import LONG, STRING, build_schema
from flagpost.sources.store import AppendTable, SplitTable, find_first_missing_batch
from flagpost.sources.topics import JsonLinesTopic, KafkaTopic, ParquetTopic, open_topic
from tests.rows import at
from tests.support import Crash, crash_at_commit, collect_sorted_rows

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA)


def test_batch_writes_are_idempotent(spark, out):
    table = AppendTable(spark, out, KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.write(pairs(spark, ("a", 1)), 0)
    table.write(pairs(spark, ("ignored", 2)), 0)
    table.write(pairs(spark, ("b", 3)), table.next_batch())
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]
    assert collect_sorted_rows(spark.read.parquet(out)) == [("a", 1, 0), ("b", 3, 1)]


def test_write_fails_on_missing_schema_column(spark, out):
    with pytest.raises(PySparkException, match="value"):
        AppendTable(spark, out, KEY_VALUE_SCHEMA).write(
            pairs(spark, ("a", 1)).drop("value"), 0
        )


def test_failed_write_leaves_no_visible_data(spark, out):
    table = AppendTable(spark, out, KEY_VALUE_SCHEMA)
    with pytest.raises(PySparkException):
        table.write(
            pairs(spark, ("a", 1), ("b", 0)).withColumn("value", F.expr("1 div value")),
            0,
        )
    with pytest.raises(Crash), crash_at_commit(0):
        table.write(pairs(spark, ("a", 1)), 0)
    table.write(pairs(spark, ("c", 1)), 0)
    assert collect_sorted_rows(spark.read.parquet(out)) == [("c", 1, 0)]


def test_split_table_hides_partial_commit_until_writer_recovers(spark, out):
    split_table = SplitTable(spark, out, KEY_VALUE_SCHEMA, ["a", "b", "unused"])
    with pytest.raises(Crash), crash_at_commit(2):
        split_table.write(
            pairs(spark, ("a", 1), ("b", 2)).withColumn("table_name", F.col("key")), 0
        )
    assert collect_sorted_rows(split_table.read()) == []
    assert split_table.parts["a"].has(0) and not split_table.parts["b"].has(0)
    assert split_table.next_batch() == 1
    assert collect_sorted_rows(split_table.read()) == [("a", 1, "a"), ("b", 2, "b")]


@pytest.mark.parametrize("batches", [0, 1, 2, 3, 4, 7, 8, 1_000_003])
def test_finds_next_batch_in_logarithmic_probes(batches):
    probes = []
    assert (
        find_first_missing_batch(lambda batch: probes.append(batch) or batch < batches)
        == batches
    )
    assert len(probes) <= 2 * batches.bit_length() + 1


@pytest.mark.parametrize("kind", [ParquetTopic, JsonLinesTopic])
def test_publish_is_idempotent_per_producer_and_batch(spark, out, kind):
    topic = kind(spark, out)
    messages_df = spark.createDataFrame(
        [(b'{"text":"a\\nb"}',), ('{"text":"é😀"}'.encode(),)], "payload binary"
    )
    for producer in (f"{out}-job", f"{out}-job/", f"{out}-other-job", None, None):
        topic.publish(messages_df, producer, batch=0)
    assert Counter(collect_sorted_rows(topic.read(), "payload")) == dict.fromkeys(
        collect_sorted_rows(messages_df), 4
    )
    assert topic.read().select("message_id").dropna().distinct().count() == 8


def test_json_lines_topic_preserves_invalid_utf8_bytes(spark, tmp_path):
    Path(tmp_path, "landed.jsonl").write_bytes(b"\xff\n{}\n")
    assert collect_sorted_rows(
        open_topic(spark, f"jsonl:{tmp_path}").read(), "payload"
    ) == [(b"\xff",), (b"{}",)]


def test_converts_kafka_records_to_messages(spark):
    topic = open_topic(spark, "kafka://broker.example:9092/comments")
    assert (topic.name, topic.options) == (
        "comments",
        {"kafka.bootstrap.servers": "broker.example:9092"},
    )
    records_df = spark.createDataFrame(
        [(0, 7, at(), b"{}"), (1, 7, at(), None)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    assert set(collect_sorted_rows(KafkaTopic.deliveries(records_df))) == {
        (7, at(), b"{}"),
        (2**48 + 7, at(), b""),
    }


def test_split_table_writes_incrementally_without_buffering_all_rows(spark, out):
    def generate_rows_then_file_count(_):
        for name in ["left", "right"] * 100:
            yield pa.record_batch(
                {
                    "key": ["x" * 200] * 1000,
                    "value": [0] * 1000,
                    "table_name": [name] * 1000,
                }
            )
        file_count = len(list(Path(out).rglob("*.parquet")))
        yield pa.record_batch(
            {"key": ["begun"], "value": [file_count], "table_name": ["left"]}
        )

    original_conf = spark.conf.getAll
    split_table = SplitTable(spark, out, KEY_VALUE_SCHEMA, ["left", "right"])
    split_table.write(
        spark.range(1, numPartitions=1).mapInArrow(
            generate_rows_then_file_count,
            build_schema(KEY_VALUE_SCHEMA, table_name=STRING),
        ),
        0,
    )
    assert collect_sorted_rows(split_table.read().filter("key = 'begun'"), "value") == [
        (2,)
    ]
    assert split_table.read().count() == 200_001 and spark.conf.getAll == original_conf
