"""Message topics. Every implementation returns the columns ``message_id``, ``publish_time`` and ``payload``."""

import math
import secrets
import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.operators.layout import estimate_size_bytes
from flagpost.schemas import MESSAGE
from flagpost.sources.store import Folder, write_once
from flagpost.sources.tables import file_stream


class Topic(Protocol):
    """Interface for a message topic with any number of producers and consumers."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream all existing and future messages."""

    def publish(
        self, messages_df: DataFrame, producer: str | None = None, batch: int = 0
    ) -> None:
        """Append the binary ``payload`` of each row.

        A job that may be retried should pass its own directory as ``producer``, along with a batch ID.
        """


def _batch_folder(
    spark: SparkSession, topic_path: str, producer: str | None, batch: int
) -> str:
    producer_id = (
        uuid.uuid5(uuid.NAMESPACE_URL, Folder(spark, producer).url())
        if producer
        else uuid.uuid4()
    )
    return f"{topic_path}/producer={producer_id}/batch={batch}"


class ParquetTopic:
    """A topic backed by a Parquet file or directory. Each batch from a producer is published exactly once."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        self.spark = spark
        self.path = path
        self.batch_bytes = batch_bytes

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        reader = file_stream(self.spark, self.batch_bytes)
        return reader.schema(MESSAGE).parquet(self.path, recursiveFileLookup=True)

    def publish(
        self, messages_df: DataFrame, producer: str | None = None, batch: int = 0
    ) -> None:
        deliveries_df = messages_df.select(
            F.monotonically_increasing_id()
            .bitwiseXOR(secrets.randbits(63))
            .alias("message_id"),
            F.current_timestamp().alias("publish_time"),
            "payload",
        )
        write_once(
            self.spark,
            _batch_folder(self.spark, self.path, producer, batch),
            deliveries_df.write.parquet,
        )


def replay_in_batches(messages_df: DataFrame, path: str, batches: int) -> ParquetTopic:
    """Append stored messages, unchanged, to the topic at ``path`` for replay over several micro-batches.

    Each micro-batch contains about ``1 / batches`` of the topic, capped at the default size limit.
    """
    spark = messages_df.sparkSession
    messages_df.write.option(
        "maxRecordsPerFile", math.ceil(messages_df.count() / batches)
    ).parquet(path, mode="append")
    return ParquetTopic(
        spark,
        path,
        batch_bytes=estimate_size_bytes(ParquetTopic(spark, path).read()) // batches,
    )


class JsonLinesTopic:
    """A topic backed by text files with one message per line. Each batch from a producer is published exactly once.

    Lines have no ID of their own, so identical lines in the same file are treated as redeliveries of one message.
    """

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        self.spark = spark
        self.path = path
        self.batch_bytes = batch_bytes

    def read(self) -> DataFrame:
        return self._deliveries(
            self.spark.read.text(self.path, recursiveFileLookup=True)
        )

    def stream(self) -> DataFrame:
        return self._deliveries(
            file_stream(self.spark, self.batch_bytes).text(
                self.path, recursiveFileLookup=True
            )
        )

    def publish(
        self, messages_df: DataFrame, producer: str | None = None, batch: int = 0
    ) -> None:
        lines_df = messages_df.select(F.col("payload").cast("string"))
        write_once(
            self.spark,
            _batch_folder(self.spark, self.path, producer, batch),
            lines_df.write.text,
        )

    @staticmethod
    def _deliveries(lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            F.xxhash64("_metadata.file_path", "value").alias("message_id"),
            F.col("_metadata.file_modification_time").alias("publish_time"),
            F.col("value").cast("binary").alias("payload"),
        )


class KafkaTopic:
    """A topic backed by Spark's Kafka connector. Writes are at-least-once: a retried batch is published again."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self) -> DataFrame:
        return self.deliveries(
            self.spark.read.load(format="kafka", subscribe=self.name, **self.options)
        )

    def stream(self) -> DataFrame:
        batch_size = 500_000 * self.spark.sparkContext.defaultParallelism
        options = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": batch_size,
            **self.options,
        }
        return self.deliveries(
            self.spark.readStream.load(format="kafka", subscribe=self.name, **options)
        )

    def publish(
        self, messages_df: DataFrame, producer: str | None = None, batch: int = 0
    ) -> None:
        messages_df.select(F.col("payload").alias("value")).write.save(
            format="kafka", topic=self.name, **self.options
        )

    @staticmethod
    def deliveries(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema.

        ``message_id`` packs the partition into its upper 16 bits and the offset into the lower 48.
        """
        return records_df.select(
            (F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")).alias(
                "message_id"
            ),
            F.col("timestamp").alias("publish_time"),
            F.coalesce("value", F.lit(b"")).alias("payload"),
        )


def open_topic(spark: SparkSession, location: str | Topic) -> Topic:
    """Open ``kafka://<servers>/<topic>``, ``jsonl:<folder>`` or a Parquet path. A topic instance is returned as is."""
    if not isinstance(location, str):
        return location
    if location.startswith("kafka://"):
        bootstrap_servers, _, name = location.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, bootstrap_servers, name)
    if location.startswith("jsonl:"):
        return JsonLinesTopic(spark, location.removeprefix("jsonl:"))
    return ParquetTopic(spark, location)
