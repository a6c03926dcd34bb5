"""Plans for reading, decoding, validating and publishing messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.jobs.harvest import publish_table
from flagpost.jobs.moderate import quarantine_messages
from flagpost.operators import messages
from flagpost.schemas import COMMENT
from flagpost.session import scratch_folder
from flagpost.sources.store import AppendTable
from flagpost.sources.tables import DataFolder
from flagpost.streaming.alerts import AlertConsumer
from flagpost.streaming.runner import TO_COMPLETION, run_stream


def _materialize_stream(stream: DataFrame) -> DataFrame:
    table = AppendTable(
        stream.sparkSession,
        scratch_folder(stream.sparkSession, "landed"),
        stream.schema,
    )
    run_stream(stream, table.write, table.path, TO_COMPLETION)
    return table.read()


def _with_payload_fields(encoded_df: DataFrame) -> DataFrame:
    decoded_df = encoded_df.withColumn("payload", F.col("payload").cast("string"))
    return decoded_df.select("*", F.inline(F.array(F.from_json("payload", COMMENT))))


def read_comment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comment topic as a stream and return every delivery with its raw payload."""
    return _materialize_stream(DataFolder(spark, data_dir).stream("comment_messages"))


def decode_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded comment from each valid delivery."""
    return messages.filter_valid_messages(
        messages.parse_comments(
            DataFolder(spark, data_dir).spread_table("comment_messages")
        )
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their raw payload and rejection reason."""
    deliveries = DataFolder(spark, data_dir).spread_table("comment_messages")
    return quarantine_messages(
        deliveries, scratch_folder(spark, "quarantine"), batch=0
    ).read()


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types on the comment topic."""
    return messages.profile_fields(
        DataFolder(spark, data_dir).spread_table("comment_messages")
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored comment's record ID and serialized JSON payload."""
    comments = DataFolder(spark, data_dir).table("video_comments")
    return messages.encode_messages(comments, COMMENT.names).select(
        "record_id", F.col("payload").cast("string")
    )


def publish_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored comments to a topic and return each published payload with its parsed fields."""
    comments = DataFolder(spark, data_dir).spread_table("video_comments")
    return _with_payload_fields(
        publish_table(comments, scratch_folder(spark, "topic")).read().select("payload")
    )


def read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the alert topic as a stream and return each delivery's typed fields or its rejection ``reason``."""
    return _materialize_stream(
        messages.parse_alerts(
            DataFolder(spark, data_dir).stream("alert_messages")
        ).drop("payload")
    )


def consume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the alert topic and return the records emitted by the consumer."""
    consumer = AlertConsumer(spark, scratch_folder(spark, "consumed"))
    consumer.start(DataFolder(spark, data_dir).path("alert_messages"), TO_COMPLETION)
    return consumer.records.read()
