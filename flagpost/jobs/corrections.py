"""Result tables whose labels can be corrected by a retried service call or a moderator's verdict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.functions.labels import (
    HATE,
    HATE_TABLE,
    HATE_THRESHOLD,
    NORMAL,
    NORMAL_TABLE,
    UNSCORED,
    result_table,
)
from flagpost.operators.feedback import call_score, get_first_calls, get_latest_verdicts
from flagpost.operators.layout import prefilter_by_keys
from flagpost.operators.messages import (
    filter_valid_messages,
    deduplicate_messages,
    encode_messages,
    parse_comments,
)
from flagpost.operators.moderation import (
    conform_to_result_schema,
    hate_rows,
    label,
    route,
)
from flagpost.schemas import BOOLEAN, LONG, RESULT, STRING, TIMESTAMP, build_schema
from flagpost.sources.partitioned import KeyedTable
from flagpost.sources.topics import Topic, open_topic

RETRIED_RESULT = build_schema(build_schema(message_id=LONG), RESULT, repaired=BOOLEAN)
REVIEWED_RESULT = build_schema(
    build_schema(record_id=LONG),
    RESULT,
    machine_label=STRING,
    review_id=LONG,
    reviewed_at=TIMESTAMP,
)


def _insert_new_results(
    tables: KeyedTable, source_df: DataFrame, results: DataFrame, key: str
) -> None:
    """Insert the ``results`` derived from ``source_df`` whose ``key`` is not yet in either table."""
    batch = tables.next_batch()
    tables.upsert(route(results).join(tables.beside(source_df), key, "anti"), batch)


def _relabel(tables: KeyedTable, updates: DataFrame, batch: int) -> None:
    """Upsert rows with a new ``sentiment``, deleting rerouted rows from their previous table in the same batch."""
    rerouted = updates.filter(F.col("table_name") != result_table(F.col("sentiment")))
    tables.upsert(route(updates), batch, delete=rerouted)


class RetriedResults:
    """Stores one result per message under ``root``, repairing ``NA`` results when a retried call succeeds."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        alerts: str | Topic | None = None,
        threshold: float = HATE_THRESHOLD,
    ):
        self.root = root
        self.tables = KeyedTable(
            spark,
            root,
            RETRIED_RESULT,
            ["message_id"],
            "message_id",
            [HATE_TABLE, NORMAL_TABLE],
        )
        self.alerts = open_topic(spark, alerts or f"{root}/alerts")
        self.threshold = threshold

    def load(self, messages: DataFrame, calls: DataFrame) -> None:
        """Insert each new valid message, labelled with the outcome of its first service call."""
        comments = filter_valid_messages(parse_comments(deduplicate_messages(messages)))
        results = label(
            comments.join(get_first_calls(calls), "message_id", "left"), self.threshold
        )
        self._announce_repairs()
        initial_results = conform_to_result_schema(results, ["message_id"]).withColumn(
            "repaired", F.lit(False)
        )
        _insert_new_results(self.tables, messages, initial_results, "message_id")

    def merge(self, calls: DataFrame) -> None:
        """Update each stored ``NA`` from its earliest successful call, and alert on those relabelled as hate."""
        self._announce_repairs()
        batch = self.tables.next_batch()
        successful_calls = get_first_calls(calls.filter(call_score().isNotNull())).drop(
            "call_id"
        )
        unscored = (
            self.tables.beside(calls)
            .filter(F.col("sentiment") == UNSCORED)
            .drop("score")
        )
        repaired = label(
            unscored.join(successful_calls, "message_id"), self.threshold
        ).withColumn("repaired", F.lit(True))
        _relabel(self.tables, repaired, batch)
        self._announce_repairs()

    def _announce_repairs(self) -> None:
        """Publish alerts for the latest batch. Also called before each write to recover from an interrupted run."""
        batch = self.tables.next_batch() - 1
        if batch >= 0:
            repaired_hate = hate_rows(self.tables.upserted_in(batch)).filter("repaired")
            self.alerts.publish(
                encode_messages(repaired_hate.select("message_id", *RESULT.names)),
                self.root,
                batch,
            )


class ReviewedResults:
    """Stores one result per comment under ``root``. The latest verdict, if any, overrides the service's label."""

    def __init__(
        self, spark: SparkSession, root: str, threshold: float = HATE_THRESHOLD
    ):
        self.tables = KeyedTable(
            spark,
            root,
            REVIEWED_RESULT,
            ["record_id"],
            "record_id",
            [HATE_TABLE, NORMAL_TABLE],
        )
        self.threshold = threshold

    def load(self, comments: DataFrame) -> None:
        """Insert each new comment, labelled by its ``service_score``."""
        results = conform_to_result_schema(
            label(comments.withColumnRenamed("service_score", "score"), self.threshold),
            ["record_id"],
        )
        unreviewed = results.withColumns(
            {
                "machine_label": F.col("sentiment"),
                "review_id": F.lit(None).cast(LONG),
                "reviewed_at": F.lit(None).cast(TIMESTAMP),
            }
        )
        _insert_new_results(self.tables, comments, unreviewed, "record_id")

    def merge(self, reviews: DataFrame) -> None:
        """Apply each stored comment's latest verdict in ``reviews``, unless a newer one is already applied."""
        batch = self.tables.next_batch()
        review_version = F.struct("reviewed_at", "review_id")
        candidates = prefilter_by_keys(
            self.tables.beside(reviews), reviews, "record_id"
        )
        stored = candidates.withColumn("applied", review_version).drop(
            "reviewed_at", "review_id"
        )
        updates = stored.join(get_latest_verdicts(reviews), "record_id").filter(
            review_version > F.col("applied")
        )
        sentiment = F.when(F.col("verdict"), HATE).otherwise(NORMAL)
        _relabel(
            self.tables,
            updates.withColumn("sentiment", sentiment).drop("applied", "verdict"),
            batch,
        )
