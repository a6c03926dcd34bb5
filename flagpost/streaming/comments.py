"""Streaming jobs on the comment topic that persist state across batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagpost.functions.instants import shift_timestamp, utc_hour
from flagpost.functions.labels import HATE, HATE_THRESHOLD, is_scored
from flagpost.operators.feedback import call_score
from flagpost.operators.layout import lookup, repartition_if_small
from flagpost.operators.messages import (
    filter_valid_messages,
    deduplicate_messages,
    parse_comments,
    rejected,
    written_at,
)
from flagpost.operators.moderation import label, moderate
from flagpost.operators.scoring import Scorer
from flagpost.schemas import (
    ALERT,
    DOUBLE,
    LONG,
    REJECT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from flagpost.session import cached, checkpoint_dataframe
from flagpost.sources.partitioned import KeyedTable
from flagpost.sources.store import AppendTable
from flagpost.streaming.history import EventHistory, DatePartitionedTable
from flagpost.streaming.runner import IN_BACKGROUND, RunMode, run_stream

RESPONSE_DEADLINE = timedelta(minutes=10)

_DELIVERY = build_schema(message_id=LONG, publish_time=TIMESTAMP)


class ExactlyOnceModerator:
    """Moderates each message exactly once into ``results``, regardless of duplicate or late deliveries.

    The two output tables serve as the deduplication state: a message in neither has not been processed yet.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.results = DatePartitionedTable(
            spark, f"{output}/results", build_schema(_DELIVERY, ALERT), "publish_time"
        )
        self.rejects = DatePartitionedTable(
            spark, f"{output}/rejects", REJECT, "publish_time"
        )

    def start(
        self,
        messages: DataFrame,
        scorer: Scorer,
        threshold: float = HATE_THRESHOLD,
        mode: RunMode = IN_BACKGROUND,
    ) -> StreamingQuery:
        """Consume a stream of comment deliveries."""

        def process_batch(deliveries: DataFrame, batch_id: int) -> None:
            if not self.results.completed(batch_id):
                with cached(
                    parse_comments(
                        repartition_if_small(self._unseen(deliveries, batch_id))
                    )
                ) as parsed:
                    self.rejects.write(rejected(parsed), batch_id)
                    self.results.write(
                        moderate(filter_valid_messages(parsed), scorer, threshold),
                        batch_id,
                    )

        return run_stream(messages, process_batch, self.output, mode)

    def _unseen(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        results, rejects = (
            table.around(deliveries, batch_id) for table in (self.results, self.rejects)
        )
        processed_keys = results.select(*_DELIVERY.names).union(
            rejects.select(*_DELIVERY.names)
        )
        return deduplicate_messages(deliveries).join(
            processed_keys, _DELIVERY.names, "anti"
        )


class HourlyHateCounts:
    """Maintains ``counts``: total and hate comments per video and UTC hour in which they were written.

    Each micro-batch is aggregated separately and merged into the affected hours. The stream needs no state store or
    watermark, so a comment updates its hour however late it arrives. Partial aggregates are persisted before the
    merge so that a retried batch does not call the scorer again.
    """

    SCHEMA = build_schema(
        video_id=STRING,
        hour_start=TIMESTAMP,
        comments=LONG,
        hate=LONG,
        worst_score=DOUBLE,
    )

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.counts = KeyedTable(
            spark,
            f"{output}/counts",
            self.SCHEMA,
            ["video_id", "hour_start"],
            "hour_start",
        )
        self._tallies = AppendTable(spark, f"{output}/_tallies", self.SCHEMA)

    def start(
        self,
        messages: DataFrame,
        scorer: Scorer,
        threshold: float = HATE_THRESHOLD,
        mode: RunMode = IN_BACKGROUND,
    ) -> StreamingQuery:
        """Consume a stream of comment deliveries. Redeliveries are counted, as they are in the result tables."""

        def process_batch(deliveries: DataFrame, batch_id: int) -> None:
            if not self._tallies.has(batch_id):
                self._tallies.write(
                    self._tally(deliveries, scorer, threshold), batch_id
                )
            if not self.counts.completed(batch_id):
                batch_counts = self._tallies.read(batch_id)
                self.counts.upsert(
                    self._added_up(
                        batch_counts.unionByName(self.counts.matching(batch_counts))
                    ),
                    batch_id,
                )

        return run_stream(messages, process_batch, self.output, mode)

    def _tally(
        self, deliveries: DataFrame, scorer: Scorer, threshold: float
    ) -> DataFrame:
        comments = filter_valid_messages(
            parse_comments(repartition_if_small(deliveries))
        )
        with_hour = comments.select(
            "video_id", utc_hour(written_at()).alias("hour_start"), "text"
        )
        row_metrics = {
            "comments": F.lit(1),
            "hate": (F.col("sentiment") == HATE).cast("int"),
            "worst_score": F.when(is_scored(F.col("score")), F.col("score")),
        }
        return self._added_up(
            moderate(
                with_hour.dropna(subset=self.counts.keys), scorer, threshold
            ).withColumns(row_metrics)
        )

    def _added_up(self, partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*self.counts.keys).agg(
            F.sum("comments").alias("comments"),
            F.sum("hate").alias("hate"),
            F.min("worst_score").alias("worst_score"),
        )


class ServiceResponseJoiner:
    """Maintains ``results``: one row per message and service response within the deadline, in either arrival order.

    Until its first response arrives, a message has a placeholder row labelled ``NA`` with a null ``call_id``.
    """

    # Message rows have a null call_id. ``at`` is the publish time for messages and the call time for responses.
    ARRIVAL = build_schema(
        message_id=LONG, call_id=LONG, at=TIMESTAMP, video_id=STRING, score=DOUBLE
    )
    SCHEMA = build_schema(
        message_id=LONG,
        call_id=LONG,
        video_id=STRING,
        score=DOUBLE,
        sentiment=STRING,
        published=TIMESTAMP,
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        deadline: timedelta = RESPONSE_DEADLINE,
        threshold: float = HATE_THRESHOLD,
    ):
        self.output = output
        self.deadline = deadline
        self.threshold = threshold
        self.arrivals = EventHistory(
            spark, f"{output}/arrivals", self.ARRIVAL, ["message_id", "call_id"], "at"
        )
        self.results = KeyedTable(
            spark,
            f"{output}/results",
            self.SCHEMA,
            ["message_id", "call_id"],
            "published",
        )

    def start(
        self, messages: DataFrame, calls: DataFrame, mode: RunMode = IN_BACKGROUND
    ) -> StreamingQuery:
        """Consume a stream of comment deliveries and a stream of logged service calls."""
        decoded = filter_valid_messages(parse_comments(messages))
        comments = decoded.select(
            "message_id", F.col("publish_time").alias("at"), "video_id"
        )
        responses = calls.select(
            "message_id",
            "call_id",
            F.col("called_at").alias("at"),
            call_score().alias("score"),
        )
        events = comments.unionByName(
            responses.dropna(subset="score"), allowMissingColumns=True
        )
        return run_stream(events, self._match, self.output, mode)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.results.completed(batch_id):
            return
        events = new_events = self.arrivals.admit(batch_df, batch_id)
        is_message = F.col("call_id").isNull()
        messages = events.filter(is_message)
        if batch_id:
            history = self.arrivals.around(new_events, batch_id, self.deadline)
            # Checkpoint to avoid rescanning the history in every branch of the plan below.
            related = checkpoint_dataframe(
                lookup(
                    history,
                    new_events.select("message_id").distinct(),
                    ["message_id"],
                    "semi",
                )
            )
            events = new_events.unionByName(related)
            # Messages after the batch's latest event have no new responses, and their old ones may not have been read.
            messages = events.filter(
                is_message & (F.col("at") <= new_events.agg(F.max("at")).scalar())
            )
        messages = messages.select(
            "message_id", "video_id", F.col("at").alias("published")
        )
        responses = events.filter(~is_message).drop("video_id")
        within_deadline = F.col("at").between(
            F.col("published"), shift_timestamp("published", self.deadline)
        )
        matched = checkpoint_dataframe(
            lookup(responses, messages, ["message_id"]).filter(within_deadline)
        )
        matched_messages = matched.select("message_id", "published").distinct()
        updates = matched.unionByName(
            messages.join(matched_messages, "message_id", "anti"),
            allowMissingColumns=True,
        )
        placeholders = matched_messages.withColumn("call_id", F.lit(None).cast(LONG))
        self.results.upsert(
            label(updates, self.threshold), batch_id, delete=placeholders
        )
