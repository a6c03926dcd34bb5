"""Consumers of the alert topic. Each has its own checkpoint, so any number of them can read the same topic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from flagpost.analytics import alerts as cases
from flagpost.functions.instants import period_number, shift_timestamp
from flagpost.operators.layout import (
    lookup,
    lookup_dimensions,
    prefilter_by_keys,
    repartition_if_small,
)
from flagpost.operators.messages import (
    filter_valid_messages,
    parse_alerts,
    rejected,
    written_at,
)
from flagpost.operators.searches import video_catalog, extract_video_occurrences
from flagpost.schemas import (
    ALERT,
    DOUBLE,
    LONG,
    REJECT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from flagpost.session import cached, checkpoint_dataframe, written
from flagpost.sources.partitioned import KeyedTable
from flagpost.sources.store import AppendTable
from flagpost.sources.topics import Topic, open_topic
from flagpost.streaming.history import EventHistory
from flagpost.streaming.runner import IN_BACKGROUND, BatchHandler, RunMode, run_stream

DECODED_ALERT = build_schema(
    build_schema(message_id=LONG, publish_time=TIMESTAMP), ALERT
)


def _decode_alerts(deliveries: DataFrame) -> DataFrame:
    return filter_valid_messages(parse_alerts(repartition_if_small(deliveries)))


class AlertConsumer:
    """Decodes each delivery into a typed record. Payloads that are not JSON objects are written to ``rejects``.

    Records are passed to ``handler(records, batch_id)``, which defaults to appending them to ``records``. A batch is
    committed only after the handler returns, so a crash in between replays the call with the same rows and batch ID.
    """

    def __init__(
        self, spark: SparkSession, output: str, handler: BatchHandler | None = None
    ):
        self.spark = spark
        self.output = output
        self.records = AppendTable(spark, f"{output}/records", DECODED_ALERT)
        self.rejects = AppendTable(spark, f"{output}/rejects", REJECT)
        self.hand_on = handler or self.records.write

    def start(
        self, source: str | Topic, mode: RunMode = IN_BACKGROUND
    ) -> StreamingQuery:
        """Subscribe to an alert topic."""
        return run_stream(
            open_topic(self.spark, source).stream(), self._consume, self.output, mode
        )

    def _consume(self, deliveries: DataFrame, batch_id: int) -> None:
        with cached(parse_alerts(repartition_if_small(deliveries))) as parsed:
            self.rejects.write(rejected(parsed), batch_id)
            self.hand_on(filter_valid_messages(parsed), batch_id)


class AlertEnricher:
    """Enriches each alert with its video title and author totals, and appends it to ``enriched``."""

    SCHEMA = build_schema(
        DECODED_ALERT, title=STRING, author_comments=LONG, author_hate=LONG
    )

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.enriched = AppendTable(spark, f"{output}/enriched", self.SCHEMA)

    def start(
        self,
        messages: DataFrame,
        searches: DataFrame,
        comments: DataFrame,
        mode: RunMode = IN_BACKGROUND,
    ) -> StreamingQuery:
        """Consume a stream of alert deliveries. The two static tables are aggregated once per start."""
        dimensions = {
            "video_id": written(
                video_catalog(extract_video_occurrences(searches)).select(
                    "video_id", "title"
                )
            ),
            "user_id": written(cases.author_totals(comments)),
        }

        def enrich_batch(deliveries: DataFrame, batch_id: int) -> None:
            with cached(_decode_alerts(deliveries)) as alerts:
                filtered_dimensions = {
                    key: prefilter_by_keys(table, alerts, key)
                    for key, table in dimensions.items()
                }
                joined = lookup_dimensions(alerts, filtered_dimensions, "left")
                self.enriched.write(
                    joined.fillna(0, ["author_comments", "author_hate"]), batch_id
                )

        return run_stream(messages, enrich_batch, self.output, mode)


class SurgeDetector:
    """Maintains ``surges``: the one-hour sliding windows in which a video has alerts from several authors."""

    EVENT = build_schema(
        message_id=LONG,
        publish_time=TIMESTAMP,
        video_id=STRING,
        user_id=STRING,
        score=DOUBLE,
    )
    SCHEMA = build_schema(
        video_id=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        alerts=LONG,
        authors=LONG,
        worst_score=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_authors: int = cases.SURGE_MIN_AUTHORS,
    ):
        self.output = output
        self.min_authors = min_authors
        self.alerts = EventHistory(
            spark, f"{output}/alerts", self.EVENT, ["message_id"], "publish_time"
        )
        self.surges = KeyedTable(
            spark,
            f"{output}/surges",
            self.SCHEMA,
            ["video_id", "window_start"],
            "window_start",
        )

    def start(
        self, messages: DataFrame, mode: RunMode = IN_BACKGROUND
    ) -> StreamingQuery:
        """Consume a stream of alert deliveries."""
        return run_stream(messages, self._recount, self.output, mode)

    def _recount(self, deliveries: DataFrame, batch_id: int) -> None:
        if self.surges.completed(batch_id):
            return
        new_alerts = self.alerts.admit(
            _decode_alerts(deliveries).dropna(subset=["video_id", "user_id"]), batch_id
        )
        windowed = cases.explode_surge_windows(new_alerts)
        if batch_id:
            # Distinct author counts are not additive, so fully recompute every window that has a new alert.
            history = self.alerts.around(new_alerts, batch_id, cases.SURGE_WINDOW)
            affected_keys = windowed.select(*self.surges.keys).distinct()
            windowed = windowed.unionByName(
                lookup(
                    cases.explode_surge_windows(history),
                    affected_keys,
                    self.surges.keys,
                    "semi",
                )
            )
        self.surges.upsert(cases.surges(windowed, self.min_authors), batch_id)


class SessionTracker:
    """Maintains ``sessions``: each author's alerts, sessionized by the time the comments were written.

    A late alert can extend a session or merge two; the superseded rows are deleted in the same batch.
    """

    EVENT = build_schema(message_id=LONG, at=TIMESTAMP, user_id=STRING, video_id=STRING)
    SCHEMA = build_schema(
        user_id=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, alerts=LONG, videos=LONG
    )

    def __init__(
        self, spark: SparkSession, output: str, gap: timedelta = cases.SESSION_GAP
    ):
        self.output = output
        self.gap = gap
        self.alerts = EventHistory(
            spark, f"{output}/alerts", self.EVENT, ["message_id"], "at"
        )
        self.sessions = KeyedTable(
            spark, f"{output}/sessions", self.SCHEMA, ["user_id", "first_at"], "user_id"
        )

    def start(
        self, messages: DataFrame, mode: RunMode = IN_BACKGROUND
    ) -> StreamingQuery:
        """Consume a stream of alert deliveries."""
        return run_stream(messages, self._regroup, self.output, mode)

    def _regroup(self, deliveries: DataFrame, batch_id: int) -> None:
        if self.sessions.completed(batch_id):
            return
        alerts = _decode_alerts(deliveries).withColumn("at", written_at())
        new_alerts = self.alerts.admit(
            alerts.dropna(subset=["user_id", "at"]), batch_id
        )
        if batch_id == 0:
            self.sessions.upsert(cases.sessions(new_alerts, self.gap), batch_id)
            return
        # Bucket time into slots the length of the session gap, so an author has at most one session per slot.
        # Recompute only the sessions in or adjacent to the slot of a new alert.
        slot_keys = ["user_id", "slot"]
        affected_slots = new_alerts.select(
            "user_id",
            self._slots(
                shift_timestamp("at", -self.gap), shift_timestamp("at", self.gap)
            ),
        ).distinct()
        session_slots = self._slots("first_at", "last_at")
        stored_sessions = prefilter_by_keys(
            self.sessions.beside(new_alerts), new_alerts, "user_id"
        )
        affected_sessions = checkpoint_dataframe(
            stored_sessions.select("*", session_slots)
            .join(affected_slots, slot_keys, "semi")
            .drop("slot")
            .distinct()
        )
        history = self.alerts.during(
            affected_sessions, F.col("first_at"), F.col("last_at"), batch_id
        )
        history_with_slot = history.withColumn("slot", period_number("at", self.gap))
        affected_alerts = new_alerts.unionByName(
            lookup(
                history_with_slot,
                affected_sessions.select("user_id", session_slots),
                slot_keys,
                "semi",
            ).drop("slot")
        )
        recomputed = checkpoint_dataframe(cases.sessions(affected_alerts, self.gap))
        self.sessions.upsert(
            recomputed,
            batch_id,
            delete=affected_sessions.join(recomputed, self.sessions.keys, "anti"),
        )

    def _slots(self, start: Column | str, end: Column | str) -> Column:
        return F.explode(
            F.sequence(period_number(start, self.gap), period_number(end, self.gap))
        ).alias("slot")


class StrikeCounter:
    """Maintains ``authors``: each author's strike count and the strike, if any, that triggered a suspension."""

    EVENT = build_schema(message_id=LONG, publish_time=TIMESTAMP, user_id=STRING)
    SCHEMA = build_schema(
        user_id=STRING,
        strikes=LONG,
        last_strike_at=TIMESTAMP,
        suspended_at=TIMESTAMP,
        suspended_by=LONG,
        earliest=ArrayType(build_schema(publish_time=TIMESTAMP, message_id=LONG)),
    )

    def __init__(
        self, spark: SparkSession, output: str, limit: int = cases.STRIKES_TO_SUSPEND
    ):
        self.output = output
        self.limit = limit
        self.alerts = EventHistory(
            spark, f"{output}/alerts", self.EVENT, ["message_id"], "publish_time"
        )
        self.authors = KeyedTable(
            spark, f"{output}/authors", self.SCHEMA, ["user_id"], "user_id"
        )

    def start(
        self, messages: DataFrame, mode: RunMode = IN_BACKGROUND
    ) -> StreamingQuery:
        """Consume a stream of alert deliveries."""
        return run_stream(messages, self._count, self.output, mode)

    def _count(self, deliveries: DataFrame, batch_id: int) -> None:
        if not self.authors.completed(batch_id):
            new_alerts = self.alerts.admit(
                _decode_alerts(deliveries).dropna(subset="user_id"), batch_id
            )
            self.authors.upsert(
                cases.add_strikes(
                    self.authors.matching(new_alerts), new_alerts, self.limit
                ),
                batch_id,
            )
