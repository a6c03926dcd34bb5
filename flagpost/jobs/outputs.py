"""Moderation sinks: an alert topic, a hate table, a normal table and a quarantine table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagpost.functions.labels import HATE_TABLE, NORMAL_TABLE
from flagpost.operators.messages import filter_valid_messages, encode_messages, rejected
from flagpost.operators.moderation import conform_to_result_schema, hate_rows, route
from flagpost.schemas import ALERT, LONG, REJECT, RESULT, STRING, build_schema
from flagpost.session import cached
from flagpost.sources.store import AppendTable, SplitTable
from flagpost.sources.topics import Topic, open_topic

_LOG = logging.getLogger(__name__)


class Outputs:
    """Writes ``hate_comments``, ``normal_comments``, ``rejects`` and, by default, ``alerts`` under ``root``.

    ``carry`` declares passthrough columns, such as an id, that precede the eight result columns in tables and alerts.
    If the scorer reports an ``error_code``, the ``failed_calls`` table counts each batch's failures by that code.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        alerts: str | Topic | None = None,
        carry: StructType | None = None,
    ):
        self.spark = spark
        self.root = root
        self.carry = carry or build_schema()
        self.tables = SplitTable(
            spark, root, build_schema(self.carry, RESULT), [HATE_TABLE, NORMAL_TABLE]
        )
        self.rejects = AppendTable(spark, f"{root}/rejects", REJECT)
        self.failed_calls = AppendTable(
            spark, f"{root}/failed_calls", build_schema(error_code=STRING, calls=LONG)
        )
        self.alerts = open_topic(spark, alerts or f"{root}/alerts")

    def write_tables(self, results: DataFrame, batch: int) -> None:
        """Write both result tables in one pass."""
        self.tables.write(
            route(conform_to_result_schema(results, self.carry.names)), batch
        )

    def write_alerts(self, results: DataFrame, batch: int) -> None:
        """Publish the hate results as JSON messages."""
        alerts = hate_rows(results).select(*self.carry.names, *ALERT.names)
        self.alerts.publish(encode_messages(alerts), self.root, batch)

    def write_deliveries(
        self, deliveries: DataFrame, batch: int, journal: bool
    ) -> None:
        """Write parsed and moderated deliveries to all four sinks, computing them only once.

        A retry after a crash writes only to the sinks that are missing the batch. With ``journal``, rows are written
        to storage first, so a restart or executor loss cannot call the scorer again and get a different score.
        Alerts are published last, so consumers never see a comment before it is in its table.
        """
        if journal:
            journal_table = AppendTable(
                self.spark, f"{self.root}/_journal", deliveries.schema
            )
            journal_table.write(deliveries, batch)
            self._fan_out(journal_table.read(batch), batch)
        else:
            with cached(deliveries):
                self._fan_out(deliveries, batch)

    def _fan_out(self, deliveries: DataFrame, batch: int) -> None:
        self.write_tables(filter_valid_messages(deliveries), batch)
        self.rejects.write(rejected(deliveries), batch)
        if "error_code" in deliveries.columns:
            self._report_failures(deliveries, batch)
        self.write_alerts(filter_valid_messages(deliveries), batch)

    def _report_failures(self, deliveries: DataFrame, batch: int) -> None:
        failed = deliveries.dropna(subset="error_code")
        self.failed_calls.write(
            failed.groupBy("error_code").agg(F.count("*").alias("calls")), batch
        )
        if (
            top_errors := self.failed_calls.read(batch)
            .orderBy(F.desc("calls"))
            .take(10)
        ):
            _LOG.warning(
                "Batch %d left comments unscored; failed calls by code: %s",
                batch,
                dict(top_errors),
            )
