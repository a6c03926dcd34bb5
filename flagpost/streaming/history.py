"""Table-backed event history for streaming jobs.

A watermark would drop late events. Without one, Spark's own state grows unbounded and sends all rows for a key to
one task. Streams that must count every event, however late, store their events in a table instead. A micro-batch
reads only the date partitions for its own events, so its cost does not grow with the stream's age.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagpost.functions.instants import (
    DAY,
    at_micros,
    period_number,
    period_start,
    shift_timestamp,
)
from flagpost.session import cached
from flagpost.sources.partitioned import PartitionedAppendTable
from flagpost.sources.store import filter_by_keys


class DatePartitionedTable(PartitionedAppendTable):
    """A streaming output table, partitioned by the date of a timestamp column."""

    def during(
        self, intervals: DataFrame, start: Column, end: Column, before: int
    ) -> DataFrame:
        """Return rows in any of ``intervals`` from batches prior to ``before``. May include other same-day rows."""
        days = intervals.select(
            F.explode(
                F.sequence(period_number(start, DAY), period_number(end, DAY))
            ).alias("day")
        )
        df = self.beside(
            days.select(period_start(F.col("day"), DAY).alias(self.partition_by)),
            before,
        )
        # Literal bounds can be pushed down, letting the scan skip the rest of the first and last day.
        bounds = (
            intervals.agg(
                F.unix_micros(F.min(start)), F.unix_micros(F.max(end))
            ).first()
            if before
            else (None, None)
        )
        return df.filter(F.col(self.partition_by).between(*map(at_micros, bounds)))

    def around(
        self, events: DataFrame, before: int, margin: timedelta = timedelta(0)
    ) -> DataFrame:
        """Call :meth:`during` with an interval of ``margin`` on either side of each timestamp in ``events``."""
        return self.during(
            events,
            shift_timestamp(self.partition_by, -margin),
            shift_timestamp(self.partition_by, margin),
            before,
        )


class EventHistory(DatePartitionedTable):
    """A stream's deduplicated events. Events with equal ``keys`` are assumed identical, including ``time_col``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: list[str],
        time_col: str,
    ):
        super().__init__(spark, path, schema, time_col)
        self.keys = [*keys, time_col]

    def admit(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate events within the batch and against earlier batches, then store and return the new ones."""
        distinct_events = events.select(*self.schema.names).distinct()
        if batch_id == 0:
            self.write(distinct_events, batch_id)
        elif not self.completed(batch_id):
            with cached(distinct_events):
                self.write(
                    filter_by_keys(
                        distinct_events,
                        self.around(distinct_events, batch_id),
                        self.keys,
                        "anti",
                    ),
                    batch_id,
                )
        return self.read(batch_id)
