"""Recovery drill: inject a mid-batch failure into the moderation stream, then restart it.

Run it against a new storage system before using that system for production traffic.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from flagpost.jobs.outputs import Outputs
from flagpost.operators.scoring import Scorer
from flagpost.schemas import LONG, build_schema
from flagpost.sources.topics import ParquetTopic, replay_in_batches
from flagpost.streaming.moderation import moderate_messages
from flagpost.streaming.runner import TO_COMPLETION

_OUTAGE_MESSAGE = "recovery drill: the alert topic is unreachable"


class _FailingTopic(ParquetTopic):
    """An alert topic that fails to publish one batch, after that batch's tables and rejects have been written."""

    def __init__(self, spark: SparkSession, path: str, failing_batch: int):
        super().__init__(spark, path)
        self.failing_batch = failing_batch

    def publish(
        self, messages: DataFrame, producer: str | None = None, batch: int = 0
    ) -> None:
        if batch == self.failing_batch:
            raise ConnectionError(_OUTAGE_MESSAGE)
        super().publish(messages, producer, batch)


def run_recovery_drill(
    messages: DataFrame, root: str, scorer: Scorer, num_batches: int = 3
) -> Outputs:
    """Moderate a copy of the deliveries in about ``num_batches`` batches (more for large inputs), failing the second.

    The first restart completes the failed batch and processes the rest; a second restart is a no-op. Every output
    includes ``message_id``, so it can be reconciled with the input deliveries.
    """
    spark = messages.sparkSession
    source = replay_in_batches(messages, f"{root}/landing", num_batches)
    outputs = Outputs(spark, f"{root}/moderated", carry=build_schema(message_id=LONG))
    failing_topic = _FailingTopic(
        spark, f"{outputs.root}/alerts", failing_batch=int(messages.count() > 1)
    )
    failing_outputs = Outputs(spark, outputs.root, failing_topic, outputs.carry)
    try:
        moderate_messages(spark, source, failing_outputs, scorer, mode=TO_COMPLETION)
    except StreamingQueryException as error:
        if _OUTAGE_MESSAGE not in str(error):
            raise
    else:
        raise RuntimeError("the drill ended without breaking the stream")

    moderate_messages(spark, source, outputs, scorer, mode=TO_COMPLETION)
    moderate_messages(spark, source, outputs, scorer, mode=TO_COMPLETION)
    return outputs
