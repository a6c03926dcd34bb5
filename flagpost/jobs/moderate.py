"""Batch moderation jobs for stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.functions.labels import (
    HATE_TABLE,
    HATE_THRESHOLD,
    NORMAL_TABLE,
    result_table,
)
from flagpost.jobs.outputs import Outputs
from flagpost.operators.cleaning import normalize
from flagpost.operators.feedback import with_first_call_scores
from flagpost.operators.layout import lookup, repartition_if_small
from flagpost.operators.messages import parse_comments, rejected
from flagpost.operators.moderation import conform_to_result_schema, label, moderate
from flagpost.operators.scoring import ScoreCache, Scorer
from flagpost.schemas import COMMENT, LONG, REJECT, RESULT, build_schema
from flagpost.session import checkpoint_dataframe
from flagpost.sources.store import AppendTable, SplitTable
from flagpost.sources.tables import require_columns

QUARANTINE = "quarantine"


def backfill(
    spark: SparkSession,
    source: str,
    output: str,
    scorer: Scorer,
    threshold: float = HATE_THRESHOLD,
) -> SplitTable:
    """Moderate the Parquet table at ``source`` into ``hate_comments``, ``normal_comments`` and ``quarantine``.

    Rows with null text are quarantined. Rows whose ``record_id`` is already in an output table are skipped, so the
    job is idempotent and can be rerun as the source grows.
    """
    comments = spark.read.parquet(source)
    require_columns(comments, ["record_id", *COMMENT.names])
    tables = SplitTable(
        spark,
        output,
        build_schema(build_schema(record_id=LONG), RESULT),
        [HATE_TABLE, NORMAL_TABLE, QUARANTINE],
    )
    batch = tables.next_batch()
    new_comments = (
        repartition_if_small(comments)
        .select("record_id", *COMMENT.names)
        .join(tables.read(), "record_id", "anti")
    )
    table_name = F.when(F.col("text").isNull(), QUARANTINE).otherwise(
        result_table(F.col("sentiment"))
    )
    results = conform_to_result_schema(
        moderate(new_comments, scorer, threshold), ["record_id"]
    ).withColumn("table_name", table_name)
    tables.write(results, batch)
    return tables


def route_scored(
    comments: DataFrame, output: str, batch: int, threshold: float = HATE_THRESHOLD
) -> Outputs:
    """Label stored comments by their ``service_score`` and write them to both tables and the alert topic."""
    outputs = Outputs(comments.sparkSession, output, carry=build_schema(record_id=LONG))
    outputs.write_tables(
        label(comments.withColumnRenamed("service_score", "score"), threshold), batch
    )
    outputs.write_alerts(outputs.tables.parts[HATE_TABLE].read(batch), batch)
    return outputs


def replay_service_answers(
    messages: DataFrame,
    calls: DataFrame,
    output: str,
    batch: int,
    threshold: float = HATE_THRESHOLD,
) -> Outputs:
    """Moderate deliveries using the first logged service call for each message. Failed calls yield ``NA``."""
    outputs = Outputs(
        messages.sparkSession, output, carry=build_schema(message_id=LONG)
    )
    outputs.write_deliveries(
        label(parse_comments(with_first_call_scores(messages, calls)), threshold),
        batch,
        journal=True,
    )
    return outputs


def quarantine_messages(messages: DataFrame, output: str, batch: int) -> AppendTable:
    """Write deduplicated invalid messages with their raw payload, rejection reason and delivery count."""
    table = AppendTable(
        messages.sparkSession, output, build_schema(REJECT, deliveries=LONG)
    )
    table.write(
        rejected(parse_comments(messages))
        .groupBy(*REJECT.names)
        .agg(F.count("*").alias("deliveries")),
        batch,
    )
    return table


def score_through_cache(comments: DataFrame, cache: ScoreCache) -> DataFrame:
    """Score stored comments once per distinct cleaned text, and attribute each call to a comment.

    ``sharers`` counts the comments with the same cleaned text. The earliest of them is ``charged`` for the call.
    """
    with_text = comments.filter(F.col("text").isNotNull())
    cleaned = checkpoint_dataframe(
        normalize(with_text).select("record_id", "received_at", "preprocessed")
    )
    earliest_id = F.min(F.struct("received_at", "record_id"))["record_id"]
    text_scores = cache.extend(
        cleaned, F.count("*").alias("sharers"), earliest_id.alias("earliest_id")
    )
    # For a text that occurs once, earliest_id is its record_id, so only duplicate texts need to be joined back.
    unique_comments = text_scores.filter(F.col("sharers") == 1).withColumn(
        "record_id", F.col("earliest_id")
    )
    duplicate_comments = lookup(
        cleaned, text_scores.filter(F.col("sharers") > 1), ["preprocessed"]
    )
    columns = [
        "record_id",
        "score",
        "sharers",
        (F.col("record_id") == F.col("earliest_id")).alias("charged"),
    ]
    return unique_comments.select(*columns).union(duplicate_comments.select(*columns))
