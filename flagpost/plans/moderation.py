"""Plans for the end-to-end moderation pipeline and its individual stages."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.functions.labels import HATE_TABLE, NORMAL_TABLE, is_service_hate
from flagpost.jobs.compaction import compact_results, daily_inventory
from flagpost.jobs.harvest import harvest
from flagpost.jobs.moderate import (
    QUARANTINE,
    backfill,
    replay_service_answers,
    route_scored,
)
from flagpost.jobs.outputs import Outputs
from flagpost.operators import moderation
from flagpost.operators.cleaning import normalize
from flagpost.operators.clients import offline_transport
from flagpost.operators.messages import (
    filter_valid_messages,
    parse_alerts,
    parse_comments,
)
from flagpost.operators.scoring import LexiconScorer
from flagpost.schemas import ALERT, COMMENT, LONG, RESULT, STRING, build_schema
from flagpost.session import scratch_folder
from flagpost.sources.tables import DataFolder, split_at_time_midpoint
from flagpost.sources.topics import replay_in_batches
from flagpost.streaming.alerts import AlertConsumer
from flagpost.streaming.drill import run_recovery_drill
from flagpost.streaming.moderation import moderate_messages, moderate_with_service
from flagpost.streaming.runner import TO_COMPLETION


def _lexicon_scorer(data: DataFolder) -> LexiconScorer:
    return LexiconScorer(data.table("sentiment_lexicon"))


def _read_published_alerts(outputs: Outputs) -> DataFrame:
    return filter_valid_messages(
        parse_alerts(
            outputs.alerts.read().select("payload"), build_schema(outputs.carry, ALERT)
        )
    )


def _read_all_sinks(outputs: Outputs) -> DataFrame:
    alerts = moderation.conform_to_result_schema(
        _read_published_alerts(outputs), outputs.carry.names
    )
    table_rows = outputs.tables.read().withColumnRenamed("table_name", "sink")
    return alerts.select(F.lit("alerts").alias("sink"), "*").unionByName(table_rows)


def moderate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the comment topic as a stream and return all records from the alert topic and both result tables."""
    data = DataFolder(spark, data_dir)
    outputs = Outputs(spark, scratch_folder(spark, "moderation"))
    moderate_messages(
        spark,
        data.path("comment_messages"),
        outputs,
        _lexicon_scorer(data),
        mode=TO_COMPLETION,
    )
    return _read_all_sinks(outputs)


def moderate_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure between two sink writes, restart the moderation stream, and count rows per sink and message."""
    data = DataFolder(spark, data_dir)
    outputs = run_recovery_drill(
        data.table("comment_messages"),
        scratch_folder(spark, "recovery"),
        _lexicon_scorer(data),
    )
    rejects = outputs.rejects.read().select(
        F.lit("rejects").alias("sink"), "message_id"
    )
    sink_records = (
        _read_all_sinks(outputs).select("sink", "message_id").unionByName(rejects)
    )
    return sink_records.groupBy("sink", "message_id").agg(F.count("*").alias("copies"))


def moderate_with_authenticated_service(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Simulate moderation by an authenticated hosted model and return both result tables with any call error codes.

    Requests and responses match the production job, but an offline stub handles them and scores with the lexicon.
    """
    data = DataFolder(spark, data_dir)
    credentials = secrets.token_urlsafe()
    outputs = Outputs(
        spark,
        scratch_folder(spark, "hosted"),
        carry=build_schema(message_id=LONG, error_code=STRING),
    )
    stub_transport = offline_transport(data.table("sentiment_lexicon"), credentials)
    source = data.path("comment_messages")
    moderate_with_service(
        spark,
        source,
        outputs,
        "offline",
        credentials,
        stub_transport,
        mode=TO_COMPLETION,
    )
    return outputs.tables.read().select(
        "message_id", "table_name", "text", "score", "sentiment", "error_code"
    )


def compact_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate deliveries in two chronological runs, compact after each, and return a daily summary per table."""
    data = DataFolder(spark, data_dir)
    root = scratch_folder(spark, "compacted")
    outputs = Outputs(spark, f"{root}/moderated")
    scorer = _lexicon_scorer(data)
    for batch_df in split_at_time_midpoint(
        data.table("comment_messages"), "publish_time"
    ):
        moderate_messages(
            spark,
            replay_in_batches(batch_df, f"{root}/landing", 3),
            outputs,
            scorer,
            mode=TO_COMPLETION,
        )
        compact_results(spark, outputs.root)
    return daily_inventory(outputs.tables)


def search_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the harvest, publish, moderate and consume stages and return per-video record counts for each sink."""
    data = DataFolder(spark, data_dir)
    root = scratch_folder(spark, "end-to-end")
    topic = harvest(
        spark,
        data.path("search_responses"),
        data.path("thread_pages"),
        f"{root}/comments",
    )
    outputs = Outputs(spark, f"{root}/moderated")
    moderate_messages(spark, topic, outputs, _lexicon_scorer(data), mode=TO_COMPLETION)
    consumer = AlertConsumer(spark, f"{root}/consumed")
    consumer.start(outputs.alerts, TO_COMPLETION)

    video_id = F.get_json_object(F.col("payload").cast("string"), "$.video_id").alias(
        "video_id"
    )
    sink_records = (
        topic.read()
        .select(F.lit("topic").alias("place"), video_id)
        .union(outputs.rejects.read().select(F.lit("rejects"), video_id))
        .union(outputs.tables.read().select("table_name", "video_id"))
        .unionByName(
            consumer.records.read().select(
                F.lit("consumer").alias("place"), "video_id", "score"
            ),
            True,
        )
    )
    sink_by_metric = {
        "published": "topic",
        "rejected": "rejects",
        "hate_rows": HATE_TABLE,
        "normal_rows": NORMAL_TABLE,
        "alerts_consumed": "consumer",
    }
    counts = [
        F.count_if(F.col("place") == sink).alias(metric)
        for metric, sink in sink_by_metric.items()
    ]
    return sink_records.groupBy("video_id").agg(
        *counts, F.min("score").alias("worst_score")
    )


def moderate_with_service_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the comment topic using the external service's logged responses and return both result tables."""
    data = DataFolder(spark, data_dir)
    messages = data.spread_table("comment_messages")
    calls = data.table("service_calls")
    outputs = replay_service_answers(
        messages, calls, scratch_folder(spark, "service-answers"), batch=0
    )
    return outputs.tables.read().select("message_id", "table_name", *RESULT.names)


def moderate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the stored comments in a single batch run and return both result tables."""
    data = DataFolder(spark, data_dir)
    tables = backfill(
        spark,
        data.path("video_comments"),
        scratch_folder(spark, "backfill"),
        _lexicon_scorer(data),
    )
    return (
        tables.read()
        .filter(F.col("table_name") != QUARANTINE)
        .select("record_id", "table_name", *RESULT.names)
    )


def _route_by_service_score(spark: SparkSession, data_dir: str) -> Outputs:
    comments = DataFolder(spark, data_dir).table("video_comments")
    return route_scored(comments, scratch_folder(spark, "routed"), batch=0)


def label_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the stored comments by service score, route them to the three sinks, and return all written records."""
    return _read_all_sinks(_route_by_service_score(spark, data_dir)).select(
        "sink", "record_id", "text", "score", "sentiment"
    )


def write_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route comments as in :func:`label_and_route` and return the parsed fields of the published alerts."""
    return _read_published_alerts(_route_by_service_score(spark, data_dir))


def write_hate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route comments as in :func:`label_and_route` and return the hate table with all its columns."""
    return _route_by_service_score(spark, data_dir).tables.parts[HATE_TABLE].read()


def write_normal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route comments as in :func:`label_and_route` and return the normal table with all its columns."""
    return _route_by_service_score(spark, data_dir).tables.parts[NORMAL_TABLE].read()


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the comment topic once, fan the results out to all sinks, and count records by sink and label."""
    data = DataFolder(spark, data_dir)
    outputs = Outputs(spark, scratch_folder(spark, "fan-out"))
    deliveries = moderation.moderate(
        parse_comments(data.spread_table("comment_messages")), _lexicon_scorer(data)
    )
    outputs.write_deliveries(deliveries, batch=0, journal=True)
    return (
        _read_all_sinks(outputs)
        .groupBy("sink", "sentiment")
        .agg(F.count("*").alias("records"))
    )


def moderate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every stored comment with the lexicon scorer, without writing any output."""
    data = DataFolder(spark, data_dir)
    comments = data.spread_table("video_comments").select("record_id", *COMMENT.names)
    return moderation.moderate(comments, _lexicon_scorer(data))


def project_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid delivery's fields, score and label, without intermediate columns."""
    data = DataFolder(spark, data_dir)
    comments = filter_valid_messages(
        parse_comments(data.spread_table("comment_messages"))
    )
    return moderation.drop_intermediate_columns(
        moderation.label(_lexicon_scorer(data)(normalize(comments)))
    )


def conform_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the output of :func:`project_results` to the column order and types of the result tables."""
    return moderation.conform_to_result_schema(project_results(spark, data_dir))


def _label_by_service_score(comments: DataFrame) -> DataFrame:
    return moderation.label(
        comments.withColumnRenamed("service_score", "score")
    ).select("record_id", *RESULT.names)


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every stored comment by its service score."""
    return _label_by_service_score(DataFolder(spark, data_dir).table("video_comments"))


def route_hate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hate rows of :func:`label_sentiment`. Predicate pushdown works on the score, but not on the label."""
    comments = DataFolder(spark, data_dir).table("video_comments")
    return moderation.hate_rows(
        _label_by_service_score(comments.filter(is_service_hate()))
    )


def route_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal and unscored rows of :func:`label_sentiment`."""
    return moderation.normal_rows(label_sentiment(spark, data_dir))
