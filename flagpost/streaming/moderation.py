"""Streaming moderation of comments from topic messages or newly landed thread pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagpost.functions.labels import HATE_THRESHOLD
from flagpost.jobs.outputs import Outputs
from flagpost.learning.text_models import HateClassifier
from flagpost.operators.clients import Transport, hosted_client, https_transport
from flagpost.operators.layout import repartition_if_small
from flagpost.operators.messages import encode_messages, parse_comments
from flagpost.operators.moderation import hate_rows, moderate
from flagpost.operators.scoring import ClientScorer, Scorer, is_repeatable
from flagpost.operators.threads import extract_comments, parse_pages
from flagpost.schemas import ALERT, COMMENT, INT, STRING, TABLES, build_schema
from flagpost.session import cached
from flagpost.sources.store import AppendTable, Folder, write_once
from flagpost.sources.topics import Topic, open_topic
from flagpost.streaming.runner import IN_BACKGROUND, RunMode, run_stream

_THREAD_POSITION = build_schema(
    page_no=INT, thread_pos=INT, reply_pos=INT, parent_user_id=STRING
)
COMMENT_WITH_POSITION = build_schema(COMMENT, _THREAD_POSITION)
ALERT_WITH_POSITION = build_schema(ALERT, _THREAD_POSITION)


def moderate_messages(
    spark: SparkSession,
    source: str | Topic,
    output: str | Outputs,
    scorer: Scorer,
    threshold: float = HATE_THRESHOLD,
    mode: RunMode = IN_BACKGROUND,
) -> StreamingQuery:
    """Run the main moderation job: decode, clean, score and label every delivery from ``source``.

    Hate comments go to the alert topic and ``hate_comments``, other comments to ``normal_comments``, and invalid
    payloads to ``rejects``. ``output`` is the root directory for all four, or an :class:`Outputs`.
    """
    outputs = output if isinstance(output, Outputs) else Outputs(spark, output)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        deliveries = moderate(
            parse_comments(repartition_if_small(messages)), scorer, threshold
        )
        outputs.write_deliveries(
            deliveries, batch_id, journal=not is_repeatable(scorer)
        )

    return run_stream(
        open_topic(spark, source).stream(), process_batch, outputs.root, mode
    )


def moderate_with_service(
    spark: SparkSession,
    source: str | Topic,
    output: str | Outputs,
    endpoint: str,
    credentials: str | None,
    transport: Transport = https_transport,
    concurrency: int = 1,
    threshold: float = HATE_THRESHOLD,
    mode: RunMode = IN_BACKGROUND,
) -> StreamingQuery:
    """Run :func:`moderate_messages`, calling the hosted model at ``endpoint`` once per delivery.

    Raises before anything is read or written if ``credentials`` are missing. A rejected call leaves its comment
    labelled ``NA`` and is counted in the ``failed_calls`` table and in the log.
    """
    client_factory = hosted_client(endpoint, credentials, transport)
    client_factory()
    return moderate_messages(
        spark,
        source,
        output,
        ClientScorer(client_factory, concurrency),
        threshold,
        mode,
    )


def moderate_with_classifier(
    spark: SparkSession,
    source: str | Topic,
    output: str | Outputs,
    model_path: str,
    threshold: float = HATE_THRESHOLD,
    mode: RunMode = IN_BACKGROUND,
) -> StreamingQuery:
    """Run :func:`moderate_messages` with the classifier saved at ``model_path``.

    The first run copies the model into the output directory and every restart uses that copy, so retraining cannot
    change the meaning of the scores partway through a table.
    """
    root = output.root if isinstance(output, Outputs) else output
    write_once(
        spark,
        f"{root}/_model",
        lambda staging_path: Folder(spark, model_path).copy_to(
            Folder(spark, staging_path)
        ),
    )
    return moderate_messages(
        spark, source, output, HateClassifier.load(f"{root}/_model"), threshold, mode
    )


def moderate_pages(
    pages: DataFrame,
    output: str,
    scorer: Scorer,
    threshold: float = HATE_THRESHOLD,
    alerts: str | Topic | None = None,
    mode: RunMode = IN_BACKGROUND,
) -> StreamingQuery:
    """Moderate a stream of thread pages without waiting for the crawl to finish.

    Each alert includes the comment's page, thread and position in the thread, and is published to ``alerts`` (default
    ``<output>/alerts``). ``unreadable_pages`` and ``comments_without_text`` are quarantined under ``output``.
    """
    spark = pages.sparkSession
    topic = open_topic(spark, alerts or f"{output}/alerts")
    unreadable = AppendTable(
        spark, f"{output}/unreadable_pages", TABLES["thread_pages"]
    )
    without_text = AppendTable(
        spark, f"{output}/comments_without_text", COMMENT_WITH_POSITION
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_pages(repartition_if_small(batch_df)).withColumn(
            "payload", F.when(~F.col("readable"), F.col("payload"))
        )
        with cached(parsed):
            comments = extract_comments(parsed)
            unreadable.write(parsed.filter(~F.col("readable")), batch_id)
            without_text.write(comments.filter(F.col("text").isNull()), batch_id)
            results = moderate(
                comments.filter(F.col("text").isNotNull()), scorer, threshold
            )
            topic.publish(
                encode_messages(hate_rows(results).select(*ALERT_WITH_POSITION.names)),
                output,
                batch_id,
            )

    return run_stream(pages, process_batch, output, mode)
