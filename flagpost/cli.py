"""Command-line interface: ``spark-submit flagpost/__main__.py <command>`` or ``python -m flagpost <command>``."""

import argparse
import pkgutil
import signal
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flagpost.functions.labels import HATE_THRESHOLD
from flagpost.jobs.compaction import TARGET_FILE_BYTES, compact_results
from flagpost.jobs.harvest import harvest, publish_table
from flagpost.jobs.moderate import backfill
from flagpost.jobs.outputs import Outputs
from flagpost.jobs.upserts import upsert_catalog, upsert_comments
from flagpost.learning.text_models import HateClassifier, ScoreRegressor
from flagpost.learning.training import train_classifier, train_service_imitation
from flagpost.operators.clients import hosted_client
from flagpost.operators.layout import repartition_if_small
from flagpost.operators.scoring import ClientScorer, LexiconScorer, ScoreCache, Scorer
from flagpost.operators.searches import VIDEOS_PER_SEARCH
from flagpost.plans.catalog import all_plans
from flagpost.session import build_session
from flagpost.sources.tables import read_table, stream_table
from flagpost.sources.topics import open_topic
from flagpost.streaming.alerts import (
    AlertConsumer,
    SessionTracker,
    StrikeCounter,
    SurgeDetector,
)
from flagpost.streaming.moderation import (
    moderate_messages,
    moderate_pages,
    moderate_with_classifier,
)
from flagpost.streaming.runner import RunMode

_TOPIC_HELP = "a Parquet path, jsonl:<folder> or kafka://<servers>/<topic>"
_TRACKERS = {
    "strikes": StrikeCounter,
    "sessions": SessionTracker,
    "surges": SurgeDetector,
}
_UPSERTS = {
    "comments": ("video_comments", upsert_comments),
    "catalog": ("search_responses", upsert_catalog),
}


def _build_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    if args.lexicon:
        return LexiconScorer(read_table(spark, "sentiment_lexicon", args.lexicon))
    if args.classifier:
        return HateClassifier.load(args.classifier)
    if args.imitation:
        return ScoreRegressor.load(args.imitation)
    if args.service:
        client_factory = hosted_client(
            args.service, args.credentials and args.credentials.read_text()
        )
        # Fail fast on the driver if credentials are missing, rather than in the first task.
        client_factory()
    else:
        client_factory = pkgutil.resolve_name(args.client)
    client_scorer = ClientScorer(client_factory, args.calls)
    return (
        ScoreCache(client_scorer, args.score_cache)
        if args.score_cache
        else client_scorer
    )


def _build_run_mode(args: argparse.Namespace) -> RunMode:
    return RunMode(drain=args.drain, wait=True, timeout=args.timeout)


def _harvest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the comments of each search's first videos."""
    harvest(spark, args.searches, args.pages, args.topic, args.videos)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a table of comments as messages."""
    publish_table(spark.read.parquet(args.comments), args.topic)


def _moderate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Moderate a topic of comments as a stream."""
    outputs = Outputs(spark, args.output, args.alerts)
    if args.classifier:
        moderate_with_classifier(
            spark,
            args.topic,
            outputs,
            args.classifier,
            args.threshold,
            _build_run_mode(args),
        )
    else:
        moderate_messages(
            spark,
            args.topic,
            outputs,
            _build_scorer(spark, args),
            args.threshold,
            _build_run_mode(args),
        )


def _watch_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Moderate thread pages as they land."""
    pages = stream_table(spark, "thread_pages", args.pages)
    moderate_pages(
        pages,
        args.output,
        _build_scorer(spark, args),
        args.threshold,
        args.alerts,
        _build_run_mode(args),
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Moderate a table of comments in one batch run."""
    backfill(
        spark, args.comments, args.output, _build_scorer(spark, args), args.threshold
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small batches of the result tables by day, while no job writes them."""
    compact_results(spark, args.output, args.file_bytes)


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Subscribe to alerts and store them as typed records."""
    consumer = AlertConsumer(spark, args.output)

    def write_and_show(batch_df: DataFrame, batch_id: int) -> None:
        consumer.records.write(batch_df, batch_id)
        if args.show:
            batch_df.show(args.show, truncate=False)

    AlertConsumer(spark, args.output, write_and_show).start(
        args.topic, _build_run_mode(args)
    )


def _track(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow alerts and keep a table of authors' strikes, their sessions, or surges on videos."""
    _TRACKERS[args.table](spark, args.output).start(
        open_topic(spark, args.topic).stream(), _build_run_mode(args)
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a load of comments into their current table, or a load of searches into the video catalog."""
    table_name, upsert = _UPSERTS[args.table]
    upsert(read_table(spark, table_name, args.load), args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a classifier on moderators' verdicts or, without --reviews, an imitation of the service."""
    comments = repartition_if_small(read_table(spark, "video_comments", args.comments))
    if args.reviews:
        print(
            train_classifier(
                comments,
                read_table(spark, "moderator_reviews", args.reviews),
                args.output,
            ).report
        )
    else:
        print(train_service_imitation(comments, args.output).report)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made plan over a folder of input tables."""
    result = all_plans()[args.plan](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    scoring = argparse.ArgumentParser(add_help=False)
    scorers = scoring.add_mutually_exclusive_group(required=True)
    scorers.add_argument("--lexicon", metavar="PATH", help="score with this word list")
    scorers.add_argument(
        "--classifier", metavar="PATH", help="score with this saved classifier"
    )
    scorers.add_argument(
        "--imitation",
        metavar="PATH",
        help="score with this saved imitation of the service",
    )
    scorers.add_argument(
        "--service", metavar="URL", help="score with the hosted model at this address"
    )
    scorers.add_argument(
        "--client",
        metavar="MODULE:FUNCTION",
        help="score with the client that this function returns",
    )
    scoring.add_argument(
        "--credentials",
        type=Path,
        metavar="FILE",
        help="the file with the service's bearer token",
    )
    scoring.add_argument(
        "--calls",
        type=int,
        default=1,
        help="calls of a service or client in flight per task",
    )
    scoring.add_argument(
        "--score-cache",
        metavar="PATH",
        help="ask a service or client only about unseen texts",
    )
    scoring.add_argument(
        "--threshold",
        type=float,
        default=HATE_THRESHOLD,
        help="the highest score that is hate",
    )

    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--drain", action="store_true", help="end once the backlog is processed"
    )
    streaming.add_argument(
        "--timeout", type=int, metavar="SECONDS", help="end after this time"
    )

    parser = argparse.ArgumentParser(
        prog="flagpost", description="Harvest, score and moderate video comments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_cmd(
        name: str, handler, path_args: Sequence[str], *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in path_args:
            subparser.add_argument(
                arg_name, help=_TOPIC_HELP if arg_name == "topic" else None
            )
        return subparser

    harvest_cmd = add_cmd("harvest", _harvest, ["searches", "pages", "topic"])
    harvest_cmd.add_argument(
        "--videos", type=int, default=VIDEOS_PER_SEARCH, help="videos per search"
    )
    add_cmd("publish", _publish, ["comments", "topic"])
    for moderation_cmd in (
        add_cmd("moderate", _moderate, ["topic", "output"], scoring, streaming),
        add_cmd("watch-pages", _watch_pages, ["pages", "output"], scoring, streaming),
    ):
        moderation_cmd.add_argument(
            "--alerts",
            metavar="TOPIC",
            help=f"{_TOPIC_HELP}; by default <output>/alerts",
        )
    add_cmd("backfill", _backfill, ["comments", "output"], scoring)
    compact_cmd = add_cmd("compact", _compact, ["output"])
    compact_cmd.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of file to aim for",
    )
    consume_cmd = add_cmd("consume", _consume, ["topic", "output"], streaming)
    consume_cmd.add_argument(
        "--show",
        type=int,
        metavar="ROWS",
        help="also print this many alerts of each batch",
    )
    add_cmd("track", _track, ["topic", "output"], streaming).add_argument(
        "--table", choices=_TRACKERS, required=True
    )
    add_cmd("upsert", _upsert, ["load", "output"]).add_argument(
        "--table", choices=_UPSERTS, required=True
    )
    add_cmd("train", _train, ["comments", "output"]).add_argument(
        "--reviews", metavar="PATH"
    )
    run_cmd = add_cmd("run", _run, [])
    run_cmd.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="one of: %(choices)s"
    )
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "--output",
        metavar="PATH",
        help="write the result here as Parquet instead of previewing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(build_session(), args)
    except KeyboardInterrupt:
        raise SystemExit(128 + signal.SIGINT) from None
