"""Helpers to start, await and stop streaming queries."""

import math
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flagpost.session import PARQUET_TIMESTAMP_SETTING

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class RunMode:
    """Controls how long a stream runs and whether the caller blocks on it.

    Attributes:
        drain: stop once all data available at startup has been processed.
        wait: block until the stream ends, fails or is interrupted, instead of returning once it has started.
        timeout: when waiting, stop the stream after this many seconds.
        interval: the processing-time trigger interval, used when ``drain`` is false.
    """

    drain: bool = False
    wait: bool = False
    timeout: int | None = None
    interval: str = "10 seconds"


IN_BACKGROUND = RunMode()
TO_COMPLETION = RunMode(drain=True, wait=True)


@contextmanager
def _defer_interrupt() -> Iterator[threading.Event]:
    """Defer Ctrl-C until the block exits. PySpark's own SIGINT handler would break the in-flight JVM call."""
    interrupted = threading.Event()
    with ExitStack() as cleanup:
        if threading.current_thread() is threading.main_thread():
            previous_handler = signal.signal(
                signal.SIGINT, lambda *_: interrupted.set()
            )
            cleanup.callback(signal.signal, signal.SIGINT, previous_handler)
        yield interrupted
    if interrupted.is_set():
        raise KeyboardInterrupt


def await_and_stop(query: StreamingQuery, timeout: int | None = None) -> None:
    """Block until the query ends or fails, ``timeout`` seconds elapse or Ctrl-C is pressed, then stop it."""
    deadline = math.inf if timeout is None else time.monotonic() + timeout
    with _defer_interrupt() as interrupted:
        try:
            while not (
                query.awaitTermination(1)
                or interrupted.is_set()
                or time.monotonic() >= deadline
            ):
                pass
        finally:
            query.stop()


def run_stream(
    stream: DataFrame, handler: BatchHandler, output: str, mode: RunMode
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch. The batch is committed only after it returns.

    The checkpoint is stored in ``output``: tables skip batch IDs they already contain, so the two must stay together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Later batches look up rows by timestamp. The stream has its own session, so the caller's is unaffected.
        batch_df.sparkSession.conf.set(PARQUET_TIMESTAMP_SETTING, "TIMESTAMP_MICROS")
        handler(batch_df, batch_id)

    trigger = (
        {"availableNow": True} if mode.drain else {"processingTime": mode.interval}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .option("checkpointLocation", f"{output}/_progress")
        .start()
    )
    if mode.wait:
        await_and_stop(query, mode.timeout)
    return query
