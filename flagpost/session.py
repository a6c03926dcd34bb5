"""Spark session setup and shared storage for intermediate results."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARQUET_TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    PARQUET_TIMESTAMP_SETTING: "TIMESTAMP_MICROS",
    # Streaming and iterative jobs checkpoint repeatedly, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site for error messages costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("flagpost")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULTS | (settings or {})).getOrCreate()


def built_once(build: Callable) -> Callable:
    """Memoize the column expressions returned by ``build``, keyed by its arguments and the Spark context.

    Every column operation is a JVM call. A large expression takes tenths of a second to build,
    which a stream would otherwise spend on every micro-batch.
    """
    cached_build = functools.lru_cache(maxsize=32)(lambda sc, *args: build(*args))

    @functools.wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the Spark context if needed.

    Uses ``spark.checkpoint.dir``, then the context's checkpoint directory. Only a local session may leave both
    unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flagpost-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/flagpost-{purpose}-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet and read it back, as an alternative to :func:`checkpoint_dataframe`.

    A checkpoint inherits the size estimate of its plan, and those estimates compound in iterative self-joins.
    A Parquet table has accurate size statistics and supports column pruning.
    """
    path = scratch_folder(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
