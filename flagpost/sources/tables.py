"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flagpost.functions.instants import at_micros
from flagpost.operators.layout import estimate_size_bytes, repartition_if_small
from flagpost.schemas import TABLES

# Input bytes per core in each micro-batch when a stream has a backlog.
BATCH_BYTES_PER_CORE = 64 << 20


def file_stream(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader with micro-batch size capped by cluster size, or by ``batch_bytes`` if that is lower.

    A micro-batch always includes at least one file.
    """
    default_limit = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option(
        "maxBytesPerTrigger", min(batch_bytes or default_limit, default_limit)
    )


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of input table ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path).select(*TABLES[name].names)


def stream_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Stream the Parquet files that land under ``path``, recursively. Each file must contain all the columns."""
    return (
        file_stream(spark).schema(TABLES[name]).parquet(path, recursiveFileLookup=True)
    )


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the required columns."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise ValueError(f"the input lacks these columns: {', '.join(missing_cols)}")


def get_time_range_micros(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    """Return the min and max timestamp of ``column`` in epoch microseconds. Both are ``None`` for empty input."""
    return tuple(
        df.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    )


def split_at_time_midpoint(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows up to the midpoint of its time range and rows after it. ``column`` must be non-null."""
    earliest, latest = get_time_range_micros(df, column)
    midpoint = at_micros(0 if earliest is None else (earliest + latest) // 2)
    return df.filter(F.col(column) <= midpoint), df.filter(F.col(column) > midpoint)


class DataFolder:
    """A directory that stores each input table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the full table."""
        return read_table(self.spark, name, self.path(name))

    def spread_table(self, name: str) -> DataFrame:
        """Read the full table, repartitioning small inputs to parallelize per-row parsing or cleaning."""
        return repartition_if_small(self.table(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream."""
        return stream_table(self.spark, name, self.path(name))

    def spread_stream(self, name: str) -> DataFrame:
        """Read the table as a stream, repartitioning small inputs to parallelize per-row parsing or cleaning."""
        return repartition_if_small(
            self.stream(name), estimate_size_bytes(self.table(name))
        )
