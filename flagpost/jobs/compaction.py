"""Compact the result tables' small batches into daily partitions.

Each day is written to ``<table>/batch=<date>``. It replaces numbered batches under the same partition column, so the
table remains readable as plain Parquet when the stream appends more numbered batches.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.functions.instants import utc_day
from flagpost.functions.labels import HATE_TABLE, NORMAL_TABLE
from flagpost.operators.layout import estimate_size_bytes
from flagpost.schemas import RESULT, STRING, build_schema
from flagpost.sources.partitioned import (
    NULL_PARTITION,
    Moves,
    AtomicFolderSwaps,
    list_partitions,
)
from flagpost.sources.store import SplitTable, read_folders

TARGET_FILE_BYTES = 256 << 20


def _partition_day() -> Column:
    return F.coalesce(utc_day("timestamp").cast("string"), F.lit(NULL_PARTITION))


def _in_files(rows: DataFrame, counts: dict[str, int], target_bytes: int) -> DataFrame:
    """Add the day as ``batch`` and repartition to one partition per output file, splitting large days across files."""
    files_per_row = estimate_size_bytes(rows) / sum(counts.values()) / target_bytes
    file_counts = [
        min(math.ceil(count * files_per_row), count) for count in counts.values()
    ]
    layout = list(zip(counts, file_counts, accumulate(file_counts, initial=0)))
    # Safe to broadcast: there is only one row per calendar day.
    days = F.broadcast(
        rows.sparkSession.createDataFrame(
            layout, "batch string, _files int, _first int"
        )
    )
    partition_id = F.col("_first") + F.pmod(F.hash(*rows.columns, "_origin"), "_files")
    joined = rows.withColumns(
        {"batch": _partition_day(), "_origin": F.spark_partition_id()}
    ).join(days, "batch")
    return joined.repartitionById(sum(file_counts), partition_id).drop(
        "_origin", "_files", "_first"
    )


def _compact(spark: SparkSession, path: str, target_bytes: int) -> None:
    swaps = AtomicFolderSwaps(spark, path)
    batch_id = swaps.next_batch()
    batch_dirs = [
        name
        for name in list_partitions(spark, path)
        if name.removeprefix("batch=").isdigit()
    ]
    if not batch_dirs:
        return
    new_rows = spark.read.parquet(
        *[f"{path}/{name}" for name in batch_dirs], recursiveFileLookup=True
    )
    day_dirs = [
        f"batch={day}"
        for (day,) in new_rows.select(_partition_day()).distinct().collect()
    ]
    rows = read_folders(
        spark, new_rows.schema, [f"{path}/{name}" for name in batch_dirs + day_dirs]
    )
    counts = dict(rows.groupBy(_partition_day()).count().collect())

    def write_and_validate(staging_path: str) -> Moves:
        sorted_rows = _in_files(rows, counts, target_bytes).sortWithinPartitions(
            "batch", "timestamp"
        )
        sorted_rows.write.partitionBy("batch").parquet(staging_path)
        staged_rows = spark.read.schema(
            build_schema(new_rows.schema, batch=STRING)
        ).parquet(staging_path)
        if dict(staged_rows.groupBy(_partition_day()).count().collect()) != counts:
            raise OSError(
                f"the rewritten days of {path} do not hold all their records; nothing was replaced"
            )
        return dict.fromkeys(batch_dirs) | {day_dir: day_dir for day_dir in day_dirs}

    swaps.commit(batch_id, write_and_validate)


def compact_results(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact both result tables under ``root`` into daily partitions with files of about ``target_bytes``.

    Records are partitioned by the UTC day of ``timestamp``; null timestamps go to the null partition. Only days with
    new records are rewritten, and row counts are validated before the commit. Do not run concurrently with other
    writers to these tables. If interrupted, rerun the job.
    """
    SplitTable(spark, root, RESULT, [HATE_TABLE, NORMAL_TABLE]).next_batch()
    for name in (HATE_TABLE, NORMAL_TABLE):
        _compact(spark, f"{root}/{name}", target_bytes)


def daily_inventory(tables: SplitTable) -> DataFrame:
    """Return record, author, character and file counts and the minimum score for each table and UTC day."""
    hate_df, normal_df = (
        tables.parts[name]
        .read()
        .select(F.lit(name).alias("table_name"), "*", F.input_file_name().alias("file"))
        for name in (HATE_TABLE, NORMAL_TABLE)
    )
    return (
        hate_df.union(normal_df)
        .groupBy("table_name", utc_day("timestamp").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("user_id").alias("authors"),
            F.sum(F.length("text")).alias("text_chars"),
            F.min("score").alias("worst_score"),
            F.count_distinct("file").alias("files"),
        )
    )
