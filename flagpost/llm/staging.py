"""Shared helpers for corpus operators: staging tables, row indexing and row selection."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagpost.session import scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# monotonically_increasing_id() stores the per-partition row index in this many low bits, below the partition id.
_ROW_BITS = 33


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark clean up shuffle files as soon as each write finishes, since the output no longer depends on them."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class StagedTable:
    """A DataFrame eagerly written to a new Parquet table in shared storage, so its ``rows`` survive executor loss."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._path = scratch_folder(self._spark, "corpus")
        with releasing_shuffles(self._spark):
            df.write.parquet(self._path, compression="zstd")
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the table. Call this only after everything derived from it has been materialized."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a :class:`StagedTable` that will not be discarded, and return its rows."""
    return StagedTable(df).rows


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use when a shuffle needs an explicit count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame) -> Column:
    """Hash the entire row. Spark cannot hash maps or variants, so those are cast to strings."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        hash_inputs += [
            column.isNull(),
            column.cast("string") if "map<" in dtype or "variant" in dtype else column,
        ]
    return F.xxhash64(*hash_inputs)


def row_key(documents: DataFrame) -> Column:
    """Build a key that distinguishes rows even when ``doc_id`` is null or duplicated.

    Keys sort by ``doc_id``, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        row_hash(documents).alias("content"),
    )


def compute_partition_offsets(
    df: DataFrame, partition_id: Column, amount: Column
) -> tuple[Column, int]:
    """Return the exclusive prefix sum of ``amount`` by ``partition_id``, and the grand total.

    Only one value per partition is collected to the driver.
    """
    partition_sums = dict(df.groupBy(partition_id).agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (
                partition_sums.get(i, 0)
                for i in range(max(partition_sums, default=0) + 1)
            ),
            initial=0,
        )
    )
    return (
        F.from_json(F.lit(str(offsets)), "array<long>")[partition_id.cast("int")],
        offsets[-1],
    )


def sort_globally(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort by ``sort_cols`` across partitions. Rows with equal sort keys are spread over tasks to avoid skew."""
    source_partition_col = unique_column_name(df, "origin")
    partitioned_df = df.withColumn(
        source_partition_col, F.spark_partition_id()
    ).repartitionByRange(*sort_cols, source_partition_col)
    return partitioned_df.sortWithinPartitions(*sort_cols).drop(source_partition_col)


def with_row_index(
    df: DataFrame, index_col: str, *sort_cols: Column | str
) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based ``index_col`` ordered by ``sort_cols``, and return the result and its row count.

    Each task indexes one range partition. Range boundaries are sampled, so the rows are materialized to ensure that
    every reader sees the same indices.
    """
    staged_df = materialize(
        sort_globally(df, *sort_cols).withColumn(
            index_col, F.monotonically_increasing_id()
        )
    )
    partition_offset, row_count = compute_partition_offsets(
        staged_df, F.shiftright(index_col, _ROW_BITS), F.lit(1)
    )
    return (
        staged_df.withColumn(
            index_col,
            partition_offset + F.col(index_col).bitwiseAND((1 << _ROW_BITS) - 1),
        ),
        row_count,
    )


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per ``key_col`` value, partitioned for a join on it. Rows that share a key must be equivalent.

    Each task deduplicates its own rows before the shuffle, so hot keys do not cause skew.
    """
    row_number_col = unique_column_name(df, "place")
    ranked_df = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return ranked_df.filter(F.col(row_number_col) == 1).drop(row_number_col)


def replicate_rows(documents: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate the row for each :func:`row_key` according to the unique ``(key, copies)`` rows of ``copy_counts``.

    This applies a selection computed on narrow rows while shuffling the wide rows only once.
    """
    key_col = unique_column_name(documents, "key")
    copies_col = unique_column_name(documents, "copies")
    deduplicated_df = deduplicate_by_key(
        documents.withColumn(key_col, row_key(documents)), key_col
    )
    selected_df = deduplicated_df.join(
        copy_counts.filter("copies > 0")
        .select("key", "copies")
        .toDF(key_col, copies_col),
        key_col,
    )
    return selected_df.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)
