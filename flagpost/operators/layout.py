"""Partitioning and join helpers that balance work across tasks, even when keys are skewed."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.session import checkpoint_dataframe

# Join keys with more rows than this are salted across several tasks.
ROWS_PER_KEY_SETTING = "spark.flagpost.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 100_000

# Maximum number of 8-byte key hashes in one broadcast.
MAX_BROADCAST_HASHES = 1_000_000

# Rows repeated up to this many times are replicated without a shuffle.
COPIES_IN_PLACE = 32

_TYPICAL_ROW_BYTES = 128
_MIN_TASK_BYTES = 32 << 10
_MIN_SPLIT_BYTES = 4 << 20
_SALT = "_salt"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate reported by ``df.explain("cost")``, without reading any data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_scan_bytes(table: DataFrame) -> int:
    """Estimate a stored table's scan size for :func:`repartition_if_small`.

    Each file after the first adds one split, because Spark charges an open cost per file however small it is.
    """
    return estimate_size_bytes(table) + _MIN_SPLIT_BYTES * len(table.inputFiles()[1:])


def repartition_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Repartition an input that is too small to be scanned in parallel.

    Call before expensive per-row work. Larger inputs are returned unchanged. Streams require ``size``, in bytes.
    """
    size = estimate_size_bytes(df) if size is None else size
    # Scale the partition count with the square root of the size, because each task writes its own output files.
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.isqrt(size // _MIN_TASK_BYTES) + 1,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > size // _MIN_SPLIT_BYTES + 1
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` only once per row.

    Catalyst inlines a column's expression into downstream filters, but does not push them through a generator.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def rows_per_key(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY))
    )


def _is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= rows_per_key(df) * _TYPICAL_ROW_BYTES


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop rows of a large ``table`` that cannot match ``batch``, using a broadcast semi join to avoid a shuffle.

    This is only an optimisation and does not replace the join: if ``batch`` has too many keys, nothing is filtered.
    """
    if _is_small(table):
        return table
    hashes = checkpoint_dataframe(
        batch.select(F.xxhash64(key).alias("_key")).distinct()
    )
    if hashes.count() > MAX_BROADCAST_HASHES:
        return table
    return table.join(F.broadcast(hashes), F.xxhash64(key) == F.col("_key"), "semi")


@dataclass(frozen=True)
class Salting:
    """Splits the hot keys of a many-to-one join into salt buckets. Other keys are not split."""

    keys: tuple[str, ...]
    # Hashes and bucket counts of hot keys. ``hot`` holds the largest, up to the broadcast limit.
    # ``overflow`` holds all of them, and is set only when that limit is exceeded.
    hot: DataFrame | None = None
    overflow: DataFrame | None = None

    @classmethod
    def measure(
        cls, facts: DataFrame, keys: Sequence[str], row_weight: int = 1
    ) -> "Salting":
        """Detect the hot keys in ``facts``. ``row_weight`` is the cost of one of its rows relative to a typical row.

        This takes an extra pass over ``facts``, so it should be materialised or cheap to compute.
        """
        if _is_small(facts):
            return cls(tuple(keys))
        hot = checkpoint_dataframe(
            facts.groupBy(F.xxhash64(*keys).alias("_key"))
            .agg(
                F.ceil(F.count("*") * row_weight / rows_per_key(facts)).alias("_slices")
            )
            .filter(F.col("_slices") > 1)
        )
        num_hot_keys = hot.count()
        if num_hot_keys <= MAX_BROADCAST_HASHES:
            return cls(tuple(keys), hot if num_hot_keys else None)
        return cls(
            tuple(keys),
            checkpoint_dataframe(
                hot.orderBy(F.desc("_slices")).limit(MAX_BROADCAST_HASHES)
            ),
            hot,
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return [*self.keys] if self.hot is None else [*self.keys, _SALT]

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is derived from the input partition ID, so it can separate identical rows and is stable across
        task retries.
        """
        return self._salted(facts, "pmod(_origin, _slices)")

    def join(
        self, salted_facts: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the result of :meth:`scatter` to ``dimension``, whose hot-key rows are replicated to every bucket."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched rows of a salted dimension"
            )
        salted_dimension = self._salted(dimension, "explode(sequence(0, _slices - 1))")
        return salted_facts.join(salted_dimension, self.join_keys, how).drop(_SALT)

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self.hot is None:
            return df
        hashed = df.withColumns(
            {"_key": F.xxhash64(*self.keys), "_origin": F.spark_partition_id()}
        )
        joined = hashed.join(F.broadcast(self.hot), "_key", "left")
        if self.overflow is not None:
            # The remaining hot keys need a shuffle join. Rekey already matched rows by partition ID to avoid skew.
            rekeyed = joined.withColumn(
                "_key", F.expr("if(_slices IS NULL, _key, _origin)")
            )
            joined = rekeyed.join(
                self.overflow.withColumnRenamed("_slices", "_more"), "_key", "left"
            )
            joined = joined.withColumn("_slices", F.coalesce("_slices", "_more")).drop(
                "_more"
            )
        return (
            joined.fillna(1, ["_slices"])
            .withColumn(_SALT, F.expr(salt_expr))
            .drop("_key", "_origin", "_slices")
        )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_weight: int = 1,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``dimension`` with few rows per key, salting any hot keys.

    Hot keys are identified by hash, so the join key columns must have the same types on both sides.
    """
    salting = Salting.measure(facts, keys, row_weight)
    return salting.join(salting.scatter(facts), dimension, how)


def lookup_dimensions(
    facts: DataFrame, dimensions: dict[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Run one :func:`lookup` per join key and dimension. Skew is measured up front to avoid recomputing joins."""
    saltings = [Salting.measure(facts, [key]) for key in dimensions]
    for salting, dimension in zip(saltings, dimensions.values()):
        facts = salting.join(salting.scatter(facts), dimension, how)
    return facts


def sample_by_hash(df: DataFrame, hash_col: Column, num_rows: int) -> DataFrame:
    """Return the ``num_rows`` rows with the lowest 64-bit ``hash_col``, in ascending order.

    Hashes far above the expected cutoff are filtered out at the scan, so that each task does not send its own top N.
    As a result, fewer rows may be returned if many rows share a hash.
    """
    fraction = (2 * num_rows + 100) / max(df.count(), 1)
    candidates = (
        df if fraction >= 1 else df.filter(hash_col < int(fraction * 2**64) - 2**63)
    )
    return candidates.orderBy(hash_col).limit(num_rows)


def with_range_blocks(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition ID as ``block``, which is non-decreasing in that order.

    Blocks are similar in size, so a window over ``(key, block)`` is bounded even for a hot key. State from earlier
    blocks can be carried forward from one summary row per key and block, and each boundary splits at most one key.
    The boundaries are sampled, so the result is checkpointed to keep them consistent across reads.
    """
    return checkpoint_dataframe(
        df.repartitionByRange(*order_cols).withColumn("block", F.spark_partition_id())
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the positive count in ``count_col``, then drop that column.

    Rows with low counts are replicated without a shuffle. Rows with high counts are split into about ``sqrt(count)``
    chunks, which are repartitioned before being exploded. ``df`` is read twice, once for each case.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    is_hot = F.col(count_col) > COPIES_IN_PLACE
    chunk_size = F.greatest(F.ceil(F.sqrt(count_col)), F.lit(COPIES_IN_PLACE))
    local_copies = df.filter(~is_hot).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), count_col))
    )
    chunks = (
        df.filter(is_hot)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), count_col, chunk_size)))
        .repartition(num_partitions)
    )
    shuffled_copies = chunks.withColumn(
        "_copy",
        F.explode(
            F.sequence(
                "_copy", F.least(F.col("_copy") + chunk_size - 1, F.col(count_col))
            )
        ),
    )
    return local_copies.union(shuffled_copies).drop("_copy", count_col)
