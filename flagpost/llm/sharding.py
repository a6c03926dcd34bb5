"""Deterministic shuffling into shards of equal row counts, using a Feistel permutation of the row indices.

The permutation is computed rather than stored: :meth:`Shuffle.locate` maps a row index to its shard and slot, and
:meth:`Shuffle.row_at` maps them back, without reading any data. See Black and Rogaway, "Ciphers with arbitrary
finite domains" (CT-RSA 2002).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagpost.llm.batches import splitmix64
from flagpost.llm.staging import with_row_index, releasing_shuffles, row_hash


@dataclass(frozen=True)
class Shuffle:
    """A seeded permutation of ``range(rows)``, distributed round-robin across ``shards``."""

    rows: int
    shards: int
    seed: int = 0
    steps: int = 8

    def position(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row index."""
        return self._walk(row_indices, self._encipher)

    def locate(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row index."""
        slots, shards = np.divmod(self.position(row_indices), self.shards)
        return shards, slots

    def row_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the original row index for each (shard, slot) pair."""
        return self._walk(np.asarray(slots) * self.shards + shards, self._decipher)

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk each index until it is back in range. At least a quarter of the cipher's domain is in range."""
        values = np.array(indices, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.rows).any():
            raise IndexError(f"there are only {self.rows} rows")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.rows]
        return values.view(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._keys())

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = splitmix64(np.array([self.seed % 2**64], np.uint64))
        return splitmix64(seed + np.arange(1, self.steps + 1, dtype=np.uint64))

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.rows - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        return (right << half_bits) | left


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Rows are indexed by ``doc_id`` (nulls first) and then by content hash, so the result depends on the data and the
    seed but not on partitioning. Shard sizes differ by at most one row. Duplicate rows get distinct slots, and other
    columns may hold any value, including null. Existing ``shard`` and ``slot`` columns are replaced, and empty input
    produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    documents = documents.drop("shard", "slot")
    indexed_df, row_count = with_row_index(
        documents, "slot", "doc_id", row_hash(documents)
    )
    shuffle = Shuffle(row_count, shards, seed)

    @F.arrow_udf("long")
    def permute_indices(row_indices: pa.Array) -> pa.Array:
        return pa.array(shuffle.position(row_indices.to_numpy()))

    shard_cols = {
        "shard": (F.col("slot") % shards).cast("int"),
        "slot": F.expr(f"slot div {shards}"),
    }
    return indexed_df.withColumn("slot", permute_indices("slot")).withColumns(
        shard_cols
    )


def write_shards(
    documents: DataFrame, path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Write the output of :func:`assign_shards` to new ``<path>/shard=<n>`` directories and read it back.

    A large shard is written by multiple tasks. Reading its files in name order yields its rows in slot order.
    """
    spark = documents.sparkSession
    sharded_df = assign_shards(documents, shards, seed)
    with releasing_shuffles(spark):
        sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(sharded_df.schema).parquet(path)
