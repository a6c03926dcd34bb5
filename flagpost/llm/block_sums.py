"""Corpus-wide sums by key, sent back to the text blocks that contain those keys.

One row per token would be many times the size of the text. Instead, each block stores its data as compressed arrays
in named parts and emits one row per key range. Blocks pre-aggregate their own tokens, so each block sends a key at
most once, however frequent it is. Large corpora use a multi-level tree aggregation, so that no block splits its keys
into more than ``FAN_OUT`` rows and no task's fan-in is much higher than that.
"""

import math
import struct
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagpost.llm.batches import lengths_to_offsets, is_run_start
from flagpost.llm.staging import StagedTable

# Each part of a block is an int64 matrix, rebuilt by stacking its pieces horizontally in order.
PARTS_SCHEMA = "block long, part string, piece long, data binary"
_PARTS_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "part": pa.string(), "piece": pa.int64(), "data": pa.binary()}
)

FAN_OUT = 256

Parts = dict[str, np.ndarray]
Finalizer = Callable[
    [np.ndarray, np.ndarray], tuple[Sequence[np.ndarray], dict[str, int]]
]


def pack(rows: Sequence[np.ndarray]) -> bytes:
    """Compress rows of 64-bit integers. Bytes are grouped by significance so that small values compress well."""
    matrix = np.ascontiguousarray(rows, "<i8")
    planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    return struct.pack("B", len(matrix)) + zstandard.compress(
        np.ascontiguousarray(planes).ravel(), 1
    )


def unpack(data: bytes) -> np.ndarray:
    """Decompress a matrix serialized by :func:`pack`."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], 8, -1
    )
    matrix = np.empty((data[0], planes.shape[2], 8), np.uint8)
    for byte_index in range(8):
        matrix[:, :, byte_index] = planes[:, byte_index]
    return matrix.view("<i8")[:, :, 0]


def build_parts_table(
    pieces: Iterable[tuple[int, str, int, Sequence[np.ndarray]]],
) -> pa.Table:
    """Build a :data:`PARTS_SCHEMA` table from ``(block, part, piece, matrix)`` tuples."""
    rows = [
        dict(zip(_PARTS_ARROW_SCHEMA.names, (block, part, piece, pack(matrix))))
        for block, part, piece, matrix in pieces
    ]
    return pa.Table.from_pylist(rows, _PARTS_ARROW_SCHEMA)


def for_each_block(
    tables: Iterable[DataFrame],
    func: Callable[[int, Parts], pa.Table],
    schema: str = PARTS_SCHEMA,
) -> DataFrame:
    """Union the tables, group by block and apply ``func`` to each block's reassembled parts."""

    def process_block(rows: pa.Table) -> pa.Table:
        pieces: dict[str, list[np.ndarray]] = {}
        for row in rows.sort_by("piece").to_pylist():
            pieces.setdefault(row["part"], []).append(unpack(row["data"]))
        return func(
            rows["block"][0].as_py(),
            {part: np.hstack(matrices) for part, matrices in pieces.items()},
        )

    return (
        reduce(lambda a, b: a.union(b), tables)
        .groupBy("block")
        .applyInArrow(process_block, schema)
    )


def _partition_by_key_range(
    sender: int,
    part: str,
    partial_sums: Sequence[np.ndarray],
    num_ranges: int,
    num_groups: int,
) -> pa.Table:
    """Range-partition partial sums by key. Each piece is numbered with the reducer for its range and sender group."""
    matrix = np.array(partial_sums, np.int64)
    reducer_ids = (
        (((matrix[0] >> 33) + (1 << 30)) * num_ranges) >> 31
    ) * num_groups + sender % num_groups
    runs = pairwise([*np.flatnonzero(is_run_start(reducer_ids)), len(reducer_ids)])
    return build_parts_table(
        (sender, part, reducer_ids[start], matrix[:, start:end]) for start, end in runs
    )


class _ReduceGroup:
    """The pieces sent to one reducer (``place``), aggregated into distinct ``keys`` and their ``sums``."""

    def __init__(self, rows: pa.Table):
        self.part = rows["part"][0].as_py()
        self.place = rows["piece"][0].as_py()
        self._senders = rows["block"]
        partial_sums = [unpack(data.as_py()) for data in rows["data"]]
        self._offsets = lengths_to_offsets([matrix.shape[1] for matrix in partial_sums])
        partial_sums = np.hstack(partial_sums)
        order = np.argsort(partial_sums[0])
        is_first = is_run_start(partial_sums[0, order])
        self.keys = partial_sums[0, order[is_first]]
        self.sums = np.add.reduceat(
            partial_sums[1:].take(order, axis=1), np.flatnonzero(is_first), axis=1
        )
        self._key_numbers = np.empty(len(order), np.int32)
        self._first = np.empty(len(order), bool)
        self._key_numbers[order], self._first[order] = np.cumsum(is_first) - 1, is_first

    def answers(self, values: Sequence[np.ndarray], owned: np.ndarray) -> pa.Table:
        """Return the ``values`` for each sender's keys, assigning each key ``owned`` here to exactly one sender."""
        pieces = []
        for sender, (start, end) in zip(
            self._senders.to_pylist(), pairwise(self._offsets)
        ):
            key_indices = self._key_numbers[start:end]
            result = [
                *(row[key_indices] for row in values),
                self._first[start:end] & owned[key_indices],
            ]
            pieces.append(build_parts_table([(sender, self.part, self.place, result)]))
        return pa.concat_tables(pieces).combine_chunks()


def _drop_metrics(results: StagedTable) -> DataFrame:
    return results.rows.drop("figures").dropna(subset="block")


def _exchange(
    partials_df: DataFrame, levels: list[tuple[int, int]], finalize: Finalizer
) -> StagedTable:
    """Aggregate through the remaining ``levels`` of ``(num_ranges, num_groups)`` and return each sender's results."""
    schema = f"{PARTS_SCHEMA}, figures map<string, long>"

    def aggregate_final(rows: pa.Table) -> pa.Table:
        group = _ReduceGroup(rows)
        values, metrics = finalize(group.keys, group.sums)
        results = group.answers(values, np.ones(len(group.keys), bool))
        metrics_column = [list(metrics.items())] + [None] * (len(results) - 1)
        return results.append_column(
            "figures", pa.array(metrics_column, pa.map_(pa.string(), pa.int64()))
        )

    def aggregate_partial(rows: pa.Table) -> pa.Table:
        group = _ReduceGroup(rows)
        return _partition_by_key_range(
            group.place, group.part, [group.keys, *group.sums], *levels[0]
        )

    def propagate_results(rows: pa.Table, parent_rows: pa.Table) -> pa.Table:
        *values, owned = np.hstack(
            [unpack(data.as_py()) for data in parent_rows.sort_by("piece")["data"]]
        )
        return _ReduceGroup(rows).answers(values, owned)

    if not levels:
        return StagedTable(
            partials_df.groupBy("piece").applyInArrow(aggregate_final, schema)
        )
    staged = StagedTable(partials_df)
    parent_results = _exchange(
        staged.rows.groupBy("piece").applyInArrow(aggregate_partial, PARTS_SCHEMA),
        levels[1:],
        finalize,
    )
    cogrouped = staged.rows.groupBy("piece").cogroup(
        _drop_metrics(parent_results).groupBy("block")
    )
    metrics_df = parent_results.rows.select("figures").dropna()
    results = StagedTable(
        cogrouped.applyInArrow(propagate_results, PARTS_SCHEMA).unionByName(
            metrics_df, allowMissingColumns=True
        )
    )
    staged.discard()
    parent_results.discard()
    return results


class KeySums:
    """Staged sums by key across ``num_blocks`` blocks: one ``part`` per block in ``rows``, plus ``totals``.

    ``pre_aggregate`` returns a block's distinct keys in ascending order, followed by rows of values. ``finalize``
    takes distinct keys with their values summed over all blocks, and returns the result rows and the metrics to add
    to the totals. A block's result has one column per key that it emitted. The last row is an ownership flag, set to
    1 in exactly one block per key. Block ids should be uniformly distributed, like hashes.
    """

    def __init__(
        self,
        tables: Iterable[DataFrame],
        part: str,
        num_blocks: int,
        pre_aggregate: Callable[[Parts], Sequence[np.ndarray]],
        finalize: Finalizer = lambda keys, sums: (sums, {}),
    ):
        depth = math.ceil(math.log(max(num_blocks, 2), FAN_OUT))
        fan_out = math.ceil(max(num_blocks, 1) ** (1 / depth))
        first_level, *remaining_levels = [
            (fan_out**level, fan_out ** (depth - level))
            for level in range(1, depth + 1)
        ]
        partials_df = for_each_block(
            tables,
            lambda block, parts: _partition_by_key_range(
                block, part, pre_aggregate(parts), *first_level
            ),
        )
        self._table = _exchange(partials_df, remaining_levels, finalize)
        self.rows = _drop_metrics(self._table)

    def totals(self) -> dict[str, int]:
        """Return the metrics from ``finalize``, each summed over all keys."""
        return dict(
            self._table.rows.select(F.explode("figures"))
            .groupBy("key")
            .sum("value")
            .collect()
        )

    def discard(self) -> None:
        self._table.discard()
