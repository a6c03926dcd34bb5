"""Partitioned Parquet tables in which each batch reads and writes only the affected partitions.

A table is partitioned by the UTC day of a timestamp column, or by a hash bucket of any other column. It can be read
as plain Parquet. This is a crash-safe equivalent of Spark's dynamic partition overwrite.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagpost.functions.instants import DAY, at_micros, to_micros, utc_day
from flagpost.schemas import LONG, TIMESTAMP, build_schema
from flagpost.session import cached
from flagpost.sources.store import (
    Folder,
    find_first_missing_batch,
    read_folders,
    filter_by_keys,
    write_once,
)

# The number of hash buckets for a new table. A table's bucket count is fixed at creation.
BUCKETS_SETTING = "spark.flagpost.buckets"
DEFAULT_BUCKETS = 16

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each target directory to its replacement's path within the staging directory, or to None to remove it.
Moves = dict[str, str | None]


class AtomicFolderSwaps:
    """Replace directories under ``root`` in numbered, all-or-nothing batches.

    The new directories are committed together to ``<root>/_swaps`` and then renamed into place. After a crash, the
    writer completes any pending renames. The old directories are retained in ``_swaps``, under ``replaced``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, batch: int) -> str:
        return f"{self.root}/_swaps/batch={batch}"

    def has(self, batch: int) -> bool:
        return Folder(self.spark, self._path(batch)).exists()

    def next_batch(self) -> int:
        """Complete any interrupted batch and return the next batch ID."""
        batch = find_first_missing_batch(self.has)
        self.complete(batch - 1)
        return batch

    def commit(self, batch: int, write_fn: Callable[[str], Moves]) -> None:
        """Stage and commit the batch with ``write_fn`` unless it already exists, then apply its moves."""

        def stage_batch(path: str) -> None:
            Folder(self.spark, path).write_note(
                "moves.json", json.dumps(write_fn(f"{path}/new"))
            )

        write_once(self.spark, self._path(batch), stage_batch)
        self.complete(batch)

    def moves(self, batch: int) -> Moves:
        return json.loads(Folder(self.spark, self._path(batch)).read_note("moves.json"))

    def complete(self, batch: int) -> None:
        """Apply the pending moves of a committed batch."""
        path = self._path(batch)
        if not Folder(self.spark, f"{path}/new").exists():
            return
        for name, source in self._outstanding(batch).items():
            target = Folder(self.spark, f"{self.root}/{name}")
            backup = Folder(self.spark, f"{path}/replaced/{name}")
            if target.exists():
                target.rename_to(backup)
            if source:
                Folder(self.spark, source).rename_to(target)
        Folder(self.spark, f"{path}/new").rename_to(Folder(self.spark, f"{path}/done"))

    def outstanding(self) -> Moves:
        """Return the pending moves of an interrupted batch, mapping target directories to their staged paths."""
        batch = find_first_missing_batch(self.has) - 1
        return (
            self._outstanding(batch)
            if Folder(self.spark, f"{self._path(batch)}/new").exists()
            else {}
        )

    def _outstanding(self, batch: int) -> Moves:
        moves = {
            name: source and f"{self._path(batch)}/new/{source}"
            for name, source in self.moves(batch).items()
        }
        return {
            name: source
            for name, source in moves.items()
            if not source or Folder(self.spark, source).exists()
        }


def list_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the partition directories directly under ``path``, e.g. ``day=2024-03-01``."""
    return sorted(name for name in Folder(spark, path).child_names() if "=" in name)


class _PartitionedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._kind = "day" if schema[partition_by].dataType == TIMESTAMP else "bucket"
        self._swaps = AtomicFolderSwaps(spark, path)

    def next_batch(self) -> int:
        """Return the writer's next batch ID. IDs are consecutive, starting at 0."""
        return self._swaps.next_batch()

    def completed(self, batch: int) -> bool:
        """Return whether the batch is already committed, applying any of its pending moves. Writer only."""
        self._swaps.complete(batch)
        return self._swaps.has(batch)

    def up_to_last_day(self, df: DataFrame) -> DataFrame:
        """Filter out rows after the latest day partition, since they cannot match a stored row. Writer only.

        This is only a data-skipping optimization: if a partition value is not a plain date, all rows are kept.
        """
        if not self.next_batch():
            return df.limit(0)
        days = {
            name.removeprefix("day=") for name in list_partitions(self.spark, self.path)
        } - {NULL_PARTITION}
        try:
            last_day = max(map(date.fromisoformat, days))
        except ValueError:
            return df
        timestamp_col = F.col(self.partition_by)
        cutoff = at_micros(to_micros(last_day - date(1970, 1, 1) + DAY))
        return df.filter(timestamp_col.isNull() | (timestamp_col < cutoff))

    def _partition(self) -> Column:
        if self._kind == "day":
            return F.coalesce(
                utc_day(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
            )
        metadata_dir = Folder(self.spark, f"{self.path}/_buckets")
        if not metadata_dir.child_names():
            num_buckets = int(
                self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            )
            Folder(self.spark, f"{self.path}/_buckets/{num_buckets}").create()
        bucket_key = F.col(self.partition_by).cast(
            self.schema[self.partition_by].dataType
        )
        return F.pmod(
            F.xxhash64(bucket_key), F.lit(int(metadata_dir.child_names()[0]))
        ).cast("string")

    def _touched_by(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of ``df`` map to."""
        return [
            f"{self._kind}={value}"
            for (value,) in df.select(self._partition()).distinct().collect()
        ]

    def _write(self, df: DataFrame, path: str, *outer_partition_cols: str) -> None:
        partition_cols = [*outer_partition_cols, self._kind]
        output_df = df.withColumn(self._kind, self._partition())
        output_df.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(path)


class PartitionedAppendTable(_PartitionedTable):
    """An append-only table, stored as ``<path>/<partition>/batch=<n>``."""

    def write(self, df: DataFrame, batch: int) -> None:
        """Commit ``df`` as the given batch. If the batch already exists, ``df`` is not evaluated."""

        def stage_partitions(staging_path: str) -> Moves:
            self._write(df.select(*self.schema.names).to(self.schema), staging_path)
            return {
                f"{name}/batch={batch}": name
                for name in list_partitions(self.spark, staging_path)
            }

        self._swaps.commit(batch, stage_partitions)

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the given batch, or all batches by default."""
        subdirs = [""] if batch is None else self._swaps.moves(batch)
        return read_folders(
            self.spark, self.schema, [f"{self.path}/{subdir}" for subdir in subdirs]
        )

    def beside(self, df: DataFrame, before_batch: int) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to, limited to batches earlier than ``before_batch``."""
        paths = (
            [f"{self.path}/{name}" for name in self._touched_by(df)]
            if before_batch
            else []
        )
        paths = [path for path in paths if Folder(self.spark, path).exists()]
        if not paths:
            return read_folders(self.spark, self.schema, [])
        existing_df = (
            self.spark.read.schema(build_schema(self.schema, batch=LONG))
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return existing_df.filter(F.col("batch") < before_batch).select(
            *self.schema.names
        )

    def append_unseen(self, df: DataFrame, key: str) -> int:
        """Append the rows whose ``key`` is not in any earlier batch, and return the new batch ID.

        Rows with the same key must map to the same partition.
        """
        batch = self.next_batch()
        self.write(
            df.join(self.beside(self.up_to_last_day(df), batch), key, "anti"), batch
        )
        return batch


class KeyedTable(_PartitionedTable):
    """A table with one current row per key, stored as ``<path>/<partition>``. A key never changes partition.

    With ``split_into``, rows are stored in the sibling tables ``<path>/<name>`` and ``table_name`` is part of the key,
    so one batch can move a row between tables. The stored ``_batch`` column records which batch wrote each row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: str,
        split_into: Sequence[str] = (),
    ):
        super().__init__(spark, path, build_schema(schema, _batch=LONG), partition_by)
        self._outer = ["table_name"] if split_into else []
        self._tables = [f"{name}/" for name in split_into] or [""]
        self.keys = [*keys, *self._outer]

    def read(self) -> DataFrame:
        """Read all current rows."""
        subdirs, pending_moves = self._tables, self._swaps.outstanding()
        if pending_moves:
            subdirs = [
                table + name
                for table in subdirs
                for name in list_partitions(self.spark, f"{self.path}/{table}")
            ]
        return self._read({*subdirs, *pending_moves}).drop("_batch")

    def beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to."""
        affected_partitions = self._touched_by(df) if self._swaps.has(0) else []
        return self._read(
            [table + name for table in self._tables for name in affected_partitions]
        ).drop("_batch")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``."""
        return filter_by_keys(
            self.beside(df), df.select(*self.keys).distinct(), self.keys
        )

    def upserted_in(self, batch: int) -> DataFrame:
        """Return the current rows that the given batch inserted or updated."""
        return (
            self._read(self._swaps.moves(batch))
            .filter(F.col("_batch") == batch)
            .drop("_batch")
        )

    def upsert(
        self,
        df: DataFrame,
        batch: int,
        delete: DataFrame | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``delete``, unless the batch is already committed.

        Keys must be unique across ``df`` and ``delete``. DataFrames read before the upsert are stale afterwards.
        The input is cached to determine its keys, unless ``replacing`` supplies every key that maps to an existing
        partition.
        """
        output_cols = [
            F.col(field.name).cast(field.dataType) for field in self.schema
        ] + self._outer
        upserts_df = df.withColumn("_batch", F.lit(batch)).select(*output_cols)

        def write_initial_batch(staging_path: str) -> Moves:
            self._write(upserts_df, staging_path, *self._outer)
            return self._moves_from(staging_path)

        def rewrite_partitions(
            keys_df: DataFrame, new_df: DataFrame, staging_path: str
        ) -> Moves:
            partition_path = F.concat_ws(
                "/", *self._outer, F.concat(F.lit(f"{self._kind}="), self._partition())
            )
            affected_partitions = [
                name for (name,) in keys_df.select(partition_path).distinct().collect()
            ]
            unchanged_df = filter_by_keys(
                self._read(affected_partitions), keys_df, self.keys, "anti"
            )
            self._write(unchanged_df.unionByName(new_df), staging_path, *self._outer)
            return dict.fromkeys(affected_partitions) | self._moves_from(staging_path)

        def merge_changes(staging_path: str) -> Moves:
            if replacing is not None:
                return rewrite_partitions(replacing, upserts_df, staging_path)
            deletes_df = (
                upserts_df.limit(0)
                if delete is None
                else delete.select(*{*self.keys, self.partition_by})
            )
            with cached(
                upserts_df.unionByName(deletes_df, allowMissingColumns=True)
            ) as changes_df:
                return rewrite_partitions(
                    changes_df, changes_df.dropna(subset="_batch"), staging_path
                )

        self._swaps.commit(batch, merge_changes if batch else write_initial_batch)

    def _moves_from(self, staging_path: str) -> Moves:
        sources = {table: table and f"table_name={table}" for table in self._tables}
        return {
            table + name: source + name
            for table, source in sources.items()
            for name in list_partitions(self.spark, f"{staging_path}/{source}")
        }

    def _read(self, subdirs: Iterable[str]) -> DataFrame:
        pending_moves = self._swaps.outstanding()
        paths = {
            subdir: pending_moves.get(subdir, f"{self.path}/{subdir}")
            for subdir in subdirs
        }
        dfs = []
        for table in self._tables:
            table_paths = [
                path
                for subdir, path in paths.items()
                if path and subdir.startswith(table)
            ]
            table_df = read_folders(self.spark, self.schema, table_paths)
            dfs.append(
                table_df.withColumns(
                    {column: F.lit(table.rstrip("/")) for column in self._outer}
                )
            )
        return reduce(lambda left, right: left.unionByName(right), dfs)
