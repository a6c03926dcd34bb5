"""Parquet tables with idempotent writes, so a job can retry after a crash without losing or duplicating rows.

A table is a directory of numbered batches, ``<table>/batch=<n>``. Each batch is written to a hidden staging directory
and then renamed, so readers never see a partial batch, and an existing batch is never rewritten. Nothing is overwritten
or deleted. Each table requires a single writer at a time and a file system with atomic directory renames.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagpost.schemas import STRING, build_schema
from flagpost.session import setting

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class Folder:
    """A path on any Hadoop-compatible file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def child_names(self) -> list[str]:
        return (
            [child.getPath().getName() for child in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def copy_to(self, target: "Folder") -> None:
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            self._files.getConf(),
        )

    def rename_to(self, target: "Folder") -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"could not commit {target._path}; is another job writing there?"
            )

    def write_note(self, filename: str, text: str) -> None:
        """Write a small text file to this directory. The file must not already exist."""
        stream = self._files.create(self._path.suffix(f"/{filename}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, filename: str) -> str:
        stream = self._files.open(self._path.suffix(f"/{filename}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()


def resolve_arrow_filesystem(url: str) -> tuple[FileSystem, str]:
    """Resolve a :meth:`Folder.url` to a PyArrow file system and path, for use by Python code on executors."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", url), safe=":/@"))


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Unless ``path`` exists, call ``write_fn`` on a hidden sibling staging directory and rename it to ``path``."""
    target = Folder(spark, path)
    if not target.exists():
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        write_fn(staging_path)
        Folder(spark, staging_path).rename_to(target)


def read_folders(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    """Recursively read the Parquet files under ``paths``, skipping missing paths and hidden subdirectories."""
    existing_paths = [path for path in paths if Folder(spark, path).exists()]
    if not existing_paths:
        return spark.range(0).select().to(schema).limit(0)
    return spark.read.schema(schema).parquet(*existing_paths, recursiveFileLookup=True)


def find_first_missing_batch(batch_exists: Callable[[int], bool]) -> int:
    """Return the first unused batch ID, using exponential search to avoid a directory listing.

    Batch IDs must be consecutive, starting at 0.
    """
    limit = 1
    while batch_exists(limit - 1):
        limit *= 2
    return bisect_left(
        range(limit - 1), True, limit // 2, key=lambda batch: not batch_exists(batch)
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` on ``keys``, or anti-join them with ``how="anti"``.

    The join is null-safe. Keys must be unique in ``keys_df``.
    """
    aliased_keys_df = keys_df.selectExpr(
        *[f"`{key}` AS `_other_{key}`" for key in keys]
    )
    return df.join(
        aliased_keys_df,
        F.expr(" AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)),
        how,
    )


class AppendTable:
    """An append-only table written in atomic batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batch_path(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def has(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return Folder(self.spark, self.batch_path(batch)).exists()

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return find_first_missing_batch(self.has)

    def write(
        self, df: DataFrame, batch: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Commit ``df`` as the given batch. If the batch already exists, ``df`` is not evaluated."""
        output_df = df.select(*self.schema.names).to(self.schema)
        write_once(
            self.spark,
            self.batch_path(batch),
            output_df.write.partitionBy(*partition_by).parquet,
        )

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the given batch, or all batches by default."""
        return read_folders(
            self.spark,
            self.schema,
            [self.path if batch is None else self.batch_path(batch)],
        )


class SplitTable:
    """Sibling tables that share a schema, are written in a single pass and always contain the same batches.

    The ``table_name`` column routes each row to ``<root>/<name>``. A batch is first committed atomically to
    ``<root>/_split`` and then renamed into each table. After a crash, the writer completes any pending renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        table_names: Sequence[str],
    ):
        self.spark = spark
        self.parts = {
            name: AppendTable(spark, f"{root}/{name}", schema) for name in table_names
        }
        self._whole = AppendTable(
            spark, f"{root}/_split", build_schema(schema, table_name=STRING)
        )

    def next_batch(self) -> int:
        """Complete any interrupted batch and return the next batch ID. The writer should call this before reading."""
        batch = self._whole.next_batch()
        self._hand_out(batch - 1)
        return batch

    def write(self, df: DataFrame, batch: int) -> None:
        """Commit ``df`` as the given batch of every table, unless that batch is already committed.

        Each task keeps one file open per table. Otherwise it would have to buffer all its rows to sort them by table.
        """
        # Spark falls back to sorting as soon as the limit is reached, so set it to the table count plus one.
        with setting(df.sparkSession, _OPEN_FILES_SETTING, str(len(self.parts) + 1)):
            self._whole.write(df, batch, partition_by=["table_name"])
        self._hand_out(batch)

    def read(self) -> DataFrame:
        """Union all tables, tagging each row with its source ``table_name``. An interrupted batch is excluded."""
        last_batch = self._whole.next_batch() - 1
        dfs = [
            table.read().withColumn("table_name", F.lit(name))
            for name, table in self.parts.items()
        ]
        if self._shares(last_batch):
            dfs = [
                df.filter(~F.input_file_name().rlike(f"/batch={last_batch}/[^/]+$"))
                for df in dfs
            ]
        return reduce(lambda left, right: left.unionByName(right), dfs)

    def _shares(self, batch: int) -> dict[str, Folder]:
        """Return the batch's staged directories that have not been moved yet, keyed by table name."""
        staged_dirs = {
            name: Folder(
                self.spark, f"{self._whole.batch_path(batch)}/table_name={name}"
            )
            for name in self.parts
        }
        return {
            name: staged_dir
            for name, staged_dir in staged_dirs.items()
            if staged_dir.exists()
        }

    def _hand_out(self, batch: int) -> None:
        for name, staged_dir in self._shares(batch).items():
            staged_dir.rename_to(Folder(self.spark, self.parts[name].batch_path(batch)))
