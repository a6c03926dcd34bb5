"""Storage for a corpus as a single stream of token ids, with random access to every token.

``<path>/tokens`` holds the files (see :mod:`flagpost.llm.addressable_codes`), and the Parquet table
``<path>/manifest`` records each file's start offset in the stream. Tasks access the files through Arrow filesystems.
Each task attempt writes to unique file names, and the manifest lists only files from attempts that Spark committed,
so a failed or retried task at worst leaves orphan files that are never read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.llm.addressable_codes import TokenFile, encode_file
from flagpost.llm.batches import (
    to_binary_array,
    flat_values,
    coalesce_batches,
    split_by_size,
    iter_text_slices,
)
from flagpost.llm.staging import (
    StagedTable,
    sort_globally,
    shuffle_partition_count,
    compute_partition_offsets,
)
from flagpost.llm.tokenizing import TOKEN_ID_DTYPE, broadcast_codec, unpack_ids
from flagpost.operators.layout import lookup
from flagpost.sources.store import Folder, resolve_arrow_filesystem

# A file is closed once it has this many tokens. Documents are never split across files.
FILE_TOKENS = 1 << 22

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"


class TokenStream:
    """Reader and writer for the token files under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, path).url()

    def manifest(self) -> DataFrame:
        """Return one row per ``file``, with its ``start`` offset in the stream, ``n_tokens`` and ``n_documents``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def write(
        self,
        documents: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        file_tokens: int = FILE_TOKENS,
    ) -> None:
        """Tokenize each ``text`` in full, append ``end_id``, and write in ascending order of the integer ``doc_id``.

        The path must not exist. Null text is treated as empty and produces only ``end_id``. Null ids sort last, and
        rows with duplicate ids are all written, ordered by text hash. Extra columns are ignored, and empty input
        produces an empty manifest.
        """
        if Folder(self.spark, self.path).exists():
            raise FileExistsError(self.path)
        get_codec = broadcast_codec(self.spark, tokenizer_path)
        url = f"{self.path}/tokens"
        end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in iter_text_slices(
                batches, min(file_tokens, FILE_TOKENS // 2)
            ):
                ids = pc.binary_join_element_wise(
                    get_codec().encode(texts), end_bytes, b""
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task, (fs, folder), token_offset = (
                TaskContext.get(),
                resolve_arrow_filesystem(url),
                0,
            )
            for file_index, batch in enumerate(
                coalesce_batches(encode(batches), file_tokens * TOKEN_ID_DTYPE.itemsize)
            ):
                file_name = f"part-{task.partitionId():06d}-{file_index:05d}-{task.taskAttemptId()}.dac"
                tokens, offsets = flat_values(batch["ids"], TOKEN_ID_DTYPE)
                with fs.open_output_stream(f"{folder}/{file_name}") as sink:
                    sink.write(encode_file(batch["doc_id"], offsets, tokens))
                entry = {
                    "file": file_name,
                    "start": token_offset,
                    "n_tokens": len(tokens),
                    "n_documents": len(batch),
                }
                yield pa.RecordBatch.from_pylist([entry | {"part": task.partitionId()}])
                token_offset += len(tokens)

        Folder(self.spark, url).create()
        texts_df = documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        sorted_df = sort_globally(
            texts_df, F.asc_nulls_last("doc_id"), F.xxhash64("text")
        )
        entries = StagedTable(
            sorted_df.mapInArrow(write_files, f"{_MANIFEST_SCHEMA}, part long")
        )
        partition_offset, _ = compute_partition_offsets(
            entries.rows, F.col("part"), F.col("n_tokens")
        )
        entries.rows.withColumn("start", partition_offset + F.col("start")).drop(
            "part"
        ).write.parquet(f"{self.path}/manifest")
        entries.discard()

    def documents(self, packed: bool = False) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids`` from the files.

        The ids are returned as an array or, if ``packed``, as one binary value of little-endian uint32 values.
        """
        url = f"{self.path}/tokens"

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = resolve_arrow_filesystem(url)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{folder}/{entry['file']}") as source:
                    file = TokenFile(source)
                    doc_ids, offsets = file.documents()
                    for span in split_by_size(np.diff(offsets), 1 << 20):
                        bounds = offsets[span.start : span.stop + 1]
                        ids = to_binary_array(
                            file.tokens(int(bounds[0]), int(bounds[-1])).astype(
                                TOKEN_ID_DTYPE, copy=False
                            ),
                            bounds - bounds[0],
                        )
                        metadata = {
                            "doc_id": doc_ids[span],
                            "start": bounds[:-1] + entry["start"],
                            "n_tokens": np.diff(bounds),
                        }
                        yield pa.record_batch(
                            metadata | {"ids": ids if packed else unpack_ids(ids)}
                        )

        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return (
            self.manifest()
            .repartitionByRange(shuffle_partition_count(self.spark), "start")
            .mapInArrow(read_files, schema)
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each ``position`` in the stream. Null and out-of-range positions are dropped."""
        url = f"{self.path}/tokens"

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = resolve_arrow_filesystem(url)
            for batch in batches:
                for file_name in batch["file"].unique():
                    requests = batch.filter(pc.equal(batch["file"], file_name))
                    with fs.open_input_file(f"{folder}/{file_name}") as source:
                        tokens = TokenFile(source).take(
                            pc.subtract(
                                requests["position"], requests["start"]
                            ).to_numpy()
                        )
                    yield pa.record_batch(
                        {
                            "position": requests["position"],
                            "token": pa.array(tokens, pa.int64()),
                        }
                    )

        range_buckets = F.expr(
            f"sequence(start div {FILE_TOKENS}, (start + n_tokens - 1) div {FILE_TOKENS})"
        )
        requests_df = positions.selectExpr(
            "bigint(position) AS position", f"position div {FILE_TOKENS} AS stretch"
        )
        candidates_df = lookup(
            requests_df,
            self.manifest().withColumn("stretch", F.explode(range_buckets)),
            ["stretch"],
        )
        matched_df = candidates_df.filter(
            "position >= start AND position < start + n_tokens"
        ).select("position", "file", "start")
        return matched_df.sortWithinPartitions("position").mapInArrow(
            read_tokens, "position long, token long"
        )
