"""Deduplicated BPE encoding: a passage is encoded once, however many documents share it.

Texts are split by content-defined chunking. A rolling hash picks boundaries based only on the bytes just before them,
so a passage yields the same chunks wherever it appears. Chunks shared by several documents are shuffled together and
encoded once. Boundaries can fall inside words, so each one is then patched: a window around it is re-encoded, and
widened until its ids exactly match those of the chunks on both sides.

Adjacent duplicate texts, such as those produced by mixing sources, count as one text: the task that holds them
encodes their chunks once without a shuffle.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagpost.llm.batches import (
    as_bytes,
    flat_values,
    lengths_to_offsets,
    splitmix64,
    split_by_size,
    iter_text_slices,
)
from flagpost.llm.staging import StagedTable, materialize
from flagpost.llm.tokenizing import TOKEN_ID_DTYPE, Codec, broadcast_codec, unpack_ids
from flagpost.operators.layout import Salting, lookup, repartition_if_small
from flagpost.session import setting

# Rolling hash window size. Chunk boundaries are at least two windows from each other and from either end of the text.
WINDOW_BYTES = 32

# Maximum size of the shared-chunk Bloom filter, in 64-bit words (16 MB).
MAX_FILTER_WORDS = 1 << 21
_FILTER_SHIFTS = (0, 6, 12, 18)

# Token ids and decoded text are several times the size of the input, so tasks process it in small slices.
_SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Chunks = list[bytes]


def _slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield small batch slices, releasing unused memory after each so that the worker does not stay at peak usage."""
    for text_slice in iter_text_slices(batches, _SLICE_BYTES):
        yield text_slice
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def split_into_chunks(texts: pa.Array, chunk_bytes: int) -> list[Chunks]:
    """Split each text at character boundaries into UTF-8 chunks of about ``chunk_bytes``, using a gear hash."""
    data, offsets = flat_values(texts)
    rolling_hashes = (
        splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32).take(data)
    )
    for step in range(WINDOW_BYTES.bit_length() - 1):
        shift = 1 << step
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    boundaries = np.flatnonzero(rolling_hashes < 2**32 // chunk_bytes)
    end_indices = np.searchsorted(offsets, boundaries, "right")
    margin = np.minimum(
        boundaries - offsets[end_indices - 1], offsets[end_indices] - boundaries
    )
    boundaries = boundaries[
        (margin >= 2 * WINDOW_BYTES) & (data[boundaries] & 0xC0 != 0x80)
    ]
    boundaries = boundaries[np.diff(boundaries, prepend=0) >= 2 * WINDOW_BYTES]

    buffer = data.tobytes()
    chunks = [
        buffer[start:end]
        for start, end in pairwise(
            np.sort(np.concatenate([offsets, boundaries])).tolist()
        )
    ]
    chunk_offsets = np.arange(len(offsets)) + np.searchsorted(boundaries, offsets)
    return [chunks[start:end] for start, end in pairwise(chunk_offsets.tolist())]


class _Patch(NamedTuple):
    """Packed ``ids`` that replace ``before`` bytes of packed ids left of a boundary and ``after`` bytes right of it."""

    before: int
    ids: bytes
    after: int


def _find_boundary_patches(
    chunk_pairs: set[tuple[bytes, bytes]], cache: dict[bytes, bytes], codec: Codec
) -> dict[tuple, _Patch | None]:
    """Return the patch for each pair of adjacent chunks, or ``None`` if no window within their inner halves matches."""
    patches = dict.fromkeys(chunk_pairs)
    window_words = 2
    pending = list(patches)
    while pending:
        # A window ends at a single space. That is symmetric, so one pattern works in both directions.
        match_window = re.compile(rb"(?s)(?>.*?\S(?= \S)){%d}" % window_words).match
        candidates, texts = [], []
        for left, right in pending:
            left_match = match_window(left[: len(left) // 2 : -1])
            right_match = match_window(right, 0, len(right) // 2)
            if left_match and right_match:
                tail = left[-left_match.end() - 1 :]
                head = right[: right_match.end()]
                candidates.append((left, right))
                texts += [tail, head, tail + head]
        ids = codec.encode_bytes(texts)
        pending = []
        window_words = 2 * window_words
        for (left, right), tail, head, window in zip(
            candidates, ids[0::3], ids[1::3], ids[2::3]
        ):
            left_aligned = (
                cache[left].endswith(tail)
                and window[: TOKEN_ID_DTYPE.itemsize] == tail[: TOKEN_ID_DTYPE.itemsize]
            )
            right_aligned = (
                cache[right].startswith(head)
                and window[-TOKEN_ID_DTYPE.itemsize :]
                == head[-TOKEN_ID_DTYPE.itemsize :]
            )
            if left_aligned and right_aligned:
                patches[left, right] = _Patch(len(tail), window, len(head))
            else:
                pending.append((left, right))
    return patches


def _merge_unpatched_chunks(
    chunks: Chunks, patches: dict[tuple, _Patch | None]
) -> Chunks:
    """Merge adjacent chunks whose boundary has no patch."""
    boundaries = [
        index for index, pair in enumerate(pairwise(chunks), 1) if patches[pair]
    ]
    return [
        b"".join(chunks[start:end])
        for start, end in pairwise([0, *boundaries, len(chunks)])
    ]


def _apply_patches(
    chunks: Chunks, cache: dict[bytes, bytes], patches: dict[tuple, _Patch]
) -> bytes:
    parts, start = [], 0
    for pair in pairwise(chunks):
        ids, patch = cache[pair[0]], patches[pair]
        parts += [ids[start : len(ids) - patch.before], patch.ids]
        start = patch.after
    return b"".join([*parts, cache[chunks[-1]][start:]])


def encode_chunked(
    texts: list[Chunks], cache: dict[bytes, bytes], codec: Codec
) -> list[bytes]:
    """Return the packed token ids of each full text. Chunks whose ids are in ``cache`` are not re-encoded."""
    cache, patches = dict(cache), {}
    while True:
        uncached = list({chunk for chunks in texts for chunk in chunks} - cache.keys())
        cache.update(zip(uncached, codec.encode_bytes(uncached)))
        new_patches = _find_boundary_patches(
            {pair for chunks in texts for pair in pairwise(chunks)} - patches.keys(),
            cache,
            codec,
        )
        patches |= new_patches
        if all(new_patches.values()):
            return [_apply_patches(chunks, cache, patches) for chunks in texts]
        texts = [_merge_unpatched_chunks(chunks, patches) for chunks in texts]


def _hash_chunks(chunks: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64)


def _build_shared_chunk_filter(
    texts_df: DataFrame, chunk_bytes: int
) -> Callable[[list[Chunks]], list[Chunks]]:
    """Build an executor-side function that selects the chunks of each text that may also occur in another text.

    It uses a Bloom filter of bounded size. A false positive only causes a chunk to be shuffled unnecessarily.
    """

    def hash_chunks(batches):
        for _, texts in _slices(batches):
            chunked = split_into_chunks(texts.unique(), chunk_bytes)
            chunks = (chunk for chunks in chunked for chunk in set(chunks) if chunk)
            yield pa.record_batch({"hash": _hash_chunks(chunks).view(np.int64)})

    duplicates = StagedTable(
        texts_df.mapInArrow(hash_chunks, "hash long")
        .groupBy("hash")
        .count()
        .filter("count > 1")
    )
    num_words = min(duplicates.rows.count() + 1, MAX_FILTER_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    word_index = (F.shiftrightunsigned("hash", 24) % num_words).alias("word")
    bitmasks = (
        duplicates.rows.groupBy(word_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("marks"))
        .toArrow()
    )
    duplicates.discard()
    bitset = np.zeros(num_words, np.int64)
    bitset[bitmasks["word"].to_numpy()] = bitmasks["marks"].to_numpy()
    bloom = texts_df.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))

    def select_shared(texts: list[Chunks]) -> list[Chunks]:
        hashes = _hash_chunks(chunk for chunks in texts for chunk in chunks)
        filter_words = bloom.value[(hashes >> 24) % num_words]
        hits = np.all(
            [filter_words >> (hashes >> shift & 63) & 1 for shift in _FILTER_SHIFTS],
            axis=0,
        ).tolist()
        offsets = lengths_to_offsets([len(chunks) for chunks in texts]).tolist()
        return [
            list(compress(chunks, hits[start:end]))
            for chunks, (start, end) in zip(texts, pairwise(offsets))
        ]

    return select_shared


def _encode_shared_chunks(
    texts_df: DataFrame,
    chunk_bytes: int,
    select_shared: Callable,
    get_codec: Callable[[], Codec],
) -> DataFrame:
    """Encode each shared chunk once, and collect the ``(digest, ids)`` pairs for each text ``key`` in ``reusable``."""

    def extract_occurrences(batches):
        for batch, texts in _slices(batches):
            shared = dict(
                zip(
                    batch["key"].to_pylist(),
                    select_shared(split_into_chunks(texts, chunk_bytes)),
                )
            ).items()
            if rows := [
                (key, xxhash.xxh3_128_digest(chunk), chunk)
                for key, chunks in shared
                for chunk in chunks
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*rows))), ["key", "digest", "text"]
                )

    def encode_chunks(batches):
        for batch, texts in _slices(batches):
            yield pa.record_batch(
                {"digest": batch["digest"], "ids": get_codec().encode(texts)}
            )

    occurrences = StagedTable(
        texts_df.mapInArrow(extract_occurrences, "key long, digest binary, text binary")
    )
    encoded_df = (
        occurrences.rows.select("digest", "text")
        .distinct()
        .mapInArrow(encode_chunks, "digest binary, ids binary")
    )
    joined_df = lookup(
        occurrences.rows.select("key", "digest").distinct(), encoded_df, ["digest"]
    )
    reusable_df = materialize(
        joined_df.groupBy("key").agg(
            F.collect_list(F.struct("digest", "ids")).alias("reusable")
        )
    )
    occurrences.discard()
    return reusable_df


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = 512,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text``, returning its ``doc_id``, token ``ids`` and number of ``reused_chunks``.

    The ids match the output of the ``tokenizers`` library without special tokens, truncation or padding. If
    ``decode`` is set, a ``decoded`` column holds the text decoded from the ids. Documents with no shared chunks are
    encoded in the task that reads them; the rest are shuffled and joined with the ids of their chunks.
    ``reused_chunks`` counts the chunks supplied by that join, so unlike the ids it depends on the data layout.

    A null text is treated as empty and has no token ids. Duplicate rows and rows with a null ``doc_id`` are encoded
    normally, extra columns are ignored, and empty input produces empty output.
    """
    get_codec = broadcast_codec(documents.sparkSession, tokenizer_path)
    texts_df = repartition_if_small(
        documents.select("doc_id", F.col("text").cast("string"))
    ).withColumn("key", F.xxhash64("text"))
    # Limit the batch size: the executor and its Python worker each hold several copies of the batch they exchange.
    with setting(documents.sparkSession, _BATCH_BYTES_SETTING, str(4 * _SLICE_BYTES)):
        select_shared = _build_shared_chunk_filter(texts_df.select("text"), chunk_bytes)
        reusable_df = _encode_shared_chunks(
            texts_df, chunk_bytes, select_shared, get_codec
        )

    def encode_batch(
        batch: pa.RecordBatch, chunked: list[Chunks], cache: dict[bytes, bytes]
    ) -> pa.RecordBatch:
        ids = unpack_ids(
            pa.array(encode_chunked(chunked, cache, get_codec()), pa.binary())
        )
        reused_counts = pa.array(
            [sum(chunk in cache for chunk in chunks) for chunks in chunked], pa.int32()
        )
        columns = {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "reused_chunks": reused_counts,
        }
        return pa.record_batch(
            columns | ({"decoded": get_codec().decode(ids)} if decode else {})
        )

    def filter_documents(
        batches: Iterator[pa.RecordBatch], has_shared: bool
    ) -> Iterator[tuple[pa.RecordBatch, list[Chunks]]]:
        for batch, texts in _slices(batches):
            chunked = split_into_chunks(texts, chunk_bytes)
            mask = [bool(chunks) == has_shared for chunks in select_shared(chunked)]
            if any(mask):
                yield batch.filter(pa.array(mask)), list(compress(chunked, mask))

    def encode_without_reuse(batches):
        return (
            encode_batch(batch, chunked, {})
            for batch, chunked in filter_documents(batches, has_shared=False)
        )

    def encode_with_reuse(batches):
        for batch, texts in _slices(batches):
            ids_by_digest = dict(
                zip(*map(as_bytes, batch["reusable"].flatten().flatten()))
            )
            chunked = split_into_chunks(texts, chunk_bytes)
            digests = (
                (chunk, xxhash.xxh3_128_digest(chunk))
                for chunks in chunked
                for chunk in chunks
            )
            yield encode_batch(
                batch,
                chunked,
                {
                    chunk: ids_by_digest[digest]
                    for chunk, digest in digests
                    if digest in ids_by_digest
                },
            )

    schema = f"doc_id {texts_df.dtypes[0][1]}, ids array<int>, reused_chunks int" + (
        ", decoded string" if decode else ""
    )
    overlapping_df = texts_df.mapInArrow(
        lambda batches: (
            batch for batch, _ in filter_documents(batches, has_shared=True)
        ),
        texts_df.schema,
    )
    salting = Salting.measure(texts_df, ["key"])
    # A broadcast join would run both Python steps in one task, leaving two workers per core, each with a tokenizer.
    joined_df = salting.join(
        salting.scatter(overlapping_df).hint("merge"), reusable_df, "left"
    )
    return texts_df.mapInArrow(encode_without_reuse, schema).union(
        joined_df.mapInArrow(encode_with_reuse, schema)
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``(doc_id, decoded)``. Null ``ids`` decode to an empty string."""
    get_codec = broadcast_codec(encoded.sparkSession, tokenizer_path)

    def decode(batches):
        for batch in batches:
            for span in split_by_size(
                pc.list_value_length(batch["ids"]).to_numpy() + 1, 1 << 20
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][span],
                        "decoded": get_codec().decode(batch["ids"][span]),
                    }
                )

    ids_df = encoded.select(
        "doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    )
    return ids_df.mapInArrow(decode, f"doc_id {ids_df.dtypes[0][1]}, decoded string")
