"""Executor-side helpers for Arrow batches of text: slicing by size, splitting into words and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of any characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Intermediate arrays take tens of times as much memory as the input text.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element in the runs delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each run. An empty run sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sanitize_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return one array of valid UTF-8, replacing nulls with empty strings and invalid sequences with U+FFFD."""
    # Copy sliced arrays. After the cast their offsets would not start at 0, which Arrow's ASCII kernels assume.
    texts = (
        texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray)
        else pa.concat_arrays([texts])
    )
    texts = texts.cast(pa.large_string()).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in as_bytes(texts)],
            pa.large_string(),
        )
    return texts


def as_bytes(strings: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def flat_values(strings: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the data of a string or binary array as a flat ``dtype`` array, with each element's offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per run of values. The inverse of :func:`flat_values`."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices with a total size of about ``limit``. A slice exceeds it by at most its last row."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_spans(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``limit`` bytes each. Individual texts are never split."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield batch slices of about ``limit`` bytes of ``text``, each with its texts from :func:`sanitize_texts`."""
    for batch in batches:
        for span in text_spans(batch["text"], limit):
            yield batch[span], sanitize_texts(batch["text"][span])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``limit`` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


@dataclass(frozen=True)
class Words:
    """Texts as dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        # Leading or trailing whitespace produces an empty string.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in order."""
        return hash_strings(self.vocabulary)[self.codes]
