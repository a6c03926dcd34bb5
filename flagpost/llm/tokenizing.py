"""Tokenization in Spark tasks using a ``tokenizers`` file. Token ids are packed as little-endian 32-bit integers."""

import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flagpost.llm.batches import (
    Words,
    as_bytes,
    to_binary_array,
    flat_values,
    hash_strings,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# A Python worker clears its cache of encoded words once it exceeds roughly this size.
REMEMBERED_BYTES = 32 << 20

# Words are encoded in batches of up to this size, delimited by a marker that rarely occurs in text.
_WORDS_PER_CALL = 256
_MARKER = "\x02"

_PROBE_WORDS = ("word", "It's", "42", "?!", "'s", "\u0301e", "中")
_PROBE_SEPARATORS = (" ", "\t", "\n", "\v", "\f", "\r", " \n ")


def default_tokenizer() -> str:
    """Return the path of the lowercasing BPE tokenizer with end-of-word markers in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def unpack_ids(ids: pa.Array) -> pa.Array:
    """Convert packed token ids to lists of integers."""
    values, offsets = flat_values(ids, TOKEN_ID_DTYPE)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


class _BinaryBuffer:
    """An append-only buffer of binary values. An Arrow array would require a full copy on every append."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(4)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, strings: pa.Array) -> None:
        values, offsets = flat_values(strings)
        self._offsets += (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        self._data += values.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class _WordCache:
    """A cache of packed token ids, keyed by word hash. A dict would use four times the memory."""

    def __init__(self):
        self._words = _BinaryBuffer()
        self._ids = _BinaryBuffer()
        for buffer in (self._words, self._ids):
            buffer.extend(pa.array([b""]))
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes for part in (self._words, self._ids, self._hashes, self._places)
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of distinct ``words``, calling ``encode`` only for cache misses."""
        hashes = hash_strings(words)
        slots = np.searchsorted(self._hashes, hashes)
        indices = self._places[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(indices), words.cast(pa.large_binary()))
        )
        if len(misses):
            misses = misses[np.argsort(hashes[misses])]
            indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids.extend(encode(words.take(misses)))
            self._words.extend(words.take(misses))
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], indices[misses])
        return self._ids.take(indices)


class Codec:
    """Encodes and decodes like the ``tokenizers`` library, without added special tokens, truncation or padding.

    If the tokenizer drops whitespace and tokenizes words independently, each distinct word is encoded only once.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._ids(_MARKER)
        self._memo = _WordCache()
        self._by_word = self._keeps_words_apart()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _keeps_words_apart(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS)
        return (
            len(self._mark) == 1
            and all(token.split() == [token] for token in added_tokens)
            and all(
                self._ids(left + sep + right) == self._ids(left) + self._ids(right)
                for left, sep, right in probes
            )
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [np.array(self._ids(text), TOKEN_ID_DTYPE).tobytes() for text in texts],
            pa.binary(),
        )

    def _encode_together(self, words: list[str]) -> pa.Array:
        ids = np.array(self._ids(f" {_MARKER} ".join(["", *words, ""])), TOKEN_ID_DTYPE)
        marker_indices = np.flatnonzero(ids == self._mark[0])
        if len(marker_indices) != len(words) + 1:
            return self._encode_each(words)
        return to_binary_array(
            np.delete(ids, marker_indices),
            marker_indices - np.arange(len(marker_indices)),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batches = np.array_split(
            words.to_numpy(zero_copy_only=False), -(-len(words) // _WORDS_PER_CALL)
        )
        return pa.concat_arrays(
            [self._encode_together(batch.tolist()) for batch in batches]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Texts must not be null."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        if self._memo.nbytes > REMEMBERED_BYTES:
            self._memo = _WordCache()
        words = Words.of(texts.cast(pa.large_string()))
        values, offsets = flat_values(
            self._memo.ids_of(words.vocabulary, self._encode_words).take(words.codes)
        )
        return to_binary_array(values, offsets[words.offsets])

    def encode_bytes(self, texts: Sequence[bytes]) -> list[bytes]:
        """Apply :meth:`encode` to UTF-8 byte strings."""
        return as_bytes(
            self.encode(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        max_id = max(self._tokenizer.get_vocab().values())
        return pa.array(
            [self._tokenizer.id_to_token(token_id) for token_id in range(max_id + 1)],
            pa.string(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, including special tokens. Every id must be in the vocabulary."""
        if self._tokenizer.decoder is not None:
            return pa.array(
                self._tokenizer.decode_batch(
                    ids.to_pylist(), skip_special_tokens=False
                ),
                pa.string(),
            )
        # Without a decoder, the library joins the tokens with spaces.
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten())), " "
        )


def broadcast_codec(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Codec]:
    """Broadcast a tokenizer file and return a function that gets the current Python worker's cached :class:`Codec`."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path or default_tokenizer()).read_text("utf-8")}
    )

    def get_codec() -> Codec:
        worker_state = tokenizer_broadcast.value
        if "codec" not in worker_state:
            worker_state["codec"] = Codec(worker_state["definition"])
        return worker_state["codec"]

    return get_codec
