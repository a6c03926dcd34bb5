"""The token file format: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Level 0 stores the lowest bits of every id, and each later level stores the next bits of the ids that need them. A
level's bitmap flags the ids that continue, and the rank of a set bit (the number of set bits before it) is that id's
index in the next level. A rank directory gives random access to any token with a few small reads and without
decoding its neighbours.

All numbers are little-endian::

    magic        8 bytes
    counts       2 x int64: number of documents, number of levels
    levels       2 x int64 each: bits per chunk, number of chunks
    doc_ids      int64 each, then a null mask of one byte each (1 where the id is null)
    offsets      int64 each: the start offset of each document's tokens, then the end offset of the last document
    each level   its chunks, lowest bits first; then, on all but the last level, its bitmap and the uint32 rank at
                 every 512th chunk
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from flagpost.llm.batches import lengths_to_offsets

MAGIC = b"FLAGDAC1"

# Chunk width of each level. Each divides 8, and together they cover any 32-bit id.
CHUNK_BITS = (8, 4, 4, 8, 8)

RANK_STEP = 512

# Reads that start at most this many bytes apart are coalesced into one.
READ_GAP = 4096

_LONG, _RANK = np.dtype("<i8"), np.dtype("<u4")


def _pack(values: np.ndarray, bits: int) -> bytes:
    per_byte = 8 // bits
    packed = np.zeros(-(-len(values) // per_byte), np.uint8)
    for slot in range(per_byte):
        column = values[slot::per_byte]
        packed[: len(column)] |= column << (slot * bits)
    return packed.tobytes()


def encode_file(doc_ids: pa.Array, offsets: np.ndarray, tokens: np.ndarray) -> bytes:
    """Serialize documents as a token file. ``offsets`` delimits each document's unsigned 32-bit ``tokens``."""
    levels, sections = [], []
    for bits in CHUNK_BITS:
        levels += [bits, len(tokens)]
        sections.append(_pack(tokens.astype(np.uint8) & (1 << bits) - 1, bits))
        tokens = tokens >> bits
        has_more_bits = tokens > 0
        if not has_more_bits.any():
            break
        bitmap = np.packbits(has_more_bits, bitorder="little")
        ranks = lengths_to_offsets(np.bitwise_count(bitmap))[:: RANK_STEP // 8][
            : len(tokens) // RANK_STEP + 1
        ]
        sections += [bitmap.tobytes(), ranks.astype(_RANK).tobytes()]
        tokens = tokens.compress(has_more_bits)
    header = np.concatenate(
        [[len(doc_ids), len(levels) // 2], levels, doc_ids.fill_null(0)]
    ).astype(_LONG)
    null_mask = np.asarray(doc_ids.is_null())
    return b"".join(
        [
            MAGIC,
            header.tobytes(),
            null_mask.tobytes(),
            offsets.astype(_LONG).tobytes(),
            *sections,
        ]
    )


@dataclass(frozen=True)
class _LevelLayout:
    """A level's chunk width and the byte offsets of its three sections."""

    bits: int
    chunks: int
    bitmap: int
    ranks: int


class TokenFile:
    """A lazy token file reader. Only the header is read until tokens are requested."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        if source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("this is not a token file")
        self._documents, num_levels = self._read(len(MAGIC), 2, _LONG).tolist()
        level_sizes = (
            self._read(len(MAGIC) + 16, 2 * num_levels, _LONG).reshape(-1, 2).tolist()
        )
        self._length = level_sizes[0][1]
        self._directory = len(MAGIC) + 16 * (num_levels + 1)
        self._levels, start = [], self._directory + 17 * self._documents + 8
        for bits, num_chunks in level_sizes:
            bitmap_start = start + (num_chunks * bits + 7) // 8
            self._levels.append(
                _LevelLayout(
                    bits, start, bitmap_start, bitmap_start + (num_chunks + 7) // 8
                )
            )
            start = self._levels[-1].ranks + _RANK.itemsize * (
                num_chunks // RANK_STEP + 1
            )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.take([position])[0])

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and the offsets that delimit their tokens."""
        null_mask = self._read(
            self._directory + 8 * self._documents, self._documents, np.dtype(bool)
        )
        doc_ids = pa.array(
            self._read(self._directory, self._documents, _LONG), mask=null_mask
        )
        return doc_ids, self._read(
            self._directory + 9 * self._documents, self._documents + 1, _LONG
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``. The cost scales with the range, not the file size."""
        if not 0 <= start <= stop <= self._length:
            raise IndexError(f"the file has {self._length} tokens")
        return self._from_level(0, start, stop - start)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the token ids at ``positions``, which may be unsorted. Nearby reads are coalesced."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= self._length)).any():
            raise IndexError(f"the file has {self._length} tokens")
        return self._at_level(0, indices).astype(np.uint32)

    def _at_level(self, depth: int, indices: np.ndarray) -> np.ndarray:
        level = self._levels[depth]
        starts, shifts = np.divmod(indices * level.bits, 8)
        values = (
            self._gather(level.chunks + starts, 1)[:, 0] >> shifts
            & (1 << level.bits) - 1
        )
        if len(indices) and depth + 1 < len(self._levels):
            (blocks, offsets), width = np.divmod(indices, RANK_STEP), RANK_STEP // 8
            flags = np.unpackbits(
                self._gather(level.bitmap + width * blocks, width),
                axis=1,
                bitorder="little",
            )
            continued = np.flatnonzero(flags[np.arange(len(indices)), offsets])
            ranks = self._gather(
                level.ranks + _RANK.itemsize * blocks[continued], _RANK.itemsize
            ).view(_RANK)[:, 0]
            local_ranks = np.count_nonzero(
                flags[continued] & (np.arange(RANK_STEP) < offsets[continued, None]),
                axis=1,
            )
            values[continued] |= (
                self._at_level(depth + 1, ranks + local_ranks) << level.bits
            )
        return values

    def _gather(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Read a row of ``width`` bytes at each offset in ``starts``, zero-padded past the end of the file."""
        unique_starts, inverse = np.unique(starts, return_inverse=True)
        rows = np.empty((len(unique_starts), width), np.uint8)
        read_boundaries = np.flatnonzero(
            np.diff(unique_starts, prepend=-READ_GAP - 1) > READ_GAP
        )
        for first, end in pairwise([*read_boundaries, len(unique_starts)]):
            offsets = unique_starts[first:end] - unique_starts[first]
            size = int(offsets[-1]) + width
            data = self._source.read_at(size, int(unique_starts[first])).ljust(
                size, b"\0"
            )
            rows[first:end] = np.frombuffer(data, np.uint8)[
                offsets[:, None] + np.arange(width)
            ]
        return rows[inverse]

    def _from_level(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._unpack(level.chunks, level.bits, start, count).astype(np.uint32)
        if count and depth + 1 < len(self._levels):
            block, offset = divmod(start, RANK_STEP)
            flags = self._unpack(level.bitmap, 1, start - offset, offset + count).view(
                bool
            )
            rank = int(
                self._read(level.ranks + _RANK.itemsize * block, 1, _RANK)[0]
            ) + int(flags[:offset].sum())
            continued = np.flatnonzero(flags[offset:])
            values[continued] |= (
                self._from_level(depth + 1, rank, len(continued)) << level.bits
            )
        return values

    def _unpack(
        self, section_start: int, bits: int, start: int, count: int
    ) -> np.ndarray:
        per_byte = 8 // bits
        first_byte, skipped = divmod(start, per_byte)
        packed = self._read(
            section_start + first_byte,
            -(-(skipped + count) // per_byte),
            np.dtype(np.uint8),
        )
        columns = [
            packed >> (slot * bits) & (1 << bits) - 1 for slot in range(per_byte)
        ]
        return np.stack(columns, axis=1).ravel()[skipped : skipped + count]

    def _read(self, start: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, start), dtype, count
        )
