"""Shingling, MinHash signatures, and candidate pair generation from sorted signatures."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagpost.llm.batches import Words, lengths_to_offsets, splitmix64, is_run_start

LABEL = np.dtype("<u2")


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def links(self, intersection_size, size_a, size_b):
        """Return whether two sets meet the Jaccard threshold, using integer arithmetic. Accepts arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * ratio.denominator
            >= (size_a + size_b - intersection_size) * ratio.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

        Texts are ASCII-lowercased. A text shorter than one shingle yields a single shingle of all its words.
        """
        words = Words.of(pc.ascii_lower(texts))
        hashes = shingles = words.hashes()
        remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(len(hashes))
        for shift in range(1, self.shingle_words):
            shingles = np.where(
                remaining > shift,
                splitmix64(shingles) + np.roll(hashes, -shift),
                shingles,
            )
        is_complete = remaining >= np.repeat(
            np.minimum(words.counts, self.shingle_words), words.counts
        )
        shingles = shingles[is_complete]
        offsets = lengths_to_offsets(is_complete)[words.offsets]
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = is_run_start(shingles)
        is_first[offsets[offsets < len(shingles)]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest (Bawa, Condie and Ganesan, WWW 2005): ``trees`` sort orders, each on ``depth`` MinHash labels.

    A region is a run of keys with a common prefix. The prefix is extended until at most ``leaf`` keys share it. The
    minimum depth is chosen so that a matching pair shares no region in any tree with probability at most ``miss``.
    """

    trees: int = 32
    depth: int = 10
    leaf: int = 8
    miss: float = 1e-6

    @property
    def labels(self) -> int:
        return self.trees * self.depth

    def least_depth(self, threshold: float) -> int:
        depths = range(1, self.depth + 1)
        return max(
            (
                depth
                for depth in depths
                if (1 - threshold**depth) ** self.trees <= self.miss
            ),
            default=1,
        )

    def most_differing_bits(self, threshold: float) -> int:
        """Return the sketch Hamming distance that a matching pair exceeds with probability far below ``miss``."""
        mismatch_prob = (1 - threshold) / 2
        tail_prob = 0.0
        n_bits = self.labels
        for distance in range(n_bits if mismatch_prob else 0, 0, -1):
            log_comb = math.log(math.comb(n_bits, distance))
            tail_prob += math.exp(
                log_comb
                + distance * math.log(mismatch_prob)
                + (n_bits - distance) * math.log1p(-mismatch_prob)
            )
            if tail_prob > self.miss / 100:
                return distance
        return 0

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one key per set and tree: the tree index followed by its labels. An empty set's labels are all 0."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = (splitmix64(shingles) >> 32).astype(np.uint32) | 1
        starts = offsets[non_empty]
        min_hashes = np.zeros((self.labels, len(offsets) - 1), np.uint32)
        permuted = np.empty_like(values)
        for row, factor in zip(
            min_hashes,
            splitmix64(np.arange(1, self.labels + 1, dtype=np.uint64)).astype(np.uint32)
            | 1,
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
        keys = np.empty((len(offsets) - 1, self.trees, 1 + self.depth), LABEL)
        keys[:, :, 0] = np.arange(self.trees)
        keys[:, :, 1:] = (splitmix64(min_hashes.T.astype(np.uint64)) >> 48).reshape(
            -1, self.trees, self.depth
        )
        return keys

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Pack the lowest bit of every label into rows of 64-bit words."""
        bits = (
            (signatures[:, :, 1:] & 1)
            .astype(np.uint8)
            .reshape(len(signatures), self.labels)
        )
        return np.packbits(np.pad(bits, ((0, 0), (0, -self.labels % 64))), axis=1).view(
            np.int64
        )

    def neighbours(
        self, keys: np.ndarray, least_depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate pairs in a chunk of sorted keys as two index arrays and a dense-region mask.

        All members of a leaf are paired. A region is dense if it exceeds the leaf size at the minimum depth; each of
        its members is then also paired with the neighbour that shares its longest prefix. A region at either chunk
        boundary may continue in another task, so it also counts as dense, and the boundary key is paired with itself.
        """
        n_keys = len(keys)
        prefix_len = (
            np.cumprod(keys[1:] == keys[:-1], axis=1, dtype=np.int8).sum(axis=1) - 1
        )
        prefix_len_by_gap = [prefix_len]
        for gap in range(1, self.leaf):
            prefix_len_by_gap.append(
                np.minimum(prefix_len_by_gap[-1][:-1], prefix_len[gap:])
            )
        overflow = prefix_len_by_gap.pop()
        overflow_depth = np.full(n_keys, -1)
        for offset in range(self.leaf + 1):
            window = overflow_depth[offset : offset + len(overflow)]
            np.maximum(window, overflow, out=window)
        depth = np.maximum(overflow_depth + 1, least_depth)

        region = lengths_to_offsets(prefix_len < least_depth)
        is_dense = (depth > least_depth) | (region == 0) | (region == region[-1])
        padded = np.pad(prefix_len, 1, constant_values=-1)
        is_longest = (prefix_len >= least_depth) & (
            prefix_len >= np.minimum(padded[:-2], padded[2:])
        )
        left_indices = [np.array([0, n_keys - 1])]
        right_indices = [np.array([0, n_keys - 1])]
        for gap, gap_prefix_len in enumerate(prefix_len_by_gap, 1):
            paired = np.flatnonzero(
                (gap_prefix_len >= depth[gap:]) | (is_longest if gap == 1 else False)
            )
            left_indices.append(paired)
            right_indices.append(paired + gap)
        return (
            np.concatenate(left_indices),
            np.concatenate(right_indices),
            is_dense[np.concatenate(left_indices)],
        )
