"""Vectorized word tokenization and hashing that avoids creating a Python object per word.

Words are delimited by ASCII whitespace: space (0x20) and tab through carriage return (0x09-0x0D).
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.llm.arrays import lengths_to_offsets, parent_indices, positions

WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Odd multipliers, one for each independent n-gram hash function.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column | str) -> Column:
    """Split a text column into an array of words. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE_PATTERN), "")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 finaliser, a bijection on 64-bit values."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to buckets by their upper 32 bits, preserving sort order."""
    return ((hashes >> 32) * num_buckets >> 32).astype(np.int32)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * _HASH_BASES[0]

    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, tail_counts)
    block_offsets = 8 * positions(tail_counts) + 8
    tail_blocks = (
        blocks[starts[range_ids] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - block_offsets, 8)]
    )
    hashes[long_ranges] += np.add.reduceat(
        splitmix64(tail_blocks ^ splitmix64(block_offsets)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes


class TextBatch:
    """A UTF-8 buffer of newline-terminated texts. Null texts are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        self.texts = [
            text or b"" for text in column.cast(pa.large_binary()).to_pylist()
        ]
        self.data = np.frombuffer(b"\n".join([*self.texts, b""]), np.uint8)
        self.text_bounds = lengths_to_offsets([len(text) + 1 for text in self.texts])

    def count_bytes(self, **byte_sets: bytes) -> dict[str, np.ndarray]:
        """Return per-text occurrence counts for each named set of bytes."""
        histograms = np.zeros((len(self.texts), 256), np.int64)
        for row, text in enumerate(self.texts):
            histograms[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        return {
            name: histograms[:, list(byte_set)].sum(axis=1)
            for name, byte_set in byte_sets.items()
        }


class WordBatch(TextBatch):
    """Flattened words of a batch of texts. ``starts`` and ``ends`` are offsets into ``data``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        super().__init__(column)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return parent_indices(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return positions(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)

    def hash_windows(
        self, window_starts: np.ndarray, length, variant: int = 0
    ) -> np.ndarray:
        """Return a 64-bit polynomial hash of the ``length`` words starting at each given index."""
        base = _HASH_BASES[variant]
        powers = np.cumprod(np.full(len(self), base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self), pow(base, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return splitmix64(
            (prefix_sums[window_starts + length] - prefix_sums[window_starts])
            * inverse_powers[window_starts]
        )
