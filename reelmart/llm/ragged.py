"""NumPy and Arrow helpers for ragged arrays within a batch."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. The array must have no nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class EncodedWords:
    """Dictionary-encoded words of a batch of texts, stored as a flat array of ``codes`` indexing ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = pc.not_equal(words, "")
        encoded = words.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.lengths = np.bincount(
            pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
            minlength=len(texts),
        )
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, word offset and 64-bit hash of every ``width``-word n-gram within each text."""
        n_windows = max(len(self.codes) - width + 1, 0)
        rolling_hashes = np.zeros(n_windows, np.uint64)
        for offset in range(width):
            rolling_hashes += self._hashes[offset : offset + n_windows]
            rolling_hashes *= HASH_MULTIPLIER
        row_indices, word_indices = expand_ranges(
            self.starts, np.maximum(self.lengths - width + 1, 0)
        )
        return (
            row_indices,
            word_indices - self.starts[row_indices],
            rolling_hashes[word_indices],
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        unique_words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]
