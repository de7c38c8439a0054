"""Cached tokenization that encodes each distinct word once instead of at every occurrence.

Token ids are passed between operators as one binary value per text: little-endian unsigned 32-bit integers, the
layout that training data loaders memory-map.
"""

from collections.abc import Callable
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.ragged import from_byte_buffers, to_byte_buffers, lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
# Spark's smallint is signed, so ids below 65,536 fit once this offset is subtracted.
SMALLINT_SHIFT = 1 << 15

# Once the cache reaches this size, new chunks are not cached and are tokenized again in every batch.
MAX_CACHE_BYTES = 24 << 20


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of byte pairs that mark a boundary: (visible ASCII, whitespace) or (letter, punctuation)."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[
        np.ix_(
            list((ascii_letters + digits + punctuation).encode()),
            list(whitespace.encode()),
        )
    ] = True
    is_boundary[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
    return is_boundary.ravel()


_BOUNDARY_TABLE = _build_boundary_table()
# No two-byte UTF-8 character with a lead byte at or above this value is whitespace.
_MIN_LETTER_LEAD_BYTE = 0xC3


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends. Return the byte chunks, and each text's first chunk index followed by the chunk count.

    Splits occur only where any tokenizer that separates words, punctuation and whitespace would also split.
    """
    data, offsets = to_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _BOUNDARY_TABLE[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[2:-1] |= (data[2:] == ord(" ")) & (data[:-2] >= _MIN_LETTER_LEAD_BYTE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries), np.searchsorted(boundaries, offsets)


def to_smallints(token_ids: pa.Array) -> pa.Array:
    """Convert packed ids to smallint lists, halving their size. All lists are null if any id is out of range."""
    ids = np.frombuffer(b"".join(token_ids.to_pylist()), TOKEN_ID_DTYPE)
    if ids.max(initial=0) >= 2 * SMALLINT_SHIFT:
        return pa.nulls(len(token_ids), pa.list_(pa.int16()))
    lengths = pc.binary_length(token_ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), (ids - SMALLINT_SHIFT).astype(np.int16)
    )


def from_smallints(id_lists: pa.ChunkedArray) -> pa.Array:
    """Convert the output of ``to_smallints`` back to packed ids, preserving nulls."""
    packed = [
        None if ids is None else (ids.astype(TOKEN_ID_DTYPE) + SMALLINT_SHIFT).tobytes()
        for ids in id_lists.to_numpy()
    ]
    return pa.array(packed, pa.binary())


class ChunkEncoder:
    """Encodes texts into packed token ids, calling ``encode_chunks`` only for chunks that are not cached."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]]):
        self._encode_chunks = encode_chunks
        # The cache is two parallel arrays, which use a sixth of the memory of a dict.
        self._known = self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, first_chunk_idx = split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        data, offsets = to_byte_buffers(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return from_byte_buffers(data, offsets[first_chunk_idx])

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        hit_positions = pc.index_in(self._known, distinct_chunks)
        cache_idx = np.full(len(distinct_chunks), -1)
        cache_idx[hit_positions.drop_null().to_numpy()] = np.flatnonzero(
            hit_positions.is_valid()
        )
        cache_misses = distinct_chunks.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(cache_misses))
        texts = [
            chunk.decode() for chunk in cache_misses.to_numpy(zero_copy_only=False)
        ]
        ids = pa.concat_arrays(
            [self._known_ids, pa.array(self._encode_chunks(texts), pa.binary())]
        )
        if self._known.nbytes + self._known_ids.nbytes < MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(cache_idx)
