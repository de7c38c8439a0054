"""Byte-level BPE encoding and decoding with a rank file in the ``.tiktoken`` format. Neither requires a shuffle."""

from base64 import b64decode
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reelmart.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder
from reelmart.llm.runtime import map_batches, map_text_batches
from reelmart.llm.transducer import MergeTransducer, StreamingDecoder

# The GPT-2 pre-tokenization pattern, which splits text into pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODE_CHUNK_SIZE = 4096


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Add or overwrite ``token_ids``, using the packed binary format described in ``chunks``.

    There are no special tokens, and null or empty text produces no ids. Merges of equal rank apply leftmost first.
    Runtime is linear even for very long words. Rows are encoded independently, so duplicate rows get the same ids.
    """
    ranks = _broadcast_ranks(documents, rank_file)
    encoded = map_text_batches(
        documents.sparkSession, lambda texts: _get_encoder(ranks.value)(texts), "binary"
    )
    return documents.withColumn("token_ids", encoded)


def decode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` into ``text``. Null decodes to an empty string, and invalid UTF-8 to U+FFFD.

    An id that is missing from the rank file raises an error.
    """
    ranks = _broadcast_ranks(documents, rank_file)
    ids = coalesce("token_ids", lit(b""))
    decoded = map_batches(
        documents.sparkSession,
        lambda batch: _decode_batch(batch, ranks.value),
        "string",
        ids,
    )
    return documents.withColumn("text", decoded)


def round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """Add ``token_ids`` and the text ``decoded`` from them, using one Python worker per task instead of two."""
    ranks = _broadcast_ranks(documents, rank_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(ranks.value)(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_batch(ids, ranks.value)], ["ids", "text"]
        )

    result = map_text_batches(
        documents.sparkSession, encode_and_decode, "struct<ids: binary, text: string>"
    )
    output_columns = {"token_ids": col("decoded.ids"), "decoded": col("decoded.text")}
    return documents.withColumn("decoded", result).withColumns(output_columns)


def parse_ranks(rank_data: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_data.splitlines())
    }
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def _broadcast_ranks(documents: DataFrame, rank_file: str) -> Broadcast:
    return documents.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())


@lru_cache(maxsize=1)
def _get_encoder(rank_data: bytes) -> ChunkEncoder:
    """Return the encoder, cached per Python worker so that later tasks reuse the compiled transducer arcs."""
    encode_piece = MergeTransducer(parse_ranks(rank_data)).encode
    split = regex.compile(SPLIT_PATTERN).findall
    return ChunkEncoder(
        lambda chunks: [
            b"".join(map(encode_piece, map(str.encode, split(chunk))))
            for chunk in chunks
        ]
    )


@lru_cache(maxsize=1)
def _tokens(rank_data: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(rank_data).items()}


def _decode_batch(batch: pa.Array, rank_data: bytes) -> pa.Array:
    decoder = StreamingDecoder(_tokens(rank_data))
    texts = []
    for ids in (np.frombuffer(packed.as_buffer(), TOKEN_ID_DTYPE) for packed in batch):
        parts = [
            decoder.feed(ids[start : start + _DECODE_CHUNK_SIZE].tolist())
            for start in range(0, len(ids), _DECODE_CHUNK_SIZE)
        ]
        texts.append("".join(parts) + decoder.finish())
    return pa.array(texts, pa.string())
