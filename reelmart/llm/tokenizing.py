"""Tokenize documents using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reelmart.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder, to_smallints
from reelmart.llm.runtime import map_text_batches

# The per-call overhead is as large as encoding a short word, so words are batched and joined with this separator.
_SEPARATOR = " ~ "
_WORDS_PER_CALL = 100

_VALIDATION_TEXT = "  It's 1984,isn't it?  Zoé said:\t“yes ” (twice) ...\n\n e.g. snake_case, a-b <|endoftext|> 東京 \n"


def tokenize(
    documents: DataFrame, tokenizer_file: str, short_ids: str | None = None
) -> DataFrame:
    """Add ``token_ids``, packed as in ``chunks``. Special tokens are neither added nor recognised in the text.

    Null text produces no ids. The tokenizer file is read on the driver. If set, ``short_ids`` names an additional
    column containing the same ids converted by ``chunks.to_smallints``.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> pa.Array:
        return _get_encoder(tokenizer_broadcast.value)(texts)

    if not short_ids:
        return documents.withColumn(
            "token_ids", map_text_batches(spark, encode, "binary")
        )
    # Compute both columns in one UDF, because a second UDF would need another Python worker in every task.
    ids_struct = map_text_batches(
        spark,
        lambda texts: _with_smallints(encode(texts)),
        "packed binary, short array<smallint>",
    )
    columns = {"token_ids": col("_ids.packed"), short_ids: col("_ids.short")}
    return documents.withColumn("_ids", ids_struct).withColumns(columns).drop("_ids")


def _with_smallints(packed: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [packed, to_smallints(packed)], ["packed", "short"]
    )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Return an encoder, memoized per word (several times faster) if the tokenizer encodes words independently."""
    # Each Spark task has only one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_encode_text(tokenizer, text).tobytes() for text in texts.to_pylist()],
            pa.binary(),
        )

    word_encoder = ChunkEncoder(partial(_encode_words, tokenizer))
    sample = pa.array([_VALIDATION_TEXT])
    return (
        word_encoder
        if word_encoder(sample) == encode_full_texts(sample)
        else encode_full_texts
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    separator_ids = _encode_text(tokenizer, _SEPARATOR)
    packed = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        ids = _encode_text(tokenizer, _SEPARATOR.join(batch) + _SEPARATOR)
        end_offsets = (
            (np.flatnonzero(ids == separator_ids[0]) * TOKEN_ID_DTYPE.itemsize).tolist()
            if len(separator_ids) == 1
            else []
        )
        if len(end_offsets) == len(batch):
            buffer = ids.tobytes()
            packed += [
                buffer[previous_end + TOKEN_ID_DTYPE.itemsize : end]
                for previous_end, end in zip(
                    [-TOKEN_ID_DTYPE.itemsize, *end_offsets], end_offsets
                )
            ]
        else:
            packed += [_encode_text(tokenizer, word).tobytes() for word in batch]
    return packed


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )
