"""Pack tokenised documents into training sequences with balanced attention cost.

With per-document attention masking, a sequence holding one long document is slower than one holding many short
documents, and a training step waits for its slowest sequence. Documents are therefore processed longest first, and
each is assigned to the lowest-cost sequence with enough free space.

Documents are hash-partitioned into groups of a few hundred sequences, which are packed independently. Each group is
a random sample of the corpus, so groups have similar cost distributions. Each adds less than one sequence of padding.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmart.llm.chunks import TOKEN_ID_DTYPE, SMALLINT_SHIFT, from_smallints
from reelmart.llm.runtime import total_text_bytes
from reelmart.llm.tokenizing import tokenize
from reelmart.operators.sizes import get_shuffle_partitions
from reelmart.storage.shipping import ship_package

GROUP_SEQUENCES = 256

_BYTES_PER_TOKEN = 3
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


@dataclass(frozen=True)
class AttentionCost:
    """FLOPs per transformer layer: linear in the token count for projections and quadratic for attention."""

    hidden_size: int = 4096

    def __call__(self, num_tokens: int) -> int:
        return (
            24 * self.hidden_size**2 * num_tokens + 4 * self.hidden_size * num_tokens**2
        )


class Placement(NamedTuple):
    item: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_texts(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenise ``text``, append the EOS token ``end_id`` and ``pack`` the result. Null text yields only ``end_id``."""
    ids_with_eos = concat(
        "token_ids", lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes())
    ).alias("token_ids")
    short_eos = lit(end_id - SMALLINT_SHIFT).try_cast("smallint")
    short_ids_with_eos = when(
        short_eos.isNotNull(), concat("short_ids", array(short_eos))
    ).alias("short_ids")
    tokenized = tokenize(
        documents.select("doc_id", "text"), tokenizer_file, short_ids="short_ids"
    )
    tokenized = tokenized.select("doc_id", ids_with_eos, short_ids_with_eos)
    expected_tokens = (
        total_text_bytes(documents) // _BYTES_PER_TOKEN + documents.count()
    )
    return pack(
        tokenized, capacity, expected_tokens=expected_tokens, short_ids="short_ids"
    )


def pack(
    documents: DataFrame,
    capacity: int = 4096,
    cost_model: AttentionCost = AttentionCost(),
    expected_tokens: int | None = None,
    short_ids: str | None = None,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    The columns are (doc_id, start, length, doc_tokens, sequence_id, offset, token_ids).

    ``documents`` needs ``doc_id`` and binary ``token_ids``; other columns are ignored. A document is split only if it
    exceeds ``capacity`` or no sequence has enough free space. Duplicate rows and rows with a null ID are packed too,
    while rows without tokens produce no output. Ties in length are broken by the smaller ID. Sequence IDs are unique
    but not contiguous. Passing an estimate as ``expected_tokens`` avoids an extra pass over the input.

    ``short_ids`` names the smallint array column added by ``tokenize``. Where non-null, it is shuffled instead of
    ``token_ids``, which is twice as large. This does not affect the result.
    """
    ship_package(documents.sparkSession)
    if expected_tokens is None:
        expected_tokens = (
            documents.agg(F.sum(octet_length("token_ids"))).first()[0] or 0
        ) // TOKEN_ID_DTYPE.itemsize
    num_groups = max(expected_tokens // (GROUP_SEQUENCES * capacity), 1)
    num_partitions = min(num_groups, get_shuffle_partitions(documents.sparkSession))
    chunks = (
        documents.withColumn(
            "short", col(short_ids) if short_ids else lit(None).cast("array<smallint>")
        )
        .selectExpr(
            "bigint(doc_id)",
            "token_ids",
            "short",
            f"length(token_ids) div {TOKEN_ID_DTYPE.itemsize} AS doc_tokens",
        )
        .withColumn(
            "start",
            expr(
                f"explode(if(doc_tokens > 0, sequence(0, doc_tokens - 1, {capacity}), NULL))"
            ),
        )
        .withColumn(
            "token_ids",
            expr(
                f"substring(token_ids, start * {TOKEN_ID_DTYPE.itemsize} + 1, {capacity * TOKEN_ID_DTYPE.itemsize})"
            ),
        )
        .withColumn(
            "group", pmod(xxhash64("doc_id", "start", "token_ids"), lit(num_groups))
        )
        .withColumn("task", expr(f"int(group % {num_partitions})"))
        .withColumn("token_ids", expr("if(short IS NULL, token_ids, NULL)"))
        .withColumn("short", expr(f"slice(short, int(start) + 1, {capacity})"))
    )

    def pack_group(group: pa.Table) -> pa.Table:
        token_ids = pc.coalesce(group["token_ids"], from_smallints(group["short"]))
        return _packed(
            group.drop_columns(["token_ids", "short"]).append_column(
                "token_ids", token_ids
            ),
            capacity,
            cost_model,
        )

    # Assign groups round-robin to avoid skew: hash partitioning would give some tasks several times their share.
    return (
        chunks.repartitionById(num_partitions, "task")
        .groupBy("task", "group")
        .applyInArrow(pack_group, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence, with padded ``token_ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    ).alias("token_ids")
    boundary_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.length").alias(
        "lengths"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", padded_ids, *boundary_cols)
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> Iterator[Placement]:
    """Greedily bin-pack items into the minimum number of sequences while balancing their cost.

    Items are assigned, longest first, to the lowest-cost sequence with enough free space. An item that does not fit
    in any sequence is split: it fills the sequence with the most free space, and the remainder is requeued.
    """
    pending = [(-length, item_idx, 0) for item_idx, length in enumerate(lengths)]
    heapify(pending)
    num_sequences = -(-sum(lengths) // capacity)
    free_space = [capacity] * num_sequences
    costs = [0] * num_sequences
    cost_heap = [(0, sequence) for sequence in range(num_sequences)]
    deferred_heap = []
    while pending:
        neg_length, item_idx, start = heappop(pending)
        item_length = -neg_length
        while deferred_heap and -deferred_heap[0][0] >= item_length:
            _, sequence = heappop(deferred_heap)
            heappush(cost_heap, (costs[sequence], sequence))
        while cost_heap and free_space[cost_heap[0][1]] < item_length:
            _, sequence = heappop(cost_heap)
            heappush(deferred_heap, (-free_space[sequence], sequence))
        _, sequence = heappop(cost_heap or deferred_heap)
        length = min(item_length, free_space[sequence])
        yield Placement(
            item_idx, start, length, sequence, capacity - free_space[sequence]
        )
        free_space[sequence] -= length
        costs[sequence] += cost_model(length)
        heappush(cost_heap, (costs[sequence], sequence))
        if length < item_length:
            heappush(pending, (length - item_length, item_idx, start + length))


def _packed(group: pa.Table, capacity: int, cost_model: AttentionCost) -> pa.Table:
    # Sort so that the result is deterministic regardless of row order after the shuffle.
    chunks = group.sort_by(
        [
            (column, "ascending")
            for column in ("doc_id", "start", "doc_tokens", "token_ids")
        ]
    )
    token_ids = [
        np.frombuffer(token_bytes.as_buffer(), TOKEN_ID_DTYPE)
        for token_bytes in chunks["token_ids"]
    ]
    placements = list(
        pack_balanced([len(ids) for ids in token_ids], capacity, cost_model)
    )
    chunk_idx, start, length, sequence, offset = np.array(placements, np.int64).T
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(chunk_idx),
            "start": chunks["start"].to_numpy()[chunk_idx] + start,
            "length": length,
            "doc_tokens": chunks["doc_tokens"].take(chunk_idx),
            "sequence_id": (chunks["group"][0].as_py() << 24) + sequence,
            "offset": offset,
            "token_ids": [
                token_ids[p.item][p.start : p.start + p.length].tobytes()
                for p in placements
            ],
        }
    )
