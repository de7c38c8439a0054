"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell (see ``multi_index``), and consecutive cells are stored in evenly sized shards; a
large cell spans several. A query probes cells, nearest first, until they cover its candidate *budget*. Queries are
routed in blocks to the shards containing those cells, where candidates are reranked by exact inner product.

The budget needed for a target recall depends on the data, so it is calibrated against a brute-force search over all
rows for a sample of the queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    xxhash64,
)

from reelmart.llm.multi_index import Quantiser
from reelmart.llm.ragged import lengths_to_offsets, expand_ranges
from reelmart.llm.runtime import materialize_and_clean_shuffle
from reelmart.operators.ordering import top_n_per_group
from reelmart.storage.shipping import ship_package

log = logging.getLogger(__name__)

SHARD_COMPONENTS = 1 << 20
# Maximum queries and estimated cell probes per block. Blocks shrink to stay within the probe limit.
BLOCK_QUERIES, BLOCK_VISITS = 256, 1 << 21
# All cell sizes are stored in a single array, which this limit caps at 8 MB.
MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 16
_MAX_SHARD_ENTRIES = 1 << 14


@dataclass(frozen=True)
class ShardLayout:
    """Index layout: consecutive cells of the given ``sizes``, partitioned into shards of ``shard_entries`` entries."""

    quantiser: Quantiser
    dimensions: int
    sizes: np.ndarray
    shard_entries: int

    def visit(self, query: np.ndarray, budget: int) -> list[int]:
        """Return non-empty cells, nearest to ``query`` first, until they cover ``budget`` entries."""
        probed_cells, get_cell_size = [], self.sizes.item
        for cell in self.quantiser.traverse(query):
            if size := get_cell_size(cell):
                probed_cells.append(cell)
                budget -= size
                if budget <= 0:
                    break
        return probed_cells


@dataclass(frozen=True)
class MultiIndex:
    """A sharded inverted multi-index. ``shards`` stores packed vectors in their input dtype, ``component``."""

    layout: Broadcast
    shards: DataFrame
    component: type[np.floating]

    @classmethod
    def build(cls, vectors: DataFrame, sample_rows: int = 50_000) -> "MultiIndex":
        """Index all valid (vec_id, embedding) rows, fitting the codebooks on at most ``sample_rows`` of them."""
        spark = vectors.sparkSession
        ship_package(spark)
        valid_vectors = materialize_and_clean_shuffle(filter_valid_vectors(vectors))
        num_vectors, dimensions = valid_vectors.agg(
            F.count("*"), coalesce(F.max(F.size("embedding")), lit(1))
        ).first()
        sample = (
            _to_matrix(
                _sample(valid_vectors, sample_rows).toArrow()["embedding"], dimensions
            )
            if num_vectors
            else np.zeros((1, 1))
        )
        quantiser = Quantiser.fit(
            sample, min(max(isqrt(num_vectors // _ENTRIES_PER_CELL), 32), MAX_CENTROIDS)
        )

        @arrow_udf("bigint")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells(_to_matrix(embeddings, dimensions)))

        entries = valid_vectors.withColumn("cell", assign_cells("embedding"))
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(quantiser.centroids**2, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        shard_entries = min(SHARD_COMPONENTS // dimensions + 1, _MAX_SHARD_ENTRIES)
        layout = spark.sparkContext.broadcast(
            ShardLayout(quantiser, dimensions, sizes, shard_entries)
        )

        @arrow_udf("bigint")
        def assign_shards(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
            cell_ids = cells.to_numpy()
            cell_sizes = layout.value.sizes
            return pa.array(
                (
                    lengths_to_offsets(cell_sizes)[cell_ids]
                    + id_hashes.to_numpy() % cell_sizes[cell_ids]
                )
                // shard_entries
            )

        component = (
            np.float32
            if dict(valid_vectors.dtypes)["embedding"] == "array<float>"
            else np.float64
        )

        def pack_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
            array_cols = {
                f"{name}s": [shard[name].to_numpy()] for name in ("cell", "vec_id")
            }
            vector_bytes = (
                _to_matrix(shard["embedding"], dimensions).astype(component).tobytes()
            )
            return pa.table(
                {"shard": shard["shard"][:1], **array_cols, "vectors": [vector_bytes]}
            )

        entries_by_shard = entries.withColumn(
            "shard", assign_shards("cell", xxhash64("vec_id"))
        ).groupBy("shard")
        schema = (
            "shard bigint, cells array<bigint>, vec_ids array<bigint>, vectors binary"
        )
        return cls(
            layout,
            materialize_and_clean_shuffle(
                entries_by_shard.applyInArrow(pack_shard, schema)
            ),
            component,
        )

    @property
    def size(self) -> int:
        return int(self.layout.value.sizes.sum())

    def search(self, queries: DataFrame, count: int, budget: int) -> DataFrame:
        """Return each query's top ``count`` neighbours among roughly ``budget`` candidates.

        The columns are (query_id, rank, vec_id, score, cell). A budget of ``size`` gives a brute-force search.
        """
        partitioned_queries = filter_valid_vectors(queries).repartition(
            queries.count() // BLOCK_QUERIES + 1, "vec_id"
        )
        schema = "shard bigint, query_ids array<bigint>, queries binary, askers array<int>, asked array<int>"
        query_blocks = partitioned_queries.mapInArrow(
            partial(_route_queries, layout=self.layout, budget=budget), schema
        )
        # Force a sort-merge join: shards of identical vectors compress so well that file size is no guide to
        # whether they are safe to broadcast.
        candidates = query_blocks.join(self.shards.hint("merge"), "shard").mapInArrow(
            partial(_rerank, count=count, component=self.component),
            "query_id bigint, vec_id bigint, score double, cell bigint",
        )
        top_k = top_n_per_group(
            candidates, "rank", [desc("score"), "vec_id"], ["query_id"], count
        )
        return top_k.selectExpr("query_id", "int(rank)", "vec_id", "score", "cell")

    def calibrate(
        self, queries: DataFrame, count: int, recall: float, sample_queries: int = 200
    ) -> int:
        """Return the smallest budget that achieves ``recall`` on a sample of at most ``sample_queries`` queries."""
        layout = self.layout.value
        sample = materialize_and_clean_shuffle(
            _sample(filter_valid_vectors(queries), sample_queries)
        )
        exact_neighbours = self.search(sample, count, self.size).groupBy(
            col("query_id").alias("vec_id")
        )
        ground_truth = (
            exact_neighbours.agg(collect_list("cell").alias("cells"))
            .join(sample, "vec_id")
            .toArrow()
        )
        required_budgets = []
        for query, cells in zip(
            _to_matrix(ground_truth["embedding"], layout.dimensions),
            ground_truth["cells"].to_pylist(),
        ):
            probe_order = layout.visit(query, self.size)
            entries_before = np.zeros_like(layout.sizes)
            entries_before[probe_order] = lengths_to_offsets(layout.sizes[probe_order])[
                :-1
            ]
            required_budgets.extend(entries_before[cells] + 1)
        budget = max(
            int(np.quantile(required_budgets or [0], recall, method="higher")),
            count + 1,
        )
        log.info(
            "A recall of %.2f needs %d of %d entries per query",
            recall,
            budget,
            self.size,
        )
        return budget


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int, recall: float = 0.96
) -> DataFrame:
    """Return each query's approximate top ``count`` neighbours by inner product, at roughly the target ``recall``.

    The columns are (query_id, rank, vec_id, score). Both inputs need ``vec_id`` and ``embedding``, and only rows
    that pass ``filter_valid_vectors`` are used. A query never matches its own ID. Scores are exact in double
    precision, and ties are broken by the smaller ID.
    """
    index = MultiIndex.build(vectors)
    return index.search(queries, count, index.calibrate(queries, count, recall)).drop(
        "cell"
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null ID and a non-null, non-zero vector whose components are all non-null and finite.

    Rows are deduplicated by ID, keeping the lexicographically smallest vector. Shorter vectors are treated as
    zero-padded downstream.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    df = vectors.selectExpr("bigint(vec_id)", "embedding")
    df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows in pseudorandom order, filtering first so each task emits only its share."""
    id_hash = xxhash64("vec_id", lit(size))
    return (
        df.filter(pmod(id_hash, lit(max(df.count(), 1))) < size)
        .orderBy(id_hash)
        .limit(size)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dimensions]


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key paired with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(
        unique_keys.tolist(),
        (order[start:end] for start, end in pairwise([*starts, len(keys)])),
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch], layout: Broadcast, budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query block and shard, with the queries routed there and their (query, cell) probes."""
    shard_layout: ShardLayout = layout.value
    cell_offsets = lengths_to_offsets(shard_layout.sizes)
    first_shard = cell_offsets[:-1] // shard_layout.shard_entries
    last_shard = (cell_offsets[1:] - 1) // shard_layout.shard_entries
    probes_per_query = (
        len(shard_layout.sizes) * budget // max(cell_offsets[-1], budget, 1) + 1
    )
    block_size = min(BLOCK_QUERIES, BLOCK_VISITS // probes_per_query)
    for block in (
        batch.slice(offset, block_size)
        for batch in batches
        for offset in range(0, len(batch), block_size)
    ):
        query_ids, queries = block["vec_id"].to_numpy(), _to_matrix(
            block["embedding"], shard_layout.dimensions
        )
        probes = [
            np.array(shard_layout.visit(query, budget), np.int32) for query in queries
        ]
        cell_ids = np.concatenate(probes)
        query_idx = np.repeat(np.arange(len(probes)), list(map(len, probes)))
        probe_idx, shards = expand_ranges(
            first_shard[cell_ids], last_shard[cell_ids] - first_shard[cell_ids] + 1
        )
        for shard, indices in _group_indices(shards):
            routed_idx, probe_query_idx = np.unique(
                query_idx[probe_idx[indices]], return_inverse=True
            )
            row = (
                shard,
                query_ids[routed_idx],
                queries[routed_idx].tobytes(),
                probe_query_idx.astype(np.int32),
                cell_ids[probe_idx[indices]],
            )
            yield pa.record_batch(
                [[value] for value in row],
                ["shard", "query_ids", "queries", "askers", "asked"],
            )


def _rerank(
    batches: Iterator[pa.RecordBatch], count: int, component: type[np.floating]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            query_ids, probe_query_idx, probed_cells, vec_ids, cells = (
                batch[name][row].values.to_numpy()
                for name in ("query_ids", "askers", "asked", "vec_ids", "cells")
            )
            queries = np.frombuffer(batch["queries"][row].as_py()).reshape(
                len(query_ids), -1
            )
            vectors = (
                np.frombuffer(batch["vectors"][row].as_py(), component)
                .reshape(len(vec_ids), -1)
                .astype(float)
            )
            scores = np.full((len(queries), len(vectors)), -np.inf)
            for cell, probe_idx in _group_indices(probed_cells):
                cell_slice = slice(*np.searchsorted(cells, [cell, cell + 1]))
                scores[probe_query_idx[probe_idx], cell_slice] = (
                    queries[probe_query_idx[probe_idx]] @ vectors[cell_slice].T
                )
            scores[query_ids[:, None] == vec_ids] = -np.inf
            query_idx, vector_idx, top_scores = _select_top_k(
                scores, queries, vectors, vec_ids, count
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": vec_ids[vector_idx],
                    "score": top_scores,
                    "cell": cells[vector_idx],
                }
            )


def _select_top_k(
    scores: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    vec_ids: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (query index, vector index, score) arrays of each query's top ``count`` candidates.

    Rounding in a matrix product varies by position, which could give identical vectors different scores. Candidates
    above or near the cutoff are therefore rescored with a fixed summation order.
    """
    cutoff_idx = max(len(vectors) - count, 0)
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    query_idx, vector_idx = np.nonzero(
        scores
        > (np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance)[:, None]
    )
    exact_scores = np.zeros(len(query_idx))
    for query_components, vector_components in zip(queries.T, vectors.T):
        exact_scores += query_components[query_idx] * vector_components[vector_idx]
    order = np.lexsort((vec_ids[vector_idx], -exact_scores, query_idx))
    order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < count]
    return query_idx[order], vector_idx[order], exact_scores[order]
