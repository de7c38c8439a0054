"""Near-duplicate detection with SimHash, using BK-trees to find all fingerprint pairs within a Hamming radius.

Random 64-bit fingerprints are nearly all about 32 bits apart, so a single tree over the corpus would prune almost
nothing. The bits are therefore split into blocks: fingerprints within the radius differ in at most that many blocks,
and one tree is built for each value of each combination of matching blocks. Trees are stored in size-bounded shards,
and each shard is joined to every batch of probes that could match it. The join is a broadcast join if the total size
of the shards is under the session's threshold, and a shuffle join otherwise.

Fingerprints are deduplicated first. An oversized tree is split across shards, each searched with all of the tree's
probes, and a search emits only the edges needed to connect its matches. This preserves connectivity without
producing every pair in a group.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelmart.llm.bktree import Forest
from reelmart.llm.runtime import map_text_batches
from reelmart.operators.components import component_labels
from reelmart.operators.sizes import fits_broadcast, with_size_stats
from reelmart.operators.skew import salted_join
from reelmart.storage.scratch import materialize
from reelmart.storage.shipping import ship_package

HASH_SEED = 42
SHARD_NODES = 4096
# The block count grows until uniformly distributed fingerprints would produce trees of at most this size.
TREE_NODES = 512

_PROBE_BATCH_SIZE = 512


def with_fingerprint(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a bigint SimHash ``fingerprint`` column: the bitwise strict majority of the shingles' XXH64 hashes.

    Shingles are weighted by frequency, and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return documents.withColumn(
        "fingerprint",
        map_text_batches(documents.sparkSession, compute_fingerprints, "bigint"),
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``documents``; see ``group_fingerprints``."""
    return group_fingerprints(
        with_fingerprint(documents.select("doc_id", "text"), shingle_words), radius
    )


def group_fingerprints(fingerprinted: DataFrame, radius: int = 4) -> DataFrame:
    """Label each (doc_id, fingerprint) row with the smallest ``doc_id`` in its connected component.

    Fingerprints are adjacent if they differ in at most ``radius`` bits. Duplicate rows are preserved. A row with a
    null ``doc_id`` still connects other rows, but never supplies the component id.
    """
    rows = materialize(fingerprinted.select("doc_id", "fingerprint"))
    labelled = _find_components(rows, "doc_id", radius)
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    assignments = salted_join(labelled, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return salted_join(rows, assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Exactly one row is kept per group. Rows are identified by id and text, so different texts that share an id are
    treated separately. A row with a null id is kept only if all ids in its group are null. Ties are broken by hash.
    """
    identity = struct(
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    fingerprinted = with_fingerprint(
        documents.select(identity.alias("identity"), "text"), shingle_words
    )
    labelled = _find_components(fingerprinted.drop("text"), "identity", radius)
    representatives = labelled.groupBy("component").agg(
        F.min("identity").alias("identity")
    )
    # Match the type read back from Parquet. Otherwise the join casts its key and shuffles the texts again.
    join_key = identity.cast(representatives.schema["identity"].dataType)
    rows = documents.select(join_key.alias("identity"), struct("*").alias("row"))
    dedup_window = Window.partitionBy("identity").orderBy(
        xxhash64(col("row").dropFields("text").cast("string"))
    )
    deduplicated = rows.withColumn("copy", row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    return deduplicated.join(representatives, "identity", "left_semi").select("row.*")


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints, with the connectivity of all pairs within ``radius`` bits."""
    if not 0 <= radius < 32:
        raise ValueError("The radius must be between 0 and 31 bits")
    ship_package(fingerprints.sparkSession)
    forest_schema = "shard bigint, part int, parts int, keys array<bigint>, fingerprints array<bigint>, edges array<bigint>"
    shards = materialize(
        _shard_fingerprints(fingerprints, radius)
        .groupBy("shard", "part")
        .applyInArrow(_build_forest, forest_schema)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(
                *batch.select([*Forest._fields, "probe_keys", "probes"]).columns
            ):
                *forest_arrays, probe_keys, probes = (
                    values.values.to_numpy() for values in row
                )
                yield _find_spanning_edges(
                    Forest(*forest_arrays), probe_keys, probes, radius
                )

    return _with_probes(shards).mapInArrow(search, "a bigint, b bigint")


def block_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within ``radius`` match under at least one."""
    blocks_per_mask = 1
    while blocks_per_mask < radius and num_fingerprints > TREE_NODES * 2 ** (
        64 * blocks_per_mask / (radius + blocks_per_mask)
    ):
        blocks_per_mask += 1
    num_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(selected) for selected in combinations(blocks, blocks_per_mask)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _find_components(rows: DataFrame, id_col: str, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``id_col`` value and its ``component``."""
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min(id_col).alias(id_col)))
    labels = component_labels(
        links(distinct.select("fingerprint"), radius)
    ).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left")
    return materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )


def _shard_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return one row per fingerprint and mask, with its tree ``key``, ``shard`` and ``part`` (out of ``parts``)."""
    num_fingerprints = fingerprints.count()
    masks = block_masks(radius, num_fingerprints)
    num_shards = 2 * num_fingerprints * len(masks) // SHARD_NODES + 1
    nodes = (
        fingerprints.select("fingerprint", explode(lit(masks)).alias("mask"))
        .selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS key")
        .withColumn("shard", pmod("key", lit(num_shards)))
    )
    part_counts = nodes.groupBy("shard").agg(
        ceil(count("*") / SHARD_NODES).cast("int").alias("parts")
    )
    nodes = salted_join(
        nodes, with_size_stats(part_counts.filter("parts > 1")), "shard", "left"
    ).fillna({"parts": 1})
    return nodes.withColumn("part", pmod(F.hash("fingerprint"), "parts"))


def _build_forest(nodes: pa.Table) -> pa.Table:
    forest = Forest.grow(nodes["key"].to_numpy(), nodes["fingerprint"].to_numpy())
    shard_columns = {name: nodes[name][:1] for name in ("shard", "part", "parts")}
    return pa.table(
        shard_columns | {name: [values] for name, values in forest._asdict().items()}
    )


def _with_probes(shards: DataFrame) -> DataFrame:
    """Join each part's trees to their probes: the nodes of that part and of every later part in the same shard."""
    join_keys = ["shard", "part", "probe_part"]
    probes = shards.selectExpr(
        "shard", "part AS probe_part", "keys AS probe_keys", "fingerprints AS probes"
    )
    probes = probes.withColumn(
        "part", expr("explode(sequence(0, probe_part))")
    ).repartition(*join_keys)
    if fits_broadcast(shards):
        return probes.join(broadcast(shards), ["shard", "part"])
    return probes.join(
        shards.withColumn("probe_part", expr("explode(sequence(part, parts - 1))")),
        join_keys,
    )


def _find_spanning_edges(
    forest: Forest, probe_keys: np.ndarray, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Search the forest and return edges from each component's smallest fingerprint to its other members."""
    fingerprints, inverse = np.unique(
        np.concatenate([probes, forest.fingerprints]), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        for probe_idx, node_idx in forest.search(
            probe_keys[batch], probes[batch], radius
        ):
            roots = _union_components(
                roots, inverse[start + probe_idx], inverse[len(probes) + node_idx]
            )
    is_non_root = fingerprints[roots] != fingerprints
    return pa.record_batch(
        {"a": fingerprints[roots][is_non_root], "b": fingerprints[is_non_root]}
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
