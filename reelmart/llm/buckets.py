"""Hash-partitioned shuffle for datasets with one record per word of a corpus.

As Spark rows, these records would take several times the size of the corpus. Instead, each task emits one row per
bucket per batch, holding that bucket's records as a binary block. When there are so many buckets that a block would
hold only a record or two, the shuffle runs in two stages, each with a fan-out of about sqrt(number of buckets).
"""

from collections.abc import Callable, Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.llm.runtime import bounded_slices, release_memory
from reelmart.operators.sizes import get_shuffle_partitions
from reelmart.storage.shipping import ship_package

BUCKET_RECORDS = 1_000_000
MAX_DIRECT_BUCKETS = 30_000

# Hashing and partitioning every word uses about 50 times as much memory as the input text.
_BATCH_BYTES = 2 << 20
_SHUFFLE_BLOCK_SCHEMA = "bucket int, is_result boolean, content binary"

# Maps a batch of rows to (record hashes, records, results resolved locally within the batch).
Partitioner = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def match_in_buckets(
    df: DataFrame,
    partitioner: Partitioner,
    match: Callable[[np.ndarray], np.ndarray],
    record_dtype: np.dtype,
    result_dtype: np.dtype,
    expected_records: int,
) -> DataFrame:
    """Return the deduplicated union of the local results of ``partitioner`` and the per-bucket results of ``match``.

    ``df`` must have a ``text`` column, and results a ``doc_id`` field. The bucket count targets about BUCKET_RECORDS
    records per bucket, provided that ``partitioner`` emits only a few records per batch for any frequent hash.
    """
    spark = df.sparkSession
    ship_package(spark)
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = num_partitions * (
        expected_records // (BUCKET_RECORDS * num_partitions) + 1
    )
    buckets_per_group = isqrt(num_buckets) if num_buckets > MAX_DIRECT_BUCKETS else None

    def partition_records(
        records: np.ndarray, hashes: np.ndarray, is_result: bool
    ) -> pa.RecordBatch:
        bucket = hashes % num_buckets
        if buckets_per_group:
            return _serialize_blocks(
                make_records(_bucketed_dtype(records.dtype), bucket, records),
                bucket // buckets_per_group,
                is_result,
            )
        return _serialize_blocks(records, bucket, is_result)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], _BATCH_BYTES):
                hashes, records, local_results = partitioner(batch[row_slice])
                yield partition_records(records, hashes, is_result=False)
                yield partition_records(
                    local_results, local_results["doc_id"], is_result=True
                )
        release_memory()

    def split_bucket_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_result, kind in ((False, record_dtype), (True, result_dtype)):
                bucketed = _deserialize_blocks(batch, _bucketed_dtype(kind), is_result)
                yield _serialize_blocks(
                    bucketed["record"], bucketed["bucket"], is_result
                )

    def match_bucket(blocks: pa.Table) -> pa.Table:
        matches = match(_deserialize_blocks(blocks, record_dtype, is_result=False))
        results = np.concatenate(
            [matches, _deserialize_blocks(blocks, result_dtype, is_result=True)]
        )
        return pa.table(partition_records(results, results["doc_id"], is_result=True))

    def deduplicate_results(blocks: pa.Table) -> pa.Table:
        # Many buckets produce the same result, so deduplicate before expanding into Spark rows.
        results = _table(_deserialize_blocks(blocks, result_dtype, is_result=True))
        return results.group_by(list(result_dtype.names), use_threads=False).aggregate(
            []
        )

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        if buckets_per_group:
            salt = pmod(
                xxhash64("content"),
                lit(ceil(4 * num_partitions * buckets_per_group / num_buckets)),
            )
            blocks = (
                blocks.repartition("bucket", salt)
                .sortWithinPartitions("bucket")
                .mapInArrow(split_bucket_groups, _SHUFFLE_BLOCK_SCHEMA)
            )
        partitioned = blocks.withColumn(
            "task", col("bucket") % num_partitions
        ).repartitionById(num_partitions, "task")
        return partitioned.groupBy("task", "bucket")

    matched = group_by_bucket(
        df.mapInArrow(partition_batches, _SHUFFLE_BLOCK_SCHEMA)
    ).applyInArrow(match_bucket, _SHUFFLE_BLOCK_SCHEMA)
    return group_by_bucket(matched).applyInArrow(
        deduplicate_results, from_arrow_schema(_table(np.empty(0, result_dtype)).schema)
    )


def make_records(kind: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), kind)
    for name, values in zip(kind.names, fields, strict=True):
        records[name] = values
    return records


def _bucketed_dtype(kind: np.dtype) -> np.dtype:
    return np.dtype([("bucket", "u4"), ("record", kind)])


def _serialize_blocks(
    records: np.ndarray, bucket: np.ndarray, is_result: bool
) -> pa.RecordBatch:
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket_ids, starts = np.unique(bucket[order], return_index=True)
    byte_matrix = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .take(order, axis=0)
    )
    # Transpose into byte planes (all first bytes, then all second bytes, ...) so that ids and positions compress well.
    payloads = [block.T.tobytes() for block in np.split(byte_matrix, starts)[1:]]
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids, pa.int32()),
            "is_result": np.full(len(bucket_ids), is_result),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_blocks(
    blocks: pa.Table | pa.RecordBatch, kind: np.dtype, is_result: bool
) -> np.ndarray:
    payloads = blocks["content"].filter(
        blocks["is_result"].to_numpy(zero_copy_only=False) == is_result
    )
    byte_planes = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(kind.itemsize, -1)
        for payload in payloads
    ]
    return (
        np.hstack(byte_planes).T.copy().view(kind).ravel()
        if byte_planes
        else np.empty(0, kind)
    )


def _table(records: np.ndarray) -> pa.Table:
    return pa.table(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )
