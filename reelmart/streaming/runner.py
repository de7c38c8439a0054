"""Stream incoming files into a TableStore with exactly-once semantics.

The checkpoint is stored under the store's root, and Spark replays at most the last micro-batch after a restart. Each
micro-batch's output is published atomically under its batch ID, so a replay can skip an already committed batch.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelmart.sources.files import CSV_DIALECT
from reelmart.storage.scratch import scratch_scope
from reelmart.storage.store import Snapshot, TableStore

_FORMAT_OPTIONS = {
    "csv": {**CSV_DIALECT, "multiLine": True, "enforceSchema": False},
    "json": {"multiLine": True, "mode": "FAILFAST"},
}

# Maximum attempts per micro-batch before failing on write conflicts with concurrent jobs.
MAX_ATTEMPTS = 3

BatchWriter = Callable[[DataFrame], Mapping[str, Snapshot]]


@dataclass(frozen=True)
class FileStreamSource:
    """Path, format and trigger settings for a streaming file source.

    With a trigger ``interval`` such as "1 minute", the stream runs until stopped; otherwise it processes the available
    files and exits. A backlog is split into micro-batches of ``batch_bytes``, which limits reprocessing on restart.
    """

    path: str
    format: str = "parquet"
    interval: str | None = None
    batch_bytes: int = 256 << 30

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        options = {
            **_FORMAT_OPTIONS.get(self.format, {}),
            "maxBytesPerTrigger": self.batch_bytes,
        }
        # Spark treats a plain path as a directory. A glob with one alternative also matches a single file.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return spark.readStream.load(
            f"{parent}{separator}{{{name}}}", self.format, schema, **options
        )


def run_incremental_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    write_batch: BatchWriter,
    interval: str | None,
) -> None:
    """Publish the output of ``write_batch`` exactly once per micro-batch, on top of other jobs' latest commits."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = f"{name}:{batch_id}"
        for attempts_left in reversed(range(MAX_ATTEMPTS)):
            store.reload()
            if any(snapshot.run_id == run_id for snapshot in store.snapshots.values()):
                return
            try:
                with scratch_scope(store.spark):
                    return store.publish(write_batch(batch_df), run_id)
            except FileExistsError:
                if not attempts_left:
                    raise

    _run_query(name, stream_df.writeStream.foreachBatch(publish_batch), store, interval)


def run_aggregate_stream(
    name: str, totals_df: DataFrame, store: TableStore, interval: str | None
) -> None:
    """Overwrite table ``name`` with a streaming aggregate of bounded size after each micro-batch."""
    writer = totals_df.writeStream.outputMode("complete")
    _run_query(
        name,
        writer.foreachBatch(lambda batch_df, _: store.replace({name: batch_df})),
        store,
        interval,
    )


def _run_query(
    name: str, writer: DataStreamWriter, store: TableStore, interval: str | None
) -> None:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{store.root}/_streams/{name}").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
