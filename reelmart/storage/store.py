"""A store of named Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new one, so a failure in between loses data. Here every
write goes to a new folder and only becomes visible once a small versioned manifest references it::

    <root>/fact_movies/<random>/part-*.parquet
    <root>/_manifests/0000000007.json          the highest version is current

Files are never modified or deleted, so writes do not affect readers; ``unused_folders`` lists what a retention
policy may delete. Jobs may write different tables concurrently; if two change the same table, one fails.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.frames import create_empty_df
from reelmart.session import map_concurrently
from reelmart.storage.files import Location

log = logging.getLogger(__name__)

# Once a table spans this many folders, the next append first compacts the smaller half into a single folder.
MAX_FOLDERS = 100


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its Parquet folders or files, and the id of the run that published it.

    For tables managed by ``storage.ranges``, ``ranges`` holds the min key, max key and row count of each file.
    """

    paths: list[str]
    schema: str
    run_id: str | None = None
    ranges: dict[str, list] = field(default_factory=dict)

    def split_last(self) -> tuple["Snapshot", "Snapshot"]:
        """Return two snapshots: the table before its latest append, and the appended data."""
        return replace(self, paths=self.paths[:-1]), replace(
            self, paths=self.paths[-1:]
        )


class TableStore:
    """The tables under ``root``, as of this instance's creation or its latest reload or publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).uri
        self._manifests = Location(spark, f"{self.root}/_manifests")
        self.reload()

    def reload(self) -> None:
        """Load the latest manifest to pick up changes published by other jobs."""
        versions = [
            int(name[:-5]) for name in self._manifests.names() if name.endswith(".json")
        ]
        self._version = max(versions, default=0)
        manifest = (
            json.loads(self._manifest(self._version).read_text()) if versions else {}
        )
        self.snapshots = {name: Snapshot(**entry) for name, entry in manifest.items()}

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the published table ``name``. If ``schema`` is given, apply it and treat a missing table as empty."""
        snapshot = self.snapshots.get(name)
        if schema:
            return self.open(Snapshot(snapshot.paths if snapshot else [], schema))
        if not snapshot:
            raise LookupError(f"{self.root} holds no table {name!r}")
        return self.open(snapshot)

    def open(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot, whether or not it has been published."""
        if not snapshot.paths:
            return create_empty_df(self.spark, snapshot.schema)
        return self.spark.read.schema(snapshot.schema).parquet(*self.folders(snapshot))

    def folders(self, snapshot: Snapshot) -> list[str]:
        """Return a snapshot's absolute paths. Internal paths are stored as relative so the store can be moved."""
        return [
            path if ":/" in path else f"{self.root}/{path}" for path in snapshot.paths
        ]

    def published_by(self, run_id: str | None, *names: str) -> bool:
        """Return whether run ``run_id`` published the current snapshot of every table in ``names``."""
        return run_id is not None and all(
            name in self.snapshots and self.snapshots[name].run_id == run_id
            for name in names
        )

    def write(self, name: str, df: DataFrame, append: bool = False) -> Snapshot:
        """Write a new snapshot of a table without publishing it. With ``append``, existing rows are kept."""
        path = f"{name}/{uuid4().hex}"
        df.write.parquet(f"{self.root}/{path}")
        snapshot = Snapshot(
            [path],
            ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes),
        )
        return self._appended(name, snapshot) if append else snapshot

    def _appended(self, name: str, snapshot: Snapshot) -> Snapshot:
        """Return a snapshot of table ``name`` with ``snapshot`` appended, compacting existing folders if needed."""
        existing_paths = self.snapshots[name].paths if name in self.snapshots else []
        if len(existing_paths) >= MAX_FOLDERS:
            sizes = [
                Location(self.spark, folder).size()
                for folder in self.folders(self.snapshots[name])
            ]
            by_size = [path for _, path in sorted(zip(sizes, existing_paths))]
            small_paths = by_size[: len(existing_paths) // 2 + 1]
            large_paths = by_size[len(existing_paths) // 2 + 1 :]
            existing_paths = [
                *large_paths,
                *self.write(
                    name, self.open(replace(snapshot, paths=small_paths))
                ).paths,
            ]
        return replace(snapshot, paths=[*existing_paths, *snapshot.paths])

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Snapshot]:
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def publish(
        self,
        snapshots: Mapping[str, Snapshot],
        run_id: str | None = None,
        based_on: Mapping[str, Snapshot] | None = None,
    ) -> None:
        """Atomically commit the given snapshots, leaving other tables unchanged.

        Raises FileExistsError on a write conflict: another job has changed one of these tables since the
        ``based_on`` snapshots, which default to this instance's current ones.
        """
        base_snapshots = self.snapshots if based_on is None else based_on
        if self._manifest(self._version + 1).exists():
            self.reload()
        if conflicts := [
            name
            for name in snapshots
            if self.snapshots.get(name) != base_snapshots.get(name)
        ]:
            raise FileExistsError(
                f"Another job has changed {', '.join(conflicts)} in {self.root}"
            )
        merged_snapshots = self.snapshots | {
            name: replace(new, run_id=run_id) for name, new in snapshots.items()
        }
        manifest = {
            name: asdict(snapshot) for name, snapshot in merged_snapshots.items()
        }
        self._manifest(self._version + 1).create_text(json.dumps(manifest, indent=1))
        self._version += 1
        self.snapshots = merged_snapshots
        log.info("Published %s in %s", ", ".join(snapshots), self.root)

    def replace(
        self, tables: Mapping[str, DataFrame], run_id: str | None = None
    ) -> None:
        """Write the tables concurrently and publish them in a single commit."""
        self.publish(self.write_all(tables), run_id)

    def unused_folders(self) -> list[str]:
        """List data folders that no current table references: superseded snapshots and orphans of interrupted runs.

        For a partially referenced folder, the superseded files are listed individually.
        """
        used_paths = {
            path
            for snapshot in self.snapshots.values()
            for path in self.folders(snapshot)
        }
        used_parents = {
            path.rpartition("/")[0]
            for path in used_paths
            if path.startswith(f"{self.root}/")
        }
        parents = used_parents | {f"{self.root}/{name}" for name in self.snapshots}
        existing_paths = {
            f"{parent}/{name}"
            for parent in parents
            for name in Location(self.spark, parent).names()
        }
        return sorted(
            path
            for path in existing_paths - used_paths - used_parents
            if not path.endswith("/_SUCCESS")
        )

    def _manifest(self, version: int) -> Location:
        return self._manifests.child(f"{version:010d}.json")
