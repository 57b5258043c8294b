"""Versioned snapshots for atomically replacing or updating results.

Parquet directories cannot be updated in place, and an interrupted overwrite loses data. Each
commit therefore writes to a new directory, then publishes a small numbered manifest listing the
current directories. Readers use the latest manifest, so they never see a partial commit.
Superseded directories are left for the operator's retention policy to clean up.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide import files
from macrotide.concurrency import map_concurrently
from macrotide.sinks.parquet import (
    WriteResult,
    read_folders,
    write_as_dealt,
    write_batched,
)
from macrotide.sinks.partitioning import Partitioning, collect_partition_keys

_VERSION_DIR_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]+")

# Tiered compaction fan-in: the number of appends or lower-tier directories compacted into one.
_CLEANUP_INTERVAL = 16


@dataclass(frozen=True)
class Snapshot:
    """The current ``folders`` under a location and the last streaming batch they include.

    ``companions`` maps names to the directories of small metadata tables for this snapshot.
    """

    number: int = 0
    folders: tuple[str, ...] = ()
    batch_id: int | None = None
    companions: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class SnapshotStore:
    """Manages the published snapshots of a location, independent of data format."""

    spark: SparkSession
    location: str

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if nothing has been published."""
        number = self._newest_number()
        if not number:
            return Snapshot()
        manifest = files.read_metadata_file(self.spark, self._note_path(number))
        return Snapshot(number, tuple(manifest.pop("folders")), **manifest)

    def paths(self) -> list[str]:
        """Return the full paths of the current snapshot's data directories."""
        return [f"{self.location}/{folder}" for folder in self.current().folders]

    def superseded(self) -> list[str]:
        """Return the paths of version directories no longer referenced, for retention cleanup."""
        snapshot = self.current()
        folders = (*snapshot.folders, *snapshot.companions.values())
        referenced = {folder.partition("/")[0] for folder in folders}
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, files.list_names(self.spark, self.location)
        )
        return [
            f"{self.location}/{match[0]}"
            for match in matches
            if match and int(match[1]) <= snapshot.number and match[0] not in referenced
        ]

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether a streaming batch is already committed and must be skipped on replay."""
        last_batch_id = self.current().batch_id
        return last_batch_id is not None and batch_id <= last_batch_id

    def replace_with(self, write_fn: Callable[[str], object]) -> str:
        """Run ``write_fn`` on a new directory, publish it as the full snapshot, return its path."""
        base = self.current()
        folder = self.new_folder(base)
        write_fn(f"{self.location}/{folder}")
        self.publish(base, [folder])
        return f"{self.location}/{folder}"

    def new_folder(self, base: Snapshot) -> str:
        """Generate a unique directory name for the version after ``base``."""
        return f"v{base.number + 1:010d}-{uuid4().hex[:8]}"

    def publish(
        self,
        base: Snapshot,
        folders: Iterable[str],
        batch_id: int | None = None,
        **companions: str,
    ) -> None:
        """Commit ``folders`` as the next snapshot. Fails if ``base`` is no longer current."""
        manifest = {
            "folders": sorted(folders),
            "batch_id": base.batch_id if batch_id is None else batch_id,
            "companions": {**base.companions, **companions},
        }
        files.write_note(self.spark, self._note_path(base.number + 1), manifest)

    def _note_path(self, number: int) -> str:
        return f"{self.location}/_snapshots/{number:010d}.json"

    def _newest_number(self) -> int:
        """Find the latest manifest number by exponential search, as numbering has no gaps."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._note_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound > 1:
            return (
                bisect_left(
                    range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
                )
                - 1
            )
        # Either nothing has been published, or only recent manifests are retained.
        manifest_dir = f"{self.location}/_snapshots"
        names = (
            files.list_names(self.spark, manifest_dir)
            if files.exists(self.spark, manifest_dir)
            else []
        )
        matches = filter(
            None, (re.fullmatch(r"([0-9]+)\.json", name) for name in names)
        )
        return max((int(match[1]) for match in matches), default=0)


@dataclass(frozen=True)
class SnapshotTable(SnapshotStore):
    """A Parquet table with atomic replace, append and merge operations.

    Streaming writers check :meth:`includes_batch` first and pass ``batch_id`` with every commit.
    """

    schema: StructType
    partitioning: Partitioning | None = None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self.current().folders)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the current partitions whose keys appear in ``df``."""
        return self._read(self._touched(self.current(), df))

    def read_companion(self, name: str, schema: StructType) -> DataFrame:
        """Read the latest published version of the named companion table."""
        folder = self.current().companions.get(name)
        return read_folders(
            self.spark, [f"{self.location}/{folder}"] if folder else [], schema
        )

    def replace(
        self, df: DataFrame, batch_id: int | None = None, **companions: DataFrame
    ) -> None:
        """Replace the table with ``df``, and the given ``companions`` in the same commit."""
        self._change(self.current(), (), df, batch_id, companions)

    def append(
        self, df: DataFrame, batch_id: int | None = None, **companions: DataFrame
    ) -> int:
        """Append ``df`` without rewriting data, replace ``companions``, and return the rows added."""
        base = self.current()
        return self._change(base, base.folders, df, batch_id, companions)

    def append_and_tidy(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` and periodically compact recent directories into one using ``merge_fn``.

        Every 16th commit compacts the last 16, every 256th the last 256, and so on. Both directory
        count and write amplification grow only logarithmically with the number of commits.
        """
        base, span = self.current(), 1
        while (base.number + 1) % (span * _CLEANUP_INTERVAL) == 0:
            span *= _CLEANUP_INTERVAL
        to_compact = {
            folder
            for folder in base.folders
            if int(_VERSION_DIR_PATTERN.match(folder)[1]) > base.number + 1 - span
        }
        if to_compact:
            df = merge_fn(self._read(to_compact).unionByName(df)).hint("rebalance")
        self._change(base, set(base.folders) - to_compact, df, batch_id)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to their existing and new rows.

        ``df`` may be evaluated twice, first to find the affected partitions.
        """
        base = self.current()
        affected_folders = self._touched(base, df)
        merged_df = merge_fn(self._read(affected_folders).unionByName(df))
        self._change(
            base, set(base.folders) - set(affected_folders), merged_df, batch_id
        )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.location}/{folder}" for folder in folders]
        return read_folders(self.spark, paths, self.schema)

    def _touched(self, base: Snapshot, df: DataFrame) -> list[str]:
        if self.partitioning is None or not base.folders:
            return list(base.folders)
        column = self.schema[self.partitioning.field]
        keys = collect_partition_keys(
            df.select(F.col(column.name).cast(column.dataType)), self.partitioning
        )
        return [folder for folder in base.folders if folder.rpartition("=")[2] in keys]

    def _change(
        self,
        base: Snapshot,
        retained_folders: Iterable[str],
        df: DataFrame,
        batch_id: int | None,
        companions: Mapping[str, DataFrame] | None = None,
    ) -> int:
        folder = self.new_folder(base)
        companion_folders = {name: self.new_folder(base) for name in companions or ()}
        write_fns = [partial(self._write, df, f"{self.location}/{folder}")]
        for name, companion_folder in companion_folders.items():
            write_fns.append(
                partial(
                    write_as_dealt,
                    companions[name],
                    f"{self.location}/{companion_folder}",
                )
            )
        result, *_ = map_concurrently(
            self.spark, lambda write_fn: write_fn(), write_fns
        )
        if partitioning := self.partitioning:
            added_folders = [
                f"{folder}/{partitioning.name}={key}" for key in result.partition_keys
            ]
        else:
            added_folders = [folder] if result.rows else []
        self.publish(
            base, [*retained_folders, *added_folders], batch_id, **companion_folders
        )
        return result.rows

    def _write(self, df: DataFrame, path: str) -> WriteResult:
        df = df.select(
            *[F.col(column.name).cast(column.dataType) for column in self.schema]
        )
        if partitioning := self.partitioning:
            return write_batched(
                df.withColumn(partitioning.name, partitioning.key()),
                path,
                partitioning.name,
            )
        return write_as_dealt(df, path)
