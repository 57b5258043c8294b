"""Append-only tables, each a Parquet folder with its spec stored alongside the data.

Files are never modified or deleted. Rewriting a partition creates a new folder under
``_rewritten``. A single snapshot commit makes that folder current and supersedes the old appends.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide import files
from macrotide.operators.joins import join_lookup, join_nulls_equal
from macrotide.sinks.parquet import (
    MAX_FILE_ROWS,
    WriteResult,
    read_folders,
    write_as_dealt,
    write_batched,
    write_id_from_path,
)
from macrotide.sinks.partitioning import (
    NULL_PARTITION_VALUE,
    partition_key_to_string,
    collect_partition_keys,
)
from macrotide.sinks.snapshots import Snapshot, SnapshotStore
from macrotide.sinks.specs import TableSpec

_TABLE_SPEC_FILE = "_table.json"

# These names contain a space, so they cannot collide with a declared column.
FILE_COLUMN = "stored file"
ROW_COLUMN = "stored row"


@dataclass(frozen=True)
class Table:
    """An append-only Parquet table. Obtain instances from a :class:`Warehouse`."""

    spark: SparkSession
    location: str
    spec: TableSpec

    @property
    def _stored_schema(self) -> StructType:
        schema = StructType(list(self.spec.schema))
        if self.spec.partitioning:
            schema.add(self.spec.partition_column, self.spec.partitioning.key_type)
        return schema

    def scan(self) -> DataFrame:
        """Read all rows, including the partition column if the table has one."""
        if self._rewrites.current().number:
            return self._with_partition_column(
                self._read_partitions(self._stored_keys())
            )
        return self.spark.read.schema(self._stored_schema).parquet(self.location)

    def read_with_files(self, partition_keys: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), adding ``FILE_COLUMN`` and ``ROW_COLUMN``."""

        def read_with_metadata(folders: list[str]) -> DataFrame:
            df = read_folders(self.spark, folders, self.spec.schema)
            if not folders:
                return df.withColumns({FILE_COLUMN: F.lit(""), ROW_COLUMN: F.lit(0)})
            metadata = F.col("_metadata")
            return df.withColumns(
                {FILE_COLUMN: metadata.file_path, ROW_COLUMN: metadata.row_index}
            )

        partition_keys = (
            self._stored_keys() if partition_keys is None else set(partition_keys)
        )
        appended_df = read_with_metadata(
            self._folders(partition_keys & self._appended_keys())
        )
        snapshot = self._rewrites.current()
        if not snapshot.number:
            return appended_df
        # Spark applies path filters during file listing, so superseded files are never opened.
        current_df = appended_df.where(
            ~write_id_from_path(F.col(FILE_COLUMN)).isin(self._retired(snapshot))
        )
        rewritten_folders = [
            folder
            for folder in snapshot.folders
            if _parse_partition_key(folder) in partition_keys
        ]
        return current_df.union(
            read_with_metadata(
                [f"{self._rewrites.location}/{folder}" for folder in rewritten_folders]
            )
        )

    def read(self) -> DataFrame:
        """Read all rows, selecting only the declared columns."""
        return self.scan().select(*self.spec.schema.names)

    def read_between(self, first: date | int, last: date | int) -> DataFrame:
        """Read rows whose partition field falls in an inclusive date or integer range.

        Partitions outside the range are pruned before file listing, because listing all of a large
        table takes longer than reading a few partitions.
        """
        partitioning = self.spec.partitioning
        if partitioning is None:
            raise ValueError(f"table {self.spec.name} is not partitioned")
        partition_keys = [
            key
            for key in self._stored_keys() - {NULL_PARTITION_VALUE}
            if partitioning.overlaps(key, first, last)
        ]
        return self._read_partitions(partition_keys).where(
            partitioning.between(first, last)
        )

    def read_since(self, column: str, start: date | datetime | None) -> DataFrame:
        """Read rows on or after the date of ``start`` (all if None), pruning where possible."""
        if start is None:
            return self.read()
        start_date = start.date() if isinstance(start, datetime) else start
        if self.spec.partitioning and self.spec.partitioning.field == column:
            return self.read_between(start_date, date.max)
        return self.read().where(F.col(column) >= start_date)

    def without_stored_keys(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table.

        If the key includes the partition field, only overlapping partitions are checked. Rows in
        new partitions, usually most of a load, then skip the anti join.
        """
        partitioning = self.spec.partitioning
        if not partitioning or partitioning.field not in join_keys:
            return _exclude_existing_keys(df, self.read(), join_keys)
        overlapping_partitions = sorted(
            self._stored_keys() & collect_partition_keys(df, partitioning)
        )
        if not overlapping_partitions:
            return df
        in_existing_partition = partition_key_to_string(partitioning.key()).isin(
            overlapping_partitions
        )
        unmatched_df = _exclude_existing_keys(
            df.where(in_existing_partition),
            self._read_partitions(overlapping_partitions),
            join_keys,
        )
        return df.where(~in_existing_partition).unionByName(unmatched_df)

    def append(self, df: DataFrame, max_file_rows: int = MAX_FILE_ROWS) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written.

        A schema mismatch is rejected before anything is written.
        """
        return self._write(df, max_file_rows).rows

    def append_as_dealt(self, df: DataFrame) -> int:
        """Like :meth:`append`, but without a shuffle: each task writes its own files."""
        conformed_df = self._with_partition_column(self.spec.conform(df))
        return write_as_dealt(
            conformed_df, self.location, self.spec.partition_column
        ).rows

    def append_and_read_back(self, df: DataFrame) -> tuple[int, DataFrame]:
        """Like :meth:`append`, but also return a DataFrame over only the newly written files."""
        result = self._write(df, MAX_FILE_ROWS)
        folders = self._folders(result.partition_keys)
        appended_df = read_folders(
            self.spark, folders, self.spec.schema, result.file_prefix
        )
        return result.rows, appended_df

    def append_noting(self, df: DataFrame, observed_col: Column) -> tuple[int, list]:
        """Like :meth:`append`, but also return the sorted values of a low-cardinality column."""
        result = self._write(df, MAX_FILE_ROWS, observed_col)
        return result.rows, sorted(result.noted)

    def rewrite(
        self,
        partition_keys: Sequence[str],
        df: DataFrame,
        max_file_rows: int = MAX_FILE_ROWS,
    ) -> None:
        """Atomically overwrite the given partitions with ``df``. Each task writes its own files."""
        base_snapshot = self._rewrites.current()
        write_ids_df = (
            self.read_with_files(partition_keys)
            .select(write_id_from_path(F.col(FILE_COLUMN)))
            .distinct()
        )
        superseded_ids = {
            *self._retired(base_snapshot),
            *(write_id for (write_id,) in write_ids_df.collect()),
        }
        folder = self._rewrites.new_folder(base_snapshot)
        column = self.spec.partition_column
        path = f"{self._rewrites.location}/{folder}"
        conformed_df = self._with_partition_column(self.spec.conform(df))
        result = write_as_dealt(conformed_df, path, column, max_file_rows)
        files.write_note(
            self.spark, f"{path}/_retired.json", {"appends": sorted(superseded_ids)}
        )
        retained_folders = [
            existing
            for existing in base_snapshot.folders
            if _parse_partition_key(existing) not in partition_keys
        ]
        new_folders = [f"{folder}/{column}={key}" for key in result.partition_keys]
        self._rewrites.publish(
            base_snapshot, [*retained_folders, *new_folders], retired=folder
        )

    def register(self, database: str) -> None:
        """Register the table and its current partitions in the Spark catalog under ``database``."""
        if self._rewrites.current().number:
            raise ValueError(
                f"the catalog cannot follow the rewrites of {self.spec.name}"
            )
        escaped_database = database.replace("`", "``")
        qualified_name = f"`{escaped_database}`.`{self.spec.name}`"
        column = self.spec.partition_column
        partition_clause = f"PARTITIONED BY (`{column}`)" if column else ""
        escaped_location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({self._stored_schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION '{escaped_location}'"
        )
        if column:
            self.spark.catalog.recoverPartitions(qualified_name)
        self.spark.catalog.refreshTable(qualified_name)

    @property
    def _rewrites(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.location}/_rewritten")

    def _retired(self, state: Snapshot) -> list[str]:
        if not state.number:
            return []
        metadata_path = (
            f"{self._rewrites.location}/{state.companions['retired']}/_retired.json"
        )
        return files.read_metadata_file(self.spark, metadata_path)["appends"]

    def _with_partition_column(self, df: DataFrame) -> DataFrame:
        partitioning = self.spec.partitioning
        return (
            df.withColumn(self.spec.partition_column, partitioning.key())
            if partitioning
            else df
        )

    def _write(
        self, df: DataFrame, max_file_rows: int, observed_col: Column | None = None
    ) -> WriteResult:
        conformed_df = self._with_partition_column(self.spec.conform(df))
        return write_batched(
            conformed_df,
            self.location,
            self.spec.partition_column,
            max_file_rows,
            observed_col,
        )

    def _stored_keys(self) -> set[str]:
        return self._appended_keys() | set(
            map(_parse_partition_key, self._rewrites.current().folders)
        )

    def _appended_keys(self) -> set[str]:
        entries = (
            name.partition("=") for name in files.list_names(self.spark, self.location)
        )
        return {
            key for column, _, key in entries if column == self.spec.partition_column
        }

    def _folders(self, partition_keys: Iterable[str]) -> list[str]:
        column = self.spec.partition_column
        return (
            [f"{self.location}/{column}={key}" for key in partition_keys]
            if column
            else [self.location]
        )

    def _read_partitions(self, partition_keys: Iterable[str]) -> DataFrame:
        return self.read_with_files(partition_keys).drop(FILE_COLUMN, ROW_COLUMN)


def _exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    # The table is by far the larger side, so first reduce it with a semi join on the incoming keys.
    matched_df = join_lookup(
        existing_df, df.select(*join_keys), join_keys, "left_semi", nulls_equal=True
    )
    return join_nulls_equal(
        df, matched_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def _parse_partition_key(folder: str) -> str:
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class Warehouse:
    """A root folder with one subfolder per table. No metastore is required."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        """Return the table's path, whether or not the table exists."""
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, f"{self.path(name)}/{_TABLE_SPEC_FILE}")

    def names(self) -> list[str]:
        """List the names of all existing tables."""
        if not files.exists(self.spark, self.location):
            return []
        return list(filter(self.has, files.list_names(self.spark, self.location)))

    def open(self, name: str) -> Table:
        """Open an existing table using the spec it was created with."""
        declaration = files.read_metadata_file(
            self.spark, f"{self.path(name)}/{_TABLE_SPEC_FILE}"
        )
        return Table(
            self.spark, self.path(name), TableSpec.from_declaration(name, declaration)
        )

    def ensure(self, spec: TableSpec) -> Table:
        """Create the table from ``spec`` if it does not exist; otherwise open it unchanged."""
        if self.has(spec.name):
            return self.open(spec.name)
        location = self.path(spec.name)
        files.write_note(
            self.spark, f"{location}/{_TABLE_SPEC_FILE}", spec.to_declaration()
        )
        return Table(self.spark, location, spec)
