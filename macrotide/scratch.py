"""Intermediate tables stored in the cluster's shared checkpoint directory.

Data written here survives executor loss, so a job that reads it back does not have to recompute
it when nodes fail.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from macrotide import files

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_dir = files.TempDirectory(
        spark, Path(tempfile.gettempdir()).as_uri(), "macrotide"
    )
    sc.setCheckpointDir(local_dir.path)
    return sc.getCheckpointDir()


def _create_temp_folder(
    spark: SparkSession, label: str, exit_stack: ExitStack | None
) -> files.TempDirectory:
    temp_dir = files.TempDirectory(
        spark, _get_checkpoint_dir(spark), f"macrotide-{label}"
    )
    if exit_stack is not None:
        exit_stack.callback(temp_dir.remove)
    return temp_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the enclosing scope or application exits."""
    return _create_temp_folder(spark, label, _current_scope.get()).path


@contextmanager
def scope() -> Iterator[None]:
    """Delete the scratch directories created in this block on exit, as long-running jobs must."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_current_scope.reset, _current_scope.set(exit_stack))
        yield


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage."""
    return _write_and_read_back(rows, new_folder(rows.sparkSession, "stage"))


class CheckpointSlot:
    """A checkpoint that is replaced on each iteration, tied to the scope it was created in."""

    def __init__(self) -> None:
        self._lifetime = _current_scope.get()
        self._folder: files.TempDirectory | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint, which they may derive from."""
        previous_dir = self._folder
        self._folder = _create_temp_folder(rows.sparkSession, "step", self._lifetime)
        checkpoint_df = _write_and_read_back(rows, self._folder.path)
        if previous_dir is not None:
            previous_dir.remove()
        return checkpoint_df
