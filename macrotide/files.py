"""Directory listings and small JSON metadata files on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Captures the physical type, name and logical type of a top-level field in a Parquet schema string.
_PARQUET_FIELD = re.compile(
    r"^  \w+ (\S+) (.+?)(?: \((.+)\))?(?: = \d+)?(?:;| \{)$", re.MULTILINE
)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children. The directory must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def _iter_visible_files(file_system: Any, statuses: Any) -> Iterator[str]:
    for status in statuses:
        path = status.getPath()
        if status.isFile():
            yield path.toString()
        else:
            children = file_system.listStatus(path)
            visible_children = (
                child for child in children if child.getPath().getName()[0] not in "._"
            )
            yield from _iter_visible_files(file_system, visible_children)


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily list the files that a Spark reader would open for a path or glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return _iter_visible_files(file_system, file_system.globStatus(hadoop_path) or ())


def read_parquet_column_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each column in a Parquet footer to its logical type, or its physical type if it has none."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        fields = _PARQUET_FIELD.findall(reader.getFileMetaData().getSchema().toString())
    finally:
        reader.close()
    return {name.lower(): logical or physical for physical, name, logical in fields}


def get_path_version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is rewritten or a directory's files change."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    return f"{size}@{file_system.getFileStatus(hadoop_path).getModificationTime()}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_metadata_file(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file written by :func:`write_note`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON metadata file, so readers never see a partial write."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


class TempDirectory:
    """A uniquely named temporary directory, deleted by :meth:`remove` or on application exit.

    These directories are the only paths that the package ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._file_system, self._created = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the directory immediately. This operation is idempotent."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)
