"""File, directory and JSON metadata helpers for any Hadoop file system configured in Spark."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def data_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Recursively list the files Spark would read, mapping each relative path to a size and mtime fingerprint."""
    return {
        name: f"{status.getLen()}@{status.getModificationTime()}"
        for name, status in _walk(spark, folder)
    }


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has any :func:`data_files`, stopping at the first match."""
    return any(_walk(spark, folder))


def _walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, Any]]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from (
                (f"{name}/{subpath}", file_status)
                for subpath, file_status in _walk(spark, f"{folder}/{name}")
            )
        else:
            yield name, status


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file."""
    copy_args = (*_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target))
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def put_in_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, overwriting any existing file."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.exists(target_path):
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not rename {source} to {target}.")
        return
    # Only the FileContext API can rename over an existing file.
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source_path, target_path, options)


def write_metadata(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small dictionary to a JSON metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note, indent=2, default=str).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file, returning ``{}`` if it is missing or truncated by an interrupted write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


class TempDirectory:
    """A new, uniquely named directory. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._file_system.deleteOnExit(self._location)
