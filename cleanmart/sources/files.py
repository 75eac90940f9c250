"""Helpers for small files and directories, using Spark's Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.getUri().getScheme() == "file":
        # The local file system stores checksums in a sidecar file, which a crash can leave stale.
        file_system = file_system.getRawFileSystem()
    return file_system, path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, location: str) -> list[str]:
    """List the entry names in a directory. A file returns its own name; a missing path, ``[]``."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    file_system, path = _resolve_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


@contextmanager
def interim_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named subdirectory of ``parent``, deleting only that directory on exit."""
    location = f"{parent}/{uuid.uuid4().hex}"
    make_temporary_folder(spark, location)
    try:
        yield location
    finally:
        file_system, path = _resolve_path(spark, location)
        file_system.delete(path, True)
