"""Path and marker file utilities for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if not len(statuses):
        return []
    # Fetch the listing from the JVM as one string, "{path,path}", because each Py4J call takes a millisecond.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:])


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def open_on_worker(uri: str) -> pa.NativeFile:
    """Open a file with Arrow, mapping s3a/s3n URIs to s3. Hadoop is not available on Python workers."""
    fs, path = FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))
    return fs.open_input_file(path)


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Fails without overwriting if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


@dataclass
class ScratchDirectory:
    """A randomly named directory created on initialization. These are the only paths the library deletes."""

    spark: SparkSession
    prefix: str
    path: str = field(init=False)

    def __post_init__(self) -> None:
        self.path = f"{self.prefix}{uuid.uuid4().hex}"
        make_directory(self.spark, self.path)

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)
