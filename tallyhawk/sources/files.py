"""Hadoop FileSystem helpers for operations the DataFrame API lacks. They work on any path that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def count_matching(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = _resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def move(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file into ``folder``, creating the directory if needed."""
    (fs, source), (_, target) = _resolve(spark, path), _resolve(
        spark, f"{folder}/{path.rpartition('/')[2]}"
    )
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"{path} could not be moved to {folder}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory and delete it on success. On failure it is kept for the next run to read."""
    path = f"{parent}/stage-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
