"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read and write.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    qualified_path, qualified_other = (
        fs.makeQualified(hadoop_path).toString().rstrip("/")
        for fs, hadoop_path in (
            _resolve_hadoop_path(spark, path),
            _resolve_hadoop_path(spark, other),
        )
    )
    return qualified_path == qualified_other


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file via a temporary path, so readers never see a partial write."""
    with replacing(spark, path) as temp_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary sibling path and rename it to ``path`` only if the block succeeds.

    Nothing is deleted. Existing data is moved to a sibling path prefixed with ``.replaced-``, and
    failed writes keep the ``.draft-`` prefix. Spark's readers ignore these hidden paths.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    suffix = f"{name.replace('=', '-')}-{uuid.uuid4().hex}"
    temp_path, backup_path = (
        f"{parent or '.'}/.{prefix}-{suffix}" for prefix in ("draft", "replaced")
    )
    yield temp_path
    if exists(spark, path):
        _rename(spark, path, backup_path)
    _rename(spark, temp_path, path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
