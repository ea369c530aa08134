"""File utilities for jobs, supporting any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class ScratchFolders:
    """Allocates unique scratch directory names under ``parent`` and deletes only its own."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._parent = parent
        self._made: dict[str, str] = {}

    def new_name(self) -> str:
        """Generate and register a unique directory name."""
        name = uuid.uuid4().hex
        self._made[name] = f"{self._parent}/{name}"
        return name

    def discard(self, name: str) -> None:
        """Delete the directory if this instance allocated its name; otherwise do nothing."""
        if name in self._made:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, self._made.pop(name))
            fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically; fail if it already exists."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path; fail if that path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has already published {path}")


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any of the paths already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output {path} already exists")


def require_no_overlap(spark: SparkSession, output: str, inputs: Iterable[str]) -> None:
    """Fail if overwriting ``output`` would delete any of the inputs."""
    output_prefix = _qualify_folder(spark, output)
    for path in inputs:
        if _qualify_folder(spark, path).startswith(output_prefix):
            raise ValueError(f"output {output} would replace the input {path}")


def _qualify_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
