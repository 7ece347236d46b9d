"""Hadoop FileSystem helpers for the marker files that track progress alongside a job's output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def find_existing_paths(
    spark: SparkSession, directory: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the given names that exist in ``directory``, without listing its contents."""
    file_system, _ = _locate(spark, directory)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return [
        path
        for path in (f"{directory}/{name}" for name in names)
        if file_system.exists(path_class(path))
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and host that Spark would use."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file or directory at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, path: str, content: str) -> None:
    """Write a single-line marker file at ``path``, overwriting any existing file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(f"{content}\n".encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the marker's content, or an empty string if it is missing or partially written (no trailing newline)."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return text[:-1] if text.endswith("\n") else ""
