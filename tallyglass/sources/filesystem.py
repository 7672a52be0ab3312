"""Path and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as it appears in file listings."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small ASCII file, even if partially written. Return an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(_get_raw_file_system(spark, file_system).open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("ascii")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(
        _get_raw_file_system(spark, file_system).create(hadoop_path)
    ) as stream:
        stream.write(text.encode("ascii"))


def make_dir(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, ignoring the failure if another writer created ``target`` first."""
    file_system, target_path = _resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    try:
        if not _get_raw_file_system(spark, file_system).rename(
            _resolve_path(spark, source)[1], target_path
        ):
            raise OSError(f"could not move {source} to {target}")
    except (OSError, Py4JJavaError):
        if not file_system.exists(target_path):
            raise


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on a directory that the caller has just named and created."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_raw_file_system(spark: SparkSession, file_system):
    """Unwrap the file system to bypass Hadoop's local checksum sidecar files, which a crash could leave out of sync."""
    has_checksums = is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    )
    return file_system.getRawFileSystem() if has_checksums else file_system


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
