"""Path and small-file utilities built on the Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Append path components to the path or URI `folder`."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def build_glob_pattern(folder: str, pattern: str) -> str:
    """Build a glob pattern under `folder`, escaping any metacharacters in `folder` itself."""
    return join(literal_pattern(folder), pattern)


def last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in `folder` that matches `pattern`, or None."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, build_glob_pattern(folder, pattern)
    )
    matches = file_system.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it.

    Raises:
        FileExistsError: the target already exists. An existing file is never overwritten.
    """
    file_system, target_path = resolve_hadoop_path(spark, join(folder, name))
    _, temp_path = resolve_hadoop_path(spark, join(folder, f".{uuid4().hex}"))
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(join(folder, name))
