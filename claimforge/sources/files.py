"""File system helpers that use Spark's Hadoop configuration, so they work on any storage Spark can read."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Write options that enable the success marker even if the cluster disables it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists as a file or directory."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def require(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``, which may be relative."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).depth()


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Create a ``_SUCCESS`` marker in ``directory``, as Spark does after a successful write."""
    filesystem, hadoop_path = _resolve(spark, f"{directory}/{SUCCESS_MARKER}")
    filesystem.create(hadoop_path).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short ``text`` to ``path``, overwriting any existing file."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`, or return an empty string if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    with closing(filesystem.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names_descending(
    spark: SparkSession, directory: str, pattern: str
) -> Iterator[str]:
    """Yield names in ``directory`` that match a glob in descending order, fetching them lazily from the JVM."""
    filesystem, glob = _resolve(spark, f"{escape_glob(directory)}/{pattern}")
    return (
        entry.getPath().getName()
        for entry in reversed(filesystem.globStatus(glob) or [])
    )
