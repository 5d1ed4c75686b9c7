"""File and folder utilities built on the same Hadoop FileSystem API that Spark uses for I/O."""

from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted folders that match a glob and contain a ``_SUCCESS`` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def iter_completed_folders_reversed(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Like ``list_completed_folders``, but yield in reverse order and check markers lazily."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    for index in reversed(range(len(statuses))):
        folder = statuses[index].getPath()
        if file_system.exists(folder.suffix("/_SUCCESS")):
            yield folder.toString()


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a short string to the file at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as file:
        file.write(content.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def contains_only_matching(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether ``folder`` is missing or contains only entries that match a glob."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return True
    matches = (
        file_system.globStatus(resolve_hadoop_path(spark, f"{folder}/{pattern}")[1])
        or []
    )
    return len(matches) == len(file_system.listStatus(hadoop_path))


def get_modification_time(spark: SparkSession, path: str) -> datetime | None:
    """Return the modification time of ``path`` in UTC, or ``None`` if it is unavailable."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    # Object stores report 0 for folders.
    epoch_seconds = file_system.getFileStatus(hadoop_path).getModificationTime() // 1000
    return (
        datetime.fromtimestamp(epoch_seconds, timezone.utc) if epoch_seconds else None
    )


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` if ``path`` is missing or is a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getLen()
        if file_system.isFile(hadoop_path)
        else None
    )


def to_local_path(spark: SparkSession, path: str) -> Path | None:
    """Return ``path`` as a local path, or ``None`` if it is on HDFS or an object store."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return quote(file_system.makeQualified(hadoop_path).toString(), safe="/:@")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    if ":" in path and ":/" not in path:
        # Hadoop would parse everything before the colon in a relative path as a URI scheme.
        path = str(Path(path).absolute())
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
