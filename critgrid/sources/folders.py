"""Folder entries as the file system has them.

Spark's own file sources leave out folders, empty files and names that start
with ``_`` or ``.``. Whether an export arrived shows in any entry, so these
listings ask the Hadoop file system that Spark reads through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

ENTRY_SCHEMA = "path string, folder string, name string, size_bytes bigint, modified_at timestamp_ntz, is_dir boolean"

Entry = tuple[str, str, str, int, dt.datetime, bool]


def list_entries(spark: SparkSession, folders: list[str], recursive: bool = False) -> list[Entry]:
    """(path, folder, name, size, time of the last change in UTC, is a folder) of every entry; paths of folders end in ``/``."""
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    file_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found: list[Entry] = []
    waiting = [file_path(folder) for folder in reversed(folders)]
    while waiting:
        folder = waiting.pop()
        inside = []
        for status in folder.getFileSystem(configuration).listStatus(folder):
            path, is_dir = status.getPath(), status.isDirectory()
            changed = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc).replace(tzinfo=None)
            text = path.toString()
            found.append((f"{text}/" if is_dir else text, path.getParent().toString(), path.getName(), 0 if is_dir else status.getLen(), changed, is_dir))
            if is_dir and recursive:
                inside.append(path)
        waiting += reversed(inside)
    return found
