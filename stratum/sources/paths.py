"""Storage paths and the file system behind them, whichever one a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def normalize_path(path: str) -> str:
    """Collapse doubled slashes (keeping a ``scheme://``) and drop a trailing slash."""
    scheme, sep, rest = path.partition("://")
    if not sep:
        scheme, rest = "", path
    lead = "/" if rest.startswith("/") else ""
    body = "/".join(p for p in rest.split("/") if p)
    return (scheme + "://" if sep else "") + lead + body


def file_system(spark: SparkSession, path: str):
    """(file system, path) handles of the storage that holds ``path``."""
    handle = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return handle.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), handle


def file_names(spark: SparkSession, folder: str, folders: bool = False) -> list[str]:
    """Names of the files, or with ``folders`` the folders, directly below ``folder``, sorted.

    There are none if ``folder`` doesn't exist.
    """
    fs, handle = file_system(spark, folder)
    found = fs.listStatus(handle) if fs.exists(handle) else []
    return sorted(s.getPath().getName() for s in found if s.isDirectory() == folders)
