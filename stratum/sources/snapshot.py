"""Reading a dump snapshot: one Parquet dataset per dump, ``<folder>/<table>.parquet``.

A snapshot folder holds the raw dumps of one delivery (``title_basics``, ``name_basics``,
``principals`` and, when available, next month's ``title_basics_next``) as text columns.
``snapshot_job`` turns a DataFrame-level job into a callable of ``(spark, folder)``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stratum.session import join_path


def read_snapshot_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The dump ``table`` of the snapshot stored under ``folder``."""
    return spark.read.parquet(join_path(folder, f"{table}.parquet"))


def snapshot_job(
    fn: Callable[..., DataFrame], *tables: str, **params: object
) -> Callable[[SparkSession, str], DataFrame]:
    """Wrap ``fn(*dump_frames, **params)`` as ``job(spark, folder, **params)`` reading ``tables``."""

    @functools.wraps(fn)
    def job(spark: SparkSession, folder: str, **given: object) -> DataFrame:
        frames = [read_snapshot_table(spark, folder, t) for t in tables]
        return fn(*frames, **(params | given))

    job.__doc__ = (fn.__doc__ or "") + f"\n\nReads the snapshot dumps {', '.join(tables)}."
    return job
