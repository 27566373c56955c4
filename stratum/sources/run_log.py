"""A lasting log of refresh runs: every table written, and every stage that failed."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stratum.session import join_path
from stratum.sources.paths import file_system
from stratum.sources.versions import TableWrite

SCHEMA = (
    "run string, logged_at timestamp, stage string, table_name string, path string, rows long, seconds double, error string"
)


log = logging.getLogger(__name__)


def log_path(root: str) -> str:
    return join_path(root, "logs", "refresh")


class RunLog:
    """The entries of one run, appended to the log of the store at ``root`` as they happen."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, log_path(root)
        self.run = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"

    def _append(self, *entry: object) -> None:
        log.log(logging.ERROR if entry[-1] else logging.INFO, "run %s: %s", self.run, entry)
        row = (self.run, datetime.now(UTC), *entry)
        self.spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def wrote(self, stage: str, table: TableWrite) -> None:
        """Log a table that ``stage`` has written."""
        self._append(stage, table.table, table.path, table.rows, table.seconds, None)

    @contextmanager
    def watch(self, stage: str) -> Iterator[None]:
        """Log the error if the ``with`` block fails, then let it fail."""
        try:
            yield
        except Exception as error:
            self._append(stage, None, None, None, None, f"{type(error).__name__}: {error}")
            raise


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """All entries of the store at ``root``, of every run."""
    fs, handle = file_system(spark, log_path(root))
    return spark.read.schema(SCHEMA).parquet(log_path(root)) if fs.exists(handle) else spark.createDataFrame([], SCHEMA)
