"""Layer tables on shared storage: paths, reads, whole-table writes and staged replacement.

A layered store keeps each table at ``<root>/<layer>/<table>``.  ``write_table`` replaces a
table in place with unpartitioned Snappy Parquet.  ``staged_overwrite`` publishes the new contents as
a version of their own, so readers never meet a missing or half-written table;
``read_table`` finds the current contents of either kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.session import join_path
from stratum.sources.paths import normalize_path
from stratum.sources.versions import VersionStore

LAYERS = ("raw", "processed", "curated")


def layer_path(root: str, layer: str, table: str) -> str:
    """Storage path of ``table`` in ``layer`` under ``root``."""
    return normalize_path(join_path(root, layer, table))


def table_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the current data of the table at ``path``."""
    folder, _, table = normalize_path(path).rpartition("/")
    return VersionStore(spark, folder).state()[1].get(table, [normalize_path(path)])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current contents of a stored table."""
    return spark.read.parquet(*table_folders(spark, path))


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole with unpartitioned Snappy Parquet."""
    target = normalize_path(path)
    if table_folders(df.sparkSession, target) != [target]:
        raise ValueError(f"{target} is published in versions; replace it with staged_overwrite")
    df.write.mode("overwrite").option("compression", "snappy").parquet(target)


def staged_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` so readers find either its old or its new contents.

    The new contents are written beside the old ones and become current in one step, after the
    write has succeeded.  A failed write is removed and leaves the table as it was.  Returns the published
    table, read back.
    """
    folder, _, table = normalize_path(path).rpartition("/")
    with VersionStore(df.sparkSession, folder).publish() as publication:
        written = publication.write(table, df)
    return df.sparkSession.read.parquet(written.path)
