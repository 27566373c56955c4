"""The layer catalog: every stored table of a layer exposed as ``<layer>.<table>`` for SQL.

Registration reads the schema from the files, so a table whose files were overwritten or
gained a column is dropped and registered again rather than refreshed (a refresh keeps
the old column list).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratum.sources.paths import file_names
from stratum.sources.tables import LAYERS, layer_path, table_folders


#: Folders that are no tables: hidden ones, and what an interrupted replacement left beside its table.
NO_TABLE = re.compile(r"[_.]|.*\.__(staging|replaced)-")


def stored_tables(spark: SparkSession, root: str, layer: str) -> list[str]:
    """Names of the table folders directly below ``<root>/<layer>`` (metadata listing)."""
    return [n for n in file_names(spark, layer_path(root, layer, ""), folders=True) if not NO_TABLE.match(n)]


def register_layer(spark: SparkSession, root: str, layer: str, tables: Sequence[str] | None = None) -> list[str]:
    """Create database ``layer`` and (re-)register each of its stored tables; returns their names.

    Characters that no catalog name may hold, such as dots, become underscores.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    names = []
    for table in tables if tables is not None else stored_tables(spark, root, layer):
        name = re.sub(r"\W", "_", table)
        qualified = f"`{layer}`.`{name}`"
        if spark.catalog.tableExists(qualified):
            kind = "VIEW" if spark.catalog.getTable(qualified).tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} {qualified}")
        folders = table_folders(spark, layer_path(root, layer, table))
        if len(folders) == 1:
            spark.catalog.createTable(f"{layer}.{name}", path=folders[0], source="parquet")
        else:
            # rows were appended since the table was written, so its data lies in several folders
            parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{f}`" for f in folders)
            spark.sql(f"CREATE VIEW {qualified} AS {parts}")
        names.append(name)
    return names


def register_layers(spark: SparkSession, root: str, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Register every table of every layer; one row per table with its column and row counts.

    Row counts are read through the catalog, so they show what SQL users will see.
    """
    rows = []
    for layer in layers:
        for name in register_layer(spark, root, layer):
            table = spark.table(f"`{layer}`.`{name}`")
            rows.append((layer, name, len(table.columns), table.count()))
    return spark.createDataFrame(rows, "database string, table_name string, n_columns int, rows bigint")


def run_sql(spark: SparkSession, statement: str) -> DataFrame:
    """Answer an analyst's SQL statement over the registered layer tables."""
    return spark.sql(statement)
