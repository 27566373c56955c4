"""Credits whose title is not known yet: set aside at first, released once a dump brings the title.

Set-aside credits are the table ``waiting_credits`` of the processed layer.  A release adds rows to
the processed credits and takes them off the waiting ones in one switch of the layer, so each
credit is in exactly one of the two tables, however often a release is run or interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.film import processed_credits, processed_titles
from stratum.session import IterationStore
from stratum.sources.tables import layer_path
from stratum.sources.versions import VersionStore

CREDITS, WAITING = "principals", "waiting_credits"


def mark_known_titles(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Processed credits with ``known``: whether a processed title row has their title."""
    ids = titles.where(F.col("title_id").isNotNull()).select("title_id", F.lit(True).alias("known")).distinct()
    return credits.join(ids, "title_id", "left").select(*credits.columns, F.coalesce("known", F.lit(False)).alias("known"))


def set_aside_credits(spark: SparkSession, root: str, principals: DataFrame, title_basics: DataFrame) -> None:
    """Write the processed credits of a dump, those that name an unknown title to the waiting table.

    Credits without a title id wait for nothing and stay with the others.
    """
    # both tables are parts of the marked credits, so these are joined with the titles only once
    store = IterationStore(spark, "set-aside")
    marked = store.pin(mark_known_titles(processed_credits(principals), processed_titles(title_basics)))
    waits = ~F.col("known") & F.col("title_id").isNotNull()
    with VersionStore(spark, layer_path(root, "processed", "")).publish() as publication:
        publication.write(CREDITS, marked.where(~waits).drop("known"))
        publication.write(WAITING, marked.where(waits).drop("known"))
    store.drop()


def release_orphan_credits(spark: SparkSession, root: str, title_basics: DataFrame) -> DataFrame:
    """Release the waiting credits whose title ``title_basics`` brings.

    They join the processed credits, the others go on waiting.  Returns every credit that waited, with
    ``released``.  Running it again finds the released ones gone and releases nothing twice.
    """
    store = VersionStore(spark, layer_path(root, "processed", ""))
    marked = mark_known_titles(store.read(WAITING), processed_titles(title_basics))
    marked = IterationStore(spark, "release").pin(marked.withColumnRenamed("known", "released"))
    released = marked.where("released").drop("released")
    if not released.isEmpty():
        with store.publish() as publication:
            publication.append(CREDITS, released)
            publication.write(WAITING, marked.where(~F.col("released")).drop("released"))
    return marked
