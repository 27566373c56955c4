"""Reports on the landing area: which monthly deliveries are fit for a refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.sources.landing import table_name_of
from stratum.sources.snapshot import snapshot_job

#: The dumps a refresh needs, in ascending order.
REQUIRED_TABLES = ("name_basics", "principals", "title_basics")


def batch_of(path: Column) -> Column:
    """The delivery's batch folder, null for paths outside of any."""
    batch = F.regexp_extract(path, r"^(.*?/batch=[^/]*/)", 1)
    return F.when(batch != "", batch)


def delivery_readiness(landing_files: DataFrame) -> DataFrame:
    """Which deliveries are complete, and the newest complete one as ``chosen`` for the refresh.

    A required table is missing without a dump file of some size and colliding with several dump files.
    """
    is_file = ~F.col("path").endswith("/")
    files = landing_files.select(
        batch_of(F.col("path")).alias("batch"),
        "size",
        F.when(is_file, F.col("modified")).alias("modified"),
        F.when(is_file, table_name_of(F.substring_index("path", "/", -1))).alias("table_name"),
    ).where(F.col("batch").isNotNull())

    def tables_where(condition) -> Column:
        listed = F.array(*(F.when(condition(F.col("table_name") == t), F.lit(t)) for t in REQUIRED_TABLES))
        return F.filter(listed, lambda t: t.isNotNull())

    batches = files.groupBy("batch").agg(
        tables_where(lambda own: F.count_if(own & (F.col("size") > 0)) == 0).alias("missing_tables"),
        tables_where(lambda own: F.count_if(own) > 1).alias("colliding_tables"),
        F.max("modified").alias("delivered_at"),
    ).withColumn("ready", (F.size("missing_tables") == 0) & (F.size("colliding_tables") == 0))
    newest = batches.where("ready").agg(F.max(F.struct("delivered_at", "batch"))["batch"].alias("batch"))
    chosen = newest.select("batch", F.lit(True).alias("chosen"))
    # one row at most, so the batches stay where they are
    return batches.join(F.broadcast(chosen), "batch", "left").select(
        "batch", "missing_tables", "colliding_tables", "ready", "delivered_at",
        F.coalesce("chosen", F.lit(False)).alias("chosen"),
    )


delivery_readiness_job = snapshot_job(delivery_readiness, "landing_files")
