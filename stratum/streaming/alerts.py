"""Alerts for dumps that are overdue when a monthly refresh begins.

Refreshes begin at 07:00 UTC on the first of each month and need every required dump delivered
since the refresh before.  The landing listing streams in; the state is the first and last upload per
month and table.  After each micro-batch the alerts that follow from it are published as a whole,
so an alert appears once the listing has passed its refresh, and a row that arrives late corrects or
withdraws the alerts it disproves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.plans.deliveries import REQUIRED_TABLES
from stratum.session import join_path
from stratum.sources.landing import table_name_of
from stratum.sources.versions import VersionStore
from stratum.streaming.changelog import latest_values, write_changelog

REFRESH_SECONDS = 7 * 3600
ALERTS = "alerts"
UPLOADS = "month date, table_name string, first_at timestamp, last_at timestamp"


def refresh_month(moment: Column) -> Column:
    """First day of the month whose refresh was the last one at ``moment``; independent of the session's time zone."""
    days = F.floor((F.unix_seconds(moment) - REFRESH_SECONDS) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def refresh_at(month: Column) -> Column:
    """The moment at which the refresh of a month begins."""
    return F.timestamp_seconds(F.unix_date(month).cast("long") * 86400 + REFRESH_SECONDS)


def overdue_dumps(uploads: DataFrame) -> DataFrame:
    """(refresh_at, table_name, last_delivered_at): required dumps missing at each passed refresh.

    ``uploads`` has the first and last upload per month and required table, and of all other files
    under a null table.  It has a few rows per month, and so have the alerts.
    """
    span = uploads.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("last > first")
    months = span.select(F.explode(F.expr("sequence(add_months(first, 1), last, interval 1 month)")).alias("refresh"))
    needed = months.select("refresh", F.explode(F.array(*map(F.lit, REQUIRED_TABLES))).alias("table_name"))
    before = needed.join(uploads, "table_name", "left")
    earlier = F.when(F.col("month") < F.col("refresh"), F.struct("month", "last_at"))
    latest = before.groupBy("refresh", "table_name").agg(F.max(earlier).alias("latest"))
    overdue = F.coalesce(F.col("latest.month") < F.add_months("refresh", -1), F.lit(True))
    return latest.where(overdue).select(
        refresh_at(F.col("refresh")).alias("refresh_at"), "table_name", F.col("latest.last_at").alias("last_delivered_at")
    )


def stream_delivery_alerts(listing: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Keep the alerts below ``folder`` up to date as rows of the landing listing arrive."""
    segment = F.substring_index("path", "/", -1)
    table = F.when(F.col("size") > 0, table_name_of(segment))
    uploads = listing.select(
        refresh_month(F.col("modified")).alias("month"),
        F.when(table.isin(*REQUIRED_TABLES), table).alias("table_name"),
        "modified",
    )
    updates = uploads.groupBy("month", "table_name").agg(F.min("modified").alias("first_at"), F.max("modified").alias("last_at"))
    log = join_path(folder, "uploads")

    def publish_alerts(spark: SparkSession) -> None:
        found = overdue_dumps(latest_values(spark, log, ["month", "table_name"], UPLOADS)).coalesce(1)
        before = delivery_alerts(spark, folder)
        if not (found.exceptAll(before).isEmpty() and before.exceptAll(found).isEmpty()):
            with VersionStore(spark, folder).publish() as publication:
                publication.write(ALERTS, found)

    return write_changelog(updates, log, checkpoint, then=publish_alerts)


def delivery_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts as they stand."""
    store = VersionStore(spark, folder)
    if ALERTS in store.state()[1]:
        return store.read(ALERTS)
    return spark.createDataFrame([], "refresh_at timestamp, table_name string, last_delivered_at timestamp")
