"""Month-over-month work on the title dump: diff, merge into the processed table, history.

Two snapshots of the title dump (this month's and next month's) are compared as sets of
distinct full rows per title id.  Every comparison is a grouping on all columns with a
bit per snapshot (``bit_or``), so no row set is ever collected per title and repeats inside
one snapshot are no change.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.cleaning import qcol
from stratum.plans.film import processed_titles
from stratum.session import IterationStore
from stratum.sources.snapshot import snapshot_job
from stratum.sources.tables import read_table, staged_overwrite
from stratum.sources.versions import VersionStore

OLD, NEW = 1, 2


def _tagged_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct full rows of both snapshots with ``sides``: 1 old only, 2 new only, 3 both."""
    cols = [qcol(c) for c in old.columns]
    both = old.select(*cols, F.lit(OLD).alias("_s")).unionByName(new.select(*cols, F.lit(NEW).alias("_s")))
    return both.groupBy(*cols).agg(F.bit_or("_s").alias("sides"))


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "tconst") -> DataFrame:
    """Ids added, removed or changed between two snapshots, with the changed columns.

    A column changed when the set of its distinct values for the id differs between the
    snapshots; changed columns are listed in table order.
    """
    rows = _tagged_rows(old, new)
    per_key = rows.groupBy(key).agg(
        F.bit_or("sides").alias("present"),
        F.max((F.col("sides") != 3).cast("int")).alias("differs"),
    )
    change = (
        F.when(F.col("present") == NEW, "added")
        .when(F.col("present") == OLD, "removed")
        .when(F.col("differs") == 1, "changed")
    )
    changes = per_key.select(key, change.alias("change")).where(F.col("change").isNotNull())

    others = [c for c in old.columns if c != key]
    cells = F.explode(
        F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("name"), qcol(c).alias("value")) for i, c in enumerate(old.columns) if c in others])
    ).alias("cell")
    values = (
        rows.select(key, "sides", cells)
        .groupBy(key, "cell.pos", "cell.name", "cell.value")
        .agg(F.bit_or("sides").alias("sides"))
        .where(F.col("sides") != 3)
        .select(key, "pos", "name")
        .distinct()
    )
    columns = values.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda s: s["name"]).alias("cols")
    )
    joined = changes.join(columns, key, "left")
    changed_columns = F.when(
        F.col("change") == "changed", F.coalesce(F.col("cols"), F.array().cast("array<string>"))
    )
    return joined.select(key, "change", changed_columns.alias("changed_columns"))


def snapshot_diff_titles(title_basics: DataFrame, title_basics_next: DataFrame) -> DataFrame:
    """Titles added, removed or changed from this month's dump to next month's."""
    return snapshot_diff(title_basics, title_basics_next, "tconst")


def merge_snapshot(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``: the merged rows with an ``action``.

    Per key: only in source -> ``inserted``; in both with different distinct row sets ->
    ``updated`` (target rows replaced); same row sets -> ``unchanged``; only in target ->
    deleted (absent from the result).  The result's rows are the distinct source rows.
    """
    rows = _tagged_rows(target, source)
    per_key = rows.groupBy(key).agg(
        F.bit_or("sides").alias("present"),
        F.max((F.col("sides") != 3).cast("int")).alias("differs"),
    )
    action = (
        F.when(F.col("present") == NEW, "inserted")
        .when(F.col("differs") == 1, "updated")
        .otherwise("unchanged")
    )
    actions = per_key.where(F.col("present") != OLD).select(F.col(key).alias("_k"), action.alias("action"))
    current = rows.where(F.col("sides") != OLD).drop("sides")
    joined = current.join(actions, current[key].eqNullSafe(actions["_k"]))
    return joined.select(*[current[c] for c in target.columns], "action")


def upsert_processed_titles(title_basics: DataFrame, title_basics_next: DataFrame) -> DataFrame:
    """Next month's processed titles merged into this month's, with the action per title."""
    target = processed_titles(title_basics).distinct()
    source = processed_titles(title_basics_next).distinct()
    return merge_snapshot(target, source, "title_id")


def apply_title_upsert(spark: SparkSession, table_path: str, next_dump: DataFrame) -> DataFrame:
    """Merge a new raw title dump into the stored processed titles table at ``table_path``.

    The merged table replaces the stored one through a staged overwrite, whatever layout the
    stored one had; a merge that changes nothing writes nothing.  Monthly dumps touch a few
    percent of all titles, spread over every part of the table, so rewriting parts of it
    would save nothing.  Returns the merge result (rows with their action).
    """
    current = read_table(spark, table_path).drop("bucket")
    merged = merge_snapshot(current, processed_titles(next_dump).distinct(), "title_id")
    # the result must not depend on the files it is about to replace
    merged = IterationStore(spark, "title-upsert").pin(merged)
    kept = merged.where(F.col("action") == "unchanged").count()
    if kept < merged.count() or kept < current.distinct().count():
        staged_overwrite(merged.drop("action"), table_path)
    return merged


def publish_monthly_versions(history: DataFrame, folder: str, table: str = "titles") -> DataFrame:
    """Publish each archived monthly dump as the next version of ``table`` below ``folder``.

    The dumps follow each other by month, so the latest one ends up as the current version.  Returns
    the rows of all versions read back from storage, with their ``version``.
    """
    store = VersionStore(history.sparkSession, folder)
    published = []
    for row in history.select("snapshot").distinct().orderBy("snapshot").collect():
        with store.publish() as publication:
            publication.write(table, history.where(F.col("snapshot") == row["snapshot"]))
        published.append(publication.version)
    versions = [store.read(table, v).select(F.lit(v).alias("version"), "*") for v in published]
    return functools.reduce(DataFrame.unionByName, versions) if versions else history.select(F.lit(0).alias("version"), "*")


def title_history_versions(title_basics: DataFrame, title_basics_next: DataFrame) -> DataFrame:
    """Every distinct raw title row of the two snapshots, with first and last snapshot."""
    cols = [qcol(c) for c in title_basics.columns]
    both = title_basics.select(*cols, F.lit(OLD).alias("_n")).unionByName(
        title_basics_next.select(*cols, F.lit(NEW).alias("_n"))
    )
    return both.groupBy(*cols).agg(
        F.min("_n").cast("int").alias("first_snapshot"),
        F.max("_n").cast("int").alias("last_snapshot"),
    ).withColumn("current", F.col("last_snapshot") == NEW)


snapshot_diff_titles_job = snapshot_job(snapshot_diff_titles, "title_basics", "title_basics_next")
upsert_processed_titles_job = snapshot_job(upsert_processed_titles, "title_basics", "title_basics_next")
title_history_versions_job = snapshot_job(title_history_versions, "title_basics", "title_basics_next")
