"""Jobs that publish tables: merges, quarantine, bridges and the schema gate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stratum.plans import catalogue, quality, snapshots
from stratum.plans.film import processed_titles
from stratum.sources.snapshot import read_snapshot_table
from stratum.sources.tables import read_table, write_table
from tests.conftest import assert_same_bag, rows_of, sf_dir


def _files(folder):
    return {f for _, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


@pytest.mark.parametrize("buckets", [0, 4])
def test_title_upsert_keeps_every_title(spark, scratch_dir, buckets):
    """Whatever layout the stored table had, the merge leaves exactly next month's titles."""
    new = read_snapshot_table(spark, sf_dir("sf0.001"), "title_basics_next")
    old = processed_titles(read_snapshot_table(spark, sf_dir("sf0.001"), "title_basics")).distinct()
    table = os.path.join(scratch_dir, "processed", "title_basics")
    if buckets:
        bucketed = old.withColumn("bucket", F.pmod(F.xxhash64("title_id"), F.lit(buckets)))
        bucketed.write.partitionBy("bucket").parquet(table)
    else:
        write_table(old, table)
    merged = snapshots.apply_title_upsert(spark, table, new)
    expected = rows_of(processed_titles(new).distinct())
    assert_same_bag(rows_of(merged.drop("action")), expected)
    assert_same_bag(rows_of(read_table(spark, table)), expected)
    before = _files(table)
    again = snapshots.apply_title_upsert(spark, table, new)
    assert {r.action for r in again.select("action").distinct().collect()} == {"unchanged"}
    assert _files(table) == before


def test_title_upsert_after_deletions(spark, scratch_dir):
    dump = read_snapshot_table(spark, sf_dir("sf0.001"), "title_basics")
    table = os.path.join(scratch_dir, "titles")
    write_table(processed_titles(dump).distinct(), table)
    fewer = dump.where(F.pmod(F.xxhash64("tconst"), F.lit(4)) != 1)
    for step in (fewer, fewer.withColumn("primaryTitle", F.upper("primaryTitle"))):
        snapshots.apply_title_upsert(spark, table, step)
        assert_same_bag(rows_of(read_table(spark, table)), rows_of(processed_titles(step).distinct()))


def test_quarantine_splits_rows(spark, scratch_dir):
    titles = read_snapshot_table(spark, sf_dir("odd"), "title_basics")
    valid_path, bad_path = os.path.join(scratch_dir, "valid"), os.path.join(scratch_dir, "quarantine")
    quality.write_title_quarantine(titles, valid_path, bad_path)
    valid, bad = spark.read.parquet(valid_path), spark.read.parquet(bad_path)
    assert valid.count() + bad.count() == titles.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert valid.columns == titles.columns


def test_schema_gate_fails_on_missing_column(spark, scratch_dir):
    folder = sf_dir("sf0.001")
    report = quality.check_snapshot_schema(spark, folder)
    assert {r.status for r in report.collect()} <= {"ok", "extra"}
    broken = os.path.join(scratch_dir, "snapshot")
    for table in ("name_basics", "principals"):
        read_snapshot_table(spark, folder, table).write.parquet(os.path.join(broken, f"{table}.parquet"))
    read_snapshot_table(spark, folder, "title_basics").drop("genres").write.parquet(
        os.path.join(broken, "title_basics.parquet")
    )
    with pytest.raises(ValueError, match="title_basics.genres"):
        quality.check_snapshot_schema(spark, broken)


def test_bridge_tables_are_published(spark, scratch_dir):
    folder = sf_dir("sf0.01")
    people = read_snapshot_table(spark, folder, "name_basics")
    titles = read_snapshot_table(spark, folder, "title_basics")
    paths = catalogue.write_bridge_tables(people, titles, scratch_dir)
    assert_same_bag(rows_of(read_table(spark, paths["known_for_pairs"])), rows_of(catalogue.known_for_pairs(people)))
    assert_same_bag(rows_of(read_table(spark, paths["title_genre_bridge"])), rows_of(catalogue.title_genre_bridge(titles)))


def test_reregistering_shows_new_rows_and_columns(spark, scratch_dir):
    from stratum.sources.catalog import register_layers
    from stratum.sources.tables import layer_path, staged_overwrite, write_table

    path = layer_path(scratch_dir, "raw", "title_basics")
    titles = read_snapshot_table(spark, sf_dir("sf0.001"), "title_basics")
    write_table(titles.limit(5), path)
    first = {(r.database, r.table_name): (r.n_columns, r.rows) for r in register_layers(spark, scratch_dir).collect()}
    assert first[("raw", "title_basics")] == (9, 5)
    staged_overwrite(titles.withColumn("note", F.lit("x")), path)
    again = {(r.database, r.table_name): (r.n_columns, r.rows) for r in register_layers(spark, scratch_dir).collect()}
    assert again[("raw", "title_basics")] == (10, titles.count())
    assert "note" in spark.table("raw.title_basics").columns
