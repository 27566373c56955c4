"""Versioned tables, the refresh log, landing names, the reporting year and the sorted counts."""

from __future__ import annotations

import os
import threading
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from stratum.plans import film, layers, snapshots, stages
from stratum.sources.run_log import read_run_log
from stratum.sources.snapshot import read_snapshot_table
from stratum.sources.tables import read_table, staged_overwrite, write_table
from stratum.sources.versions import VersionStore
from tests.conftest import assert_same_bag, rows_of, sf_dir
from tests.test_golden_pipeline import CREDITS, EXPECTED, TITLES, _landing, _write


def numbers(spark, n):
    return spark.range(n).withColumn("of", F.lit(n))


def test_versions_switch_together_and_can_be_restored(spark, scratch_dir):
    store = VersionStore(spark, scratch_dir)
    assert store.state() == (0, {}) and store.versions() == []
    for n in (3, 5):
        with store.publish() as publication:
            assert publication.write("a", numbers(spark, n)).rows == n
            publication.write("b", numbers(spark, n + 1))
            assert store.state()[0] == (0 if n == 3 else 1)
    with store.publish() as publication:
        publication.write("b", numbers(spark, 0))
    assert publication.written[0].rows == 0
    started = store.read("a")
    assert [store.read(t).count() for t in "ab"] == [5, 0]
    assert [store.read(t, 1).count() for t in "ab"] == [3, 4]
    store.restore(1)
    assert store.state()[0] == 1 and [store.read(t).count() for t in "ab"] == [3, 4]
    assert started.count() == 5
    with store.publish() as publication:
        publication.write("a", numbers(spark, 7))
    assert publication.version == 4 and [store.read(t).count() for t in "ab"] == [7, 4]
    assert len(store.unused_folders(keep=1)) == 4
    with pytest.raises(ValueError):
        store.read("a", 9)


def test_failed_publication_leaves_no_trace(spark, scratch_dir):
    store = VersionStore(spark, scratch_dir)
    with store.publish() as publication:
        publication.write("a", numbers(spark, 3))
    before = {p for p, _, _ in os.walk(scratch_dir)}
    broken = spark.range(100).select(F.assert_true(F.col("id") < 50).alias("ok"))
    with pytest.raises(Exception):
        with store.publish() as publication:
            publication.write("a", numbers(spark, 4))
            publication.write("b", broken)
    assert store.versions() == [1] and store.read("a").count() == 3
    assert {p for p, _, _ in os.walk(scratch_dir)} - before <= {os.path.join(scratch_dir, "b")}


def test_reader_never_fails_during_overwrites(spark, scratch_dir):
    path, seen, done = os.path.join(scratch_dir, "t"), [], threading.Event()
    write_table(numbers(spark, 10), path)

    def read():
        while not done.is_set():
            rows = read_table(spark, path).collect()
            seen.append(len(rows) == rows[0]["of"])

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(11, 19):
        staged_overwrite(numbers(spark, n), path)
    done.set()
    reader.join()
    assert len(seen) > 3 and all(seen)
    assert read_table(spark, path + "//").count() == 18
    with pytest.raises(ValueError):
        write_table(numbers(spark, 1), path)


def test_monthly_versions_hold_one_dump_each(spark, scratch_dir):
    history = read_snapshot_table(spark, sf_dir("odd"), "title_basics_history")
    rows = snapshots.publish_monthly_versions(history, scratch_dir)
    assert_same_bag(rows_of(rows.drop("version")), rows_of(history))
    months = [r.snapshot for r in history.select("snapshot").distinct().orderBy("snapshot").collect()]
    found = {(r.version, r.snapshot) for r in rows.select("version", "snapshot").distinct().collect()}
    assert found == set(enumerate(months, 1))
    current = VersionStore(spark, scratch_dir).read("titles")
    assert {r.snapshot for r in current.select("snapshot").distinct().collect()} == {months[-1]}


def test_run_log_lists_tables_and_failures(spark, scratch_dir):
    landing, store = _landing(scratch_dir), os.path.join(scratch_dir, "store")
    rows = layers.refresh_run_log(spark, landing, store, as_of_year=2024).collect()
    dumps = {"name_basics": 9, "title_basics": 8, "principals": 16}
    expected = {(s, t): n for s in ("landing_to_raw", "raw_to_processed") for t, n in dumps.items()}
    assert {(r.stage, r.table_name): r.rows for r in rows} == expected | {("processed_to_curated", "top_actors"): len(EXPECTED)}
    for r in rows:
        assert r.seconds >= 0 and spark.read.parquet(r.path).count() == r.rows
    # made-up dump without the column genres
    _write(os.path.join(landing, "title_basics.tsv.gz"), TITLES.replace("|genres", "|kinds"), compress=True)
    with pytest.raises(ValueError, match="title_basics.genres"):
        layers.full_refresh(spark, landing, store, as_of_year=2024)
    log = read_run_log(spark, store)
    failed = log.where("error is not null").collect()
    assert [(r.stage, r.table_name) for r in failed] == [("raw_to_processed", None)] and "genres" in failed[0].error
    assert log.select("run").distinct().count() == 2
    assert {tuple(r) for r in read_table(spark, os.path.join(store, "curated", "top_actors")).collect()} == EXPECTED


def test_landing_tables_carry_their_file_names(spark, scratch_dir):
    landing, store = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    _write(os.path.join(landing, "title.principals.tsv.gz"), CREDITS, compress=True)
    _write(os.path.join(landing, "deep", "title_principals.tsv"), CREDITS)
    names = {r.table_name: r.rows for r in layers.landing_to_raw(spark, landing, store).collect()}
    assert names == {"title.principals": 16, "title_principals": 16}
    with pytest.raises(ValueError, match="principals"):
        layers.landing_to_raw(spark, landing, store, delivery_names=True)


def test_reports_are_on_the_current_year_by_default(spark):
    year = datetime.now(UTC).year
    assert film.first_recent_year() == year - film.LOOKBACK_YEARS and film.first_recent_year(2024, 3) == 2021
    titles = spark.createDataFrame([("a", str(year - 10)), ("b", str(year - 11))], "tconst string, startYear string")
    assert [tuple(r) for r in stages.recent_titles(titles).collect()] == [("a", year - 10, year - 10)]


@pytest.mark.parametrize("job", [stages.sort_multi_key_job, film.person_credit_counts_job])
def test_counts_come_back_in_order(spark, job):
    rows = job(spark, sf_dir("odd"), as_of_year=2024).collect()
    keys = [(-r.movie_count, r.name_id, r.primary_name is not None, r.primary_name or "") for r in rows]
    assert len(keys) > 2 and keys == sorted(keys)
