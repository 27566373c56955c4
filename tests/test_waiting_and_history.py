"""Set-aside credits, the stored rank history, the dump gate and candidates for one person."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from stratum.plans import film, history, layers, names, waiting
from stratum.plans.sql import load
from stratum.sources.catalog import register_layer
from stratum.sources.snapshot import read_snapshot_table
from stratum.sources.tables import layer_path, read_table
from tests.conftest import assert_same_bag, duck_rows, rows_of, sf_dir
from tests.test_golden_pipeline import TITLES, _landing, _write


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_waiting_credits_are_released_once(spark, scratch_dir, scale):
    folder = sf_dir(scale)
    principals, titles, later = (read_snapshot_table(spark, folder, t) for t in ("principals", "title_basics", "title_basics_next"))
    waiting.set_aside_credits(spark, scratch_dir, principals, titles)
    found = waiting.release_orphan_credits(spark, scratch_dir, later)
    tables = ["principals", "title_basics", "title_basics_next"]
    assert_same_bag(rows_of(found), duck_rows(load("release_orphan_credits"), folder, tables))
    released = found.where("released").count()
    assert released > 0

    def stored(table):
        return rows_of(read_table(spark, layer_path(scratch_dir, "processed", table)))

    credits, left = stored("principals"), stored("waiting_credits")
    assert_same_bag(credits + left, rows_of(film.processed_credits(principals)))
    again = waiting.release_orphan_credits(spark, scratch_dir, later)
    assert again.where("released").count() == 0 and again.count() == found.count() - released
    assert (stored("principals"), stored("waiting_credits")) == (credits, left)
    # the appended credits are readable by name as well
    register_layer(spark, scratch_dir, "processed")
    register_layer(spark, scratch_dir, "processed")
    assert rows_of(spark.table("processed.principals")) == credits


def test_rank_history_grows_without_changing(spark, scratch_dir):
    folder = sf_dir("odd")
    people, credits, archive = (read_snapshot_table(spark, folder, t) for t in ("name_basics", "principals", "title_basics_history"))
    months = sorted(r.snapshot for r in archive.select("snapshot").distinct().collect())
    for upto in (months[1], months[1], months[-1]):
        found = history.extend_rank_history(spark, scratch_dir, people, credits, archive.where(F.col("snapshot") <= upto))
        files = {f for d, _, fs in os.walk(scratch_dir) for f in fs if f.endswith(".parquet")}
        assert_same_bag(rows_of(found), rows_of(history.rank_history(people, credits, archive.where(F.col("snapshot") <= upto))))
        if upto == months[1]:
            first = files
    assert first <= files


def test_dump_gate_stops_a_refresh(spark, scratch_dir):
    landing, store = _landing(scratch_dir), os.path.join(scratch_dir, "store")
    layers.full_refresh(spark, landing, store, 2024, max_title_loss=0.1)
    before = rows_of(read_table(spark, layer_path(store, "raw", "title_basics")))
    # a made-up dump that lost one title and the year of another
    shorter = TITLES.replace("tt08|movie|Night|Nuit|1|2018|\\N|80|Horror\n", "").replace("|2020|", "|\\N|")
    _write(os.path.join(landing, "title_basics.tsv.gz"), shorter, compress=True)
    with pytest.raises(ValueError, match="lacks 1 titles and 1 years"):
        layers.full_refresh(spark, landing, store, 2024, max_title_loss=0.2)
    assert rows_of(read_table(spark, layer_path(store, "raw", "title_basics"))) == before
    layers.full_refresh(spark, landing, store, 2024, max_title_loss=0.25)


def test_namesakes_on_one_title(spark):
    # made-up people: two spellings of one name on two titles, and a namesake elsewhere
    people = spark.createDataFrame(
        [("a", "Mara Quist"), ("a", "M. Quist"), ("b", " MARA  QUIST"), ("b", "m. quist"), ("c", "Mara Quist"), ("d", " ")],
        "nconst string, primaryName string",
    )
    credits = spark.createDataFrame([("a", "t1"), ("b", "t1"), ("b", "t1"), ("a", "t2"), ("b", "t2"), ("c", "t3"), ("d", "t1")], "nconst string, tconst string")
    assert set(rows_of(names.duplicate_people_candidates(people, credits))) == {("a", "b", 2)}


def test_the_gate_deals_out_titles_once(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_ROWS", 1)
    dumps = spark.createDataFrame([("t1", "2010", "2024-01"), ("t1", None, "2024-02")], "tconst string, startYear string, snapshot string")
    gate = history.title_dump_gate(dumps)
    plan = gate._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*tconst", plan)) == 1
    assert [(r.snapshot, r.lost_years, r.accepted) for r in gate.orderBy("snapshot").collect()] == [("2024-01", None, True), ("2024-02", 1, False)]
