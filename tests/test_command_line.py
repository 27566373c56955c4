"""The command line runs one job and the full refresh against the given session."""

from __future__ import annotations

import os

import pytest

from stratum.__main__ import main, resolve_job
from stratum.plans import catalogue
from stratum.sources.tables import read_table
from tests.conftest import assert_same_bag, rows_of, sf_dir
from tests.test_golden_pipeline import EXPECTED, _landing


def test_run_writes_a_job_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "pairs")
    assert main(["run", "catalogue.genre_pair_counts_job", sf_dir("sf0.001"), out], spark=spark) == 0
    assert_same_bag(rows_of(spark.read.parquet(out)), rows_of(catalogue.genre_pair_counts_job(spark, sf_dir("sf0.001"))))


def test_full_refresh_command(spark, scratch_dir):
    landing = _landing(scratch_dir)
    store = os.path.join(scratch_dir, "store")
    assert main(["full-refresh", landing, store, "--as-of-year", "2024"], spark=spark) == 0
    got = {tuple(r) for r in read_table(spark, os.path.join(store, "curated", "top_actors")).collect()}
    assert got == EXPECTED


def test_unknown_job_names_are_rejected():
    with pytest.raises(ValueError):
        resolve_job("genre_pair_counts")
