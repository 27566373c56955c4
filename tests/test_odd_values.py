"""Cells and stores at the edge of what the reports accept; all rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from stratum.plans import catalogue, quality
from stratum.plans.quality import assert_no_missing_columns
from stratum.sources.catalog import stored_tables

TITLE = "tconst string, titleType string, startYear string, endYear string"


def test_series_years_of_overlapping_and_endless_runs(spark):
    rows = [
        ("tt1", "tvSeries", "2000", "2003"), ("tt1", "tvSeries", "2002", "2005"),
        ("tt2", "tvMiniSeries", "2004", "1999"), ("tt3", "tvSeries", "2007", "400000"), ("tt4", "movie", "2000", "\\N"),
    ]
    years = catalogue.series_active_per_year(spark.createDataFrame(rows, TITLE))
    found = {r.year: r.series for r in years.where("year < 2010 or year > 399998").collect()}
    assert found == {2000: 1, 2001: 1, 2002: 1, 2003: 1, 2004: 2, 2005: 1, 2007: 1, 2008: 1, 2009: 1, 399999: 1, 400000: 1}
    assert years.count() == 6 + 400000 - 2007 + 1


def test_line_breaks_are_no_part_of_a_year_or_id(spark):
    columns = ["tconst", "isAdult", "startYear", "endYear", "runtimeMinutes", "genres"]
    rows = [("tt0000001", "0", "2011\n", None, None, None), ("tt0000001\n", "0", "2011", None, None, None), ("tt0000002", "0", "2011", None, "90", None)]
    titles = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert [r.reason for r in quality.quarantine_bad_titles(titles).collect()] == ["bad_start_year", "bad_id", None]


def test_long_integers_are_years_that_parse(spark):
    titles = spark.createDataFrame([("99999999999", None), ("19x8", None)], "startYear string, endYear string")
    people = spark.createDataFrame([], "birthYear string, deathYear string")
    assert [r.value for r in quality.year_parse_failures(titles, people).collect()] == ["19x8"]


def test_only_staging_folders_are_left_out_of_a_layer(spark, scratch_dir):
    for name in ("a__b", "c", "c.__staging-1f", "c.__replaced-1f", "_tmp"):
        os.makedirs(os.path.join(scratch_dir, "raw", name))
    assert stored_tables(spark, scratch_dir, "raw") == ["a__b", "c"]


def test_missing_columns_stop_a_refresh():
    with pytest.raises(ValueError, match="title_basics.genres"):
        assert_no_missing_columns({**quality.EXPECTED_COLUMNS, "title_basics": ["tconst"]})
