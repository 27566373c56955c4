"""Credit reports on hand-worked rows; all names are made up for the tests."""

from __future__ import annotations

from stratum.plans import credits
from tests.conftest import rows_of


def titles(spark):
    rows = [("t1", "1991"), ("t1", "1989"), ("t2", " 1992 "), ("t3", "\\N"), ("t4", "1995"), (None, "1990")]
    return spark.createDataFrame(rows, "tconst string, startYear string")


def test_character_names(spark):
    rows = [
        ("t2", "actor", '["Ann", "Bo \\"B\\" Li", ""]'), ("t4", "actress", '["Ann"]'), ("t4", "actor", '["Ann","ann"]'),
        ("t1", "actor", '["Ann"]'), ("t2", "self", '["Host"]'), ("t3", "actor", '["Ann"]'), ("t4", "actor", "[1, 2]"),
        ("t4", "actor", "Ann"), ("t4", "actor", "\\N"), ("t4", "actor", '["Ann"'), ("t4", "actor", None),
    ]
    found = credits.character_name_counts(spark.createDataFrame(rows, "tconst string, category string, characters string"), titles(spark))
    assert set(rows_of(found)) == {(1980, "Ann", 1, 1), (1990, "Ann", 2, 1), (1990, 'Bo "B" Li', 1, 2), (1990, "ann", 1, 2)}


def test_crew_jobs(spark):
    rows = [("writer", "Story  By"), ("writer", "story by"), ("writer", "story by"), ("writer", " "), (None, "Straße"), ("\\N", "STRASSE"), ("writer", "none")]
    found = credits.crew_job_counts(spark.createDataFrame(rows, "category string, job string"))
    assert set(rows_of(found)) == {("writer", "story by", 3, 2, "story by"), (None, "strasse", 2, 2, "STRASSE")}


def test_series_episodes(spark):
    rows = [("e1", "s1"), ("e1", "s1"), ("e2", "s1"), ("e2", "s2"), ("e3", "\\N"), (None, "s1")]
    found = credits.title_series_episodes(spark.createDataFrame(rows, "tconst string, parentTconst string"))
    assert set(rows_of(found)) == {("e1", "s1", 2), ("e2", "s1", 2), ("e2", "s2", 1)}


def test_debut_cohorts(spark):
    rows = [("a", "t1"), ("a", "t4"), ("a", "t4"), ("b", "t1"), ("c", "t2"), ("d", "t3"), (None, "t1")]
    found = credits.debut_cohort_retention(spark.createDataFrame(rows, "nconst string, tconst string"), titles(spark))
    assert set(rows_of(found)) == {(1989, 0, 2, 2, 1.0), (1989, 6, 2, 1, 0.5), (1992, 0, 1, 1, 1.0)}
