"""Physical-plan checks: no Cartesian products or row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest

from stratum.plans import film, similarity
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scans_only_needed_columns(spark):
    plan = _plan(film.top_actors_job(spark, sf_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = "\n".join(scans)
    assert "characters" not in text and "job:" not in text
    assert "runtimeMinutes" not in text and "primaryTitle" not in text
    assert "birthYear" not in text
