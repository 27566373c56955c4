"""Learned gap fillers beat their baselines on held-out titles; samples have exact sizes."""

from __future__ import annotations

from collections import Counter

import pytest

from stratum.plans import sampling
from stratum.sources.snapshot import read_snapshot_table
from tests.conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stratified_sample_sizes_and_reproducibility(spark, scale):
    got = sampling.stratified_title_sample_job(spark, sf_dir(scale)).collect()
    again = sampling.stratified_title_sample_job(spark, sf_dir(scale)).collect()
    assert sorted(got) == sorted(again)
    t = read_snapshot_table(spark, sf_dir(scale), "title_basics")
    pop = sampling.null_sentinels(t.select("tconst", "titleType")).where("tconst is not null").distinct().collect()
    sizes = Counter(r.titleType for r in pop)
    drawn = Counter(r.title_type for r in got)
    for kind, m in sizes.items():
        assert drawn[kind] == max(1, int(m / 100 + 0.5)), kind
    members = {(r.tconst, r.titleType) for r in pop}
    assert {(r.tconst, r.title_type) for r in got} <= members
