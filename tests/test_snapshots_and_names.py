"""Snapshot diff, merge and text-key reports against brute-force pandas versions."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from stratum.plans import names, snapshots
from tests.conftest import assert_same_bag, rows_of, sf_dir

NULLS = {"\\N", "none"}


def _load(scale, table):
    return pd.read_parquet(f"{sf_dir(scale)}/{table}.parquet")


def _clean(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v in NULLS else v


def _year(v):
    v = _clean(v)
    if v is None:
        return None
    s = v.strip()
    body = s[1:] if s[:1] in "+-" else s
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    n = int(s)
    return n if -(2**31) <= n < 2**31 else None


def _rowset(df):
    out = {}
    for row in df.itertuples(index=False):
        out.setdefault(row[0], set()).add(tuple(None if pd.isna(x) else x for x in row))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_diff_matches_brute_force(spark, scale):
    old, new = _load(scale, "title_basics"), _load(scale, "title_basics_next")
    cols = list(old.columns)
    a, b = _rowset(old), _rowset(new)
    expected = Counter()
    for k in set(a) | set(b):
        if k not in a:
            expected[(k, "added", None)] += 1
        elif k not in b:
            expected[(k, "removed", None)] += 1
        elif a[k] != b[k]:
            changed = tuple(
                c for i, c in enumerate(cols) if i > 0 and {r[i] for r in a[k]} != {r[i] for r in b[k]}
            )
            expected[(k, "changed", changed)] += 1
    got = snapshots.snapshot_diff_titles_job(spark, sf_dir(scale))
    assert_same_bag(rows_of(got), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_actions_and_rows(spark, scale):
    got = snapshots.upsert_processed_titles_job(spark, sf_dir(scale))
    old, new = _load(scale, "title_basics"), _load(scale, "title_basics_next")
    got_rows = got.collect()
    keys_old = {_clean(v) for v in old.tconst}
    actions = Counter(r.action for r in got_rows)
    assert set(actions) <= {"inserted", "updated", "unchanged"}
    inserted = {r.title_id for r in got_rows if r.action == "inserted"}
    assert inserted == {_clean(v) for v in new.tconst} - keys_old
    # the merged rows are the distinct processed rows of the new dump
    assert len(got_rows) == len(snapshots.processed_titles(spark.read.parquet(f"{sf_dir(scale)}/title_basics_next.parquet")).distinct().collect())


def test_repeated_merge_is_unchanged(spark):
    raw = spark.read.parquet(f"{sf_dir('sf0.01')}/title_basics_next.parquet")
    twice = snapshots.upsert_processed_titles(raw, raw)
    assert {r.action for r in twice.select("action").distinct().collect()} == {"unchanged"}
