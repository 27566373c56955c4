"""Similarity joins against all-pairs brute force on small tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from stratum.operators.similarity import _token_groups, prefix_filter_pairs, shared_token_pairs, small_set_pairs
from stratum.plans import similarity
from tests.conftest import sf_dir

NULLS = {"\\N", "none"}


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v in NULLS else v


def _year(v):
    v = _clean(v)
    if v is None:
        return None
    s = v.strip()
    body = s[1:] if s[:1] in "+-" else s
    return int(s) if body and body.isascii() and body.isdigit() and -(2**31) <= int(s) < 2**31 else None


def _jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_people(spark, scale):
    p = pd.read_parquet(f"{sf_dir(scale)}/principals.parquet", columns=["nconst", "tconst"])
    sets = defaultdict(set)
    for n, tc in zip(p.nconst, p.tconst):
        n, tc = _clean(n), _clean(tc)
        if n is not None and tc is not None:
            sets[n].add(tc)
    big = {n: s for n, s in sets.items() if len(s) >= 5}
    by_title = defaultdict(set)
    for n, s in big.items():
        for tc in s:
            by_title[tc].add(n)
    expected = {}
    for people in by_title.values():
        for a, b in combinations(sorted(people), 2):
            j = _jaccard(big[a], big[b])
            if j >= 0.5:
                expected[(a, b)] = j
                expected[(b, a)] = j
    got = {(r.nconst, r.neighbour): r.similarity for r in similarity.similar_people_job(spark, sf_dir(scale)).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_prefix_filter_equals_shared_token_pairs_on_odd_sets(spark):
    # made-up token sets: repeats, a shared common token, empty-ish and identical sets
    rows = [("a", "x"), ("a", "y"), ("a", "z"), ("b", "x"), ("b", "y"), ("b", "z"), ("c", "x"),
            ("c", "q"), ("d", "x"), ("d", "y"), ("d", "z"), ("d", "w"), ("e", "x"), ("e", "x")]
    df = spark.createDataFrame(rows, "id string, token string")
    for t in (0.5, 0.75, 1.0):
        one = {(r.id_a, r.id_b, round(r.jaccard, 9)) for r in prefix_filter_pairs(df, t).collect()}
        two = {(r.id_a, r.id_b, round(r.jaccard, 9)) for r in shared_token_pairs(df, t).collect()}
        assert one == two


def test_small_sets_equal_brute_force_at_all_sizes(spark):
    # made-up sets from few words, each with copies and changed forms, on both sides of the limit for small sets
    r, sets = random.Random(5), []
    for size in [*range(4, 20)] * 3:
        base = r.sample(range(40), size)
        sets += [base, base, base[1:], base[2:], [*base[1:], 41], [*base, 42, 43]]
    rows = [(f"s{i:03}", i % 2, sorted({f"w{w}" for w in s})) for i, s in enumerate(sets) if len(s) >= 4]
    pairs = small_set_pairs(spark.createDataFrame(rows, "id string, block int, tokens array<string>"), 0.8, 4)
    found = [(p.id_a, p.id_b, round(p.jaccard, 9)) for p in pairs.collect()]
    expected = {
        (a, b, round(_jaccard(set(x), set(y)), 9))
        for (a, i, x), (b, j, y) in combinations(rows, 2) if i == j and _jaccard(set(x), set(y)) >= 0.8
    }
    assert len(found) == len(set(found)) and set(found) == expected


def test_sets_with_one_common_word_are_not_compared(spark):
    # made-up titles: dozens share each word, but no two titles are alike
    rows = [(f"t{i:04}", 0, sorted([f"a{i % 30}", f"b{i // 30 % 30}", f"c{i % 7}", f"d{i % 11}"])) for i in range(900)]
    pairs = small_set_pairs(spark.createDataFrame(rows, "id string, block int, tokens array<string>"), 0.8, 4)
    assert pairs.count() == 0
    groups = _token_groups(F.col("tokens"), F.size("tokens"), 0.8, 4)
    keys = spark.createDataFrame(rows, "id string, block int, tokens array<string>").select(F.explode(groups).alias("key"))
    assert keys.groupBy("key").count().where("count > 1").count() == 0
