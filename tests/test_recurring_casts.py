"""Groups of people who keep working together, against a plain search over all sets of titles."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from stratum.operators.recurring import recurring_members


def plain_groups(credits):
    """Every set of three or more people that is all that some titles have in common."""
    casts = defaultdict(set)
    for person, title in credits:
        casts[title].add(person)
    casts = [frozenset(c) for c in casts.values() if len(c) > 2]
    found, new = set(), set(casts)
    while new:
        found |= new
        new = {s & c for s in new for c in casts if len(s & c) > 2} - found
    counts = {s: sum(s <= c for c in casts) for s in found}
    return {(tuple(sorted(s)), n) for s, n in counts.items() if n > 1}


def test_members_that_do_not_recur_are_left_out(spark):
    """A presenter meets everybody, but only three others return together."""
    rows = [("presenter", f"t{i}") for i in range(50)] + [(f"guest{i}-{k}", f"t{i}") for i in range(50) for k in range(3)]
    rows += [(n, t) for n in ("a", "b", "c") for t in ("t1", "t2")]
    kept = recurring_members(spark.createDataFrame(rows, "n string, g string"), 3, 2)
    assert sorted(tuple(r) for r in kept.collect()) == sorted((n, t) for n in ("a", "b", "c", "presenter") for t in ("t1", "t2"))
