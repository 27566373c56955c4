"""Exact set-similarity joins (Jaccard) without comparing every pair.

Records are given as distinct (id, token) rows, optionally with a ``block`` column that
pairs must share (a year, say), or whole as an array of tokens.  Three strategies, all exact:

* ``prefix_filter_pairs`` orders each record's tokens rarest first and indexes only the
  first ``|A| - ceil(t|A|) + 1`` of them; two sets with Jaccard >= t must share one of those
  prefix tokens.  Candidates also pass the length filter t|A| <= |B| <= |A|/t.  Suited to
  small sets drawn from a skewed vocabulary (words of titles): common words are never
  indexed, so no hot token produces a flood of candidates.
* ``shared_token_pairs`` counts shared tokens of every pair of records that share one,
  with the length filter inside the join condition.  Suited to tokens that are held by few
  records each (people per title) but records that may be huge (a person's titles); no
  record's tokens are ever sorted or collected in one place.
* ``small_set_pairs`` compares equal sets once and lets the others meet on several common
  tokens at a time.  Suited to many small sets from a small vocabulary, where even the
  rarest word of a title is in thousands of others.

The first two finish by computing the exact Jaccard of each candidate from shared-token counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import IterationStore

#: Sets of up to so many tokens meet on several tokens at a time, and on how many at most.
SMALL_SET, TOGETHER = 12, 4


def _with_sizes(records: DataFrame) -> DataFrame:
    sizes = records.groupBy("id").agg(F.count(F.lit(1)).alias("size"))
    return records.join(sizes, "id")


# Products like t * |A| are compared with a little slack: a prefix or a length window that is
# slightly too wide only adds candidates, one slightly too narrow could lose true pairs.
_SLACK = 1e-9


def _length_ok(a_size, b_size, threshold: float):
    return (b_size >= F.lit(threshold) * a_size - _SLACK) & (a_size >= F.lit(threshold) * b_size - _SLACK)


def _exact(candidates: DataFrame, records: DataFrame, threshold: float) -> DataFrame:
    """Exact Jaccard of candidate pairs (id_a, id_b, size_a, size_b) from token matches."""
    a = records.select(F.col("id").alias("id_a"), "token")
    b = records.select(F.col("id").alias("id_b"), "token")
    shared = (
        candidates.join(a, "id_a")
        .join(b, ["id_b", "token"])
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("id_a", "id_b", jaccard.alias("jaccard")).where(F.col("jaccard") >= threshold)


def prefix_filter_pairs(records: DataFrame, threshold: float, block: str | None = None) -> DataFrame:
    """(id_a, id_b, jaccard) with id_a < id_b and Jaccard >= ``threshold``, same ``block``."""
    keys = [block] if block else []
    r = records.select("id", *keys, "token").distinct()
    sized = _with_sizes(r)
    freq = r.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("freq"))
    order = Window.partitionBy("id").orderBy("freq", "token")
    prefix_len = F.col("size") - F.ceil(F.lit(threshold) * F.col("size") - _SLACK) + 1
    prefix = (
        sized.join(freq, keys + ["token"])
        .withColumn("pos", F.row_number().over(order))
        .where(F.col("pos") <= prefix_len)
        .select("id", *keys, "token", "size")
    )
    a = prefix.select(F.col("id").alias("id_a"), *keys, "token", F.col("size").alias("size_a"))
    b = prefix.select(F.col("id").alias("id_b"), *keys, "token", F.col("size").alias("size_b"))
    candidates = (
        a.join(b, keys + ["token"])
        .where((F.col("id_a") < F.col("id_b")) & _length_ok(F.col("size_a"), F.col("size_b"), threshold))
        .select("id_a", "id_b", "size_a", "size_b")
        .distinct()
    )
    return _exact(candidates, r.select("id", "token"), threshold)


def shared_token_pairs(records: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """(id_a, id_b, jaccard) with id_a < id_b, both sets at least ``min_size``, Jaccard >= t."""
    r = records.select("id", "token").distinct()
    sized = _with_sizes(r).where(F.col("size") >= min_size)
    a = sized.select(F.col("id").alias("id_a"), "token", F.col("size").alias("size_a"))
    b = sized.select(F.col("id").alias("id_b"), "token", F.col("size").alias("size_b"))
    cond = (
        (a["token"] == b["token"])
        & (a["id_a"] < b["id_b"])
        & _length_ok(a["size_a"], b["size_b"], threshold)
    )
    shared = a.join(b, cond).groupBy("id_a", "id_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("id_a", "id_b", jaccard.alias("jaccard")).where(F.col("jaccard") >= threshold)



def _token_groups(tokens: Column, size: Column, threshold: float, together: int) -> Column:
    """Groups of ``together`` tokens, of which two sets with Jaccard >= ``threshold`` share one.

    Such sets miss few of each other's tokens, so the groups come from the start of the set in one
    common order.  Longer words come first, as they tend to be rarer.
    """
    ordered = F.array_sort(F.transform(tokens, lambda w: F.struct((-F.length(w)).alias("length"), w.alias("word"))))
    start = F.slice(ordered["word"], 1, (size - F.ceil(F.lit(threshold) * size - _SLACK) + together).cast("int"))
    none = F.array(F.array().cast("array<string>"))
    groups = F.aggregate(
        start, none, lambda found, w: F.concat(found, F.transform(F.filter(found, lambda g: F.size(g) < together), lambda g: F.array_append(g, w)))
    )
    return F.filter(groups, lambda g: F.size(g) == together)


def small_set_pairs(sets: DataFrame, threshold: float, least_size: int = 1) -> DataFrame:
    """(id_a, id_b, jaccard) with id_a < id_b, Jaccard >= ``threshold`` and the same ``block``.

    ``sets`` has one row per ``id`` with its ``block`` and ``tokens``, distinct and in ascending order, at
    least ``least_size`` of them.  Sets of more than ``SMALL_SET`` tokens may occur, but should be few.
    """
    equal = Window.partitionBy("block", "tokens")
    members = IterationStore(sets.sparkSession, "similar-sets").pin(sets.select("id", "block", "tokens", F.min("id").over(equal).alias("first")))
    size = F.size("tokens")
    different = members.where("id = first").select("id", "block", "tokens", size.alias("size"))
    together = max(1, min(TOGETHER, math.ceil(threshold * least_size - _SLACK)))
    groups = different.where(F.col("size") <= SMALL_SET).withColumn("group", F.explode(_token_groups(F.col("tokens"), F.col("size"), threshold, together)))
    keyed = groups.select("id", "tokens", "size", F.xxhash64("block", "group").alias("key"), "block").hint("merge")
    a, b = (keyed.select("key", "block", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "tokens", "size"))) for side in "ab")
    met = a.join(b, ["key", "block"]).where((F.col("id_a") < F.col("id_b")) & _length_ok(F.col("size_a"), F.col("size_b"), threshold))
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    small = met.select("id_a", "id_b", (shared / (F.col("size_a") + F.col("size_b") - shared)).alias("jaccard")).where(F.col("jaccard") >= threshold)
    # a large set can only be similar to sets that are nearly as large
    large = different.where(F.col("size") >= threshold * SMALL_SET - _SLACK).select("id", "block", F.explode("tokens").alias("token"))
    links = small.unionByName(prefix_filter_pairs(large, threshold, block="block")).distinct()
    one, other = (members.select(F.col("first").alias(f"id_{side}"), F.col("id").alias(side)) for side in "ab")
    between = links.join(one, "id_a").join(other, "id_b").select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "jaccard")
    within = one.join(other, F.col("id_a") == F.col("id_b")).where("a < b")
    return between.unionByName(within.select(F.col("a").alias("id_a"), F.col("b").alias("id_b"), F.lit(1.0).alias("jaccard")))
