"""Sets of members that recur together across groups, each as large as its groups allow.

The search grows sets one member at a time.  Every set is completed at once with all members that its
groups have in common, so a large set that always recurs whole is found in one step, not
through its subsets.  Sets and groups are joined row by row and counted with partial
aggregation; no task holds all groups of a set or all sets of a member.

Most members of a group meet no two others of it again.  They can be in no set worth finding and are
left out before the search, whose cost then follows what does recur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import IterationStore


def recurring_members(members: DataFrame, least_size: int, least_groups: int) -> DataFrame:
    """The rows (n, g) of ``members`` whose member shares enough groups with enough others of that group.

    Sets of ``least_size`` members in ``least_groups`` groups keep all their rows, and so do members that
    would complete them, so they are the same among these rows as among all.
    """
    pairs = members.withColumnRenamed("n", "a").join(members.withColumnRenamed("n", "b"), "g").where("a < b")
    met = pairs.groupBy("a", "b").agg(F.collect_list("g").alias("groups")).where(F.size("groups") >= least_groups)
    ends = met.select("a", "b", F.explode("groups").alias("g")).select("g", F.explode(F.array("a", "b")).alias("n"))
    return ends.groupBy("n", "g").agg(F.count(F.lit(1)).alias("others")).where(F.col("others") >= least_size - 1).select("n", "g")


def complete_sets(members: DataFrame, least_size: int = 3, least_groups: int = 2) -> DataFrame:
    """(members, groups): every complete set with at least that many members and groups.

    ``members`` has one row per member ``n`` of a group ``g``.  A set is complete if no further member
    belongs to all groups that hold it.  Members are listed in ascending order.
    """
    spark = members.sparkSession
    rows, found, levels = (IterationStore(spark, f"complete-sets-{s}") for s in ("rows", "found", "levels"))
    m = rows.pin(members.select("n", "g"))
    if least_size > 1:
        m = rows.pin(recurring_members(m, least_size, least_groups))
    known = found.pin(m.select(F.array("n").alias("members"), F.lit(0).cast("long").alias("groups")).limit(0))
    sets = m.select(F.array("n").alias("set"), "g")
    while True:
        # (set, g, n): each group of a set with all its members
        together = levels.pin(sets.join(m, "g"))
        shared = together.groupBy("set", "n").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= least_groups)
        # a set's own members are in all of its groups
        whole = shared.where(F.array_contains("set", F.col("n"))).groupBy("set").agg(F.max("shared").alias("groups"))
        judged = levels.pin(shared.join(whole, "set"), keep_previous=True)
        completed = judged.where("shared = groups").groupBy("set", "groups").agg(F.array_sort(F.collect_list("n")).alias("members"))
        # several sets can have one completion, of which the first goes on
        fresh = completed.groupBy("members", "groups").agg(F.min("set").alias("set")).join(known, "members", "left_anti")
        fresh = levels.pin(fresh, keep_previous=True)
        if fresh.isEmpty():
            levels.drop()
            break
        known = found.pin(known.unionByName(fresh.select("members", "groups")))
        larger = judged.where("shared < groups").join(fresh.select("set", "members"), "set")
        larger = larger.select("set", "n", F.array_sort(F.array_append("members", F.col("n"))).alias("next"))
        sets = together.join(larger, ["set", "n"]).select(F.col("next").alias("set"), "g").distinct()
        sets = levels.pin(sets, keep_previous=True)
    return known.where(F.size("members") >= least_size)
