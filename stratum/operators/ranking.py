"""Counting and ranking operators that keep working when one key holds a large share of rows.

* ``top_per_group``      one winning row per key through an aggregate (``min_by``), no window
* ``global_row_number``  1..N over the whole table without funnelling rows through one task
* ``row_number_within``  1..N restarting per group, safe when one group is huge
* ``top_k_per_group``    the first k rows per group; Spark limits each map partition first
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import IterationStore

# Row ids from monotonically_increasing_id keep the partition index above this bit.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def top_per_group(
    df: DataFrame,
    key: str | Sequence[str],
    value: str,
    score: str,
    value_name: str | None = None,
    score_name: str | None = None,
) -> DataFrame:
    """Per key, the ``value`` with the highest ``score``; ties go to the smallest value.

    Written as ``min_by`` over ``(-score, value)`` so it is an ordinary aggregate with a
    partial (map-side) phase: a hot key never sends all its rows to one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = F.struct((-F.col(score)).alias("s"), F.col(value).alias("v"))
    return df.groupBy(*keys).agg(
        F.min_by(F.col(value), order).alias(value_name or value),
        F.max(F.col(score)).alias(score_name or score),
    )


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..N in ``order`` (an int column ``name``), distributed.

    A window without a partition key sends every row to one task.  Instead the rows are
    range-partitioned on the full sort key and sorted inside each partition; each row gets
    its position inside its partition, and a table of per-partition counts (one row per
    partition, so its size is bounded by ``partitions``) gives every partition its starting
    offset.  The input is written once to the checkpoint folder before the range sampling
    reads it, and the tagged rows are written there too, so that the sampled range
    boundaries and the positions cannot change between the counting pass and the final pass.  Ties in
    ``order`` must not exist if the numbering is to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    store = IterationStore(spark, "row-number")
    # Range partitioning samples its input in a separate job; pinning the input first keeps
    # that job from recomputing the whole upstream plan.
    pinned = store.pin(df)
    tagged = store.pin(
        pinned.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    store.release_all_but_last()
    part = F.shiftright(F.col("_rid"), _PARTITION_SHIFT)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        name, (F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("int")
    )
    return numbered.drop("_rid", "_part", "_offset")


def row_number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n inside each group, in ``order``, without one task per group.

    Rows are numbered globally in (group, order) order; a group's numbers then start at the
    smallest global number it holds.  The per-group minimum is an aggregate with a partial
    phase, so a group holding most of the rows is still spread over many tasks.
    """
    keys = [F.col(g).asc_nulls_first() for g in group]
    numbered = global_row_number(df, keys + list(order), "_g", partitions)
    starts = numbered.groupBy(*group).agg(F.min("_g").alias("_start")).select(
        *[F.col(g).alias(f"_k{i}") for i, g in enumerate(group)], "_start"
    )
    # once written, few groups are known to be few, and the numbered rows need not move to meet them
    starts = IterationStore(df.sparkSession, "group-starts").pin(starts)
    joined = numbered.join(starts, [F.col(g).eqNullSafe(F.col(f"_k{i}")) for i, g in enumerate(group)])
    return joined.select(*df.columns, (F.col("_g") - F.col("_start") + 1).cast("int").alias(name))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their position as ``name``.

    Spark plans ``row_number() <= k`` with a partial group limit before the shuffle, so each
    map partition ships at most ``k`` rows per group even when one group is huge.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
