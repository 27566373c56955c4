"""The flagship ranking over the archive of monthly title dumps, and the gate for new dumps.

Both compare each dump with the one before.  The archive is read once, whatever the number of
dumps, and every comparison is keyed by a title or a person, so no dump is held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.cleaning import null_sentinels, parse_int
from stratum.operators.ranking import row_number_within
from stratum.plans import film
from stratum.sources.snapshot import snapshot_job
from stratum.sources.versions import VersionStore

RANKS = "rank_history"
#: Rows of title dumps that one task compares, about.
TASK_ROWS = 250_000


def _months(history: DataFrame) -> DataFrame:
    """(snapshot, month): the distinct dumps numbered from 1 in text order; one row per dump."""
    found = history.select("snapshot").distinct()
    return found.withColumn("month", F.row_number().over(Window.orderBy("snapshot")))


def rank_dumps(people: DataFrame, credits: DataFrame, history: DataFrame) -> DataFrame:
    """(snapshot, name_id, primary_name, movie_count, ranking): ``film.top_actors`` for every dump.

    ``people`` and ``credits`` are processed tables.  Each dump is reported on as of its own year.
    """
    titles = null_sentinels(history.select("tconst", "snapshot", "startYear")).where(F.col("tconst").isNotNull())
    recent = parse_int(F.col("startYear")) >= F.left("snapshot", F.lit(4)).cast("int") - film.LOOKBACK_YEARS
    # one row per title at the join, with the number of its recent rows in each dump
    rows = titles.where(recent).groupBy("tconst", "snapshot").agg(F.count(F.lit(1)).alias("q"))
    per_title = rows.groupBy(F.col("tconst").alias("title_id")).agg(F.collect_list(F.struct("snapshot", "q")).alias("dumps"))
    joined = film.known_for_weights(people, credits).join(per_title, "title_id")
    counts = (
        joined.select("name_id", "primary_name", "w", F.explode("dumps").alias("d"))
        .groupBy("d.snapshot", "name_id", "primary_name").agg(F.sum(F.col("w") * F.col("d.q")).alias("movie_count"))
    )
    return row_number_within(counts, ["snapshot"], film.ranking_order(), "ranking")


def rank_moves(ranks: DataFrame, months: DataFrame) -> DataFrame:
    """``ranks`` with each person's ranking in the dump just before, and the change since."""
    order = Window.partitionBy("name_id", "primary_name").orderBy("month")
    # a month has one row, so this side stays small
    dated = ranks.join(F.broadcast(months), "snapshot")
    before = F.when(F.lag("month").over(order) == F.col("month") - 1, F.lag("ranking").over(order))
    return dated.withColumn("previous_ranking", before).select(
        "snapshot", "name_id", "primary_name", "ranking", "movie_count", "previous_ranking",
        (F.col("previous_ranking") - F.col("ranking")).alias("rank_change"),
    )


def rank_history(name_basics: DataFrame, principals: DataFrame, title_basics_history: DataFrame) -> DataFrame:
    """Each person's flagship rank in every archived dump, and how it moved since the dump before."""
    people, credits = film.processed_people(name_basics), film.processed_credits(principals)
    return rank_moves(rank_dumps(people, credits, title_basics_history), _months(title_basics_history))


def extend_rank_history(
    spark: SparkSession, folder: str, name_basics: DataFrame, principals: DataFrame, title_basics_history: DataFrame
) -> DataFrame:
    """Add the dumps that the rank history stored below ``folder`` doesn't have yet; returns all of it.

    Only dumps later than the stored ones are ranked, each addition is data of its own, and what was
    stored before is neither read whole nor changed.
    """
    store = VersionStore(spark, folder)
    stored = store.read(RANKS) if RANKS in store.state()[1] else None
    last = stored.agg(F.max("snapshot")).first()[0] if stored is not None else None
    later = title_basics_history if last is None else title_basics_history.where(F.col("snapshot") > last)
    if not later.isEmpty():
        people, credits = film.processed_people(name_basics), film.processed_credits(principals)
        ranks, months = rank_dumps(people, credits, later), _months(later)
        if last is not None:
            ranks = ranks.unionByName(stored.where(F.col("snapshot") == last).select(ranks.columns))
            months = months.unionByName(spark.createDataFrame([(last, 0)], "snapshot string, month int"))
        moves = rank_moves(ranks, months)
        with store.publish() as publication:
            publication.append(RANKS, moves if last is None else moves.where(F.col("snapshot") > last))
    return store.read(RANKS)


def title_dump_gate(title_basics_history: DataFrame, max_loss: float = 0.001) -> DataFrame:
    """Titles that each dump added, removed or left without a year, and whether to accept it.

    A dump is accepted unless it loses more than ``max_loss`` of the titles of the dump before, counting
    titles that are gone and titles whose year is.  The first dump has nothing to lose.
    """
    cells = null_sentinels(title_basics_history.select("tconst", "startYear", "snapshot"), columns=["tconst", "startYear"])
    dated = F.coalesce(F.col("startYear").rlike(r"^\s*[0-9]{4}\s*\z"), F.lit(False))
    months = _months(title_basics_history)
    # all rows of a title meet once, for both groupings below; grouping as they are read would only fill
    # memory, as hardly any title comes twice in a dump
    parts = 1 + title_basics_history.count() // TASK_ROWS
    rows = cells.select("snapshot", "tconst", dated.alias("dated")).where(F.col("tconst").isNotNull()).repartition(parts, "tconst")
    titles = (
        rows.groupBy("snapshot", "tconst").agg(F.max("dated").alias("dated"))
        .join(F.broadcast(months), "snapshot")
    )
    # a title counts for its own dump and is what the next dump is compared with
    sides = F.explode(F.array(F.struct(F.col("month"), F.lit(False).alias("old")), F.struct((F.col("month") + 1).alias("month"), F.lit(True).alias("old"))))
    now, before = ~F.col("old"), F.col("old")
    compared = titles.select("tconst", "dated", sides.alias("s")).select("tconst", "dated", "s.*").groupBy("month", "tconst").agg(
        F.max(now).alias("now"), F.max(before).alias("before"),
        F.max(now & F.col("dated")).alias("dated_now"), F.max(before & F.col("dated")).alias("dated_before"),
    )
    counts = compared.groupBy("month").agg(
        F.count_if("now").alias("titles"),
        F.count_if(F.col("now") & ~F.col("before")).alias("added"),
        F.count_if(~F.col("now") & F.col("before")).alias("removed"),
        F.count_if(F.col("now") & F.col("before") & F.col("dated_before") & ~F.col("dated_now")).alias("lost_years"),
        F.count_if("before").alias("had"),
    )
    first = F.col("month") == 1
    kept = [F.when(~first, F.coalesce(c, F.lit(0))).alias(c) for c in ("added", "removed", "lost_years")]
    loss = F.coalesce(F.col("removed") + F.col("lost_years"), F.lit(0))
    accepted = first | (loss <= F.coalesce("had", F.lit(0)) * F.lit(max_loss))
    return months.join(counts, "month", "left").select(
        "snapshot", F.coalesce("titles", F.lit(0)).alias("titles"), *kept, accepted.alias("accepted")
    )


def require_accepted_dump(old: DataFrame, new: DataFrame, max_loss: float) -> None:
    """Raise if the title dump ``new`` loses too much of ``old`` (see ``title_dump_gate``)."""
    pair = old.select("tconst", "startYear", F.lit("1").alias("snapshot")).unionByName(
        new.select("tconst", "startYear", F.lit("2").alias("snapshot"))
    )
    for row in title_dump_gate(pair, max_loss).where(~F.col("accepted")).collect():
        raise ValueError(f"the new title dump lacks {row.removed} titles and {row.lost_years} years of the one before")


rank_history_job = snapshot_job(rank_history, "name_basics", "principals", "title_basics_history")
title_dump_gate_job = snapshot_job(title_dump_gate, "title_basics_history")
