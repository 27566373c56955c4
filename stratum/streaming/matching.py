"""Credits joined with their titles while both stream in, in any order.

Each micro-batch stores the credits and titles that it brings and then joins them with all that came
before, so a pair comes out as soon as its second row arrives, however long the first one waited.  The
stored rows are what survives a restart, and they show at any time which credits still have no title.
Nothing is kept in memory between micro-batches.  Each one reads the stored ids again, so few large
micro-batches are cheaper than many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.functions.cleaning import null_sentinels
from stratum.session import join_path
from stratum.streaming.changelog import BATCH_COLUMN
from stratum.streaming.jobs import read_stream_output

CREDIT = ("tconst", "ordering", "nconst", "category")
TITLE = ("titleType", "startYear", "genres")
PAIR_SCHEMA = ", ".join(f"{c} string" for c in CREDIT + TITLE)


def _arrived(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All credits and all titles stored so far, each with the micro-batch that brought it."""
    rows = read_stream_output(spark, join_path(folder, "arrived"), f"{PAIR_SCHEMA}, {BATCH_COLUMN} long, side string")
    credits, titles = (rows.where(F.col("side") == side) for side in ("credit", "title"))
    return credits.select(*CREDIT, BATCH_COLUMN), titles.select("tconst", *TITLE, BATCH_COLUMN)


def stream_credit_title_match(
    credits: DataFrame, titles: DataFrame, folder: str, checkpoint: str
) -> tuple[StreamingQuery, ...]:
    """Start the join of two streams of raw dump rows; returns the queries to wait for.

    They process what is there and stop; start them again with the same folders for later rows.
    """
    spark = credits.sparkSession
    c = null_sentinels(credits.select(*CREDIT)).withColumn("side", F.lit("credit"))
    t = null_sentinels(titles.select("tconst", *TITLE)).withColumn("side", F.lit("title"))

    def match(batch: DataFrame, batch_id: int) -> None:
        part = f"{BATCH_COLUMN}={batch_id}"
        batch.write.mode("overwrite").partitionBy("side").parquet(join_path(folder, "arrived", part))
        # read in the caller's session, which plans joins by the size of what is stored
        stored_credits, stored_titles = _arrived(spark, folder)
        new, before = F.col(BATCH_COLUMN) == batch_id, F.col(BATCH_COLUMN) < batch_id
        credits_now, credits_before = (stored_credits.where(w).drop(BATCH_COLUMN) for w in (new, before))
        titles_now, titles_so_far = (stored_titles.where(w).drop(BATCH_COLUMN) for w in (new, new | before))
        pairs = credits_now.join(titles_so_far, "tconst").unionByName(credits_before.join(titles_now, "tconst"))
        pairs.write.mode("overwrite").parquet(join_path(folder, "matched", part))

    rows = c.unionByName(t, allowMissingColumns=True)
    writer = rows.writeStream.option("checkpointLocation", join_path(checkpoint, "matches")).foreachBatch(match)
    return (writer.trigger(availableNow=True).start(),)


def credit_title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs so far, and with ``matched`` false the credits that have met no title."""
    pairs = read_stream_output(spark, join_path(folder, "matched"), PAIR_SCHEMA)
    credits, titles = _arrived(spark, folder)
    waiting = credits.join(titles.select("tconst"), "tconst", "left_anti")
    empty = [F.lit(None).cast("string").alias(c) for c in TITLE]
    return pairs.select(*CREDIT, *TITLE, F.lit(True).alias("matched")).unionByName(
        waiting.select(*CREDIT, *empty, F.lit(False).alias("matched"))
    )
