"""Likely duplicate titles and people with overlapping filmographies, by Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.cleaning import null_sentinels, parse_int
from stratum.functions.text import word_set
from stratum.operators.similarity import shared_token_pairs, small_set_pairs
from stratum.sources.snapshot import snapshot_job

TITLE_THRESHOLD = 0.8
MIN_TITLE_WORDS = 4
PEOPLE_THRESHOLD = 0.5
MIN_PERSON_TITLES = 5


def near_duplicate_titles(
    title_basics: DataFrame, threshold: float = TITLE_THRESHOLD, min_words: int = MIN_TITLE_WORDS
) -> DataFrame:
    """Pairs of titles of the same year whose normalised word sets have Jaccard >= threshold.

    A title's words are the distinct words of its normalised display title, united over its
    rows; its year is the smallest parsed start year.  Titles need ``min_words`` words.
    """
    t = null_sentinels(title_basics.select("tconst", "primaryTitle", "startYear")).where(
        F.col("tconst").isNotNull()
    )
    rows = t.select("tconst", parse_int(F.col("startYear")).alias("year"), word_set(F.col("primaryTitle")).alias("words"))
    titles = rows.groupBy("tconst").agg(F.min("year").alias("block"), F.flatten(F.collect_set("words")).alias("words"))
    sets = titles.select(F.col("tconst").alias("id"), "block", F.array_sort(F.array_distinct("words")).alias("tokens"))
    pairs = small_set_pairs(sets.where(F.col("block").isNotNull() & (F.size("tokens") >= min_words)), threshold, min_words)
    return pairs.select(F.col("id_a").alias("tconst_a"), F.col("id_b").alias("tconst_b"), "jaccard")


def similar_people(
    principals: DataFrame, threshold: float = PEOPLE_THRESHOLD, min_titles: int = MIN_PERSON_TITLES
) -> DataFrame:
    """For people with at least ``min_titles`` titles, the others with Jaccard >= threshold.

    Both directions are listed: one row per (nconst, neighbour).
    """
    c = null_sentinels(principals.select("nconst", "tconst"))
    records = (
        c.where(F.col("nconst").isNotNull() & F.col("tconst").isNotNull())
        .select(F.col("nconst").alias("id"), F.col("tconst").alias("token"))
    )
    pairs = shared_token_pairs(records, threshold, min_titles)
    forward = pairs.select(F.col("id_a").alias("nconst"), F.col("id_b").alias("neighbour"), F.col("jaccard").alias("similarity"))
    backward = pairs.select(F.col("id_b").alias("nconst"), F.col("id_a").alias("neighbour"), F.col("jaccard").alias("similarity"))
    return forward.unionByName(backward)


near_duplicate_titles_job = snapshot_job(near_duplicate_titles, "title_basics")
similar_people_job = snapshot_job(similar_people, "principals")
