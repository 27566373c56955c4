"""Candidate duplicates found through normalised text keys.

Case, compatibility forms and white space do not make two titles or names different:
``MARA QUIST `` and ``Mara Quist`` share a key.  Accents and scripts are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.cleaning import null_sentinels, parse_int
from stratum.functions.text import text_key
from stratum.operators.skew import join_lookup
from stratum.sources.snapshot import snapshot_job


def duplicate_title_names(title_basics: DataFrame) -> DataFrame:
    """(normalised title, start year) groups held by at least two different title ids."""
    t = null_sentinels(title_basics.select("tconst", "primaryTitle", "startYear"))
    keyed = (
        t.select(
            "tconst",
            text_key(F.col("primaryTitle")).alias("title_key"),
            parse_int(F.col("startYear")).alias("start_year"),
        )
        .where(F.col("tconst").isNotNull() & F.col("title_key").isNotNull() & F.col("start_year").isNotNull())
        .distinct()
    )
    groups = keyed.groupBy("title_key", "start_year").agg(
        F.countDistinct("tconst").alias("titles"),
        F.min("tconst").alias("first_tconst"),
        F.max("tconst").alias("last_tconst"),
    )
    return groups.where(F.col("titles") >= 2)


def namesake_groups(name_basics: DataFrame) -> DataFrame:
    """Normalised names held by at least two different person ids."""
    p = null_sentinels(name_basics.select("nconst", "primaryName"))
    keyed = (
        p.select("nconst", text_key(F.col("primaryName")).alias("name_key"))
        .where(F.col("nconst").isNotNull() & F.col("name_key").isNotNull())
        .distinct()
    )
    return keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") >= 2)


def duplicate_people_candidates(name_basics: DataFrame, principals: DataFrame) -> DataFrame:
    """Pairs of different people with one name who are credited on one title, with their shared titles.

    People meet only where both title and name agree, so a prolific person is compared with their
    namesakes on each title and with nobody else.
    """
    p = null_sentinels(name_basics.select("nconst", "primaryName")).dropna()
    keyed = p.select("nconst", text_key(F.col("primaryName")).alias("name")).where("name <> ''")
    names = keyed.groupBy("nconst").agg(F.collect_set("name").alias("names"))
    credits = null_sentinels(principals.select("nconst", "tconst")).dropna()
    named = join_lookup(credits, names, "nconst").select("tconst", "nconst", F.explode("names").alias("name"))
    people = named.groupBy("tconst", "name").agg(F.array_sort(F.collect_set("nconst")).alias("people"))
    several = people.where(F.size("people") > 1)
    firsts = several.select("tconst", "people", F.explode("people").alias("person_a"))
    pairs = firsts.select("tconst", "person_a", F.explode("people").alias("person_b")).where("person_a < person_b")
    return pairs.distinct().groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("shared_titles"))


duplicate_title_names_job = snapshot_job(duplicate_title_names, "title_basics")
namesake_groups_job = snapshot_job(namesake_groups, "name_basics")
duplicate_people_candidates_job = snapshot_job(duplicate_people_candidates, "name_basics", "principals")
