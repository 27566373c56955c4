"""Reports on credits: roles played, crew jobs, episodes of series and how long people stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.cleaning import decade_of, null_sentinels, short_number, split_list
from stratum.functions.text import text_key
from stratum.operators.skew import join_lookup
from stratum.plans.catalogue import title_years
from stratum.sources.catalog import register_layer
from stratum.sources.snapshot import snapshot_job
from stratum.sources.tables import layer_path, staged_overwrite


def character_name_counts(principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Titles per (decade, character name) on acting credits, ranked within the decade.

    Ranks come from the counts of names per number of titles, so no decade's names meet in one
    task.
    """
    acting = null_sentinels(principals.select("tconst", "category", "characters")).where(
        F.col("category").isin("actor", "actress")
    )
    # every element must be a string: numbers and objects don't survive being written back
    names = F.from_json("characters", "array<string>")
    strings = F.col("characters").rlike(r'^\s*\[\s*("([^"\\]|\\.)*"\s*(,\s*"([^"\\]|\\.)*"\s*)*+)?\]\s*\z')
    roles = acting.where(strings).select("tconst", F.explode(names).alias("character")).where("character <> ''")
    dated = roles.distinct().join(title_years(title_basics), "tconst").withColumn("decade", decade_of(F.col("year")))
    counts = dated.groupBy("decade", "character").agg(F.count(F.lit(1)).alias("titles"))
    ahead = Window.partitionBy("decade").orderBy(F.desc("titles")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("decade", "titles").agg(F.count(F.lit(1)).alias("n"))
    ranks = sizes.select("decade", "titles", (F.coalesce(F.sum("n").over(ahead), F.lit(0)) + 1).cast("int").alias("ranking"))
    return counts.join(ranks, ["decade", "titles"]).select("decade", "character", "titles", "ranking")


def crew_job_counts(principals: DataFrame) -> DataFrame:
    """Credits per (category, normalised job), with the number of spellings and the usual one."""
    jobs = null_sentinels(principals.select("category", "job")).where(F.col("job").isNotNull())
    spellings = jobs.groupBy("category", "job").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("job_key", text_key(F.col("job"))).where("job_key <> ''")
    usual = F.min(F.struct((-F.col("n")).alias("n"), "job"))["job"]
    return keyed.groupBy("category", "job_key").agg(
        F.sum("n").alias("credits"), F.count(F.lit(1)).alias("spellings"), usual.alias("usual_spelling")
    )


def title_series_episodes(title_episode: DataFrame) -> DataFrame:
    """Every distinct link of an episode to a series, with the series' number of episodes."""
    links = null_sentinels(title_episode.select("tconst", "parentTconst")).dropna().distinct()
    counts = links.groupBy("parentTconst").agg(F.count(F.lit(1)).alias("series_episodes"))
    return links.join(counts, "parentTconst").select(
        F.col("tconst").alias("episode_id"), F.col("parentTconst").alias("series_id"), "series_episodes"
    )


def debut_cohort_retention(principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Of the people who debuted in a year, how many are credited each number of years later."""
    credits = null_sentinels(principals.select("nconst", "tconst")).dropna().distinct()
    active = credits.join(title_years(title_basics), "tconst").select("nconst", "year").distinct()
    debuts = active.groupBy("nconst").agg(F.min("year").alias("debut_year"))
    later = active.join(debuts, "nconst").groupBy("debut_year", (F.col("year") - F.col("debut_year")).alias("years_since"))
    found = later.agg(F.count(F.lit(1)).alias("active"))
    cohorts = found.where("years_since = 0").select("debut_year", F.col("active").alias("cohort"))
    return found.join(cohorts, "debut_year").select(
        "debut_year", "years_since", "cohort", "active", (F.col("active") / F.col("cohort")).alias("share")
    )


def series_season_report(title_episode: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Episodes, air years and gaps in the episode numbers of each season of every series.

    An episode sent with several parents, seasons or numbers counts under each.  Seasons without a
    number form one group per series.
    """
    episodes = null_sentinels(title_episode.select("tconst", "parentTconst", "seasonNumber", "episodeNumber"))
    episodes = episodes.where(F.col("parentTconst").isNotNull()).select(
        F.col("parentTconst").alias("series_id"), short_number(F.col("seasonNumber")).alias("season"),
        short_number(F.col("episodeNumber")).alias("number"), "tconst",
    )
    started = null_sentinels(title_basics.select("tconst", "startYear")).select("tconst", short_number(F.col("startYear")).alias("year"))
    years = started.where("year is not null").groupBy("tconst").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    seasons = episodes.join(years, "tconst", "left").groupBy("series_id", "season").agg(
        F.countDistinct("tconst").alias("episodes"),
        F.max("number").alias("last_number"),
        F.countDistinct(F.when(F.col("number") > 0, F.col("number"))).alias("numbers"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
    )
    return seasons.select(
        "series_id", "season", "episodes", "last_number", (F.col("last_number") - F.col("numbers")).alias("missing_numbers"),
        "first_year", "last_year",
    )


def dashboard_credits(principals: DataFrame, title_basics: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Every credit row with the attributes of its title and its person, for dashboards.

    Where an id has several rows, each attribute is its smallest present value, so re-sent rows
    never multiply credits.
    """
    credits = null_sentinels(principals.select("tconst", "nconst", "category"))
    titles = null_sentinels(title_basics.select("tconst", "titleType", "primaryTitle", "startYear", "genres"))
    people = null_sentinels(name_basics.select("nconst", "primaryName"))
    by_title = titles.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(
        F.min("titleType").alias("title_type"), F.min("primaryTitle").alias("primary_title"),
        F.min(short_number(F.col("startYear"))).alias("start_year"), split_list(F.min("genres")).alias("genres"),
    )
    by_person = people.where(F.col("nconst").isNotNull()).groupBy("nconst").agg(F.min("primaryName").alias("primary_name"))
    named = join_lookup(credits, by_person, "nconst", "left")
    return named.join(by_title, "tconst", "left").select(
        F.col("tconst").alias("title_id"), F.col("nconst").alias("name_id"), "category",
        "title_type", "primary_title", "start_year", "genres", "primary_name",
    )


def publish_dashboard_credits(
    principals: DataFrame, title_basics: DataFrame, name_basics: DataFrame, root: str
) -> DataFrame:
    """Write ``dashboard_credits`` to the curated layer and return it as read by name from the catalog."""
    spark = principals.sparkSession
    staged_overwrite(dashboard_credits(principals, title_basics, name_basics), layer_path(root, "curated", "dashboard_credits"))
    register_layer(spark, root, "curated", ["dashboard_credits"])
    return spark.table("curated.dashboard_credits")


character_name_counts_job = snapshot_job(character_name_counts, "principals", "title_basics")
crew_job_counts_job = snapshot_job(crew_job_counts, "principals")
title_series_episodes_job = snapshot_job(title_series_episodes, "title_episode")
debut_cohort_retention_job = snapshot_job(debut_cohort_retention, "principals", "title_basics")
series_season_report_job = snapshot_job(series_season_report, "title_episode", "title_basics")
dashboard_credits_job = snapshot_job(dashboard_credits, "principals", "title_basics", "name_basics")
