"""The flagship ranking's building blocks, each runnable on its own over the dumps.

Every stage of ``film.top_actors`` is also useful by itself, e.g. to inspect why a person
ranks where they do, so each is exposed as a job over a snapshot folder:

rename_columns        raw people dump with processed column names, nothing else changed
null_sentinels        raw credits dump with ``\\N`` and ``none`` cells as null
flag_to_boolean       each title row's raw adult flag and its boolean
split_to_array        each people row's profession and known-for lists as arrays
lenient_int_cast      each title row's start year text and the integer it spells
explode_id_list       one row per known-for entry of each processed people row
join_composite_key    known-for entries joined to credit rows on (person, title)
join_dimension        those credits with the title's start year and genres
filter_recent_years   those credits whose title started in the last ten years (or later)
count_per_entity      qualifying credits per (name_id, primary_name)
explode_tags          one row per qualifying credit and genre entry of its title
count_per_entity_tag  qualifying credits per (name_id, genre)
top_tag_per_entity    each person's most frequent genre (ties to the smallest)
join_left_enrich      counts with the favourite genre, people without genres kept
global_ranking        every credited person numbered 1..N by credit rows, across the cluster
sort_multi_key        per-person counts ordered by count descending, then id (then name)
recent_titles         the titles that count as recent: start year at least the lookback threshold
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.cleaning import flag_to_boolean as to_boolean
from stratum.functions.cleaning import null_sentinels as nulls_for_sentinels
from stratum.functions.cleaning import parse_int, split_list
from stratum.operators.ranking import global_row_number, top_per_group
from stratum.plans import film
from stratum.sources.snapshot import snapshot_job


def rename_columns(name_basics: DataFrame) -> DataFrame:
    """The people dump with processed column names; order and values unchanged."""
    present = {k: v for k, v in film.PEOPLE.renames.items() if k in name_basics.columns}
    return name_basics.withColumnsRenamed(present)


def null_sentinels(principals: DataFrame) -> DataFrame:
    """The credits dump with every cell exactly ``\\N`` or ``none`` turned into null."""
    return nulls_for_sentinels(principals)


def flag_to_boolean(title_basics: DataFrame) -> DataFrame:
    """Each title row's raw adult flag and the boolean it means (true only for ``1``)."""
    return title_basics.select("tconst", "isAdult", to_boolean(F.col("isAdult")).alias("is_adult"))


def split_to_array(name_basics: DataFrame) -> DataFrame:
    """Each people row's cleaned profession and known-for lists as arrays (empty pieces kept)."""
    p = nulls_for_sentinels(name_basics.select("nconst", "primaryProfession", "knownForTitles"))
    return p.select(
        "nconst",
        split_list(F.col("primaryProfession")).alias("primary_profession"),
        split_list(F.col("knownForTitles")).alias("title_ids"),
    )


def lenient_int_cast(title_basics: DataFrame) -> DataFrame:
    """Each title row's cleaned start year text and the integer it spells (null if none)."""
    t = nulls_for_sentinels(title_basics.select("tconst", "startYear"))
    return t.select("tconst", "startYear", parse_int(F.col("startYear")).alias("start_year"))


def explode_id_list(name_basics: DataFrame) -> DataFrame:
    """One row per known-for entry of each processed people row (null or empty list: none)."""
    people = film.processed_people(name_basics)
    return people.select("name_id", "primary_name", F.explode("title_ids").alias("title_id"))


def join_composite_key(name_basics: DataFrame, principals: DataFrame) -> DataFrame:
    """Known-for entries matched by credit rows on both person and title; repeats multiply."""
    listed = explode_id_list(name_basics)
    credits = film.processed_credits(principals).select("name_id", "title_id")
    return listed.join(credits, ["name_id", "title_id"]).select("name_id", "primary_name", "title_id")


def join_dimension(name_basics: DataFrame, principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Known-for credits with each matching title row's start year and genres."""
    titles = film.processed_titles(title_basics).select("title_id", "start_year", "genres")
    return join_composite_key(name_basics, principals).join(titles, "title_id").select(
        "name_id", "primary_name", "title_id", "start_year", "genres"
    )


def filter_recent_years(
    name_basics: DataFrame,
    principals: DataFrame,
    title_basics: DataFrame,
    as_of_year: int | None = None,
    lookback_years: int = film.LOOKBACK_YEARS,
) -> DataFrame:
    """Known-for credits whose title's start year is at least ``as_of_year - lookback_years``."""
    joined = join_dimension(name_basics, principals, title_basics)
    return joined.where(parse_int(F.col("start_year")) >= film.first_recent_year(as_of_year, lookback_years))


def count_per_entity(
    name_basics: DataFrame, principals: DataFrame, title_basics: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Qualifying credits per (name_id, primary_name) as ``movie_count``."""
    recent = filter_recent_years(name_basics, principals, title_basics, as_of_year)
    return recent.groupBy("name_id", "primary_name").agg(F.count("title_id").alias("movie_count"))


def explode_tags(
    name_basics: DataFrame, principals: DataFrame, title_basics: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """One row per qualifying credit and genre entry of its title (no genres: no rows)."""
    recent = filter_recent_years(name_basics, principals, title_basics, as_of_year)
    return recent.select("name_id", "title_id", F.explode("genres").alias("genre"))


def count_per_entity_tag(
    name_basics: DataFrame, principals: DataFrame, title_basics: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Qualifying credits per (name_id, genre) as ``genre_count``."""
    tags = explode_tags(name_basics, principals, title_basics, as_of_year)
    return tags.groupBy("name_id", "genre").agg(F.count("title_id").alias("genre_count"))


def top_tag_per_entity(
    name_basics: DataFrame, principals: DataFrame, title_basics: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Each person's most frequent genre among qualifying credits, ties to the smallest."""
    counts = count_per_entity_tag(name_basics, principals, title_basics, as_of_year)
    return top_per_group(counts, "name_id", "genre", "genre_count")


def join_left_enrich(
    name_basics: DataFrame, principals: DataFrame, title_basics: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Per-person counts with the favourite genre; people without genres keep null genre."""
    counts = count_per_entity(name_basics, principals, title_basics, as_of_year)
    favourite = top_tag_per_entity(name_basics, principals, title_basics, as_of_year)
    return counts.join(favourite, "name_id", "left").select(
        "name_id", "primary_name", "movie_count", "genre", "genre_count"
    )


def global_ranking(principals: DataFrame) -> DataFrame:
    """Every credited person numbered 1..N by credit rows (descending), then id.

    The numbering is distributed: no task ever holds all people.
    """
    c = nulls_for_sentinels(principals.select("nconst")).where(F.col("nconst").isNotNull())
    credits = c.groupBy("nconst").agg(F.count(F.lit(1)).alias("credits"))
    return global_row_number(credits, [F.col("credits").desc(), F.col("nconst").asc()], "ranking")


def sort_multi_key(
    name_basics: DataFrame, principals: DataFrame, title_basics: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Per-person qualifying credit counts sorted by count descending, id, then name."""
    counts = count_per_entity(name_basics, principals, title_basics, as_of_year)
    return counts.orderBy(F.col("movie_count").desc(), F.col("name_id").asc(), F.col("primary_name").asc_nulls_first())


def recent_titles(
    title_basics: DataFrame, as_of_year: int | None = None, lookback_years: int = film.LOOKBACK_YEARS
) -> DataFrame:
    """Title rows whose start year is at least ``as_of_year - lookback_years`` (the lookback
    threshold), with the threshold they were compared with."""
    threshold = film.first_recent_year(as_of_year, lookback_years)
    years = lenient_int_cast(title_basics)
    return years.where(F.col("start_year") >= threshold).select(
        "tconst", "start_year", F.lit(threshold).alias("threshold")
    )


_THREE = ("name_basics", "principals", "title_basics")
rename_columns_job = snapshot_job(rename_columns, "name_basics")
null_sentinels_job = snapshot_job(null_sentinels, "principals")
flag_to_boolean_job = snapshot_job(flag_to_boolean, "title_basics")
split_to_array_job = snapshot_job(split_to_array, "name_basics")
lenient_int_cast_job = snapshot_job(lenient_int_cast, "title_basics")
explode_id_list_job = snapshot_job(explode_id_list, "name_basics")
join_composite_key_job = snapshot_job(join_composite_key, "name_basics", "principals")
join_dimension_job = snapshot_job(join_dimension, *_THREE)
filter_recent_years_job = snapshot_job(filter_recent_years, *_THREE)
count_per_entity_job = snapshot_job(count_per_entity, *_THREE)
explode_tags_job = snapshot_job(explode_tags, *_THREE)
count_per_entity_tag_job = snapshot_job(count_per_entity_tag, *_THREE)
top_tag_per_entity_job = snapshot_job(top_tag_per_entity, *_THREE)
join_left_enrich_job = snapshot_job(join_left_enrich, *_THREE)
global_ranking_job = snapshot_job(global_ranking, "principals")
sort_multi_key_job = snapshot_job(sort_multi_key, *_THREE)
recent_titles_job = snapshot_job(recent_titles, "title_basics")
