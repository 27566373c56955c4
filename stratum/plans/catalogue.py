"""Catalogue reports over the raw dumps: counts per genre, year, type, category and person.

All reports start from the same cleaning rules: cells exactly ``\\N`` or ``none`` are null,
genre and profession lists split on commas with empty pieces ignored, and a year is the
integer its text spells once surrounding white space is ignored.  Where a report speaks of
"a title's year" it is the smallest parsed start year over the title's rows; "a title's
genres" are the union over its rows.

Scale notes: credits are reduced to distinct (person, title) pairs before any join, joins
against titles are keyed by title (a prolific person is never a join key), distinct counts
use Spark's two-phase distinct aggregation, and per-group top-k relies on the partial group
limit Spark plans before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.cleaning import (
    decade_of,
    flag_to_boolean,
    null_sentinels,
    parse_int,
    split_list,
    usable_runtime,
)
from stratum.operators.ranking import top_k_per_group, top_per_group
from stratum.sources.snapshot import snapshot_job

PERFORMER_CATEGORIES = ("actor", "actress", "self")
# Credit categories that get their own column in the decade pivot, in column order.
PIVOT_CATEGORIES = ("actor", "actress", "self", "director", "writer", "producer")
SERIES_TYPES = ("tvSeries", "tvMiniSeries")
# Years that one step of an expansion lists.
YEARS_AT_ONCE = 1000
DEFAULT_SERIES_AS_OF_YEAR = 2026


# ---------------------------------------------------------------- shared building blocks


def genre_list(c: Column) -> Column:
    """Genre pieces of a cleaned genres cell, verbatim, empty pieces dropped."""
    return split_list(c, ",", drop_empty=True)


def credit_pairs(principals: DataFrame) -> DataFrame:
    """Distinct (nconst, tconst) of credit rows with both ids present."""
    return (
        null_sentinels(principals.select("nconst", "tconst"))
        .where(F.col("nconst").isNotNull() & F.col("tconst").isNotNull())
        .distinct()
    )


def title_years(title_basics: DataFrame) -> DataFrame:
    """(tconst, year): the smallest parsed start year of each title that has one."""
    t = null_sentinels(title_basics.select("tconst", "startYear"))
    return (
        t.select("tconst", parse_int(F.col("startYear")).alias("year"))
        .where(F.col("tconst").isNotNull() & F.col("year").isNotNull())
        .groupBy("tconst")
        .agg(F.min("year").alias("year"))
    )


def title_genre_sets(title_basics: DataFrame) -> DataFrame:
    """(tconst, genres): the union of each title's genre pieces over its rows."""
    t = null_sentinels(title_basics.select("tconst", "genres"))
    return (
        t.where(F.col("tconst").isNotNull())
        .select("tconst", F.explode(genre_list(F.col("genres"))).alias("genre"))
        .groupBy("tconst")
        .agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    )


def title_genres(title_basics: DataFrame) -> DataFrame:
    """Distinct (tconst, genre) over all rows: the title-to-genre bridge."""
    t = null_sentinels(title_basics.select("tconst", "genres"))
    return (
        t.where(F.col("tconst").isNotNull())
        .select("tconst", F.explode(genre_list(F.col("genres"))).alias("genre"))
        .distinct()
    )


# ---------------------------------------------------------------- genre and profession counts


def genre_pair_counts(title_basics: DataFrame) -> DataFrame:
    """Titles listing both genres of each unordered genre pair (genre_a < genre_b)."""
    sets = title_genre_sets(title_basics)
    # each genre paired with the genres after it in the sorted set: every unordered pair once
    a = sets.select("tconst", F.posexplode("genres").alias("i", "genre_a"), "genres")
    later = F.slice("genres", F.col("i") + 2, F.greatest(F.size("genres") - F.col("i") - 1, F.lit(0)))
    pairs = a.select("tconst", "genre_a", F.explode(later).alias("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("titles"))


def profession_counts(name_basics: DataFrame) -> DataFrame:
    """Distinct people listing each profession (an item ``none`` inside a list counts)."""
    p = null_sentinels(name_basics.select("nconst", "primaryProfession"))
    return (
        p.where(F.col("nconst").isNotNull())
        .select("nconst", F.explode(split_list(F.col("primaryProfession"), ",", True)).alias("profession"))
        .distinct()
        .groupBy("profession")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def category_counts(principals: DataFrame) -> DataFrame:
    """Credit rows, distinct people and distinct titles per credit category (null a group)."""
    c = null_sentinels(principals.select("category", "nconst", "tconst"))
    return c.groupBy("category").agg(
        F.count(F.lit(1)).alias("credits"),
        F.countDistinct("nconst").alias("people"),
        F.countDistinct("tconst").alias("titles"),
    )


def cast_size_per_title(principals: DataFrame) -> DataFrame:
    """Credits, distinct people, distinct performers and highest ordering per credited title."""
    c = null_sentinels(principals.select("tconst", "nconst", "category", "ordering"))
    performer = F.when(F.col("category").isin(*PERFORMER_CATEGORIES), F.col("nconst"))
    return (
        c.where(F.col("tconst").isNotNull())
        .groupBy("tconst")
        .agg(
            F.count(F.lit(1)).alias("credits"),
            F.countDistinct("nconst").alias("people"),
            F.countDistinct(performer).alias("performers"),
            F.max(parse_int(F.col("ordering"))).alias("max_ordering"),
        )
    )


def runtime_stats_by_genre(title_basics: DataFrame) -> DataFrame:
    """Runtime statistics per genre over distinct (title, genre, usable runtime) triples."""
    t = null_sentinels(title_basics.select("tconst", "genres", "runtimeMinutes"))
    triples = (
        t.select(
            "tconst",
            usable_runtime(F.col("runtimeMinutes")).alias("runtime"),
            F.explode(genre_list(F.col("genres"))).alias("genre"),
        )
        .where(F.col("tconst").isNotNull() & F.col("runtime").isNotNull())
        .distinct()
    )
    return triples.groupBy("genre").agg(
        F.countDistinct("tconst").alias("titles"),
        F.count(F.lit(1)).alias("triples"),
        F.min("runtime").alias("min_runtime"),
        F.max("runtime").alias("max_runtime"),
        F.avg("runtime").alias("avg_runtime"),
    )


def title_genre_bridge(title_basics: DataFrame) -> DataFrame:
    """One row per distinct (tconst, genre) over all title rows."""
    return title_genres(title_basics)


def known_for_pairs(name_basics: DataFrame) -> DataFrame:
    """One row per known-for entry of each people row, with its 1-based list position."""
    p = null_sentinels(name_basics.select("nconst", "primaryName", "knownForTitles"))
    return (
        p.select(
            "nconst",
            F.col("primaryName").alias("primary_name"),
            F.posexplode(split_list(F.col("knownForTitles"))).alias("pos", "title_id"),
        )
        .where(F.col("title_id") != "")
        .select("nconst", "primary_name", (F.col("pos") + 1).cast("int").alias("position"), "title_id")
    )


def retitled_share_by_type(title_basics: DataFrame) -> DataFrame:
    """Per title type: titles, titles with a row whose display and original titles differ."""
    t = null_sentinels(title_basics.select("tconst", "titleType", "primaryTitle", "originalTitle"))
    retitled = (
        F.col("primaryTitle").isNotNull()
        & F.col("originalTitle").isNotNull()
        & (F.col("primaryTitle") != F.col("originalTitle"))
    )
    per_title = (
        t.where(F.col("tconst").isNotNull())
        .groupBy(F.col("titleType").alias("title_type"), "tconst")
        .agg(F.max(retitled.cast("int")).alias("r"))
    )
    return per_title.groupBy("title_type").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("r").cast("long").alias("retitled"),
        (F.sum("r") / F.count(F.lit(1))).alias("share"),
    )


# ---------------------------------------------------------------- years, decades and spans


def titles_per_year_type(title_basics: DataFrame) -> DataFrame:
    """Distinct titles per (parsed start year, title type); nulls are groups."""
    t = null_sentinels(title_basics.select("tconst", "startYear", "titleType"))
    return (
        t.where(F.col("tconst").isNotNull())
        .select(
            "tconst", parse_int(F.col("startYear")).alias("start_year"), F.col("titleType").alias("title_type")
        )
        .distinct()
        .groupBy("start_year", "title_type")
        .agg(F.count(F.lit(1)).alias("titles"))
    )


def genre_counts_by_year(title_basics: DataFrame) -> DataFrame:
    """Distinct titles per (parsed start year of the row, genre); null year is a group."""
    t = null_sentinels(title_basics.select("tconst", "startYear", "genres"))
    return (
        t.where(F.col("tconst").isNotNull())
        .select(
            "tconst",
            parse_int(F.col("startYear")).alias("start_year"),
            F.explode(genre_list(F.col("genres"))).alias("genre"),
        )
        .distinct()
        .groupBy("start_year", "genre")
        .agg(F.count(F.lit(1)).alias("titles"))
    )


def career_span_per_person(principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """First and last start year over each person's credited titles, span and dated titles."""
    t = null_sentinels(title_basics.select("tconst", "startYear"))
    spans = (
        t.select("tconst", parse_int(F.col("startYear")).alias("y"))
        .where(F.col("tconst").isNotNull() & F.col("y").isNotNull())
        .groupBy("tconst")
        .agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    )
    per_person = (
        credit_pairs(principals)
        .join(spans, "tconst")
        .groupBy("nconst")
        .agg(
            F.min("lo").alias("first_year"),
            F.max("hi").alias("last_year"),
            F.count(F.lit(1)).alias("dated_titles"),
        )
    )
    return per_person.select(
        "nconst",
        "first_year",
        "last_year",
        (F.col("last_year") - F.col("first_year") + 1).alias("span_years"),
        "dated_titles",
    )


def age_at_credit(principals: DataFrame, title_basics: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Age at credit (title year minus birth year, 0..120) per title decade and category."""
    n = null_sentinels(name_basics.select("nconst", "birthYear"))
    births = (
        n.select("nconst", parse_int(F.col("birthYear")).alias("b"))
        .where(F.col("nconst").isNotNull() & F.col("b").isNotNull())
        .groupBy("nconst")
        .agg(F.min("b").alias("birth"))
    )
    c = null_sentinels(principals.select("nconst", "tconst", "category"))
    triples = c.where(F.col("nconst").isNotNull() & F.col("tconst").isNotNull()).distinct()
    # counted per year first, so that the join by person meets few rows of even the busiest one
    yearly = (
        triples.join(title_years(title_basics), "tconst")
        .groupBy("nconst", "category", "year")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    aged = (
        yearly.join(births, "nconst")
        .select(
            decade_of(F.col("year")).alias("decade"),
            "category",
            (F.col("year") - F.col("birth")).alias("age"),
            "k",
        )
        .where(F.col("age").between(0, 120))
    )
    return aged.groupBy("decade", "category").agg(
        F.sum("k").alias("credits"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        (F.sum(F.col("age") * F.col("k")) / F.sum("k")).alias("avg_age"),
    )


def series_active_per_year(title_basics: DataFrame, as_of_year: int = DEFAULT_SERIES_AS_OF_YEAR) -> DataFrame:
    """Distinct television series running in each calendar year.

    A series row runs from its start year to its end year (``as_of_year`` while running);
    an end before the start means the start year only.
    """
    t = null_sentinels(title_basics.select("tconst", "titleType", "startYear", "endYear"))
    start = parse_int(F.col("startYear"))
    end = F.coalesce(parse_int(F.col("endYear")), F.lit(as_of_year))
    runs = t.where(F.col("tconst").isNotNull() & F.col("titleType").isin(*SERIES_TYPES)).select(
        "tconst", start.alias("s"), end.alias("e")
    ).where(F.col("s").isNotNull())
    runs = runs.select("tconst", F.col("s").cast("long"), F.greatest("s", "e").cast("long").alias("e")).distinct()
    # overlapping runs of one title count once: each row keeps the years after all earlier rows
    earlier = Window.partitionBy("tconst").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tconst", F.greatest("s", F.coalesce(F.max("e").over(earlier) + 1, "s")).alias("s"), "e")
    steps = runs.where("s <= e").select(
        F.explode(F.array(F.struct(F.col("s").alias("year"), F.lit(1).alias("step")), F.struct((F.col("e") + 1).alias("year"), F.lit(-1).alias("step")))).alias("x")
    )
    changes = steps.groupBy("x.year").agg(F.sum("x.step").alias("step"))
    # one row per year in which the number changes, then one per year in chunks of bounded size
    spans = changes.select(
        "year", F.sum("step").over(Window.orderBy("year")).alias("series"),
        (F.lead("year").over(Window.orderBy("year")) - 1).alias("last"),
    ).where("series > 0")
    chunks = spans.select("series", "last", F.explode(F.sequence("year", "last", F.lit(YEARS_AT_ONCE))).alias("first"))
    years = F.explode(F.sequence("first", F.least("last", F.col("first") + YEARS_AT_ONCE - 1)))
    return chunks.select(years.alias("year"), "series").select(F.col("year").cast("int").alias("year"), "series")


def decade_rollup_titles(title_basics: DataFrame) -> DataFrame:
    """Distinct titles for every grouping level of (title type, decade, adult flag).

    ``level`` is the grouping bitmask: 4 when title_type is rolled up, 2 for decade, 1 for
    is_adult; rolled-up columns are null.
    """
    t = null_sentinels(title_basics.select("tconst", "titleType", "startYear", "isAdult"))
    base = (
        t.where(F.col("tconst").isNotNull())
        .select(
            "tconst",
            F.col("titleType").alias("title_type"),
            decade_of(parse_int(F.col("startYear"))).alias("decade"),
            flag_to_boolean(F.col("isAdult")).alias("is_adult"),
        )
        .distinct()
    )
    return base.cube("title_type", "decade", "is_adult").agg(
        F.grouping_id().cast("int").alias("level"),
        F.countDistinct("tconst").alias("titles"),
    ).select("title_type", "decade", "is_adult", "level", "titles")


def credits_pivot_category_decade(principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Credit rows per title decade, pivoted into the main categories, ``other`` and total."""
    c = null_sentinels(principals.select("tconst", "category"))
    decades = title_years(title_basics).select("tconst", decade_of(F.col("year")).alias("decade"))
    bucket = F.when(F.col("category").isin(*PIVOT_CATEGORIES), F.col("category")).otherwise(F.lit("other"))
    labelled = c.join(decades, "tconst", "left").select("decade", bucket.alias("bucket"))
    values = list(PIVOT_CATEGORIES) + ["other"]
    pivoted = labelled.groupBy("decade").pivot("bucket", values).agg(F.count(F.lit(1)))
    filled = pivoted.select("decade", *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values])
    total = sum((F.col(v) for v in values[1:]), F.col(values[0]))
    return filled.withColumn("total", total)


def _title_year_genres(title_basics: DataFrame) -> DataFrame:
    """(tconst, year, genre): each dated title with each genre of its union."""
    return title_years(title_basics).join(title_genres(title_basics), "tconst")


def genre_share_rolling_decade(title_basics: DataFrame, window_years: int = 10) -> DataFrame:
    """Share of titles carrying each genre among all titles of a sliding ten-year window.

    Per-year counts are spread over the ``window_years`` window ends they belong to (each
    count becomes ten rows) and summed, which handles years without titles and needs no
    window over a whole genre.
    """
    years = title_years(title_basics)
    span = years.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    if span is None or span["lo"] is None:
        return years.sparkSession.createDataFrame(
            [], "year int, genre string, titles_10y bigint, all_10y bigint, share double"
        )
    hi = span["hi"]
    ends = F.explode(F.sequence(F.col("year"), F.col("year") + (window_years - 1))).alias("end_year")
    per_year_all = years.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    all_10y = (
        per_year_all.select(ends, "n").where(F.col("end_year") <= hi)
        .groupBy("end_year").agg(F.sum("n").alias("all_10y"))
    )
    per_year_genre = _title_year_genres(title_basics).groupBy("year", "genre").agg(F.count(F.lit(1)).alias("n"))
    genre_10y = (
        per_year_genre.select(ends, "genre", "n").where(F.col("end_year") <= hi)
        .groupBy("end_year", "genre").agg(F.sum("n").alias("titles_10y"))
    )
    return genre_10y.join(all_10y, "end_year").select(
        F.col("end_year").cast("int").alias("year"),
        "genre",
        "titles_10y",
        "all_10y",
        (F.col("titles_10y") / F.col("all_10y")).alias("share"),
    )


def genre_yoy_growth(title_basics: DataFrame) -> DataFrame:
    """Titles per (genre, year) with the previous year's count and the relative growth."""
    counts = _title_year_genres(title_basics).groupBy("genre", "year").agg(F.count(F.lit(1)).alias("titles"))
    prev = counts.select("genre", (F.col("year") + 1).alias("year"), F.col("titles").alias("prev_titles"))
    joined = counts.join(prev, ["genre", "year"], "left").fillna(0, ["prev_titles"])
    growth = F.when(
        F.col("prev_titles") != 0, (F.col("titles") - F.col("prev_titles")) / F.col("prev_titles")
    )
    return joined.select("genre", "year", "titles", "prev_titles", growth.alias("growth"))


# ---------------------------------------------------------------- people


def top_person_per_year(principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """The person or people with the most distinct credited titles in each year (ties kept)."""
    per = (
        credit_pairs(principals)
        .join(title_years(title_basics), "tconst")
        .groupBy("year", "nconst")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    best = per.groupBy("year").agg(F.max("titles").alias("titles"))
    return per.join(best, ["year", "titles"]).select("year", "nconst", "titles")


def top_people_per_genre(principals: DataFrame, title_basics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` people with the most distinct credited titles in each genre."""
    per = (
        credit_pairs(principals)
        .join(title_genres(title_basics), "tconst")
        .groupBy("genre", "nconst")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    ranked = top_k_per_group(per, ["genre"], [F.col("titles").desc(), F.col("nconst").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "nconst", "titles")


def newcomers_per_year(principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """People whose earliest dated credited title falls in each year."""
    debut = (
        credit_pairs(principals)
        .join(title_years(title_basics), "tconst")
        .groupBy("nconst")
        .agg(F.min("year").alias("year"))
    )
    return debut.groupBy("year").agg(F.count(F.lit(1)).alias("newcomers"))


def person_filmography(principals: DataFrame) -> DataFrame:
    """Each credited person's sorted distinct titles, their number and the credit rows."""
    c = null_sentinels(principals.select("nconst", "tconst")).where(F.col("nconst").isNotNull())
    return c.groupBy("nconst").agg(
        F.array_sort(F.collect_set("tconst")).alias("titles"),
        F.count(F.lit(1)).alias("credits"),
    ).select("nconst", "titles", F.size("titles").cast("long").alias("title_count"), "credits")


def favourite_genre_per_person(principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Per credited person: distinct titles, and the genre found on most of them."""
    pairs = credit_pairs(principals)
    totals = pairs.groupBy("nconst").agg(F.count(F.lit(1)).alias("total_titles"))
    per_genre = (
        pairs.join(title_genres(title_basics), "tconst")
        .groupBy("nconst", "genre")
        .agg(F.count(F.lit(1)).alias("genre_titles"))
    )
    best = top_per_group(per_genre, "nconst", "genre", "genre_titles")
    return totals.join(best, "nconst", "left").select("nconst", "total_titles", "genre", "genre_titles")


def people_without_credits(name_basics: DataFrame, principals: DataFrame) -> DataFrame:
    """People of the people dump that no credit row names, and whether they list known-for titles."""
    people = (
        null_sentinels(name_basics.select("nconst", "knownForTitles"))
        .where(F.col("nconst").isNotNull())
        .groupBy("nconst")
        .agg(F.max(F.col("knownForTitles").isNotNull()).alias("has_known_for"))
    )
    credited = null_sentinels(principals.select("nconst")).where(F.col("nconst").isNotNull()).distinct()
    return people.join(credited, "nconst", "left_anti")


def people_per_profession_and_decade(principals: DataFrame, title_basics: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Distinct credited people per listed profession and decade of their credited titles.

    A person counts in a (profession, decade) when some row of theirs lists the profession
    and they are credited on a title whose year falls in the decade.  Credits are first
    reduced to distinct (person, decade) pairs, so a prolific person reaches the profession
    join as one row per decade.
    """
    decades = title_years(title_basics).select("tconst", decade_of(F.col("year")).alias("decade"))
    active = credit_pairs(principals).join(decades, "tconst").select("nconst", "decade").distinct()
    p = null_sentinels(name_basics.select("nconst", "primaryProfession")).where(F.col("nconst").isNotNull())
    professions = p.select(
        "nconst", F.explode(split_list(F.col("primaryProfession"), ",", True)).alias("profession")
    ).distinct()
    return (
        active.join(professions, "nconst")
        .groupBy("profession", "decade")
        .agg(F.count(F.lit(1)).alias("people"))
    )


# ---------------------------------------------------------------- jobs over a snapshot folder

genre_pair_counts_job = snapshot_job(genre_pair_counts, "title_basics")
profession_counts_job = snapshot_job(profession_counts, "name_basics")
category_counts_job = snapshot_job(category_counts, "principals")
cast_size_per_title_job = snapshot_job(cast_size_per_title, "principals")
runtime_stats_by_genre_job = snapshot_job(runtime_stats_by_genre, "title_basics")
title_genre_bridge_job = snapshot_job(title_genre_bridge, "title_basics")
known_for_pairs_job = snapshot_job(known_for_pairs, "name_basics")
retitled_share_by_type_job = snapshot_job(retitled_share_by_type, "title_basics")
titles_per_year_type_job = snapshot_job(titles_per_year_type, "title_basics")
genre_counts_by_year_job = snapshot_job(genre_counts_by_year, "title_basics")
career_span_per_person_job = snapshot_job(career_span_per_person, "principals", "title_basics")
age_at_credit_job = snapshot_job(age_at_credit, "principals", "title_basics", "name_basics")
series_active_per_year_job = snapshot_job(series_active_per_year, "title_basics")
decade_rollup_titles_job = snapshot_job(decade_rollup_titles, "title_basics")
credits_pivot_category_decade_job = snapshot_job(credits_pivot_category_decade, "principals", "title_basics")
genre_share_rolling_decade_job = snapshot_job(genre_share_rolling_decade, "title_basics")
genre_yoy_growth_job = snapshot_job(genre_yoy_growth, "title_basics")
top_person_per_year_job = snapshot_job(top_person_per_year, "principals", "title_basics")
top_people_per_genre_job = snapshot_job(top_people_per_genre, "principals", "title_basics")
newcomers_per_year_job = snapshot_job(newcomers_per_year, "principals", "title_basics")
person_filmography_job = snapshot_job(person_filmography, "principals")
favourite_genre_per_person_job = snapshot_job(favourite_genre_per_person, "principals", "title_basics")
people_without_credits_job = snapshot_job(people_without_credits, "name_basics", "principals")
people_per_profession_and_decade_job = snapshot_job(
    people_per_profession_and_decade, "principals", "title_basics", "name_basics"
)


def write_bridge_tables(name_basics: DataFrame, title_basics: DataFrame, root: str) -> dict[str, str]:
    """Publish the person-to-known-for-title and title-to-genre bridge tables in the
    curated layer under ``root``; returns table name -> path."""
    from stratum.sources.tables import layer_path, staged_overwrite

    targets = {
        "known_for_pairs": layer_path(root, "curated", "known_for_pairs"),
        "title_genre_bridge": layer_path(root, "curated", "title_genre_bridge"),
    }
    staged_overwrite(known_for_pairs(name_basics), targets["known_for_pairs"])
    staged_overwrite(title_genre_bridge(title_basics), targets["title_genre_bridge"])
    return targets
