"""The film catalogue: dump layouts, processed tables and the credit rankings.

Three dumps describe the catalogue: ``name_basics`` (people), ``title_basics`` (titles) and
``principals`` (credits, the bridge between them).  The processed layer renames their
columns, turns sentinel cells into nulls, splits lists into arrays and reads the adult flag.

The flagship ranking, ``top_actors``, counts each person's recent credits on the titles
their profile lists as "known for", gives their most frequent genre among those credits
and numbers everyone 1..N.  Variants count a person's whole filmography, distinct titles,
or only acting credits on movies.

Scale notes: every input is pre-aggregated on its join keys before it is shuffled (rows
that repeat only multiply counts), joins run on composite or title keys so a prolific
person never lands in one task, and one generator turns each joined row into entries for
the name totals and the genre counts, so the joined credits are computed once and summed
in one grouped pass; each person then holds a list of at most (names + genres) entries,
from which the favourite genre is taken without a window.  The final numbering uses
``global_row_number`` instead of a single-partition window.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.cleaning import TableSpec, parse_int, standardize
from stratum.operators.ranking import global_row_number, row_number_within
from stratum.sources.snapshot import snapshot_job

# Reports cover titles that started at most so many years before the reporting year.
LOOKBACK_YEARS = 10

# Raw dump column -> processed column, per dump.
PEOPLE = TableSpec(
    renames={
        "nconst": "name_id",
        "primaryName": "primary_name",
        "birthYear": "birth_year",
        "deathYear": "death_year",
        "primaryProfession": "primary_profession",
        "knownForTitles": "title_ids",
    },
    lists=("primary_profession", "title_ids"),
)
TITLES = TableSpec(
    renames={
        "tconst": "title_id",
        "titleType": "title_type",
        "primaryTitle": "primary_title",
        "originalTitle": "original_title",
        "isAdult": "is_adult",
        "startYear": "start_year",
        "endYear": "end_year",
        "runtimeMinutes": "runtime_minutes",
    },
    lists=("genres",),
    flags=("is_adult",),
)
CREDITS = TableSpec(renames={"tconst": "title_id", "nconst": "name_id"})

# Column order of the curated ranking.
TOP_ACTORS_COLUMNS = ["name_id", "primary_name", "movie_count", "genre", "genre_count", "ranking"]


def processed_people(raw: DataFrame) -> DataFrame:
    """Processed people: renamed, sentinel nulls, profession and known-for lists as arrays."""
    return standardize(raw, PEOPLE)


def processed_titles(raw: DataFrame) -> DataFrame:
    """Processed titles: renamed, sentinel nulls, genre arrays, boolean adult flag."""
    return standardize(raw, TITLES)


def processed_credits(raw: DataFrame) -> DataFrame:
    """Processed credits: renamed ids, sentinel nulls; other columns pass through."""
    return standardize(raw, CREDITS)


def first_recent_year(as_of_year: int | None = None, lookback_years: int = LOOKBACK_YEARS) -> int:
    """The earliest start year that counts as recent; without a reporting year, the current one is meant."""
    return reporting_year(as_of_year) - lookback_years


def reporting_year(as_of_year: int | None = None) -> int:
    """``as_of_year``, by default the current calendar year."""
    return datetime.now(UTC).year if as_of_year is None else as_of_year


def ranking_order() -> list[Column]:
    """movie_count descending, name_id ascending as text, primary_name ascending nulls first."""
    return [
        F.col("movie_count").desc(),
        F.col("name_id").asc(),
        F.col("primary_name").asc_nulls_first(),
    ]


def _recent_title_weights(titles: DataFrame, threshold: int) -> DataFrame:
    """Per title id, over its rows whose parsed start year is at least ``threshold``:
    ``q`` = how many such rows, ``genre_entries`` = all their genre entries (repeats kept).

    One aggregation keyed by title; a title has few rows, so the entry list stays small.
    """
    recent = titles.where(parse_int(F.col("start_year")) >= threshold).where(
        F.col("title_id").isNotNull()
    )
    empty = F.array().cast("array<string>")
    return recent.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("q"),
        F.flatten(F.collect_list(F.coalesce(F.col("genres"), empty))).alias("genre_entries"),
    )


_TOTAL, _GENRE = 0, 1


def _entry(kind: int, key: Column, value: Column) -> Column:
    return F.named_struct(
        F.lit("kind"), F.lit(kind), F.lit("key"), key.cast("string"), F.lit("value"), value.cast("long")
    )


def _per_person_entries(rows: DataFrame, total_key: Column, total: Column, genre_weight: Column) -> DataFrame:
    """(name_id, entries): per person, summed totals per ``total_key`` and per genre.

    Every input row emits one total entry and one entry per genre of ``genre_entries``
    through a single generator, so the joined input is read once; the sums are a grouped
    aggregate with a map-side phase, and each person's list holds one entry per name and
    per genre, whatever their number of credits.
    """
    genre_entries = F.transform("genre_entries", lambda g: _entry(_GENRE, g, genre_weight))
    entries = F.concat(F.array(_entry(_TOTAL, total_key, total)), genre_entries)
    return _summed_entries(rows.select("name_id", entries.alias("entries")))


def _summed_entries(rows: DataFrame) -> DataFrame:
    """(name_id, entries) with every (kind, key) summed per person, one list per person."""
    summed = (
        rows.select("name_id", F.explode("entries").alias("e"))
        .groupBy("name_id", F.col("e.kind").alias("kind"), F.col("e.key").alias("key"))
        .agg(F.sum("e.value").alias("value"))
    )
    return summed.groupBy("name_id").agg(
        F.collect_list(F.struct("kind", "key", "value")).alias("entries")
    )


def _rank_entries(per_person: DataFrame) -> DataFrame:
    """Ranked rows from per-person entries: one row per name total, with the favourite genre."""
    names = F.filter("entries", lambda e: e["kind"] == _TOTAL)
    rows = per_person.select(
        "name_id", _favourite(F.col("entries")).alias("fav"), F.explode(names).alias("n")
    ).select(
        "name_id",
        F.col("n.key").alias("primary_name"),
        F.col("n.value").alias("movie_count"),
        F.col("fav.key").alias("genre"),
        (-F.col("fav.neg")).alias("genre_count"),
    )
    ranked = global_row_number(rows.where(F.col("movie_count") > 0), ranking_order(), "ranking")
    return ranked.select(*TOP_ACTORS_COLUMNS)


def _favourite(entries: Column) -> Column:
    """struct(neg, key) of the genre entry with the highest value, ties to the smallest key."""
    genres = F.filter(entries, lambda e: e["kind"] == _GENRE)
    return F.array_min(
        F.transform(genres, lambda e: F.named_struct(F.lit("neg"), -e["value"], F.lit("key"), e["key"]))
    )


def _rank_weighted_credits(weighted: DataFrame, titles: DataFrame, threshold: int) -> DataFrame:
    """Rank from (name_id, primary_name, title_id, w) where w counts candidate credits."""
    joined = weighted.join(_recent_title_weights(titles, threshold), "title_id")
    return _rank_entries(_per_person_entries(joined, F.col("primary_name"), F.col("w") * F.col("q"), F.col("w")))


def _credit_pairs(credits: DataFrame) -> DataFrame:
    """Credit rows per (name_id, title_id) with both ids present, as ``c``."""
    return (
        credits.where(F.col("name_id").isNotNull() & F.col("title_id").isNotNull())
        .groupBy("name_id", "title_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def known_for_weights(people: DataFrame, credits: DataFrame) -> DataFrame:
    """(name_id, primary_name, title_id, w): one row per known-for entry that has credits,
    w = the credit rows of that person on that title.

    The credit side is pre-aggregated on (name_id, title_id), which is also the join key, so
    only the (small) known-for side is shuffled for the join.
    """
    listed = people.select("name_id", "primary_name", F.explode("title_ids").alias("title_id")).where(
        F.col("name_id").isNotNull() & F.col("title_id").isNotNull()
    )
    return listed.join(_credit_pairs(credits), ["name_id", "title_id"]).select(
        "name_id", "primary_name", "title_id", F.col("c").alias("w")
    )


def top_actors(
    people: DataFrame,
    credits: DataFrame,
    titles: DataFrame,
    as_of_year: int | None = None,
    lookback_years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Rank people by recent credits on their known-for titles, with their favourite genre.

    Inputs are processed tables.  A qualifying credit is a known-for entry of a people row, a
    credit row with the same person and title and a title row of that title whose start year
    is at least ``as_of_year - lookback_years``; repeats on every side multiply.
    ``movie_count`` counts qualifying credits per (name_id, primary_name); genre counts pool
    all names of a name_id, once per genre entry of the title row.  People without a
    qualifying credit are absent.  ``ranking`` is 1..N by count, id and name.
    """
    weighted = known_for_weights(people, credits)
    return _rank_weighted_credits(weighted, titles, first_recent_year(as_of_year, lookback_years))


def top_actors_full_filmography(
    people: DataFrame,
    credits: DataFrame,
    titles: DataFrame,
    as_of_year: int | None = None,
    lookback_years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """The flagship ranking over every recent credit of a person, not only known-for titles.

    Each people row, credit row of that person and recent title row form one credit.  Credit
    totals are computed per name_id first and only then joined to the (few) people rows of
    that id, so a prolific person is one aggregated row at the join.
    """
    threshold = first_recent_year(as_of_year, lookback_years)
    joined = _credit_pairs(credits).join(_recent_title_weights(titles, threshold), "title_id")
    total = F.aggregate(
        F.filter("entries", lambda e: e["kind"] == _TOTAL), F.lit(0).cast("long"), lambda acc, e: acc + e["value"]
    )
    per_person = _per_person_entries(joined, F.lit(""), F.col("c") * F.col("q"), F.col("c")).select(
        "name_id", total.alias("cq"), _favourite(F.col("entries")).alias("fav")
    )
    names = (
        people.where(F.col("name_id").isNotNull())
        .groupBy("name_id", "primary_name")
        .agg(F.count(F.lit(1)).alias("p"))
        .groupBy("name_id")
        .agg(F.collect_list(F.struct("primary_name", "p")).alias("names"), F.sum("p").alias("p_all"))
    )
    rows = per_person.join(names, "name_id").select(
        "name_id", "cq", "fav", "p_all", F.explode("names").alias("nm")
    ).select(
        "name_id",
        F.col("nm.primary_name").alias("primary_name"),
        (F.col("nm.p") * F.col("cq")).alias("movie_count"),
        F.col("fav.key").alias("genre"),
        (-F.col("fav.neg") * F.col("p_all")).alias("genre_count"),
    )
    ranked = global_row_number(rows.where(F.col("movie_count") > 0), ranking_order(), "ranking")
    return ranked.select(*TOP_ACTORS_COLUMNS)


def _genre_union(genres: str = "genres") -> Column:
    """Union of the genre arrays of a group's rows (aggregate expression)."""
    empty = F.array().cast("array<string>")
    return F.array_distinct(F.flatten(F.collect_list(F.coalesce(F.col(genres), empty))))


def _distinct_recent_titles(titles: DataFrame, threshold: int) -> DataFrame:
    """Distinct title ids with some row dated at least ``threshold``, with the union of the
    genres of those rows as ``genre_set``."""
    recent = titles.where(parse_int(F.col("start_year")) >= threshold).where(
        F.col("title_id").isNotNull()
    )
    return recent.groupBy("title_id").agg(_genre_union().alias("genre_set"))


def top_actors_distinct_titles(
    people: DataFrame,
    credits: DataFrame,
    titles: DataFrame,
    as_of_year: int | None = None,
    lookback_years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """The flagship ranking counting distinct recent known-for titles, not joined rows.

    A title counts for a (name_id, primary_name) when one of that pair's known-for lists holds
    it, the name_id has a credit on it and some row of the title is recent enough.  Genre
    counts are distinct titles of the name_id (over all its names) whose genres, united over
    the title's recent rows, contain the genre.
    """
    recent = _distinct_recent_titles(titles, first_recent_year(as_of_year, lookback_years))
    listed = people.select("name_id", "primary_name", F.explode("title_ids").alias("title_id")).where(
        F.col("name_id").isNotNull() & F.col("title_id").isNotNull()
    )
    credited = (
        credits.where(F.col("name_id").isNotNull() & F.col("title_id").isNotNull())
        .select("name_id", "title_id")
        .distinct()
    )
    # one row per qualifying (person, title): the names listing it and the title's genres
    per_title = (
        listed.join(credited, ["name_id", "title_id"])
        .groupBy("name_id", "title_id")
        .agg(F.collect_set(F.struct("primary_name")).alias("names"))
        .join(recent, "title_id")
    )
    entries = F.concat(
        F.transform("names", lambda n: _entry(_TOTAL, n["primary_name"], F.lit(1))),
        F.transform("genre_set", lambda g: _entry(_GENRE, g, F.lit(1))),
    )
    return _rank_entries(_summed_entries(per_title.select("name_id", entries.alias("entries"))))


def top_performers_described(
    people: DataFrame,
    credits: DataFrame,
    titles: DataFrame,
    as_of_year: int | None = None,
    lookback_years: int = LOOKBACK_YEARS,
    categories: tuple[str, ...] = ("actor", "actress"),
    title_type: str = "movie",
) -> DataFrame:
    """Actors and actresses ranked by distinct movies of the last ten years.

    This is the ranking the pipeline describes in words: only acting credits, only movies,
    start years from ``as_of_year - lookback_years`` to ``as_of_year``, distinct titles, and
    the known-for lists are ignored.  Names come from the people rows of the id.
    """
    year = parse_int(F.col("start_year"))
    movies = (
        titles.where(F.col("title_id").isNotNull())
        .where(F.col("title_type") == title_type)
        .where((year >= first_recent_year(as_of_year, lookback_years)) & (year <= reporting_year(as_of_year)))
        .groupBy("title_id")
        .agg(_genre_union().alias("genre_set"))
    )
    acted = (
        credits.where(F.col("name_id").isNotNull() & F.col("title_id").isNotNull())
        .where(F.col("category").isin(*categories))
        .select("name_id", "title_id")
        .distinct()
    )
    entries = F.concat(
        F.array(_entry(_TOTAL, F.lit(""), F.lit(1))),
        F.transform("genre_set", lambda g: _entry(_GENRE, g, F.lit(1))),
    )
    per_person = _summed_entries(acted.join(movies, "title_id").select("name_id", entries.alias("entries")))
    total = F.aggregate(
        F.filter("entries", lambda e: e["kind"] == _TOTAL), F.lit(0).cast("long"), lambda acc, e: acc + e["value"]
    )
    names = (
        people.where(F.col("name_id").isNotNull())
        .select("name_id", "primary_name")
        .distinct()
        .groupBy("name_id")
        .agg(F.collect_list(F.struct("primary_name")).alias("names"))
    )
    rows = (
        per_person.select("name_id", total.alias("movie_count"), _favourite(F.col("entries")).alias("fav"))
        .join(names, "name_id")
        .select("name_id", "movie_count", "fav", F.explode("names").alias("nm"))
        .select(
            "name_id",
            F.col("nm.primary_name").alias("primary_name"),
            "movie_count",
            F.col("fav.key").alias("genre"),
            (-F.col("fav.neg")).alias("genre_count"),
        )
    )
    ranked = global_row_number(rows, ranking_order(), "ranking")
    return ranked.select(*TOP_ACTORS_COLUMNS)


def top_actors_per_title_type(
    people: DataFrame,
    credits: DataFrame,
    titles: DataFrame,
    as_of_year: int | None = None,
    lookback_years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """The flagship credit counts, ranked separately inside each title type (null a type)."""
    threshold = first_recent_year(as_of_year, lookback_years)
    weighted = known_for_weights(people, credits)
    typed = (
        titles.where(parse_int(F.col("start_year")) >= threshold)
        .where(F.col("title_id").isNotNull())
        .groupBy("title_id", "title_type")
        .agg(F.count(F.lit(1)).alias("q"))
    )
    counts = (
        weighted.join(typed, "title_id")
        .groupBy("title_type", "name_id", "primary_name")
        .agg(F.sum(F.col("w") * F.col("q")).alias("movie_count"))
    )
    ranked = row_number_within(counts, ["title_type"], ranking_order(), "ranking")
    return ranked.select("title_type", "name_id", "primary_name", "movie_count", "ranking")


def rank_people(
    people: DataFrame,
    credits: DataFrame,
    titles: DataFrame,
    *,
    as_of_year: int | None = None,
    lookback_years: int = LOOKBACK_YEARS,
    known_for_only: bool = True,
    distinct_titles: bool = False,
    credit_filter: Column | None = None,
    title_filter: Column | None = None,
) -> DataFrame:
    """The credit ranking with its options in one place (processed inputs).

    known_for_only   count only credits on the person's known-for titles (the default) or
                     every credit of the person
    distinct_titles  count distinct titles instead of joined rows (known-for counting only)
    credit_filter    keep only credits matching this condition, e.g. acting categories
    title_filter     keep only title rows matching this condition, e.g. ``title_type = 'movie'``

    With the defaults this is ``top_actors``.
    """
    if credit_filter is not None:
        credits = credits.where(credit_filter)
    if title_filter is not None:
        titles = titles.where(title_filter)
    if distinct_titles and not known_for_only:
        raise ValueError("distinct-title counting is defined for known-for credits only")
    if distinct_titles:
        return top_actors_distinct_titles(people, credits, titles, as_of_year, lookback_years)
    if not known_for_only:
        return top_actors_full_filmography(people, credits, titles, as_of_year, lookback_years)
    return top_actors(people, credits, titles, as_of_year, lookback_years)


def person_credit_counts(
    people: DataFrame,
    credits: DataFrame,
    titles: DataFrame,
    as_of_year: int | None = None,
    lookback_years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """The flagship credit counts alone, sorted by count descending, id, then name."""
    recent = (
        titles.where(parse_int(F.col("start_year")) >= first_recent_year(as_of_year, lookback_years))
        .where(F.col("title_id").isNotNull())
        .groupBy("title_id")
        .agg(F.count(F.lit(1)).alias("q"))
    )
    counts = (
        known_for_weights(people, credits)
        .join(recent, "title_id")
        .groupBy("name_id", "primary_name")
        .agg(F.sum(F.col("w") * F.col("q")).alias("movie_count"))
    )
    return counts.orderBy(*ranking_order())


def _from_raw(fn):
    """Run ``fn`` on processed tables made from the raw people, credits and titles dumps."""

    def run(name_basics: DataFrame, principals: DataFrame, title_basics: DataFrame, **kw) -> DataFrame:
        return fn(
            processed_people(name_basics),
            processed_credits(principals),
            processed_titles(title_basics),
            **kw,
        )

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


def top_actors_rank_delta(
    name_basics: DataFrame,
    principals: DataFrame,
    title_basics: DataFrame,
    title_basics_next: DataFrame,
    as_of_year: int | None = None,
) -> DataFrame:
    """How the flagship ranking moves when next month's title dump replaces this month's.

    Both rankings are computed on the same people and credits; rows present in either one are
    reported with old and new rank and count (null where absent).
    """
    people = processed_people(name_basics)
    credits = processed_credits(principals)
    old = top_actors(people, credits, processed_titles(title_basics), as_of_year)
    new = top_actors(people, credits, processed_titles(title_basics_next), as_of_year)
    o = old.select(
        F.col("name_id").alias("o_id"),
        F.col("primary_name").alias("o_name"),
        F.col("ranking").alias("old_ranking"),
        F.col("movie_count").alias("old_movie_count"),
    )
    n = new.select(
        F.col("name_id").alias("n_id"),
        F.col("primary_name").alias("n_name"),
        F.col("ranking").alias("new_ranking"),
        F.col("movie_count").alias("new_movie_count"),
    )
    joined = o.join(n, (F.col("o_id") == F.col("n_id")) & F.col("o_name").eqNullSafe(F.col("n_name")), "full")
    return joined.select(
        F.coalesce("o_id", "n_id").alias("name_id"),
        F.when(F.col("o_id").isNotNull(), F.col("o_name")).otherwise(F.col("n_name")).alias("primary_name"),
        "old_ranking",
        "new_ranking",
        "old_movie_count",
        "new_movie_count",
        (F.col("old_ranking") - F.col("new_ranking")).cast("int").alias("rank_change"),
    )


top_actors_from_raw = _from_raw(top_actors)
top_actors_full_filmography_from_raw = _from_raw(top_actors_full_filmography)
top_actors_distinct_titles_from_raw = _from_raw(top_actors_distinct_titles)
top_performers_described_from_raw = _from_raw(top_performers_described)
top_actors_per_title_type_from_raw = _from_raw(top_actors_per_title_type)
person_credit_counts_from_raw = _from_raw(person_credit_counts)

_DUMPS = ("name_basics", "principals", "title_basics")
processed_people_job = snapshot_job(processed_people, "name_basics")
processed_titles_job = snapshot_job(processed_titles, "title_basics")
processed_credits_job = snapshot_job(processed_credits, "principals")
top_actors_job = snapshot_job(top_actors_from_raw, *_DUMPS)
top_actors_full_filmography_job = snapshot_job(top_actors_full_filmography_from_raw, *_DUMPS)
top_actors_distinct_titles_job = snapshot_job(top_actors_distinct_titles_from_raw, *_DUMPS)
top_performers_described_job = snapshot_job(top_performers_described_from_raw, *_DUMPS)
top_actors_per_title_type_job = snapshot_job(top_actors_per_title_type_from_raw, *_DUMPS)
person_credit_counts_job = snapshot_job(person_credit_counts_from_raw, *_DUMPS)
top_actors_rank_delta_job = snapshot_job(top_actors_rank_delta, *_DUMPS, "title_basics_next")
