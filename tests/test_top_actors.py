"""The flagship ranking against its reference SQL and its own invariants."""

from __future__ import annotations

import pytest

from stratum.plans import film
from stratum.plans.sql import load
from tests.conftest import assert_same_bag, duck_rows, rows_of, sf_dir

DUMPS = ["name_basics", "principals", "title_basics"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_top_actors_matches_reference_sql(spark, scale):
    folder = sf_dir(scale)
    got = film.top_actors_job(spark, folder, as_of_year=2024)
    assert got.columns == film.TOP_ACTORS_COLUMNS
    assert_same_bag(rows_of(got), duck_rows(load("top_actors"), folder, DUMPS))


def test_ranking_is_one_to_n(spark):
    got = film.top_actors_job(spark, sf_dir("sf0.01"), as_of_year=2024)
    ranks = sorted(r.ranking for r in got.select("ranking").collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_rank_people_options_select_the_variants(spark):
    from pyspark.sql import functions as F

    from stratum.sources.snapshot import read_snapshot_table
    from tests.conftest import rows_of

    folder = sf_dir("sf0.001")
    people = film.processed_people(read_snapshot_table(spark, folder, "name_basics"))
    credits = film.processed_credits(read_snapshot_table(spark, folder, "principals"))
    titles = film.processed_titles(read_snapshot_table(spark, folder, "title_basics"))
    base = rows_of(film.top_actors(people, credits, titles))
    assert rows_of(film.rank_people(people, credits, titles)) == base
    assert rows_of(film.rank_people(people, credits, titles, known_for_only=False)) == rows_of(
        film.top_actors_full_filmography(people, credits, titles)
    )
    assert rows_of(film.rank_people(people, credits, titles, distinct_titles=True)) == rows_of(
        film.top_actors_distinct_titles(people, credits, titles)
    )
    movies = film.rank_people(people, credits, titles, title_filter=F.col("title_type") == "movie")
    assert rows_of(movies) == rows_of(film.top_actors(people, credits, titles.where(F.col("title_type") == "movie")))
