"""A hand-built catalogue run through every layer, and cleaning edge cases.

All names, ids and titles below are made up for the test.
"""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from stratum.functions.cleaning import parse_int, split_list
from stratum.operators.ranking import global_row_number, row_number_within
from stratum.plans import film, layers
from stratum.sources.landing import dump_table_name, read_delimited
from stratum.sources.tables import read_table

PEOPLE = """nconst|primaryName|birthYear|deathYear|primaryProfession|knownForTitles
nm01|Ada Vale|1970|\\N|actress,producer|tt01,tt02,tt03
nm02|Bo Reyes|1965|\\N|director,writer|tt01
nm03|Cy Moss|\\N|\\N|actor|tt04
nm04|Di Park|1980|\\N|actress|\\N
nm05|none|1990|\\N|none|tt05
nm06|Ada Vale|1940|2020|actor,none|tt02,tt02
nm07|None|1975|\\N|actor|tt06,tt07,tt99,tt01
nm9|Ed Roy|1985|\\N|actor|tt08
nm10|Flo Ito|1988|\\N|actress|tt08
"""
TITLES = """tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres
tt01|movie|Alpha|Alpha|0|2020|\\N|100|Drama,Comedy
tt02|movie|Edge|Edge|0|2014|\\N|90|Drama
tt03|movie|Old|Old|0|2013|\\N|95|Comedy
tt04|short|Blank|Blank|\\N|2022|\\N|\\N|\\N
tt05|tvSeries|Soon|Soon|0|2030|2031|45|Sci-Fi
tt06|movie|Undated|Undated|true|\\N|\\N|70|Drama
tt07|movie|Typo|Typo|0|20x0|\\N|75|Drama
tt08|movie|Night|Nuit|1|2018|\\N|80|Horror
"""
CREDITS = """tconst|ordering|nconst|category
tt01|1|nm01|actress
tt02|1|nm01|actress
tt03|1|nm01|actress
tt08|1|nm01|actress
\\N|1|nm01|actress
tt01|2|nm02|director
tt01|3|nm02|writer
tt04|1|nm03|actor
tt01|4|nm04|actress
tt05|1|nm05|none
tt02|2|nm06|actor
tt06|1|nm07|actor
tt07|1|nm07|actor
tt99|1|nm07|actor
tt08|2|nm9|actor
tt08|3|nm10|actress
"""
EXPECTED = {
    ("nm01", "Ada Vale", 2, "Drama", 2, 1),
    ("nm02", "Bo Reyes", 2, "Comedy", 2, 2),
    ("nm06", "Ada Vale", 2, "Drama", 2, 3),
    ("nm03", "Cy Moss", 1, None, None, 4),
    ("nm05", None, 1, "Sci-Fi", 1, 5),
    ("nm10", "Flo Ito", 1, "Horror", 1, 6),
    ("nm9", "Ed Roy", 1, "Horror", 1, 7),
}


def _write(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.replace("|", "\t").encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def _landing(root):
    landing = os.path.join(root, "landing")
    _write(os.path.join(landing, "name_basics.tsv"), PEOPLE)
    _write(os.path.join(landing, "title_basics.tsv.gz"), TITLES, compress=True)
    _write(os.path.join(landing, "principals.tsv"), CREDITS)
    return landing


def test_golden_example_through_all_layers(spark, scratch_dir):
    landing = _landing(scratch_dir)
    store = os.path.join(scratch_dir, "store")
    got = layers.full_refresh(spark, landing, store, as_of_year=2024)
    assert {tuple(r) for r in got.collect()} == EXPECTED
    titles = spark.table("processed.title_basics")
    adult = {r.title_id: r.is_adult for r in titles.collect()}
    assert adult == {t: t == "tt08" for t in adult}
    people = {r.name_id: r for r in spark.table("processed.name_basics").collect()}
    assert people["nm07"].primary_name == "None"
    assert people["nm06"].primary_profession == ["actor", "none"]
    assert people["nm05"].primary_name is None
    # a second refresh of the same snapshot changes nothing
    again = layers.full_refresh(spark, landing, store, as_of_year=2024)
    assert {tuple(r) for r in again.collect()} == EXPECTED


def test_failed_stage_keeps_later_layers(spark, scratch_dir):
    landing = _landing(scratch_dir)
    store = os.path.join(scratch_dir, "store")
    layers.full_refresh(spark, landing, store, as_of_year=2024)
    curated = os.path.join(store, "curated", "top_actors")
    before = sorted(tuple(r) for r in read_table(spark, curated).collect())
    # a clashing second credits file makes landing-to-raw fail before anything is written
    _write(os.path.join(landing, "old", "principals.tsv"), CREDITS)
    try:
        layers.full_refresh(spark, landing, store, as_of_year=2024)
        raised = False
    except ValueError:
        raised = True
    assert raised
    assert sorted(tuple(r) for r in read_table(spark, curated).collect()) == before


def test_tsv_cells_are_verbatim(spark, scratch_dir):
    # made-up lines: an unclosed quote, a quoted cell, an embedded quote, a sentinel, a short
    # row, an extra field and a blank line
    text = 'a\tb\tc\n1\t"Open\tx\n2\t"Whole"\tx\n3\t"Lead" tail\tx\n4\t\\N\t\n5\tshort\n6\tp\tq\textra\n\n'
    path = os.path.join(scratch_dir, "edge.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    rows = [tuple(r) for r in read_delimited(spark, path).collect()]
    assert rows == [
        ("1", '"Open', "x"),
        ("2", '"Whole"', "x"),
        ("3", '"Lead" tail', "x"),
        ("4", "\\N", None),
        ("5", "short", None),
        ("6", "p", "q"),
    ]


def test_dump_names():
    assert dump_table_name("title.principals.tsv.gz") == "principals"
    assert dump_table_name("name.basics.tsv") == "name_basics"
    assert dump_table_name("notes.tsv.bak") is None
    assert dump_table_name("_SUCCESS") is None


def test_year_and_list_parsing(spark):
    # made-up cells covering the malformed spellings the dumps contain
    cells = [" 2011", "2015.0", "19O8", "", None, "201", "+7", "c.1950", "99999999999"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = [r.y for r in df.select(parse_int(F.col("v")).alias("y")).collect()]
    assert got == [2011, None, None, None, None, 201, 7, None, None]
    lists = spark.createDataFrame([("a,,b,",), (None,), ("Drama, Comedy",)], "v string")
    split = [r.s for r in lists.select(split_list(F.col("v")).alias("s")).collect()]
    assert split == [["a", "", "b", ""], None, ["Drama", " Comedy"]]


def test_distributed_numbering_equals_window(spark):
    from pyspark.sql import Window

    df = spark.range(5000).select(
        (F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5003).alias("v"), F.col("id").cast("string").alias("k")
    )
    order = [F.col("v").desc(), F.col("k").asc()]
    for parts in (1, 3, 16):
        got = {(r.k, r.n) for r in global_row_number(df.repartition(parts), order, "n", partitions=parts).collect()}
        want = {(r.k, r.n) for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
        assert got == want
        got = {(r.k, r.n) for r in row_number_within(df, ["g"], order, "n", partitions=parts).collect()}
        want = {(r.k, r.n) for r in df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
        assert got == want


def test_flagship_ignores_input_order_and_partitioning(spark, scratch_dir):
    landing = _landing(scratch_dir)
    raw = {n: read_delimited(spark, p) for n, p in [
        ("name_basics", os.path.join(landing, "name_basics.tsv")),
        ("title_basics", os.path.join(landing, "title_basics.tsv.gz")),
        ("principals", os.path.join(landing, "principals.tsv")),
    ]}
    base = film.top_actors_from_raw(raw["name_basics"], raw["principals"], raw["title_basics"], as_of_year=2024)
    shuffled = film.top_actors_from_raw(
        raw["name_basics"].repartition(5).orderBy(F.rand(3)),
        raw["principals"].repartition(7),
        raw["title_basics"].orderBy(F.desc("tconst")),
        as_of_year=2024,
    )
    assert {tuple(r) for r in base.collect()} == {tuple(r) for r in shuffled.collect()} == EXPECTED


def test_empty_landing_folder_writes_nothing(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing", "empty-batch")
    os.makedirs(landing)
    store = os.path.join(scratch_dir, "store")
    assert layers.landing_to_raw(spark, os.path.join(scratch_dir, "landing"), store).collect() == []
    assert not os.path.exists(store)
