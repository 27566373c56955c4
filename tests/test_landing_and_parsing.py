"""Landing discovery on a hand-built listing, and year parsing against a plain-Python rule."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.functions.cleaning import parse_int
from stratum.sources.landing import discover_landing_tables, read_dump
from tests.conftest import rows_of

# made-up object paths covering markers, nested files, collisions and non-dump files
PATHS = [
    "objstore://bucket/landing/batch=00000001/",
    "objstore://bucket/landing/batch=00000001/title.basics.tsv.gz",
    "objstore://bucket/landing/batch=00000001/name_basics.tsv",
    "objstore://bucket/landing/batch=00000001/title.principals.tsv.gz",
    "objstore://bucket/landing/batch=00000001/old/principals.tsv",
    "objstore://bucket/landing/batch=00000001/_SUCCESS",
    "objstore://bucket/landing/batch=00000001/notes.tsv.bak",
    "objstore://bucket/landing/batch=00000001/extra/title_ratings.tsv",
    "objstore://bucket/landing/batch=00000002/",
    "objstore://bucket/landing/batch=00000003/tmp/title_basics.tsv",
    "objstore://bucket/landing/batch=00000003/title_basics.tsv",
    "objstore://bucket/landing/batch=00000003/Name.Basics.TSV",
]


def test_discovery_of_hand_built_listing(spark):
    when = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    listing = spark.createDataFrame([(p, 0 if p.endswith("/") else 10, when) for p in PATHS], "path string, size long, modified timestamp")
    got = {(r.batch.rsplit("/", 2)[-2], r.table_name): (r.n_files, r.path) for r in discover_landing_tables(listing).collect()}
    b1, b3 = "batch=00000001", "batch=00000003"
    assert got == {
        (b1, "title_basics"): (1, PATHS[1]),
        (b1, "name_basics"): (1, PATHS[2]),
        (b1, "principals"): (2, None),
        (b1, "title_ratings"): (1, PATHS[7]),
        (b3, "title_basics"): (2, None),
    }


def _python_year(text):
    if text is None:
        return None
    stripped = text.strip(" \t\n\x0b\f\r")
    body = stripped[1:] if stripped[:1] in ("+", "-") else stripped
    if not body or any(ch not in "0123456789" for ch in body):
        return None
    value = int(stripped)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{0,12}[ \t]{0,2}\Z"),
            st.text(alphabet="0123456789 .Ox+-c٣", max_size=8),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_year_parsing_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.y for r in df.select(parse_int(F.col("t")).alias("y")).collect()]
    assert got == [_python_year(t) for t in texts]


def test_compressed_dumps_read_like_plain_ones(spark, scratch_dir):
    # made-up lines: blank ones, odd quotes, missing and surplus cells, the header once more
    lines = ["", "a\tb.c\td`e", 'x\\"y\t"q\t\\N', "\t\t", " \t1\t ", "short", "1\t2\t3\t4", "a\tb.c\td`e", "\tlast\té", ""]
    text = "\n".join(lines).encode()
    for name, opened in (("plain.tsv", open), ("packed.tsv.gz", gzip.open)):
        with opened(os.path.join(scratch_dir, name), "wb") as file:
            file.write(text)
    plain, packed = (read_dump(spark, os.path.join(scratch_dir, name)) for name in ("plain.tsv", "packed.tsv.gz"))
    assert packed.columns == plain.columns == ["a", "b.c", "d`e"]
    assert rows_of(packed) == rows_of(plain)
    assert packed.count() == 6
    # the one task that unpacks the file leaves the cells to the others
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "Scan text" in plan and "Scan csv" not in plan
