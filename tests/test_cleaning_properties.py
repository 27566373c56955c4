"""Cleaning properties on generated raw rows: idempotent sentinel nulls, unchanged row counts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.functions.cleaning import null_sentinels
from stratum.plans import film

# made-up cell values: sentinels, near-misses of them, lists with empty pieces, odd spacing
CELLS = st.one_of(
    st.none(),
    st.sampled_from(["\\N", "none", "None", " none", "", " ", "1", "0", "true", "Drama, Comedy", "a,,b,", "tt0000001"]),
    st.text(alphabet="ab,\\N none", max_size=6),
)
ROWS = st.lists(st.tuples(*[CELLS] * 9), min_size=1, max_size=25)
TITLE_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres",
]


@settings(max_examples=5, deadline=None)
@given(ROWS)
def test_cleaning_is_idempotent_and_keeps_rows(spark, rows):
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TITLE_COLUMNS))
    once = null_sentinels(raw)
    twice = null_sentinels(once)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    processed = film.processed_titles(raw).collect()
    assert len(processed) == len(rows)
    # a projection of a local list keeps the list's order
    for raw_row, out in zip(rows, processed):
        assert out.is_adult == (raw_row[4] == "1")
