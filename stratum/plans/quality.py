"""Data-quality checks on the raw dumps, run before the cleaning jobs.

They profile sentinel cells, measure repeated rows and repeated ids, find credits that
point at unknown titles or people, set malformed title rows aside with a reason, list year
texts that do not parse and compare each dump's columns with the columns the jobs expect.

Each check is one pass per dump: per-column counts are conditional aggregates in a single
``agg``, repeats are found by grouping on every column (Spark treats nulls as equal there),
and id lookups are joins against distinct id sets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.cleaning import NULL_TOKENS, is_integer_text, null_sentinels, qcol, split_list
from stratum.operators.skew import join_lookup
from stratum.sources.snapshot import read_snapshot_table, snapshot_job

# Dumps covered by the repeated-row and sentinel profiles, in report order.
PROFILED_DUMPS = ("title_basics", "title_basics_next", "name_basics", "principals")

# The 28 genres a title may list, exactly as spelled in the dumps.
KNOWN_GENRES = (
    "Action", "Adult", "Adventure", "Animation", "Biography", "Comedy", "Crime",
    "Documentary", "Drama", "Family", "Fantasy", "Film-Noir", "Game-Show", "History",
    "Horror", "Music", "Musical", "Mystery", "News", "Reality-TV", "Romance", "Sci-Fi",
    "Short", "Sport", "Talk-Show", "Thriller", "War", "Western",
)

# Columns each job reads from each dump (order does not matter).
EXPECTED_COLUMNS: Mapping[str, Sequence[str]] = {
    "name_basics": ("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"),
    "title_basics": (
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres",
    ),
    "principals": ("tconst", "nconst"),
}

# Year columns whose unparseable texts are reported.
YEAR_COLUMNS: Mapping[str, Sequence[str]] = {
    "title_basics": ("startYear", "endYear"),
    "name_basics": ("birthYear", "deathYear"),
}

# Empty or only Unicode white space (the White_Space property).
_BLANK = r"^[\s\p{Z}\x{85}\x{0B}]*$"


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def sentinel_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: rows, nulls, ``\\N`` cells, ``none`` cells and blank cells."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        v = qcol(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(v == NULL_TOKENS[0]).alias(f"b{i}"),
            F.count_if(v == NULL_TOKENS[1]).alias(f"o{i}"),
            F.count_if(v.rlike(_BLANK)).alias(f"w{i}"),
        ]
    totals = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"b{i}").alias("backslash_n"),
                F.col(f"o{i}").alias("none_token"),
                F.col(f"w{i}").alias("blank"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return totals.select(F.lit(table_name).alias("table_name"), "rows", F.explode(per_column).alias("p")).select(
        "table_name", "p.column_name", "rows", "p.nulls", "p.backslash_n", "p.none_token", "p.blank"
    )


def null_sentinel_profile(
    title_basics: DataFrame, title_basics_next: DataFrame, name_basics: DataFrame, principals: DataFrame
) -> DataFrame:
    """Sentinel profile of every column of the four dumps."""
    frames = dict(zip(PROFILED_DUMPS, (title_basics, title_basics_next, name_basics, principals)))
    return _union_all([sentinel_profile(df, name) for name, df in frames.items()])


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, rows occurring at least twice and surplus copies of one dump."""
    groups = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("k"))
    return groups.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("k") >= 2).alias("repeated_groups"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        "repeated_groups",
        (F.col("rows") - F.col("distinct_rows")).alias("surplus_rows"),
    )


def duplicate_rows_report(
    title_basics: DataFrame, title_basics_next: DataFrame, name_basics: DataFrame, principals: DataFrame
) -> DataFrame:
    """Exact repeated rows in each of the four dumps."""
    frames = dict(zip(PROFILED_DUMPS, (title_basics, title_basics_next, name_basics, principals)))
    return _union_all([repeated_rows(df, name) for name, df in frames.items()])


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Ids on two or more rows, with how many different full rows carry them."""
    versions = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("k"))
    return (
        versions.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("k").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
        .select(F.lit(table_name).alias("table_name"), "key_value", "rows", "versions")
    )


def duplicate_key_report(title_basics: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Title and person ids on more than one row: pure repeats (versions = 1) or conflicts."""
    return repeated_keys(title_basics, "tconst", "title_basics").unionByName(
        repeated_keys(name_basics, "nconst", "name_basics")
    )


def orphan_credits(principals: DataFrame, title_basics: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Credit rows whose title or person is null or unknown, one output row per credit row."""
    c = null_sentinels(principals.select("tconst", "ordering", "nconst"))
    titles = (
        null_sentinels(title_basics.select("tconst")).where(F.col("tconst").isNotNull()).distinct()
        .withColumn("_t", F.lit(True))
    )
    people = (
        null_sentinels(name_basics.select("nconst")).where(F.col("nconst").isNotNull()).distinct()
        .withColumn("_p", F.lit(True))
    )
    flagged = join_lookup(c, people, "nconst", "left").join(titles, "tconst", "left").select(
        "tconst",
        "ordering",
        "nconst",
        F.col("_t").isNull().alias("missing_title"),
        F.col("_p").isNull().alias("missing_person"),
    )
    return flagged.where(F.col("missing_title") | F.col("missing_person"))


def broken_known_for_links(name_basics: DataFrame, principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Known-for entries with no credit row for that person and title."""
    p = null_sentinels(name_basics.select("nconst", "knownForTitles"))
    listed = (
        p.where(F.col("nconst").isNotNull())
        .select("nconst", F.explode(split_list(F.col("knownForTitles"), ",", True)).alias("title_id"))
        .distinct()
    )
    credited = (
        null_sentinels(principals.select("nconst", "tconst"))
        .where(F.col("nconst").isNotNull() & F.col("tconst").isNotNull())
        .select("nconst", F.col("tconst").alias("title_id"))
        .distinct()
    )
    titles = (
        null_sentinels(title_basics.select("tconst")).where(F.col("tconst").isNotNull()).distinct()
        .select(F.col("tconst").alias("title_id"), F.lit(True).alias("_t"))
    )
    broken = listed.join(credited, ["nconst", "title_id"], "left_anti")
    return broken.join(titles, "title_id", "left").select(
        "nconst", "title_id", F.col("_t").isNotNull().alias("has_title_row")
    )


def _present(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(*NULL_TOKENS)


def validate_title_rows(title_basics: DataFrame) -> DataFrame:
    """Each title row with ``valid`` and the first failed check as ``reason``.

    Missing cells (null, ``\\N``, ``none``) are valid.  Checks in order: ``bad_id``,
    ``bad_adult``, ``bad_start_year``, ``bad_end_year``, ``bad_runtime``, ``bad_genre``.
    """
    known = F.array(*[F.lit(g) for g in KNOWN_GENRES])
    unknown_genre = F.exists(split_list(F.col("genres")), lambda g: ~F.array_contains(known, g))
    checks = [
        ("bad_id", _present(F.col("tconst")) & ~F.col("tconst").rlike(r"^tt[0-9]{7,}\z")),
        ("bad_adult", _present(F.col("isAdult")) & ~F.col("isAdult").isin("0", "1")),
        ("bad_start_year", _present(F.col("startYear")) & ~F.col("startYear").rlike(r"^[0-9]{4}\z")),
        ("bad_end_year", _present(F.col("endYear")) & ~F.col("endYear").rlike(r"^[0-9]{4}\z")),
        ("bad_runtime", _present(F.col("runtimeMinutes")) & ~F.col("runtimeMinutes").rlike(r"^[0-9]+\z")),
        ("bad_genre", _present(F.col("genres")) & unknown_genre),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return title_basics.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def quarantine_bad_titles(title_basics: DataFrame) -> DataFrame:
    """Validation result per raw title row: tconst, valid, reason (null when valid)."""
    return validate_title_rows(title_basics).select("tconst", "valid", "reason")


def split_valid_titles(title_basics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with the dump's columns, invalid rows with their ``reason``)."""
    judged = validate_title_rows(title_basics)
    valid = judged.where(F.col("valid")).select(*title_basics.columns)
    invalid = judged.where(~F.col("valid")).select(*title_basics.columns, "reason")
    return valid, invalid


def write_title_quarantine(title_basics: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write the valid rows on for processing and the invalid rows to a quarantine table."""
    valid, invalid = split_valid_titles(title_basics)
    valid.write.mode("overwrite").parquet(valid_path)
    invalid.write.mode("overwrite").parquet(quarantine_path)


def year_parse_failures(title_basics: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Distinct present year texts that do not parse, per table and column, with counts."""
    frames = {"title_basics": title_basics, "name_basics": name_basics}
    parts = []
    for table, columns in YEAR_COLUMNS.items():
        df = frames[table]
        for column in columns:
            v = F.col(column)
            parts.append(
                df.where(_present(v) & ~is_integer_text(v))
                .groupBy(v.alias("value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
            )
    return _union_all(parts)


def schema_drift(spark: SparkSession, found: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per (table, column) of expected and found columns: ``ok``, ``missing`` or ``extra``."""
    rows = []
    for table, expected in EXPECTED_COLUMNS.items():
        have = list(found.get(table, ()))
        rows += [(table, c, "ok" if c in have else "missing") for c in expected]
        rows += [(table, c, "extra") for c in have if c not in expected]
    return spark.createDataFrame(rows, "table_name string, column_name string, status string")


def assert_no_missing_columns(found: Mapping[str, Sequence[str]]) -> None:
    """Fail the run when a dump lacks a column the jobs expect."""
    missing = [
        f"{table}.{c}" for table, expected in EXPECTED_COLUMNS.items() for c in expected
        if c not in found.get(table, ())
    ]
    if missing:
        raise ValueError("dumps lack expected columns: " + ", ".join(missing))


def schema_drift_check(title_basics: DataFrame, name_basics: DataFrame, principals: DataFrame) -> DataFrame:
    """Compare the columns of the three dumps with the columns the jobs expect."""
    found = {"title_basics": title_basics.columns, "name_basics": name_basics.columns, "principals": principals.columns}
    return schema_drift(title_basics.sparkSession, found)


def check_snapshot_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema report of a snapshot folder; raises when an expected column is missing."""
    found = {t: read_snapshot_table(spark, folder, t).columns for t in EXPECTED_COLUMNS}
    assert_no_missing_columns(found)
    return schema_drift(spark, found)


null_sentinel_profile_job = snapshot_job(null_sentinel_profile, *PROFILED_DUMPS)
duplicate_rows_report_job = snapshot_job(duplicate_rows_report, *PROFILED_DUMPS)
duplicate_key_report_job = snapshot_job(duplicate_key_report, "title_basics", "name_basics")
orphan_credits_job = snapshot_job(orphan_credits, "principals", "title_basics", "name_basics")
broken_known_for_links_job = snapshot_job(broken_known_for_links, "name_basics", "principals", "title_basics")
quarantine_bad_titles_job = snapshot_job(quarantine_bad_titles, "title_basics")
year_parse_failures_job = snapshot_job(year_parse_failures, "title_basics", "name_basics")
schema_drift_check_job = snapshot_job(schema_drift_check, "title_basics", "name_basics", "principals")
