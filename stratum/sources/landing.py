"""The landing area: delivered dump files, which table each feeds, and reading them.

Dumps arrive as tab-separated text with a header line, plain (``.tsv``) or gzip-compressed
(``.tsv.gz``), one batch folder (``batch=NNNNNNNN/``) per delivery.  A file feeds the table
named after its base name without that suffix, with dots turned into underscores
(``title.principals.tsv.gz`` -> ``principals``).  Two files mapping to one table in one
batch are a collision and are reported rather than letting one overwrite the other.

Reading keeps every cell verbatim: all columns are text, sentinels such as ``\\N`` are kept,
quotes are not interpreted, an empty cell is null and blank lines are skipped.  A gzip file
is a single task when read; the raw layer is Parquet so every later read is splittable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.tables import normalize_path

# File-name suffixes of dump files, longest first.
DUMP_SUFFIXES = (".tsv.gz", ".tsv")
# Table names that differ from the rule "base name, dots to underscores".
CANONICAL_NAMES: Mapping[str, str] = {"title_principals": "principals"}


def base_name_of(last_segment: Column) -> Column:
    """A dump file's name without its suffix, from its last path segment (null if it is none)."""
    return F.when(
        last_segment.endswith(".tsv.gz"), last_segment.substr(F.lit(1), F.length(last_segment) - 7)
    ).when(last_segment.endswith(".tsv"), last_segment.substr(F.lit(1), F.length(last_segment) - 4))


def table_name_of(last_segment: Column) -> Column:
    """Table fed by a delivered file, from its last path segment (null if it is no dump file)."""
    name = F.regexp_replace(base_name_of(last_segment), r"\.", "_")
    for raw, canonical in CANONICAL_NAMES.items():
        name = F.when(name == raw, F.lit(canonical)).otherwise(name)
    return name


def dump_table_name(segment: str) -> str | None:
    """Python form of ``table_name_of`` for a single file name (None if no dump file)."""
    for suffix in DUMP_SUFFIXES:
        if segment.endswith(suffix):
            name = segment[: -len(suffix)].replace(".", "_")
            return CANONICAL_NAMES.get(name, name)
    return None


def discover_landing_tables(listing: DataFrame) -> DataFrame:
    """Which file feeds which table in each batch of a landing listing, with collisions.

    ``listing`` has a ``path`` column (folder markers end in ``/``).  One row per (batch,
    table_name) with at least one candidate file: ``n_files`` and the single candidate's
    ``path`` (null when several files collide).
    """
    batch = F.regexp_extract(F.col("path"), r"^(.*?/batch=[^/]*/)", 1)
    segment = F.substring_index(F.col("path"), "/", -1)
    files = (
        listing.where(~F.col("path").endswith("/"))
        .select("path", batch.alias("batch"), segment.alias("seg"))
        .where(F.col("batch") != "")
        .select("batch", "path", table_name_of(F.col("seg")).alias("table_name"))
        .where(F.col("table_name").isNotNull())
    )
    return files.groupBy("batch", "table_name").agg(
        F.count(F.lit(1)).alias("n_files"), F.max("path").alias("_p")
    ).select(
        "batch",
        "table_name",
        F.when(F.col("n_files") == 1, F.col("_p")).alias("path"),
        "n_files",
    )


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length) of every file below ``folder``, at any depth."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(normalize_path(folder))
        .select("path", "length")
    )


def landing_tables(spark: SparkSession, folder: str, delivery_names: bool = False) -> list[tuple[str, str]]:
    """(table_name, path) of every dump file below ``folder``, sorted by table name.

    Tables are named exactly like their file without its suffix, or with ``delivery_names`` by the
    rule for deliveries (``title.principals.tsv.gz`` feeds ``principals``).
    Raises ``ValueError`` when two files map to one table name.  The listing is metadata
    (one row per file), so it is brought to the driver to drive one read per table.
    """
    files = list_landing_files(spark, folder)
    name_of = table_name_of if delivery_names else base_name_of
    named = files.select("path", name_of(F.substring_index(F.col("path"), "/", -1)).alias("table_name")).where(F.col("table_name").isNotNull())
    found: dict[str, list[str]] = {}
    for row in named.collect():
        found.setdefault(row["table_name"], []).append(row["path"])
    clashes = {t: p for t, p in found.items() if len(p) > 1}
    if clashes:
        detail = "; ".join(f"{t}: {', '.join(sorted(p))}" for t, p in sorted(clashes.items()))
        raise ValueError(f"several landing files map to one table: {detail}")
    return sorted((t, p[0]) for t, p in found.items())


def read_delimited(spark: SparkSession, path: str | Sequence[str], separator: str = "\t") -> DataFrame:
    """Tab-separated text with a header, every column text and every cell verbatim.

    Quotes are read as ordinary characters, an empty cell is null, blank lines are skipped;
    gzip input is decompressed by Spark's codec on the executors.
    """
    return (
        spark.read.option("sep", separator)
        .option("header", "true")
        .option("quote", "")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path if isinstance(path, str) else list(path))
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """One dump file, with its rows spread over tasks even if it is compressed.

    A gzip file can only be read from start to end, by one task.  That task only finds the lines and deals
    them out; taking them apart, encoding and writing is shared.
    """
    dump = read_delimited(spark, path)
    if not path.endswith(".gz") or not dump.columns:
        return dump
    # as in plain files, lines of nothing but white space are no rows, and the first other line is the header
    lines = spark.read.text(path).where(F.col("value").rlike(r"[^\x00-\x20]")).withColumn("line", F.monotonically_increasing_id())
    dealt = lines.where(F.col("line") > 0).repartition(spark.sparkContext.defaultParallelism, "line")
    columns = ", ".join(f"`{c.replace('`', '``')}` string" for c in dump.columns)
    return dealt.select(F.from_csv("value", columns, {"sep": "\t", "quote": ""}).alias("row")).select("row.*")
