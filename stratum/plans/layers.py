"""The monthly refresh: landing -> raw -> processed -> curated, then the catalog.

Each stage is a batch job over a storage ``root`` holding one folder per layer:

* ``ingest_manifest``       gzip TSV dumps named in a manifest -> raw tables (canonical names)
* ``landing_to_raw``        every dump file of a landing folder -> raw tables, cells verbatim
* ``raw_to_processed``      the three raw dumps -> processed tables (renamed, cleaned, typed)
* ``processed_to_curated``  processed tables -> curated ``top_actors``
* ``full_refresh``          all of the above in order, then the layer catalog

Each stage writes all its tables first and then switches readers to them at once: a failed
stage leaves its own layer and every later one as they were.  ``RunLog`` keeps what was
written, and which stage failed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import film
from stratum.plans.history import require_accepted_dump
from stratum.plans.quality import assert_no_missing_columns
from stratum.sources.catalog import register_layers
from stratum.sources.landing import discover_landing_tables, dump_table_name, landing_tables, read_dump
from stratum.sources.paths import file_names
from stratum.sources.run_log import RunLog, read_run_log
from stratum.sources.snapshot import read_snapshot_table, snapshot_job
from stratum.sources.tables import layer_path, read_table, write_table
from stratum.sources.versions import TableWrite, VersionStore

DUMP_TABLES = ("name_basics", "title_basics", "principals")
CURATED_TABLE = "top_actors"


def publish_layer(
    spark: SparkSession, root: str, layer: str, tables: Iterable[tuple[str, DataFrame]], stage: str, log: RunLog | None
) -> list[TableWrite]:
    """Write ``tables`` as the new contents of a layer, log each one and switch readers to all of them."""
    log = log or RunLog(spark, root)
    with log.watch(stage), VersionStore(spark, layer_path(root, layer, "")).publish() as publication:
        for name, rows in tables:
            log.wrote(stage, publication.write(name, rows))
    return publication.written


def read_manifest(spark: SparkSession, manifest: str) -> list[str]:
    """Dump URIs listed in a manifest file, one per non-blank line, in order."""
    lines = spark.read.text(manifest).collect()
    return [r.value.strip() for r in lines if r.value and r.value.strip()]


def canonical_table_name(uri: str) -> str:
    """Canonical raw table name of a dump file (``title.principals.tsv.gz`` -> ``principals``)."""
    name = dump_table_name(uri.rstrip("/").rsplit("/", 1)[-1])
    if name is None:
        raise ValueError(f"not a dump file name: {uri}")
    return name


def ingest_manifest(spark: SparkSession, manifest: str | Sequence[str], raw_root: str) -> DataFrame:
    """Load each dump of a manifest into the raw layer, in order, stopping at the first failure.

    ``manifest`` is a manifest file or the list of dump URIs.  Each dump is read as gzip (or
    plain) tab-separated text and written as a raw table under its canonical name.  Returns
    (table_name, rows) per entry; a missing or unreadable dump raises, so later entries are
    not loaded.
    """
    uris = read_manifest(spark, manifest) if isinstance(manifest, str) else list(manifest)
    log, results = RunLog(spark, raw_root), []
    for uri in uris:
        dump = (canonical_table_name(uri), read_dump(spark, uri))
        results += publish_layer(spark, raw_root, "raw", [dump], "ingest_manifest", log)
    return spark.createDataFrame([(w.table, w.rows) for w in results], "table_name string, rows bigint")


def landing_to_raw(
    spark: SparkSession, landing_folder: str, root: str, delivery_names: bool = False, log: RunLog | None = None
) -> DataFrame:
    """Convert every dump file below ``landing_folder`` into a raw table of text columns.

    Tables are named exactly like the file without ``.tsv`` or ``.tsv.gz``, or with
    ``delivery_names`` by the rule for deliveries; two files with one name fail the job before anything is
    written.  Returns (table_name, rows, n_columns) per table written; an empty landing
    folder writes nothing.
    """
    log = log or RunLog(spark, root)
    with log.watch("landing_to_raw"):
        dumps = {name: read_dump(spark, path) for name, path in landing_tables(spark, landing_folder, delivery_names)}
    written = publish_layer(spark, root, "raw", dumps.items(), "landing_to_raw", log) if dumps else []
    rows = [(w.table, w.rows, len(dumps[w.table].columns)) for w in written]
    return spark.createDataFrame(rows, "table_name string, rows bigint, n_columns int")


PROCESSORS = {
    "name_basics": film.processed_people,
    "title_basics": film.processed_titles,
    "principals": film.processed_credits,
}


def process_tables(raw: Mapping[str, DataFrame], root: str, log: RunLog | None = None) -> DataFrame:
    """Clean each raw dump into the processed layer; returns (table_name, rows) written."""
    spark = next(iter(raw.values())).sparkSession
    tables = ((name, PROCESSORS[name](raw[name])) for name in DUMP_TABLES)
    written = publish_layer(spark, root, "processed", tables, "raw_to_processed", log)
    return spark.createDataFrame([(w.table, w.rows) for w in written], "table_name string, rows bigint")


def raw_to_processed(spark: SparkSession, root: str, log: RunLog | None = None) -> DataFrame:
    """Read the raw layer under ``root``, clean the three dumps and rewrite the processed layer.

    A dump that lacks an expected column fails the job before anything is written.
    """
    log = log or RunLog(spark, root)
    with log.watch("raw_to_processed"):
        raw = {name: read_table(spark, layer_path(root, "raw", name)) for name in DUMP_TABLES}
        assert_no_missing_columns({name: table.columns for name, table in raw.items()})
    return process_tables(raw, root, log)


def snapshot_to_processed(spark: SparkSession, snapshot_folder: str, root: str) -> DataFrame:
    """Clean the dumps of a Parquet snapshot folder into the processed layer under ``root``."""
    raw = {name: read_snapshot_table(spark, snapshot_folder, name) for name in DUMP_TABLES}
    return process_tables(raw, root)


def processed_to_curated(
    spark: SparkSession, root: str, as_of_year: int | None = None, log: RunLog | None = None
) -> DataFrame:
    """Compute ``top_actors`` from the processed layer and publish it as a curated table.

    Without ``as_of_year`` the report is on the current calendar year.
    """
    log = log or RunLog(spark, root)
    with log.watch("processed_to_curated"):
        people, credits, titles = (
            read_table(spark, layer_path(root, "processed", name)) for name in ("name_basics", "principals", "title_basics")
        )
        ranked = film.top_actors(people, credits, titles, as_of_year)
    written = publish_layer(spark, root, "curated", [(CURATED_TABLE, ranked)], "processed_to_curated", log)
    return spark.read.parquet(written[0].path)


def check_title_dump(spark: SparkSession, landing_folder: str, root: str, max_loss: float, log: RunLog) -> None:
    """Fail if the landed title dump lost too much against the raw titles stored so far."""
    stored = file_names(spark, layer_path(root, "raw", "title_basics"), folders=True)
    dump = dict(landing_tables(spark, landing_folder, delivery_names=True)).get("title_basics")
    with log.watch("title_dump_gate"):
        if stored and dump:
            require_accepted_dump(read_table(spark, layer_path(root, "raw", "title_basics")), read_dump(spark, dump), max_loss)


def full_refresh(
    spark: SparkSession,
    landing_folder: str,
    root: str,
    as_of_year: int | None = None,
    log: RunLog | None = None,
    max_title_loss: float | None = None,
) -> DataFrame:
    """Rebuild every layer from one landing snapshot, in order, and register the tables.

    landing -> raw, raw -> processed, processed -> curated, then the catalog.  A dump that lacks
    an expected column stops the refresh before the processed layer changes.  An exception
    in a stage is logged and propagates, so later stages do not run and their tables keep their
    previous version.  With ``max_title_loss`` a title dump that lost a larger share of the titles
    stored before stops the refresh before any table is replaced.  Returns the curated
    ``top_actors`` table.
    """
    log = log or RunLog(spark, root)
    if max_title_loss is not None:
        check_title_dump(spark, landing_folder, root, max_title_loss, log)
    landing_to_raw(spark, landing_folder, root, delivery_names=True, log=log)
    raw_to_processed(spark, root, log)
    curated = processed_to_curated(spark, root, as_of_year, log)
    with log.watch("register_layers"):
        register_layers(spark, root)
    return curated


def refresh_run_log(
    spark: SparkSession, landing_folder: str, root: str, as_of_year: int | None = None
) -> DataFrame:
    """Run a full refresh and return what it wrote: one row per stage and table.

    The log below ``root`` also keeps earlier runs and failures (``read_run_log``).
    """
    log = RunLog(spark, root)
    full_refresh(spark, landing_folder, root, as_of_year, log)
    entries = read_run_log(spark, root).where(F.col("run") == log.run)
    return entries.select("stage", "table_name", "path", "rows", "seconds")


def publish_snapshot_as_raw(spark: SparkSession, snapshot_folder: str, root: str) -> None:
    """Store the dumps of a Parquet snapshot folder as the raw layer under ``root``."""
    for name in DUMP_TABLES:
        write_table(read_snapshot_table(spark, snapshot_folder, name), layer_path(root, "raw", name))


def discover_snapshot_landing(landing_files: DataFrame) -> DataFrame:
    """Which file feeds which table in each batch of a landing listing (see ``discover_landing_tables``)."""
    return discover_landing_tables(landing_files)


discover_landing_tables_job = snapshot_job(discover_snapshot_landing, "landing_files")
