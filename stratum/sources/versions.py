"""Tables published in versions, so readers switch to new contents in one step.

A folder of tables keeps a log with one small file per switch.  Each file names a version and,
for every table of the folder, the folders that hold that version's data.  New data is written beside the
old, and only then does a new log file make it current: a reader sees either all tables as
before or all tables as after.  Data is never changed in place, so a reader who has begun keeps
the version it began with, and any earlier version can be read or made current again.

    <folder>/_versions/000007-000005.json   switch 7 makes version 5 current
    <folder>/titles/version-000005-3f2a...  the titles of version 5

Superseded data stays until someone removes it; ``unused_folders`` lists what no recent version needs.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.session import join_path
from stratum.sources.paths import file_names, file_system, normalize_path

LOG_FOLDER = "_versions"


@dataclass(frozen=True)
class TableWrite:
    """One written table: its name, place, rows and how long writing took."""

    table: str
    path: str
    rows: int
    seconds: float


@dataclass
class Publication:
    """Tables written for one new version, not visible to readers until it is published."""

    store: VersionStore
    version: int
    written: list[TableWrite] = field(default_factory=list)
    added: set[str] = field(default_factory=set)

    def append(self, table: str, rows: DataFrame) -> TableWrite:
        """Add rows to ``table``; the data it has stays as it is and is not copied."""
        self.added.add(table)
        return self.write(table, rows)

    def write(self, table: str, rows: DataFrame) -> TableWrite:
        """Write the new contents of ``table``; rows are counted while they are written."""
        path = join_path(self.store.folder, table, f"version-{self.version:06d}-{uuid.uuid4().hex[:8]}")
        counted, began = Observation(), time.monotonic()
        # noted before writing, so a failed write is removed too
        self.written.append(TableWrite(table, path, 0, 0.0))
        observed = rows.observe(counted, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").option("compression", "snappy").parquet(path)
        self.written[-1] = TableWrite(table, path, counted.get.get("rows", 0), time.monotonic() - began)
        return self.written[-1]


class VersionStore:
    """The versioned tables below one folder; one publisher at a time, any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = normalize_path(folder)

    def _switches(self) -> list[tuple[int, int, str]]:
        """(switch, version, file) of the log, oldest first."""
        log = join_path(self.folder, LOG_FOLDER)
        names = [n for n in file_names(self.spark, log) if n.endswith(".json")]
        return [(*map(int, n.removesuffix(".json").split("-")), join_path(log, n)) for n in names]

    def _tables(self, path: str) -> dict[str, list[str]] | None:
        """The tables of one log file, None while it is still being written."""
        fs, handle = file_system(self.spark, path)
        stream = fs.open(handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))["tables"]
        except ValueError:
            return None
        finally:
            stream.close()

    def state(self, version: int | None = None) -> tuple[int, dict[str, list[str]]]:
        """A version's number and table folders; by default the current one, 0 if none is published."""
        for _, number, path in reversed(self._switches()):
            if version in (None, number) and (tables := self._tables(path)) is not None:
                return number, {t: [join_path(self.folder, p) for p in places] for t, places in tables.items()}
        if version is not None:
            raise ValueError(f"{self.folder} has no version {version}")
        return 0, {}

    def versions(self) -> list[int]:
        """All published versions, ascending."""
        return sorted({number for _, number, _ in self._switches()})

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """``table`` as of a version, by default the current one."""
        number, tables = self.state(version)
        if table not in tables:
            raise ValueError(f"{self.folder} has no table {table} in version {number}")
        return self.spark.read.parquet(*tables[table])

    def _switch(self, version: int, tables: dict[str, list[str]]) -> None:
        last = max((s for s, _, _ in self._switches()), default=0)
        relative = {t: [p.removeprefix(self.folder + "/") for p in places] for t, places in tables.items()}
        fs, handle = file_system(self.spark, join_path(self.folder, LOG_FOLDER, f"{last + 1:06d}-{version:06d}.json"))
        # creating without overwriting fails if another publisher took the same place
        stream = fs.create(handle, False)
        stream.write(bytearray(json.dumps({"tables": relative}, sort_keys=True).encode()))
        stream.close()

    @contextmanager
    def publish(self) -> Iterator[Publication]:
        """Write tables inside the ``with`` block; they become current together when it ends.

        Tables that the block doesn't write keep their contents.  If it fails, nothing switches and
        the data it wrote is removed.
        """
        current, tables = self.state()
        publication = Publication(self, max(self.versions(), default=0) + 1)
        try:
            yield publication
            for w in publication.written:
                tables[w.table] = [*(tables.get(w.table, []) if w.table in publication.added else []), w.path]
            if publication.written:
                self._switch(publication.version, tables)
        except BaseException:
            for w in publication.written:
                fs, handle = file_system(self.spark, w.path)
                fs.delete(handle, True)
            raise

    def restore(self, version: int) -> None:
        """Make an earlier version current again for all tables at once."""
        self._switch(*self.state(version))

    def unused_folders(self, keep: int) -> list[str]:
        """Data folders that neither the current nor the last ``keep`` versions need."""
        recent = [self.state()[1], *(self.state(v)[1] for v in self.versions()[-keep:])]
        every = {p for v in self.versions() for places in self.state(v)[1].values() for p in places}
        return sorted(every - {p for tables in recent for places in tables.values() for p in places})
