"""Running aggregates kept as a changelog of per-batch updates.

A streaming aggregation in ``update`` mode emits, per micro-batch, only the groups whose
value changed.  ``write_changelog`` stores each micro-batch's rows under
``<sink>/micro_batch=<id>``, overwriting that folder if the batch is replayed after a failure, so
the sink is idempotent and exactly-once together with the query's checkpoint.
``latest_values`` compacts the changelog into the current value per key: the row from the
highest batch id.  Nothing is kept in complete mode, so the state written per batch grows
with the changes, not with the whole result.

Counts and sums need no streaming state at all: ``write_sums`` stores what each micro-batch adds,
and ``summed_values`` adds it up.  The changelog itself is then what survives a restart, and a
micro-batch costs the same however many keys came before.

State that a query does need can outgrow memory; ``state_on_disk`` keeps it in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.sources.tables import normalize_path

# Partition column of the changelog folders: the micro-batch id.
BATCH_COLUMN = "micro_batch"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # a micro-batch then saves its changes, not the whole state
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside the block keep their state in RocksDB, not in the executors' heap.

    A query that already has a checkpoint goes on with the kind of state it began with.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_changelog(
    updates: DataFrame,
    sink: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    then: Callable[[SparkSession], None] | None = None,
) -> StreamingQuery:
    """Start writing ``updates`` (an update-mode aggregation) to a changelog at ``sink``.

    With ``available_now`` the query processes everything available and stops; otherwise it
    keeps running with the default trigger.  ``then`` runs after each stored micro-batch, and again if
    the batch is replayed.
    """
    target = normalize_path(sink)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")
        if then:
            then(batch.sparkSession)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", normalize_path(checkpoint))
        .foreachBatch(store)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_sums(rows: DataFrame, keys: Sequence[str], sink: str, checkpoint: str) -> StreamingQuery:
    """Start writing what each micro-batch of ``rows`` adds per key; all columns but ``keys`` are summed."""
    target, amounts = normalize_path(sink), [c for c in rows.columns if c not in keys]

    def store(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in amounts])
        added.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", normalize_path(checkpoint)).foreachBatch(store)
    return writer.trigger(availableNow=True).start()


def _read_log(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All changelog rows with their batch id; none if nothing was written yet."""
    schema = f"{schema}, {BATCH_COLUMN} long"
    try:
        return spark.read.schema(schema).parquet(normalize_path(sink))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def summed_values(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current sums per key of a changelog written by ``write_sums``."""
    log = _read_log(spark, sink, schema)
    return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in log.columns if c not in (*keys, BATCH_COLUMN)])


def latest_values(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current value per key: the changelog row with the highest batch id.

    ``schema`` describes the rows (without the batch column); an empty changelog gives an
    empty result of that schema.
    """
    log = _read_log(spark, sink, schema)
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
