"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Iterative jobs cut their lineage there.  On a cluster a job never invents a folder:
    when the setting is missing it fails with a clear message.  Only a local-mode session,
    where driver and executors are one process on one machine, gets a fresh temporary
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def join_path(root: str, *parts: str) -> str:
    """Join storage path parts with single slashes, whatever slashes the parts carry."""
    pieces = [root.rstrip("/")] + [p.strip("/") for p in parts if p.strip("/")]
    return "/".join(pieces)


class IterationStore:
    """Iteration state of one job, written as Parquet tables under the checkpoint folder.

    Reading a written table back cuts the lineage like ``checkpoint()`` and, unlike it,
    gives the optimiser real file sizes, so size estimates do not compound over many
    iterations.  Only folders this store wrote in this run are ever removed: each state is
    dropped once the next one is written, and the last one stays with the result.
    """

    def __init__(self, spark: SparkSession, name: str):
        import uuid

        self.spark = spark
        self.base = join_path(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
        self.count = 0
        self.written: list[str] = []
        self.tables: list[str] = []

    def pin_by_key(self, df, key: str):
        """Write ``df`` bucketed by ``key`` and return it read back, until this store is dropped.

        Joins on ``key`` then leave these rows where they are and only move those of the other side.
        """
        path = join_path(self.base, f"by-key-{self.count:05d}")
        table = f"default.{self.base.rpartition('/')[2]}_{self.count}".replace("-", "_")
        self.count += 1
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key)
        writer.format("parquet").option("path", path).saveAsTable(table)
        self.tables.append(table)
        self.written.append(path)
        return self.spark.table(table)

    def pin(self, df, keep_previous: bool = False):
        """Write ``df`` and return it read back from storage."""
        path = join_path(self.base, f"state-{self.count:05d}")
        self.count += 1
        df.write.mode("errorifexists").parquet(path)
        if not keep_previous:
            self.release_all_but_last()
        self.written.append(path)
        return self.spark.read.parquet(path)

    def release_all_but_last(self) -> None:
        """Remove every state this store wrote except the newest one."""
        while len(self.written) > 1:
            self._delete(self.written.pop(0))

    def drop(self) -> None:
        """Remove every state this store wrote; only for stores no result still reads."""
        while self.tables:
            self.spark.sql(f"DROP TABLE {self.tables.pop()}")
        while self.written:
            self._delete(self.written.pop(0))

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
