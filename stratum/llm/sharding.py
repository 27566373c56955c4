"""Assignment of documents to training shards by jump consistent hashing.

The shard follows from the document's key and the number of shards alone: no ring or lookup
table exists, and appending a shard moves only the rows that land in the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import ranks_before, read_table
from stratum.session import IterationStore

#: Step of the linear congruential generator that jump consistent hashing draws from.
MULTIPLIER = np.uint64(2862933555777941757)


def jump_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket (0 to ``buckets`` - 1) of each 64-bit hash."""
    state = keys.astype(np.uint64)
    last = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        last[moving] = jump[moving]
        state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[moving] = ((last[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < buckets]
    return last


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column of any type; a null key has a fixed shard too."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def bucket(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_buckets(hashes.to_numpy().view(np.uint64), shards).astype(np.int32))

    return bucket(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, law, shard, slot, grown_shard), one row per document.

    ``size`` is the text's UTF-8 bytes plus 8 and ``grown_shard`` the shard after appending
    one more.  ``slot`` numbers the rows of a shard from 0 without gaps; it is the rank among
    the shard's rows of one input partition plus the counts of the partitions before, so a
    shard never passes through one task.  Null text counts as empty; rows with equal or null
    keys share a shard and get slots of their own; other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("part"),
    )
    rows = IterationStore(docs.sparkSession, "shards").pin(rows)
    within = Window.partitionBy("shard", "part").orderBy("key", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1)
    return ranked.join(ranks_before(rows, "shard", "part"), ["shard", "part"]).select(
        F.col("key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("rank") + F.col("before")).cast("long").alias("slot"), "grown_shard",
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder ``shard=N`` per shard."""
    docs.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards, with the shard each would have among 25."""
    return assign_shards(read_table(spark, sf_dir, "documents"), shards=24)
