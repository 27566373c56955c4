"""Helpers shared by the text operators: table reads, bounded Arrow batches, numbering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import join_path

#: Text that one slice of an Arrow batch holds, so task memory doesn't follow document length.
SLICE_BYTES = 16 << 20
#: A-Z become a-z, other ASCII characters that are no letter or digit become a space.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of UTF-8 text without ASCII punctuation."""
    return text.translate(FOLD).split()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def is_held_out(key: str = "doc_id") -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of ``column``, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def ranks_before(rows: DataFrame, group: str, part: str) -> DataFrame:
    """(group, part, before): rows of ``group`` in all smaller values of ``part``.

    Only one count per (group, part) meets in a task, so numbering rows through their rank
    within (group, part) plus ``before`` never gathers a large group.
    """
    counts = rows.groupBy(group, part).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(group, part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, key: str, text: str) -> DataFrame:
    """(key, body, label) of at most ``size`` labelled documents that are not held out.

    The sample is the labels with the smallest key hashes, so it is stable and small enough to
    send to every task; the documents themselves are not shuffled.  A key with several labels
    counts as positive if one of them is.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~is_held_out(key))
    chosen = known.groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label")).orderBy(F.xxhash64("key"), "key")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    return rows.join(F.broadcast(chosen.limit(size)), "key")


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (x, y), lightly regularised."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * beta)
        beta += np.clip(step, -2, 2)
    return float(max(beta[0], 0.0)), float(beta[1])


def sampled(docs: DataFrame, size: int, key: str, most: float = 1.0) -> Column:
    """True for about ``size`` rows of ``docs``, a share of ``most`` at most.

    The rows are spread over the whole table and the same on every run.  Rows with equal keys
    go together.
    """
    share = min(most, size / max(1, docs.count()))
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * share)
