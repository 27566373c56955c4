"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Two fingerprints link when at most ``DISTANCE`` of their 64 bits differ.  Cut into three
segments, linked fingerprints have a segment that differs by one bit at most.  Each segment
is indexed as it is and with each of its bits deleted, so such fingerprints meet under an
equal signature.  Parts of the other segments, one of which must agree as well, extend the
signature and keep unrelated fingerprints apart however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import read_table, text_slices, unused_name
from stratum.llm.components import connected_components
from stratum.session import IterationStore

BITS, DISTANCE, SHINGLE, SEED = 64, 4, 4, 42


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash over the word shingles of UTF-8 text, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(first, last)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def _mask(bits: list[int]) -> int:
    return sum(1 << int(b) for b in bits)


def signature_masks() -> np.ndarray:
    """The bits that each signature of a fingerprint keeps.

    If a segment agrees whole, the others differ by ``DISTANCE`` bits at most and one of
    ``DISTANCE`` + 1 blocks of them agrees.  Otherwise every segment differs, so two of the
    three differ by exactly one bit; deleting that bit in one of the first two segments leaves
    at most ``DISTANCE`` - 1 differences for ``DISTANCE`` blocks.
    """
    segments = [list(s) for s in np.array_split(np.arange(BITS), 3)]
    masks = []
    for k, segment in enumerate(segments):
        rest = [b for b in range(BITS) if b not in segment]
        masks += [_mask(segment) | _mask(block) for block in np.array_split(rest, DISTANCE + 1)]
        if k < 2:
            for deleted in segment:
                kept = _mask([b for b in segment if b != deleted])
                masks += [kept | _mask(block) for block in np.array_split(rest, DISTANCE)]
    return np.array(masks, dtype=np.uint64)


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect each set of linked fingerprints, one per fingerprint at most."""
    left, links = np.unique(prints), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached[-1]) <= DISTANCE
            at = reached.pop()
            links += [(int(at), int(x)) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    masks = signature_masks()
    mixed = np.arange(1, len(masks) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        every = batch.column(0).to_numpy().view(np.uint64)
        for start in range(0, len(every), 4096):
            prints = every[start : start + 4096]
            keys = ((prints[:, None] & masks) ^ mixed) * np.uint64(0xD6E8FEB86659FD93)
            columns = [keys.ravel().view(np.int64), np.repeat(prints, len(masks)).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "print"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each signature of a partition sorted by signature."""

    def of(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= DISTANCE]
        found = [np.stack([prints[pairs], prints[pairs + 1]], axis=1)]
        for a, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            if links := spanning_links(prints[a : a + n]):
                found.append(np.array(links, dtype=np.uint64))
        links = np.unique(np.concatenate(found), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        if batch.num_rows:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1], "left"))
            yield of(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    yield of(keys, prints)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id), one row per document.

    ``component_id`` is the smallest key reachable over links, itself included.  Documents
    without words (null text too) have fingerprint zero and link like any other.  A null key
    takes part but is never a component's id unless all of its keys are null.  Other columns
    are ignored.

    Copies share a fingerprint and are searched as one, and links are found within signatures
    without listing all pairs of a group.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            prints = np.array([fingerprint(t or b"") for t in batch.column("body").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints.view(np.int64))], ["key", "print"])

    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("body"))
    kind = rows.schema["key"].dataType.simpleString()
    rows = IterationStore(spark, "fingerprints").pin(rows.mapInArrow(scan, f"key {kind}, print long"))
    prints = rows.groupBy("print").agg(F.min("key").alias("first"))
    # each fingerprint becomes many signatures, so they are spread before, whatever their size
    spread = prints.select("print").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "print")
    keys = spread.mapInArrow(_signatures, "signature long, print long")
    links = keys.repartition("signature").sortWithinPartitions("signature").mapInArrow(_links, "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "print")
    classes = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    classes = IterationStore(spark, "fingerprint-classes").pin(classes)
    firsts = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = IterationStore(spark, "fingerprint-components").pin(classes.join(firsts, "root").select("print", "component_id"))
    return rows.join(classes, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest key.

    Repeated rows of that document are removed as well.  Rows with a null key cannot be told
    apart and stay.
    """
    kept, body = unused_name(docs, "_first"), unused_name(docs, "_text")
    first = near_duplicates(docs.where(F.col(key).isNotNull()), key, text)
    first = first.where(F.col(key) == F.col("component_id")).select(F.col(key).alias(kept)).distinct()
    once = docs.join(first, F.col(key) == F.col(kept), "left_semi")
    once = once.withColumn(body, F.xxhash64(text)).dropDuplicates([key, body]).drop(body)
    return once.unionByName(docs.where(F.col(key).isNull()))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
