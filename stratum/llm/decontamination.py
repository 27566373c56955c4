"""Search for benchmark questions and answers inside training documents.

Every run of ``window`` consecutive words of a benchmark item is a pattern.  All patterns
form one Aho-Corasick automaton, which reads each normalised document once, whatever the
number of patterns.  Matches are found on word borders and lead back to the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import read_table, text_slices, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark text in one automaton; a larger suite is searched in several passes over a batch.
BLOCK_CHARS = 8 << 20


def window_patterns(items: list[tuple], window: int) -> dict[str, tuple]:
    """Pattern to the ids of the items that hold it; shorter items are one pattern."""
    found: dict[str, set] = {}
    for item, text in items:
        words = words_of((text or "").encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            pattern = b" " + b" ".join(words[i : i + window]) + b" "
            found.setdefault(pattern.decode("latin-1"), set()).add(item)
    return {p: tuple(ids) for p, ids in found.items()}


def build_automaton(patterns: dict[str, tuple]) -> ahocorasick.Automaton:
    """The automaton; a match yields the pattern's length and item ids."""
    automaton = ahocorasick.Automaton()
    for pattern, ids in patterns.items():
        automaton.add_word(pattern, (len(pattern), ids))
    automaton.make_automaton()
    return automaton


def find_hits(words: list[bytes], automaton: ahocorasick.Automaton) -> tuple[list[tuple[int, int]], set]:
    """Merged (first, end) word ranges covered by matches, and the ids of the matched items."""
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    ranges, items = [], set()
    for last, (length, ids) in automaton.iter(line):
        ranges.append((last - length + 1, last))
        items.update(ids)
    spans, at, word = [], 0, 0
    for start, last in merge_ranges(ranges):
        word += line.count(" ", at, start)
        end = word + line.count(" ", start, last)
        spans.append((word, end))
        at, word = last, end
    return spans, items


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in the original text of word ranges."""
    places = [m.span() for m in WORD.finditer(text)] if ranges else []
    return [(places[a][0], places[b - 1][1]) for a, b in ranges]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    key: str = "doc_id",
    text: str = "text",
    carry: bool = False,
) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256, contaminated, spans.

    ``n_hit`` counts the words inside any match and ``spans`` gives the matches as (start,
    end) character offsets of the original text.  ``items_sha256`` digests the ids of the
    matched items, sorted as text and joined by commas.  Null and wordless texts have no
    words and no hits, as have empty benchmarks.  With ``carry`` the input row comes first as
    the struct ``doc``, in place of the key, so no column name can clash.

    The benchmark suite is small by nature and is sent to the tasks in blocks of bounded
    size; a suite of several blocks is searched block by block.
    """
    spark = docs.sparkSession
    blocks, block, chars = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append(("" if row[0] is None else str(row[0]), row[1]))
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS:
            blocks.append(spark.sparkContext.broadcast(window_patterns(block, window)))
            block, chars = [], 0
    if block:
        blocks.append(spark.sparkContext.broadcast(window_patterns(block, window)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: dict[int, ahocorasick.Automaton] = {}

        def automaton(i: int) -> ahocorasick.Automaton:
            if i not in built:
                built.clear()
                built[i] = build_automaton(blocks[i].value)
            return built[i]

        for batch in text_slices(batches, "body"):
            texts = batch.column("body").to_pylist()
            words = [words_of((t or "").encode()) for t in texts]
            hits = [([], set()) for _ in texts]
            for i in range(len(blocks)):
                if blocks[i].value:
                    for k, w in enumerate(words):
                        ranges, ids = find_hits(w, automaton(i))
                        hits[k][0].extend(ranges)
                        hits[k][1].update(ids)
            out = [_row(t or "", w, merge_ranges(r), ids) for t, w, (r, ids) in zip(texts, words, hits)]
            columns = [pa.array(c, type=f.type) for c, f in zip(zip(*out), FOUND)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", *(f.name for f in FOUND)])

    kept = F.struct("*") if carry else F.col(key)
    rows = docs.select(kept.alias("doc"), F.col(text).alias("body"))
    schema = (
        f"doc {rows.schema['doc'].dataType.simpleString()}, n_words long, n_hit long, n_items long, "
        "items_sha256 string, contaminated boolean, spans array<struct<start:int,end:int>>"
    )
    found = rows.mapInArrow(search, schema)
    return found if carry else found.withColumnRenamed("doc", key)


FOUND = pa.schema(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("n_items", pa.int64()),
        ("items_sha256", pa.string()),
        ("contaminated", pa.bool_()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping or touching ones joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _row(text: str, words: list[bytes], ranges: list[tuple[int, int]], ids: set) -> tuple:
    spans = [{"start": a, "end": b} for a, b in original_spans(text, ranges)]
    digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
    return len(words), sum(b - a for a, b in ranges), len(ids), digest, bool(ranges), spans


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window with the benchmark, all columns unchanged."""
    found = find_contamination(docs, benchmark, window, carry=True)
    return found.where(~F.col("contaminated")).select("doc.*")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten-word matches between every document and the benchmark."""
    found = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.drop("spans")
