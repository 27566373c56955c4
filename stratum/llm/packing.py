"""Packing of tokenised documents into training sequences by minimum bin slack.

Documents are tokenised once.  What the packing needs of them is only how many pieces of
each length exist, at most one number per length up to the sequence capacity, so the bins
are planned on that histogram and every piece then finds its place from its length and its
rank among the pieces of that length.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratum.llm.common import ranks_before, read_table, text_slices
from stratum.session import IterationStore

#: Unicode white space; a token never runs from other text into it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
INNER = re.compile(f"[^{SPACE}](?s:.*[^{SPACE}])?")
#: How byte-level vocabularies split text into words, numbers, marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose token ids a Python worker remembers, and the longest word worth remembering.
MEMORY, LONGEST = 800_000, 48


#: The first character after the Latin letters.
LATIN_END = "\u0250"


def vocabulary_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own byte; the others are numbered from 256.
    """
    visible = {b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Memory(dict):
    """Token ids by word; a word looked up for the first time is noted in ``new``."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> None:
        self.new.append(word)
        self[word] = None


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit integers, remembering frequent words.

    A byte-level vocabulary with a leading-space convention tokenises " word" alike in every
    text, as long as no other white space touches that space.  So each text is cut at its
    single spaces and only words not seen before go through the tokenizer, many at a time;
    texts with other runs of white space are tokenised whole.

    Words in Latin letters, the bulk of all new ones, take a faster encoder built from the same
    vocabulary, whose numbers are also the ranks of its merges.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        vocabulary = self.model.get_vocab()
        self.width = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        byte_of = vocabulary_bytes()
        special = self.model.get_added_tokens_decoder()
        ranks = {}
        for token, number in vocabulary.items():
            self.width[number] = len(token)  # one character stands for one byte
            if number not in special:
                ranks[bytes(byte_of[c] for c in token)] = number
        self.latin = tiktoken.Encoding("latin", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known = Memory()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > MEMORY:
            self.known.clear()
        words, ids_of = [t.split(" ") for t in texts], self.known.__getitem__
        for ws in words:
            deque(map(ids_of, ws), maxlen=0)
        new, self.known.new = self.known.new, []
        inner = [w for w in new if INNER.fullmatch(w)]
        for latin in (True, False):
            self.known.update(self._encode_words([w for w in inner if (max(w) < LATIN_END) == latin], latin))
        out = []
        for text, ws in zip(texts, words):
            ids = [self._encode_whole(ws[0]), *map(ids_of, ws[1:])]
            out.append(self._encode_whole(text) if None in ids or ws[0] and not INNER.fullmatch(ws[0]) else b"".join(ids))
        for w in new:
            if len(w) > LONGEST:
                del self.known[w]
        return out

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.model.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode_words(self, words: list[str], latin: bool) -> dict[str, bytes]:
        """Ids of each word with a space before it, from one run over all of them."""
        if not words:
            return {}
        line = " " + " ".join(words)
        found = self.latin.encode_ordinary(line) if latin else self.model.encode(line, add_special_tokens=False).ids
        ids = np.array(found, dtype="<u4")
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = [0, *(4 * (np.searchsorted(np.cumsum(self.width[ids]), ends) + 1)).tolist()]
        data = ids.tobytes()
        return {w: data[a:b] for w, a, b in zip(words, cuts, cuts[1:])}


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so its memory serves all tasks that the worker runs."""
    return WordTokenizer(path)


def piece_lengths(total: int, capacity: int) -> list[int]:
    """A document's pieces: full ones, led by the shorter rest if there is one."""
    rest = total % capacity
    return [rest] * (rest > 0) + [capacity] * (total // capacity)


@dataclass(frozen=True)
class PackingPlan:
    """Where the pieces of each (length, rank) go; runs are sorted by ``length << 44 | rank``."""

    run: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and rank among that length."""
        at = (lengths.astype(np.int64) << 44) | ranks
        k = np.searchsorted(self.run, at, "right") - 1
        return self.sequence[k] + at - self.run[k], self.offset[k]


def fullest_fill(counts: dict[int, int], room: int) -> list[int]:
    """Available lengths with the largest sum of at most ``room``.

    Subset-sum dynamic programming: bit s of ``reach`` says that some combination sums to s.
    Longer pieces are tried first, so among equally full combinations they are used up first.
    """
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, block = min(counts[length], room // length), 1
        while left:
            many = min(block, left)
            steps.append((reach, length, many))
            reach |= (reach << (length * many)) & within
            left, block = left - many, block * 2
        if reach >> room:
            break
    fill, at = [], reach.bit_length() - 1
    for before, length, many in reversed(steps):
        if not before >> at & 1:
            fill += [length] * many
            at -= length * many
    return fill


def plan_bins(histogram: dict[int, int], capacity: int) -> PackingPlan:
    """Bins of minimum slack for ``histogram`` pieces of each length.

    Each bin starts with the longest piece left and takes the fullest feasible combination.
    That choice stays the best while its pieces last, so it is repeated as often as they do
    at once; the number of steps follows the number of lengths, not of pieces.
    """
    left = {k: n for k, n in histogram.items() if n > 0}
    used: Counter[int] = Counter()
    runs, sequence = [], 0
    while left:
        seed = max(left)
        left[seed] -= 1
        content = [seed, *fullest_fill({k: n for k, n in left.items() if n}, capacity - seed)]
        left[seed] += 1
        need = Counter(content)
        times = min(left[k] // n for k, n in need.items())
        offset = 0
        for length in content:
            runs.append(((length << 44) | used[length], sequence, offset))
            used[length] += times
            offset += length
        for length, n in need.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    runs.sort()
    columns = zip(*runs) if runs else ((), (), ())
    return PackingPlan(*(np.array(c, dtype=np.int64) for c in columns))


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str, text: str, keep_ids: bool
) -> DataFrame:
    """Pieces of every document with digest, input partition and rank there among its length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = word_tokenizer(tokenizer), np.zeros(capacity + 1, dtype=np.int64)
        part, end = TaskContext.get().partitionId(), np.array([end_id], dtype="<u4").tobytes()
        for batch in text_slices(batches, "body"):
            owner, out, ids = [], [], []
            for row, tokens in enumerate(model.encode([t or "" for t in batch.column("body").to_pylist()])):
                tokens += end
                start = 0
                for piece, length in enumerate(piece_lengths(len(tokens) // 4, capacity)):
                    part_ids = tokens[4 * start : 4 * (start + length)]
                    owner.append(row)
                    out.append((piece, start, length, zlib.crc32(part_ids), part, seen[length]))
                    if keep_ids:
                        ids.append(part_ids)
                    seen[length] += 1
                    start += length
            columns = [pa.array(c, pa.int64()) for c in np.array(out, dtype=np.int64).T]
            columns = [batch.column("key").take(pa.array(owner)), *columns]
            if keep_ids:
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype="<i4")))
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("body"))
    names = ["key", "piece", "start", "length", "ids_crc32", "part", "rank"] + ["ids"] * keep_ids
    kinds = [rows.schema["key"].dataType.simpleString()] + ["long"] * 6 + ["array<int>"] * keep_ids
    return rows.mapInArrow(cut, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 2,
    key: str = "doc_id",
    text: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """(key, piece, start, length, ids_crc32, sequence_id, offset[, ids]), one row per piece.

    Every document ends with ``end_id``; one longer than ``capacity`` is cut into pieces of
    that length after a shorter first one.  Pieces fill ``sequence_id`` from offset 0 without
    gaps.  Null and empty texts are a document of the end token alone, repeated rows are
    packed separately, other columns are ignored and an empty table gives an empty result.
    """
    store = IterationStore(docs.sparkSession, "packing")
    pieces = store.pin(tokenized_pieces(docs, tokenizer, capacity, end_id, key, text, keep_ids))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_bins(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.place(lengths.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = pieces.join(ranks_before(pieces, "length", "part"), ["length", "part"]).withColumn(
        "place", place("length", F.col("rank") + F.col("before"))
    )
    return placed.select(
        F.col("key").alias(key), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
        "place.sequence_id", "place.offset", *(["ids"] if keep_ids else []),
    )


def sequences_of(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each packed sequence, at most its capacity."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, digests in place of the ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, sf_dir, "documents"), path, keep_ids=False)
