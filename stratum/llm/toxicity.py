"""Toxic passages as maximum-scoring segments of word log-odds.

Tokens are words and word beginnings, so inflected and compound forms count as well.  They get
the log-odds of appearing in toxic rather than other documents, shrunk towards zero by an
informative Dirichlet prior.  Less a fixed drift per word, these form a score sequence
whose maximal segments are found in one linear scan.  How high a segment is expected to score
in harmless text of the same length follows an extreme-value law, which makes scores of short
and long documents comparable.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import calibrate, is_held_out, labelled_sample, read_table, text_slices, words_of
from stratum.session import IterationStore

#: Labelled documents that the model learns from at most.
SAMPLE = 20_000
#: Weight of the prior in tokens, least log-odds and z-score of a kept token, cost of a word.
PRIOR, LEAST_ODDS, LEAST_Z, DRIFT = 1000.0, 3.0, 4.0, 0.2
#: Toxic occurrences that a token needs to be considered.
LEAST_COUNT = 3
#: Lengths in bytes of the word beginnings that are tokens.
STEMS = range(4, 10)


def tokens_of(word: bytes) -> list[bytes]:
    """The word itself, marked by a space, and its beginnings."""
    return [word + b" ", *(word[:k] for k in STEMS if k <= len(word))]


def segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), in one linear scan.

    ``hits`` lists the words with a positive weight by position; every word costs ``drift``.
    A stack holds the candidate segments with the cumulative score before and after each, and
    the nearest candidate below that begins at a lower score.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for at, weight in hits:
        total -= drift * (at - before - 1)
        start, low = at, total
        total += weight - drift
        before, high = at, total
        while stack:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= low:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= high:
                break
            start, low = stack[j][0], stack[j][2]
            del stack[j:]
        lower = len(stack) - 1
        while lower >= 0 and stack[lower][2] >= low:
            lower = stack[lower][4]
        stack.append((start, at, low, high, lower))
    return [(a, b, high - low) for a, b, low, high, _ in stack]


@dataclass(frozen=True)
class ToxicityModel:
    """Token weights, the decay of the extreme-value law and the calibration of its p-values.

    ``weights`` holds tokens from the most to the least telling; ``heads`` the first bytes of
    all of them, which rule out most words at once.
    """

    weights: dict[bytes, float]
    ranks: dict[bytes, int]
    heads: frozenset[bytes]
    decay: float
    slope: float
    offset: float

    def hits(self, text: bytes) -> tuple[int, list[tuple[int, float]]]:
        """Number of words, and position and weight of those that speak for toxicity."""
        words = words_of(text)
        heads, first = self.heads, STEMS[0]
        return len(words), [(i, weight) for i, w in enumerate(words) if w[:first] in heads and (weight := self.weight(w))]

    def surprise(self, n_words: int, hits: list[tuple[int, float]]) -> tuple[float, list[tuple[int, int, float]]]:
        """Summed surprise (minus log of the expected count) of the document's segments."""
        if not hits:
            return 0.0, []
        room = math.log(n_words)
        found = [(a, b, self.decay * s - room) for a, b, s in segments(hits, DRIFT)]
        significant = [x for x in found if x[2] > 0]
        return sum(x[2] for x in significant), significant

    def weight(self, word: bytes) -> float:
        """Log-odds of the word's most telling token, 0 without any."""
        known = [t for t in tokens_of(word) if t in self.ranks]
        return self.weights[min(known, key=self.ranks.__getitem__)] if known else 0.0

    def score(self, surprise: float) -> float:
        return 1.0 / (1.0 + math.exp(min(700.0, -(self.slope * surprise + self.offset))))


def token_weights(counts: list[tuple[bytes, int, int]], n_toxic: int, n_other: int) -> dict[bytes, float]:
    """Log-odds with a Dirichlet prior of one plus a share of the tokens' overall frequency.

    ``counts`` gives each token's count in toxic and in other documents.  Only tokens that
    clearly speak for toxicity are kept, the most significant first.
    """
    found = []
    for token, a, b in counts:
        prior = 1 + PRIOR * (a + b) / (n_toxic + n_other)
        odds = math.log((a + prior) / (n_toxic + PRIOR - a - prior)) - math.log(
            (b + prior) / (n_other + PRIOR - b - prior)
        )
        z = odds / math.sqrt(1 / (a + prior) + 1 / (b + prior))
        if odds > LEAST_ODDS and z > LEAST_Z:
            found.append((-z, token, odds))
    return {token: odds for _, token, odds in sorted(found)}


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts by label, words counting once per document; the empty token has the totals."""
    for batch in text_slices(batches, "body"):
        counts = (Counter(), Counter())
        for body, label in zip(batch.column("body").to_pylist(), batch.column("label").to_pylist()):
            for word in set(words_of(body)):
                counts[label == 1].update(tokens_of(word))
        other, toxic = counts
        rows = [(t, toxic[t], other[t]) for t in toxic.keys() | other.keys()]
        rows.append((b"", toxic.total(), other.total()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["token", "toxic", "other"])


def extreme_value_decay(scores: Counter) -> float:
    """The positive root of E[exp(decay * score)] = 1 over the word scores of harmless text.

    One more toxic word than was seen is assumed, so the root exists when there was none.
    """
    scores = scores + Counter([max(scores, default=1.0) if len(scores) > 1 else 5.0])
    values = np.array(list(scores)) - DRIFT
    shares = np.array(list(scores.values())) / scores.total()
    low, high = 0.0, 4.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if shares @ np.exp(middle * values) < 1 else (low, middle)
    return max(low, 0.05)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from at most ``SAMPLE`` labelled documents that are not held out.

    Exact copies count once, so a copied document cannot make its own words look toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE, key, text)
    sample = sample.groupBy(F.xxhash64("body")).agg(F.first("body").cast("binary").alias("body"), F.max("label").cast("int").alias("label"))
    sample = IterationStore(docs.sparkSession, "toxicity-sample").pin(sample.select("body", "label"))
    counts = sample.mapInArrow(_count_tokens, "token binary, toxic long, other long")
    counts = counts.groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    found = [(bytes(t), a, b) for t, a, b in counts.where((F.col("toxic") >= LEAST_COUNT) | (F.length("token") == 0)).toLocalIterator()]
    n_toxic, n_other = next(((a, b) for t, a, b in found if not t), (0, 0))
    weights = token_weights([x for x in found if x[0]], n_toxic, n_other) if n_toxic and n_other else {}
    ranks = {t: i for i, t in enumerate(weights)}
    model = ToxicityModel(weights, ranks, frozenset(t.rstrip()[: STEMS[0]] for t in weights), 1.0, 1.0, -3.0)
    if not weights:
        return model

    def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            rows = [model.hits(t) for t in batch.column("body").to_pylist()]
            columns = [[n for n, _ in rows], [[i for i, _ in h] for _, h in rows], [[w for _, w in h] for _, h in rows]]
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, columns, kinds)], ["label", "n", "places", "weights"])

    hits = sample.mapInArrow(find_hits, "label int, n long, places array<long>, weights array<double>")
    rows = [(y, n, list(zip(places, ws))) for y, n, places, ws in hits.toLocalIterator()]
    harmless = Counter(w for y, _, found in rows if not y for _, w in found)
    harmless[0.0] = sum(n - len(found) for y, n, found in rows if not y)
    model = replace(model, decay=extreme_value_decay(harmless))
    x = np.array([model.surprise(n, found)[0] for _, n, found in rows])
    slope, offset = calibrate(x, np.array([float(y == 1) for y, _, _ in rows]))
    return replace(model, slope=slope, offset=offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, passages): probability of toxicity and the toxic passages of each document.

    A passage is (first word, last word, surprise) with positions among the document's words.
    Null, empty and wordless texts have none and score like any harmless text; repeated rows
    score alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("surprise", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            found = [shared.value.surprise(*shared.value.hits(t or b"")) for t in batch.column("body").to_pylist()]
            scores = pa.array([shared.value.score(s) for s, _ in found], pa.float64())
            spans = pa.array([[dict(zip(passage.names, p)) for p in ps] for _, ps in found], pa.list_(passage))
            yield pa.RecordBatch.from_arrays([batch.column("key"), scores, spans], ["key", "score", "passages"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("body"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(
        scan, f"key {kind}, score double, passages array<struct<first:int,last:int,surprise:double>>"
    )
    return scored.withColumnRenamed("key", key)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; toxic from a score of 0.7."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(docs, train(docs, read_table(spark, sf_dir, "labels")))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
