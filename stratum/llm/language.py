"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of four-character sequences, counted over
all documents that may be learned from.  The sequences are 64-bit numbers in one sorted array
with the log-probabilities under every language beside it.  A document belongs to the language
with the lowest cross-entropy per character; how far the next language is behind gives a
calibrated confidence, and documents below the threshold count as rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import calibrate, is_held_out, read_table, sampled, text_slices

ORDER, DISCOUNT = 4, 0.75
#: About how many documents the confidence is calibrated on, the largest share of all that these
#: may be, and the confidence from which on a language is accepted.
SAMPLE, SHARE, ACCEPT = 4_000, 0.2, 0.5
#: Characters in the words whose scores a task remembers.
MEMORY = 4_000_000

LETTERS = re.compile(r"[^\W\d_]+")
START, END = "\x01", "\x02"


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All four-character sequences of the words, borders included, and their count per word."""
    line = "".join(START * (ORDER - 1) + w + END for w in words)
    units = np.frombuffer(line.encode("utf-16-le", "surrogatepass"), dtype="<u2").astype(np.uint64)
    packed = units[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        packed |= units[ORDER - 1 - back : len(units) - back] << np.uint64(16 * back)
    real = units[ORDER - 1 :] != ord(START)
    ends = np.cumsum(real)[units[ORDER - 1 :] == ord(END)]
    return packed[real], np.diff(np.r_[0, ends])


class KneserNey:
    """Interpolated Kneser-Ney probabilities from the counts of the longest sequences."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, symbols: int):
        self.levels, self.symbols = [], symbols
        for order in range(ORDER, 0, -1):
            contexts, of = np.unique(keys >> np.uint64(16), return_inverse=True)
            total = np.bincount(of, counts)
            share = np.maximum(counts - DISCOUNT, 0) / total[of]
            self.levels.append((keys, share, contexts, DISCOUNT * np.bincount(of) / total))
            # shorter sequences count the different characters before them, not occurrences
            keys, counts = np.unique(keys & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """Probability of each sequence's last character after the others."""
        result, weight = np.zeros(len(keys)), np.ones(len(keys))
        for level, (known, share, contexts, backoff) in enumerate(self.levels):
            keys = keys & np.uint64((1 << 16 * (ORDER - level)) - 1)
            result += weight * _find(known, share, keys, 0.0)
            weight = weight * _find(contexts, backoff, keys >> np.uint64(16), 1.0)
        return result + weight / self.symbols


def _find(known: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], default)


@dataclass
class LanguageModel:
    """Models of all languages, and their log-probabilities of every known sequence."""

    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray
    logs: np.ndarray
    slope: float = 10.0
    offset: float = 0.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Negative log-probability of each word under each language, and its length."""
        keys, lengths = sequences(words)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        logs = self.logs[at]
        new = np.flatnonzero(self.keys[at] != keys)
        logs[new] = np.stack([np.log(m.probability(keys[new])) for m in self.models], axis=1)
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        return np.c_[-np.add.reduceat(logs, starts, axis=0), lengths]

    def confidence(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


class Scorer:
    """Cross-entropies of documents, remembering the scores of words seen before."""

    def __init__(self, model: LanguageModel):
        self.model, self.known, self.scores = model, {}, np.zeros((0, len(model.languages) + 1))
        self.held = 0

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character under each language; NaN for texts without a letter."""
        words = [LETTERS.findall(t.lower()) for t in texts]
        words = [w if any(map(str.isalpha, w)) else [] for w in words]
        if self.held > MEMORY:
            self.known, self.scores, self.held = {}, self.scores[:0], 0
        if new := list(set().union(*words).difference(self.known)):
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
            self.held += sum(map(len, new))
        out = np.full((len(texts), len(self.model.languages)), np.nan)
        for i, ws in enumerate(words):
            if ws:
                total = self.scores[[self.known[w] for w in ws]].sum(axis=0)
                out[i] = total[:-1] / total[-1]
        return out


def count_sequences(rows: DataFrame) -> DataFrame:
    """(lang, sequence, n, n_aside) over whole texts, counted per task before the shuffle.

    ``rows`` has the columns lang, body and aside; ``n_aside`` counts the texts set aside only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            words: dict[tuple[str, bool], Counter] = {}
            for language, aside, body in zip(*(batch.column(c).to_pylist() for c in ("lang", "aside", "body"))):
                words.setdefault((language, aside), Counter()).update(LETTERS.findall(body.lower()))
            for (language, aside), found in words.items():
                if found:
                    keys, lengths = sequences(list(found))
                    keys, of = np.unique(keys, return_inverse=True)
                    n = np.bincount(of, np.repeat(np.array(list(found.values())), lengths)).astype(np.int64)
                    columns = [pa.array([language] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n), pa.array(n * aside)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "sequence", "n", "n_aside"])

    counts = rows.select("lang", "body", "aside").mapInArrow(count, "lang string, sequence long, n long, n_aside long")
    return counts.groupBy("lang", "sequence").agg(F.sum("n").alias("n"), F.sum("n_aside").alias("n_aside"))


def fit(names: list[str], of: np.ndarray, sequence: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Models of all languages from sequence counts; ``of`` gives the place of each one's language in ``names``."""
    keys = np.unique(sequence)
    symbols = len(np.unique(keys & np.uint64(0xFFFF))) + 1
    languages, models = np.unique(of), []
    for i in languages:
        own = np.flatnonzero(of == i)
        own = own[np.argsort(sequence[own])]
        models.append(KneserNey(sequence[own], n[own], symbols))
    logs = np.stack([np.log(m.probability(keys)) for m in models], axis=1)
    return LanguageModel([names[i] for i in languages], models, keys, logs)


def train(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel | None:
    """Models of all languages in ``docs``; None if no document has a language and letters.

    The confidence is calibrated on documents set aside, scored by models that never saw them.
    The models returned count every document.
    """
    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("body")).where("lang is not null and body is not null")
    rows = rows.withColumn("aside", sampled(rows, SAMPLE, "body", SHARE))
    counts = count_sequences(rows).toArrow()
    if not counts.num_rows:
        return None
    names = sorted(counts.column("lang").unique().to_pylist())
    of = pc.index_in(counts.column("lang"), pa.array(names)).to_numpy()
    sequence = counts.column("sequence").to_numpy().view(np.uint64)
    n, aside = (counts.column(c).to_numpy().astype(float) for c in ("n", "n_aside"))
    model, seen = fit(names, of, sequence, n), n > aside
    if not seen.any() or not aside.any():
        return model
    # copies of one text say the same, so each counts once
    sample = rows.where("aside").select("lang", "body").distinct()
    unseen = fit(names, of[seen], sequence[seen], (n - aside)[seen])
    found = np.array(sorted(map(tuple, margins(unseen, sample).collect())))
    if not len(found):
        return model
    slope, offset = calibrate(found[:, 0], found[:, 1])
    return replace(model, slope=slope, offset=offset)


def margins(model: LanguageModel, sample: DataFrame) -> DataFrame:
    """(margin, right): lead of each language over the next best, and whether it is the document's."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in text_slices(batches, "body"):
            leads, right = [], []
            for language, entropy in zip(batch.column("lang").to_pylist(), scorer.entropies(batch.column("body").to_pylist())):
                if not np.isnan(entropy[0]) and len(entropy) > 1:
                    for i, name in enumerate(scorer.model.languages):
                        leads.append(np.delete(entropy, i).min() - entropy[i])
                        right.append(float(name == language))
            yield pa.RecordBatch.from_arrays([pa.array(leads, pa.float64()), pa.array(right, pa.float64())], ["margin", "right"])

    return sample.mapInArrow(measure, "margin double, right double")


def identify(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score, accepted, cross_entropy), one row per document.

    ``score`` is the confidence that the language is right and ``accepted`` whether it reaches
    the threshold.  Null texts and texts without a letter are ``und`` with score 0, as is all
    text without a model.  Repeated rows get the same answer; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scorer = Scorer(model) if model else None
        for batch in text_slices(batches, "body"):
            n = batch.num_rows
            names, scores, best = ["und"] * n, np.zeros(n), np.full(n, np.nan)
            if scorer:
                entropy = scorer.entropies([t or "" for t in batch.column("body").to_pylist()])
                rows = np.flatnonzero(~np.isnan(entropy[:, 0]))
                ranked = np.sort(entropy[rows], axis=1)
                margin = ranked[:, 1] - ranked[:, 0] if ranked.shape[1] > 1 else np.zeros(len(rows))
                scores[rows], best[rows] = model.confidence(margin), ranked[:, 0] if len(rows) else []
                for row, k in zip(rows, entropy[rows].argmin(axis=1) if len(rows) else []):
                    names[row] = model.languages[k]
            columns = [pa.array(names), pa.array(scores), pa.array(scores >= ACCEPT), pa.array(best, from_pandas=True)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], fields)

    fields = ["key", "lang_pred", "score", "accepted", "cross_entropy"]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("body"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"key {kind}, lang_pred string, score double, accepted boolean, cross_entropy double")
    return found.withColumnRenamed("key", key)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify(docs, train(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted", "cross_entropy")
