"""Document quality by attention over passages.

A document is a bag of passages.  Every passage is encoded by its make-up; gated attention,
learned from document labels alone, weighs the passages, and the weighted mean of their
encodings gives the document's score.  A document that is partly junk is thus recognised by
the passages that show it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import is_held_out, labelled_sample, read_table, text_slices

#: Labelled documents that the model learns from at most, and about how much text they may hold.
SAMPLE, SAMPLE_BYTES = 6_000, 200 << 20
#: Words in a passage, and passages of a document that are encoded at a time.
PASSAGE, BLOCK = 64, 4_096
ENCODING, GATE, STEPS, RATE = 24, 12, 400, 0.02

#: Byte classes: lower case, upper case, digits, other scripts, line ends, blanks, punctuation marks.
CLASSES = np.full(256, 0, dtype=np.int64)
for _b in range(256):
    _c = chr(_b)
    CLASSES[_b] = (
        1 if "a" <= _c <= "z" else 2 if "A" <= _c <= "Z" else 3 if "0" <= _c <= "9" else 4 if _b >= 128
        else 5 if _c in "\n\r" else 6 if _b <= 32 else 7 + (_b * 7) % 31
    )
N_CLASSES = 38
FEATURES = N_CLASSES + 4


def passages(text: bytes) -> Iterator[np.ndarray]:
    """Blocks with one row of features per passage; a text without words is one empty passage.

    Features: shares of the byte classes, mean word length, length of the document, share of
    different words, and share of the words whose pair with the next word came before.
    """
    words = text.split()
    if not words:
        yield np.zeros((1, FEATURES), dtype=np.float32)
        return
    seen: set = set()
    rows = []
    for start in range(0, len(words), PASSAGE):
        part = words[start : start + PASSAGE]
        pairs = list(zip(part, part[1:]))
        again = len(pairs) - len(set(pairs).difference(seen))
        seen.update(pairs)
        body = b" ".join(part)
        made = np.bincount(CLASSES[np.frombuffer(body, dtype=np.uint8)], minlength=N_CLASSES) / len(body)
        own = [len(body) / len(part) / 10, np.log1p(len(words)) / 10, len(set(part)) / len(part), again / len(part)]
        rows.append(np.r_[np.sqrt(made), own])
        if len(rows) == BLOCK:
            yield np.array(rows, dtype=np.float32)
            rows = []
    if rows:
        yield np.array(rows, dtype=np.float32)


@dataclass
class AttentionModel:
    """Encoder (w, b), attention gates (v, u), attention weights a, and output (c, d)."""

    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags whose passages begin at ``starts``, with what led to them."""
        p = self.parts
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["w"] + p["b"])
        tanh, gate = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-h @ p["u"]))
        weight = (tanh * gate) @ p["a"]
        bag = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
        weight = np.exp(weight - np.maximum.reduceat(weight, starts)[bag])
        weight /= np.add.reduceat(weight, starts)[bag]
        z = np.add.reduceat(weight[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))
        return {"x": x, "h": h, "tanh": tanh, "gate": gate, "weight": weight, "bag": bag, "z": z, "score": score}

    def score_blocks(self, blocks: Iterator[np.ndarray]) -> float:
        """Score of one document whose passages come in blocks."""
        p, top, total, z = self.parts, -np.inf, 0.0, np.zeros(ENCODING)
        for x in blocks:
            h = np.tanh((x - self.mean) / self.scale @ p["w"] + p["b"])
            weight = (np.tanh(h @ p["v"]) / (1 + np.exp(-h @ p["u"]))) @ p["a"]
            highest = max(top, float(weight.max()))
            earlier, weight = np.exp(top - highest), np.exp(weight - highest)
            total, z, top = total * earlier + weight.sum(dtype=float), z * earlier + weight @ h, highest
        return float(1 / (1 + np.exp(-np.clip(z / total @ p["c"] + p["d"][0], -30, 30))))

    def score_texts(self, texts: list[bytes]) -> np.ndarray:
        """Scores of documents, those of one block together."""
        scores, short, bags = np.zeros(len(texts)), [], []
        for i, text in enumerate(texts):
            blocks = passages(text)
            first = next(blocks)
            if len(first) < BLOCK:
                short.append(i)
                bags.append(first)
            else:
                scores[i] = self.score_blocks(chain([first], blocks))
        if short:
            scores[short] = self.forward(np.concatenate(bags), np.cumsum([0, *(len(b) for b in bags[:-1])]))["score"]
        return scores

    def gradient(self, f: dict[str, np.ndarray], error: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the log loss; ``error`` is score less label, by bag."""
        p, h, bag = self.parts, f["h"], f["bag"]
        to_z = error[:, None] * p["c"]
        by_weight = (to_z[bag] * h).sum(axis=1)
        to_weight = f["weight"] * (by_weight - np.add.reduceat(f["weight"] * by_weight, starts)[bag])
        to_tanh = to_weight[:, None] * p["a"] * f["gate"] * (1 - f["tanh"] ** 2)
        to_gate = to_weight[:, None] * p["a"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        to_h = f["weight"][:, None] * to_z[bag] + to_tanh @ p["v"].T + to_gate @ p["u"].T
        to_h *= 1 - h**2
        return {
            "w": f["x"].T @ to_h, "b": to_h.sum(axis=0), "v": h.T @ to_tanh, "u": h.T @ to_gate,
            "a": (f["tanh"] * f["gate"]).T @ to_weight, "c": f["z"].T @ error, "d": error.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """Train on document labels with Adam; both labels weigh alike."""
    x, starts = np.concatenate(bags), np.cumsum([0, *(len(b) for b in bags[:-1])])
    rng = np.random.default_rng(seed)
    shapes = {"w": (FEATURES, ENCODING), "b": (ENCODING,), "v": (ENCODING, GATE), "u": (ENCODING, GATE), "a": (GATE,), "c": (ENCODING,), "d": (1,)}
    parts = {k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 1e-2, parts)
    first, second = ({k: np.zeros_like(v) for k, v in parts.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        state = model.forward(x, starts)
        slopes = model.gradient(state, ((state["score"] - labels) / len(labels)).astype(np.float32), starts)
        for k, value in parts.items():
            slope = slopes[k] + 1e-4 * value
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            value -= RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> AttentionModel | None:
    """Learn from at most ``SAMPLE`` labelled documents that are not held out; None without any.

    Documents are learnt from whole; where they are very long, from fewer of them.
    """
    sample = labelled_sample(docs, labels, "quality", SAMPLE, key, text)
    share = SAMPLE_BYTES / max(1, sample.agg(F.sum(F.octet_length("body"))).first()[0] or 0)
    if share < 1:
        sample = sample.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(1_000_000 * share))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            bags = pa.array([b"".join(x.tobytes() for x in passages(t.encode())) for t in batch.column("body").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), bags], ["key", "label", "bag"])

    kinds = {f.name: f.dataType.simpleString() for f in sample.schema}
    rows = sample.mapInArrow(encode, f"key {kinds['key']}, label {kinds['label']}, bag binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r["key"])
    bags = [np.frombuffer(r["bag"], dtype=np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([float(r["label"] == 1) for r in rows], dtype=np.float32))


def score_quality(docs: DataFrame, model: AttentionModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): probability that a document is of good quality.

    Null, empty and wordless texts are scored as one passage without content; without a model
    every score is 0.5.  Repeated rows score alike and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body", 4 << 20):
            scores = np.full(batch.num_rows, 0.5)
            if shared.value is not None:
                scores = shared.value.score_texts([t or b"" for t in batch.column("body").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(scores)], ["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("body"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scan, f"key {kind}, score double").withColumnRenamed("key", key)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; good from a score of 0.5."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_quality(docs, train(docs, read_table(spark, sf_dir, "labels")))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
