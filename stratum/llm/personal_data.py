"""Personal data in texts: exact formats first, then look-alikes judged by boosted trees.

E-mail addresses, IP addresses, card numbers and telephone numbers in their usual form are
found by rules.  Generators with a high recall then propose further, possibly overlapping
spans, such as addresses spelt out or numbers without a prefix.  Boosted trees score them by
format and context, and a threshold per kind, set for high precision, selects the rest.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.boosting import Booster, fit_table
from stratum.llm.common import read_table, text_slices
from stratum.session import IterationStore

KINDS = ("email", "ip", "card", "phone")
#: The precision that selected spans must reach on examples set aside.
PRECISION = 0.99

HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Where digits are; all number patterns are tried there only.
DIGITS = re.compile(r"[0-9][0-9 ().-]{6,}+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_CHARS = re.compile(r"[^A-Za-z0-9._%+-]")

#: High-recall generators: addresses with a spelt-out sign, and grouped or long digit runs.
SPELT = re.compile(
    r"(?: at | ?[\[(](?:at|AT)[\])] ?)[\w-]{1,64}(?:(?: ?[\[(](?:dot|DOT)[\])] ?| dot |\.)[\w-]{1,64}){1,5}"
)
SIGNS = re.compile(r" at [\w-]{1,64}(?:\.[\w-]| dot | ?[\[(])")
BRACKETS = re.compile(r"[\[(](?:at|AT)[\])]")
NAME = re.compile(r"[\w.+-]{1,64}\Z")
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,22}")
#: Calendar dates and spans of years, which look like grouped telephone numbers.
DATE = re.compile(r"[12][0-9]{3}([-. ])[01]?[0-9]\1[0-3]?[0-9](?: [0-9]{1,2})?|[0-3]?[0-9]([-. ])[01]?[0-9]\2[12][0-9]{3}|[12][0-9]{3} ?- ?[12][0-9]{3}")
CUES = {
    "phone": re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|cell|whatsapp)"),
    "card": re.compile(r"(?i)\b(?:card|visa|credit|amex|iban|account)"),
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write|reach)"),
}


def passes_luhn(digits: str) -> bool:
    """The check-digit test of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > floor and not LOCAL_CHARS.match(text[start - 1]):
            start -= 1
        host = HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
        floor = host.end() if host else at + 1
        at = text.find("@", floor)


class Taken:
    """Stretches of a text that are taken already, sorted and apart from each other."""

    def __init__(self, spans: Iterable[tuple[int, int, int]] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        """True if a taken stretch overlaps the one from ``start`` to ``end``."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start

    def add(self, start: int, end: int) -> None:
        """Take a stretch that meets none of the others."""
        place = bisect_left(self.starts, start)
        self.starts.insert(place, start)
        self.ends.insert(place, end)


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all spans in a usual form, leftmost first in each kind."""
    spans = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    places = [m.span() for m in DIGITS.finditer(text)]
    for m in chain.from_iterable(IP.finditer(text, *p) for p in places):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((1, *m.span()))
    for m in chain.from_iterable(CARD.finditer(text, *p) for p in places):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def proposed_spans(text: str) -> list[tuple[int, int, int]]:
    """Possible spans of any kind; they may overlap each other and the exact ones."""
    spans = []
    for m in chain(SIGNS.finditer(text), BRACKETS.finditer(text)):
        sign = m.start() - (m[0][0] != " " and text[m.start() - 1 : m.start()] == " ")
        host, name = SPELT.match(text, sign), NAME.search(text[max(0, sign - 64) : sign])
        if host and name:
            spans.append((0, sign - len(name[0]), host.end()))
    for m in chain.from_iterable(NUMBER.finditer(text, *p.span()) for p in DIGITS.finditer(text)):
        digits = sum(map(str.isdigit, m[0]))
        start = m.start() - (text[m.start() - 1 : m.start()] == "(")
        spans += [(3, start, m.end())] * (digits <= 15) + [(2, *m.span())] * (digits >= 13)
    return spans


def features(text: str, kind: int, start: int, end: int, span: str | None = None) -> list[float]:
    """Format of a span and its context; ``span`` replaces the text between the offsets."""
    span = text[start:end] if span is None else span
    digits = "".join(c for c in span if c.isdigit())
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    before, after = text[max(0, start - 30) : start], text[end : end + 1]
    left = before[-1:]
    return [
        kind, len(span), len(digits), len(groups), max(groups, default=0), groups[-1] if groups else 0,
        span.count("("), span.count("-"), span.count("."), span.count(" "), len(set(digits)),
        float(passes_luhn(digits)) if len(digits) > 12 else -1.0,
        float(left.isalnum()), float(after.isalnum()), float(left in "+("), float(left in "\"'=#$"),
        float(any(p.search(before) for k, p in CUES.items() if KINDS.index(k) == kind)),
        float(" dot " in span or "dot)" in span or "dot]" in span.lower()),
    ]


def variants(kind: int, span: str) -> list[str]:
    """Other ways to write an exact span, which the trees should recognise as well."""
    if kind == 0:
        name, host = span.split("@", 1)
        return [f"{name} (at) {host}", f"{name} at {host.replace('.', ' dot ')}", f"{name}[at]{host.replace('.', '[dot]')}"]
    if kind == 3:
        bare = span.lstrip("+")
        return [bare, re.sub(r"[ ().]+", "-", bare), re.sub(r"^[0-9]+ ?(?=\()", "", bare)]
    digits = re.sub("[^0-9]", "", span)
    return [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))] if kind == 2 else []


def is_disproved(text: str, kind: int, start: int, end: int) -> bool:
    """True if a format rule shows that a proposal is no personal data of its kind."""
    span = text[start:end]
    if kind == 0:
        top = re.findall(r"[\w-]+", span)[-1]
        return len(top) < 2 or (not top.startswith("xn--") and any(map(str.isdigit, top)))
    if re.search(r"\w\Z|[0-9][.,:/-]\Z", text[max(0, start - 2) : start]) or re.match(r"\w|[.,:/-][0-9]", text[end : end + 2]):
        return True
    digits = re.sub("[^0-9]", "", span)
    if kind == 2:
        return not 13 <= len(digits) <= 19 or not passes_luhn(digits)
    return not 7 <= len(digits) <= 15 or DATE.fullmatch(span) is not None


def examples(text: str) -> list[tuple[int, list[float]]]:
    """(label, features): rewritten exact spans against proposals that a format rule disproves.

    Other proposals may be what the trees should find, so they are no examples of either.
    """
    exact = exact_spans(text)
    taken = Taken(exact)
    found = [(1, features(text, k, a, b, v)) for k, a, b in exact for v in variants(k, text[a:b])]
    return found + [
        (0, features(text, k, a, b))
        for k, a, b in proposed_spans(text)
        if is_disproved(text, k, a, b) and not taken.meets(a, b)
    ]


def rounded(chance: np.ndarray) -> np.ndarray:
    """Probabilities as thresholds compare them."""
    return np.round(chance, 4)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the least probability of a selected span of each kind."""

    trees: Booster
    thresholds: tuple[float, ...]

    def select(self, text: str, exact: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Proposals over the threshold, the likeliest first where they overlap."""
        taken = Taken(exact)
        proposed = [s for s in proposed_spans(text) if not taken.meets(*s[1:])]
        if not proposed:
            return []
        chance = self.trees.predict(np.array([features(text, *s) for s in proposed]))
        chosen: list[tuple[int, int, int]] = []
        for i in np.argsort(-chance, kind="stable"):
            kind, start, end = proposed[i]
            if rounded(chance[i]) >= self.thresholds[kind] and not taken.meets(start, end):
                taken.add(start, end)
                chosen.append(proposed[i])
        return chosen


def training_examples(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row, check, n): the examples of all texts, equal ones counted; ``row`` is the label and the features.

    Copies of one text count once.  The examples of a quarter of the texts are marked ``check``.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            found = [[[float(y), *x] for y, x in examples(body)] for body in batch.column("body").to_pylist()]
            rows = pa.array(found, pa.list_(pa.list_(pa.float64())))
            filled = pc.greater(pc.list_value_length(rows), 0)
            yield pa.RecordBatch.from_arrays([batch.column("digest"), rows], ["digest", "rows"]).filter(filled)

    known = docs.where(F.col(text).rlike("[0-9@]")).select(F.md5(text).alias("digest"), F.col(text).alias("body"))
    found = known.mapInArrow(collect, "digest string, rows array<array<double>>").dropDuplicates(["digest"])
    check = F.pmod(F.xxhash64("digest"), F.lit(4)) == 0
    return found.select(F.explode("rows").alias("row"), check.alias("check")).groupBy("row", "check").agg(F.count(F.lit(1)).alias("n"))


def precise_thresholds(trees: Booster, rows: DataFrame) -> tuple[float, ...]:
    """Per kind, the least rounded probability from which on ``PRECISION`` of the examples in ``rows`` are spans."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = np.array(batch.column("row").to_pylist())
                columns = [pa.array(c) for c in (table[:, 1].astype(int), rounded(trees.predict(table[:, 1:])), table[:, 0])]
                yield pa.RecordBatch.from_arrays([*columns, batch.column("n")], ["kind", "chance", "label", "n"])

    scored = rows.select("row", "n").mapInArrow(score, "kind long, chance double, label double, n long")
    # one row per kind and rounded probability, whatever the number of examples
    steps = scored.groupBy("kind", "chance").agg(F.sum(F.col("label") * F.col("n")).alias("spans"), F.sum("n").alias("n")).toPandas()
    thresholds = []
    for kind in range(len(KINDS)):
        own = steps[steps["kind"] == kind].sort_values("chance", ascending=False)
        precise = own["chance"][own["spans"].cumsum() / own["n"].cumsum() >= PRECISION]
        thresholds.append(float(max(0.5, precise.min())) if len(precise) else 2.0)
    return tuple(thresholds)


def train(docs: DataFrame, key: str = "doc_id", text: str = "text") -> SpanModel | None:
    """Learn the format and context of spans from all documents; None if they have no examples."""
    store = IterationStore(docs.sparkSession, "span-examples")
    rows = store.pin(training_examples(docs, text))
    learnt = rows.where(~F.col("check"))
    model = None
    if not learnt.isEmpty():
        trees = fit_table(learnt.select(F.col("row")[0].alias("label"), F.expr("slice(row, 2, size(row) - 1)").alias("features"), "n"))
        model = SpanModel(trees, precise_thresholds(trees, rows.where("check")))
    store.drop()
    return model


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(
    docs: DataFrame, model: SpanModel | None, key: str = "doc_id", text: str = "text", carry: bool = False
) -> DataFrame:
    """(key, n_email, n_ip, n_card, n_phone, base_sha256, spans, redacted), one row per document.

    Counts and ``base_sha256`` cover the spans in a usual form, ``spans`` all of them as
    kind:start:end in code points, and ``redacted`` is the text with each span replaced by its
    kind in angle brackets.  Null and empty texts have no spans and null text stays null.
    With ``carry`` the input row comes first as the struct ``doc`` in place of the key.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            out = []
            for body in batch.column("body").to_pylist():
                exact = exact_spans(body or "")
                spans = exact + (shared.value.select(body, exact) if shared.value and body else [])
                counts = [sum(k == i for k, _, _ in exact) for i in range(len(KINDS))]
                digest = hashlib.sha256(_written(exact).encode()).hexdigest()
                out.append((*counts, digest, _written(spans), redact(body, spans)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.string()] * 3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], names)

    names = ["doc", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "redacted"]
    rows = docs.select((F.struct("*") if carry else F.col(key)).alias("doc"), F.col(text).alias("body"))
    kinds = [rows.schema["doc"].dataType.simpleString()] + ["long"] * 4 + ["string"] * 3
    found = rows.mapInArrow(scan, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
    return found if carry else found.withColumnRenamed("doc", key)


def redact(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with overlapping spans joined and each replaced by its first kind."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], s[0], s[2])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in the text and all other columns unchanged."""
    found = find_personal_data(docs, train(docs, key, text), key, text, carry=True)
    return found.select(*(F.col("redacted" if c == text else f"doc.`{c}`").alias(c) for c in docs.columns))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, sf_dir, "documents")
    return find_personal_data(docs, train(docs)).drop("redacted")
