"""Search for stretches of a text that repeat with a fixed period, such as looped generations.

A run with period q consists of identical words q apart.  Short periods are found by comparing
the text with itself at that lag.  Longer ones are found scale by scale: among the word
sequences of one length, the smallest in every window of neighbours is selected, and inside a
run the selection repeats at the distance q.  Equal selected sequences are therefore seeds,
each of which grows to both sides as far as the period holds.

Documents are searched many at a time as one array of word numbers.  All comparisons are of
numbered words and numbered sequences, so no result rests on a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.common import text_slices

#: The longest period found by direct comparison.
DIRECT = 32
#: Text of one piece of work; its arrays take about thirty times as much memory.
WORK_BYTES = 4 << 20
#: Odd multiplier that orders sequence numbers as if at random, each keeping its own place.
MIX = np.uint64(0x9E3779B97F4A7C15)

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def scales(longest: int) -> Iterator[tuple[int, int]]:
    """(lowest, highest) periods of each scale up to ``longest``, the highest at most half more."""
    low = DIRECT + 1
    while low <= longest:
        high = low * 3 // 2
        yield low, high
        low = high + 1


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:])


def number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair, equal for equal pairs only; all inputs are below 2**31."""
    return np.unique((left.astype(np.int64) << 31) | right, return_inverse=True)[1]


def seeds(words: np.ndarray, low: int, high: int, names: np.ndarray, span: int) -> np.ndarray:
    """(place, period) candidates for periods from ``low`` to ``high``, by place.

    ``names`` numbers the sequences of ``span`` words, and two of them, overlapping, name one of
    ``high`` words.  Such a sequence is at least as long as the period, so inside a run it
    recurs at multiples of the period only; a run of three periods holds two windows of
    ``high // 3`` neighbours one period apart, which select the same sequence.
    """
    count = len(words) - high + 1
    if count < 2:
        return np.empty((0, 2), dtype=np.int64)
    code = (names[:count].astype(np.uint64) << np.uint64(31)) | names[high - span : high - span + count].astype(np.uint64)
    bits = np.uint64(int(count).bit_length())
    place = np.arange(count, dtype=np.uint64)
    order = ((code * MIX) >> bits << bits) | place
    least = window_minima(order, min(high // 3, count)) & ((np.uint64(1) << bits) - np.uint64(1))
    chosen = np.unique(least.astype(np.int64))
    chosen = chosen[np.argsort(code[chosen], kind="stable")]
    gap = np.diff(chosen)
    pairs = (np.diff(code[chosen]) == 0) & (gap >= low) & (gap <= high)
    found = np.stack([chosen[:-1][pairs], gap[pairs]], axis=1)
    return found[np.argsort(found[:, 0])]


def reach(words: np.ndarray, place: int, lag: int, step: int) -> int:
    """How many words from ``place`` on, going by ``step`` (1 or -1), equal those ``lag`` later."""
    done, block = 0, 64
    while True:
        if step > 0:
            size = min(block, len(words) - lag - place - done)
            a = words[place + done : place + done + size]
            b = words[place + done + lag : place + done + lag + size]
        else:
            end = place - done + 1
            size = min(block, end)
            a = words[end - size : end][::-1]
            b = words[end - size + lag : end + lag][::-1]
        if size <= 0:
            return done
        unequal = np.flatnonzero(a != b)
        if len(unequal):
            return done + int(unequal[0])
        done, block = done + size, block * 2


def find_runs(words: np.ndarray, longest: int, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run, sorted by start and period.

    A run has at least ``shortest`` words and ``repeats`` periods.  ``longest`` bounds its period.
    Where several periods fit one stretch, the smallest counts.
    """
    found: dict[tuple[int, int], int] = {}

    def note(start: int, end: int, period: int) -> None:
        if end - start >= max(shortest, repeats * period):
            found[start, end] = min(period, found.get((start, end), period))

    for period in range(1, min(DIRECT, longest) + 1):
        same = np.flatnonzero(words[period:] == words[:-period])
        breaks = np.flatnonzero(np.diff(same) > 1)
        first = np.concatenate([[0], breaks + 1]) if len(same) else breaks
        last = np.append(breaks, len(same) - 1) if len(same) else breaks
        enough = same[last] - same[first] + 1 + period >= max(shortest, repeats * period)
        for a, b in zip(same[first[enough]].tolist(), same[last[enough]].tolist()):
            note(a, b + 1 + period, period)
    names, span = words, 1
    for low, high in scales(longest):
        while span * 2 <= high:
            names = number_pairs(names[:-span], names[span:])
            span *= 2
        ends: dict[int, int] = {}
        for place, period in seeds(words, low, high, names, span).tolist():
            if ends.get(period, -1) >= place + period:
                continue
            end = place + reach(words, place, period, 1) + period
            start = place - reach(words, place - 1, period, -1) if place else 0
            ends[period] = end
            note(start, end, period)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def search_texts(texts: list[bytes], shortest: int, repeats: int) -> list[tuple[list[dict], bytes, int]]:
    """Per text its runs, the text without the repeated part of each run, and its words."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], dtype=np.int64)
    numbers = pa.array([w for ws in split for w in ws], pa.binary()).dictionary_encode()
    ids = numbers.indices.to_numpy().astype(np.int64)
    result = [([], b" ".join(ws), len(ws)) for ws in split]
    # long texts need more scales than short ones, so texts of about the same length go together
    group = np.where(sizes >= shortest, np.frexp(sizes.astype(float))[1], 0)
    begins = np.cumsum(sizes) - sizes
    for level in np.unique(group[group > 0]):
        members = np.flatnonzero(group == level)
        # a number of its own after each text keeps runs from crossing into the next
        ends = np.cumsum(sizes[members] + 1)
        starts = ends - sizes[members] - 1
        words = np.full(ends[-1], -1, dtype=np.int64)
        for m, a in zip(members, starts):
            words[a : a + sizes[m]] = ids[begins[m] : begins[m] + sizes[m]]
        words[ends - 1] = len(numbers.dictionary) + np.arange(len(members))
        runs = find_runs(words, int(sizes[members].max()) // repeats, shortest, repeats)
        owner = np.searchsorted(ends, [r[0] for r in runs], "right")
        of: dict[int, list[tuple[int, int, int]]] = {}
        for k, (start, length, period) in zip(owner.tolist(), runs):
            of.setdefault(k, []).append((start - int(starts[k]), length, period))
        for k, mine in of.items():
            m = int(members[k])
            kept = np.ones(sizes[m], dtype=bool)
            for start, length, period in mine:
                kept[start + period : start + length] = False
            collapsed = b" ".join([split[m][i] for i in np.flatnonzero(kept).tolist()])
            result[m] = ([{"start": a, "length": n, "period": p} for a, n, p in mine], collapsed, int(sizes[m]))
    return result


def find_periodic_runs(
    docs: DataFrame, shortest: int = 24, repeats: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_words, runs, collapsed) of every row.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` lists every stretch
    of at least ``shortest`` words and ``repeats`` periods that no neighbouring word extends, as
    (start, length, period) by start and period, with its smallest period.  ``collapsed`` is
    the text with one space between words and without the words that lie in a run after its first
    period.  Null, empty and blank texts have no words, no runs and an empty ``collapsed``.  Rows stay
    one to one, so repeated rows and null keys are kept, an empty table gives an empty one, and
    other columns are ignored.  Texts are searched whole; a very long one takes about fifty times
    its size in memory, and time in proportion to its words and the logarithm of their number.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body", WORK_BYTES):
            runs, collapsed, words = zip(*search_texts(batch.column("body").to_pylist(), shortest, repeats))
            columns = [pa.array(words, pa.int64()), pa.array(runs, RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", "n_words", "runs", "collapsed"])

    schema = (
        f"key {rows.schema['key'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
    return rows.mapInArrow(search, schema).withColumnRenamed("key", key)


def strongest_run(runs: Column) -> Column:
    """The first of the runs that repeat most often, null without runs."""
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")

    def better(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    return F.reduce(runs, none, better)


def summarise_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document the number of its runs, its strongest run and digests of runs and text.

    ``exponent_milli`` is a thousand times length over period, rounded down.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = found.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        strongest_run(F.col("runs")).alias("best"),
        F.sha2(F.array_join(F.transform(lines, lambda s: F.concat(s, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("(best.length * 1000) div best.period")
    return best.select(key, "n_runs", "best.*", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
