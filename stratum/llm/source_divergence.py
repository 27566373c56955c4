"""Audit of how far the sources of each language differ in the words they use.

Two reports come from one count of words.  The first says how far each source is from every
other source of its language.  The second lists the words that mark a source against its
language.  What a word adds depends only on its two counts, in the source and in the language,
so words are grouped into cells of equal counts: the measure is taken once per cell, cells are
ranked by how many words they hold, and only the cells that reach the report are expanded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import read_table, text_slices
from stratum.operators.ranking import top_k_per_group
from stratum.session import IterationStore

#: Whole that all word shares of a source add up to, before rounding.
SCALE = 1_000_000_000
#: A-Z become a-z, all other ASCII characters but a-z a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Parts over which the words of one cell are spread.
SPREAD = 64
#: Shares that a task holds at a time.
BLOCK = 1 << 20


def count_slice(langs: list[str], sources: list[str], texts: list[bytes]) -> tuple:
    """(lang, source, word, occurrences, documents) columns of some texts.

    Each group of texts also has one row without a word, so groups without words are known.
    """
    groups: dict[tuple[str, str], int] = {}
    of = np.array([groups.setdefault(g, len(groups)) for g in zip(langs, sources)], dtype=np.int64)
    # words stay in Arrow memory, where they take a fraction of what Python objects do
    split = pc.ascii_split_whitespace(pa.array([t.translate(LETTERS).strip() or None for t in texts], pa.large_string()))
    sizes = pc.fill_null(pc.list_value_length(split), 0).to_numpy()
    words = split.flatten().dictionary_encode()
    ids, width = words.indices.to_numpy().astype(np.int64), max(1, len(words.dictionary))
    keys, occurrences = np.unique(np.repeat(of, sizes) * width + ids, return_counts=True)
    seen = np.unique(np.repeat(np.arange(len(texts)), sizes) * width + ids)
    documents = np.unique(of[seen // width] * width + seen % width, return_counts=True)[1]
    group = np.concatenate([keys // width, np.arange(len(groups))])
    names = [pa.array([g[i] for g in groups], pa.string()).take(pa.array(group)) for i in (0, 1)]
    none = np.zeros(len(groups), dtype=np.int64)
    found = pa.concat_arrays([words.dictionary.take(pa.array(keys % width)), pa.nulls(len(groups), pa.large_string())])
    return *names, found.cast(pa.string()), np.append(occurrences, none), np.append(documents, none)


def count_words(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, word, documents, total, sources): each word's counts in a language and its sources.

    ``sources`` lists (source, n) where the word occurs.  The row without a word lists all
    sources of the language.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))],
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            columns = count_slice(*(batch.column(c).to_pylist() for c in ("lang", "source", "body")))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "word", "n", "documents"])

    partial = rows.mapInArrow(count, "lang string, source string, word string, n long, documents long")
    per_source = partial.groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return per_source.groupBy("lang", "word").agg(
        F.sum("documents").alias("documents"),
        F.sum("n").alias("total"),
        F.collect_list(F.struct("source", "n")).alias("sources"),
    )


def whole_div(a: Column, b: Column) -> Column:
    """Integer division, rounded down for the non-negative numbers here."""
    return F.call_function("div", a, b)


def share(count: Column, size: Column) -> Column:
    """1 plus the smoothed share of a word in a source, in parts of ``SCALE``, rounded down.

    ``size`` is the number of words of the source plus the number of different words.
    """
    return whole_div((count.cast("decimal(19,0)") + 1) * SCALE, size.cast("decimal(19,0)")) + 1


def shares(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The same for arrays; three steps of a thousand keep the products within 64 bits."""
    whole, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole + 1


def distance(p, q):
    """What a word with the shares ``p`` and ``q`` adds; works on numpy arrays."""
    return (p - q) * (p - q) // q


def source_distances(words: DataFrame, sizes: dict[str, tuple[int, dict[str, int]]], lists: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each source is from every other one of its language.

    ``sizes`` gives each language's number of words and its sources' sizes.  A task adds up one
    square of numbers per language over all its words, so no pair of sources is written per word.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            entries = batch.column("sources").to_pylist()
            for lang in set(langs):
                different, groups = sizes[lang]
                place = {s: i for i, s in enumerate(groups)}
                size = np.array(list(groups.values()), dtype=np.int64) + different
                total = sums.setdefault(lang, np.zeros((len(size), len(size)), dtype=np.int64))
                mine, step = np.flatnonzero(langs == lang), max(1, BLOCK // len(size))
                for i in range(0, len(mine), step):
                    counts = np.zeros((len(mine[i : i + step]), len(size)), dtype=np.int64)
                    for row, k in enumerate(mine[i : i + step].tolist()):
                        for entry in entries[k]:
                            counts[row, place[entry["source"]]] = entry["n"]
                    # words with equal counts everywhere add the same
                    cells, many = np.unique(counts, axis=0, return_counts=True)
                    p = shares(cells, size)
                    for s in range(len(size)):
                        total[s] += (distance(p[:, s : s + 1], p) * many[:, None]).sum(axis=0)
        for lang, total in sums.items():
            names = list(sizes[lang][1])
            a, b = (m.ravel() for m in np.indices(total.shape))
            columns = [pa.array([lang] * total.size), pa.array(names).take(pa.array(a)), pa.array(names).take(pa.array(b)), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    partial = words.select("lang", "sources").mapInArrow(add_up, "lang string, source string, item string, value long")
    every = lists.select("lang", F.explode("sources.source").alias("source"), "sources")
    every = every.select("lang", "source", F.explode("sources.source").alias("item"), F.lit(0).cast("long").alias("value"))
    both = every.unionByName(partial).where(F.col("source") != F.col("item"))
    return both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def marking_words(words: DataFrame, sizes: DataFrame, keep: int) -> DataFrame:
    """(lang, source, item, value, rank): the ``keep`` words that mark each source most.

    ``sizes`` has one row per source with ``own`` and ``all``, its and its language's size.
    """
    counts = words.select("lang", "word", "total", F.explode("sources").alias("s")).select(
        "lang", "s.source", "word", "s.n", "total"
    )
    counts = counts.where(F.col("n") > 0)
    cell = ["lang", "source", "n", "total"]
    p, q = share(F.col("n"), F.col("own")), share(F.col("total"), F.col("all"))
    cells = (
        counts.groupBy(*cell).agg(F.count(F.lit(1)).alias("many")).join(sizes, ["lang", "source"])
        .select(*cell, "many", p.alias("p"), q.alias("q")).where(F.col("p") > F.col("q"))
        .select(*cell, "many", whole_div((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value"))
    )
    # every value has a word at least, so no more than ``keep`` values can reach the report
    values = cells.groupBy("lang", "source", "value").agg(F.sum("many").alias("many"))
    highest = top_k_per_group(values, ["lang", "source"], [F.col("value").desc()], keep, "place")
    before = Window.partitionBy("lang", "source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    reached = highest.withColumn("before", F.coalesce(F.sum("many").over(before), F.lit(0))).where(F.col("before") < keep)
    chosen = cells.drop("many").join(reached.select("lang", "source", "value"), ["lang", "source", "value"])
    # one cell can hold much of a vocabulary, so its words are spread over several parts
    parts = chosen.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = counts.withColumn("part", F.pmod(F.hash("word"), F.lit(SPREAD)))
    found = spread.join(parts, [*cell, "part"]).select("lang", "source", F.col("word").alias("item"), "value")
    return top_k_per_group(found, ["lang", "source"], [F.col("value").desc(), F.col("item")], keep, "rank")


def audit_sources(
    docs: DataFrame, min_documents: int = 3, keep: int = 200, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by their distance, part ``term`` the
    up to ``keep`` words that are more common in the source than in the language.  The distance of
    two smoothed word shares p and q is (p - q)^2 / q, rounded down, and two sources' distance
    is its sum over all words that at least ``min_documents`` documents of the language hold.  Ranks start
    at 1 per source and part, higher values first, then by UTF-8 order.

    Words are letters only, with A-Z lower-cased.  Null texts, languages and sources count as
    empty.  Repeated rows count as documents of their own.  A source without words still has its
    pairs; a language without enough words gives distances of 0.  An empty table gives an empty
    result, and other columns are ignored.  Texts of any length are counted whole; one takes about ten times its size
    in memory.  The driver and each task hold one number per source, of which the result has the square.
    """
    store = IterationStore(docs.sparkSession, "divergence")
    counted = count_words(docs, text, lang, source)
    counted = store.pin(counted.where(F.col("word").isNull() | (F.col("documents") >= min_documents)))
    words, lists = counted.where(F.col("word").isNotNull()), counted.where(F.col("word").isNull())
    own = (
        counted.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("own"))
    )
    whole = counted.groupBy("lang").agg(F.sum("total").alias("all"), F.count("word").alias("different"))
    sizes: dict[str, tuple[int, dict[str, int]]] = {}
    rows = store.pin(own.join(whole, "lang"), keep_previous=True)
    for row in rows.toLocalIterator():
        sizes.setdefault(row["lang"], (row["different"], {}))[1][row["source"]] = row["own"]
    pairs = source_distances(words, sizes, lists)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    with_words = rows.select("lang", "source", *[(F.col(c) + F.col("different")).alias(c) for c in ("own", "all")])
    marks = marking_words(words, with_words, keep)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(
        marks.withColumn("part", F.lit("term")).select(*columns)
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
