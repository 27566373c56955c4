"""Heuristic quality rules whose cut-offs follow each language and source.

Every document gets a few surface measures.  Mergeable quantile sketches describe how these
spread within each (language, source), and a document is rejected where it lies far outside
the spread of its own kind.  All work is done by built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import read_table, unused_name
from stratum.session import IterationStore

SYMBOLS = "#*$%&|<>"
#: Measures with an adaptive upper limit, and the spread that each is granted at least.
LIMITED = {"symbol_rate": 0.05, "long_words": 2.0, "duplicate_lines": 0.3, "repeated_words": 0.2, "capitals": 0.1}
#: Quartile distances above the upper quartile from which on a document is an outlier.
FENCE = 3.0
#: Documents at which a group's own limit and that of the wider group count alike.
EVEN_GROUP = 50
#: Ratio of the borders of a sketch's bins, and the bin of values that are zero.
BIN_STEP, NOTHING = 1.02, -1_000_000


def _window_keys(words: Column, n: Column, bits: Column) -> Column:
    """The 3-word windows of the array ``words`` in the order of their hashes.

    Each is one number, a hash over the window's start in the lowest ``bits`` bits.  Numbers sort
    many times faster than pairs of hash and start.
    """
    def key(i: Column) -> Column:
        h = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))

    return F.when(n > 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), key)))


def _repeated_starts(words: Column, keys: Column, bits: Column) -> Column:
    """The starts, in order, of all windows that occur twice or more; null if there are none."""
    start = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def close(x: Column, y: Column) -> Column:
        return F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0

    def same(x: Column, y: Column) -> Column:
        i, j = (k.bitwiseAND(start).cast("int") for k in (x, y))
        alike = close(x, y)
        for k in range(3):
            alike = alike & (F.get(words, i + k) == F.get(words, j + k))
        return alike

    # most documents have no equal hashes, so their words needn't be compared
    met = F.size(F.filter(keys, lambda x, at: close(x, F.get(keys, at + 1)))) > 0
    twice = F.filter(keys, lambda x, at: same(x, F.get(keys, at + 1)) | same(x, F.get(keys, at - 1)))
    return F.when(met, F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(start).cast("int"))))


def measure(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """(doc, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals).

    ``doc`` is the input row, with the columns ``carry`` names.  Words are runs of characters other than
    ASCII white space; null text has none.  Repeated windows are found by sorting the windows'
    hashes within the document, so time stays near-linear in its length.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry)).alias("doc"), body.alias("t"))
    rows = rows.select(
        "doc",
        F.array_remove(F.split("t", r"[ \t-\r]+"), "").alias("w"),
        F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
        # one pass leaves the few characters that the next step tells apart
        F.regexp_replace("t", r"[^\p{Lu}#*$%&|<>]+", "").alias("marks"),
    )
    rows = rows.select(
        "doc", "w", F.size("w").alias("n"),
        F.length(F.array_join("w", "")).alias("word_chars"),
        (F.length("marks") - F.length(F.translate("marks", SYMBOLS, ""))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.length(F.translate("marks", SYMBOLS, "")).alias("n_capitals"),
    )
    bits = F.length(F.bin("n"))
    rows = rows.withColumn("bits", bits).withColumn("keys", _window_keys(F.col("w"), F.col("n"), F.col("bits")))
    rows = rows.withColumn("starts", _repeated_starts(F.col("w"), F.col("keys"), F.col("bits"))).drop("w", "keys", "bits")
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
    )["n"]
    return rows.select(
        "doc", F.col("n").cast("long").alias("n_words"),
        *(F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        *(F.col(c).cast("long").alias(c) for c in ("n_lines", "n_capitals")),
    )


def _rates() -> dict[str, Column]:
    """The measures that have adaptive limits, as shares or means of a document."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "symbol_rate": F.col("n_symbols") / chars,
        "long_words": F.col("word_chars") / words,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "capitals": F.col("n_capitals") / chars,
    }


def _quartiles(counts: DataFrame, *keys: str) -> DataFrame:
    """(keys, measure, n, upper limit) of the sketches merged by ``keys``.

    A quartile is the middle of the bin that holds it, so it is off by half a bin at most.
    """
    merged = counts.groupBy(*keys, "measure", "bin").agg(F.sum("n").alias("n"))
    sketch = Window.partitionBy(*keys, "measure")
    merged = merged.select(
        *keys, "measure", "bin", F.sum("n").over(sketch).alias("of"), F.sum("n").over(sketch.orderBy("bin")).alias("upto")
    )

    def quartile(k: int) -> Column:
        found = F.min(F.when(4 * F.col("upto") >= k * F.col("of"), F.col("bin")))
        return F.when(found == NOTHING, 0.0).otherwise(F.pow(F.lit(BIN_STEP), found + 0.5))

    found = merged.groupBy(*keys, "measure").agg(F.max("of").alias("n"), quartile(1).alias("low"), quartile(3).alias("high"))
    least = F.create_map(*(F.lit(x) for item in LIMITED.items() for x in item))[F.col("measure")]
    return found.select(*keys, "measure", "n", (F.col("high") + F.greatest(FENCE * (F.col("high") - F.col("low")), least)).alias("limit"))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """(of_lang, of_source, limits): upper limit of each measure for each group of documents.

    A quantile sketch counts the documents of a group in bins of fixed, logarithmic width, so
    sketches merge by addition and give the same quartiles on every run.  The sketches of the
    groups are merged into those of their language and of all documents.  A limit leans on the
    wider group in proportion to how few documents the narrower one has.
    """
    bins = (
        F.struct(F.lit(k).alias("measure"), F.when(r > 0, F.floor(F.log(r) / math.log(BIN_STEP))).otherwise(NOTHING).alias("bin"))
        for k, r in _rates().items()
    )
    counts = measured.select("lang", "source", F.explode(F.array(*bins)).alias("b"))
    counts = counts.groupBy("lang", "source", "b.measure", "b.bin").agg(F.count(F.lit(1)).alias("n"))
    counts = IterationStore(measured.sparkSession, "quality-sketches").pin(counts)

    def blend(n: str, narrow: Column, wide: Column) -> Column:
        return (F.col(n) * narrow + EVEN_GROUP * wide) / (F.col(n) + EVEN_GROUP)

    overall = _quartiles(counts).select("measure", F.col("limit").alias("all_limit"))
    by_language = _quartiles(counts, "lang").join(F.broadcast(overall), "measure")
    by_language = by_language.select(
        F.col("lang").alias("of_lang"), F.col("measure").alias("of_measure"),
        blend("n", F.col("limit"), F.col("all_limit")).alias("lang_limit"),
    )
    own = _quartiles(counts, "lang", "source")
    same = own["lang"].eqNullSafe(by_language["of_lang"]) & (own["measure"] == by_language["of_measure"])
    limit = F.struct("measure", blend("n", F.col("limit"), F.col("lang_limit")).alias("limit"))
    limits = own.join(by_language, same).groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"))
    return limits.agg(F.map_from_entries(F.collect_list(limit)).alias("limits"))


def apply_quality_rules(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """(doc, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ..., base_failed, kept).

    ``docs`` has the columns lang and source; ``carry`` names the columns that the struct
    ``doc`` keeps.  ``base_failed`` marks documents of under 50 words or with over half of
    their words in repeated 3-word windows; of the others, those beyond an adaptive limit are
    not ``kept``.  Null languages and sources form groups of their own, null texts fail, and
    repeated rows are judged alike.
    """
    kind = unused_name(docs, "_kind")
    measured = measure(docs.select("*", F.struct("lang", "source").alias(kind)), [*carry, kind], text)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.select("*", f"doc.{kind}.lang", f"doc.{kind}.source", failed.alias("base_failed"))
    measured = IterationStore(docs.sparkSession, "quality").pin(measured)
    limits = adaptive_limits(measured.where(~F.col("base_failed")))
    outlier = F.lit(False)
    for name, rate in _rates().items():
        outlier = outlier | F.coalesce(rate > F.col("limits")[name], F.lit(False))
    same = measured["lang"].eqNullSafe(limits["of_lang"]) & measured["source"].eqNullSafe(limits["of_source"])
    return measured.join(limits, same, "left").select(
        F.col("doc").dropFields(kind).alias("doc"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "n_lines", "n_capitals", "base_failed", (~F.col("base_failed") & ~outlier).alias("kept"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, all columns unchanged."""
    return apply_quality_rules(docs, docs.columns).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = apply_quality_rules(read_table(spark, sf_dir, "documents"), ["doc_id"])
    return judged.select("doc.doc_id", *(c for c in judged.columns if c != "doc"))
