"""Made-up documents with every odd kind of row, shared by the tests of the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, body string, doc int, n_words int, print int"


def prose(seed: int, words: int) -> str:
    """Made-up words in sentences."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(("ba", "ne", "ti", "ro", "lu", "st")) for _ in range(r.randint(1, 4))) for _ in range(words))


def row(doc_id, text, lang="en", source="web"):
    """One document whose further columns have names that the operators use themselves."""
    return doc_id, text, lang, source, len(text or ""), "k", "b", 1, 2, 3


@pytest.fixture()
def odd_docs(spark):
    """Null, empty, blank, very long, repeated and non-Latin texts, and null ids and groups."""
    shared = prose(1, 40)
    rows = [
        row(1, prose(2, 120)), row(2, prose(3, 80) + " " + shared), row(3, shared + " " + prose(4, 90)),
        row(4, None), row(5, ""), row(6, " \n\t "), row(7, prose(5, 60), None, None), row(None, prose(2, 120)),
        row(8, prose(6, 30_000)), row(9, "日本語のテキスト " * 30), row(10, "a" * 5000), row(11, "ééé"),
        row(12, prose(2, 120)), row(12, prose(2, 120)), row(13, "line\n" * 70), row(14, "Ünï 🙂 " + prose(7, 55)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
