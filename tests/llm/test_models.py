"""Trained operators: accuracy on documents held out from training, and odd rows.

The languages, insults and junk are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from stratum.llm import language, personal_data, quality_model, toxicity
from stratum.llm.boosting import Booster, fit_table
from stratum.llm.common import is_held_out

SYLLABLES = {"aa": ("ka", "ki", "mo", "lu"), "bb": ("sch", "ein", "ung", "ver")}
INSULTS = ("grumbo", "snarfle", "blorgish")


def sentence(r, lang, words):
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """600 documents: every fifth toxic, every fourth with junk in one part."""
    r, docs, labels = random.Random(8), [], []
    for i in range(600):
        lang = "aa" if i % 3 else "bb"
        words = sentence(r, lang, 150).split()
        if i % 5 == 0:
            for _ in range(6):
                words.insert(60 + r.randint(0, 15), r.choice(INSULTS))
        if i % 4 == 0:
            words[70:] = [w + "|##" for w in words[70:]]
        docs.append((i, " ".join(words), lang))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    labels += [(None, 1, 1), (5, None, None), (10_000, 0, 0)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def held_out(df):
    return [r for r in df.where(is_held_out()).collect()]


def test_language(corpus, odd_docs, no_docs):
    docs, _ = corpus
    model = language.train(docs.where(~is_held_out()))
    rows = held_out(language.identify(docs, model))
    assert len(rows) > 150 and all(r.lang_pred == ("aa" if r.doc_id % 3 else "bb") and r.accepted for r in rows)
    odd = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (4, 5, 6))
    assert odd[9].lang_pred in ("aa", "bb") and all(0 <= r.score <= 1 for r in odd.values())
    assert language.train(no_docs) is None and language.identify(no_docs, model).count() == 0
    assert {r.lang_pred for r in language.identify(odd_docs, None).collect()} == {"und"}


def test_language_probabilities_sum_to_one():
    keys, _ = language.sequences(["abab", "abba", "bab"])
    keys, counts = np.unique(keys, return_counts=True)
    symbols = np.unique(keys & np.uint64(0xFFFF))
    model = language.KneserNey(keys, counts.astype(float), len(symbols))
    for context in np.unique(keys >> np.uint64(16)):
        assert model.probability((context << np.uint64(16)) | symbols).sum() == pytest.approx(1)


def test_small_languages_keep_their_sequences(spark):
    """A language with a large character set takes nothing from the model of a small one."""
    r = random.Random(7)
    large = [" ".join("".join(chr(r.randint(0x4E00, 0x9FFF)) for _ in range(9)) for _ in range(500)) for _ in range(90)]
    small = "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(200))
    rows = [("large", t) for t in large * 2] + [("small", small)]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["large", "small"]
    wanted, _ = language.sequences([small])
    assert set(wanted.tolist()) == set(model.models[1].levels[0][0].tolist())
    assert len(model.models[0].levels[0][0]) > 400_000


def test_calibration_collects_no_texts(corpus):
    docs, _ = corpus
    model = language.train(docs)
    found = language.margins(model, docs.selectExpr("lang", "text AS body").limit(50))
    assert found.columns == ["margin", "right"]
    assert all((r.margin > 0) == (r.right == 1) for r in found.collect())


def test_toxicity(corpus, odd_docs, no_docs):
    docs, labels = corpus
    model = toxicity.train(docs, labels)
    rows = held_out(toxicity.score_toxicity(docs, model))
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in rows)
    assert all(50 <= p.first <= p.last <= 90 for r in rows for p in r.passages)
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(odd_docs, model).collect())
    assert toxicity.score_toxicity(no_docs, toxicity.train(no_docs, labels)).count() == 0


def test_segments_equal_the_recursive_definition():
    """A maximal segment has the highest sum; the rest follows left and right of it."""

    def plain(scores, offset=0):
        best = max(
            ((round(sum(scores[a:b]), 6), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
            default=(0, 0, 0, 0),
        )
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return plain(scores[:a], offset) + [(offset + a, offset + b - 1)] + plain(scores[b:], offset + b)

    r = random.Random(3)
    for _ in range(200):
        hits = [(i, r.uniform(1.1, 9)) for i in range(25) if r.random() < 0.3]
        scores = [dict(hits).get(i, 0) - 1 for i in range(25)]
        assert [(a, b) for a, b, _ in toxicity.segments(hits, 1.0)] == plain(scores)


def test_quality(corpus, odd_docs, no_docs):
    docs, labels = corpus
    model = quality_model.train(docs, labels)
    rows = held_out(quality_model.score_quality(docs, model))
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(odd_docs, model).collect())
    assert quality_model.score_quality(no_docs, quality_model.train(no_docs, labels)).count() == 0


def test_passages_keep_their_length_in_long_texts():
    """Blocks of a long text give the score of all its passages together."""
    r = random.Random(4)
    words = [b"%x" % r.getrandbits(20) for _ in range(64 * 5000)]
    blocks = list(quality_model.passages(b" ".join(words)))
    assert [len(b) for b in blocks] == [4096, 904]
    rows = np.concatenate(blocks)
    bags = [rows[:300], rows[300:700] + 1, rows[700:900], rows[900:1300] + 1]
    model = quality_model.fit(bags, np.array([0, 1, 0, 1], dtype=np.float32))
    whole = model.forward(rows, np.array([0]))["score"]
    assert model.score_texts([b"", b" ".join(words)])[1] == pytest.approx(whole[0], abs=1e-4)


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(2).random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = Booster().fit(x[:2000], y[:2000])
    assert ((trees.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95


def test_trees_of_a_distributed_table_count_weights(spark):
    rows = [(float((a > 4) ^ (b > 2)), [float(a), float(b)], 1 + a) for a in range(10) for b in range(6)]
    rows.append((1.0, [0.0, 0.0], 1_000))
    trees = fit_table(spark.createDataFrame(rows, "label double, features array<double>, n long"))
    assert [p > 0.5 for p in trees.predict(np.array([[9.0, 0.0], [9.0, 5.0], [0.0, 5.0], [0.0, 0.0]]))] == [True, False, True, True]


def test_every_text_gives_examples(spark):
    """More texts than memory for examples once allowed: 45,000 made-up addresses, one text twice."""
    docs = spark.range(45_000).selectExpr("id AS doc_id", "concat('ka u', id, '@mail.example.com') AS text")
    examples = personal_data.training_examples(docs.unionByName(docs.limit(1)))
    assert examples.agg({"n": "sum"}).first()[0] == 3 * 45_000


def test_spelt_out_addresses_are_learnt(spark):
    """The corpus has plain addresses only; rewritten ones are found as well."""
    r = random.Random(6)
    rows = [(i, f"{sentence(r, 'aa', 9)} u{i}@mail{i % 7}.example.com {sentence(r, 'aa', 5)} at home {i}12.5") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.train(docs)
    text = "ka mo jo.doe (at) example.com lu ki at home"
    assert [text[a:b] for _, a, b in model.select(text, [])] == ["jo.doe (at) example.com"]


def test_unusual_spans_in_the_corpus_are_found(spark):
    """Spelt-out addresses and numbers without + are no counter-examples; all data is made up."""
    r = random.Random(9)
    rows = []
    for i in range(600):
        number = f"{r.randint(200, 999)}) {r.randint(200, 999)}-{r.randint(1000, 9999)}"
        data = (f"+1 ({number} u{i}@mail{i % 7}.example.com", f"({number} u{i} (at) mail{i % 7}.example.com")[i % 2]
        noise = f"{r.randint(1900, 2020)}-0{r.randint(1, 9)}-1{r.randint(0, 9)} ka at home {i}12.5 id{r.getrandbits(40)}"
        rows.append((i, f"{sentence(r, 'aa', 9)} {data} {sentence(r, 'aa', 5)} {noise}"))
    model = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "ka mo (555) 283-4412 lu jo.doe (at) example.com ki 1987-03-12 ka at home 512.5"
    assert sorted(text[a:b] for _, a, b in model.select(text, [])) == ["(555) 283-4412", "jo.doe (at) example.com"]


def test_pipeline_stages_keep_the_columns(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "ba ne " * 6)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd_docs.columns, name
    kept = {r.doc_id for r in docs.collect()}
    assert {1, 2, 3, 8} <= kept and not kept & {4, 5, 6, 12, 13}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept
