"""Periodic runs, source divergence and subword encoding against plain versions and the library."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from stratum.llm import periodic_runs, source_divergence, subwords

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


# periodic runs


def plain_runs(words, shortest=24, repeats=3):
    """Every maximal run, by comparing the words at every lag."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > i and end + period - i >= max(shortest, repeats * period):
                found.setdefault((i, end + period), period)
            i = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def text_with_repeats(r):
    """Made-up words from an alphabet of any size, with some stretches that repeat."""
    words = [str(r.randrange(r.choice([2, 3, 20, 1000]))) for _ in range(r.choice([0, 5, 23, 24, 90, 400]))]
    for _ in range(r.randint(0, 3)):
        if len(words) > 30:
            start, period = r.randrange(len(words)), r.choice([r.randint(1, 8), r.randint(30, 60), r.randint(1, len(words) // 3)])
            for i in range(start + period, min(len(words), start + int(period * r.uniform(2, 6)))):
                words[i] = words[i - period]
    return words


@pytest.mark.parametrize("direct", [2, 32])
def test_runs_equal_those_found_at_every_lag(monkeypatch, direct):
    monkeypatch.setattr(periodic_runs, "DIRECT", direct)
    r = random.Random(direct)
    texts = [text_with_repeats(r) for _ in range(600)]
    found = periodic_runs.search_texts([" ".join(ws).encode() for ws in texts], 24, 3)
    assert sum(len(runs) for runs, _, _ in found) > 50
    for words, (runs, collapsed, count) in zip(texts, found):
        expected = plain_runs(words)
        assert [(x["start"], x["length"], x["period"]) for x in runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapsed.decode().split() == [w for i, w in enumerate(words) if i not in dropped]
        assert count == len(words)


def test_run_summary(spark, odd_docs, no_docs):
    tail = " ".join(["x", "y"] * 20)
    extra = spark.createDataFrame([(100, f"a b c {tail} {'z ' * 40}")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(extra)
    rows = periodic_runs.summarise_runs(periodic_runs.find_periodic_runs(docs)).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    got = {r.doc_id: r for r in rows}
    r = got[100]
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (2, 43, 40, 1, 40_000)
    assert r.runs_sha256 == digest("3,40,2\n43,40,1\n") and r.collapsed_sha256 == digest("a b c x y z")
    for doc_id in (4, 5, 6):
        r = got[doc_id]
        assert (r.n_runs, r.start, r.exponent_milli) == (0, None, None)
        assert r.runs_sha256 == r.collapsed_sha256 == digest("")
    assert got[13].n_runs == 1 and got[13].length == 70
    assert periodic_runs.find_periodic_runs(no_docs).count() == 0


# source divergence


def plain_audit(rows, min_documents, keep):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = [w.translate(LOWER) for w in LETTERS.findall(text or "")]
        sources[lang].add(source)
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    result = Counter()

    def rank(lang, source, part, found):
        ordered = sorted(found, key=lambda x: (-x[1], x[0].encode()))
        result.update((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ordered))

    for lang, names in sources.items():
        words = [w for w, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            size = sum(count[w] for w in words) + len(words)
            return {w: 1 + 10**9 * (count[w] + 1) // size for w in words}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            rank(lang, s, "pair", [(t, sum((p[s][w] - p[t][w]) ** 2 // p[t][w] for w in words)) for t in names if t != s])
            marks = [(w, (p[s][w] - q[w]) ** 2 // q[w]) for w in words if counts[lang, s][w] and p[s][w] > q[w]]
            marks = sorted(marks, key=lambda x: (-x[1], x[0].encode()))[:keep]
            rank(lang, s, "term", marks)
    return result


@pytest.mark.parametrize("keep", [3, 200])
def test_audit_equals_plain_version(spark, keep):
    r = random.Random(keep)
    vocabulary = [a + b + c for a in "aAbé" for b in "xyz日" for c in "kLm"]
    rows = [
        (" 7".join(r.choices(vocabulary[s * 5 : s * 5 + 25], k=r.randint(0, 40))), r.choice(["en", "de", None]), f"s{s}")
        for s in (r.randrange(5) for _ in range(150))
    ]
    rows += [(None, "en", None), ("", "fr", "a"), ("rare", "fr", "b"), (rows[0][0], "en", "s1"), (rows[0][0], "en", "s1")]
    docs = spark.createDataFrame([(*x, 1, "w") for x in rows], "text string, lang string, source string, n long, word string")
    got = Counter(map(tuple, source_divergence.audit_sources(docs, keep=keep).collect()))
    assert got == plain_audit(rows, 3, keep)


def test_audit_of_odd_tables(odd_docs, no_docs):
    rows = [(r.text, r.lang, r.source) for r in odd_docs.collect()]
    got = Counter(map(tuple, source_divergence.audit_sources(odd_docs, min_documents=2).collect()))
    assert got == plain_audit(rows, 2, 200)
    assert source_divergence.audit_sources(no_docs).count() == 0


# subwords


MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_CHARACTERS = " ▁  \t\nabcdeéß日本🙂\x00　①</s>.0123́"


def odd_strings(seed, number):
    r = random.Random(seed)
    return ["".join(r.choices(ODD_CHARACTERS, k=r.randint(0, 40))) for _ in range(number)] + ["", " ", "  ", "▁", "a ", " a"]


def test_pieces_equal_those_of_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = odd_strings(1, 3000)
    for text, (ids, borders) in zip(texts, subwords.SubwordEncoder(MODEL).encode(texts)):
        assert ids.tolist() == library.encode(text, add_eos=True)
        data, spelled = text.encode(), []
        assert (borders[0], borders[-1], len(borders)) == (0, len(data), len(ids) + 1)
        for piece, a, b in zip(ids.tolist(), borders, borders[1:]):
            spelled.append(data[a:b])
            if not library.is_byte(piece) and piece != library.eos_id():
                name = library.id_to_piece(piece).replace("▁", " ")
                assert data[a:b].decode().replace("▁", " ") in (name, name[1:])
        assert b"".join(spelled) == data


@pytest.mark.parametrize("single_spaces", [True, False])
def test_normalisation_equals_the_library_with_offsets(single_spaces):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=False, remove_extra_whitespaces=single_spaces
    )
    spec = model_format.NormalizerSpec.FromString(library.serialized_normalizer_spec())
    normalise = subwords.Normaliser(spec)
    for text in odd_strings(2, 1000):
        expected, places = library.Normalize(text, with_offsets=True)
        got, source = normalise(text)
        assert got == expected
        starts = [len(got[:i].encode()) for i in range(len(got) + 1)]
        assert [source[i] for i in starts] == [len(text[:i].encode()) for i in places]


def test_documents_survive_the_round_trip(odd_docs, no_docs):
    rows = subwords.decode_documents(subwords.encode_documents(odd_docs, MODEL), MODEL).collect()
    assert Counter((r.doc_id, r.decoded) for r in rows) == Counter((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert sorted(map(str, rows)) == sorted(map(str, subwords.encode_documents(odd_docs, MODEL, decode=True).collect()))
    assert all(r.ids[-1] == 2 for r in rows)
    assert subwords.decode_documents(subwords.encode_documents(no_docs, MODEL), MODEL).count() == 0


def test_counted_words_take_a_bounded_multiple_of_their_text():
    # made-up words, 400,000 in one text
    text = b" ".join(b"word%s" % bytes([97 + i % 26, 97 + i // 26 % 26]) for i in range(400_000))
    tracemalloc.start()
    try:
        source_divergence.count_slice(["en"], ["web"], [text])
        assert tracemalloc.get_traced_memory()[1] < 15 * len(text)
    finally:
        tracemalloc.stop()
