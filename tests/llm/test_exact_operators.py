"""Operators with an exact result, against plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratum.llm import decontamination, packing, personal_data, quality_rules, sharding, simhash, suffix_dedup
from stratum.llm.components import connected_components
from stratum.llm.suffixes import suffix_order, symbols_of

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect() if r[key] is not None}


def texts_of(df):
    return [(r.doc_id, r.text) for r in df.collect()]


# quality rules


def plain_measures(text):
    words = SPACE.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_quality_measures(odd_docs):
    found = by_id(quality_rules.apply_quality_rules(odd_docs, ["doc_id"]).select("doc.doc_id", "*"))
    for doc_id, text in texts_of(odd_docs):
        if doc_id is not None:
            r = found[doc_id]
            expected = plain_measures(text)
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
            assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
            assert not (r.base_failed and r.kept)


def test_quality_limits_reject_outliers_only(spark):
    r = random.Random(5)
    clean = " ".join
    rows = [(i, clean(str(r.random())[2:8] for _ in range(80)), "en", f"s{i % 3}") for i in range(300)]
    rows += [(1000 + i, clean(f"w{i}x{k}$$$" for k in range(80)), "en", f"s{i % 3}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {x.doc_id for x in quality_rules.keep_good_documents(docs).collect()}
    assert kept == set(range(300))


def test_adaptive_limits_follow_exact_quartiles(spark):
    """Limits of large, small and null groups equal blended exact quartiles, on every run alike."""
    r, groups = random.Random(12), {("en", "a"): 400, ("en", "b"): 30, ("de", "a"): 1, (None, None): 60}
    rows = [(*g, 100, r.randint(300, 900), r.choice((0, 0, 3, 40)), 0, 0, 9, r.randint(0, 50)) for g, n in groups.items() for _ in range(n)]
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals".split()
    measured = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{n} long" for n in names))

    def limit(chosen, value, least):
        values = sorted(map(value, chosen))
        low, high = (values[-(-k * len(values) // 4) - 1] for k in (1, 3))
        return high + max(quality_rules.FENCE * (high - low), least)

    def blended(n, own, wide):
        return (n * own + quality_rules.EVEN_GROUP * wide) / (n + quality_rules.EVEN_GROUP)

    found = {(x.of_lang, x.of_source): x.limits for x in quality_rules.adaptive_limits(measured).collect()}
    again = {(x.of_lang, x.of_source): x.limits for x in quality_rules.adaptive_limits(measured.repartition(7)).collect()}
    assert found == again and found.keys() == groups.keys()
    for name, value in {"long_words": lambda x: x[3] / 100, "symbol_rate": lambda x: x[4] / x[3], "capitals": lambda x: x[8] / x[3]}.items():
        least = quality_rules.LIMITED[name]
        for (lang, source), n in groups.items():
            of_lang = [x for x in rows if x[0] == lang]
            wide = blended(len(of_lang), limit(of_lang, value, least), limit(rows, value, least))
            own = limit([x for x in of_lang if x[1] == source], value, least)
            assert found[lang, source][name] == pytest.approx(blended(n, own, wide), rel=0.06)


def test_quality_keeps_columns_and_empty_tables(odd_docs, no_docs):
    assert quality_rules.keep_good_documents(odd_docs).columns == odd_docs.columns
    assert quality_rules.keep_good_documents(no_docs).count() == 0


# suffix sorting


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=30).map(lambda b: bytes(x % 3 for x in b)), min_size=1, max_size=6))
def test_suffix_order_is_lexicographic(strings):
    text, _ = symbols_of(strings)
    assert suffix_order(text, 200).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def plain_removal(docs, width=50):
    first = {}
    for doc_id, text in docs:
        for a in range(len(text) - width + 1):
            first[text[a : a + width]] = min(doc_id, first.get(text[a : a + width], doc_id))
    for doc_id, text in docs:
        gone = bytearray(len(text))
        for a in range(len(text) - width + 1):
            if first[text[a : a + width]] < doc_id:
                gone[a : a + width] = b"\1" * width
        runs = len(re.findall(b"\1+", bytes(gone)))
        yield doc_id, (len(text), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest())


def test_repeated_passages(odd_docs, no_docs):
    docs = [(i, (t or "").encode()) for i, t in texts_of(odd_docs) if i is not None]
    found = by_id(suffix_dedup.remove_repeats(odd_docs))
    for doc_id, expected in plain_removal(docs):
        r = found[doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected
        assert hashlib.sha256(r.kept).hexdigest() == r.kept_sha256
    assert found[12].n_removed == found[12].n_bytes and found[3].n_removed > 0
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_repeated_passages_of_periodic_texts(spark):
    r = random.Random(3)
    parts = [bytes(r.choice(b"ab") for _ in range(n)).decode() * k for n, k in ((7, 30), (60, 1), (1, 400), (90, 2), (13, 9))]
    rows = [(i, "".join(r.choices(parts, k=3))[r.randint(0, 40) :]) for i in range(25)]
    found = by_id(suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    for doc_id, expected in plain_removal([(i, t.encode()) for i, t in rows]):
        assert tuple(found[doc_id])[1:5] == expected


def test_long_pieces_are_equal_only_with_equal_bytes(spark):
    """Texts around long separators have the same anchor and place in the text, but differ."""
    r = random.Random(5)
    own = ["".join(r.choices("abcdefghij ", k=400)) for _ in range(40)]
    rows = [(i, t[:200] + "=" * 150 + t[200:]) for i, t in enumerate(own)]
    contents = [
        {int(c) for c, n in zip(p["content"], p["count"]) if n > suffix_dedup.WIDTH}
        for p in (suffix_dedup.cut_pieces([t.encode()]) for t in (rows[0][1], "x" + rows[0][1], rows[1][1]))
    ]
    assert contents[0] and contents[0] == contents[1] and not contents[0] & contents[2]
    found = by_id(suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)))
    for doc_id, expected in plain_removal([(i, t.encode()) for i, t in rows]):
        assert tuple(found[doc_id])[1:5] == expected


def test_frequent_footer_before_different_texts(spark):
    """No shard gets the text of every document that goes on differently after a footer."""
    r = random.Random(8)
    footer = "All opinions are those of the writer alone; see the terms of use for more. "
    own = ["".join(r.choices("abcdefghij ", k=150)) for _ in range(300)]
    rows = [(i, own[i] + footer + own[i % 290][:60] + own[-i]) for i in range(300)]
    texts = [t.encode() for _, t in rows]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(range(300)), pa.array(texts)], ["id", "print", "body"])
    sent = [b for out in suffix_dedup.route(1)(iter([batch])) for b in out.column("pieces").to_pylist()]
    anchors = Counter(a for b in sent for a in suffix_dedup._unpack(b)[6].tolist())
    assert max(anchors.values()) <= suffix_dedup.ANCHOR_PIECES
    for parts in (1, 8):
        found = by_id(suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)))
        for doc_id, expected in plain_removal([(i, t.encode()) for i, t in rows]):
            assert tuple(found[doc_id])[1:5] == expected


def test_much_text_with_one_anchor_is_split(monkeypatch):
    """Pieces that few tasks hold each, but many together, are compared string by string."""
    texts = [b"the same twenty bytes or more of text in the middle" + bytes([65 + i]) * 30 for i in range(20)]
    batches = [pa.RecordBatch.from_arrays([pa.array([i]), pa.array([i]), pa.array([t])], ["id", "print", "body"]) for i, t in enumerate(texts)]
    pieces = pa.Table.from_batches([b for batch in batches for b in suffix_dedup.route(1)(iter([batch]))])

    def keys():
        wanted = suffix_dedup.match_shard(pieces).column("wanted").drop_null().to_pylist()
        return np.concatenate([np.frombuffer(b, "<i8").reshape(3, -1)[2] for b in wanted])

    assert (keys() >= 0).all()
    monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", 500)
    assert (keys() < 0).any()


# SimHash


def plain_fingerprint(text):
    words = [w.encode() for w in SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(odd_docs, no_docs):
    found = by_id(simhash.near_duplicates(odd_docs))
    prints = {i: plain_fingerprint(t) for i, t in texts_of(odd_docs) if i is not None}
    for doc_id, value in prints.items():
        assert found[doc_id].fingerprint == f"{value:016x}"
    assert found[12].component_id == 1 and found[5].component_id == found[6].component_id == 4
    assert simhash.near_duplicates(no_docs).count() == 0


def test_linked_fingerprints_share_a_signature():
    r, masks = random.Random(1), [int(m) for m in simhash.signature_masks()]
    for _ in range(3000):
        a = r.getrandbits(64)
        b = a ^ sum(1 << k for k in r.sample(range(64), r.randint(0, 4)))
        assert any(a & m == b & m for m in masks)


def test_spanning_links_connect_what_pairs_connect():
    r = random.Random(2)
    prints = [r.getrandbits(64)]
    for _ in range(200):
        prints.append(r.choice(prints) ^ sum(1 << k for k in r.sample(range(64), r.choice((3, 4, 9)))))
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def groups(links):
        parent.update({p: p for p in prints})
        for a, b in links:
            parent[root(a)] = root(b)
        return {frozenset(p for p in prints if root(p) == root(q)) for q in prints}

    pairs = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4]
    links = simhash.spanning_links(np.array(prints, dtype=np.uint64))
    assert len(links) < len(prints) and groups(links) == groups(pairs)


def test_keep_one_of_each_group(odd_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {1, 2, 3, 4, None} <= set(ids) and not {12, 5, 6} & set(ids)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 300)] + [(1, i) for i in range(2, 60)] + [(7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(100, 301)} | {i: 1 for i in range(1, 60)}


# packing


def test_packing(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd_docs, path).collect()
    expected = Counter()
    for doc_id, text in texts_of(odd_docs):
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        expected[doc_id, len(ids), zlib.crc32(ids[: len(ids) % 1024 or 1024].tobytes())] += 1
    totals = Counter()
    for p in pieces:
        totals[p.doc_id] += p.length
        assert zlib.crc32(np.array(p.ids, dtype="<u4").tobytes()) == p.ids_crc32
    assert sum(totals.values()) == sum(n * k for (_, n, _), k in expected.items())
    assert {(p.doc_id, p.ids_crc32) for p in pieces if p.piece == 0} == {(i, c) for i, _, c in expected}
    bins = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == bins.get(p.sequence_id, 0)
        bins[p.sequence_id] = p.offset + p.length
    assert max(bins.values()) <= 1024
    assert packing.pack_documents(no_docs, path).count() == 0


def test_word_tokens_equal_whole_text_tokens():
    model = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", " ", "a  b", " a\nb \n c", "x\x1c y", "é　 z", "<|endoftext|> a", "it's  don't\t\tx", "日本 語", "a b c a b"]
    for _ in range(2):
        assert model.encode(texts) == [model._encode_whole(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), min_size=1))
def test_bins_are_gapless_and_near_the_bound(histogram):
    plan = packing.plan_bins(histogram, 40)
    lengths = np.concatenate([np.full(n, k) for k, n in histogram.items()])
    ranks = np.concatenate([np.arange(n) for n in histogram.values()])
    sequence, offset = plan.place(lengths, ranks)
    filled = Counter()
    for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), lengths.tolist())):
        assert o == filled[s]
        filled[s] += n
    assert max(filled.values()) <= 40
    half = sum(n for k, n in histogram.items() if k > 20)
    assert len(filled) <= 1.34 * max(half, -(-int(lengths.sum()) // 40)) + 1


# personal data


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and personal_data.passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(i, *m.span()) for i, (p, ok) in enumerate(rules.values()) for m in re.finditer(p, text) if ok(m[0])]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a@b.c", "x.y", "@", "..", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "+", " ", "5", "-", "é", "a", ".7"]), max_size=14).map("".join))
def test_exact_spans_equal_the_patterns(text):
    assert personal_data.exact_spans(text) == plain_spans(text)


def test_long_runs_of_zeros_are_numbers():
    zeros = "0" * 5000
    assert personal_data.exact_spans(f"{zeros}.1.1.1") == [(1, 0, 5006)]
    assert personal_data.exact_spans(f"1.{zeros}256.1.1") == []


@given(st.lists(st.tuples(st.integers(0, 60), st.integers(1, 9)), max_size=12), st.integers(0, 60), st.integers(1, 9))
def test_taken_stretches_equal_a_plain_search(spans, start, length):
    taken, plain = personal_data.Taken((0, a, a + n) for a, n in spans[:6]), [(a, a + n) for a, n in spans[:6]]
    for a, n in [*spans[6:], (start, length)]:
        expected = any(a < y and x < a + n for x, y in plain)
        assert taken.meets(a, a + n) == expected
        if not expected:
            taken.add(a, a + n)
            plain.append((a, a + n))


def test_personal_data_counts_and_digests(spark, odd_docs):
    text = "mail a.b@c.de or +49 (30) 123456-7, card 4111 1111 1111 1111, host 10.0.0.255 and 10.0.0.256"
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(99, text)], "doc_id long, text string"))
    for r in personal_data.find_personal_data(docs, None).join(docs, "doc_id").where("doc_id <> 12").collect():
        expected = plain_spans(r.text or "")
        written = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in expected)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in expected) for k in range(4)]
        assert (r.base_sha256, r.spans) == (hashlib.sha256(written.encode()).hexdigest(), written)
        assert r.doc_id != 99 or len(expected) == 4


def test_stages_keep_columns_with_names_of_their_own(odd_docs):
    docs = odd_docs.withColumnsRenamed({"key": "_text", "body": "_first", "doc": "_kind", "print": "__kind"})
    for stage in (quality_rules.keep_good_documents, simhash.keep_one_of_each, personal_data.redact_documents):
        kept = stage(docs)
        assert kept.columns == docs.columns and kept.count() > 0


def test_redaction(odd_docs, no_docs, spark):
    made_up = "write to jo.doe@example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.7"
    docs = spark.createDataFrame([(1, made_up, 5), (2, None, 6), (3, "", 7), (4, "version 4.0", 8)], "doc_id long, text string, spans int")
    texts = {r.doc_id: r.text for r in personal_data.redact_documents(docs).collect()}
    assert texts == {1: "write to <email> or <phone>, card <card>, host <ip>", 2: None, 3: "", 4: "version 4.0"}
    assert personal_data.redact_documents(odd_docs).columns == odd_docs.columns
    assert personal_data.redact_documents(no_docs).count() == 0


# sharding


def test_sharding(odd_docs, no_docs):
    rows = sharding.assign_shards(odd_docs, 5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 5) and 0 <= r.shard < 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts_of(odd_docs))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == sizes
    assert sharding.assign_shards(no_docs, 5).count() == 0


def test_appended_shards_only_take_rows():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    before = sharding.jump_buckets(keys, 10)
    after = sharding.jump_buckets(keys, 11)
    assert set(after[after != before]) == {10} and abs((after == 10).mean() - 1 / 11) < 0.01
    assert np.bincount(before).min() > 0.9 * len(keys) / 10


# benchmark decontamination


def plain_hits(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, body in items:
        own = split(body)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i : i + window]
            for a in range(len(words) - len(part) + 1):
                if words[a : a + len(part)] == part:
                    hit |= set(range(a, a + len(part)))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_benchmark_hits(spark, monkeypatch, no_docs, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    r = random.Random(4)
    words = lambda n: [r.choice(("Alpha", "beta", "Été", "d4")) for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate((12, 30, 3, 10, 0))] + [(77, None)]
    docs = [(i, r.choice((" ", ", ", "\n")).join(words(40) + items[i % 5][1].split() + words(20))) for i in range(12)]
    docs += [(90, None), (91, ""), (92, "?!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = by_id(decontamination.find_contamination(table, benchmark))
    for doc_id, text in docs:
        assert tuple(found[doc_id])[1:6] == plain_hits(text, items)
        for span in found[doc_id].spans:
            assert text[span.start : span.end].strip(" ,\n") == text[span.start : span.end]
    kept = {x.doc_id for x in decontamination.remove_contaminated(table, benchmark).collect()}
    assert kept == {i for i, t in docs if not plain_hits(t, items)[4]}
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
