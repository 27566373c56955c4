"""Removal of passages that an earlier document already holds, by suffix sorting.

A byte goes when it lies in a string of ``WIDTH`` bytes that also starts in a document with a
smaller id.  All such strings of one shard are compared by sorting its suffixes; which shard a
string belongs to follows from its content, so equal strings always meet and the number of
shards, not their size, grows with the corpus.  Spark's shuffle carries the strings between
the tasks and spills them to disk.

Documents are cut into pieces of overlapping strings with the same anchor, the lowest hash
among the short strings inside.  Only hashes of all pieces are exchanged.  Pieces that several
documents share whole are settled by them, in the task that reads them and again in the shard,
so a passage that very many documents repeat never gathers all of them in one place.  The text
of a piece is fetched and sorted only where others have the same anchor but differ.

An anchor with very many different pieces, such as the end of a footer that text of their own
follows, would gather them all in one shard.  Its pieces are split into their strings instead,
which meet by their own hash, one per task and string.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import read_table, text_slices
from stratum.llm.suffixes import equal_windows, symbols_of
from stratum.session import IterationStore

WIDTH, ANCHOR = 50, 20
#: Text that one task cuts at a time, and text whose pieces meet in one shard.
CUT_BYTES, SHARD_BYTES = 4 << 20, 8 << 20
#: Different pieces with one anchor that a task sends to its shard, and text of one anchor that a shard sorts.
ANCHOR_PIECES, ANCHOR_BYTES = 64, 1 << 20
#: What becomes of a piece: compared, gone, split into strings, or compared and its anchor's pieces split.
OPEN, GONE, SPLIT, FREQUENT = range(4)
PRIME, MIX = np.uint64(0x100000001B3), np.uint64(0xD6E8FEB86659FD93)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(PRIME), n, 1 << 64))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of the ``width`` bytes from each position, built by doubling."""
    power, size, done, total = data.astype(np.uint64) + np.uint64(1), 1, 0, None
    while True:
        if width & size:
            total = power if total is None else total[: len(power) - done] * _power(size) + power[done:][: len(total)]
            done += size
        if done == width:
            return total
        power, size = power[:-size] * _power(size) + power[size:], size * 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated slices of ``data``."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return data[shift + np.arange(len(shift))]


def piece_hashes(whole: np.ndarray, at: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hash of all bytes of each piece, from the hashes ``whole`` of the strings at each position.

    Every ``WIDTH``-th string and the last one together cover a piece of any length.
    """
    blocks = -(-count // WIDTH)
    first = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    parts = whole[np.repeat(at, blocks) + within * WIDTH]
    powers = np.cumprod(np.full(int(blocks.max(initial=1)), PRIME))
    covered = np.add.reduceat((parts ^ (parts >> np.uint64(29))) * MIX * powers[within], first) if len(at) else parts
    mixed = (covered ^ (covered >> np.uint64(32))) * MIX
    return mixed ^ (whole[at + count - 1] + count.astype(np.uint64)) * PRIME


def cut_pieces(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Pieces of all texts: owner, start, count of strings in it, anchor hash and content hash."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    none = {k: np.zeros(0, np.int64) for k in ("owner", "start", "count", "at")}
    if len(data) < WIDTH:
        return none | {"anchor": np.zeros(0, np.uint64), "content": np.zeros(0, np.uint64), "data": data}
    hashed = rolling_hashes(data, ANCHOR)
    hashed = (hashed ^ (hashed >> np.uint64(29))) * MIX
    lowest = sliding_minimum(hashed, WIDTH - ANCHOR + 1)
    ends = np.cumsum(lengths)
    room = np.maximum(lengths - WIDTH + 1, 0)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(inside, (ends - lengths)[room > 0], 1)
    np.add.at(inside, (ends - lengths + room)[room > 0], -1)
    valid = np.cumsum(inside[: len(lowest)], dtype=np.int8) > 0
    first = np.zeros(len(lowest), dtype=bool)
    first[0] = True
    first[1:] = (lowest[1:] != lowest[:-1]) | (valid[1:] != valid[:-1])
    first[(ends - lengths)[room > 0]] = True
    at = np.flatnonzero(first)
    count = np.diff(np.r_[at, len(lowest)])
    at, count = at[valid[at]], count[valid[at]]
    owner = np.searchsorted(ends, at, "right")
    content = piece_hashes(rolling_hashes(data, WIDTH), at, count)
    return {"owner": owner, "start": at - (ends - lengths)[owner], "count": count, "at": at, "anchor": lowest[at], "content": content, "data": data}


def settle(content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True for each piece whose content a document with a smaller id holds whole."""
    _, group = np.unique(content, return_inverse=True)
    least = np.full(int(group.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return ids > least[group]


def piece_states(anchor: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """State of each piece; of a frequent anchor's pieces only one is sent to the anchor's shard."""
    state = np.where(settled, GONE, OPEN).astype(np.uint8)
    left = np.flatnonzero(~settled)
    _, first, group, n = np.unique(anchor[left], return_index=True, return_inverse=True, return_counts=True)
    state[left[n[group] > ANCHOR_PIECES]] = SPLIT
    state[left[first[n > ANCHOR_PIECES]]] = FREQUENT
    return state


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed byte planes."""
    planes = [(a.dtype.str, a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()) for a in arrays]
    return zstandard.compress(pickle.dumps(planes), 3)


def _unpack(blob: bytes) -> list[np.ndarray]:
    out = []
    for kind, planes in pickle.loads(zstandard.decompress(blob)):
        kind = np.dtype(kind)
        flat = np.frombuffer(planes, dtype=np.uint8).reshape(kind.itemsize, -1)
        out.append(np.ascontiguousarray(flat.T).view(kind).ravel())
    return out


def route(shards: int):
    """Cut texts into pieces and send the pieces' hashes to the shard of their anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body", CUT_BYTES):
            p = cut_pieces(batch.column("body").to_pylist())
            ids, prints = batch.column("id").to_numpy(), batch.column("print").to_numpy()
            own = ids[p["owner"]]
            state = piece_states(p["anchor"], settle(p["content"], own))
            compared = (state == OPEN) | (state == FREQUENT)
            # what needs no comparison here goes by document, so no passage gathers its copies
            shard = np.where(compared, (p["anchor"] % np.uint64(shards)).astype(np.int64), own % shards)
            anchor = ((p["anchor"] // np.uint64(shards)) & np.uint64(0xFFFFFF)).astype(np.uint32)
            order = np.argsort(shard, kind="stable")
            rows = []
            for part in _runs(order, shard):
                owners, owner = np.unique(p["owner"][part], return_inverse=True)
                columns = [p["start"][part].astype(np.uint32), p["count"][part].astype(np.uint32), state[part]]
                open_ = part[compared[part]]
                columns += [anchor[open_], p["content"][open_]]
                rows.append((int(shard[part[0]]), _pack(ids[owners], prints[owners], owner.astype(np.uint32), *columns)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["shard", "pieces"])

    return cut


def _runs(order: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """``order``, which sorts ``values``, split where the value changes."""
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1) if len(order) else []


def _joined(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Columns of all packed rows of a shard: ids and prints by owner, then those by piece."""
    parts = [_unpack(b) for b in table.column("pieces").to_pylist()]
    bases = np.cumsum([0, *(len(p[0]) for p in parts)])
    owner = np.concatenate([p[2].astype(np.int64) + b for p, b in zip(parts, bases)])
    return *(np.concatenate([p[k] for p in parts]) for k in (0, 1)), owner, *(np.concatenate([p[k] for p in parts]) for k in range(3, len(parts[0])))


def match_shard(table: pa.Table) -> pa.Table:
    """(id, print, spans, wanted): bytes that go, and pieces whose text must be compared.

    A piece is wanted if others have its anchor, in different documents and with different
    content, and no smaller id has the same content.  Wanted pieces of frequent anchors have a
    negative key.
    """
    shard = table.column("shard")[0].as_py()
    ids, prints, owner, start, count, state, anchor, content = _joined(table)
    start, count = start.astype(np.int64), count.astype(np.int64)
    gone = [(owner[state == GONE], start[state == GONE], (start + count)[state == GONE] + WIDTH - 1)]
    split = [x[state == SPLIT] for x in (owner, start, count)]
    compared = (state == OPEN) | (state == FREQUENT)
    owner, start, count, state = (x[compared] for x in (owner, start, count, state))
    own = ids[owner]
    order = np.lexsort((own, content, anchor))
    new_anchor = np.r_[True, np.diff(anchor[order].astype(np.int64)) != 0][: len(order)]
    new_content = new_anchor | np.r_[True, content[order][1:] != content[order][:-1]][: len(order)]
    of_anchor, of_content = np.cumsum(new_anchor) - 1, np.cumsum(new_content) - 1
    later = own[order] > own[order][new_content][of_content] if len(order) else np.zeros(0, bool)
    gone.append((owner[order][later], start[order][later], (start + count)[order][later] + WIDTH - 1))
    contents = np.bincount(of_anchor, new_content)
    begins = np.flatnonzero(new_anchor)
    several = np.minimum.reduceat(own[order], begins) < np.maximum.reduceat(own[order], begins) if len(order) else contents > 0
    marked = np.bincount(of_anchor, state[order] == FREQUENT) > 0
    chosen = ~later & (((contents > 1) & several) | marked)[of_anchor]
    frequent = marked | (np.bincount(of_anchor, (count[order] + WIDTH - 1) * chosen) > ANCHOR_BYTES)
    wanted = order[chosen]
    key = np.where(frequent[of_anchor[chosen]], -1, (np.int64(shard) << 24) | anchor[wanted].astype(np.int64))
    columns = zip(split, (owner[wanted], start[wanted], count[wanted]))
    return _by_document(ids, prints, gone, (*map(np.concatenate, columns), np.r_[np.full(len(split[0]), -1), key]))


def _by_document(ids: np.ndarray, prints: np.ndarray, gone: list[tuple], wanted: tuple | None = None) -> pa.Table:
    """One row per document with its merged spans and, where given, its wanted pieces."""
    owner, starts, ends = (np.concatenate(x) for x in zip(*gone))
    spans = {
        int(owner[part[0]]): np.stack(merge_spans(starts[part], ends[part])).astype("<i8").tobytes()
        for part in _runs(np.argsort(owner, kind="stable"), owner)
    }
    pieces = {}
    if wanted is not None:
        for part in _runs(np.argsort(wanted[0], kind="stable"), wanted[0]):
            pieces[int(wanted[0][part[0]])] = np.stack([c[part] for c in wanted[1:]]).astype("<i8").tobytes()
    rows = [(int(ids[k]), int(prints[k]), spans.get(k), pieces.get(k)) for k in spans.keys() | pieces.keys()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
    return pa.table(columns[: 4 if wanted is not None else 3], ["id", "print", "spans", "wanted"][: 4 if wanted is not None else 3])


def fetch(shards: int):
    """Send the text of wanted pieces to the shard of their anchor, or their strings' hashes to shards of their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body", CUT_BYTES):
            batch = batch.filter(batch.column("wanted").is_valid())
            if not batch.num_rows:
                continue
            texts = batch.column("body").to_pylist()
            lists = [np.concatenate([np.frombuffer(b, "<i8").reshape(3, -1) for b in x], axis=1) for x in batch.column("wanted").to_pylist()]
            start, count, anchor = np.concatenate(lists, axis=1)
            owner = np.repeat(np.arange(len(texts)), [x.shape[1] for x in lists])
            bases = np.cumsum([0, *(len(t) for t in texts)])
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            ids, prints = batch.column("id").to_numpy(), batch.column("print").to_numpy()
            shard, rows = anchor % shards, []
            split = anchor < 0
            if split.any():
                rows = string_rows(data, bases[owner[split]], start[split], count[split], owner[split], ids, prints, shards)
            whole = np.flatnonzero(~split)
            for part in _runs(whole[np.argsort(shard[whole], kind="stable")], shard):
                owners, own = np.unique(owner[part], return_inverse=True)
                text = gather(data, bases[owner[part]] + start[part], count[part] + WIDTH - 1)
                blob = _pack(ids[owners], prints[owners], own.astype(np.uint32), start[part], count[part], anchor[part], text)
                rows.append((int(shard[part[0]]), blob))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["shard", "pieces"])

    return cut


def string_rows(
    data: np.ndarray, base: np.ndarray, start: np.ndarray, count: np.ndarray, owner: np.ndarray,
    ids: np.ndarray, prints: np.ndarray, shards: int,
) -> list[tuple[int, bytes]]:
    """(shard, strings): hashes of the strings in some pieces, for shards with negative numbers.

    Neighbouring equal strings count as one.  Strings that a smaller id has here as well are
    settled and go by document, so a shard gets each string once from every task.
    """
    lengths = count + WIDTH - 1
    hashed = rolling_hashes(gather(data, base + start, lengths), WIDTH)
    piece = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    content = hashed[(np.cumsum(lengths) - lengths)[piece] + within]
    content = (content ^ (content >> np.uint64(29))) * MIX
    first = np.flatnonzero(np.r_[True, (content[1:] != content[:-1]) | (piece[1:] != piece[:-1])])
    count, content = np.diff(np.r_[first, len(piece)]), content[first]
    owner, start = owner[piece[first]], start[piece[first]] + within[first]
    settled = settle(content, ids[owner])
    shard = -1 - np.where(settled, ids[owner] % shards, (content % np.uint64(shards)).astype(np.int64))
    rows = []
    for part in _runs(np.argsort(shard, kind="stable"), shard):
        owners, own = np.unique(owner[part], return_inverse=True)
        columns = [start[part].astype(np.uint32), count[part].astype(np.uint32), settled[part].astype(np.uint8)]
        blob = _pack(ids[owners], prints[owners], own.astype(np.uint32), *columns, content[part[~settled[part]]])
        rows.append((int(shard[part[0]]), blob))
    return rows


def compare_strings(table: pa.Table) -> pa.Table:
    """(id, print, spans) for the documents that lose strings of frequent anchors."""
    ids, prints, owner, start, count, settled, content = _joined(table)
    gone = settled == 1
    gone[~gone] = settle(content, ids[owner[~gone]])
    start, count = start.astype(np.int64), count.astype(np.int64)
    return _by_document(ids, prints, [(owner[gone], start[gone], (start + count)[gone] + WIDTH - 1)])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted spans with overlapping and touching ones joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]][: len(starts)]
    return starts[new], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(starts) - 1]] if len(starts) else reach


def compare_shard(table: pa.Table) -> pa.Table:
    """(id, print, spans) for the documents that lose bytes to strings in different pieces."""
    if table.column("shard")[0].as_py() < 0:
        return compare_strings(table)
    ids, prints, owner, start, count, anchor, data = _joined(table)
    gone = [(owner[:0], start[:0], start[:0])]
    lengths = count + WIDTH - 1
    at = np.cumsum(lengths) - lengths
    _, group = np.unique(anchor, return_inverse=True)
    low, high = np.full(len(anchor) + 1, np.iinfo(np.int64).max), np.full(len(anchor) + 1, np.iinfo(np.int64).min)
    np.minimum.at(low, group, ids[owner])
    np.maximum.at(high, group, ids[owner])
    shared = np.flatnonzero(low[group] < high[group])
    texts = [data[a : a + n].tobytes() for a, n in zip(at[shared].tolist(), lengths[shared].tolist())]
    number: dict[bytes, int] = {}
    content = np.array([number.setdefault(t, len(number)) for t in texts], dtype=np.int64)
    own = ids[owner[shared]]
    least = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(least, content, own)
    later = own > least[content]
    gone.append((owner[shared][later], start[shared][later], (start + lengths)[shared][later]))
    if len(number) > 1:
        symbols, begins = symbols_of(list(number))
        strings = np.array([len(t) for t in number]) - WIDTH + 1
        piece = np.repeat(np.arange(len(number)), strings)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
        groups = equal_windows(symbols, begins[piece] + within, WIDTH)
        earliest = np.full(len(piece), np.iinfo(np.int64).max)
        np.minimum.at(earliest, groups, least[piece])
        hit = earliest[groups] < least[piece]
        first = np.searchsorted(piece, np.arange(len(number) + 1))
        hits = np.cumsum(np.r_[0, hit])
        for k in np.flatnonzero(~later & (hits[first[content + 1]] > hits[first[content]])):
            places = within[first[content[k]] : first[content[k] + 1]][hit[first[content[k]] : first[content[k] + 1]]]
            row = shared[k]
            gone.append((np.full(len(places), owner[row]), start[row] + places, start[row] + places + WIDTH))
    return _by_document(ids, prints, gone)


def removed_spans(blobs: list[bytes] | None) -> list[tuple[int, int]]:
    """Joined spans of one document from those of all shards."""
    if not blobs:
        return []
    spans = np.concatenate([np.frombuffer(b, dtype="<i8").reshape(2, -1) for b in blobs], axis=1)
    return list(zip(*(x.tolist() for x in merge_spans(spans[0], spans[1]))))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256[, kept]), one row per document.

    ``kept`` holds the UTF-8 bytes that stay.  Null text counts as empty.  Rows with the same
    key never remove from each other, rows with a null key stay whole and remove nothing, and
    other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(body).alias("print"), body.alias("body"))
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    long_enough = rows.where(F.col("id").isNotNull() & (F.octet_length("body") >= WIDTH))
    shards = size // SHARD_BYTES + 1
    pieces = long_enough.mapInArrow(route(shards), "shard long, pieces binary")
    matched = pieces.groupBy("shard").applyInArrow(match_shard, "id long, print long, spans binary, wanted binary")
    matched = IterationStore(docs.sparkSession, "pieces").pin(matched)
    # both joins with the documents are outer ones on the same columns, so Spark shuffles the texts once
    wanted = matched.where("wanted is not null").groupBy("id", "print").agg(F.collect_list("wanted").alias("wanted"))
    texts = rows.join(wanted, ["id", "print"], "left").mapInArrow(fetch(shards), "shard long, pieces binary")
    compared = texts.groupBy("shard").applyInArrow(compare_shard, "id long, print long, spans binary")
    spans = matched.select("id", "print", "spans").where("spans is not null").unionByName(compared)
    spans = spans.groupBy("id", "print").agg(F.collect_set("spans").alias("spans"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            out = []
            for whole, blobs in zip(batch.column("body").to_pylist(), batch.column("spans").to_pylist()):
                gone = removed_spans(blobs)
                cuts = [0, *(x for span in gone for x in span), len(whole)]
                kept = b"".join(whole[a:b] for a, b in zip(cuts[::2], cuts[1::2])) if gone else whole
                row = (len(whole), len(whole) - len(kept), len(gone), hashlib.sha256(kept).hexdigest())
                out.append((*row, kept) if keep_text else row)
            types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(zip(*out), types))], names)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * keep_text
    kinds = ["long"] * 4 + ["string"] + ["binary"] * keep_text
    joined = rows.join(spans, ["id", "print"], "left").select("id", "body", "spans")
    return joined.mapInArrow(strip, ", ".join(map(" ".join, zip(names, kinds)))).withColumnRenamed("id", key)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    return remove_repeats(read_table(spark, sf_dir, "documents"), keep_text=False)
