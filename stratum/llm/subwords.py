"""Encoding of documents with SentencePiece models, keeping every piece's place in the text.

A text is first normalised: at each position the longest matching prefix of the model's
character map is replaced, and the source position of every normalised byte is recorded.
Pieces are found in the normalised text and led back through that record, so a piece has a
byte span in the original text even where normalisation changed lengths.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from stratum.llm.common import read_table, text_slices

#: White space as models write it; an ordinary space means the same.
MARK = "▁"
#: Segments that a Python worker remembers, and the longest one worth remembering.
MEMORY, LONGEST = 800_000, 48
#: New segments that the library encodes in one run.
RUN = 512
#: Text of one piece of work; its tokens take about ten times as much memory.
WORK_BYTES = 4 << 20


class Normaliser:
    """Normalised text and the source byte offset of each of its bytes."""

    def __init__(self, spec: model_format.NormalizerSpec):
        compiled = spec.precompiled_charsmap
        rules = sentencepiece.SentencePieceNormalizer(normalizer_spec=spec).Decompile() if compiled else []
        self.rules: dict[str, str] = dict(rules)
        self.longest = max(map(len, self.rules), default=0)
        self.single_spaces = spec.remove_extra_whitespaces
        self.prefix = " " if spec.add_dummy_prefix else ""

    def __call__(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and offsets with one entry more than it has bytes.

        Without a character map the text only gets its leading space, and the offsets, which
        then just count on, are None.
        """
        if not self.rules and not self.single_spaces:
            return (self.prefix + text if text else ""), None
        parts, source = self._replace(text)
        data = np.frombuffer("".join(parts).encode(), dtype=np.uint8)
        if self.single_spaces:
            space = data == ord(" ")
            kept = ~(space & np.concatenate([[True], space[:-1]])[: len(space)])
            last = np.flatnonzero(kept)[-1:]
            kept[last] &= ~space[last]
            places = np.flatnonzero(kept)
            source = np.append(source[places], source[places[-1:] + 1])
            data = data[places]
        if len(data) == 0:
            return "", np.zeros(1, dtype=np.int64)
        if self.prefix:
            source = np.concatenate([source[:1], source])
        return self.prefix + data.tobytes().decode(), source

    def _replace(self, text: str) -> tuple[list[str], np.ndarray]:
        parts, sizes, widths, copied, at = [], [], [], [], 0
        while at < len(text):
            for n in range(min(self.longest, len(text) - at), 0, -1):
                new = self.rules.get(text[at : at + n])
                if new is not None:
                    break
            else:
                n, new = 1, text[at]
            parts.append(new)
            sizes.append(len(new.encode()))
            widths.append(len(text[at : at + n].encode()))
            copied.append(new == text[at : at + n])
            at += n
        source = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
        # the bytes of an unchanged character keep their own places, a replacement starts where its source does
        own = np.arange(sum(sizes)) - np.repeat(np.cumsum([0, *sizes])[:-1], sizes)
        return parts, np.append(np.repeat(source[:-1], sizes) + own * np.repeat(copied, sizes), source[-1])


class SubwordEncoder:
    """Piece numbers of whole texts, equal to the library's, with their borders in the text.

    Where no piece of the vocabulary continues after white space, a text can be cut before
    each run of white space and its segments be encoded one by one.  Frequent segments are
    remembered; new ones go through the library.  Other models encode whole texts.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = model_format.ModelProto.FromString(file.read())
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put white space after words are not supported")
        self.normalise = Normaliser(model.normalizer_spec)
        joined = any(MARK in p.piece.lstrip(MARK) for p in model.pieces)
        self.segments = re.compile("(?s:.+)" if joined else f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")
        # segments of this form may be encoded side by side in one run
        self.plain = re.compile(f" +[^ {MARK}]+") if model.trainer_spec.byte_fallback and not joined else None
        byte = model_format.ModelProto.SentencePiece.BYTE
        self.width = np.array([1 if p.type == byte else len(p.piece.replace(MARK, " ").encode()) for p in model.pieces])
        # normalisation has happened before the library sees a segment
        model.normalizer_spec.CopyFrom(
            model_format.NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False)
        )
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.end = self.library.eos_id()
        self.known: dict[str, bytes] = {}

    def _learn(self, segments: set[str]) -> None:
        """Remember each segment's (piece number, bytes covered) pairs as 32-bit integers."""
        plain = [s for s in segments if self.plain and self.plain.fullmatch(s)]
        for segment in segments.difference(plain):
            pieces = self.library.encode(segment, return_type="proto").pieces
            self.known[segment] = np.array([(p.id, p.end - p.begin) for p in pieces], dtype="<i4").tobytes()
        for i in range(0, len(plain), RUN):
            run = plain[i : i + RUN]
            ids = np.array(self.library.encode("".join(run)), dtype=np.int64)
            pairs = np.stack([ids, self.width[ids]], axis=1).astype("<i4")
            ends = np.cumsum([len(s.encode()) for s in run])
            cuts = [0, *(8 * (np.searchsorted(np.cumsum(pairs[:, 1]), ends) + 1)).tolist()]
            data = pairs.tobytes()
            self.known.update((s, data[a:b]) for s, a, b in zip(run, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text its piece numbers, the end mark last, and their borders in source bytes.

        Piece i covers the bytes from border i to border i + 1.
        """
        if len(self.known) > MEMORY:
            self.known.clear()
        normalised = [self.normalise(t) for t in texts]
        cut = [self.segments.findall(t) for t, _ in normalised]
        new = set().union(*cut).difference(self.known)
        self._learn(new)
        out = []
        for text, segments, (_, source) in zip(texts, cut, normalised):
            pairs = np.frombuffer(b"".join(map(self.known.__getitem__, segments)), dtype="<i4").reshape(-1, 2)
            borders = np.concatenate([[0], np.cumsum(pairs[:, 1], dtype=np.int64)])
            if source is not None:
                borders = source[borders]
            elif len(pairs):
                borders = np.maximum(borders - len(self.normalise.prefix), 0)
            out.append((np.append(pairs[:, 0], self.end), np.append(borders, borders[-1])))
        for segment in new:
            if len(segment) > LONGEST:
                del self.known[segment]
        return out


@functools.cache
def subword_encoder(path: str) -> SubwordEncoder:
    """One encoder per Python worker, so its memory serves all tasks that the worker runs."""
    return SubwordEncoder(path)


@functools.cache
def subword_decoder(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays).astype(np.int32) if arrays else np.empty(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def encode_documents(
    docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", decode: bool = False
) -> DataFrame:
    """(key, ids, borders) of every row: its piece numbers with the end mark last, and their
    borders as byte offsets of the original text.

    With ``decode`` the column ``decoded`` follows, the text that the numbers spell, so a corpus
    can be checked in the pass that encodes it.
    Piece i covers the bytes from ``borders[i]`` to ``borders[i + 1]``; pieces that the
    normalisation added cover none.  Null and empty texts give the end mark alone.  Rows stay one to
    one, so repeated rows and null keys are kept, and an empty table gives an empty one; other
    columns are ignored.  Texts are encoded whole; a very long one takes about fifty times its
    size in memory.  ``model`` is the model file, readable in every task.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body", WORK_BYTES):
            ids, borders = zip(*subword_encoder(model).encode(batch.column("body").to_pylist()))
            columns = {"key": batch.column("key"), "ids": _lists(ids), "borders": _lists(borders)}
            if decode:
                spell = subword_decoder(model).decode
                columns["decoded"] = pa.array([spell(i.tolist()) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>, borders array<int>"
    schema += ", decoded string" * decode
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the text that its piece numbers spell as the column ``decoded``.

    Marks such as the end of a text spell nothing, and a null or empty list is an empty text.
    """

    @F.pandas_udf("string")
    def decode(numbers):
        spell = subword_decoder(model).decode
        return numbers.map(lambda n: "" if n is None or len(n) == 0 else spell(n.tolist()))

    return encoded.withColumn("decoded", decode(F.col(ids)))


def subword_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece numbers and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, sf_dir, "documents"), model, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
