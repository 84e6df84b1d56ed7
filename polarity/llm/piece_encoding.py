"""SentencePiece encoding that keeps the source span of every piece.

A text is first normalised through the model's compiled character map: at each position
the longest mapped prefix is replaced and the source offset of every normalised byte is
recorded.  The library then segments the normalised text, and each piece is projected
back through the record to the bytes it came from.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from polarity.llm.arrow import lists, small_batches

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
SPACE_BYTES = SPACE.encode()
ENCODED = "doc_id long, token_ids array<int>, starts array<int>, ends array<int>"


class CharacterMap:
    """The compiled character map: a double-array trie over byte strings and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, text: bytes, start: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest mapped string at ``start``, if any."""
        if not self.units:
            return None
        found = None
        node = self._child(0, self.units[0])
        for end in range(start, len(text)):
            node ^= text[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[end]:
                break
            node = self._child(node, unit)
            if unit >> 8 & 1:
                found = self.units[node] & 0x7FFFFFFF, end + 1 - start
        if not found:
            return None
        value, length = found
        return self.replacements[value:self.replacements.index(b"\0", value)], length

    @staticmethod
    def _child(node: int, unit: int) -> int:
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)


class SpanEncoder:
    """Encodes texts with one model; every piece carries its first and last source byte."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.dummy_prefix = rules.add_dummy_prefix
        self.squeeze = rules.remove_extra_whitespaces
        self.space = SPACE_BYTES if rules.escape_whitespaces else b" "
        byte_kind = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.unknown = proto.trainer_spec.unk_id
        self.lengths = np.array([1 if p.type == byte_kind else len(p.piece.encode())
                                 for p in proto.pieces], np.int32)
        #: Bytes of source text under each piece when nothing but spaces is rewritten.
        self.source_lengths = np.array(
            [1 if p.type == byte_kind else len(p.piece.replace(SPACE, " ").encode())
             for p in proto.pieces], np.int32)
        #: The map is empty, so every source offset follows from the pieces' lengths.
        self.only_spaces = (not self.map.units and self.dummy_prefix and not self.squeeze
                            and rules.escape_whitespaces and proto.trainer_spec.byte_fallback)
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source offset."""
        parts: list[tuple[bytes, int]] = []
        at, after_space = 0, self.squeeze
        while at < len(text):
            mapped = self.map.longest_prefix(text, at)
            if mapped:
                new, length = mapped
            else:
                length = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                new = text[at:at + length]
            if after_space:
                new = new.lstrip(b" ")
            if new:
                parts.append((new.replace(b" ", self.space), at))
                after_space = self.squeeze and new.endswith(b" ")
            at += length
        end = len(text)
        while self.squeeze and parts and parts[-1][0].endswith(self.space):
            new, end = parts.pop()
            if new := new.removesuffix(self.space):
                parts.append((new, end))
        if self.dummy_prefix and parts:
            parts.insert(0, (self.space, parts[0][1]))
        sources = np.repeat([at for _, at in parts], [len(new) for new, _ in parts])
        return b"".join(new for new, _ in parts), np.append(sources, end).astype(np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids with the first byte and the end of each piece's source."""
        if self.only_spaces and SPACE not in text:
            ids = np.array(self.segmenter.encode(f" {text}".replace(" ", SPACE) if text else ""),
                           np.int32)
            ends = np.cumsum(self.source_lengths[ids], dtype=np.int32) - 1
            return ids, np.append(np.int32(0), ends)[:-1], ends
        normal, sources = self.normalise(text.encode())
        readable = normal.decode("utf-8", "replace")
        ids = np.array(self.segmenter.encode(readable), np.int32)
        lengths = self.lengths[ids]
        if self.unknown in ids:
            surfaces = self.segmenter.encode(readable, out_type=str)
            lengths = np.where(ids == self.unknown, [len(s.encode()) for s in surfaces], lengths)
        ends = np.cumsum(lengths, dtype=np.int32)
        return ids, sources[ends - lengths], sources[ends]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> SpanEncoder:
    return SpanEncoder(model)


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode whole texts without begin or end ids.

    Reads ``doc_id`` and ``text`` (null counts as empty, which has no pieces) and returns
    one row per input row: ``token_ids`` and the byte offsets ``starts`` and ``ends`` of
    each piece in the UTF-8 text.  Pieces made by the model's leading space start and end
    at the first byte.  The model, under a megabyte, goes along with the task.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in small_batches(batches):
            rows = [encoder.encode(t or "") for t in batch["text"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                **{name: lists([r[i] for r in rows], pa.int32())
                   for i, name in enumerate(("token_ids", "starts", "ends"))}})

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that the ids in ``token_ids`` stand for.

    A null list counts as empty and gives an empty text.
    """
    kept = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        for batch in small_batches(batches):
            column = batch["token_ids"]
            flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().fill_null(0))
            texts = [processor.decode(ids.tolist()) for ids in np.split(flat, ends[:-1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    schema = StructType([*kept.schema.fields, StructField("decoded", StringType())])
    return kept.mapInArrow(decode, schema)
